"""User reports over ``pl_userinfo`` and what hangs off it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewbridge.functions.text import mask_email, mask_mobile, plid_key
from viewbridge.operators.actions import CANONICAL_ACTIONS_SQL, WHITESPACE, canonical_actions
from viewbridge.operators.timecols import ntz, seconds_between
from viewbridge.plans.common import fixed_dimension, log_table, table
from viewbridge.plans.roles import active_grants
from viewbridge.sources.tables import publish_table, read_published


def post_code_key(col="post_code"):
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c, F.lit(WHITESPACE)))


def post_headcount(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Live users per position, plus an UNKNOWN row (unmatched code) and a null row (no code)."""
    live = users.filter(F.col("is_deleted") == 0).select(post_code_key().alias("code"))
    codes = fixed_dimension(posts.select(F.col("post_code").alias("code"),
                                         F.lit(True).alias("_known")).distinct())
    labelled = live.join(codes, "code", "left").select(
        F.when(F.col("code").isNull(), F.lit(None).cast("string"))
        .when(F.col("_known"), F.col("code")).otherwise(F.lit("UNKNOWN")).alias("post_code"))
    counts = labelled.groupBy(F.col("post_code").alias("_code")).agg(
        F.count(F.lit(1)).alias("_users"))
    listed = posts.select("post_code", "post_name")
    extra = listed.sparkSession.createDataFrame(
        [("UNKNOWN", None), (None, None)], "post_code string, post_name string")
    every = listed.unionByName(extra)
    return (every.join(counts, F.col("post_code").eqNullSafe(F.col("_code")), "left")
            .select("post_code", "post_name", F.coalesce("_users", F.lit(0)).alias("users")))


def post_headcount_job(spark: SparkSession, root: str) -> DataFrame:
    return post_headcount(table(spark, root, "pl_userinfo"), table(spark, root, "pl_post"))


def plid_normalization_conflicts(users: DataFrame) -> DataFrame:
    keyed = users.select("user_id", plid_key("PLID").alias("plid_norm")).filter(
        F.col("plid_norm").isNotNull())
    out = keyed.groupBy("plid_norm").agg(
        F.count(F.lit(1)).alias("n_users"), F.sort_array(F.collect_list("user_id")).alias("user_ids"))
    return out.filter(F.col("n_users") >= 2)


def plid_normalization_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return plid_normalization_conflicts(table(spark, root, "pl_userinfo"))


def pii_masked_user_export(users: DataFrame) -> DataFrame:
    """Users without raw personal fields: contact data masked, free text dropped."""
    return users.select("user_id", "org_id", "post_code", "status", "created_at",
                        mask_mobile("mobile").alias("mobile_masked"),
                        mask_email("email").alias("email_masked"))


def write_masked_export(users: DataFrame, root: str, name: str = "pl_userinfo_masked") -> DataFrame:
    """Publish the masked export as a new version of table ``name`` under ``root``."""
    publish_table(pii_masked_user_export(users), root, name)
    return read_published(users.sparkSession, root, name)


def user_registrations_daily(users: DataFrame) -> DataFrame:
    return (users.groupBy(F.to_date("created_at").alias("cal_date"), "org_id")
            .agg(F.count(F.lit(1)).alias("new_users"),
                 F.count(F.when(F.col("is_deleted") == 1, 1)).alias("deleted_users")))


def user_registrations_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return user_registrations_daily(table(spark, root, "pl_userinfo"))


def _first_event_per_user(log: DataFrame) -> DataFrame:
    return (canonical_actions(log, "user_id").filter(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.min("event_ts").alias("first_event_ts")))


def registration_to_first_action(users: DataFrame, log: DataFrame) -> DataFrame:
    first = _first_event_per_user(log)
    j = users.select("user_id", "created_at").join(first, "user_id")
    return j.withColumn("hours_to_first",
                        seconds_between("created_at", "first_event_ts") / F.lit(3600.0))


def registration_to_first_action_job(spark: SparkSession, root: str) -> DataFrame:
    return registration_to_first_action(table(spark, root, "pl_userinfo"), log_table(spark, root))


def dormant_users(users: DataFrame, log: DataFrame, as_of: str = "2026-01-01 00:00:00",
                  idle_days: int = 90) -> DataFrame:
    """Active, undeleted users with no action in the ``idle_days`` before ``as_of``."""
    end = ntz(as_of)
    start = F.timestamp_add("DAY", F.lit(-idle_days), end)
    acts = canonical_actions(log, "user_id").filter(F.col("user_id").isNotNull()
                                         & (F.col("event_ts") < end))
    per_user = acts.groupBy("user_id").agg(
        F.max("event_ts").alias("last_event_ts"),
        F.count(F.when(F.col("event_ts") >= start, 1)).alias("_recent"))
    live = users.filter((F.col("status") == 1) & (F.col("is_deleted") == 0)).select(
        "user_id", "user_name")
    return (live.join(per_user, "user_id", "left")
            .filter(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
            .select("user_id", "user_name", "last_event_ts"))


def dormant_users_job(spark: SparkSession, root: str) -> DataFrame:
    return dormant_users(table(spark, root, "pl_userinfo"), log_table(spark, root))


def users_without_roles(users: DataFrame, grants: DataFrame, roles: DataFrame) -> DataFrame:
    live = users.filter((F.col("status") == 1) & (F.col("is_deleted") == 0))
    holders = active_grants(grants, roles).select("user_id")
    return live.join(holders, "user_id", "left_anti").select("user_id", "user_name", "org_id")


def users_without_roles_job(spark: SparkSession, root: str) -> DataFrame:
    return users_without_roles(table(spark, root, "pl_userinfo"),
                               table(spark, root, "pl_user_role_rel"),
                               table(spark, root, "pl_roles"))


def user_profile_dimension(users: DataFrame, orgs: DataFrame, posts: DataFrame,
                           grants: DataFrame, roles: DataFrame, accounts: DataFrame,
                           log: DataFrame) -> DataFrame:
    """One wide row per user: org, position, roles, bound providers and last activity.

    Every per-user list is aggregated to one row per user before it is
    joined, so all joins are one-to-one on ``user_id``.
    """
    role_codes = (active_grants(grants, roles)
                  .join(fixed_dimension(roles.select("role_id", "role_code")), "role_id")
                  .groupBy("user_id").agg(F.sort_array(F.collect_set("role_code")).alias("role_codes")))
    providers = (accounts.filter(F.col("unbind_at").isNull() & F.col("user_id").isNotNull())
                 .groupBy("user_id")
                 .agg(F.sort_array(F.collect_set(F.lower("provider"))).alias("providers")))
    last_seen = (canonical_actions(log, "user_id").filter(F.col("user_id").isNotNull())
                 .groupBy("user_id").agg(F.max("event_ts").alias("last_event_ts")))
    post_names = fixed_dimension(posts.select(F.col("post_code").alias("_post_key"), "post_name"))
    org_names = orgs.select("org_id", "org_name")
    u = users.select("user_id", "PLID", "user_name", "org_id", "post_code", "is_deleted")
    empty = F.array().cast("array<string>")
    return (u.join(org_names, "org_id", "left")
            .join(post_names, post_code_key() == F.col("_post_key"), "left")
            .join(role_codes, "user_id", "left")
            .join(providers, "user_id", "left")
            .join(last_seen, "user_id", "left")
            .select("user_id", plid_key("PLID").alias("plid_norm"), "user_name", "org_name",
                    "post_name", F.coalesce("role_codes", empty).alias("role_codes"),
                    F.coalesce("providers", empty).alias("providers"),
                    "last_event_ts", "is_deleted"))


def write_user_profile_dimension(frames: dict, root: str, name: str = "dim_user") -> DataFrame:
    """Build the dimension and publish it whole as the new version of table ``name``."""
    dim = user_profile_dimension(**frames)
    publish_table(dim, root, name)
    return read_published(dim.sparkSession, root, name)


# Reference SQL (DuckDB dialect) for the user reports where DuckDB can state them.
POST_HEADCOUNT_SQL = """
WITH u AS (SELECT upper(trim(post_code)) AS code FROM pl_userinfo WHERE is_deleted = 0),
lab AS (SELECT CASE WHEN code IS NULL THEN NULL
                    WHEN code IN (SELECT post_code FROM pl_post) THEN code
                    ELSE 'UNKNOWN' END AS post_code FROM u),
cnt AS (SELECT post_code, count(*) AS users FROM lab GROUP BY 1),
every AS (SELECT post_code, post_name FROM pl_post
          UNION ALL SELECT 'UNKNOWN', NULL UNION ALL SELECT NULL, NULL)
SELECT e.post_code, e.post_name, coalesce(c.users, 0) AS users
FROM every e LEFT JOIN cnt c ON c.post_code IS NOT DISTINCT FROM e.post_code
"""

USER_REGISTRATIONS_DAILY_SQL = """
SELECT CAST(created_at AS DATE) AS cal_date, org_id, count(*) AS new_users,
       count(*) FILTER (WHERE is_deleted = 1) AS deleted_users
FROM pl_userinfo GROUP BY 1, 2
"""

PII_MASKED_USER_EXPORT_SQL = """
SELECT user_id, org_id, post_code, status, created_at,
       CASE WHEN length(regexp_replace(mobile, '[^0-9]', '', 'g')) >= 4
            THEN '*******' || right(regexp_replace(mobile, '[^0-9]', '', 'g'), 4) END AS mobile_masked,
       CASE WHEN length(email) - length(replace(email, '@', '')) = 1
            THEN left(email, 1) || '***@' || lower(split_part(email, '@', 2)) END AS email_masked
FROM pl_userinfo
"""

USERS_WITHOUT_ROLES_SQL = """
SELECT u.user_id, u.user_name, u.org_id FROM pl_userinfo u
WHERE u.status = 1 AND u.is_deleted = 0 AND NOT EXISTS (
  SELECT 1 FROM pl_user_role_rel g JOIN pl_roles r USING (role_id)
  WHERE g.user_id = u.user_id AND g.is_deleted = 0)
"""

REGISTRATION_TO_FIRST_ACTION_SQL = CANONICAL_ACTIONS_SQL + """
SELECT u.user_id, u.created_at, min(a.event_ts) AS first_event_ts,
       (epoch_us(min(a.event_ts)) - epoch_us(u.created_at)) / 3600e6 AS hours_to_first
FROM pl_userinfo u JOIN acts a ON a.user_id = u.user_id GROUP BY 1, 2
"""

DORMANT_USERS_SQL = CANONICAL_ACTIONS_SQL + """
SELECT u.user_id, u.user_name,
       (SELECT max(a.event_ts) FROM acts a WHERE a.user_id = u.user_id
          AND a.event_ts < TIMESTAMP '2026-01-01') AS last_event_ts
FROM pl_userinfo u
WHERE u.status = 1 AND u.is_deleted = 0 AND NOT EXISTS (
  SELECT 1 FROM acts a WHERE a.user_id = u.user_id
    AND a.event_ts >= TIMESTAMP '2026-01-01' - INTERVAL 90 DAY
    AND a.event_ts < TIMESTAMP '2026-01-01')
"""
