"""Role grant reports over ``pl_user_role_rel`` and the role hierarchy in ``pl_roles``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewbridge.operators.graph import ancestor_pairs
from viewbridge.operators.timecols import month_start
from viewbridge.plans.common import fixed_dimension, table


def active_grants(grants: DataFrame, roles: DataFrame) -> DataFrame:
    """Grant rows not revoked whose role exists (``pl_roles`` is fixed-size, so broadcast)."""
    existing = fixed_dimension(roles.select("role_id"))
    return grants.filter(F.col("is_deleted") == 0).join(existing, "role_id", "left_semi")


def user_role_listing(grants: DataFrame, roles: DataFrame) -> DataFrame:
    g = active_grants(grants, roles).join(
        fixed_dimension(roles.select("role_id", "role_code")), "role_id")
    out = g.groupBy("user_id").agg(F.sort_array(F.collect_set("role_code")).alias("role_codes"))
    return out.withColumn("n_roles", F.size("role_codes").cast("int"))


def user_role_listing_job(spark: SparkSession, root: str) -> DataFrame:
    return user_role_listing(table(spark, root, "pl_user_role_rel"), table(spark, root, "pl_roles"))


def role_membership_counts(grants: DataFrame, roles: DataFrame) -> DataFrame:
    active = F.col("is_deleted") == 0
    per_role = grants.groupBy("role_id").agg(
        F.countDistinct(F.when(active, F.col("user_id"))).alias("active_users"),
        F.count(F.when(active, 1)).alias("active_rows"),
        F.count(F.when(F.col("is_deleted") == 1, 1)).alias("revoked_rows"))
    return (roles.select("role_id", "role_code")
            .join(per_role, "role_id", "left")
            .fillna(0, ["active_users", "active_rows", "revoked_rows"]))


def role_membership_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return role_membership_counts(table(spark, root, "pl_user_role_rel"),
                                  table(spark, root, "pl_roles"))


def duplicate_role_grants(grants: DataFrame) -> DataFrame:
    out = (grants.filter(F.col("is_deleted") == 0)
           .groupBy("user_id", "role_id")
           .agg(F.count(F.lit(1)).alias("grant_rows"),
                F.sort_array(F.collect_list("rel_id")).alias("rel_ids"),
                F.min("granted_at").alias("first_granted_at")))
    return out.filter(F.col("grant_rows") >= 2)


def duplicate_role_grants_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_role_grants(table(spark, root, "pl_user_role_rel"))


def role_coverage(roles: DataFrame) -> DataFrame:
    """(covering_role, covered_role) pairs: every role covers itself and all roles below it."""
    links = roles.filter(F.col("parent_role_id").isNotNull()
                         & (F.col("parent_role_id") != F.col("role_id"))).select(
        F.col("role_id").alias("node"), F.col("parent_role_id").alias("parent"))
    links = links.join(roles.select(F.col("role_id").alias("parent")), "parent", "left_semi")
    pairs = ancestor_pairs(roles.select(F.col("role_id").alias("node")), links, include_self=True)
    return pairs.select(F.col("ancestor").alias("covering_role"),
                        F.col("node").alias("covered_role"))


def effective_roles_inherited(grants: DataFrame, roles: DataFrame) -> DataFrame:
    g = active_grants(grants, roles).select("user_id", F.col("role_id").alias("covering_role"))
    g = g.distinct()
    cover = fixed_dimension(role_coverage(roles))
    eff = g.join(cover, "covering_role").select(
        "user_id", F.col("covered_role").alias("role_id"),
        (F.col("covering_role") == F.col("covered_role")).alias("_direct"))
    return (eff.groupBy("user_id", "role_id").agg(F.max("_direct").alias("direct"))
            .select("user_id", F.col("role_id").cast("int"), "direct"))


def effective_roles_inherited_job(spark: SparkSession, root: str) -> DataFrame:
    return effective_roles_inherited(table(spark, root, "pl_user_role_rel"),
                                     table(spark, root, "pl_roles"))


def role_grant_audit_monthly(grants: DataFrame) -> DataFrame:
    return (grants.groupBy(month_start(F.to_date("granted_at")).alias("month"), "granted_by")
            .agg(F.count(F.lit(1)).alias("grants"),
                 F.count(F.when(F.col("is_deleted") == 1, 1)).alias("revoked"),
                 F.countDistinct("user_id").alias("users"),
                 F.countDistinct("role_id").alias("roles")))


def role_grant_audit_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return role_grant_audit_monthly(table(spark, root, "pl_user_role_rel"))


def role_hierarchy_closure(roles: DataFrame) -> DataFrame:
    """Every (covering role, covered role) pair with the number of levels between them.

    A role covers itself (distance 0) and every role below it; parent
    links to a missing role or to the role itself are ignored.
    """
    links = roles.filter(F.col("parent_role_id").isNotNull()
                         & (F.col("parent_role_id") != F.col("role_id"))).select(
        F.col("role_id").alias("node"), F.col("parent_role_id").alias("parent"))
    links = links.join(roles.select(F.col("role_id").alias("parent")), "parent", "left_semi")
    pairs = ancestor_pairs(roles.select(F.col("role_id").alias("node")), links, include_self=True)
    return pairs.select(F.col("ancestor").cast("int").alias("covering_role_id"),
                        F.col("node").cast("int").alias("role_id"), F.col("depth").cast("int"))


def role_hierarchy_closure_job(spark: SparkSession, root: str) -> DataFrame:
    return role_hierarchy_closure(table(spark, root, "pl_roles"))


def stale_role_grants(grants: DataFrame, users: DataFrame, roles: DataFrame) -> DataFrame:
    """Active grant rows that should be revoked, with the first reason that applies.

    Reasons, in order: 'missing_user' (no such user), 'deleted_user',
    'inactive_user' (status other than 1), 'missing_role', 'disabled_role'.
    """
    u = users.select("user_id", F.col("is_deleted").alias("_user_deleted"),
                     F.col("status").alias("_status"), F.lit(True).alias("_user_found"))
    r = fixed_dimension(roles.select("role_id", F.col("is_enabled").alias("_enabled"),
                                     F.lit(True).alias("_role_found")))
    g = (grants.filter(F.col("is_deleted") == 0)
         .select("rel_id", "user_id", "role_id", "granted_at")
         .join(u, "user_id", "left").join(r, "role_id", "left"))
    reason = (F.when(F.col("_user_found").isNull(), F.lit("missing_user"))
              .when(F.col("_user_deleted") == 1, F.lit("deleted_user"))
              .when(F.col("_status") != 1, F.lit("inactive_user"))
              .when(F.col("_role_found").isNull(), F.lit("missing_role"))
              .when(F.col("_enabled") != 1, F.lit("disabled_role")))
    return (g.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("rel_id", "user_id", "role_id", "granted_at", "reason"))


def stale_role_grants_job(spark: SparkSession, root: str) -> DataFrame:
    return stale_role_grants(table(spark, root, "pl_user_role_rel"),
                             table(spark, root, "pl_userinfo"), table(spark, root, "pl_roles"))


# Reference SQL (DuckDB dialect) for the role reports.
_ACTIVE_GRANTS_SQL = """
WITH ag AS (SELECT g.* FROM pl_user_role_rel g
            WHERE g.is_deleted = 0 AND g.role_id IN (SELECT role_id FROM pl_roles))
"""

USER_ROLE_LISTING_SQL = _ACTIVE_GRANTS_SQL + """
SELECT ag.user_id, list_sort(list(DISTINCT r.role_code)) AS role_codes,
       CAST(count(DISTINCT r.role_code) AS INTEGER) AS n_roles
FROM ag JOIN pl_roles r USING (role_id) GROUP BY 1
"""

ROLE_MEMBERSHIP_COUNTS_SQL = """
SELECT r.role_id, r.role_code,
       count(DISTINCT g.user_id) FILTER (WHERE g.is_deleted = 0) AS active_users,
       count(g.rel_id) FILTER (WHERE g.is_deleted = 0) AS active_rows,
       count(g.rel_id) FILTER (WHERE g.is_deleted = 1) AS revoked_rows
FROM pl_roles r LEFT JOIN pl_user_role_rel g ON g.role_id = r.role_id
GROUP BY 1, 2
"""

DUPLICATE_ROLE_GRANTS_SQL = """
SELECT user_id, role_id, count(*) AS grant_rows, list_sort(list(rel_id)) AS rel_ids,
       min(granted_at) AS first_granted_at
FROM pl_user_role_rel WHERE is_deleted = 0 GROUP BY 1, 2 HAVING count(*) >= 2
"""

EFFECTIVE_ROLES_INHERITED_SQL = """
WITH RECURSIVE cover(covering, covered) AS (
  SELECT role_id, role_id FROM pl_roles
  UNION
  SELECT c.covering, r.role_id FROM cover c
  JOIN pl_roles r ON r.parent_role_id = c.covered AND r.role_id <> r.parent_role_id),
ag AS (SELECT g.* FROM pl_user_role_rel g
       WHERE g.is_deleted = 0 AND g.role_id IN (SELECT role_id FROM pl_roles))
SELECT ag.user_id, CAST(c.covered AS INTEGER) AS role_id, bool_or(ag.role_id = c.covered) AS direct
FROM ag JOIN cover c ON c.covering = ag.role_id GROUP BY 1, 2
"""

ROLE_GRANT_AUDIT_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', granted_at) AS DATE) AS month, granted_by, count(*) AS grants,
       count(*) FILTER (WHERE is_deleted = 1) AS revoked, count(DISTINCT user_id) AS users,
       count(DISTINCT role_id) AS roles
FROM pl_user_role_rel GROUP BY 1, 2
"""

ROLE_HIERARCHY_CLOSURE_SQL = """
WITH RECURSIVE links AS (
  SELECT r.role_id AS node, r.parent_role_id AS parent FROM pl_roles r
  WHERE r.parent_role_id IS NOT NULL AND r.parent_role_id <> r.role_id
    AND r.parent_role_id IN (SELECT role_id FROM pl_roles)),
walk(node, ancestor, depth) AS (
  SELECT node, parent, 1 FROM links
  UNION
  SELECT w.node, l.parent, w.depth + 1 FROM walk w JOIN links l ON l.node = w.ancestor
  WHERE w.depth < (SELECT count(*) FROM pl_roles))
SELECT CAST(ancestor AS INTEGER) AS covering_role_id, CAST(node AS INTEGER) AS role_id,
       CAST(min(depth) AS INTEGER) AS depth
FROM walk WHERE node <> ancestor GROUP BY 1, 2
UNION ALL SELECT role_id, role_id, 0 FROM pl_roles
"""

STALE_ROLE_GRANTS_SQL = """
SELECT g.rel_id, g.user_id, g.role_id, g.granted_at,
       CASE WHEN u.user_id IS NULL THEN 'missing_user'
            WHEN u.is_deleted = 1 THEN 'deleted_user'
            WHEN u.status <> 1 THEN 'inactive_user'
            WHEN r.role_id IS NULL THEN 'missing_role'
            WHEN r.is_enabled <> 1 THEN 'disabled_role' END AS reason
FROM pl_user_role_rel g
LEFT JOIN pl_userinfo u ON u.user_id = g.user_id
LEFT JOIN pl_roles r ON r.role_id = g.role_id
WHERE g.is_deleted = 0 AND (u.user_id IS NULL OR u.is_deleted = 1 OR u.status <> 1
      OR r.role_id IS NULL OR r.is_enabled <> 1)
"""
