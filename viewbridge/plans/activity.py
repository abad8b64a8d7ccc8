"""Activity reports over the action log.

All of them count canonical actions (see ``viewbridge.operators.actions``):
one per ``action_id`` with its trusted event time. Aggregations use
Spark's partial (map-side) aggregation, so hot users and hot addresses are
combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewbridge.operators.actions import (
    ACTION_SPAN_END, ACTION_SPAN_START, CANONICAL_ACTIONS_SQL, canonical_actions,
    plausible_action_ts)
from viewbridge.operators.timecols import micros, month_start, week_monday
from viewbridge.functions.text import client_address
from viewbridge.plans.common import fixed_dimension, log_table, table

SPAN_FIRST_DAY = ACTION_SPAN_START[:10]
SPAN_LAST_DAY = "2025-12-31"


def _calendar_span(calendar: DataFrame, first: str = SPAN_FIRST_DAY,
                   last: str = SPAN_LAST_DAY) -> DataFrame:
    return calendar.filter(F.col("cal_date").between(F.lit(first).cast("date"),
                                                     F.lit(last).cast("date")))


def daily_active_users(log: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per event date: distinct actions, distinct users and the calendar's workday flag."""
    acts = canonical_actions(log, "user_id")
    daily = (acts.groupBy(F.col("event_date").alias("cal_date"))
             .agg(F.count(F.lit(1)).alias("actions"),
                  F.countDistinct("user_id").alias("active_users")))
    cal = fixed_dimension(calendar.select("cal_date", "is_workday"))
    return daily.join(cal, "cal_date", "left").select(
        "cal_date", "actions", "active_users", "is_workday")


def daily_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_users(log_table(spark, root), table(spark, root, "dict_calendar"))


def action_type_daily_counts(log: DataFrame) -> DataFrame:
    acts = canonical_actions(log, "user_id")
    return (acts.groupBy(F.col("event_date").alias("cal_date"),
                         F.col("action_kind").alias("action_type"))
            .agg(F.count(F.lit(1)).alias("actions"), F.countDistinct("user_id").alias("users")))


def action_type_daily_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return action_type_daily_counts(log_table(spark, root))


def action_value_by_module_monthly(log: DataFrame) -> DataFrame:
    acts = canonical_actions(log, "module", "action_value")
    out = (acts.groupBy(month_start("event_date").alias("month"), "module")
           .agg(F.count(F.lit(1)).alias("actions"),
                F.count("action_value").alias("valued_actions"),
                F.sum("action_value").alias("total_value")))
    return out.withColumn(
        "avg_value",
        F.when(F.col("valued_actions") > 0, F.col("total_value") / F.col("valued_actions")))


def action_value_by_module_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return action_value_by_module_monthly(log_table(spark, root))


def monthly_active_users_by_org(log: DataFrame) -> DataFrame:
    acts = canonical_actions(log, "user_id", "org_id")
    return (acts.groupBy(month_start("event_date").alias("month"), "org_id")
            .agg(F.countDistinct("user_id").alias("active_users"),
                 F.count(F.lit(1)).alias("actions")))


def monthly_active_users_by_org_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_active_users_by_org(log_table(spark, root))


def hourly_weekday_activity(log: DataFrame) -> DataFrame:
    acts = canonical_actions(log, "user_id")
    # Spark's dayofweek is 1 = Sunday .. 7 = Saturday; shift to ISO 1 = Monday.
    dow = ((F.dayofweek("event_ts") + 5) % 7 + 1).cast("int")
    return (acts.groupBy(dow.alias("day_of_week"), F.hour("event_ts").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("actions"), F.countDistinct("user_id").alias("users")))


def hourly_weekday_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_weekday_activity(log_table(spark, root))


def user_first_last_seen(log: DataFrame) -> DataFrame:
    acts = canonical_actions(log, "user_id").filter(F.col("user_id").isNotNull())
    return (acts.groupBy("user_id")
            .agg(F.min("event_ts").alias("first_event_ts"),
                 F.max("event_ts").alias("last_event_ts"),
                 F.count(F.lit(1)).alias("actions"),
                 F.countDistinct("event_date").alias("active_days")))


def user_first_last_seen_job(spark: SparkSession, root: str) -> DataFrame:
    return user_first_last_seen(log_table(spark, root))


def top_users_by_actions(log: DataFrame, top_n: int = 10) -> DataFrame:
    """Per month the ``top_n`` users by actions (ties broken by smaller user_id).

    The ``rank <= top_n`` filter over a row_number window becomes a partial
    group limit before the shuffle, so each map task ships at most
    ``top_n`` users per month.
    """
    acts = canonical_actions(log, "user_id").filter(F.col("user_id").isNotNull())
    per_user = (acts.groupBy(month_start("event_date").alias("month"), "user_id")
                .agg(F.count(F.lit(1)).alias("actions")))
    w = Window.partitionBy("month").orderBy(F.col("actions").desc(), F.col("user_id").asc())
    return (per_user.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= top_n)
            .select("month", F.col("rank").cast("int").alias("rank"), "user_id", "actions"))


def top_users_by_actions_job(spark: SparkSession, root: str) -> DataFrame:
    return top_users_by_actions(log_table(spark, root))


def org_month_over_month(log: DataFrame) -> DataFrame:
    """Actions per (org, month) with the previous calendar month's count and growth.

    The previous month comes from a ``lag`` over the org's own months (at
    most one row per month, so no org is a hot partition); it counts only
    when that row is exactly one month earlier.
    """
    acts = canonical_actions(log, "org_id").filter(F.col("org_id").isNotNull())
    cur = (acts.groupBy("org_id", month_start("event_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("actions")))
    w = Window.partitionBy("org_id").orderBy("month")
    prev_is_last_month = F.lag("month").over(w) == F.add_months("month", -1)
    out = cur.withColumn(
        "prev_actions",
        F.when(prev_is_last_month, F.lag("actions").over(w)).otherwise(F.lit(0)).cast("bigint"))
    return out.withColumn(
        "growth",
        F.when(F.col("prev_actions") > 0,
               (F.col("actions") - F.col("prev_actions")) / F.col("prev_actions")))


def org_month_over_month_job(spark: SparkSession, root: str) -> DataFrame:
    return org_month_over_month(log_table(spark, root))


def activity_cube(log: DataFrame) -> DataFrame:
    """Actions and users over all eight grouping sets of (device, action type, module).

    ``level`` is Spark's grouping id: bit 4 device, 2 action type, 1 module
    set when that column is rolled up.

    Actions are first counted per user and combination. A user then counts in
    the first of their rows with the same values of a grouping set: sorted
    three ways, every set is a prefix of one order. Only sums are left for the
    cube, so no table of users is kept per grouping set.
    """
    columns = ["device", "action_type", "module"]
    rows = (canonical_actions(log, "user_id", "device", "module")
            .groupBy("user_id", "device", F.col("action_kind").alias("action_type"), "module")
            .agg(F.count(F.lit(1)).alias("n")))
    users = F.lit(0)
    for start in range(3):
        order = columns[start:] + columns[:start]
        by_user = Window.partitionBy("user_id").orderBy(*order)
        for length in ((0, 1, 2, 3) if start == 0 else (1, 2)):
            values = F.struct(F.lit(1).alias("row"), *order[:length])
            name = f"first_{start}{length}"
            rows = rows.withColumn(name, F.col("user_id").isNotNull() & ~F.lag(values).over(by_user).eqNullSafe(values))
            level = sum(4 >> columns.index(c) for c in order[length:])
            users = F.when(F.grouping_id() == level, F.count_if(name)).otherwise(users)
    return (rows.cube(*columns)
            .agg(F.grouping_id().cast("int").alias("level"), F.sum("n").alias("actions"),
                 users.cast("bigint").alias("users"))
            .select("level", *columns, "actions", "users"))


def activity_cube_job(spark: SparkSession, root: str) -> DataFrame:
    return activity_cube(log_table(spark, root))


def app_version_adoption(log: DataFrame) -> DataFrame:
    """Users per (week, version) and their share of the week's users.

    Both counts come from one set of distinct (week, version, user) triples.
    """
    acts = (canonical_actions(log, "user_id", "app_version")
            .filter(F.col("user_id").isNotNull() & F.col("app_version").isNotNull()))
    triples = acts.select(week_monday("event_date").alias("week"), "app_version", "user_id").distinct()
    per_version = triples.groupBy("week", "app_version").agg(F.count(F.lit(1)).alias("users"))
    per_week = triples.groupBy("week").agg(F.countDistinct("user_id").alias("week_users"))
    return (per_version.join(per_week, "week")
            .withColumn("share", F.col("users") / F.col("week_users"))
            .select("week", "app_version", "users", "share"))


def app_version_adoption_job(spark: SparkSession, root: str) -> DataFrame:
    return app_version_adoption(log_table(spark, root))


def late_arrival_report(log: DataFrame, late_after_hours: float = 1.0) -> DataFrame:
    acts = canonical_actions(log, "action_ts").filter(
        plausible_action_ts() & (F.col("action_ts") <= F.col("logged_at")))
    delay_us = micros("logged_at") - micros("action_ts")
    late_us = int(late_after_hours * 3600 * 1_000_000)
    return (acts.groupBy(F.to_date("action_ts").alias("cal_date"))
            .agg(F.count(F.lit(1)).alias("actions"),
                 F.count(F.when(delay_us > late_us, 1)).alias("late_actions"),
                 (F.max(delay_us) / F.lit(3600.0 * 1_000_000)).alias("max_delay_hours")))


def late_arrival_report_job(spark: SparkSession, root: str) -> DataFrame:
    return late_arrival_report(log_table(spark, root))


def shared_ip_users(log: DataFrame, min_users: int = 5) -> DataFrame:
    acts = (canonical_actions(log, "user_id", "client_ip")
            .withColumn("client_ip", client_address("client_ip"))
            .filter(F.col("client_ip") != "unknown"))
    out = (acts.groupBy(F.col("event_date").alias("cal_date"), "client_ip")
           .agg(F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("actions")))
    return out.filter(F.col("users") >= min_users)


def shared_ip_users_job(spark: SparkSession, root: str) -> DataFrame:
    return shared_ip_users(log_table(spark, root))


def rolling_7day_active_users(log: DataFrame, calendar: DataFrame, days: int = 7) -> DataFrame:
    """Distinct users per day and over the trailing ``days`` days, for every day of the span.

    Each distinct (user, day) pair is fanned out to the ``days`` dates whose
    window covers it, then counted per date: a fixed fan-out, exact, and
    aggregated map-side before the shuffle.
    """
    acts = canonical_actions(log, "user_id").filter(F.col("user_id").isNotNull())
    user_days = acts.select("user_id", "event_date").distinct()
    fanned = user_days.select(
        "user_id",
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"),
        "event_date",
    ).select("user_id", F.date_add("event_date", F.col("_k")).alias("cal_date"),
             (F.col("_k") == 0).alias("_same_day"))
    counts = (fanned.groupBy("cal_date")
              .agg(F.count(F.when(F.col("_same_day"), 1)).alias("users_1d"),
                   F.countDistinct("user_id").alias("users_7d")))
    span = fixed_dimension(_calendar_span(calendar).select("cal_date"))
    return (span.join(counts, "cal_date", "left")
            .select("cal_date",
                    F.coalesce("users_1d", F.lit(0)).cast("bigint").alias("users_1d"),
                    F.coalesce("users_7d", F.lit(0)).cast("bigint").alias("users_7d")))


def rolling_7day_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    return rolling_7day_active_users(log_table(spark, root), table(spark, root, "dict_calendar"))


def weekly_retention_cohorts(log: DataFrame, weeks: int = 12) -> DataFrame:
    """Users by the week of their first action, and how many return in each later week.

    Work runs on distinct (user, week) pairs: a user's cohort is the minimum
    over the user's own weeks (at most one row per week, so a busy account
    is no hot partition), and offset 0 of every cohort counts its size.
    """
    acts = canonical_actions(log, "user_id").filter(F.col("user_id").isNotNull())
    user_weeks = acts.select("user_id", week_monday("event_date").alias("week")).distinct()
    w = Window.partitionBy("user_id")
    offsets = (user_weeks.withColumn("cohort_week", F.min("week").over(w))
               .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
               .filter(F.col("week_offset") <= weeks))
    retained = offsets.groupBy("cohort_week", "week_offset").agg(
        F.count(F.lit(1)).alias("retained_users"))
    sizes = retained.filter(F.col("week_offset") == 0).select(
        "cohort_week", F.col("retained_users").alias("cohort_size"))
    grid = (sizes.select("cohort_week", "cohort_size",
                         F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("week_offset"))
            .filter(F.date_add("cohort_week", F.col("week_offset") * 7)
                    < F.lit(ACTION_SPAN_END[:10]).cast("date")))
    return (grid.join(retained, ["cohort_week", "week_offset"], "left")
            .select("cohort_week", F.col("week_offset").cast("int"), "cohort_size",
                    F.coalesce("retained_users", F.lit(0)).cast("bigint").alias("retained_users"))
            .withColumn("retention_rate", F.col("retained_users") / F.col("cohort_size")))


def weekly_retention_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_retention_cohorts(log_table(spark, root))


def workday_holiday_activity(log: DataFrame, calendar: DataFrame) -> DataFrame:
    span = fixed_dimension(_calendar_span(calendar).select("cal_date", "is_workday", "holiday_name"))
    acts = canonical_actions(log, "action_ts")
    per_day = acts.groupBy(F.col("event_date").alias("cal_date")).agg(
        F.count(F.lit(1)).alias("day_actions"))
    joined = span.join(per_day, "cal_date", "left")
    out = (joined.groupBy("is_workday", "holiday_name")
           .agg(F.count(F.lit(1)).alias("days"),
                F.coalesce(F.sum("day_actions"), F.lit(0)).cast("bigint").alias("actions")))
    return out.withColumn("actions_per_day", F.col("actions") / F.col("days"))


def workday_holiday_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return workday_holiday_activity(log_table(spark, root), table(spark, root, "dict_calendar"))


def approx_daily_distinct_users(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct users per day, estimated with one HyperLogLog sketch of 2**lg_k registers a day."""
    acts = canonical_actions(log, "user_id").filter(F.col("user_id").isNotNull())
    sketch = F.hll_sketch_agg("user_id", F.lit(lg_k))
    return (acts.groupBy(F.col("event_date").alias("cal_date"))
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_users")))


def approx_daily_distinct_users_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_distinct_users(log_table(spark, root))


def approx_duration_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of duration per action type with rank error ~1/accuracy."""
    acts = canonical_actions(log, "duration_ms").filter(F.col("duration_ms") >= 0)
    q = F.percentile_approx(F.col("duration_ms").cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = acts.groupBy(F.col("action_kind").alias("action_type")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("action_type", "n",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_duration_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_duration_quantiles(log_table(spark, root))


# Reference SQL (DuckDB dialect) stating what each report returns; the
# tests compare the Spark jobs with these over the same tables.
_A = CANONICAL_ACTIONS_SQL

DAILY_ACTIVE_USERS_SQL = _A + """
SELECT a.event_date AS cal_date, count(*) AS actions, count(DISTINCT a.user_id) AS active_users,
       c.is_workday
FROM acts a LEFT JOIN dict_calendar c ON c.cal_date = a.event_date
GROUP BY a.event_date, c.is_workday
"""

ACTION_TYPE_DAILY_COUNTS_SQL = _A + """
SELECT event_date AS cal_date, action_kind AS action_type, count(*) AS actions,
       count(DISTINCT user_id) AS users
FROM acts GROUP BY 1, 2
"""

ACTION_VALUE_BY_MODULE_MONTHLY_SQL = _A + """
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, module, count(*) AS actions,
       count(action_value) AS valued_actions, sum(action_value) AS total_value,
       sum(action_value) / count(action_value) AS avg_value
FROM acts GROUP BY 1, 2
"""

MONTHLY_ACTIVE_USERS_BY_ORG_SQL = _A + """
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, org_id,
       count(DISTINCT user_id) AS active_users, count(*) AS actions
FROM acts GROUP BY 1, 2
"""

HOURLY_WEEKDAY_ACTIVITY_SQL = _A + """
SELECT CAST(isodow(event_ts) AS INTEGER) AS day_of_week, CAST(hour(event_ts) AS INTEGER) AS hour,
       count(*) AS actions, count(DISTINCT user_id) AS users
FROM acts GROUP BY 1, 2
"""

USER_FIRST_LAST_SEEN_SQL = _A + """
SELECT user_id, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       count(*) AS actions, count(DISTINCT event_date) AS active_days
FROM acts WHERE user_id IS NOT NULL GROUP BY 1
"""

TOP_USERS_BY_ACTIONS_SQL = _A + """
, per_user AS (
  SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, user_id, count(*) AS actions
  FROM acts WHERE user_id IS NOT NULL GROUP BY 1, 2),
ranked_users AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY actions DESC, user_id) AS rnk
  FROM per_user)
SELECT month, CAST(rnk AS INTEGER) AS rank, user_id, actions FROM ranked_users WHERE rnk <= 10
"""

ORG_MONTH_OVER_MONTH_SQL = _A + """
, cur AS (
  SELECT org_id, CAST(date_trunc('month', event_date) AS DATE) AS month, count(*) AS actions
  FROM acts WHERE org_id IS NOT NULL GROUP BY 1, 2)
SELECT c.org_id, c.month, c.actions, coalesce(p.actions, 0) AS prev_actions,
       CASE WHEN coalesce(p.actions, 0) > 0
            THEN (c.actions - p.actions) / CAST(p.actions AS DOUBLE) END AS growth
FROM cur c LEFT JOIN cur p
  ON p.org_id = c.org_id AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
"""

ACTIVITY_CUBE_SQL = _A + """
SELECT CAST(grouping(device, action_kind, module) AS INTEGER) AS level,
       device, action_kind AS action_type, module,
       count(*) AS actions, count(DISTINCT user_id) AS users
FROM acts GROUP BY CUBE (device, action_kind, module)
"""

APP_VERSION_ADOPTION_SQL = _A + """
, a AS (SELECT CAST(date_trunc('week', event_date) AS DATE) AS week, app_version, user_id
        FROM acts WHERE user_id IS NOT NULL AND app_version IS NOT NULL),
w AS (SELECT week, count(DISTINCT user_id) AS n FROM a GROUP BY 1)
SELECT a.week, a.app_version, count(DISTINCT a.user_id) AS users,
       count(DISTINCT a.user_id) / CAST(max(w.n) AS DOUBLE) AS share
FROM a JOIN w ON w.week = a.week GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = _A + """
SELECT CAST(action_ts AS DATE) AS cal_date, count(*) AS actions,
       count(*) FILTER (WHERE logged_at > action_ts + INTERVAL 1 HOUR) AS late_actions,
       max(epoch_us(logged_at) - epoch_us(action_ts)) / 3600e6 AS max_delay_hours
FROM acts
WHERE action_ts >= TIMESTAMP '2024-01-01' AND action_ts < TIMESTAMP '2026-01-01'
  AND action_ts <= logged_at
GROUP BY 1
"""

SHARED_IP_USERS_SQL = _A + """
SELECT event_date AS cal_date, split_part(client_ip, ':', 1) AS client_ip,
       count(DISTINCT user_id) AS users, count(*) AS actions
FROM acts WHERE split_part(client_ip, ':', 1) <> 'unknown'
GROUP BY 1, 2 HAVING count(DISTINCT user_id) >= 5
"""

ROLLING_7DAY_ACTIVE_USERS_SQL = _A + """
, ud AS (SELECT DISTINCT user_id, event_date FROM acts WHERE user_id IS NOT NULL)
SELECT c.cal_date,
       count(DISTINCT ud.user_id) FILTER (WHERE ud.event_date = c.cal_date) AS users_1d,
       count(DISTINCT ud.user_id) AS users_7d
FROM dict_calendar c
LEFT JOIN ud ON ud.event_date BETWEEN c.cal_date - 6 AND c.cal_date
WHERE c.cal_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
GROUP BY c.cal_date
"""

WEEKLY_RETENTION_COHORTS_SQL = _A + """
, uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week
         FROM acts WHERE user_id IS NOT NULL),
coh AS (SELECT user_id, min(week) AS cohort_week FROM uw GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM coh GROUP BY 1),
grid AS (SELECT s.cohort_week, CAST(o.k AS INTEGER) AS week_offset, s.cohort_size
         FROM sizes s, range(0, 13) o(k)
         WHERE s.cohort_week + CAST(7 * o.k AS INTEGER) < DATE '2026-01-01'),
ret AS (SELECT coh.cohort_week, CAST((uw.week - coh.cohort_week) / 7 AS INTEGER) AS week_offset,
               count(DISTINCT uw.user_id) AS retained_users
        FROM uw JOIN coh USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_week, g.week_offset, g.cohort_size, coalesce(r.retained_users, 0) AS retained_users,
       coalesce(r.retained_users, 0) / CAST(g.cohort_size AS DOUBLE) AS retention_rate
FROM grid g LEFT JOIN ret r USING (cohort_week, week_offset)
"""

WORKDAY_HOLIDAY_ACTIVITY_SQL = _A + """
, per_day AS (SELECT event_date, count(*) AS n FROM acts GROUP BY 1)
SELECT c.is_workday, c.holiday_name, count(*) AS days, coalesce(sum(p.n), 0) AS actions,
       coalesce(sum(p.n), 0) / CAST(count(*) AS DOUBLE) AS actions_per_day
FROM dict_calendar c LEFT JOIN per_day p ON p.event_date = c.cal_date
WHERE c.cal_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
GROUP BY 1, 2
"""
