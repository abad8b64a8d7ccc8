"""Third-party account reports over ``pl_openaccount``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewbridge.operators.actions import normalized_code
from viewbridge.operators.timecols import month_start
from viewbridge.plans.common import table

LAST_REPORTED_MONTH = "2025-12-01"


def _accounts(df: DataFrame) -> DataFrame:
    return df.withColumn("provider", normalized_code("provider")).withColumn(
        "bound", F.col("unbind_at").isNull())


def open_account_provider_summary(accounts: DataFrame) -> DataFrame:
    a = _accounts(accounts)
    mismatch = (((F.col("status") == 1) & F.col("unbind_at").isNotNull())
                | ((F.col("status") == 0) & F.col("unbind_at").isNull()))
    return a.groupBy("provider").agg(
        F.count(F.when(F.col("bound"), 1)).alias("bound_accounts"),
        F.count(F.when(~F.col("bound"), 1)).alias("unbound_accounts"),
        F.countDistinct(F.when(F.col("bound"), F.col("user_id"))).alias("bound_users"),
        F.count(F.when(mismatch, 1)).alias("status_mismatch"))


def open_account_provider_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return open_account_provider_summary(table(spark, root, "pl_openaccount"))


def multi_binding_users(accounts: DataFrame) -> DataFrame:
    a = _accounts(accounts).filter(F.col("bound") & F.col("user_id").isNotNull())
    out = a.groupBy("user_id", "provider").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sort_array(F.collect_list("account_id")).alias("account_ids"))
    return out.filter(F.col("accounts") >= 2)


def multi_binding_users_job(spark: SparkSession, root: str) -> DataFrame:
    return multi_binding_users(table(spark, root, "pl_openaccount"))


def open_id_collisions(accounts: DataFrame) -> DataFrame:
    a = _accounts(accounts)
    out = a.groupBy("open_id").agg(
        F.sort_array(F.collect_set("user_id")).alias("user_ids"),
        F.sort_array(F.collect_set("provider")).alias("providers"),
        F.count(F.lit(1)).alias("rows"))
    return out.filter(F.size("user_ids") >= 2)


def open_id_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    return open_id_collisions(table(spark, root, "pl_openaccount"))


def account_binding_trend(accounts: DataFrame, last_month: str = LAST_REPORTED_MONTH) -> DataFrame:
    """Monthly binds, unbinds and accounts still bound at month end, per provider.

    An account is bound at the end of month m when it was bound before the
    next month starts and not unbound before then. Summed over accounts
    that is (binds up to m) minus (accounts whose later of bind and unbind
    falls up to m), so the month-end count is a difference of two running
    sums over a per-(provider, month) table.
    """
    a = _accounts(accounts)
    binds = a.groupBy("provider", month_start(F.to_date("bind_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("binds"))
    unbinds = (a.filter(F.col("unbind_at").isNotNull())
               .groupBy("provider", month_start(F.to_date("unbind_at")).alias("month"))
               .agg(F.count(F.lit(1)).alias("unbinds")))
    ends = (a.filter(F.col("unbind_at").isNotNull())
            .groupBy("provider",
                     month_start(F.to_date(F.greatest("bind_at", "unbind_at"))).alias("month"))
            .agg(F.count(F.lit(1)).alias("ends")))
    providers = a.groupBy("provider").agg(
        month_start(F.to_date(F.min("bind_at"))).alias("first_month"))
    # One row per provider (a handful), so one window over all of them is cheap.
    grid = (providers
            .withColumn("first_month", F.min("first_month").over(Window.partitionBy()))
            .select("provider", F.explode(F.sequence(
                "first_month", F.lit(last_month).cast("date"),
                F.expr("INTERVAL 1 MONTH"))).alias("month")))
    # Months before the grid only matter through the running sums; the grid
    # starts at the earliest bind, so nothing precedes it.
    t = (grid.join(binds, ["provider", "month"], "left")
         .join(unbinds, ["provider", "month"], "left")
         .join(ends, ["provider", "month"], "left")
         .fillna(0, ["binds", "unbinds", "ends"]))
    w = (Window.partitionBy("provider").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    t = t.withColumn("bound_at_end", F.sum("binds").over(w) - F.sum("ends").over(w))
    return t.select("month", "provider", F.col("binds").cast("bigint"),
                    F.col("unbinds").cast("bigint"), F.col("bound_at_end").cast("bigint"))


def account_binding_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return account_binding_trend(table(spark, root, "pl_openaccount"))


# Reference SQL (DuckDB dialect) for the account reports.
OPEN_ACCOUNT_PROVIDER_SUMMARY_SQL = """
SELECT lower(trim(provider)) AS provider,
       count(*) FILTER (WHERE unbind_at IS NULL) AS bound_accounts,
       count(*) FILTER (WHERE unbind_at IS NOT NULL) AS unbound_accounts,
       count(DISTINCT user_id) FILTER (WHERE unbind_at IS NULL) AS bound_users,
       count(*) FILTER (WHERE (status = 1 AND unbind_at IS NOT NULL)
                           OR (status = 0 AND unbind_at IS NULL)) AS status_mismatch
FROM pl_openaccount GROUP BY 1
"""

MULTI_BINDING_USERS_SQL = """
SELECT user_id, lower(trim(provider)) AS provider, count(*) AS accounts,
       list_sort(list(account_id)) AS account_ids
FROM pl_openaccount WHERE unbind_at IS NULL AND user_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
"""

OPEN_ID_COLLISIONS_SQL = """
SELECT open_id, list_sort(list(DISTINCT user_id) FILTER (WHERE user_id IS NOT NULL)) AS user_ids,
       list_sort(list(DISTINCT lower(trim(provider)))) AS providers, count(*) AS rows
FROM pl_openaccount GROUP BY 1 HAVING count(DISTINCT user_id) >= 2
"""

ACCOUNT_BINDING_TREND_SQL = """
WITH a AS (SELECT lower(trim(provider)) AS provider, bind_at, unbind_at FROM pl_openaccount),
months AS (SELECT CAST(m AS DATE) AS month FROM (
  SELECT unnest(generate_series(date_trunc('month', (SELECT min(bind_at) FROM a)),
                                TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS m)),
grid AS (SELECT p.provider, m.month FROM (SELECT DISTINCT provider FROM a) p, months m)
SELECT g.month, g.provider,
  (SELECT count(*) FROM a WHERE a.provider = g.provider
     AND CAST(date_trunc('month', a.bind_at) AS DATE) = g.month) AS binds,
  (SELECT count(*) FROM a WHERE a.provider = g.provider
     AND CAST(date_trunc('month', a.unbind_at) AS DATE) = g.month) AS unbinds,
  (SELECT count(*) FROM a WHERE a.provider = g.provider
     AND a.bind_at < g.month + INTERVAL 1 MONTH
     AND (a.unbind_at IS NULL OR a.unbind_at >= g.month + INTERVAL 1 MONTH)) AS bound_at_end
FROM grid g
"""
