"""Plan shapes that matter at scale: pushdown, pruning, partial limits, no Python."""

from pyspark.sql import functions as F

from frames import data_dir
from viewbridge.operators.actions import canonical_actions
from viewbridge.plans import activity
from viewbridge.sources.lake import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_columns_reach_the_scan(spark):
    log = read_table(spark, data_dir("sf0.01"), "t_useractionlog")
    df = log.filter(F.col("logged_at") >= F.lit("2025-01-01").cast("timestamp_ntz")).select("action_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(logged_at), GreaterThanOrEqual(logged_at" in plan
    assert "ReadSchema: struct<action_id:bigint,logged_at:timestamp_ntz>" in plan


def _scan_columns(plan: str) -> set[str]:
    cols = plan.split("FileScan parquet [")[1].split("]")[0]
    return {c.split("#")[0] for c in cols.split(",")}


def test_dedup_is_a_partial_group_limit_and_prunes_columns(spark):
    log = read_table(spark, data_dir("sf0.01"), "t_useractionlog")
    plan = _plan(canonical_actions(log, "user_id").groupBy("event_date").count())
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert _scan_columns(plan) == {"action_id", "logged_at", "action_ts", "action_type", "user_id"}


def test_daily_report_reads_only_what_it_needs(spark):
    plan = _plan(activity.daily_active_users_job(spark, data_dir("sf0.01")))
    assert "detail" not in _scan_columns(plan)
