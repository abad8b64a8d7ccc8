"""Data quality jobs: column profiles, dangling references, row validation and log dedup."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewbridge.operators.actions import COPY_ORDER_SQL, LOG_COLUMNS, dedup_with_copies
from viewbridge.operators.timecols import ntz
from viewbridge.plans.search import is_json_object, parsed_detail
from viewbridge.plans.common import table
from viewbridge.sources.tables import publish_table, read_published
from viewbridge.sources.lake import PLATFORM_TABLES


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every column, plus repeated rows.

    Each column gets its own single-column aggregation: the columnar scan
    reads just that column, and its distinct values are combined map-side
    before the shuffle. (One aggregation over all columns would expand every
    row once per column.) The union runs as one job, so the per-column
    stages run side by side. Repeated rows come from one distinct count over
    whole rows, joined to the per-column rows by table name.
    """
    table = F.lit(name.lower()).alias("table_name")
    parts = [df.agg(table, F.lit(c.lower()).alias("column_name"),
                    F.count(F.lit(1)).alias("rows"),
                    (F.count(F.lit(1)) - F.count(F.col(c))).alias("nulls"),
                    F.countDistinct(F.col(c)).alias("distinct_values"))
             for c in df.columns]
    per_column = reduce(DataFrame.unionByName, parts)
    rows = df.agg(table, F.count(F.lit(1)).alias("_all"))
    distinct_rows = df.distinct().agg(table, F.count(F.lit(1)).alias("_distinct"))
    repeated = rows.join(distinct_rows, "table_name").select(
        "table_name", (F.col("_all") - F.col("_distinct")).alias("repeated_rows"))
    return per_column.join(F.broadcast(repeated), "table_name").select(
        "table_name", "column_name", "rows", "nulls", "distinct_values", "repeated_rows")


def table_quality_profile(frames: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile_table(n, df) for n, df in frames.items()])


def table_quality_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return table_quality_profile({t: table(spark, root, t) for t in PLATFORM_TABLES})


# Reference columns and the key each one points at.
REFERENCES = (
    ("pl_openaccount", "user_id", "pl_userinfo", "user_id"),
    ("pl_user_role_rel", "user_id", "pl_userinfo", "user_id"),
    ("pl_user_role_rel", "granted_by", "pl_userinfo", "user_id"),
    ("pl_organization", "manager_user_id", "pl_userinfo", "user_id"),
    ("t_useractionlog", "user_id", "pl_userinfo", "user_id"),
    ("pl_userinfo", "org_id", "pl_organization", "org_id"),
    ("pl_organization", "parent_org_id", "pl_organization", "org_id"),
    ("pl_user_role_rel", "org_id", "pl_organization", "org_id"),
    ("t_useractionlog", "org_id", "pl_organization", "org_id"),
    ("pl_user_role_rel", "role_id", "pl_roles", "role_id"),
)


def dangling_references(frames: dict[str, DataFrame], table_name: str, column: str,
                        target: str, key: str) -> DataFrame:
    """Counts for one reference column. Values are first counted per distinct value, so a
    hot value crosses the join with the target keys as one row."""
    values = (frames[table_name].filter(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
    keys = frames[target].select(F.col(key).alias("_v")).distinct().withColumn("_found", F.lit(True))
    missing = F.col("_found").isNull()
    return (values.join(keys, "_v", "left")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("ref_rows"),
                 F.coalesce(F.sum(F.when(missing, F.col("_n"))), F.lit(0)).alias("missing_rows"),
                 F.count(F.when(missing, 1)).alias("missing_values"))
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col("ref_rows").cast("bigint"), F.col("missing_rows").cast("bigint"),
                    F.col("missing_values").cast("bigint")))


def orphan_reference_report(frames: dict[str, DataFrame]) -> DataFrame:
    parts = [dangling_references(frames, *ref) for ref in REFERENCES]
    return reduce(DataFrame.unionByName, parts)


def orphan_reference_report_job(spark: SparkSession, root: str) -> DataFrame:
    names = {r[0] for r in REFERENCES} | {r[2] for r in REFERENCES}
    return orphan_reference_report({t: table(spark, root, t) for t in names})


# Column names and types the action log must have.
LOG_SCHEMA = T.StructType([
    T.StructField("action_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("org_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("action_type", T.StringType()),
    T.StructField("module", T.StringType()),
    T.StructField("action_ts", T.TimestampNTZType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("client_ip", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("app_version", T.StringType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("action_value", T.DoubleType()),
    T.StructField("detail", T.StringType()),
])


class SchemaMismatch(ValueError):
    """The input's column names or types differ from the expected schema."""


def check_schema(df: DataFrame, expected: T.StructType = LOG_SCHEMA) -> None:
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        raise SchemaMismatch(f"expected columns {want}, found {got}")


def validation_reason():
    ts = F.col("action_ts")
    too_late = ts > F.timestamp_add("DAY", F.lit(1), F.col("logged_at"))
    bad_detail = F.col("detail").isNotNull() & ~is_json_object(parsed_detail())
    return (F.when(ts.isNull(), F.lit("missing_action_ts"))
            .when((ts < ntz("2024-01-01 00:00:00")) | too_late, F.lit("bad_action_ts"))
            .when(bad_detail, F.lit("bad_detail"))
            .when(F.col("duration_ms") < 0, F.lit("negative_duration")))


def action_log_validation(log: DataFrame) -> DataFrame:
    """Every log row with ``valid`` and the first failing rule; fails on a schema mismatch."""
    check_schema(log)
    flagged = log.withColumn("reason", validation_reason())
    return flagged.withColumn("valid", F.col("reason").isNull())


def write_validated(log: DataFrame, root: str, name: str = "t_useractionlog_checked") -> DataFrame:
    """Publish the checked log in one pass: clean rows under ``valid=true``, quarantined rows
    (with their reason) under ``valid=false``; returns (action_id, logged_at, valid, reason)."""
    flagged = action_log_validation(log)
    path = publish_table(flagged, root, name, partition_by=["valid"])
    back = log.sparkSession.read.parquet(path)
    return back.select("action_id", "logged_at", F.col("valid").cast("boolean").alias("valid"), "reason")


def clean_rows(spark: SparkSession, root: str, name: str = "t_useractionlog_checked") -> DataFrame:
    """The valid rows of the latest checked log."""
    return read_published(spark, root, name).filter(F.col("valid").cast("boolean")).drop("valid", "reason")


def quarantined_rows(spark: SparkSession, root: str, name: str = "t_useractionlog_checked") -> DataFrame:
    """The rows that failed a rule, with the reason."""
    return read_published(spark, root, name).filter(~F.col("valid").cast("boolean")).drop("valid")


def action_log_dedup(log: DataFrame) -> DataFrame:
    return dedup_with_copies(log).select(*LOG_COLUMNS, F.col("copies").cast("bigint"))


def write_deduplicated_log(log: DataFrame, root: str, name: str = "t_useractionlog_dedup") -> DataFrame:
    """Publish the deduplicated log as a new version of table ``name`` under ``root``."""
    publish_table(action_log_dedup(log), root, name)
    return read_published(log.sparkSession, root, name)


# Reference SQL (DuckDB dialect).
ORPHAN_REFERENCE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS ref_rows,
       count(*) FILTER (WHERE {c} NOT IN (SELECT {k} FROM {tt} WHERE {k} IS NOT NULL)) AS missing_rows,
       count(DISTINCT {c}) FILTER (WHERE {c} NOT IN (SELECT {k} FROM {tt} WHERE {k} IS NOT NULL))
         AS missing_values
FROM {t} WHERE {c} IS NOT NULL"""
    for t, c, tt, k in REFERENCES)

ACTION_LOG_DEDUP_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY """ + COPY_ORDER_SQL + """) AS rn,
                  count(*) OVER (PARTITION BY action_id) AS copies
           FROM t_useractionlog)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""
