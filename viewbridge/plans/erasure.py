"""Erasing deleted users' personal data from the application database's tables.

The sources stay as they are; the job writes cleaned copies of five tables
and makes them current together, so no reader ever joins a cleaned table to
one that still names an erased user. Earlier versions of the set still hold
the erased data until retention removes their folders.

The ids of erased users travel as one narrow column. Adaptive execution
broadcasts them while they are small and otherwise joins by user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewbridge.session import work_dir
from viewbridge.sources.lake import read_tables
from viewbridge.sources.tables import publish_table_set, read_table_set

TABLE_SET = "without_erased_users"
#: Rows that belong to an erased user, by the column that names the owner, are removed.
REMOVED_BY = {"pl_userinfo": "user_id", "pl_openaccount": "user_id", "pl_user_role_rel": "user_id"}
#: In rows that stay, the reference to an erased user becomes null, and so does what else tells of them.
CLEARED_BY = {"pl_organization": "manager_user_id", "pl_user_role_rel": "granted_by", "t_useractionlog": "user_id"}
CLEARED_VALUES = {"t_useractionlog": {"session_id": None, "detail": None, "client_ip": "unknown"}}
ERASED_TABLES = ("pl_userinfo", "pl_openaccount", "pl_user_role_rel", "pl_organization", "t_useractionlog")
LOG_FOLDERS = {"t_useractionlog": ["_logged_date"]}


def erased_users(users: DataFrame) -> DataFrame:
    """The ids of deleted users, each once: erased_id."""
    return users.filter("is_deleted = 1 AND user_id IS NOT NULL").select(F.col("user_id").alias("erased_id")).distinct()


def without_users(name: str, df: DataFrame, erased: DataFrame) -> DataFrame:
    """The table without rows of erased users and without references to them, its columns and types unchanged."""
    columns = df.columns
    if owner := REMOVED_BY.get(name):
        df = df.join(erased, F.col(owner) == F.col("erased_id"), "left_anti")
    if reference := CLEARED_BY.get(name):
        values = {reference: None} | CLEARED_VALUES.get(name, {})
        hit = F.col("erased_id").isNotNull()
        df = df.join(erased, F.col(reference) == F.col("erased_id"), "left").select(*[
            F.when(hit, F.lit(values[c])).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in columns])
    return df


def rows_naming(name: str, df: DataFrame, erased: DataFrame, column: str) -> int:
    """How many rows of the table name an erased user in ``column``; only reference columns are read."""
    if (owner := REMOVED_BY.get(name)) and owner != column:
        df = df.join(erased, F.col(owner) == F.col("erased_id"), "left_anti")
    return df.select(column).join(erased, F.col(column) == F.col("erased_id"), "left_semi").count()


def erase_deleted_users(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Publish copies of ``tables`` without deleted users' data and report what changed, one row per table.

    ``tables`` holds the five tables by name. remaining_rows counts, in the
    written copies, rows that still name an erased user: 0 unless the
    sources changed while the job read them.
    """
    spark = tables["pl_userinfo"].sparkSession
    erased = erased_users(tables["pl_userinfo"])
    cleaned = {name: without_users(name, tables[name], erased) for name in ERASED_TABLES}
    log = cleaned["t_useractionlog"]
    cleaned["t_useractionlog"] = (log.withColumn("_logged_date", F.to_date("logged_at")).hint("rebalance", "_logged_date"))
    publish_table_set(cleaned, target, TABLE_SET, LOG_FOLDERS)
    report = []
    for name, written in read_table_set(spark, target, TABLE_SET).items():
        before, after = tables[name].count(), written.count()
        cleared = rows_naming(name, tables[name], erased, CLEARED_BY[name]) if name in CLEARED_BY else 0
        references = {REMOVED_BY.get(name), CLEARED_BY.get(name)} - {None}
        remaining = sum(rows_naming(name, written, erased, column) for column in references)
        report.append((name, before, before - after, cleared, remaining))
    return spark.createDataFrame(report, "table_name string, source_rows long, removed_rows long, cleared_rows long, "
                                         "remaining_rows long")


def deleted_user_erasure_job(spark: SparkSession, root: str) -> DataFrame:
    return erase_deleted_users(read_tables(spark, root, ERASED_TABLES), work_dir(spark, "erasure"))


DELETED_USER_ERASURE_SQL = """
WITH gone AS (SELECT DISTINCT user_id FROM pl_userinfo WHERE is_deleted = 1)
SELECT 'pl_userinfo' AS table_name, count(*) AS source_rows,
       count(*) FILTER (user_id IN (FROM gone)) AS removed_rows, 0 AS cleared_rows, 0 AS remaining_rows FROM pl_userinfo
UNION ALL SELECT 'pl_openaccount', count(*), count(*) FILTER (user_id IN (FROM gone)), 0, 0 FROM pl_openaccount
UNION ALL SELECT 'pl_user_role_rel', count(*), count(*) FILTER (user_id IN (FROM gone)),
       count(*) FILTER ((user_id IN (FROM gone)) IS NOT TRUE AND granted_by IN (FROM gone)), 0 FROM pl_user_role_rel
UNION ALL SELECT 'pl_organization', count(*), 0, count(*) FILTER (manager_user_id IN (FROM gone)), 0 FROM pl_organization
UNION ALL SELECT 't_useractionlog', count(*), 0, count(*) FILTER (user_id IN (FROM gone)), 0 FROM t_useractionlog
"""
