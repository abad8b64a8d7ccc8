"""Clean copies of all platform tables: resolved references, codes spelled alike, each action once.

The sources stay as they are. The eight copies become current in one step,
so no reader ever joins a cleaned table to an uncleaned one, and a job that
stops halfway leaves the previous set. What changed is counted while the
tables are written, without reading them again.

Keys travel as one narrow, distinct column. Adaptive execution broadcasts
them while they are small; beyond that it joins by key and splits hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from viewbridge.functions.text import nfkc
from viewbridge.operators.actions import WHITESPACE, earliest_copy, normalized_code
from viewbridge.session import work_dir
from viewbridge.sources.lake import PLATFORM_TABLES, read_tables
from viewbridge.sources.tables import publish_table_set

TABLE_SET = "clean_platform_tables"
USER, ORG, ROLE, POST = (("pl_userinfo", "user_id"), ("pl_organization", "org_id"), ("pl_roles", "role_id"),
                         ("pl_post", "post_code"))
#: References that become null where they name no row.
REFERENCES = {
    "pl_userinfo": {"org_id": ORG, "post_code": POST},
    "pl_organization": {"parent_org_id": ORG, "manager_user_id": USER},
    "pl_openaccount": {"user_id": USER},
    "t_useractionlog": {"user_id": USER, "org_id": ORG},
    "pl_post": {"parent_post_code": POST},
    "pl_user_role_rel": {"org_id": ORG, "granted_by": USER},
    "pl_roles": {"parent_role_id": ROLE},
}
#: References without which a row means nothing; it is removed.
REQUIRED = {"pl_user_role_rel": {"user_id": USER, "role_id": ROLE}}


def upper_code(col: Column | str) -> Column:
    """Trim surrounding white space and upper-case."""
    return F.upper(F.trim(col, F.lit(WHITESPACE)))


#: How codes are spelled. Upper-casing can undo the normal form of rare letters, hence the second one.
SPELLING = {
    "pl_userinfo": {"PLID": lambda: nfkc(upper_code(nfkc("PLID"))), "post_code": lambda: upper_code("post_code")},
    "pl_openaccount": {"provider": lambda: normalized_code("provider")},
    "t_useractionlog": {"action_type": lambda: normalized_code("action_type")},
}


def cleaned(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """The clean rows of a table and ``_changed``, which tells whether a row differs from its source row."""
    df, columns = tables[name], tables[name].columns

    def known(target: tuple[str, str]) -> DataFrame:
        table, key = target
        return tables[table].select(F.col(key).alias("_known")).filter("_known IS NOT NULL").distinct()

    if name == "t_useractionlog":
        df = earliest_copy(df)
    for column, target in REQUIRED.get(name, {}).items():
        df = df.join(known(target), F.col(column) == F.col("_known"), "left_semi")
    spelling, references = SPELLING.get(name, {}), REFERENCES.get(name, {})
    touched = sorted(spelling.keys() | references.keys())
    if not touched:
        return df.withColumn("_changed", F.lit(False))
    df = df.withColumn("_source", F.struct(*touched))
    df = df.withColumns({column: spelled() for column, spelled in spelling.items()})
    for column, target in references.items():
        df = df.join(known(target), F.col(column) == F.col("_known"), "left").withColumn(
            column, F.when(F.col("_known").isNotNull(), F.col(column))).drop("_known")
    if name == "pl_organization":
        df = df.withColumn("parent_org_id", F.when(F.col("parent_org_id") != F.col("org_id"), F.col("parent_org_id")))
    return df.select(*columns, (~F.col("_source").eqNullSafe(F.struct(*touched))).alias("_changed"))


def write_clean_tables(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Publish clean copies of the eight ``tables`` under ``target``; one row per table tells what changed.

    Null references stay null, but a grant without a user or role is removed.
    Repeated rows of other tables than the log stay. Cleaning clean tables
    removes and changes nothing.
    """
    frames, counts = {}, {}
    for name in PLATFORM_TABLES:
        counts[name] = Observation()
        frames[name] = cleaned(name, tables).observe(
            counts[name], F.count(F.lit(1)).alias("written"), F.count_if("_changed").alias("changed")).drop("_changed")
    publish_table_set(frames, target, TABLE_SET)
    report = [(name, tables[name].count(), seen.get["written"], seen.get["changed"]) for name, seen in counts.items()]
    return tables["pl_userinfo"].sparkSession.createDataFrame(
        report, "table_name string, source_rows long, written_rows long, changed_rows long")


def clean_platform_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return write_clean_tables(read_tables(spark, root, PLATFORM_TABLES), work_dir(spark, "clean-tables"))
