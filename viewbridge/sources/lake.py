"""Lake tables: one parquet dataset per source table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The dictionary database holds the calendar; the application database
# holds the other seven platform tables.
DICTIONARY_TABLES = ("dict_calendar",)
APPLICATION_TABLES = (
    "pl_userinfo",
    "pl_organization",
    "pl_openaccount",
    "t_useractionlog",
    "pl_post",
    "pl_user_role_rel",
    "pl_roles",
)
PLATFORM_TABLES = DICTIONARY_TABLES + APPLICATION_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one lake table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}
