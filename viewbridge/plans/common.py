"""Table access shared by the job wrappers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewbridge.sources.lake import read_table


def log_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "t_useractionlog")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def fixed_dimension(df: DataFrame) -> DataFrame:
    """Broadcast hint for the fixed-size dictionary tables.

    Only ``dict_calendar`` (one row per day 2015-2030), ``pl_roles`` and
    ``pl_post`` are fixed: they do not grow with the platform, so copying
    them to every executor is bounded. Growing tables are never hinted;
    adaptive execution broadcasts them only when their measured size at
    run time is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
    """
    return F.broadcast(df)
