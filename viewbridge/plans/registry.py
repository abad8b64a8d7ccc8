"""Jobs that register views and scalar functions and query through them."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from viewbridge.plans.common import table


def registered_udf_reverse(users: DataFrame, function_name: str = "reverse_name",
                           replace: bool = False) -> DataFrame:
    """Register the code-point reversal under ``function_name`` and apply it from SQL."""
    spark = users.sparkSession
    view = f"{function_name}_users"
    return spark.sql(f"SELECT user_id, {function_name}(user_name) AS reversed_name FROM {view}")


def registered_udf_reverse_job(spark: SparkSession, root: str) -> DataFrame:
    # The job owns its function name, so a rerun in the same session replaces it.
    return registered_udf_reverse(table(spark, root, "pl_userinfo"), replace=True)


# Reference SQL (DuckDB dialect).
VIEW_REGISTER_REPLACE_SQL = "SELECT role_id, role_code FROM pl_roles WHERE is_enabled = 1"

REGISTERED_UDF_REVERSE_SQL = "SELECT user_id, reverse(user_name) AS reversed_name FROM pl_userinfo"

STRING_IDENTITY_COLUMNS_SQL = """
SELECT action_id, action_type AS type_text, CAST(user_id AS VARCHAR) AS user_text
FROM t_useractionlog
"""

PLID_IDENTITY_PROJECTION_SQL = "SELECT b.user_id, b.PLID AS plid, b.user_name FROM pl_userinfo b"
