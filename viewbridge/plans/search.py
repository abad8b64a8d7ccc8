"""Reports over the JSON ``detail`` of actions: parsed fields and search terms.

``detail`` is parsed once with ``try_parse_json`` into a VARIANT (JVM side,
no Python); member types are read with ``schema_of_variant`` so that only
true JSON strings count as text and only JSON integers as page numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewbridge.functions.text import search_term
from viewbridge.operators.actions import canonical_actions
from viewbridge.plans.common import log_table

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


END = "~end~"


def parsed_detail(col="detail") -> Column:
    """The JSON value as a VARIANT; null unless the text is one JSON value and nothing else.

    The parser stops after the first value, so the text is read as the first
    of exactly two members of an array. Repeated keys are valid JSON; they
    are accepted in sessions that set ``spark.sql.variant.allowDuplicateKeys``.
    """
    c = F.col(col) if isinstance(col, str) else col
    pair = F.try_parse_json(F.concat(F.lit("["), c, F.lit(f',"{END}"]')))
    alone = ((F.schema_of_variant(F.variant_get(pair, "$[1]", "variant")) == "STRING")
             & (F.try_variant_get(pair, "$[1]", "string") == END) & F.variant_get(pair, "$[2]", "variant").isNull())
    return F.when(alone, F.variant_get(pair, "$[0]", "variant"))


def is_json_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def member_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def string_member(v: Column, name: str) -> Column:
    return F.when(member_type(v, name) == "STRING", F.variant_get(v, f"$.{name}", "string"))


def integer_member(v: Column, name: str) -> Column:
    return F.when(member_type(v, name).isin(*INTEGER_TYPES), F.variant_get(v, f"$.{name}", "bigint"))


def detail_json_extraction(log: DataFrame) -> DataFrame:
    acts = canonical_actions(log, "detail").select("action_id", parsed_detail().alias("_v"))
    ok = is_json_object(F.col("_v"))
    v = F.col("_v")
    return acts.select(
        "action_id", ok.alias("parse_ok"),
        F.when(ok, string_member(v, "page")).alias("page"),
        F.when(ok, string_member(v, "ref")).alias("ref"),
        F.when(ok, string_member(v, "q")).alias("q"),
        F.when(ok, integer_member(v, "page")).alias("page_no"))


def detail_json_extraction_job(spark: SparkSession, root: str) -> DataFrame:
    return detail_json_extraction(log_table(spark, root))


def search_actions(log: DataFrame) -> DataFrame:
    """Search actions with their normalized term (non-empty)."""
    acts = canonical_actions(log, "user_id", "detail").filter(F.col("action_kind") == "search")
    v = parsed_detail()
    q = F.when(is_json_object(v), string_member(v, "q"))
    with_q = acts.select("action_id", "user_id", q.alias("_q")).filter(F.col("_q").isNotNull())
    return with_q.select("action_id", "user_id", search_term("_q").alias("term")).filter(
        F.col("term").isNotNull())


def search_term_counts(log: DataFrame) -> DataFrame:
    return (search_actions(log).groupBy("term")
            .agg(F.count(F.lit(1)).alias("searches"), F.countDistinct("user_id").alias("users")))


def search_term_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return search_term_counts(log_table(spark, root))


def approx_top_search_terms(log: DataFrame, top_n: int = 20) -> DataFrame:
    """The ``top_n`` most searched terms.

    Counts are exact (map-side combined per term), which is well inside the
    allowed error; the global top-n is a partial top-k per partition merged
    in one small final step.
    """
    counts = search_actions(log).groupBy("term").agg(
        F.count(F.lit(1)).cast("double").alias("approx_searches"))
    return counts.orderBy(F.col("approx_searches").desc(), F.col("term").asc()).limit(top_n)


def approx_top_search_terms_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_search_terms(log_table(spark, root))
