"""Telling documents apart when ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def versioned(docs: DataFrame) -> DataFrame:
    """One column ``row`` with the whole document, beside doc_id and ``version``, a hash of its text.

    Rows that share an id but not a text have different versions, and columns
    of the document cannot clash with those that an operator adds.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id",
                       F.xxhash64("text").alias("version"))


def join_documents(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on doc_id (null equals null) and version; the right side's two columns get names of their own."""
    right = right.withColumnsRenamed({"doc_id": "other_doc_id", "version": "other_version"})
    return left.join(right, (F.col("version") == F.col("other_version"))
                     & F.col("doc_id").eqNullSafe(F.col("other_doc_id")), how)
