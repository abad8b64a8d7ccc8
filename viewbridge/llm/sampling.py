"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the quarter of documents that no model learns from (false without an id)."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """text and label of up to ``per_label`` documents of each label, chosen by a hash of their ids.

    ``labels`` has doc_id and label. Rows without a label, an id or a text, and
    held-out documents, are left out. A document with several labels counts
    with the largest.

    The labels are counted first, and only ids whose hash lies in the lowest
    part of its range, which holds somewhat more than the sample, are ranked.
    """
    known = (labels.filter(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
             .groupBy("doc_id").agg(F.max("label").alias("label")))
    few = 1.5 * per_label + 200  # far enough above the sample that a label never ends up short of it
    shares = known.groupBy("label").agg((F.lit(few) / F.count("*")).alias("share"))  # one row a label
    known = (known.join(F.broadcast(shares), "label")
             .filter(F.xxhash64("doc_id") / float(1 << 64) + 0.5 <= F.col("share")))
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_label)
              .select("doc_id", "label"))
    return (docs.filter(F.col("text").isNotNull()).select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id")  # at most per_label rows a label
            .select("doc_id", "text", "label"))
