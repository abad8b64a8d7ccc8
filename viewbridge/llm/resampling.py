"""Drawing documents that resemble a target text collection.

Runs of one to a few words are hashed into buckets. A bucket's gain says how
much more frequent it is in the target than in the documents, as a logarithm;
a document's weight is the mean gain of its word runs. Adding Gumbel noise to
the weights and keeping the highest scores draws without replacement, more
likely the higher the weight.

Texts are handled as UTF-8 bytes: one table of 256 bytes lower-cases A-Z and
blanks separators, splitting yields the words, and the CRC-32 of a run is
continued from that of the run one word shorter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewbridge.llm.ordering import numbered
from viewbridge.llm.rows import join_documents, versioned
from viewbridge.session import checkpoint_root
from viewbridge.sources.lake import read_table

#: Word runs are hashed into so many buckets; one count and one gain for each pass through the driver.
BUCKETS = 10_000
LONGEST_RUN = 2
#: Digits, a-z and all bytes of non-ASCII characters stay, A-Z are lower-cased, the rest are separators.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def run_buckets(text: bytes | None, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words and the bucket of every run of 1 to ``longest`` words."""
    words = (text or b"").translate(WORD_BYTES).split()
    runs = [list(map(crc32, words))]
    for more in range(1, longest):
        runs.append(list(map(crc32, words[more:], map(crc32, repeat(b" "), runs[-1]))))
    return len(words), np.fromiter(chain(*runs), np.int64, sum(map(len, runs))) % buckets


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """How many word runs of all texts fall into each bucket: bucket, n."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(run_buckets(text.as_py(), longest, buckets)[1].tolist())
        yield pa.RecordBatch.from_pydict({"bucket": list(found), "n": list(found.values())},
                                         pa.schema([("bucket", pa.int64()), ("n", pa.int64())]))

    return (texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(counts, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")))


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket 1000 times the logarithm of its share in ``target`` over its share in ``docs``, rounded down.

    Every bucket counts once more than it was found.
    """
    found = []
    for texts in (docs, target):
        counts = np.zeros(buckets, np.int64)
        for row in bucket_counts(texts, longest, buckets).collect():  # one row per bucket
            counts[row["bucket"]] = row["n"]
        found.append(counts)
    (here, there), (total, target_total) = found, (int(counts.sum()) + buckets for counts in found)
    return np.array([math.floor(1000 * math.log((t + 1) * total / ((s + 1) * target_total)))
                     for s, t in zip(here.tolist(), there.tolist())])


def target_weights(docs: DataFrame, target: DataFrame, longest: int = LONGEST_RUN,
                   buckets: int = BUCKETS) -> DataFrame:
    """doc_id, version (hash of the text), n_words, n_features and weight of every document.

    ``docs`` needs doc_id and text, ``target`` text. A text without words
    (null, empty, punctuation only) has weight 0. Repeated rows are weighed
    one by one.
    """
    gains = bucket_gains(docs, target, longest, buckets)

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            n_words, found = run_buckets(text.as_py(), longest, buckets)
            rows.append((n_words, len(found), int(gains[found].sum()) // max(len(found), 1)))
        columns = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_words", "n_features", "weight"])

    return (docs.select("doc_id", F.xxhash64("text").alias("version"), weigh(F.col("text").cast("binary")).alias("w"))
            .select("doc_id", "version", "w.*"))


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """1000 times a Gumbel variate, rounded down, that depends on the seed and the document's id alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resampling_ranks(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20,
                     seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, by how much they resemble ``target``.

    Returns doc_id, version, n_words, n_features, weight, score and rank for
    every row of ``docs``; rank is 1 for the highest score and null where a
    document is not drawn. Ties go to the smaller doc_id.
    """
    checkpoint_root(docs.sparkSession)
    scored = (target_weights(docs, target)
              .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).checkpoint())
    long_enough = F.col("n_words") >= min_words
    drawn = scored.filter(long_enough).count() * percent // 100
    ranked = numbered(scored.filter(long_enough), F.col("score").desc(), "doc_id", "version")
    return (ranked.withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1)).drop("place")
            .unionByName(scored.filter(~long_enough).withColumn("rank", F.lit(None).cast("long"))))


def resample_documents(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20,
                       seed: int = 7) -> DataFrame:
    """The drawn documents with all their columns (see ``resampling_ranks``); repeated rows come together."""
    drawn = resampling_ranks(docs, target, percent, min_words, seed).filter("rank IS NOT NULL")
    return join_documents(versioned(docs), drawn.select("doc_id", "version"), "left_semi").select("row.*")


def resampling_job(spark: SparkSession, root: str) -> DataFrame:
    """Draw a quarter of the documents, resembling the benchmark's texts; return every document's score and rank."""
    ranks = resampling_ranks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")
