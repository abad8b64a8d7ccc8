"""Removing lines that many documents share.

Every line is reduced to a 128-bit hash of its key (the line without outer
white space and with A-Z in lower case). The hashes are range-partitioned
and sorted by hash, document and position, so that all occurrences of a line
pass by in order: the first occurrence can stay while the others go. The
result is one compressed bitmap per document that says which lines to keep;
text moves only when the bitmaps are applied.

The ranges also part the documents of one hash, so a line that is in a third
of all documents is spread over many tasks. Each task streams its lines by,
one batch in memory at a time. Only the runs at the edges of a batch need
their neighbours' counts; those are settled in a second, small step.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from viewbridge.llm.rows import join_documents, versioned
from viewbridge.session import checkpoint_root
from viewbridge.sources.lake import read_table

ASCII_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
OCCURRENCE = ["high", "low", "doc_id", "version", "position"]
#: Stands for a missing doc_id while lines are sorted.
NO_ID = -(1 << 63)


def line_occurrences(docs: DataFrame) -> DataFrame:
    """One row per line with a key: its hash (high, low), doc_id, version and position."""
    lines = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("version"),
                        F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    key = F.translate(F.btrim("line", F.lit(ASCII_SPACE)), UPPER, LOWER)
    return (lines.withColumn("key", key).filter("key != ''")
            .select(F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"),
                    "doc_id", "version", "position"))


def repeated_in_batch(columns: list[np.ndarray], before: tuple | None, min_docs: int,
                      keep_first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which sorted occurrences (columns as in OCCURRENCE) to drop, and how many documents each open run has.

    With ``keep_first`` the first occurrence stays in every row that repeats
    its document, as such rows cannot be told apart.

    The first and the last run may go on in other batches. Their rows are
    left open: the first row of such a run holds the number of its documents,
    the others 0. All other rows hold -1 there. ``before`` is the hash and
    doc_id of the row before the batch, whose document is counted already.
    """
    high, low, doc_id = columns[:3]
    new_line = np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
    new_doc = new_line | np.concatenate([[True], doc_id[1:] != doc_id[:-1]])
    new_doc[0] = before != (high[0], low[0], doc_id[0])
    starts = np.flatnonzero(new_line)
    docs = np.add.reduceat(new_doc.astype(np.int64), starts)
    run = np.cumsum(new_line) - 1
    drop = docs[run] >= min_docs
    if keep_first:
        drop &= np.any([column != column[starts][run] for column in columns[2:]], axis=0)
    still_open = (run == 0) | (run == run[-1])
    return drop & ~still_open, np.where(still_open, np.where(new_line, docs[run], 0), -1)


def line_keep_bitmaps(docs: DataFrame, min_docs: int = 10, keep_first: bool = True) -> DataFrame:
    """Find lines whose key is in at least ``min_docs`` documents; return which lines each document keeps.

    Returns doc_id, version (hash of the text), n_dropped and keep, a zlib
    compressed bitmap with one bit per line, for the documents that lose
    lines. Lines past its end stay. With ``keep_first`` the occurrence with
    the smallest doc_id and position stays. Lines without a key (empty or
    white space) are never dropped. Rows without a doc_id count as one
    document; so do rows that share an id.
    """
    checkpoint_root(docs.sparkSession)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            if batch.num_rows:
                columns = [column.to_numpy() for column in batch.columns]
                drop, open_docs = repeated_in_batch(columns, before, min_docs, keep_first)
                before = tuple(column[-1] for column in columns[:3])
                yield batch.append_column("open_docs", pa.array(open_docs)).filter(pa.array(drop | (open_docs >= 0)))

    found = (line_occurrences(docs).repartitionByRange(*OCCURRENCE[:3]).sortWithinPartitions(*OCCURRENCE)
             .mapInArrow(sweep, "high long, low long, doc_id long, version long, position int, open_docs long")
             .checkpoint())
    still_open = found.filter("open_docs >= 0")
    occurrence = F.struct("doc_id", "version", "position")
    totals = (still_open.groupBy("high", "low")
              .agg(F.sum("open_docs").alias("docs"), F.min(occurrence).alias("first"))
              .filter(F.col("docs") >= min_docs))
    settled = still_open.join(totals, ["high", "low"])
    if keep_first:
        settled = settled.filter(occurrence != F.col("first"))
    dropped = (found.filter("open_docs < 0").select("doc_id", "version", "position")
               .unionByName(settled.select("doc_id", "version", "position")))

    @F.arrow_udf("binary")
    def bitmap(positions: pa.Array) -> pa.Array:
        maps = []
        for dropped_lines in positions.to_pylist():
            keep = np.ones(max(dropped_lines) // 8 * 8 + 8, bool)  # whole bytes: padding would read as dropped
            keep[dropped_lines] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        return pa.array(maps, pa.binary())

    return (dropped.groupBy("doc_id", "version").agg(F.collect_set("position").alias("positions"))
            .select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "version",
                    F.size("positions").cast("long").alias("n_dropped"), bitmap("positions").alias("keep")))


@F.arrow_udf(StringType())
def kept_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    """The text without the lines whose bit is 0."""
    kept = []
    for text, packed in zip(texts.to_pylist(), bitmaps.to_pylist()):
        if packed is not None:
            lines = text.split("\n")
            keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))[:len(lines)].tolist()
            keep += [1] * (len(lines) - len(keep))
            text = "\n".join(line for line, stays in zip(lines, keep) if stays)
        kept.append(text)
    return pa.array(kept, pa.string())


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = True) -> DataFrame:
    """Documents (as column ``row``) with n_dropped and ``kept``, the text without repeated lines.

    See ``line_keep_bitmaps`` for what is repeated. Every document stays,
    also when it loses all its lines (its text is then empty); null stays null.
    """
    bitmaps = line_keep_bitmaps(docs, min_docs, keep_first)
    return (join_documents(versioned(docs), bitmaps, "left")
            .select("row", F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
                    F.when(F.col("keep").isNull(), F.col("row.text"))
                    .otherwise(kept_lines(F.when(F.col("keep").isNotNull(), F.col("row.text")), "keep"))
                    .alias("kept")))


def without_repeated_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """The documents with all their columns, their text without repeated lines (the first occurrence stays).

    A column n_chars is set to the new length of the text.
    """
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return (drop_repeated_lines(docs, min_docs)
            .select(*[new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns]))


def repeated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Drop every line that 10 or more documents share, in all of them; return counts and a hash of what stays."""
    docs = (read_table(spark, root, "documents")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    return (drop_repeated_lines(docs, min_docs=10, keep_first=False)
            .select("row.doc_id", F.size(F.split("row.text", "\n", -1)).cast("long").alias("n_lines"), "n_dropped",
                    F.sha2("kept", 256).alias("kept_sha256")))
