"""Packing documents into fixed-length training sequences by bulk best fit.

Documents are cut into pieces of at most ``capacity`` tokens and the pieces
are put into as few sequences as best fit, longest first, finds. Pieces of
one length are interchangeable, and so are gaps of one size, so a round
matches a whole class of pieces with the class of the smallest gaps that
hold them. Where the two classes differ in number, the pieces' ranks decide
which of them are placed now; the gaps shrink and the next round follows.

Spark range-sorts, counts and ranks the pieces and applies the decisions;
the rounds work on one counter per length, so they need the same memory for
any number of documents.
"""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewbridge.llm.tokens import text_encoder
from viewbridge.session import checkpoint_root, work_dir
from viewbridge.sources.lake import read_table

CAPACITY = 2048
WORD_TOKENIZER = "word_bpe_49k.json"
#: monotonically_increasing_id() holds the partition above this many bits, the row's place below.
PLACE_BITS = 33


def document_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Cut every document's tokens (and a closing ``end_id``) into pieces of at most ``capacity``.

    Returns doc_id, piece (from 0), start (the document's tokens before it),
    length and ids (little-endian unsigned 32-bit integers). A null or empty
    text gives one piece that holds only ``end_id``. Other columns are ignored.
    """
    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array) -> pa.Array:
        encode, end, step = text_encoder(tokenizer_path), end_id.to_bytes(4, "little"), 4 * capacity
        encoded = (encode(text) + end for text in texts.to_pylist())
        return pa.array([[ids[at:at + step] for at in range(0, len(ids), step)] for ids in encoded],
                        pa.list_(pa.binary()))

    return (docs.select("doc_id", F.posexplode(cut("text")).alias("piece", "ids"))
            .select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                    (F.length("ids") / 4).cast("long").alias("length"), "ids"))


def best_fit_rounds(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Decide where pieces go, given how many there are of each length.

    Returns one row per round - first piece (its index among all pieces in
    ascending order of length), first sequence, offset - and the number of
    sequences. The pieces of a round go to consecutive sequences. There are
    at most as many rounds as ways to combine a length with a gap.
    """
    first = dict(zip(sorted(counts), np.cumsum([0, *(counts[k] for k in sorted(counts))]).tolist()))
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size -> (first sequence, how many)
    is_open = np.zeros(capacity + 1, bool)
    rounds, sequences = [], 0
    for length in sorted(counts, reverse=True):
        at, left = first[length], counts[length]
        while left:
            fitting = is_open[length:].argmax() + length
            if not is_open[fitting]:  # nothing fits: open sequences for the rest of the class
                new = -(-left // (capacity // length))
                gaps[capacity].append((sequences, new))
                is_open[capacity] = True
                sequences += new
                continue
            sequence, free = gaps[fitting].pop()
            placed = min(left, free)
            rounds.append((at, sequence, capacity - fitting))
            if placed < free:
                gaps[fitting].append((sequence + placed, free - placed))
            is_open[fitting] = bool(gaps[fitting])
            if fitting > length:
                gaps[fitting - length].append((sequence, placed))
                is_open[fitting - length] = True
            at, left = at + placed, left - placed
    return np.array(sorted(rounds), np.int64).reshape(-1, 3), sequences


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces that have doc_id, piece and length (1 to ``capacity``).

    Pieces fill their sequences without gaps from offset 0. Repeated rows are
    packed as often as they occur; an empty table gives an empty result. All
    other columns are kept, except ones named sequence_id, offset or place.
    """
    checkpoint_root(pieces.sparkSession)
    order = ["length", "doc_id", "piece"]
    ranked = (pieces.drop("sequence_id", "offset", "place").checkpoint()  # else sampling the ranges repeats the work
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("place", F.monotonically_increasing_id()).checkpoint())
    by_length = {row["length"]: row["count"] for row in ranked.groupBy("length").count().collect()}
    by_partition = (ranked.groupBy(F.shiftright("place", PLACE_BITS).alias("part")).count()
                    .orderBy("part").collect())  # one row per partition
    parts = np.array([row["part"] for row in by_partition], np.int64)
    before = np.cumsum([0, *(row["count"] for row in by_partition)])
    rounds, _ = best_fit_rounds(by_length, capacity)

    @F.arrow_udf("sequence_id long, offset long")
    def place(places: pa.Array) -> pa.Array:
        places = places.to_numpy(zero_copy_only=False)
        index = before[np.searchsorted(parts, places >> PLACE_BITS)] + (places & ((1 << PLACE_BITS) - 1))
        first, sequence, offset = rounds[np.searchsorted(rounds[:, 0], index, "right") - 1].T
        return pa.StructArray.from_arrays([pa.array(sequence + index - first), pa.array(offset)],
                                          ["sequence_id", "offset"])

    return (ranked.withColumn("place", place("place"))
            .select(*[c for c in ranked.columns if c != "place"], "place.sequence_id", "place.offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all documents (see ``document_pieces``) with their ids, sequence_id and offset.

    The ids are stored once and move once, when they join their places; the
    sorting and ranking in between is done without them.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "pieces")
    (document_pieces(docs, tokenizer_path, capacity).withColumn("row_id", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(folder))
    places = pack_pieces(spark.read.parquet(folder).select("row_id", "doc_id", "piece", "length"), capacity)
    return (spark.read.parquet(folder).join(places.select("row_id", "sequence_id", "offset"), "row_id")
            .drop("row_id"))


def packing_plan(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes: the index from which a loader cuts its sequences.

    Returns doc_id, piece, start, length, ids_crc32 (a checksum of the
    piece's ids), sequence_id and offset. The ids themselves do not travel.
    """
    pieces = document_pieces(docs, tokenizer_path, capacity)
    light = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(light, capacity)


def packed_documents_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into 2,048-token sequences; return each piece's place and a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return packing_plan(read_table(spark, root, "documents"), path)
