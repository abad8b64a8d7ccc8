"""Token ids of a corpus in wavelet matrices: one compressed row of bit-planes per shard.

A shard holds the documents of one range of ids. Its wavelet matrix keeps
one bit of every token per plane, from the highest bit down; after each
plane the tokens are parted by that bit, zeros first. Counting the ones
before a position (rank) leads from plane to plane, so that single tokens,
counts and occurrences are found without unpacking the shard. The shards are
Parquet rows: Spark writes and commits them in any store it can reach.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewbridge.llm.tokens import text_encoder
from viewbridge.session import work_dir
from viewbridge.sources.lake import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
#: A shard is closed once it holds this many tokens.
SHARD_TOKENS = 1 << 18

SHARD = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                   ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))])
SHARD_DDL = "part int, first long, doc_ids array<long>, lengths array<long>, planes array<binary>"


class WaveletMatrix:
    """A sequence of unsigned integers as bit-planes with rank and select."""

    def __init__(self, length: int, planes: list[bytes]):
        self.length, self.planes = length, planes
        self._ranks: dict[int, np.ndarray] = {}

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, length, largest = [], len(ids), int(ids.max(initial=0))
        ids = ids.astype(np.min_scalar_type(largest))
        for shift in reversed(range(largest.bit_length())):
            ones = ids & ids.dtype.type(1 << shift) != 0
            planes.append(np.packbits(ones, bitorder="little").tobytes())
            parted, zeros = np.empty_like(ids), length - np.count_nonzero(ones)
            np.compress(~ones, ids, out=parted[:zeros])
            np.compress(ones, ids, out=parted[zeros:])
            ids = parted
        return cls(length, planes)

    def bits(self, plane: int) -> np.ndarray:
        packed = np.frombuffer(self.planes[plane], np.uint8)
        return np.unpackbits(packed, count=self.length, bitorder="little").astype(bool)

    def rank(self, plane: int, position: int) -> int:
        """Ones before ``position`` in a plane."""
        packed = np.frombuffer(self.planes[plane], np.uint8)
        if plane not in self._ranks:
            self._ranks[plane] = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
        byte, rest = divmod(position, 8)
        within = int(packed[byte]) & ((1 << rest) - 1) if rest else 0
        return int(self._ranks[plane][byte]) + within.bit_count()

    def zeros(self, plane: int) -> int:
        return self.length - self.rank(plane, self.length)

    def access(self, position: int) -> int:
        """The token at ``position``."""
        value = 0
        for plane in range(len(self.planes)):
            ones = self.rank(plane, position)
            bit = self.rank(plane, position + 1) - ones
            value = value << 1 | bit
            position = self.zeros(plane) + ones if bit else position - ones
        return value

    def _range(self, token: int) -> tuple[int, int]:
        """Where all occurrences of ``token`` lie below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        low, high = 0, self.length
        for plane in range(len(self.planes)):
            ones = self.rank(plane, low), self.rank(plane, high)
            if token >> len(self.planes) - 1 - plane & 1:
                low, high = self.zeros(plane) + ones[0], self.zeros(plane) + ones[1]
            else:
                low, high = low - ones[0], high - ones[1]
        return low, high

    def count(self, token: int) -> int:
        low, high = self._range(token)
        return high - low

    def occurrences(self, token: int) -> np.ndarray:
        """All positions of ``token``, ascending: select, from the last plane up."""
        found = np.arange(*self._range(token))
        for plane in reversed(range(len(self.planes))):
            bits = self.bits(plane)
            if token >> len(self.planes) - 1 - plane & 1:
                found = np.flatnonzero(bits)[found - self.zeros(plane)]
            else:
                found = np.flatnonzero(~bits)[found]
        return found

    def decode(self) -> np.ndarray:
        """All tokens in order."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for plane in reversed(range(len(self.planes))):
            ones, below = self.bits(plane), ids
            zeros = self.length - np.count_nonzero(ones)
            ids = np.empty_like(below)
            ids[np.flatnonzero(~ones)] = below[:zeros]
            ids[np.flatnonzero(ones)] = below[zeros:] | ids.dtype.type(1 << len(self.planes) - 1 - plane)
        return ids


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every document, close it with ``end_id`` and write the ids in ascending doc_id order.

    Null and empty texts become documents of one id, ``end_id``. Documents
    without an id come first; repeated ones are all written. ``path`` must
    not exist yet.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, part, first = text_encoder(tokenizer_path), end_id.to_bytes(4, "little"), \
            TaskContext.get().partitionId(), 0
        doc_ids, encoded, size = [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(encoded), "<u4"))
            row = {"part": part, "first": first, "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in encoded],
                   "planes": matrix.planes}
            return pa.RecordBatch.from_pylist([row], SHARD)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                doc_ids.append(doc_id)
                encoded.append(encode(text) + end)
                size += len(encoded[-1]) // 4
                if size >= shard_tokens:
                    yield shard()
                    doc_ids, encoded, size, first = [], [], 0, first + size
        if doc_ids:
            yield shard()

    order = ["doc_id", "row"]  # the row number parts documents that share an id
    (docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
     .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
     .mapInArrow(shards, SHARD_DDL).write.option("compression", "zstd").parquet(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read every document's ids back: doc_id, start (ids before it in the store) and ids (32-bit little-endian)."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, doc_ids, lengths, planes = (batch[name][row].as_py() for name in SHARD.names)
                ids = WaveletMatrix(sum(lengths), planes).decode().astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(ends), pa.int32()), pa.array(doc_ids, pa.int64()),
                     pa.array(first + starts),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())],
                    ["part", "doc_id", "start", "ids"])

    shards = spark.read.parquet(path)
    sizes = (shards.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))
                                        .alias("size")).orderBy("part").collect())  # one row per task that wrote
    before = np.cumsum([0, *(row["size"] for row in sizes)]).tolist()
    bases = spark.createDataFrame([(row["part"], base) for row, base in zip(sizes, before)], "part int, base long")
    return (shards.mapInArrow(documents, "part int, doc_id long, start long, ids binary")
            .join(F.broadcast(bases), "part")
            .select("doc_id", (F.col("base") + F.col("start")).alias("start"), "ids"))


def token_counts(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """How often each of ``tokens`` occurs in the store, counted by rank alone: token, n."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lengths, planes in zip(batch["lengths"].to_pylist(), batch["planes"].to_pylist()):
                matrix = WaveletMatrix(sum(lengths), planes)
                yield pa.RecordBatch.from_pydict({"token": tokens, "n": [matrix.count(t) for t in tokens]})

    return (spark.read.parquet(path).select("lengths", "planes").mapInArrow(counts, "token long, n long")
            .groupBy("token").agg(F.sum("n").alias("n")))


def stored_tokens_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' tokens to a new store, read it back and return each document's place and checksum."""
    path = work_dir(spark, "token-store")
    write_token_store(read_table(spark, root, "documents"), path,
                      os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER))
    return read_token_store(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
