"""Exact search for the nearest vectors by inner product: branch and bound over columns.

Vectors are laid out in vertical blocks, one row per dimension. A query adds
up its scores a few dimensions at a time. What the remaining dimensions can
still add is bounded by the product of the remaining lengths of the two
vectors, so candidates that cannot reach the query's k-th best score any more
leave the block, and the next dimensions are read for the survivors only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewbridge.session import checkpoint_root
from viewbridge.sources.lake import read_table

#: Vectors in a block; a task holds one block of queries and one of candidates.
BLOCK_VECTORS = 8192
#: Dimensions added between two bounds.
STEP = 16
#: Whole numbers up to this size are exact in float64, in which numpy multiplies fastest.
EXACT_FLOAT = 2 ** 53


def whole_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and ``vector``: every component x as floor(scale * x), as a long.

    Leaves out rows whose id or vector is null or whose vector is empty or
    holds null or non-finite components. Rows that repeat an id count once;
    if their vectors differ, the smallest stays.
    """
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return (embeddings.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def vertical_blocks(vectors: DataFrame, block_vectors: int = BLOCK_VECTORS) -> tuple[DataFrame, int]:
    """Pack vectors into blocks (block, ids, width, kind, columns), evenly by id; also the number of blocks."""
    blocks = -(-vectors.count() // block_vectors)

    def pack(rows: pa.Table) -> pa.Table:
        vectors = rows["vector"].to_pylist()
        matrix = np.zeros((max(map(len, vectors)), len(vectors)), np.int64)  # shorter vectors end in zeros
        for column, vector in enumerate(vectors):
            matrix[:len(vector), column] = vector
        kind = next(t for t in ("i1", "i2", "i4", "i8")
                    if np.iinfo(t).min <= matrix.min() and matrix.max() <= np.iinfo(t).max)
        return pa.table({"block": rows["block"][:1], "ids": [rows["vec_id"].to_numpy().tobytes()],
                         "width": pa.array([len(matrix)], pa.int32()), "kind": [kind],
                         "columns": [matrix.astype(kind).tobytes()]})

    packed = (vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1))).cast("int"))
              .groupBy("block").applyInArrow(pack, "block int, ids binary, width int, kind string, columns binary"))
    return packed, blocks


def remaining_length(matrix: np.ndarray) -> np.ndarray:
    """Row i: the length of every column's part from dimension i * STEP on."""
    squares = np.add.reduceat(matrix.astype(np.float64) ** 2, np.arange(0, len(matrix), STEP))
    return np.sqrt(squares[::-1].cumsum(0)[::-1])


def best_in_block(query: np.ndarray, query_rest: np.ndarray, columns: np.ndarray, rest: np.ndarray,
                  k: int, bound: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the columns that can be among the k best, ties included.

    ``bound`` is a score that k other candidates are known to reach (or minus
    infinity).
    """
    alive, score = np.arange(columns.shape[1]), query[:STEP] @ columns[:STEP]
    if bound == -np.inf and len(alive) > k:  # complete the most promising ones for a first bound
        likely = np.argpartition(score, -k)[-k:]
        bound = (query @ columns[:, likely]).min()
    for step in range(1, len(rest)):
        reach = score + query_rest[step] * rest[step, alive] * (1 + 1e-9) + 1e-6
        stays = reach >= bound
        alive, score = alive[stays], score[stays]
        rows = slice(step * STEP, (step + 1) * STEP)
        score = score + query[rows] @ columns[rows][:, alive]
    stays = score >= bound
    return alive[stays], score[stays]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """The k highest inner products of every query with the other vectors: query_id, rank, vec_id, score.

    Both inputs have vec_id and ``vector`` (whole numbers). A query is never
    its own neighbour; ties go to the smaller vec_id; with fewer than k
    candidates all are returned. Shorter vectors count as ending in zeros.
    Scores must fit a long. Work grows with queries times vectors; blocks of
    vectors travel once per block of queries.
    """
    vectors, queries = vectors.checkpoint(), queries.checkpoint()
    candidates, candidate_blocks = vertical_blocks(vectors, block_vectors)
    asked, query_blocks = vertical_blocks(queries, block_vectors)
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    lanes = min(max(candidate_blocks, 1), max(1, -(-2 * tasks // max(query_blocks, 1))))  # of candidates per query block
    asked = asked.select(F.struct("*").alias("asked"), F.col("block").alias("query_block"),
                         F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))
    candidates = candidates.select(F.struct("*").alias("candidates"), (F.col("block") % lanes).alias("lane"),
                                   F.explode(F.sequence(F.lit(0), F.lit(max(query_blocks, 1) - 1))).alias("query_block"))

    def unpack(block: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
        columns = np.frombuffer(block["columns"].as_buffer(), block["kind"].as_py())
        return np.frombuffer(block["ids"].as_buffer(), np.int64), columns.reshape(block["width"].as_py(), -1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, best = None, []

        def told() -> pa.RecordBatch:
            ids, found, scores = (np.concatenate(x) for x in zip(*(
                (np.full(len(f), q), f, s) for q, f, s in best)))
            return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (ids, found, scores)],
                                              ["query_id", "vec_id", "score"])

        for batch in batches:
            for query_block, asked, candidates in zip(*(batch[c] for c in ("query_block", "asked", "candidates"))):
                query_ids, queries = unpack(asked)
                ids, columns = unpack(candidates)
                width = min(len(queries), len(columns))
                queries, columns = queries[:width].astype(np.int64), columns[:width].astype(np.int64)
                largest = float(np.abs(queries).max()) * float(np.abs(columns).max()) * width
                if largest < EXACT_FLOAT:
                    queries, columns = queries.astype(np.float64), columns.astype(np.float64)
                query_rest, rest = remaining_length(queries), remaining_length(columns)
                if query_block.as_py() != current:
                    if current is not None:
                        yield told()
                    current = query_block.as_py()
                    best = [(q, np.zeros(0, np.int64), np.zeros(0, np.int64)) for q in query_ids]
                for i, (query_id, known, scores) in enumerate(best):
                    bound = scores.min() if len(scores) == k else -np.inf
                    place, score = best_in_block(np.ascontiguousarray(queries[:, i]), query_rest[:, i], columns, rest,
                                                 k + 1, bound)  # one more: the query itself may be among them
                    found = ids[place]
                    others = found != query_id
                    found = np.concatenate([known, found[others]])
                    score = np.concatenate([scores, score[others].astype(np.int64)])
                    first = np.lexsort((found, -score))[:k]
                    best[i] = query_id, found[first], score[first]
        if current is not None:
            yield told()

    found = (asked.repartition(max(1, query_blocks) * lanes, "query_block", "lane")
             .join(candidates, ["query_block", "lane"]).select("query_block", "asked", "candidates")
             .mapInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    checkpoint_root(spark)
    vectors = whole_vectors(read_table(spark, root, "embeddings")).checkpoint()
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), k=20)
