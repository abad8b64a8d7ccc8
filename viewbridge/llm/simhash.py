"""Near-duplicate documents by SimHash: all fingerprints within a few bits, found exactly.

Equal fingerprints are one class. The classes are laid out in tiles by their
population count (the number of 1 bits). Fingerprints that differ in r bits
have population counts that differ by r at most, so tiles farther apart are
never compared; the others are compared whole, with exclusive-or and bit
counts in numpy. A pair of tiles reports links that span its groups rather
than all pairs, so a group of thousands of near copies stays cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewbridge.llm.rows import join_documents, versioned
from viewbridge.operators.graph import connected_components
from viewbridge.session import checkpoint_root
from viewbridge.sources.lake import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Classes in a tile; two tiles are held by a task at once (8 bytes a class).
TILE_CLASSES = 32_768
#: Fingerprints compared in one numpy step: rows and columns of a block that fits the processor's cache.
BLOCK = 16, 4096
#: Links gathered before they are reduced to spanning ones.
MAX_LINKS = 1_000_000
#: Shingles whose bits are counted in one step.
COUNTED_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's shingles; 0 without words."""
    words = text.encode().lower().split() if text else []  # bytes: only ASCII letters and white space count
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts.tolist(), ends[last:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        bits = np.unpackbits(hashes[at:at + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, version and the fingerprint as a signed long."""
    @F.arrow_udf("long")
    def print_of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(text, shingle_words) for text in texts.to_pylist()], np.uint64)
                        .view(np.int64))

    return docs.select("doc_id", F.xxhash64("text").alias("version"), print_of("text").alias("fingerprint"))


def spanning_labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and links between them, the smallest node that each can reach."""
    label = np.arange(n)
    while True:
        before, lowest = label, np.minimum(label[left], label[right])
        label = label.copy()
        np.minimum.at(label, left, lowest)
        np.minimum.at(label, right, lowest)
        label = label[label]
        if np.array_equal(label, before):
            return label


def tile_links(left: np.ndarray, right: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of two tiles which differ by at most ``max_bits``."""
    values, links, waiting = np.concatenate([left, right]), [], 0
    rows, columns = BLOCK
    for i in range(0, len(left), rows):
        for j in range(0, len(right), columns):
            near = np.bitwise_count(left[i:i + rows, None] ^ right[None, j:j + columns]) <= max_bits
            if near.any():
                a, b = np.nonzero(near)
                links.append((a + i, b + j + len(left)))
                waiting += len(a)
        if waiting > MAX_LINKS:
            label = spanning_labels(len(values), *map(np.concatenate, zip(*links)))
            links, waiting = [(np.arange(len(values)), label)], len(values)
    if not links:
        return values[:0], values[:0]
    label = spanning_labels(len(values), *map(np.concatenate, zip(*links)))
    linked = values != values[label]
    return values[linked], values[label[linked]]


def fingerprint_links(classes: DataFrame, max_bits: int = MAX_BITS, tile_classes: int = TILE_CLASSES) -> DataFrame:
    """Link distinct fingerprints that differ by at most ``max_bits``: src, dst, enough to join every group."""
    ones = F.bit_count("fingerprint")
    sizes = {row["ones"]: row["count"] for row in classes.groupBy(ones.alias("ones")).count().collect()}  # 65 at most
    splits = F.array(*[F.lit(-(-sizes.get(k, 0) // tile_classes)) for k in range(65)])
    tiles = (classes.withColumn("ones", ones)
             .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.get(splits, F.col("ones"))))
             .groupBy("ones", "part").agg(F.collect_list("fingerprint").alias("prints")))
    reach = F.filter(F.sequence("ones", F.least(F.col("ones") + max_bits, F.lit(64))), lambda k: F.get(splits, k) > 0)
    tasks = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (tiles.select("ones", "part", "prints", F.explode(reach).alias("other_ones"))
             .select("*", F.explode(F.sequence(F.lit(0), F.get(splits, F.col("other_ones")) - 1)).alias("other_part"))
             .filter("other_ones > ones OR other_part >= part")
             .select("other_ones", "other_part", F.col("prints").alias("other_prints"))
             .repartition(tasks, "other_ones", "other_part")  # little data but much work: keep the tasks apart
             .join(tiles.select(F.col("ones").alias("other_ones"), F.col("part").cast("int").alias("other_part"),
                                "prints"), ["other_ones", "other_part"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["other_prints"], batch["prints"]):
                found = tile_links(*(x.values.to_numpy().view(np.uint64) for x in (left, right)), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], ["src", "dst"])

    return pairs.select("other_prints", "prints").mapInArrow(compare, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, version, fingerprint, component_id and ``stays`` for every document.

    Documents are linked when their fingerprints differ by at most
    ``max_bits`` bits, and component_id is the smallest doc_id that links
    reach. Null and empty texts have fingerprint 0 and are linked like any
    other. Rows without an id get the smallest id of their group (null if no
    row has one). ``stays`` marks one document per group, the one with the
    smallest id; rows that repeat it are marked too.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    document = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "version")
    classes = prints.groupBy("fingerprint").agg(F.min(document).alias("first")).checkpoint()
    links = fingerprint_links(classes, max_bits).checkpoint()
    linked = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    groups = connected_components(linked, links)
    labelled = (classes.join(groups, F.col("fingerprint") == F.col("node"), "left")
                .select("fingerprint", "first", F.coalesce("label", "fingerprint").alias("label")))
    firsts = labelled.groupBy("label").agg(F.min("first").alias("group_first"))
    members = labelled.join(firsts, "label").select("fingerprint", "group_first")
    return (prints.join(members, "fingerprint")
            .select("doc_id", "version", "fingerprint", F.col("group_first.doc_id").alias("component_id"),
                    (document == F.col("group_first")).alias("stays")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group, with all its columns; see ``near_duplicate_groups``."""
    rows = versioned(docs)
    kept = near_duplicate_groups(docs, shingle_words, max_bits).filter("stays").select("doc_id", "version").distinct()
    return (join_documents(rows, kept, "left_semi")
            .dropDuplicates(["doc_id", "version"]).select("row.*"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents by SimHash of four-word shingles at four bits or less."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
