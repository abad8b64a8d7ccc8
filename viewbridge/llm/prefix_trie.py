"""The prefix tree of all conversations: which openings they share, and what sharing them saves.

Conversations that are alike from first to last turn are first collapsed to
one weighted sequence with the list of its conversations. A sequence that is
no proper prefix of another one is a leaf. Only then are prefixes built, one
row per turn of each distinct sequence, and their weights added up; thousands
of copies of a conversation cost no more than one.

A node is known by its depth and two 64-bit hashes of all turns down to it.
Totals over a subtree need no walk level by level: what a node saves is
booked on one leaf below it (that of the smallest conversation), and each
node adds up the leaves below it, less what is booked on its leaf from
further up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewbridge.llm.ordering import numbered, running
from viewbridge.session import checkpoint_root

NODE = ["depth", "high", "low"]
#: Conversations of one sequence are listed in rows of at most so many neighbouring ids.
LISTED_IDS = 4096
#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, depth (from 1), the prefix that ends there (high, low), its parent and n_words."""
    said = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = said.select("conv_id", "turn", F.xxhash64("role", "text").alias("a"),
                       F.xxhash64(F.lit(1), "role", "text").alias("b"),
                       F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"))
    placed = numbered(said, "conv_id", F.col("turn").asc_nulls_first(), "a", "b")
    first = placed.groupBy("conv_id").agg(F.min("place").alias("first"))
    steps = placed.join(first, "conv_id").withColumn("depth", F.col("place") - F.col("first") + 1)
    steps = steps.select("conv_id", "depth", "n_words", F.xxhash64("depth", "a", "b").alias("own_high"),
                         F.xxhash64("b", "depth", "a").alias("own_low"))
    paths = running(steps.withColumns({"high": F.col("own_high"), "low": F.col("own_low")}), "conv_id", "depth",
                    ["high", "low"], F.bit_xor, Column.bitwiseXOR)
    return paths.select("conv_id", *NODE, "n_words", F.col("high").bitwiseXOR(F.col("own_high")).alias("parent_high"),
                        F.col("low").bitwiseXOR(F.col("own_low")).alias("parent_low"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The prefix tree of conversations as two tables: its nodes, and the conversations that end at them.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``,
    null first; turns that tie are ordered by a hash of what they say, and
    repeated rows are turns of their own. A null role or text counts as
    empty; turns without a conv_id are left out. ``conversations`` lists the
    conv_ids to count, also those without turns (default: those of
    ``turns``). Without conversations there are no nodes, not even a root.

    Nodes have depth, high and low (their key), conv_id (the smallest
    conversation that starts with this prefix), parent_conv_id (null at the
    root), n_convs, n_children, n_leaves and saved_tokens: the words that
    need not be computed again if each prefix is computed once, added up
    over the subtree. Ends have the node's key and conv_ids, sorted, in rows
    of neighbouring ids, in the order of ``block``.
    """
    checkpoint_root(turns.sparkSession)
    paths = turn_prefixes(turns).checkpoint()
    wanted = (turns if conversations is None else conversations).select("conv_id").filter("conv_id IS NOT NULL").distinct()
    last = paths.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("last"))
    whole = (wanted.join(last, "conv_id", "left")
             .select("conv_id", *[F.coalesce(f"last.{c}", F.lit(0)).alias(c) for c in NODE]).checkpoint())
    ends = (whole.groupBy(*NODE, F.floor(F.col("conv_id") / LISTED_IDS).alias("block"))
            .agg(F.array_sort(F.collect_list("conv_id")).alias("conv_ids")))

    sequences = whole.groupBy(*NODE).agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"))
    sequences = sequences.withColumnRenamed("depth", "length").checkpoint()
    root = {"depth": 0, "high": 0, "low": 0, "n_words": 0, "parent_high": None, "parent_low": None}
    prefixes = (paths.join(sequences.select("conv_id", "weight", "length"), "conv_id")
                .unionByName(sequences.select("conv_id", "weight", "length", *[
                    F.lit(v).cast("long").alias(c) for c, v in root.items()])))
    proper = prefixes.filter("depth < length").select(*NODE).distinct()
    leaves = (sequences.withColumnRenamed("length", "depth").join(proper, NODE, "left_anti")
              .select("conv_id", F.col("conv_id").alias("leaf")))
    prefixes = prefixes.join(leaves, "conv_id", "left").checkpoint()

    nodes = (prefixes.groupBy(*NODE, "parent_high", "parent_low")
             .agg(F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
                  F.min("leaf").alias("leaf"), F.max("n_words").alias("n_words"))
             .withColumn("saved", (F.col("n_convs") - 1) * F.col("n_words"))
             .withColumn("so_far", F.col("saved")).checkpoint())
    booked = nodes.groupBy("leaf").agg(F.sum("saved").alias("booked"))
    below = (prefixes.select(*NODE, "leaf").join(booked, "leaf").groupBy(*NODE).agg(F.sum("booked").alias("below")))
    children = (nodes.filter("depth > 0")
                .groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_high").alias("high"),
                         F.col("parent_low").alias("low")).agg(F.count("*").alias("n_children")))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"),
                           F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    counted = (running(nodes, "leaf", "depth", ["so_far"], F.sum, lambda a, b: a + b)
               .join(below, NODE).join(children, NODE, "left")
               .withColumn("saved_tokens", F.col("below") - F.col("so_far") + F.col("saved")))
    return (counted.join(parents, ["depth", "parent_high", "parent_low"], "left")
            .select(*NODE, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    "n_leaves", "saved_tokens")), ends


def listed_hashes(ends: DataFrame) -> DataFrame:
    """For each node in ``ends``: SHA-256 of its conversations' decimal ids, ascending and joined by commas.

    The lists pass by in order, so that a node's list is never whole in memory.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, conv_ids in zip(*(batch[c].to_pylist() for c in [*NODE, "conv_ids"])):
                if key == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256()
                digest.update(",".join(map(str, conv_ids)).encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*node, digest.hexdigest())))], schema)

    names = [*NODE, "ends_sha256"]
    schema = pa.schema([*[(c, pa.int64()) for c in NODE], ("ends_sha256", pa.string())])
    return (ends.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "conv_ids")
            .mapInArrow(hashes, "depth long, high long, low long, ends_sha256 string"))


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the prefix tree with its counts and a hash of the conversations that end there."""
    nodes, ends = conversation_trie(turns, conversations)
    return (nodes.join(listed_hashes(ends), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
