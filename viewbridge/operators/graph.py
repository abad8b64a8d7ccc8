"""Graph operators on DataFrames: ancestor closure and connected components.

Both iterate joins until a fixed point. The loop on the driver only decides
whether another round is needed (``isEmpty`` / a count); every round is a
distributed join and aggregation. Lineage is cut each round with a reliable
``checkpoint()`` into the session's checkpoint folder, so a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewbridge.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ancestor_pairs(nodes: DataFrame, links: DataFrame, include_self: bool = True,
                   keep_cycles: bool = False) -> DataFrame:
    """All (node, ancestor, depth) pairs reachable over ``links`` (node -> parent).

    ``depth`` is the length of the shortest way. Path doubling: each round
    joins the known pairs with themselves, (x, y, d1) + (y, z, d2) ->
    (x, z, d1 + d2), keeping the minimum depth per pair. After round k every
    pair within 2^k links is known with its exact shortest depth, so a tree
    of depth D needs about log2(D) + 1 rounds; when a round adds no pair,
    nothing farther exists. Cycles end because pairs are kept once.

    With ``include_self`` every node also gets (node, node, 0); a node on a
    cycle then keeps only that row unless ``keep_cycles`` asks for the
    (node, node, d > 0) row too. Without ``include_self``, (node, node, d)
    appears exactly for nodes on a cycle.
    """
    pairs = _cut(links.select("node", F.col("parent").alias("ancestor"), F.lit(1).alias("depth"))
                 .groupBy("node", "ancestor").agg(F.min("depth").alias("depth")))
    known = pairs.count()
    while True:
        left = pairs.select("node", F.col("ancestor").alias("via"), F.col("depth").alias("d1"))
        right = pairs.select(F.col("node").alias("via"), "ancestor", F.col("depth").alias("d2"))
        longer = left.join(right, "via").select("node", "ancestor",
                                                (F.col("d1") + F.col("d2")).alias("depth"))
        pairs = _cut(pairs.unionByName(longer).groupBy("node", "ancestor")
                     .agg(F.min("depth").alias("depth")))
        now = pairs.count()
        if now == known:
            break
        known = now
    found = pairs.select("node", "ancestor", F.col("depth").cast("int"))
    if include_self:
        selfs = nodes.select("node", F.col("node").alias("ancestor"), F.lit(0).alias("depth"))
        if not keep_cycles:
            found = found.filter(F.col("node") != F.col("ancestor"))
        found = found.unionByName(selfs)
    return found


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst``
    (undirected). Each round a node takes the smallest label among itself
    and its neighbours, then jumps to its label's label (pointer jumping),
    which roughly halves the remaining distance to the component minimum.
    Stops when no label changes.
    """
    e = edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
    e = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    e = _cut(e)
    labels = _cut(nodes.select("node", F.col("node").alias("label")).distinct())
    while True:
        offers = (e.join(labels.withColumnRenamed("node", "dst"), "dst")
                  .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("offer")))
        best = labels.join(offers, "node", "left").select("node", F.least("label", "offer").alias("label"))
        farther = best.select(F.col("node").alias("label"), F.col("label").alias("next"))
        jumped = best.join(farther, "label", "left").select("node", F.least("label", "next").alias("label"))
        jumped = _cut(jumped)
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    return labels
