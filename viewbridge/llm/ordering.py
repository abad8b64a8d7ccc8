"""Global places and running totals that no single task has to compute."""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewbridge.session import checkpoint_root

#: Running totals of one key are summed in blocks of so many places.
BLOCK_PLACES = 1024


def numbered(df: DataFrame, *order: Column | str) -> DataFrame:
    """The rows with ``place``, their number from 0 in the given order over the whole table.

    Rows that tie get different places, in any order. The table is sorted in
    ranges; only the number of rows of each range passes through the driver.
    """
    checkpoint_root(df.sparkSession)
    keys = [*order, "tie"]
    parts = (df.withColumn("tie", F.monotonically_increasing_id())
             .repartitionByRange(*keys).sortWithinPartitions(*keys).drop("tie")
             .withColumn("part", F.spark_partition_id())
             .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
             .checkpoint())
    sizes = sorted(parts.groupBy("part").count().collect())  # one row per range
    before = accumulate((row["count"] for row in sizes), initial=0)
    starts = df.sparkSession.createDataFrame([(row["part"], n) for row, n in zip(sizes, before)], "part int, start long")
    return (parts.join(F.broadcast(starts), "part").withColumn("place", F.col("start") + F.col("place"))
            .drop("part", "start"))


def running(df: DataFrame, key: str, place: str, values: list[str], total: Callable[[str], Column],
            plus: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace each of ``values`` by its total over the rows of the same key up to the row's own place.

    ``total`` aggregates a column and ``plus`` adds two totals. The rows of a
    key are split by place, so one long key is spread over many tasks.
    """
    df = df.withColumn("block", F.floor(F.col(place) / BLOCK_PLACES))
    sums = df.groupBy(key, "block").agg(*[total(v).alias(v) for v in values])
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (sums.select(F.col(key).alias("of"), F.col("block").alias("next"),
                          *[total(v).over(earlier).alias(f"{v}_before") for v in values])
              .filter(F.col(f"{values[0]}_before").isNotNull()))
    within = Window.partitionBy(key, "block").orderBy(place)
    inside = df.select(*[c for c in df.columns if c not in values], *[total(v).over(within).alias(v) for v in values])
    joined = inside.join(before, (F.col(key) == F.col("of")) & (F.col("block") == F.col("next")), "left")
    sums = {v: F.coalesce(plus(F.col(v), F.col(f"{v}_before")), F.col(v)).alias(v) for v in values}
    return joined.select(*[sums.get(c, F.col(c)) for c in df.columns if c != "block"])
