"""Validity intervals built from successive snapshots of a table."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewbridge.sources.tables import POINTER, current_version, table_dir, write_text_atomic

#: Rows of intervals that still last, and of those that have ended, lie in folders of their own.
LASTING = "_lasting"


class SnapshotHistory:
    """Says from when to when each row of a table held the same values, one snapshot at a time.

    Each snapshot is compared with the intervals that last, never with those
    that have ended; their files are written once. The history becomes
    current by one atomic step, so a stop halfway leaves the old one.
    """

    def __init__(self, root: str, name: str, key: str, tracked: list[str]):
        self.root, self.name, self.key, self.tracked = root, name, key, tracked

    def take(self, date: dt.date, snapshot: DataFrame) -> None:
        """Take in the snapshot of ``date``; taking in the latest one again changes nothing.

        Snapshots come in the order of their dates. If a key is repeated in a
        snapshot, the row with the smallest values counts.
        """
        spark = snapshot.sparkSession
        record = current_version(spark, self.root, self.name) or {"last": "", "folders": []}
        if date.isoformat() <= record["last"]:
            if date.isoformat() == record["last"]:
                return
            raise ValueError(f"the snapshot of {date} is older than the latest one, {record['last']}")
        now = (snapshot.select(F.col(self.key).alias("key"), F.struct(*self.tracked).alias("now"))
               .filter("key IS NOT NULL").groupBy("key").agg(F.min("now").alias("now")))
        day, lasts = F.lit(date), F.lit(None).cast("date")
        if not record["folders"]:
            found = now.select("key", F.col("now").alias("held"), day.alias("valid_from"), lasts.alias("valid_to"))
        else:
            before = self._folders(spark, record, record["folders"][-1:]).filter(LASTING).drop(LASTING)
            both = before.join(now, "key", "full")
            old, new = F.col("held").isNotNull(), F.col("now").isNotNull()
            same = old & new & F.col("held").eqNullSafe(F.col("now"))
            pieces = F.array(
                F.when(old, F.struct("held", "valid_from", F.when(~same, day).alias("valid_to"))),
                F.when(new & ~same, F.struct(F.col("now").alias("held"), day.alias("valid_from"), lasts.alias("valid_to"))))
            found = both.select("key", F.explode(F.filter(pieces, lambda p: p.isNotNull())).alias("p")).select("key", "p.*")
        folder = f"{table_dir(self.root, self.name)}/v-{uuid.uuid4().hex}"
        found = found.withColumn(LASTING, F.col("valid_to").isNull())
        found.write.partitionBy(LASTING).parquet(folder)
        record = {"schema": found.schema.json()} | record | {
            "last": date.isoformat(), "folders": [*record["folders"], folder]}
        write_text_atomic(spark, f"{table_dir(self.root, self.name)}/{POINTER}", json.dumps(record))

    @staticmethod
    def _folders(spark: SparkSession, record: dict, folders: list[str]) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(record["schema"]))
        return reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(folder) for folder in folders])

    def read(self, spark: SparkSession) -> DataFrame:
        """All intervals: the key, the tracked columns, valid_from and valid_to (null while they last)."""
        record = current_version(spark, self.root, self.name)
        *earlier, latest = record["folders"]
        found = self._folders(spark, record, [latest])
        if earlier:
            found = found.unionByName(self._folders(spark, record, earlier).filter(~F.col(LASTING)))
        return found.select(F.col("key").alias(self.key), "held.*", "valid_from", "valid_to")
