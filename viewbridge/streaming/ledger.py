"""Exactly-once micro-batch processing of the action log stream.

The log arrives in ``logged_at`` order; an action may be delivered again a
few minutes later. Each micro-batch (``foreachBatch``) does plain DataFrame
work:

1. keep the earliest copy of every action_id in the batch;
2. drop actions already recorded by earlier batches, looking only at the
   ledger's recent ``logged_at`` dates (the redelivery horizon), so the
   state read per batch is bounded by lateness, not by history;
3. append the new actions to the ledger under ``batch_id=<id>``.

Spark's checkpoint records which input files make up each batch id, and a
replayed batch id rewrites exactly its own ledger partitions (dynamic
partition overwrite), so a restart after a stop neither loses nor doubles
an action.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewbridge.operators.actions import earliest_copy
from viewbridge.sources.tables import path_exists

LEDGER_DATE = "_logged_date"


class ActionLedger:
    """The actions seen so far; ``columns`` names what a job needs of them besides id and times (default: all)."""

    def __init__(self, root: str, redelivery_horizon: dt.timedelta = dt.timedelta(days=1),
                 columns: tuple[str, ...] | None = None):
        self.root = root.rstrip("/")
        self.horizon = redelivery_horizon
        self.columns = columns

    @property
    def path(self) -> str:
        return f"{self.root}/ledger"

    def read_dates(self, spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame | None:
        """Ledger rows (with ``batch_id``) received on dates ``first`` .. ``last``.

        Only those date folders are opened, so the cost follows the date
        range, not the ledger's history.
        """
        days = (last - first).days
        paths = [f"{self.path}/{LEDGER_DATE}={first + dt.timedelta(days=i)}" for i in range(days + 1)]
        paths = [p for p in paths if path_exists(spark, p)]
        if not paths:
            return None
        return spark.read.option("basePath", self.path).parquet(*paths)

    def record(self, batch: DataFrame, batch_id: int, read_back: bool = True) -> DataFrame | None:
        """Write the batch's new actions to the ledger and return them (read back)."""
        spark = batch.sparkSession
        first = earliest_copy(batch)
        if self.columns is not None:
            first = first.select("action_id", "action_ts", "logged_at", *self.columns)
        # The whole batch spans its earliest copies too, and needs no shuffle.
        span = batch.agg(F.min("logged_at").alias("lo"), F.max("logged_at").alias("hi")).first()
        if span["lo"] is None:
            return first.limit(0) if read_back else None
        lo, hi = span["lo"], span["hi"]
        fresh = first
        recent = self.read_dates(spark, (lo - self.horizon).date(), hi.date())
        if recent is not None:
            recent = recent.filter(F.col("batch_id") < batch_id)
            fresh = fresh.join(recent.select("action_id"), "action_id", "left_anti")
        (fresh.withColumn(LEDGER_DATE, F.to_date("logged_at"))
         .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .hint("rebalance", LEDGER_DATE)  # few files per received date; a large date is split
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(LEDGER_DATE, "batch_id").parquet(self.path))
        if not read_back:
            return None
        written = self.read_dates(spark, lo.date(), hi.date())
        if written is None:  # only redeliveries, on dates that have no new action
            return first.limit(0)
        return written.filter(F.col("batch_id") == batch_id).drop(LEDGER_DATE, "batch_id")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).drop(LEDGER_DATE, "batch_id")


def kept_on_time(df: DataFrame, max_delay_hours: int = 24) -> DataFrame:
    """Actions whose server receipt is not before the client time and at most ``max_delay_hours`` after."""
    ts, at = F.col("action_ts"), F.col("logged_at")
    return df.filter(ts.isNotNull() & (ts <= at)
                     & (at <= F.timestamp_add("HOUR", F.lit(max_delay_hours), ts)))


def run_stream(stream: DataFrame, process, checkpoint: str, available_now: bool = True):
    """Run ``process(batch_df, batch_id)`` over the stream with a checkpoint; waits when
    ``available_now`` (process what is there, then stop)."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()
