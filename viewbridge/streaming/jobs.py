"""Streaming jobs over the action log: dedup, windowed counts, sessions and an org upsert.

Each job is a ``foreachBatch`` processor over :class:`ActionLedger` plus
its own per-batch output, all written idempotently per batch id so that a
restart from the checkpoint gives the same final result.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewbridge.operators.actions import normalized_code
from viewbridge.sources.tables import (
    current_version, publish_partitions, read_partition_table, read_text)
from viewbridge.streaming.ledger import ActionLedger, kept_on_time, run_stream

WINDOW_MINUTES = 10


def log_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """The action log files in ``folder`` read as a stream, oldest files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


class DedupJob:
    """Emit each action once: the ledger is the deduplicated sink."""

    def __init__(self, root: str):
        self.ledger = ActionLedger(root)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.ledger.record(batch, batch_id, read_back=False)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.ledger.read(spark)


class WindowCountJob:
    """Actions per ten-minute window of client time and action type.

    Each batch appends its increments ``counts/batch_id=<id>``; the table is
    their sum per (window_start, action_type).
    """

    def __init__(self, root: str, minutes: int = WINDOW_MINUTES):
        self.root = root.rstrip("/")
        self.ledger = ActionLedger(root, columns=("action_type",))
        self.minutes = minutes

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new = kept_on_time(self.ledger.record(batch, batch_id))
        inc = (new.groupBy(F.window("action_ts", f"{self.minutes} minutes").start
                           .cast("timestamp_ntz").alias("window_start"),
                           normalized_code("action_type").alias("action_type"))
               .agg(F.count(F.lit(1)).alias("actions")))
        inc.hint("rebalance").write.mode("overwrite").parquet(f"{self.root}/counts/batch_id={batch_id}")

    def result(self, spark: SparkSession) -> DataFrame:
        inc = spark.read.parquet(f"{self.root}/counts")
        return (inc.groupBy("window_start", "action_type")
                .agg(F.sum("actions").cast("bigint").alias("actions")))


class OrgActivityUpsertJob:
    """Per (date of action_ts, org) actions and users, upserted after every batch.

    Users are counted exactly: a batch's (date, org, user) triples are
    checked against the ledger's earlier kept actions of the touched
    (date, org) keys only. The table is republished with the batch id, so a
    replayed batch that was already applied is skipped.
    """

    def __init__(self, root: str, orgs: DataFrame):
        self.root = root.rstrip("/")
        self.ledger = ActionLedger(root, columns=("user_id", "org_id"))
        self.orgs = orgs.select("org_id", "org_name")

    @staticmethod
    def _empty(spark):
        return spark.createDataFrame([], "cal_date date, org_id bigint, org_name string, "
                                         "actions bigint, users bigint")

    def _applied(self, spark) -> int:
        text = read_text(spark, f"{self.root}/org_daily/_CURRENT")
        return -1 if not text else json.loads(text).get("batch", -1)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = kept_on_time(self.ledger.record(batch, batch_id))
        if batch_id <= self._applied(spark):
            return
        per_user = (new.filter(F.col("org_id").isNotNull())
                    .groupBy(F.to_date("action_ts").alias("cal_date"), "org_id", "user_id")
                    .agg(F.count(F.lit(1)).alias("d_actions")).persist())
        try:
            self._upsert(spark, per_user, batch_id)
        finally:
            per_user.unpersist()

    def _upsert(self, spark: SparkSession, per_user: DataFrame, batch_id: int) -> None:
        dates = sorted(r.cal_date for r in per_user.select("cal_date").distinct().collect())
        if not dates:
            publish_partitions(self._empty(spark), self.root, "org_daily", "cal_date",
                               meta={"batch": batch_id})
            return
        # A kept action of day D was received on D or the next day, so only
        # those ledger date partitions can hold earlier actions of the keys.
        ledger = self.ledger.read_dates(spark, dates[0], dates[-1] + dt.timedelta(days=1))
        earlier = (kept_on_time(ledger.filter(F.col("batch_id") < batch_id))
                   .filter(F.col("org_id").isNotNull() & F.col("user_id").isNotNull())
                   .select(F.to_date("action_ts").alias("cal_date"), "org_id", "user_id").distinct()
                   .withColumn("known", F.lit(True)))
        is_new = F.col("user_id").isNotNull() & F.col("known").isNull()
        inc = (per_user.join(earlier, ["cal_date", "org_id", "user_id"], "left").groupBy("cal_date", "org_id")
               .agg(F.sum("d_actions").alias("d_actions"), F.count_if(is_new).alias("d_users")))
        old = (read_partition_table(spark, self.root, "org_daily", dates)
               if self._applied(spark) >= 0 else self._empty(spark))
        merged = (old.join(inc, ["cal_date", "org_id"], "full")
                  .select("cal_date", "org_id",
                          (F.coalesce("actions", F.lit(0)) + F.coalesce("d_actions", F.lit(0)))
                          .cast("bigint").alias("actions"),
                          (F.coalesce("users", F.lit(0)) + F.coalesce("d_users", F.lit(0)))
                          .cast("bigint").alias("users"))
                  .join(self.orgs, "org_id", "left")
                  .select("cal_date", "org_id", "org_name", "actions", "users"))
        # Only the touched days are rewritten.
        publish_partitions(merged, self.root, "org_daily", "cal_date", meta={"batch": batch_id})

    def result(self, spark: SparkSession) -> DataFrame:
        return read_partition_table(spark, self.root, "org_daily")


class SessionWindowJob:
    """Per-user sessions (30-minute inactivity gap) kept up to date batch by batch.

    The session table holds (user_id, session_start, last_ts, actions). A
    batch's kept actions are first joined within spans of the gap's length.
    An existing session can only absorb them if it ended no more than the
    gap before the batch's earliest action, so only those sessions are taken
    out, merged with the new spans (sorted per user, a new session wherever
    the next start is more than the gap after everything before it) and put
    back. Like a session window's state, a session is carried by its
    aggregate, not by its events. The table is republished with the batch
    id, so a replayed batch that was already applied is skipped.
    """

    def __init__(self, root: str, gap_minutes: int = 30):
        self.root = root.rstrip("/")
        self.ledger = ActionLedger(root, columns=("user_id",))
        self.gap_minutes = gap_minutes

    def _applied(self, spark) -> int:
        text = read_text(spark, f"{self.root}/sessions/_CURRENT")
        return -1 if not text else json.loads(text).get("batch", -1)

    @staticmethod
    def _empty(spark):
        return spark.createDataFrame([], "user_id bigint, session_start timestamp_ntz, "
                                         "last_ts timestamp_ntz, actions bigint, last_date date")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = kept_on_time(self.ledger.record(batch, batch_id))
        applied = self._applied(spark)
        if batch_id <= applied:
            return
        new = new.filter(F.col("user_id").isNotNull())
        lo = new.agg(F.min("action_ts")).first()[0]
        if lo is None:
            publish_partitions(self._empty(spark), self.root, "sessions", "last_date",
                               meta={"batch": batch_id})
            return
        reach = lo - dt.timedelta(minutes=self.gap_minutes)
        # Sessions that can still grow end at or after ``reach``; the table is
        # partitioned by the day of a session's last action, so only the
        # partitions from that day on are read and rewritten.
        recent = []
        if applied >= 0:
            recent = [d for d in current_version(spark, self.root, "sessions")["parts"]
                      if d >= reach.date().isoformat()]
        old = (read_partition_table(spark, self.root, "sessions", recent).drop("last_date")
               if recent else self._empty(spark).drop("last_date"))
        reach_col = F.lit(reach.isoformat(sep=" ")).cast("timestamp_ntz")
        untouched = old.filter(F.col("last_ts") < reach_col)
        # Actions of one user within one span of the gap's length always share a
        # session, so a user's actions reach the window as one row per span.
        spans = (new.groupBy("user_id", F.window("action_ts", f"{self.gap_minutes} minutes").start.alias("_span"))
                 .agg(F.min("action_ts").alias("session_start"), F.max("action_ts").alias("last_ts"),
                      F.count(F.lit(1)).alias("actions")).drop("_span"))
        items = old.filter(F.col("last_ts") >= reach_col).unionByName(spans)
        w = Window.partitionBy("user_id").orderBy("session_start", "last_ts")
        reach_before = F.max("last_ts").over(w.rowsBetween(Window.unboundedPreceding, -1))
        gap = F.timestamp_add("MINUTE", F.lit(self.gap_minutes), reach_before)
        items = items.withColumn("_new", F.when(reach_before.isNull() | (F.col("session_start") > gap), 1)
                                 .otherwise(0))
        items = items.withColumn("_sid", F.sum("_new").over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        merged = (items.groupBy("user_id", "_sid")
                  .agg(F.min("session_start").alias("session_start"), F.max("last_ts").alias("last_ts"),
                       F.sum("actions").cast("bigint").alias("actions"))
                  .drop("_sid"))
        content = untouched.unionByName(merged).withColumn("last_date", F.to_date("last_ts"))
        publish_partitions(content, self.root, "sessions", "last_date",
                           meta={"batch": batch_id}, replaces=recent)

    def result(self, spark: SparkSession) -> DataFrame:
        s = read_partition_table(spark, self.root, "sessions")
        return s.select("user_id", "session_start",
                        F.timestamp_add("MINUTE", F.lit(self.gap_minutes), F.col("last_ts"))
                        .alias("session_end"), "actions")


def run_job(job, stream: DataFrame, checkpoint: str) -> None:
    run_stream(stream, job.process, checkpoint, available_now=True)
