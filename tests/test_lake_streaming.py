"""Lake and streaming jobs: every row once across stops, idempotent reruns."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from frames import data_dir
from viewbridge.plans import quality
from viewbridge.sources.lake import read_table
from viewbridge.sources.tables import publish_table, read_published
from viewbridge.session import work_dir
from viewbridge.streaming import jobs as S

SF = "sf0.001"


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_half_written_version_is_invisible(spark):
    target = work_dir(spark, "publish-test")
    df = spark.createDataFrame([(1,), (2,)], "a int")
    publish_table(df, target, "t")
    # A stopped writer leaves a version folder that no pointer names.
    spark.createDataFrame([(9,)], "a int").write.parquet(f"{target}/t/v-abandoned")
    assert sorted(r.a for r in read_published(spark, target, "t").collect()) == [1, 2]


def test_stream_dedup_and_counts_survive_restart(spark):
    root = data_dir(SF)
    log = read_table(spark, root, "t_useractionlog")
    base = work_dir(spark, "stream-test").replace("file:", "")
    staged = f"{base}/staged"
    (log.repartitionByRange(4, "logged_at").sortWithinPartitions("logged_at")
     .write.parquet(staged))
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    source = f"{base}/source"
    os.makedirs(source)
    dedup, counts = S.DedupJob(f"{base}/d"), S.WindowCountJob(f"{base}/c")
    for part in (files[:2], files[2:]):
        for f in part:
            os.link(f"{staged}/{f}", f"{source}/{f}")
            os.utime(f"{source}/{f}", (1_700_000_000, 1_700_000_000 + files.index(f)))
        S.run_job(dedup, S.log_stream(spark, source, quality.LOG_SCHEMA), f"{base}/ck-d")
        S.run_job(counts, S.log_stream(spark, source, quality.LOG_SCHEMA), f"{base}/ck-c")
    out = dedup.result(spark)
    assert out.count() == log.select("action_id").distinct().count()
    first = log.groupBy("action_id").agg(F.min("logged_at").alias("logged_at"))
    assert out.join(first, ["action_id", "logged_at"], "left_anti").count() == 0
    total = counts.result(spark).agg(F.sum("actions")).first()[0]
    kept = (quality.action_log_dedup(log)
            .filter(F.col("action_ts").isNotNull() & (F.col("action_ts") <= F.col("logged_at"))
                    & (F.col("logged_at") <= F.timestamp_add("HOUR", F.lit(24), F.col("action_ts"))))
            .count())
    assert total == kept


@pytest.mark.parametrize("sf", [SF, "odd"])
def test_stream_sessions_equal_batch_sessions(spark, sf):
    from viewbridge.operators.sessions import sessionize
    from viewbridge.streaming.ledger import kept_on_time
    log = read_table(spark, data_dir(sf), "t_useractionlog")
    base = work_dir(spark, "stream-sessions").replace("file:", "")
    staged = f"{base}/staged"
    log.repartitionByRange(6, "logged_at").sortWithinPartitions("logged_at").write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    source = f"{base}/source"
    os.makedirs(source)
    job = S.SessionWindowJob(f"{base}/s")
    for part in (files[:3], files[3:]):
        for f in part:
            os.link(f"{staged}/{f}", f"{source}/{f}")
            os.utime(f"{source}/{f}", (1_700_000_000, 1_700_000_000 + files.index(f)))
        S.run_job(job, S.log_stream(spark, source, quality.LOG_SCHEMA), f"{base}/ck")
    kept = (kept_on_time(quality.action_log_dedup(log)).filter(F.col("user_id").isNotNull())
            .select("action_id", "user_id", "action_ts"))
    batch = (sessionize(kept, 1800, time_col="action_ts")
             .groupBy("user_id", "session_no")
             .agg(F.min("action_ts").alias("s"), F.max("action_ts").alias("l"), F.count(F.lit(1)).alias("n"))
             .select("user_id", "s", F.timestamp_add("MINUTE", F.lit(30), F.col("l")).alias("e"), "n"))
    assert _multiset(job.result(spark)) == _multiset(batch)


@pytest.mark.parametrize("job, column", [
    (lambda root, orgs: S.WindowCountJob(root), {"action_type"}),
    (lambda root, orgs: S.OrgActivityUpsertJob(root, orgs), {"user_id", "org_id"}),
    (lambda root, orgs: S.SessionWindowJob(root), {"user_id"}),
])
def test_stream_ledger_keeps_only_what_its_job_reads(spark, job, column):
    at = dt.datetime(2024, 1, 1, 9)
    fields = {"action_id": 1, "user_id": 2, "org_id": 3, "action_type": "view", "action_ts": at, "logged_at": at}
    row = tuple(fields.get(f.name) for f in quality.LOG_SCHEMA)
    job = job(work_dir(spark, "narrow-ledger"), spark.createDataFrame([(3, "o")], "org_id bigint, org_name string"))
    job.process(spark.createDataFrame([row], quality.LOG_SCHEMA), 0)
    assert set(job.ledger.read(spark).columns) == {"action_id", "action_ts", "logged_at"} | column


def test_stream_upsert_counts_users_once_across_batches(spark):
    at = dt.datetime(2024, 1, 1, 9)
    orgs = spark.createDataFrame([(3, "o")], "org_id bigint, org_name string")
    job = S.OrgActivityUpsertJob(work_dir(spark, "upsert-users"), orgs)
    for batch_id, actions in enumerate([[(1, 7), (2, 7), (3, None)], [(3, None), (4, 7), (5, 8), (6, None)]]):
        rows = [tuple({"action_id": a, "user_id": u, "org_id": 3, "action_ts": at, "logged_at": at}.get(f.name)
                      for f in quality.LOG_SCHEMA) for a, u in actions]
        job.process(spark.createDataFrame(rows, quality.LOG_SCHEMA), batch_id)
    assert [(r.actions, r.users) for r in job.result(spark).collect()] == [(6, 2)]


def test_partition_publish_replaces_only_touched_partitions(spark):
    from viewbridge.sources.tables import publish_partitions, read_partition_table
    target = work_dir(spark, "parts-test")
    first = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4)], "k string, v int")
    publish_partitions(first, target, "t", "k", meta={"batch": 0})
    publish_partitions(spark.createDataFrame([("b", 30)], "k string, v int"), target, "t", "k",
                       meta={"batch": 1}, replaces=["b", "c"])
    assert _multiset(read_partition_table(spark, target, "t")) == [("a", 1), ("a", 2), ("b", 30)]
    assert _multiset(read_partition_table(spark, target, "t", ["b"])) == [("b", 30)]
