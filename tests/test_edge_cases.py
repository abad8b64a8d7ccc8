"""Cases at the edges: quoting per database, JSON with extra text, checked rows, redelivered batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewbridge.plans import quality, search
from viewbridge.session import work_dir


@pytest.mark.parametrize("text,valid", [
    ('{"a":1}', True), ('{}', True), (' {"a":[1,2]} ', True), ('{"a":1,"a":2}', True), ('{"a":1} junk', False),
    ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False), ('{"a":1', False), ('[1]', False), ('3', False), ('', False)])
def test_detail_is_valid_only_as_one_json_object(spark, text, valid):
    df = spark.createDataFrame([(text,)], "detail string")
    assert df.select(search.is_json_object(search.parsed_detail())).first()[0] is valid


def log_rows(spark, rows):
    """(action_id, action_ts, logged_at, duration_ms) rows as a whole log."""
    df = spark.createDataFrame(rows, "action_id long, action_ts timestamp_ntz, logged_at timestamp_ntz, duration_ms int")
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in quality.LOG_SCHEMA])


def test_checked_log_splits_into_clean_and_quarantined_rows(spark):
    day = dt.datetime(2025, 3, 1, 12)
    log = log_rows(spark, [(1, day, day, 5), (2, day, day, -5), (3, None, day, 5)])
    root = work_dir(spark, "checked")
    flags = {r.action_id: r.valid for r in quality.write_validated(log, root).collect()}
    assert flags == {1: True, 2: False, 3: False}
    assert [r.action_id for r in quality.clean_rows(spark, root).collect()] == [1]
    assert {r.action_id: r.reason for r in quality.quarantined_rows(spark, root).collect()} == {
        2: "negative_duration", 3: "missing_action_ts"}


def test_batch_of_redeliveries_on_a_new_date_adds_nothing(spark):
    from viewbridge.streaming.jobs import OrgActivityUpsertJob, WindowCountJob
    day = dt.datetime(2025, 3, 1, 12)
    orgs = spark.createDataFrame([(1, "one")], "org_id long, org_name string")
    log = log_rows(spark, [(1, day, day, 5)]).withColumn("org_id", F.lit(1).cast("long")).withColumn(
        "user_id", F.lit(7).cast("long")).withColumn("action_type", F.lit("view"))
    again = log.withColumn("logged_at", F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz"))
    for job in (WindowCountJob(work_dir(spark, "counts")), OrgActivityUpsertJob(work_dir(spark, "orgs"), orgs)):
        job.process(log, 0)
        job.process(again, 1)
        assert [r.actions for r in job.result(spark).collect()] == [1]
