"""Model jobs: shapes, ranges and held-out quality."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from frames import data_dir
from viewbridge.plans import models
from viewbridge.sources.lake import read_table


def _t(spark, name, sf="sf0.01"):
    return read_table(spark, data_dir(sf), name)


def test_churn_model_beats_chance_on_later_snapshot(spark):
    log, users = _t(spark, "t_useractionlog"), _t(spark, "pl_userinfo")
    grants, accounts = _t(spark, "pl_user_role_rel"), _t(spark, "pl_openaccount")
    train = models.churn_frame(log, users, grants, accounts, dt.datetime(2025, 6, 1))
    test = models.churn_frame(log, users, grants, accounts, dt.datetime(2025, 9, 1))
    model = models.train_churn_model(train)
    scored = model.transform(test.fillna(0.0, models.CHURN_FEATURES))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    assert auc > 0.6


def test_churn_output(spark):
    out = models.user_churn_model_job(spark, data_dir("sf0.01"))
    rows = out.collect()
    assert rows and all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    assert len({r.user_id for r in rows}) == len(rows)


def test_clusters_cover_every_active_user(spark):
    out = models.user_activity_clusters_job(spark, data_dir("sf0.01"))
    n_users = (_t(spark, "t_useractionlog").filter(F.col("user_id").isNotNull())
               .join(_t(spark, "pl_userinfo").select("user_id"), "user_id", "left_semi")
               .select("user_id").distinct().count())
    assert out.count() == n_users
    assert out.select("cluster").distinct().count() > 1


def test_bot_score_ranks_the_integration_account_first(spark):
    out = models.bot_account_scoring_job(spark, data_dir("sf0.01"))
    top = out.orderBy(F.col("bot_score").desc()).first()
    assert top.user_name == "svc_sync"
    assert out.filter((F.col("bot_score") < 0) | (F.col("bot_score") > 1)).count() == 0


def test_churn_model_scores_after_rows_were_observed(spark):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()
    features = [(F.col("id") % (i + 2)).cast("double").alias(c) for i, c in enumerate(models.CHURN_FEATURES)]
    frame = spark.range(60).select(*features, (F.col("id") % 2).cast("double").alias("label"))
    scored = models.train_churn_model(frame).transform(frame)
    assert [r.prediction for r in scored.collect()] == [r.label for r in frame.collect()]
