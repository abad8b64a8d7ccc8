"""Model jobs: activity segments, automation scores and churn prediction.

Features are per-user aggregates computed by Spark from canonical actions
(map-side combined, so a hot account is one row early on); models are Spark
ML estimators trained on the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewbridge.operators.actions import BASE_COLUMNS, ONE_ROW, canonical_actions, deduplicated, earliest_copy
from viewbridge.operators.timecols import micros, ntz
from viewbridge.plans.common import log_table, table
from viewbridge.session import work_dir
from viewbridge.sources.tables import stored

# Action types whose shares describe what a user does.
MIX_TYPES = ("view", "click", "search", "login", "logout", "download", "upload",
             "approve", "comment", "share", "export", "api_call")
DEVICES = ("pc", "mobile", "tablet", "api", "web")


def stored_actions(log: DataFrame) -> DataFrame:
    """The users' actions, one row each with the columns that features need, written once for all of them."""
    if ONE_ROW in log.columns:
        return log
    first = earliest_copy(log.select(*BASE_COLUMNS, "user_id", "device")).filter(F.col("user_id").isNotNull())
    return deduplicated(stored(first, "user-actions"))


def activity_features(log: DataFrame, until: str | None = None) -> DataFrame:
    """Per user: volume, timing, action mix and device mix of actions before ``until``.

    Days and action types are counted apart: with one distinct count each,
    Spark need not copy the rows for every such count.
    """
    log = stored_actions(log)
    acts = canonical_actions(log, "user_id", "device").filter(F.col("user_id").isNotNull())
    if until:
        acts = acts.filter(F.col("event_ts") < ntz(until))
    hour = F.hour("event_ts")
    n = F.count(F.lit(1))
    aggs = [n.alias("actions"), F.countDistinct("event_date").alias("active_days"),
            F.max("event_ts").alias("last_event_ts"), F.min("event_ts").alias("first_event_ts"),
            (F.count(F.when((hour < 6) | (hour >= 22), 1)) / n).alias("night_share"),
            (F.count(F.when(F.dayofweek("event_ts").isin(1, 7), 1)) / n).alias("weekend_share")]
    aggs += [(F.count(F.when(F.lower(F.col("device")) == d, 1)) / n).alias(f"dev_{d}")
             for d in DEVICES]
    mix = [(F.count(F.when(F.col("action_kind") == t, 1)) / n).alias(f"mix_{t}") for t in MIX_TYPES]
    kinds = acts.groupBy("user_id").agg(F.countDistinct("action_kind").alias("action_types"), *mix)
    return acts.groupBy("user_id").agg(*aggs).join(kinds, "user_id")


def timing_regularity(log: DataFrame) -> DataFrame:
    """Per user: mean and coefficient of variation of gaps between consecutive actions.

    Gaps are taken inside (user, day) partitions, so a busy account spreads
    over many tasks; the first gap of each day is left out.
    """
    acts = canonical_actions(log, "user_id", "device").filter(F.col("user_id").isNotNull()).select(
        "user_id", "event_date", micros("event_ts").alias("us"))
    w = Window.partitionBy("user_id", "event_date").orderBy("us")
    gaps = acts.withColumn("gap", (F.col("us") - F.lag("us").over(w)) / 1e6).filter(
        F.col("gap").isNotNull())
    return gaps.groupBy("user_id").agg(
        F.avg("gap").alias("gap_mean_s"),
        (F.stddev_pop("gap") / F.greatest(F.avg("gap"), F.lit(1e-3))).alias("gap_cv"))


def user_activity_clusters(log: DataFrame, users: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Segment users by standardized activity profile with k-means."""
    feats = activity_features(log).join(users.select("user_id"), "user_id", "left_semi")
    cols = (["log_actions", "log_active_days", "night_share", "weekend_share", "action_types"]
            + [f"mix_{t}" for t in MIX_TYPES] + [f"dev_{d}" for d in DEVICES])
    feats = (feats.withColumn("log_actions", F.log1p("actions"))
             .withColumn("log_active_days", F.log1p("active_days")).fillna(0.0, cols))
    feats = stored(feats, "user-features")  # read by every step of the fit and by the result
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")])
    model = pipe.fit(feats)
    return model.transform(feats).select(
        "user_id", F.col("cluster").cast("int"), "actions", "active_days", "night_share",
        F.col("mix_api_call").alias("api_call_share"))


def user_activity_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return user_activity_clusters(log_table(spark, root), table(spark, root, "pl_userinfo"))


def bot_account_scoring(log: DataFrame, users: DataFrame, grants: DataFrame) -> DataFrame:
    """Score in [0, 1] of how automated an account's actions look.

    The score is a logistic of standardized evidence: volume per active day,
    share of API calls, regular spacing (low gap variation), night activity
    and a narrow action mix. Weights are fixed and explainable; every input
    is a Spark aggregate.
    """
    log = stored_actions(log)
    f = activity_features(log).join(timing_regularity(log), "user_id", "left")
    roles = (grants.filter(F.col("is_deleted") == 0).groupBy("user_id")
             .agg(F.countDistinct("role_id").alias("n_roles")))
    f = (f.join(users.select("user_id", "user_name"), "user_id", "left")
         .join(roles, "user_id", "left").fillna(0, ["n_roles"])
         .withColumn("per_day", F.col("actions") / F.col("active_days"))
         .withColumn("gap_cv", F.coalesce("gap_cv", F.lit(1.0))))
    f = stored(f, "user-features")  # read for the mean and for the result
    stats = f.agg(F.avg(F.log1p("per_day")).alias("m"), F.stddev_pop(F.log1p("per_day")).alias("s")).first()
    mean, std = (stats["m"] or 0.0), max(stats["s"] or 0.0, 1e-6)
    z = f
    zpd = (F.log1p("per_day") - F.lit(mean)) / F.lit(std)
    zpd = F.greatest(F.least(zpd, F.lit(3.0)), F.lit(-3.0))
    # Regular spacing only counts as evidence once there are enough gaps to tell.
    weight = F.least(F.col("actions") / F.lit(50.0), F.lit(1.0))
    regular = weight * (1 - F.least(F.col("gap_cv"), F.lit(1.0)))
    logit = (0.8 * zpd + 4.0 * F.col("mix_api_call") + 1.5 * regular
             + 1.0 * F.col("night_share") - 0.25 * F.col("action_types") - 0.5)
    return z.select("user_id", "user_name", "actions", "active_days",
                    F.col("per_day").alias("actions_per_day"),
                    F.col("mix_api_call").alias("api_call_share"), "gap_cv", "night_share",
                    "n_roles", (1 / (1 + F.exp(-logit))).alias("bot_score"))


def bot_account_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    return bot_account_scoring(log_table(spark, root), table(spark, root, "pl_userinfo"),
                               table(spark, root, "pl_user_role_rel"))


def churn_frame(log: DataFrame, users: DataFrame, grants: DataFrame, accounts: DataFrame,
                cutoff: dt.datetime, horizon_days: int = 60, active_days: int = 90) -> DataFrame:
    """Users active in the ``active_days`` before ``cutoff`` with features from before it
    and ``label`` = 1 when they have no action in the ``horizon_days`` after it."""
    c = cutoff.isoformat(sep=" ")
    log = stored_actions(log)
    feats = activity_features(log, until=c)
    feats = feats.filter(F.col("last_event_ts") >= F.timestamp_add("DAY", F.lit(-active_days), ntz(c)))
    acts = canonical_actions(log, "user_id").filter(F.col("user_id").isNotNull())
    later = (acts.filter((F.col("event_ts") >= ntz(c))
                         & (F.col("event_ts") < F.timestamp_add("DAY", F.lit(horizon_days), ntz(c))))
             .select("user_id").distinct().withColumn("_back", F.lit(1)))
    roles = (grants.filter((F.col("is_deleted") == 0) & (F.col("granted_at") < ntz(c)))
             .groupBy("user_id").agg(F.countDistinct("role_id").alias("n_roles")))
    bound = (accounts.filter((F.col("bind_at") < ntz(c))
                             & (F.col("unbind_at").isNull() | (F.col("unbind_at") >= ntz(c))))
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_accounts")))
    u = users.select("user_id", "status", "is_deleted")
    return (feats.join(u, "user_id")
            .join(roles, "user_id", "left").join(bound, "user_id", "left").join(later, "user_id", "left")
            .fillna(0, ["n_roles", "n_accounts", "_back"])
            .withColumn("days_idle", F.timestamp_diff("SECOND", "last_event_ts", ntz(c)) / 86400.0)
            .withColumn("tenure_days", F.timestamp_diff("SECOND", "first_event_ts", ntz(c)) / 86400.0)
            .withColumn("log_actions", F.log1p("actions"))
            .withColumn("label", (F.col("_back") == 0).cast("double")).drop("_back"))


CHURN_FEATURES = ["log_actions", "active_days", "days_idle", "tenure_days", "night_share",
                  "weekend_share", "action_types", "n_roles", "n_accounts", "status",
                  "mix_api_call", "mix_login", "mix_search", "mix_view"]


def train_churn_model(frame: DataFrame, seed: int = 11):
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    # A fitted model carries its training summary, and with it the session, to the tasks; that
    # fails once the session has observed any rows. A model read back has no summary.
    path = work_dir(frame.sparkSession, "churn-model")
    pipe.fit(frame.fillna(0.0, CHURN_FEATURES)).write().save(path)
    return PipelineModel.load(path)


def user_churn_model(log: DataFrame, users: DataFrame, grants: DataFrame, accounts: DataFrame,
                     as_of: dt.datetime = dt.datetime(2026, 1, 1), horizon_days: int = 60) -> DataFrame:
    """Train on the snapshot ``horizon_days`` before ``as_of`` (labels known), then score the
    users active at ``as_of`` for stopping in the next ``horizon_days``."""
    train_at = as_of - dt.timedelta(days=horizon_days)
    log = stored_actions(log)
    train = churn_frame(log, users, grants, accounts, train_at, horizon_days)
    model = train_churn_model(stored(train, "user-features"))
    now = churn_frame(log, users, grants, accounts, as_of, horizon_days).fillna(0.0, CHURN_FEATURES)
    scored = model.transform(now)
    p = vector_to_array("probability")[1]
    return scored.select("user_id", F.lit(as_of.date()).alias("as_of"),
                         p.alias("churn_probability"), (p >= 0.5).alias("predicted_churn"),
                         "days_idle", "actions")


def user_churn_model_job(spark: SparkSession, root: str) -> DataFrame:
    return user_churn_model(log_table(spark, root), table(spark, root, "pl_userinfo"),
                            table(spark, root, "pl_user_role_rel"), table(spark, root, "pl_openaccount"))
