"""Gap-based sessionization that stays parallel under hot users.

A plain ``lag`` window partitioned by user sends every action of one user to
one task; an integration account with a tenth of all rows would then run as a
single task. Instead the work is split per (user, day):

1. inside each (user, day) partition, ``lag`` finds the gap to the previous
   action and a running sum numbers the session starts seen so far;
2. a small per-(user, day) summary (first and last event, starts inside the
   day, the last value of a carried column) is ordered per user; one row per
   active day, so even the busiest user has at most one row per day there;
   a cumulative sum over it gives each day's offset of earlier sessions and
   decides whether the day's first action opens a new session;
3. the summary is joined back on (user, day), which is already the
   partitioning of step 1.

The result is exact: the session numbers equal those of a single ordered pass
over each user's actions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewbridge.operators.timecols import micros


def sessionize(actions: DataFrame, gap_seconds: int = 1800, user_col: str = "user_id",
               time_col: str = "event_ts", tie_col: str = "action_id",
               carry: str | None = None) -> DataFrame:
    """Add ``session_no`` (1, 2, ... per user in time order).

    Actions are ordered per user by ``time_col`` then ``tie_col``; a session
    starts at a user's first action and wherever the gap to the previous one
    exceeds ``gap_seconds``. With ``carry``, a column ``prev_<carry>`` holds
    that column's value on the previous action of the same session (null on
    the first action of a session).

    Pass only the columns the caller needs: the per-day summary keeps the
    day's last row whole, so both branches read the same columns and Spark
    reuses one (user, day) shuffle for them.
    """
    gap_us = int(gap_seconds) * 1_000_000
    a = (actions
         .withColumn("_day", F.to_date(F.col(time_col)))
         .withColumn("_us", micros(time_col)))
    row_cols = [c for c in a.columns if c not in ("_us",)]
    w_in = Window.partitionBy(user_col, "_day").orderBy("_us", tie_col)
    a = a.withColumn("_prev_us", F.lag("_us").over(w_in))
    if carry:
        a = a.withColumn("_prev_carry", F.lag(carry).over(w_in))
    a = a.withColumn(
        "_inner_start",
        F.when(F.col("_prev_us").isNotNull() & ((F.col("_us") - F.col("_prev_us")) > gap_us), 1)
        .otherwise(0))
    a = a.withColumn(
        "_inner_run",
        F.sum("_inner_start").over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    last_row = F.max(F.struct("_us", tie_col, *[c for c in row_cols if c != tie_col]))
    days = a.groupBy(user_col, "_day").agg(
        F.min("_us").alias("_first_us"), last_row.alias("_last"),
        F.sum("_inner_start").alias("_inner_starts"))
    days = days.withColumn("_last_us", F.col("_last._us"))
    w_days = Window.partitionBy(user_col).orderBy("_day")
    days = days.withColumn("_prev_last_us", F.lag("_last_us").over(w_days))
    if carry:
        days = days.withColumn("_prev_day_carry", F.lag(F.col("_last").getField(carry)).over(w_days))
    days = days.withColumn(
        "_opens",
        F.when(F.col("_prev_last_us").isNull()
               | ((F.col("_first_us") - F.col("_prev_last_us")) > gap_us), 1).otherwise(0))
    days = days.withColumn(
        "_offset",
        F.coalesce(F.sum(F.col("_opens") + F.col("_inner_starts")).over(
            w_days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    keep = [user_col, "_day", "_offset", "_opens"] + (["_prev_day_carry"] if carry else [])
    out = a.join(days.select(*keep), [user_col, "_day"])
    out = out.withColumn(
        "session_no",
        (F.col("_offset") + F.col("_opens") + F.col("_inner_run")).cast("int"))
    if carry:
        first_in_day = F.col("_prev_us").isNull()
        out = out.withColumn(
            f"prev_{carry}",
            F.when(first_in_day,
                   F.when(F.col("_opens") == 0, F.col("_prev_day_carry")))
            .otherwise(F.when(F.col("_inner_start") == 0, F.col("_prev_carry"))))
    drop = [c for c in out.columns if c.startswith("_")]
    return out.drop(*drop)
