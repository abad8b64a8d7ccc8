"""Canonical actions: the action log with redeliveries and repeats removed.

The log is at-least-once: a client event (``action_id``) may be delivered
again later (same content, later ``logged_at``) and some rows repeat exactly.
Every activity report counts *actions*, so they all start here:

* one row per ``action_id``: the copy with the earliest ``logged_at``;
* ``event_ts``: the client time ``action_ts`` when it is plausible (inside the
  platform's action span), otherwise the server receipt time ``logged_at``;
* ``event_date`` and the normalized ``action_kind`` (trimmed, lower case).

The choice of the earliest copy is a ``row_number() = 1`` window over
``action_id``; Spark turns it into a partial group limit before the shuffle
and a final one after it, so only one row per key and map task crosses the
network. ``action_id`` is close to unique, so the shuffle has no hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewbridge.operators.timecols import ntz

# Client clocks outside this span are not trusted; such rows use logged_at.
ACTION_SPAN_START = "2024-01-01 00:00:00"
ACTION_SPAN_END = "2026-01-01 00:00:00"

# Characters stripped from both ends of free-text codes.
WHITESPACE = " \t\n\r\f\u000b"

LOG_COLUMNS = (
    "action_id", "user_id", "org_id", "session_id", "action_type", "module",
    "action_ts", "logged_at", "client_ip", "device", "app_version",
    "duration_ms", "action_value", "detail",
)


def normalized_code(col) -> Column:
    """Trim surrounding white space and lower-case (``' Login '`` -> ``'login'``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c, F.lit(WHITESPACE)))


def plausible_action_ts(col="action_ts") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ntz(ACTION_SPAN_START)) & (c < ntz(ACTION_SPAN_END))


def event_time(action_ts="action_ts", logged_at="logged_at") -> Column:
    return F.when(plausible_action_ts(action_ts), F.col(action_ts)).otherwise(F.col(logged_at))


# Columns whose nulls make a copy less complete; among copies logged at the
# same instant the most complete one is kept, then ties go by these values.
TIE_COLUMNS = ("user_id", "org_id", "action_ts", "action_type", "module", "session_id",
               "device", "app_version", "duration_ms", "action_value", "detail", "client_ip")


def copy_order(columns) -> list[Column]:
    """Deterministic order of the copies of one action: earliest receipt, most complete."""
    present = [c for c in TIE_COLUMNS if c in columns]
    nulls = sum((F.col(c).isNull().cast("int") for c in present), F.lit(0))
    return ([F.col("logged_at").asc(), nulls.asc()]
            + [F.col(c).asc_nulls_last() for c in present])


def earliest_copy(log: DataFrame, key: str = "action_id") -> DataFrame:
    """Keep, per ``key``, its earliest-logged (then most complete) row: one row per key."""
    w = Window.partitionBy(key).orderBy(*copy_order(log.columns))
    return log.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


BASE_COLUMNS = ("action_id", "logged_at", "action_ts", "action_type")


ONE_ROW = "_one_row_per_action"


def deduplicated(log: DataFrame) -> DataFrame:
    """Declare that a log already holds one row per action (as :func:`dedup_with_copies` gives it).

    Every report then skips its own dedup shuffle.
    """
    return log.withColumn(ONE_ROW, F.lit(True))


def canonical_actions(log: DataFrame, *needed: str) -> DataFrame:
    """One row per action with ``event_ts``, ``event_date`` and ``action_kind`` added.

    ``needed`` names the log columns a report uses beyond the base ones
    (action_id, logged_at, action_ts, action_type). The log is projected to
    them before the dedup shuffle, so a report never ships columns it does
    not read (the JSON ``detail`` above all); ties between copies logged at
    the same instant are broken on those columns. Without ``needed`` every
    column is kept.

    A log passed through :func:`deduplicated` is not deduplicated again.
    """
    known = ONE_ROW in log.columns
    log = log.drop(ONE_ROW)
    if needed:
        keep = list(BASE_COLUMNS) + [c for c in needed if c not in BASE_COLUMNS]
        log = log.select(*keep)
    first = log if known else earliest_copy(log)
    return (first
            .withColumn("event_ts", event_time())
            .withColumn("event_date", F.to_date("event_ts"))
            .withColumn("action_kind", normalized_code("action_type")))


def dedup_with_copies(log: DataFrame) -> DataFrame:
    """The earliest copy of every action plus ``copies``, the rows sharing its action_id."""
    w_all = Window.partitionBy("action_id")
    w_ord = w_all.orderBy(*copy_order(log.columns))
    return (log
            .withColumn("copies", F.count(F.lit(1)).over(w_all))
            .withColumn("_rn", F.row_number().over(w_ord))
            .filter(F.col("_rn") == 1)
            .drop("_rn"))


# Reference SQL (DuckDB dialect) for the canonical actions, used as a CTE
# prefix by the reports' reference queries in tests.
COPY_ORDER_SQL = ("logged_at, "
                  + " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in TIE_COLUMNS) + ", "
                  + ", ".join(f"{c} ASC NULLS LAST" for c in TIE_COLUMNS))

CANONICAL_ACTIONS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY """ + COPY_ORDER_SQL + """) AS rn
  FROM t_useractionlog),
acts AS (
  SELECT *,
         CASE WHEN action_ts >= TIMESTAMP '2024-01-01' AND action_ts < TIMESTAMP '2026-01-01'
              THEN action_ts ELSE logged_at END AS event_ts,
         CAST(CASE WHEN action_ts >= TIMESTAMP '2024-01-01' AND action_ts < TIMESTAMP '2026-01-01'
              THEN action_ts ELSE logged_at END AS DATE) AS event_date,
         lower(trim(action_type)) AS action_kind
  FROM ranked WHERE rn = 1)
"""
