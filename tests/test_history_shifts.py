"""Intervals from snapshots, and steady periods against trying out every division."""

import datetime as dt
import math

import numpy as np
import pytest

from viewbridge.plans.history import SnapshotHistory


def test_any_snapshot_can_be_restored(spark, tmp_path):
    # Made-up snapshots: id -> (valid_to, key); the columns are named like those of the history.
    days = [{1: ("a", 1), 2: ("b", None), 3: (None, None)}, {1: ("a", 1), 2: ("b", 2)},
            {1: ("A", 1), 2: ("b", None), 3: (None, None)}, {}, {1: ("a", 1), 4: ("d", 4)}]
    history = SnapshotHistory(str(tmp_path), "people", "id", ["state", "key"])
    frame = lambda held: spark.createDataFrame([(i, *values) for i, values in held.items()], "id long, state string, key int")
    dates = [dt.date(2024, month, 1) for month in range(1, 6)]
    for date, held in zip(dates, days):
        history.take(date, frame(held))
        history.take(date, frame({}))  # the latest one again
    rows = history.read(spark).collect()
    assert len(rows) == len({(r.id, r.valid_from) for r in rows}) == 9
    for date, held in zip(dates, days):
        then = {r.id: (r.state, r.key) for r in rows if r.valid_from <= date and (r.valid_to is None or r.valid_to > date)}
        assert then == held
    with pytest.raises(ValueError):
        history.take(dates[0], frame({}))
