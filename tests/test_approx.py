"""Approximate reports stay inside their stated error bounds."""

import math

import pandas as pd

from frames import data_dir
from test_quality_search import _canonical
from viewbridge.plans import activity


def _actions(sf="sf0.01"):
    log = _canonical(pd.read_parquet(f"{data_dir(sf)}/t_useractionlog.parquet"))
    plausible = (log.action_ts >= pd.Timestamp("2024-01-01")) & (log.action_ts < pd.Timestamp("2026-01-01"))
    log = log.assign(event_ts=log.action_ts.where(plausible, log.logged_at))
    return log.assign(event_date=log.event_ts.dt.date)


def test_quantiles_within_rank_bounds(spark):
    acts = _actions()
    acts = acts[acts.duration_ms.notna() & (acts.duration_ms >= 0)]
    acts = acts.assign(kind=acts.action_type.str.strip().str.lower())
    got = {r.action_type: r for r in activity.approx_duration_quantiles_job(spark, data_dir("sf0.01")).collect()}
    for kind, grp in acts.groupby("kind"):
        v = sorted(grp.duration_ms.astype(float))
        n = len(v)
        row = got[kind]
        assert row.n == n

        def exact(q):
            q = min(max(q, 0.0), 1.0)
            k = max(math.ceil(q * n), 1)
            return v[k - 1]
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert exact(q - 0.01) <= est <= exact(q + 0.01), (kind, q)


def test_distinct_users_within_five_percent(spark):
    acts = _actions()
    exact = acts[acts.user_id.notna()].groupby("event_date").user_id.nunique().to_dict()
    got = {r.cal_date: r.approx_users for r in activity.approx_daily_distinct_users_job(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n
