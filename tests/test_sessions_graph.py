"""Sessions, login bursts and graph jobs against brute-force Python versions."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frames import data_dir
from viewbridge.operators.graph import ancestor_pairs, connected_components
from viewbridge.operators.sessions import sessionize

BASE = dt.datetime(2024, 3, 1, 23, 0, 0)


def _brute_sessions(rows, gap_s):
    out = {}
    by_user = {}
    for aid, uid, ts, kind in rows:
        by_user.setdefault(uid, []).append((ts, aid, kind))
    for uid, acts in by_user.items():
        acts.sort()
        no, prev_ts, prev_kind = 0, None, None
        for ts, aid, kind in acts:
            start = prev_ts is None or (ts - prev_ts).total_seconds() > gap_s
            no += 1 if start else 0
            out[aid] = (no, None if start else prev_kind)
            prev_ts, prev_kind = ts, kind
    return out


events = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5 * 24 * 3600),
                            st.sampled_from(["view", "click", "login"])),
                  min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(events)
def test_sessionize_matches_single_pass(spark, evs):
    # User 0 is made hot on purpose: most rows and ties at the same instant.
    rows = [(i, u, BASE + dt.timedelta(seconds=(s // 600) * 600 if u == 0 else s), k)
            for i, (u, s, k) in enumerate(evs)]
    df = spark.createDataFrame(rows, "action_id long, user_id long, event_ts timestamp_ntz, action_kind string")
    got = {r.action_id: (r.session_no, r.prev_action_kind)
           for r in sessionize(df, 1800, carry="action_kind").collect()}
    assert got == _brute_sessions(rows, 1800)


def _orgs_pd(sf):
    return pd.read_parquet(f"{data_dir(sf)}/pl_organization.parquet")


def _chain(o, x):
    ids = set(o.org_id)
    parent = dict(zip(o.org_id, o.parent_org_id))
    chain, seen = [x], {x}
    while True:
        p = parent[chain[-1]]
        if pd.isna(p) or p == chain[-1] or p not in ids:
            return chain, False
        p = int(p)
        if p in seen:
            return chain, True
        chain.append(p)
        seen.add(p)


def test_closure_on_small_graph_with_cycle(spark):
    # 1 <- 2 <- 3, and a cycle 4 -> 5 -> 6 -> 4 with 7 hanging below 6.
    links = spark.createDataFrame([(2, 1), (3, 2), (4, 5), (5, 6), (6, 4), (7, 6)], "node long, parent long")
    nodes = spark.createDataFrame([(i,) for i in range(1, 8)], "node long")
    got = {(r.node, r.ancestor, r.depth) for r in ancestor_pairs(nodes, links).collect()}
    want = {(i, i, 0) for i in range(1, 8)} | {(2, 1, 1), (3, 2, 1), (3, 1, 2),
            (4, 5, 1), (4, 6, 2), (5, 6, 1), (5, 4, 2), (6, 4, 1), (6, 5, 2),
            (7, 6, 1), (7, 4, 2), (7, 5, 3)}
    assert got == want
    cyc = {(r.node, r.depth) for r in ancestor_pairs(nodes, links, include_self=False).collect()
           if r.node == r.ancestor}
    assert cyc == {(4, 3), (5, 3), (6, 3)}


def test_connected_components_small(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 9)], "node long")
    edges = spark.createDataFrame([(8, 7), (7, 6), (6, 5), (2, 3), (4, 4)], "src long, dst long")
    got = {r.node: r.label for r in connected_components(nodes, edges).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 4, 5: 5, 6: 5, 7: 5, 8: 5}
