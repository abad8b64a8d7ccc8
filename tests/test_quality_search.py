"""Profiles, validation, JSON extraction and search terms against Python versions."""

import json
import unicodedata

import pandas as pd
import pytest

from frames import data_dir
from viewbridge.operators.actions import TIE_COLUMNS
from viewbridge.plans import quality, search
from viewbridge.sources.lake import PLATFORM_TABLES, read_table


def _json_object(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _canonical(log: pd.DataFrame) -> pd.DataFrame:
    """Earliest copy per action; among copies logged at once, the one with fewest nulls."""
    nulls = log[list(TIE_COLUMNS)].isna().sum(axis=1)
    ordered = log.assign(_nulls=nulls).sort_values(["logged_at", "_nulls"], kind="stable")
    return ordered.drop_duplicates("action_id").drop(columns="_nulls")


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_profile_matches_pandas(spark, sf):
    got = {(r.table_name, r.column_name): (r.rows, r.nulls, r.distinct_values, r.repeated_rows)
           for r in quality.table_quality_profile_job(spark, data_dir(sf)).collect()}
    for t in PLATFORM_TABLES:
        df = pd.read_parquet(f"{data_dir(sf)}/{t}.parquet")
        repeated = len(df) - len(df.astype(str).drop_duplicates())
        for c in df.columns:
            want = (len(df), int(df[c].isna().sum()), int(df[c].dropna().nunique()), repeated)
            assert got[(t, c.lower())] == want, (t, c)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_validation_matches_python(spark, sf):
    log = pd.read_parquet(f"{data_dir(sf)}/t_useractionlog.parquet")

    def reason(r):
        if pd.isna(r.action_ts):
            return "missing_action_ts"
        if r.action_ts < pd.Timestamp("2024-01-01") or r.action_ts > r.logged_at + pd.Timedelta(days=1):
            return "bad_action_ts"
        if r.detail is not None and _json_object(r.detail) is None:
            return "bad_detail"
        if not pd.isna(r.duration_ms) and r.duration_ms < 0:
            return "negative_duration"
        return None
    want = sorted(((r.action_id, reason(r)) for r in log.itertuples()), key=str)
    out = quality.action_log_validation(read_table(spark, data_dir(sf), "t_useractionlog"))
    got = sorted(((r.action_id, r.reason) for r in out.collect()), key=str)
    assert got == want
    assert all((r.reason is None) == r.valid for r in out.collect())


def test_schema_mismatch_fails(spark):
    with pytest.raises(quality.SchemaMismatch):
        quality.action_log_validation(spark.createDataFrame([(1,)], "action_id int"))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_detail_extraction_matches_python(spark, sf):
    log = _canonical(pd.read_parquet(f"{data_dir(sf)}/t_useractionlog.parquet"))
    want = {}
    for r in log.itertuples():
        obj = _json_object(r.detail)
        ok = obj is not None
        s = (lambda k: obj.get(k) if ok and isinstance(obj.get(k), str) else None)
        page = obj.get("page") if ok else None
        page_no = page if isinstance(page, int) and not isinstance(page, bool) else None
        want[r.action_id] = (ok, s("page"), s("ref"), s("q"), page_no)
    got = {r.action_id: (r.parse_ok, r.page, r.ref, r.q, r.page_no)
           for r in search.detail_json_extraction_job(spark, data_dir(sf)).collect()}
    assert got == want


def test_search_terms_match_python(spark):
    log = _canonical(pd.read_parquet(f"{data_dir('sf0.01')}/t_useractionlog.parquet"))
    counts, users = {}, {}
    for r in log.itertuples():
        if r.action_type.strip().lower() != "search":
            continue
        obj = _json_object(r.detail)
        if obj is None or not isinstance(obj.get("q"), str):
            continue
        term = " ".join(unicodedata.normalize("NFKC", obj["q"]).lower().split())
        if not term:
            continue
        counts[term] = counts.get(term, 0) + 1
        if not pd.isna(r.user_id):
            users.setdefault(term, set()).add(r.user_id)
    want = {t: (n, len(users.get(t, ()))) for t, n in counts.items()}
    got = {r.term: (r.searches, r.users)
           for r in search.search_term_counts_job(spark, data_dir("sf0.01")).collect()}
    assert got == want
    top = search.approx_top_search_terms_job(spark, data_dir("sf0.01")).collect()
    c20 = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    assert len(top) == min(20, len(counts))
    for r in top:
        assert abs(r.approx_searches - counts[r.term]) <= 0.02 * counts[r.term]
        assert counts[r.term] >= 0.95 * c20
    assert {t for t, n in counts.items() if n >= 1.05 * c20} <= {r.term for r in top}
