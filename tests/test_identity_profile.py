"""Identity resolution, person-id conflicts and the user dimension against Python versions."""

import re
import unicodedata

import pandas as pd
import pytest

from frames import data_dir
from viewbridge.plans import users
from viewbridge.sources.lake import read_table


def _plid(s):
    if s is None:
        return None
    k = unicodedata.normalize("NFKC", s).strip().upper()
    return k or None


def _mobile(s):
    if s is None:
        return None
    d = re.sub(r"[^0-9]", "", s)
    if len(d) == 13 and d.startswith("86"):
        d = d[2:]
    return d or None


def _email(s):
    if s is None:
        return None
    return s.strip().lower() or None


def test_plid_conflicts_match_python(spark):
    u = pd.read_parquet(f"{data_dir('sf0.01')}/pl_userinfo.parquet")
    by_key = {}
    for r in u.itertuples():
        k = _plid(r.PLID)
        if k is not None:
            by_key.setdefault(k, []).append(int(r.user_id))
    want = {k: (len(v), sorted(v)) for k, v in by_key.items() if len(v) >= 2}
    got = {r.plid_norm: (r.n_users, list(r.user_ids))
           for r in users.plid_normalization_conflicts_job(spark, data_dir("sf0.01")).collect()}
    assert got == want


def test_profile_dimension_matches_python(spark):
    root = data_dir("sf0.01")
    names = {"users": "pl_userinfo", "orgs": "pl_organization", "posts": "pl_post",
             "grants": "pl_user_role_rel", "roles": "pl_roles", "accounts": "pl_openaccount",
             "log": "t_useractionlog"}
    frames = {k: read_table(spark, root, v) for k, v in names.items()}
    got = {r.user_id: r for r in users.user_profile_dimension(**frames).collect()}
    pdf = {k: pd.read_parquet(f"{root}/{v}.parquet") for k, v in names.items()}
    org_name = dict(zip(pdf["orgs"].org_id, pdf["orgs"].org_name))
    post_name = dict(zip(pdf["posts"].post_code, pdf["posts"].post_name))
    role_code = dict(zip(pdf["roles"].role_id, pdf["roles"].role_code))
    g = pdf["grants"]
    g = g[(g.is_deleted == 0) & g.role_id.isin(role_code)]
    roles = g.groupby("user_id").role_id.apply(lambda s: sorted({role_code[x] for x in s})).to_dict()
    acc = pdf["accounts"]
    acc = acc[acc.unbind_at.isna() & acc.user_id.notna()]
    prov = acc.groupby("user_id").provider.apply(lambda s: sorted({p.lower() for p in s})).to_dict()
    assert len(got) == len(pdf["users"])
    for r in pdf["users"].itertuples():
        row = got[r.user_id]
        assert row.plid_norm == _plid(r.PLID)
        assert row.org_name == (None if pd.isna(r.org_id) else org_name.get(r.org_id))
        code = None if r.post_code is None else r.post_code.strip().upper()
        assert row.post_name == post_name.get(code)
        assert list(row.role_codes) == roles.get(r.user_id, [])
        assert list(row.providers) == prov.get(r.user_id, [])
