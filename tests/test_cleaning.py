"""Clean table copies against a plain Python version, on their own output and on empty tables."""

import unicodedata

import pytest

from frames import data_dir, rows_of
from viewbridge.plans import cleaning
from viewbridge.sources.lake import PLATFORM_TABLES, read_tables
from viewbridge.sources.tables import read_table_set


def expected(tables):
    """Per table: the clean rows and how many of them differ from their source rows."""
    keys = {t: {r[k] for r in tables[t]} - {None} for t, k in (cleaning.USER, cleaning.ORG, cleaning.ROLE, cleaning.POST)}
    found = {}
    for name, rows in tables.items():
        if name == "t_useractionlog":
            first = {}
            for r in rows:
                rank = (r["logged_at"], sum(v is None for v in r.values()))
                if r["action_id"] not in first or rank < first[r["action_id"]][0]:
                    first[r["action_id"]] = (rank, r)
            rows = [r for _, r in first.values()]
        clean, changed = [], 0
        for old in rows:
            new = dict(old)
            for column, change in (("action_type", str.lower), ("provider", str.lower), ("PLID", str.upper)):
                if new.get(column) is not None:
                    text = unicodedata.normalize("NFKC", new[column]) if column == "PLID" else new[column]
                    new[column] = change(text.strip())
            if name == "pl_userinfo" and new["post_code"] is not None:
                new["post_code"] = new["post_code"].strip().upper()
            if name == "pl_user_role_rel" and not (
                    new["user_id"] in keys["pl_userinfo"] and new["role_id"] in keys["pl_roles"]):
                continue
            for column, (table, _) in cleaning.REFERENCES.get(name, {}).items():
                if new[column] not in keys[table]:
                    new[column] = None
            if name == "pl_organization" and new["parent_org_id"] == new["org_id"]:
                new["parent_org_id"] = None
            clean.append(new)
            changed += new != old
        found[name] = clean, changed
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_clean_tables_equal_a_plain_version_and_settle(spark, tmp_path, folder):
    tables = read_tables(spark, data_dir(folder), PLATFORM_TABLES)
    report = {r.table_name: tuple(r)[1:] for r in cleaning.write_clean_tables(tables, str(tmp_path)).collect()}
    written = read_table_set(spark, str(tmp_path), cleaning.TABLE_SET)
    rows = {name: [r.asDict() for r in df.collect()] for name, df in tables.items()}
    for name, (clean, changed) in expected(rows).items():
        assert report[name] == (len(rows[name]), len(clean), changed), name
        assert written[name].dtypes == tables[name].dtypes
        assert rows_of(map(tuple, written[name].collect())) == rows_of(tuple(r.values()) for r in clean), name
    again = cleaning.write_clean_tables(written, str(tmp_path / "again")).collect()
    assert all(r.source_rows == r.written_rows and r.changed_rows == 0 for r in again)


def test_empty_tables_stay_empty(spark, tmp_path):
    tables = {name: df.limit(0) for name, df in read_tables(spark, data_dir("odd"), PLATFORM_TABLES).items()}
    report = cleaning.write_clean_tables(tables, str(tmp_path)).collect()
    assert [tuple(r)[1:] for r in report] == [(0, 0, 0)] * 8
    assert all(df.count() == 0 for df in read_table_set(spark, str(tmp_path), cleaning.TABLE_SET).values())
