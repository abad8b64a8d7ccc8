"""Point-in-time facts on hand-made histories, and erasure across a stop."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import data_dir, rows_of
from viewbridge.plans import erasure
from viewbridge.sources.lake import read_tables
from viewbridge.sources.tables import publish_table_set, read_table_set


def test_erasure_keeps_all_else_and_settles(spark, tmp_path):
    tables = read_tables(spark, data_dir("odd"), erasure.ERASED_TABLES)
    first = erasure.erase_deleted_users(tables, str(tmp_path)).collect()
    assert sum(r.removed_rows for r in first) > 0 and all(r.remaining_rows == 0 for r in first)
    cleaned = read_table_set(spark, str(tmp_path), erasure.TABLE_SET)
    gone = {r.user_id for r in tables["pl_userinfo"].filter("is_deleted = 1").collect()}
    for name, df in cleaned.items():
        assert df.schema.simpleString() == tables[name].schema.simpleString()
        want = []
        for row in tables[name].collect():
            row = row.asDict()
            if name in erasure.REMOVED_BY and row["user_id"] in gone:
                continue
            if name in erasure.CLEARED_BY and row[erasure.CLEARED_BY[name]] in gone:
                row |= {erasure.CLEARED_BY[name]: None} | erasure.CLEARED_VALUES.get(name, {})
            want.append(tuple(row.values()))
        assert rows_of(map(tuple, df.collect())) == rows_of(want)
    again = erasure.erase_deleted_users(cleaned, str(tmp_path / "again")).collect()
    assert all(r.removed_rows == r.cleared_rows == 0 for r in again)


def test_a_stop_leaves_the_old_set(spark, tmp_path):
    old = {name: spark.range(n) for name, n in (("a", 3), ("b", 4))}
    publish_table_set(old, str(tmp_path), "both")
    broken = spark.range(5).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish_table_set({"a": spark.range(9), "b": broken}, str(tmp_path), "both")
    assert {name: df.count() for name, df in read_table_set(spark, str(tmp_path), "both").items()} == {"a": 3, "b": 4}
