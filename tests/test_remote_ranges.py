"""Text ranges, keyed reads and table comparison against plain reads of small embedded databases."""

import random

import pytest
from pyspark.sql import functions as F
from viewbridge.plans.difference import table_difference


def test_difference_names_every_kind(spark):
    rows = [(i, "x", float(i), None if i % 3 else "y") for i in range(9000)] + [(5, "x", 5.0, "y"), (None, "n", 0.0, None)]
    names = "key long, row string, sign double, part string"  # columns named like those of the comparison
    source = spark.createDataFrame(rows, names)
    assert table_difference(source, source.orderBy(F.rand(1))).count() == 0
    other = [r for r in rows if r[0] not in (7, None)] + [(8, "x", 8.0, None), (9999, "new", None, None)]
    other[99] = (100, None, 100.0, "x")  # the null has moved
    copy = spark.createDataFrame(other, names)
    want = {("7", "missing", 1, 0), (None, "missing", 1, 0), ("8", "extra", 0, 1), ("9999", "extra", 0, 1),
            ("100", "changed", 1, 1)}
    assert {tuple(r) for r in table_difference(source, copy).collect()} == want
    swap = {"missing": "extra", "extra": "missing", "changed": "changed"}
    assert {tuple(r) for r in table_difference(copy, source).collect()} == {(k, swap[d], b, a) for k, d, a, b in want}
    text = lambda df: df.select(F.col("key").cast("string").alias("code"), "row", "sign", "part")
    assert {tuple(r) for r in table_difference(text(source), text(copy)).collect()} == want
