"""Fingerprints: how near their estimates come to the true overlap of texts, and what merging them gives."""

import random

from pyspark.sql import functions as F

from viewbridge.llm import sketches

VOCABULARY = [f"word{i}" for i in range(3000)]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def test_a_part_is_found_in_a_much_longer_text(spark):
    part, book, other = prose(1, 1500), prose(2, 60_000), prose(3, 1500)
    rows = [("whole", part, f"{book} {part} {book}"), ("half", f"{part} {other}", f"{book} {part}"), ("none", other, book)]
    df = spark.createDataFrame(rows, "name string, part string, whole string")
    a, b = sketches.fingerprint(F.col("part")), sketches.fingerprint(F.col("whole"))
    got = {r.name: r for r in df.select("name", sketches.containment(a, b).alias("found"), sketches.likeness(b, a).alias("like"),
                                        sketches.containment(b, a).alias("back")).collect()}
    assert got["whole"].found == got["whole"].like == 1 and got["whole"].back < 0.05
    assert abs(got["half"].found - 0.5) < 0.1 and got["none"].found == 0


def test_kept_hashes_are_a_fixed_share_of_all():
    hashes = sketches.shingle_hashes(prose(4, 80_000).encode())
    kept = sketches.kept_hashes(prose(4, 80_000).encode())
    assert abs(len(kept) / len(hashes) - 1 / 8) < 0.01
    assert set(kept.tolist()) == {h for h in hashes.tolist() if h < 2 ** 63 // 8}


def test_equal_short_and_missing_texts(spark):
    rows = [("One  two\nTHREE", "one two three"), ("a b", "a c"), (None, ""), ("", "word"), (prose(5, 40), None),
            ("x " * 50_000, "x x x x x x")]
    df = spark.createDataFrame(rows, "rank string, sketch string")  # any column names will do
    a, b = sketches.fingerprint(F.col("rank")), sketches.fingerprint(F.col("sketch"))
    got = df.select(sketches.likeness(a, b), F.size(a), F.size(b), sketches.as_text(a) == sketches.as_text(b)).collect()
    assert [r[0] for r in got] == [1, 0, 1, 0, 0, 1]
    assert [min(r[1:3]) for r in got] == [1, 1, 0, 0, 0, 1]
    assert [r[3] for r in got] == [True, False, True, False, False, True]
    assert df.limit(0).select(a, b).count() == 0


def test_merged_fingerprints_equal_those_of_all_shingles(spark):
    texts = [prose(6, 900), prose(7, 30), "a b c", "d e f", None]
    df = spark.createDataFrame([(x, y) for x in texts for y in texts], "x string, y string")
    a, b = sketches.fingerprint(F.col("x")), sketches.fingerprint(F.col("y"))
    for row in df.select("x", "y", sketches.merged(a, b).alias("both")).collect():
        hashes = sorted({h for t in (row.x, row.y) if t for h in sketches.shingle_hashes(t.encode()).tolist()})
        below = [h for h in hashes if h < 2 ** 63 // 8]
        assert row.both == (below or hashes[:1])
