"""Reports give right counts without carrying every user or row through their widest step."""

import itertools
from collections import defaultdict

from viewbridge.plans import activity, models
from viewbridge.plans.difference import table_difference
from viewbridge.session import work_dir


def log_of(spark, rows):
    """A made-up log: rows of user, org, device, type and module on one morning."""
    return spark.createDataFrame(list(enumerate(rows)), "i long, r struct<u long, o long, d string, t string, m string>").selectExpr(
        "i AS action_id", "r.u AS user_id", "r.o AS org_id", "r.d AS device", "r.t AS action_type", "r.m AS module",
        "TIMESTAMP_NTZ '2025-01-01 08:00:00' AS action_ts", "TIMESTAMP_NTZ '2025-01-01 08:00:01' AS logged_at")


def above(df, node, capsys):
    """The lines of the plan that stand above the first ``node``."""
    capsys.readouterr()
    df.explain()
    text = capsys.readouterr().out
    assert node in text
    return text[:text.index(node)]


#: User 3 acts for all orgs, the others for one; one action has no user.
ROWS = [(u, o if u == 3 else u, d, t, m) for (u, o, d), (t, m) in zip(
    itertools.product([1, 2, 3], [1, 2, 3], ["pc", None, "web"]),
    itertools.cycle([("view", "a"), ("click", None), (" View", "b"), ("view", "a")]))] * 2 + [(None, 1, "pc", "view", "a")]


def test_cube_counts_users_once_per_set_and_keeps_none_of_them(spark, capsys):
    cube = activity.activity_cube(log_of(spark, ROWS))
    expected = defaultdict(lambda: [0, set()])
    for (user, _, *values), level in itertools.product(ROWS, range(8)):
        device, kind, module = values[0], values[1].strip().lower(), values[2]
        key = (level, None if level & 4 else device, None if level & 2 else kind, None if level & 1 else module)
        expected[key][0] += 1
        expected[key][1] |= {user} - {None}
    assert sorted(map(repr, map(tuple, cube.collect()))) == sorted(repr((*k, n, len(u))) for k, (n, u) in expected.items())
    assert "user_id" not in above(cube, "Expand", capsys)


def test_features_read_stored_actions_and_copy_no_rows(spark, capsys):
    features = models.activity_features(log_of(spark, ROWS))
    assert {r.user_id: r.action_types for r in features.collect()} == {
        u: len({r[3].strip().lower() for r in ROWS if r[0] == u}) for u in (1, 2, 3)}
    plan = above(features, "FileScan", capsys)
    assert "Expand" not in plan and "Window" not in plan


def test_few_differing_keys_go_to_the_rows(spark, capsys):
    folder = work_dir(spark, "difference-test")
    spark.range(5000).selectExpr("id", "repeat('x', 50) AS text").write.parquet(folder)
    source = spark.read.parquet(folder)
    difference = table_difference(source, source.filter("id <> 7"))
    assert [tuple(r) for r in difference.collect()] == [("7", "missing", 1, 0)]
    capsys.readouterr()
    difference.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out.split("Initial Plan")[-1]
