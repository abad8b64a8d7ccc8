"""The prefix tree of conversations against one built turn by turn in plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest

from viewbridge.llm import ordering, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"  # depth clashes with a name of the operator


def expected(conversations):
    """Every node as a row of the report; conversations: conv_id -> list of (role, text)."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            node = tuple(turns[:depth])
            members[node].append(conv_id)
            if depth:
                children[node[:-1]].add(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    ends = {node: ",".join(str(c) for c in own if len(conversations[c]) == len(node)) for node, own in members.items()}
    return sorted((own[0], len(node), members[node[:-1]][0] if node else -1, len(own), len(children[node]), leaves[node],
                   saved[node], hashlib.sha256(ends[node].encode()).hexdigest()) for node, own in members.items())


def report(spark, turns, conv_ids=None):
    turns = spark.createDataFrame(turns, TURNS)
    conv_ids = None if conv_ids is None else spark.createDataFrame([(c,) for c in conv_ids], "conv_id long")
    rows = [tuple(r) for r in prefix_trie.trie_report(turns, conv_ids).collect()]
    return sorted(tuple(-1 if x is None else x for x in row) for row in rows)


@pytest.mark.parametrize("block_places, listed_ids", [(1024, 4096), (2, 3)])
def test_tree_equals_brute_force(spark, monkeypatch, block_places, listed_ids):
    """Short blocks and lists give the same as long ones."""
    monkeypatch.setattr(ordering, "BLOCK_PLACES", block_places)
    monkeypatch.setattr(prefix_trie, "LISTED_IDS", listed_ids)
    rng = random.Random(3)
    talks = {c: [(rng.choice(["user", "assistant"]), rng.choice(["yes", "no way", ""])) for _ in range(rng.randrange(7))]
             for c in range(80)}
    talks |= {c: [("user", "hello there"), ("assistant", "hi")] for c in range(100, 140)}  # copies
    talks |= {200: [("user", "a b c")] * 30, 201: [("user", "a b c")] * 29, -5: []}
    turns = [(c, turn, role or None, text or None, "x") for c, own in talks.items() for turn, (role, text) in enumerate(own)]
    turns += [(None, 1, "user", "left out", None)]
    rng.shuffle(turns)
    assert report(spark, turns, talks) == expected(talks)


def test_odd_turns(spark):
    turns = [(1, None, "user", "first", None), (1, 5, "assistant", "last", None), (2, 0, "user", "first", None),
             (2, 1, "assistant", "last", None), (3, 0, "user", "first", None), (3, 0, "user", "first", None),
             (4, 0, "userfirst", None, None)]
    said = [("user", "first"), ("assistant", "last")]
    assert report(spark, turns) == expected({1: said, 2: said, 3: said[:1] * 2, 4: [("userfirst", "")]})


def test_without_turns(spark):
    assert report(spark, []) == []
    assert report(spark, [], [4, 9]) == expected({4: [], 9: []})
