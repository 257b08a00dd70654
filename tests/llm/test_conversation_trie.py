"""The conversation trie against one built from plain dictionaries. All turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from synopflow.llm import conversation_trie as trie
from synopflow.llm.conversation_trie import conversation_trie, turn_paths

SCHEMA = "conv_id long, turn long, role string, text string, path string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for node, inside in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [leaf for leaf in below if not any(o[:-1] == leaf for o in below if o)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = ",".join(str(c) for c in sorted(inside) if tuple(conversations[c]) == node)
        rows.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children), len(leaves),
                  saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _rows(conversations):
    return [(c, k, role, text, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]


def _assert_equal(spark, conversations):
    found = conversation_trie(turn_paths(spark.createDataFrame(_rows(conversations), SCHEMA).repartition(4)))
    assert found.columns == COLUMNS
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == _brute_force(conversations)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_conversations(spark, seed):
    rng = random.Random(seed)
    texts = ["", "yes", "no", "été", "a longer answer"]
    _assert_equal(spark, {
        rng.randint(-50, 10_000): [(rng.choice("ua"), rng.choice(texts)) for _ in range(rng.randint(1, 5))] for _ in range(150)})


def test_copies_spread_over_shards(spark, monkeypatch):
    monkeypatch.setattr(trie, "_IDS_AT_ONCE", 7)
    copies = {k: [("user", "hello"), ("assistant", "hi")] for k in range(300)}
    longer = {k: [("user", "hello"), ("assistant", "hi"), ("user", str(k % 9))] for k in range(300, 400)}
    _assert_equal(spark, copies | longer | {1_000: [("user", "bye")]})


def test_openings_longer_than_splitters(spark, monkeypatch):
    monkeypatch.setattr(trie, "SPLITTER_TURNS", 3)
    _assert_equal(spark, {k: [("user", "same")] * (k % 9 + 1) + [("user", str(k % 4))] for k in range(120)})


def test_odd_turns(spark):
    rows = [(1, None, None, None, "x"), (1, 0, "user", "a", "x"), (2, 5, "", "", "x"), (2, 6, "user", "a", "x"),
            (3, 0, "user", "b", "x"), (3, 0, "user", "b", "x"), (None, 0, "user", "a", "x"), (4, 0, "user", "z" * 200_000, "x")]
    found = conversation_trie(turn_paths(spark.createDataFrame(rows, SCHEMA)))
    expected = {1: [("", ""), ("user", "a")], 2: [("", ""), ("user", "a")], 3: [("user", "b")] * 2, 4: [("user", "z" * 200_000)]}
    assert {tuple(r) for r in found.collect()} == _brute_force(expected)


def test_conversations_without_turns(spark):
    paths = turn_paths(spark.createDataFrame([(5, 0, "user", "a", "x")], SCHEMA))
    both = paths.union(spark.createDataFrame([(3, bytearray())], "conv_id long, path binary"))
    assert {tuple(r) for r in conversation_trie(both).collect()} == _brute_force({5: [("user", "a")], 3: []})
    assert conversation_trie(paths.where("conv_id = 0")).collect() == []
