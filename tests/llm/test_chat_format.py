"""Formatted conversations: exact round trips, merged turns and the loss mask.

All turns are made up for these tests.
"""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from synopflow.llm.chat_format import (
    format_conversations, formatted_conversation_digests, formatted_text, learned_text, parsed_turns)

SCHEMA = "conv_id long, turn long, role string, text string, segments string"


def _expected(rows):
    conversations = {}
    for conv_id, turn, role, text, _ in rows:
        conversations.setdefault(conv_id, []).append(((turn is not None, turn or 0), role or "", text or ""))
    return {c: [t[1:] for t in sorted(turns)] for c, turns in conversations.items()}


def _read_back(spark, rows):
    found = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3)).select(
        "conv_id", formatted_text(F.col("segments")).alias("formatted"), learned_text(F.col("segments")).alias("learned"))
    return {r.conv_id: r for r in found.select("*", parsed_turns(F.col("formatted")).alias("turns")).collect()}


def test_template(spark):
    rows = [(1, 0, "user", "Hi", None), (1, 1, "assistant", "Hello", None), (1, 2, "assistant", "<|end|>", None)]
    row = _read_back(spark, rows)[1]
    assert row.formatted == "<|turn|>user<|text|>Hi<|end|><|turn|>assistant<|text|>Hello<|text|><\\|end|><|end|>"
    assert row.learned == "Hello<|end|>"


PIECES = ["<", "|", "\\", "<|", "<|end|>", "<|text|>", "<\\|turn|>", "\n", "é", "日", "end", " ", "$1", "\0"]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(
    st.integers(0, 3), st.none() | st.integers(0, 4), st.sampled_from(["user", "assistant", "", None, "<|text|>"]),
    st.none() | st.lists(st.sampled_from(PIECES), max_size=8).map("".join)), min_size=1, max_size=60))
def test_any_text_comes_back(spark, turns):
    rows = [(*turn, "x") for turn in turns]
    found = _read_back(spark, rows)
    expected = _expected(rows)
    assert found.keys() == expected.keys()
    for conv_id, turns_in in expected.items():
        assert [tuple(t) for t in found[conv_id].turns] == turns_in
        assert found[conv_id].learned == "".join(text for role, text in turns_in if role == "assistant")


def test_digests_of_odd_conversations(spark):
    rows = [(1, 0, "user", None, None), (2, None, None, "no turn", None), (2, 0, "assistant", "a" * 300_000, None),
            (3, 1, "assistant", "twice", None), (3, 1, "assistant", "twice", None), (None, 0, "user", "no id", None)]
    rows += [(4, k, ["user", "assistant"][k // 3 % 2], f"turn {k}", None) for k in range(2_000)]
    found = {r.conv_id: r for r in formatted_conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = _expected(rows)
    assert found.keys() == expected.keys()
    for conv_id, turns in expected.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        row = found[conv_id]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_no_conversations(spark):
    assert formatted_conversation_digests(spark.createDataFrame([], SCHEMA)).collect() == []
