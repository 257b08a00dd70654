"""Collocations against a plain count of all phrases. All texts are made up."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from synopflow.llm import collocations as module
from synopflow.llm.collocations import PAIR_KEY, _blocks, _FrequentWords, _suffixes, collocations, frequent_prefixes
from synopflow.llm.hash_filter import FILTER_BITS

SCHEMA = "lang string, text string, phrase string"


def _brute_force(rows, max_words, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text, _ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(len(words)):
                for size in range(1, min(max_words, len(words) - k) + 1):
                    counts[lang or "und"][tuple(words[k:k + size])] += 1
    result = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= found[p[i:j]]}
        ranked = []
        for p, a in phrases.items():
            if p not in inside:
                score, _, left, right = min(
                    (1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, k + 1, p.decode(), -a, left, right, totals[lang], -score)
                   for k, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return result


def _texts(rng, n):
    words = ["a", "b", "B", "c", "été", "日本", "x\0y", "\x01", "$", "new", "york", "\xa0"]
    odd = [(None, "New york new york", None), ("en", None, None), ("en", "", None), (None, " \t\r\n ", None)]
    return odd + [(rng.choice(["en", "en", "de", None]), "".join(
        rng.choice(["new york city ", *(w + rng.choice([" ", " ", "  ", "\t", ". ", "\n", "!"]) for w in words)])
        for _ in range(rng.randint(0, 80))), "x") for _ in range(n)]


@pytest.mark.parametrize("min_count, top, block", [(3, 40, 500), (20, 1_000, 16_000_000)])
def test_equals_plain_counts(spark, monkeypatch, min_count, top, block):
    monkeypatch.setattr(module, "BLOCK_BYTES", block)
    rows = _texts(random.Random(min_count), 150)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = collocations(docs, min_count=min_count, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = _brute_force(rows, 5, min_count, top)
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)


def test_phrase_that_holds_most_of_all_words(spark):
    rows = [("en", "ha " * 5_000, None), ("en", "ha ha. one two", None), ("en", "one two " * 50, None)]
    found = collocations(spark.createDataFrame(rows, SCHEMA), min_count=10)
    assert sorted(map(tuple, found.collect())) == sorted(_brute_force(rows, 5, 10, 2_000))


def test_pairs_are_counted_by_a_short_key(spark, monkeypatch):
    counted, stored = {}, module.stored
    monkeypatch.setattr(module, "stored", lambda df, purpose: counted.setdefault(purpose, stored(df, purpose)))
    rows = [("en", "new york city " * 30, None), (None, "new york " * 20, None), ("en", None, None)]
    found = collocations(spark.createDataFrame(rows, SCHEMA), min_count=20)
    assert sorted(map(tuple, found.collect())) == sorted(_brute_force(rows, 5, 20, 2_000))
    assert counted["pair_counts"].dtypes == [("pair", "int"), ("n", "bigint")]
    assert sorted(row.n for row in counted["pair_counts"].collect()) == [20, 29, 30, 30]


def test_pairs_that_share_a_key_are_spread_alike():
    numbers = _FrequentWords("en", np.full(FILTER_BITS // 8, 255, np.uint8))
    words = b"new york city . new york bay".split()
    pair = numbers.numbered(words)[1][0]
    crowded = np.array([pair & np.uint64(0xFFFFFFFF)]).astype(PAIR_KEY)
    rows, counts, _, spread = _suffixes(words, numbers, np.full(FILTER_BITS // 8, 255, np.uint8), crowded, 8, 3)
    assert [(len(row[row > 0]), n, s) for row, n, s in zip(rows, counts.tolist(), spread.tolist())] == [
        (3, 1, True), (3, 1, True), (2, 1, False), (2, 1, False)]


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_quicksort_counts_every_frequent_prefix():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 5, (400, 4))
    rows[np.cumsum(rows == 0, axis=1) > 0] = 0
    counts, spread = rng.integers(1, 9, 400), rows[:, 0] == 3
    found = {tuple(rows[row, :length]): count for row, length, count in frequent_prefixes(list(rows.T), counts, 30, spread, whole_from=3)}
    expected = Counter()
    for row, count in zip(rows.tolist(), counts.tolist()):
        for length in range(1, 5):
            if row[length - 1]:
                expected[tuple(row[:length])] += count
    assert found == {prefix: count for prefix, count in expected.items() if count >= 30 or prefix[0] == 3 and len(prefix) < 3}


def test_a_block_of_words_takes_bounded_memory():
    text = " ".join(f"word{i % 5000}" for i in range(20_000)).encode()
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 120), pa.array([text] * 120)], ["group", "text"])
    tracemalloc.start()
    try:
        n_words = sum(len(words) for block in _blocks(iter([batch])) for words in block.values())
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_words >= 120 * 20_000
    assert peak < 100_000_000
