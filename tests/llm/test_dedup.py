from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from synopflow.llm.exact_dedup import exact_duplicates
from synopflow.llm.line_runs import without_repeated_runs
from synopflow.llm.simhash import near_duplicates, without_near_duplicates


def test_exact_duplicates_match_grouping_by_text(odd_docs, odd_rows):
    groups = defaultdict(list)
    for doc_id, text, _ in odd_rows:
        groups[text or ""].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update((i, keep, len(ids), i == keep, digest) for i in ids)
    assert Counter(map(tuple, exact_duplicates(odd_docs).collect())) == expected


def test_exact_duplicates_of_one_hot_text_span_partitions(spark):
    rows = [(k, "the same text" if k % 3 else f"text {k}", "") for k in range(3_000)]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, text_sha256 string").repartition(8)).collect()
    same = [r for r in found if r.group_size > 1]
    assert len(found) == 3_000 and len(same) == 2_000
    assert {(r.keep_id, r.group_size) for r in same} == {(2_999, 2_000)} and sum(r.kept for r in found) == 1_001


def _simhash(text: str, n: int) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [words[k:k + n] for k in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _reached(prints: dict) -> dict:
    """Smallest id that each id reaches over links of two bits at most."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            best = min(label[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
            if best < label[a]:
                label[a], changed = best, True
    return label


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(500)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(25)]
    rows = [(k, t) for k, t in enumerate(texts)]
    for k in range(60):  # copies with a few changed words
        changed = texts[k % 5].split()
        for _ in range(rng.randint(0, 3)):
            changed[rng.randrange(200)] = rng.choice(words)
        rows.append((100 + k, " ".join(changed)))
    rows += [(200, None), (201, ""), (202, "  "), (203, "One two"), (204, "one\ttwo")]
    prints = {k: _simhash(t, 3) for k, t in rows}
    expected = _reached(prints)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    found = near_duplicates(docs, shingle_words=3, max_bits=2).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {k: (f"{prints[k]:016x}", expected[k]) for k in prints}
    assert len(found) == len(rows) and len(set(expected.values())) < len(rows) - 20
    kept = without_near_duplicates(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(expected.values()))


def test_near_duplicates_take_odd_rows(odd_docs, odd_rows, no_docs):
    assert near_duplicates(odd_docs).count() == len(odd_rows)
    assert near_duplicates(no_docs).count() == 0 and without_near_duplicates(no_docs).columns == no_docs.columns


def _without_runs(rows: list[tuple], min_words: int) -> dict:
    """Texts after deleting every shortest run of enough words whose first copy stands clear of it, found by comparing all pairs."""
    docs = [(k, t.split("\n")) for k, t in sorted(rows)]
    first, delete = {}, set()
    for d, (_, lines) in enumerate(docs):
        words = [len(line.split()) for line in lines]
        runs = set()
        for p in range(len(lines)):
            runs |= {(p, next((n for n in range(p + 1, len(lines) + 1) if sum(words[p:n]) >= min_words), None))}
            runs |= {(next((n for n in range(p, -1, -1) if sum(words[n:p + 1]) >= min_words), None), p + 1)}
        for start, end in sorted(r for r in runs if None not in r):
            e, q = first.setdefault(tuple(lines[start:end]), (d, start))
            if e != d or start >= q + end - start:
                delete |= {(d, p) for p in range(start, end)}
    return {k: "\n".join(x for p, x in enumerate(lines) if (d, p) not in delete) for d, (k, lines) in enumerate(docs)}


def test_repeated_runs_match_comparing_all_suffixes(spark):
    rng = random.Random(8)
    pool = [" ".join(rng.choices("abcdefgh", k=rng.choice([0, 1, 3, 6, 12]))) + f" {k}" * (k % 2) for k in range(12)]
    rows = []
    for k in range(40):
        lines = rng.choices(pool, k=rng.randint(1, 12)) + [f"own line {k}"]
        if k % 3 == 0 and rows:
            start = rng.randint(0, 3)
            lines[2:2] = rng.choice(rows)[1].split("\n")[start:start + rng.randint(1, 9)]
        rows.append((k, "\n".join(lines)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    for min_words in (9, 15):
        found = without_repeated_runs(docs, min_words=min_words).collect()
        expected = _without_runs(rows, min_words)
        assert {r.doc_id: r.text for r in found} == expected
        assert expected != dict(rows)


def test_overlapping_repeats_keep_their_first_copy(spark):
    ten, verse = "a b c d e f g h i j", "one two three four five\nsix seven eight nine ten"
    other = "\n".join(f"{k} {ten}" for k in range(9))
    texts = ["\n".join([ten] * 6), "\n".join([verse] * 5), other, f"before\n{other}\nafter", "\n".join([f"x {ten}"] * 40), f"{other}\n{other}"]
    found = {r.doc_id: r for r in without_repeated_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[k].text for k in range(6)] == [*texts[:3], "before\nafter", "\n".join([f"x {ten}"] * 5), ""]
    assert [found[k].removed_lines for k in range(6)] == [0, 0, 0, 9, 35, 18]


def test_repeated_runs_keep_columns_and_odd_rows(spark, odd_docs, odd_rows, no_docs):
    found = without_repeated_runs(odd_docs, min_words=5).collect()
    assert len(found) == len(odd_rows) and {r.text for r in found if r.doc_id == 100} == {None}
    by_id = {r.doc_id: r for r in found}
    assert by_id[7].text and by_id[104].text == by_id[105].text == "" and by_id[103].text
    assert without_repeated_runs(no_docs).collect() == []
    clash = spark.createDataFrame([(1, "a b", 5, "x")], "doc_id long, text string, document int, copies string").withColumn(
        "removed_lines", F.lit("y"))
    assert without_repeated_runs(clash).collect()[0].asDict() == {"doc_id": 1, "text": "a b", "document": 5, "copies": "x", "removed_lines": 0}
