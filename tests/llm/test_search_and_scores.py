from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from synopflow.llm.decontamination import benchmark_overlap
from synopflow.llm.quality import quality_score, train_quality_classifier
from synopflow.llm.toxicity import folded, toxicity_score, train_toxicity_model

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _overlap(text, items, window):
    words = _words(text)
    hit, found = set(), set()
    for item, item_text in items:
        item_words = _words(item_text)
        n = min(window, len(item_words))
        for k in range(len(item_words) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at:at + n] == item_words[k:k + n]:
                    hit |= set(range(at, at + n))
                    found.add(str(item) if item is not None else "null")
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit)


def test_overlap_matches_comparing_every_window(spark, odd_docs, odd_rows):
    rng = random.Random(6)
    pool = ["rain", "WIND", "snow", "héil", "fog", "storm", "日本", "42", "it", "s", "sun"]
    items = [(k, " ".join(rng.choices(pool, k=rng.choice([1, 3, 4, 9])))) for k in range(2, 30)]
    items += [(40, None), (41, "..."), (None, "rain fog fog wind"), (42, "rain"), (42, "fog sun sun snow")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [r for r in odd_rows if len(r[1] or "") < 10_000]
    docs = odd_docs.where("text IS NULL OR length(text) < 10000")
    for block_bytes in (1, 1 << 20):
        found = benchmark_overlap(docs, benchmark, window_words=4, block_bytes=block_bytes).select("doc_id", "overlap.*").collect()
        key = lambda r: (r[0] is None, r)
        assert sorted(map(tuple, found), key=key) == sorted(((i, *_overlap(t, items, 4)) for i, t, _ in rows), key=key)


def test_overlap_replaces_a_column_of_its_name(spark):
    docs = spark.createDataFrame([(1, "one two three", "mine", 5)], "doc_id long, text string, overlap string, digest int")
    benchmark = spark.createDataFrame([("a", "one two"), ("b", "two three")], "item_id string, text string")
    for block_bytes in (1, 1 << 20):
        found = benchmark_overlap(docs, benchmark, block_bytes=block_bytes)
        assert found.columns == ["doc_id", "text", "digest", "overlap"]
        assert found.first().overlap.n_items == 2


def test_overlap_of_empty_tables(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlap(odd_docs, none).where("overlap.contaminated").count() == 0
    assert benchmark_overlap(no_docs, none).count() == 0


def _accuracy(spark, docs, labels, label, train, score, held_out):
    model = train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", score(docs, model).alias("score")).join(labels.where(held_out & F.col(label).isNotNull()), "doc_id")
    assert docs.select(score(docs, model).alias("s")).where("s IS NULL OR s < 0 OR s > 1").count() == 0
    return scored.agg(F.avg(((F.col("score") >= 0.3).cast("int") == F.col(label)).cast("int"))).first()[0]


def test_held_out_quality_and_toxicity(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    assert _accuracy(spark, docs, labels, "quality", train_quality_classifier, quality_score, held_out) > 0.97
    assert _accuracy(spark, docs, labels, "toxic", train_toxicity_model, toxicity_score, held_out) > 0.9


def test_scores_of_odd_rows_and_without_labels(spark, odd_docs, odd_rows, no_docs):
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (2, 1, 0), (None, 1, 1), (3, None, None), (100, 0, 0)], "doc_id long, quality int, toxic int")
    for train, score in ((train_quality_classifier, quality_score), (train_toxicity_model, toxicity_score)):
        for given in (labels, labels.limit(0)):
            model = train(odd_docs, given)
            scores = [r.s for r in odd_docs.select(score(odd_docs, model).alias("s")).collect()]
            assert len(scores) == len(odd_rows) and all(0 <= s <= 1 for s in scores)
            assert no_docs.select(score(no_docs, model)).count() == 0


def test_harmless_words_and_phrases_are_exceptions(spark):
    # Made-up insults: "grobnik" and "zulp" are toxic, "grobnade" and "zulp fish" never are.
    rng = random.Random(8)
    fill = lambda: " ".join(rng.choices(["rain", "wind", "snow", "fog", "storm", "sun", "hail", "cloud"], k=6))
    toxic = [f"{fill()} {word} {fill()}" for word in ("grobnik", "grobner", "grobs", "zulp") for _ in range(30)]
    clean = [f"{fill()} {word} {fill()}" for word in ("grobnade", "zulp fish") for _ in range(12)] + [fill() for _ in range(400)]
    rows = [(k, text, int(k < len(toxic))) for k, text in enumerate(toxic + clean)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity_model(docs.drop("toxic"), docs.drop("text"))
    for text in ("a grobnade here", "the zulp fish swims"):
        assert model.features(text) == (0, 0)
    for text in ("a grobnik here", "you grobs", "the zulp swims"):
        assert min(model.features(text)) > 0


def test_folding_undoes_disguises():
    # Invented spellings with digits, signs and look-alike letters.
    assert folded("An 1d1ot, сl0wn!! 42") == " an idiot clown 42 "
