"""Benchmark passages in documents, found by Wu-Manber search over words.

Every run of ``window_words`` words of a benchmark item is a pattern. A table gives
for each pair of words how far the search may move on when it meets the pair at a
window's end; pairs that no pattern holds skip nearly a whole window. Pairs that end
a pattern lead to a bucket of the patterns with that ending, which are compared with
the document word by word.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
OVERLAP = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
# Benchmark text whose patterns one task holds; a larger benchmark is searched for in more passes.
BLOCK_BYTES = 2_000_000
# ASCII digits, lower-case letters and all bytes of other characters make words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text; none for null."""
    return text.encode().translate(_FOLD).split() if text else []


class WordSearch:
    """Finds patterns of one length, each a tuple of words with the items that hold it."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length = length
        self.block = min(2, length)
        self.skip = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict] = defaultdict(dict)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block:end]
                self.shifts[block] = min(self.shifts.get(block, self.skip), length - end)
            # Within a bucket the first words tell patterns apart.
            self.buckets[pattern[-self.block:]].setdefault(pattern[:self.block], {})[pattern] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start and items of every occurrence."""
        end, n, shifts, skip, length = self.length, len(words), self.shifts, self.skip, self.length
        pairs = list(zip(*(words[k:] for k in range(self.block))))
        while end <= n:
            block = pairs[end - self.block]
            shift = shifts.get(block, skip)
            if shift:
                end += shift
                continue
            start = end - length
            candidates = self.buckets[block].get(pairs[start])
            if candidates:
                items = candidates.get(tuple(words[start:end]))
                if items:
                    yield start, items
            end += 1


def searches(items: list[tuple[str, list[bytes]]], window_words: int) -> list[WordSearch]:
    """One search for whole windows and one for each length of shorter items."""
    patterns: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, words in items:
        length = min(window_words, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            patterns[length][tuple(words[start:start + length])].add(item)
    return [WordSearch(length, found) for length, found in sorted(patterns.items())]


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, limit: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    rows, size, any_whole = [], 0, False
    for item, text in benchmark.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        rows.append(("null" if item is None else item, words_of(text)))
        size += len(text or "")
        if size >= limit:
            yield rows
            rows, size, any_whole = [], 0, True
    if rows or not any_whole:
        yield rows


def occurrences(words: list[bytes], block: list[WordSearch]) -> tuple[set[int], set[str]]:
    """Positions of the words inside any occurrence of a pattern, and the items found."""
    hits, items = set(), set()
    for search in block:
        for start, found in search.find(words):
            hits.update(range(start, start + search.length))
            items |= found
    return hits, items


def _occurrence_column(block: Broadcast, text_col: str) -> Column:
    @F.pandas_udf("hits array<int>, items array<string>")
    def found(texts: pd.Series) -> pd.DataFrame:
        findings = (occurrences(words_of(text), block.value) for text in texts)
        return pd.DataFrame([(list(hits), list(items)) for hits, items in findings], columns=["hits", "items"])

    return found(F.col(text_col))


def _summaries(texts: Iterable[tuple[list[bytes], list[tuple[Iterable[int], Iterable[str]]]]]) -> pd.DataFrame:
    """What each text, given as its words and the findings of every block, shares with the benchmark."""
    results = []
    for words, findings in texts:
        n_hit = len(set().union(*(hits for hits, _ in findings)))
        items = sorted(set().union(*(found for _, found in findings)))
        results.append((len(words), n_hit, len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), n_hit > 0))
    return pd.DataFrame(results, columns=["n_words", "n_hit", "n_items", "items_sha256", "contaminated"])


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    *,
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    name: str = "overlap",
) -> DataFrame:
    """``docs`` with a struct column ``name`` at the end, in place of any of that name: what each text shares with the benchmark.

    Its fields are ``n_words``, ``n_hit`` (words inside any occurrence of a run of
    ``window_words`` words of an item; an item of fewer words is one run), ``n_items``,
    ``items_sha256`` (digest of the items' ids, sorted as strings and joined by commas)
    and ``contaminated``. Null and empty texts have no words; items without words are
    never found; an item's null id is written ``null``. A task holds the patterns of
    ``block_bytes`` of benchmark text at most. A larger benchmark is searched for in
    blocks, one pass over the texts for each, and what the passes find is joined by text.
    """
    spark = docs.sparkSession
    shared = [spark.sparkContext.broadcast(searches(rows, window_words))
              for rows in _blocks(benchmark, item_col, item_text_col, block_bytes)]
    others = [F.col(f"`{c}`") for c in docs.columns if c != name]
    if len(shared) == 1:

        @F.pandas_udf(OVERLAP)
        def overlap(texts: pd.Series) -> pd.DataFrame:
            return _summaries((words, [occurrences(words, shared[0].value)]) for words in map(words_of, texts))

        return docs.select(*others, overlap(F.col(text_col)).alias(name))

    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    passes = [docs.select(digest.alias("digest"), F.lit(k).alias("block"), _occurrence_column(block, text_col).alias("found"))
              for k, block in enumerate(shared)]
    found = reduce(DataFrame.unionAll, passes).where(F.size("found.items") > 0)
    # Equal texts hold the same passages, so one finding for each text and block is enough.
    by_text = found.groupBy("digest", "block").agg(F.first("found").alias("found")).groupBy("digest").agg(
        F.collect_list("found").alias("found"))

    @F.pandas_udf(OVERLAP)
    def joined(texts: pd.Series, findings: pd.Series) -> pd.DataFrame:
        return _summaries(
            (words_of(text), [(f["hits"], f["items"]) for f in (found if found is not None else [])])
            for text, found in zip(texts, findings))

    rows = docs.select(F.struct(*others).alias("row"), F.col(text_col).alias("content"), digest.alias("digest")).join(by_text, "digest", "left")
    return rows.select("row.*", joined(F.col("content"), F.col("found")).alias(name))
