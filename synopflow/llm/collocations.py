"""Phrases whose words belong together, from exact counts of all phrases of a few words.

Every word begins a suffix: itself and the words after it, as far as the longest phrase
reaches. Sorted suffixes hold each phrase as one stretch, whose size is the phrase's
count. Two passes first count single words and pairs of words. In the third, suffixes end
where a word or pair is too rare for any frequent phrase. Equal ones are added up in their
task, and all are routed by their two leading words. Each task sorts what it gets by three-way
partitioning, one word at a time, and leaves partitions below the minimum unsorted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from synopflow.llm.hash_filter import FILTER_BITS, hash_filter, may_hold
from synopflow.stored import stored

UNKNOWN_GROUP = "und"
# Phrases don't reach across these characters.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_UPPER = bytes(range(65, 91))
_CLEAN = bytes.maketrans(_UPPER + b"\t" + BREAKS, _UPPER.lower() + b" " + b"." * len(BREAKS))
# Texts are read in blocks of about this size, which bounds a task's memory.
BLOCK_BYTES = 6_000_000
_MULTIPLIER, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)
# Pairs are counted by the low 32 bits of their hashes, which hold their place in the filter. Pairs that
# share them are counted together: that lets a rare one pass now and then, but never drops a frequent one.
PAIR_KEY = np.int32


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list[bytes]]]:
    """For each group in a block of texts its words in lower case, with a full stop at every break."""

    def words(texts: dict[str, list[bytes]]) -> dict[str, list[bytes]]:
        return {group: b".".join(found).translate(_CLEAN).replace(b".", b" . ").split() for group, found in texts.items()}

    texts, size = {}, 0
    for batch in batches:
        for group, text in zip(batch.column("group").to_pylist(), batch.column("text")):
            texts.setdefault(group, []).append(text.as_py())
            size += len(texts[group][-1])
            if size >= BLOCK_BYTES:
                yield words(texts)
                texts, size = {}, 0
    yield words(texts)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        for group, words in block.items():
            counts = Counter(words)
            counts.pop(b".", None)
            yield pa.RecordBatch.from_arrays([
                pa.array([group] * len(counts), pa.string()), pa.array(list(counts), pa.binary()).cast(pa.string()),
                pa.array(counts.values(), pa.int64())], ["group", "phrase", "n"])


class _FrequentWords(dict):
    """Numbers the frequent words of a group from 1 as they are looked up; all others are 0."""

    def __init__(self, group: str, bits: np.ndarray):
        from xxhash import xxh64_intdigest

        self.hash, self.bits, self.words, self.hashes = xxh64_intdigest, bits, [], [0]
        self.seed = xxh64_intdigest(group.encode(), 42)
        self[b"."] = 0

    def __missing__(self, word: bytes) -> int:
        hashed = self.hash(word, self.seed)
        bit, number = hashed % FILTER_BITS, 0
        if self.bits[bit >> 3] >> (bit & 7) & 1:
            self.words.append(word)
            self.hashes.append(hashed)
            number = len(self.words)
        self[word] = number
        return number

    def numbered(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The words' numbers, and for each place a hash of the word there and the next one, 0 if either is rare."""
        found = np.fromiter(map(self.__getitem__, words), np.int32, len(words))
        hashes = np.array(self.hashes, np.uint64)[found]
        pairs = (hashes[:-1] ^ (hashes[:-1] >> _SHIFT)) * _MULTIPLIER + hashes[1:]
        pairs ^= pairs >> _SHIFT
        return found, np.append(np.where((found[:-1] > 0) & (found[1:] > 0), pairs, np.uint64(0)), np.uint64(0))[:len(found)]


def _suffixes(
    words: list[bytes], numbers: _FrequentWords, pair_bits: np.ndarray, crowded: np.ndarray, routes: int, max_words: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct suffixes of frequent pairs as rows of word numbers, with their counts, routes and whether their pair is crowded.

    All suffixes with the same two leading words take one route. Those of a ``crowded`` pair
    are spread by their third word.
    """
    first, pairs = numbers.numbered(words)
    goes_on = (pairs != 0) & may_hold(pair_bits, pairs)
    begins = np.flatnonzero(goes_on)
    rows = np.zeros((len(begins), max_words), np.int32)
    rows[:, 0] = first[begins]
    inside = np.ones(len(begins), bool)
    for k in range(1, max_words):  # a frequent pair is never the last word, so its places don't run over the end
        inside[inside] = goes_on[begins[inside] + k - 1]
        rows[inside, k] = first[begins[inside] + k]
    order = np.lexsort(rows.T[::-1])
    rows, leading = rows[order], pairs[begins][order]
    starts = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(1))) if len(rows) else np.zeros(0, int)
    counts = np.diff(np.append(starts, len(rows)))
    rows, leading = rows[starts], leading[starts]
    spread = np.isin(leading.astype(PAIR_KEY), crowded)
    if max_words > 2:
        leading[spread] += np.array(numbers.hashes, np.uint64)[rows[spread, 2]]
    return rows, counts, (leading >> np.uint64(33)) % np.uint64(routes), spread


def _packed(group: str, words: list[bytes], rows: np.ndarray, counts: np.ndarray, route: np.ndarray, spread: np.ndarray) -> pa.RecordBatch:
    """One record for each route of a block: its suffixes as lines of words between tabs, and their counts."""
    place = route.astype(np.int64) * 2 + spread
    order = np.argsort(place, kind="stable")
    rows, counts, place = rows[order], counts[order], place[order]
    filled = rows > 0
    each = pa.array(words, pa.binary()).cast(pa.string()).take(pa.array(rows[filled] - 1))
    lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(filled.sum(1))).astype(np.int32)), each), "\t")
    places, starts = np.unique(place, return_index=True)
    offsets = pa.array(np.append(starts, len(rows)).astype(np.int32))
    return pa.RecordBatch.from_arrays([
        pa.array((places // 2).astype(np.int32)), pa.array(places % 2 == 1), pa.array([group] * len(places), pa.string()),
        pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n"), pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64())),
    ], ["route", "spread", "group", "suffixes", "counts"])


def frequent_prefixes(columns: list[np.ndarray], counts: np.ndarray, min_count: int, spread: np.ndarray, whole_from: int) -> Iterator[tuple[int, int, int]]:
    """Row, length and count of every prefix with ``min_count`` or more, by multikey quicksort.

    ``columns`` hold the sequences' words as numbers, 0 after the end. Row pointers are
    parted into those below, at and above a pivot in one column; the middle part shares
    a prefix, is counted and goes on with the next column. Parts below the minimum are left as
    they are. Only a part of the sequences marked ``spread`` may be here, so their prefixes
    shorter than ``whole_from`` are returned with any count.
    """
    parts = [(np.arange(len(counts)), 0)]

    def matters(rows: np.ndarray, length: int) -> bool:
        return len(rows) > 0 and (counts[rows].sum() >= min_count or length < whole_from and bool(spread[rows].any()))

    while parts:
        rows, depth = parts.pop()
        keys = columns[depth][rows]
        pivot = keys[len(keys) // 2]
        below, above = keys < pivot, keys > pivot
        parts += [(side, depth) for side in (rows[below], rows[above]) if matters(side, depth + 1)]
        equal = rows[~(below | above)]
        if pivot and matters(equal, depth + 1):
            yield int(equal[0]), depth + 1, int(counts[equal].sum())
            if depth + 1 < len(columns):
                parts.append((equal, depth + 1))


def _numbered(batches: Iterator[pa.RecordBatch], width: int) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """All words that a task gets, its suffixes as numbers of them from 1 (the group first), their counts and whether they are spread."""
    numbers: dict[str, int] = {}
    found, counts, spread = [np.zeros((0, width), np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]

    def numbered(words: pa.Array) -> np.ndarray:
        encoded = words.dictionary_encode()
        each = np.array([numbers.setdefault(word, len(numbers) + 1) for word in encoded.dictionary.to_pylist()], np.int32)
        return each[encoded.indices.to_numpy()]

    for batch in batches:
        each = pc.list_value_length(batch.column("counts")).to_numpy()
        words = pc.split_pattern(pc.split_pattern(batch.column("suffixes"), "\n").flatten(), "\t")
        rows = np.zeros((len(words), width), np.int32)
        rows[:, 0] = np.repeat(numbered(batch.column("group")), each)
        rows[:, 1:][np.arange(width - 1) < pc.list_value_length(words).to_numpy()[:, None]] = numbered(words.flatten())
        found.append(rows)
        counts.append(batch.column("counts").flatten().to_numpy())
        spread.append(np.repeat(batch.column("spread").to_numpy(zero_copy_only=False), each))
    return list(numbers), np.concatenate(found), np.concatenate(counts), np.concatenate(spread)


def _phrase_counts(docs: DataFrame, max_words: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases of up to ``max_words`` words with ``min_count`` or more, and all words of each group."""
    words = stored(docs.mapInArrow(_word_counts, "group string, phrase string, n long").groupBy("group", "phrase").agg(
        F.sum("n").alias("n")), "word_counts")
    frequent = words.where(F.col("n") >= min_count)
    word_bits = hash_filter(frequent.select(F.xxhash64("group", "phrase")))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            for group, found in block.items():
                hashes = _FrequentWords(group, word_bits.value).numbered(found)[1]
                keys, counts = np.unique(hashes[hashes != 0].astype(PAIR_KEY), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["pair", "n"])

    counted_pairs = docs.mapInArrow(pairs, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    frequent_pairs = stored(counted_pairs.where(F.col("n") >= min_count), "pair_counts")
    pair_bits = hash_filter(frequent_pairs.select("pair"))
    routes = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # No more than four pairs a route can hold a quarter of a route's even share.
    share = (frequent_pairs.agg(F.sum("n")).first()[0] or 0) / (4 * routes)
    crowded = np.array([row.pair for row in frequent_pairs.where(F.col("n") > share).collect()], PAIR_KEY)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            for group, found in block.items():
                numbers = _FrequentWords(group, word_bits.value)
                yield _packed(group, numbers.words, *_suffixes(found, numbers, pair_bits.value, crowded, routes, max_words))

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows, counts, spread = _numbered(batches, max_words + 1)
        if not len(rows):
            return
        columns = list(np.ascontiguousarray(rows.T))
        found = [(names[rows[row, 0] - 1], "\t".join([names[w - 1] for w in rows[row, 1:length]]), count)
                 for row, length, count in frequent_prefixes(columns, counts, min_count, spread, whole_from=4) if length > 2]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], ["group", "phrase", "n"])

    packed = docs.mapInArrow(suffixes, "route int, spread boolean, group string, suffixes string, counts array<long>")
    counted = packed.repartitionById(routes, F.col("route")).mapInArrow(phrases, "group string, phrase string, n long").groupBy(
        "group", "phrase").agg(F.sum("n").alias("n"))
    return (stored(counted.where(F.col("n") >= min_count).union(frequent), "phrase_counts"),
            words.groupBy("group").agg(F.sum("n").alias("n_words")))


def collocations(
    docs: DataFrame,
    group_col: str = "lang",
    text_col: str = "text",
    *,
    max_words: int = 5,
    min_count: int = 100,
    top: int = 2_000,
) -> DataFrame:
    """The ``top`` phrases of each group whose words occur together more often than apart.

    Words are runs without spaces and tabs, A-Z in lower case, and phrases of 2 to
    ``max_words`` of them don't reach across ``BREAKS``. A phrase that occurs ``a`` times
    is cut in two parts, which occur ``l`` and ``r`` times among all ``n`` words of its group; its
    ``score`` is 1000 a n / (l r), rounded down, at the cut where that is lowest (the first
    of several). Phrases with fewer than ``min_count`` occurrences are left out, as are
    those that never occur outside one longer phrase. Returns ``group_col``, ``rank`` from 1 (ties: the more
    frequent, then the first in byte order), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    Null texts count as empty, null groups as ``und``; repeated rows count each time, other
    columns are ignored. No texts give no rows.
    """
    group = F.coalesce(F.col(group_col).cast("string"), F.lit(UNKNOWN_GROUP))
    texts = docs.select(group.alias("group"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    counts, totals = _phrase_counts(texts, max_words, min_count)
    phrases = counts.select("group", F.split("phrase", "\t").alias("words"), F.col("n").alias("a")).where(F.size("words") > 1)

    # What contains a phrase and occurs as often includes one that is a single word longer.
    shorter = F.explode(F.array(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1)))
    inside = phrases.where(F.size("words") > 2).select("group", shorter.alias("words"), "a").groupBy("group", "words").agg(
        F.max("a").alias("longer_a"))
    own = phrases.join(inside, ["group", "words"], "left").where("longer_a IS NULL OR longer_a < a").drop("longer_a")

    cuts = own.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "group", "words", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), "\t").alias("first"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), "\t").alias("rest"))
    parted = cuts.join(counts.select("group", F.col("phrase").alias("first"), F.col("n").alias("l")), ["group", "first"]).join(
        counts.select("group", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["group", "rest"]).join(totals, "group")
    exact = "decimal(38,0)"
    score = F.expr(f"(CAST(1000 * n_words AS {exact}) * CAST(a AS {exact})) DIV (CAST(l AS {exact}) * CAST(r AS {exact}))")
    scored = parted.withColumn("score", score).groupBy("group", "words").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("lowest"), F.first("a").alias("a"), F.first("n_words").alias("n"))
    rows = scored.select("group", F.array_join("words", " ").alias("phrase"), "a", "lowest.l", "lowest.r", "n", "lowest.score")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each of many parts of a group keeps its own best first, so no task sorts all of a large one.
    part = Window.partitionBy("group", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    leading = rows.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= top).select(F.col("group").alias(group_col), "rank", "phrase", "a", "l", "r", "n", "score")
