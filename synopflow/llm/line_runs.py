"""Repeated runs of lines across documents, found with a suffix array over line ids.

Every line gets a 128-bit id from its content, and every position in a document begins a
suffix, the lines from there on. Sorting the suffixes by their first line across the
cluster gives each a rank. Prefix doubling then sorts by the first 2, 4, 8, ... lines: the
rank of twice the length comes from sorting pairs of two ranks, that of the suffix and that
of the suffix as many lines further on. Suffixes whose prefix no other shares drop out,
so the sorts soon hold repeated text only.

The runs looked for are the shortest ones with enough words, from every line on and up to
every line. The lines of a run are the longest common prefix of its copies or a part of it, so they lie
side by side in the suffix array: two ranks of the largest power of two within the run,
at its beginning and its end, tell whether two runs are equal. Together such runs cover every
longer repeated run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synopflow.llm.sorted_groups import sorted_groups
from synopflow.stored import stored

MIN_WORDS = 50


def shortest_runs(words: np.ndarray, counts: np.ndarray, min_words: int) -> np.ndarray:
    """First position and number of lines of the shortest runs with ``min_words`` words, in order.

    ``words`` are the words of all lines of some documents with ``counts`` lines each. From
    every line the run goes on until it has enough words, and up to every line it begins as late as it can.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    document = np.repeat(np.arange(len(counts)), counts)
    begins = np.concatenate([[0], np.cumsum(counts)])
    position = np.arange(len(words))
    end = np.maximum(np.searchsorted(total, total[:-1] + min_words), position + 1)
    first = position[end <= begins[document + 1]]
    forwards = np.stack([first, end[first] - first], 1)
    start = np.minimum(np.searchsorted(total, total[1:] - min_words, side="right") - 1, position)
    last = position[start >= begins[document]]
    backwards = np.stack([start[last], last + 1 - start[last]], 1)
    return np.unique(np.concatenate([forwards, backwards]), axis=0)


def _lines(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """A row for every line of the documents: its id, document and position, and the lengths of the runs that begin there."""
    from xxhash import xxh3_128_digest

    digests, words, counts = [], [], []
    for text in batch.column("content").to_pylist():
        lines = text.split(b"\n")
        counts.append(len(lines))
        digests += map(xxh3_128_digest, lines)
        words += [len(line.split()) for line in lines]
    ids = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
    runs = shortest_runs(np.array(words, np.int64), np.array(counts, np.int64), min_words)
    offsets = np.searchsorted(runs[:, 0], np.arange(len(ids) + 1)).astype(np.int32)
    document = np.repeat(np.arange(len(counts)), counts)
    position = np.arange(len(ids)) - np.repeat(np.cumsum(counts) - counts, counts)
    return pa.RecordBatch.from_arrays([
        pa.array(ids[:, 0]), pa.array(ids[:, 1]), batch.column("document").take(pa.array(document)), pa.array(position.astype(np.int32)),
        pa.ListArray.from_arrays(pa.array(offsets), pa.array(runs[:, 1].astype(np.int32)))], ["id_a", "id_b", "document", "line", "runs"])


def _doubled(suffixes: DataFrame, span: int) -> DataFrame:
    """Suffixes whose first 2 x ``span`` lines repeat, and runs of ``span`` to 2 x ``span`` - 1 lines that do.

    ``suffixes`` have ``suffix``, ``runs`` and the ``group_rank`` of their first ``span`` lines. The
    result's ``lines`` are those of a run, or 0 for the doubled prefixes with their new ranks.
    """
    parts = F.concat(
        F.array(F.struct(F.lit(span).alias("shift"), F.lit(0).alias("lines"))),
        F.transform(F.filter("runs", lambda n: n < 2 * span), lambda n: F.struct((n - span).alias("shift"), n.alias("lines"))))
    wanted = suffixes.select("suffix", "runs", "group_rank", F.explode(parts).alias("part")).select(
        "suffix", F.when(F.col("part.lines") == 0, F.filter("runs", lambda n: n >= 2 * span)).alias("runs"), "group_rank", "part.lines",
        F.col("suffix.document").alias("document"), (F.col("suffix.line") + F.col("part.shift")).alias("line"))
    further = suffixes.select("suffix.document", "suffix.line", F.col("group_rank").alias("further_rank"))
    pairs = wanted.join(further, ["document", "line"]).select("lines", "group_rank", "further_rank", "suffix", "runs").withColumnRenamed("group_rank", "rank")
    return sorted_groups(pairs, ["lines", "rank", "further_rank"], "suffix", ranked=True).where("group_size > 1")


def later_copies(lines: DataFrame) -> DataFrame | None:
    """``document``, ``first`` line and number of ``lines`` of every run that also stands earlier, clear of it."""
    groups = sorted_groups(lines.select("id_a", "id_b", F.struct("document", "line").alias("suffix"), "runs"), ["id_a", "id_b"], "suffix", ranked=True)
    # Rows with the same id and text are one document.
    suffixes = groups.where("group_size > 1").select("suffix", "runs", "group_rank").dropDuplicates(["suffix"])
    span, copies = 1, []
    while True:
        suffixes = stored(suffixes, "line_suffixes")
        if suffixes.where(F.size("runs") > 0).isEmpty():
            break
        doubled = _doubled(suffixes, span)
        apart = (F.col("suffix.document") != F.col("group_first.document")) | (F.col("suffix.line") >= F.col("group_first.line") + F.col("lines"))
        copies.append(doubled.where(F.col("lines") > 0).where(apart).select("suffix.document", F.col("suffix.line").alias("first"), "lines"))
        suffixes, span = doubled.where("lines = 0").select("suffix", "runs", "group_rank"), 2 * span
    return reduce(DataFrame.unionAll, copies) if copies else None


def without_repeated_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    min_words: int = MIN_WORDS,
    removed_col: str = "removed_lines",
) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from their texts.

    A run of whole lines with ``min_words`` or more words is deleted where it also stands earlier, by
    document id and then by line, without overlapping that first copy. So a refrain or a table of equal
    lines keeps enough of them to make a run, and every deleted line is still found in an
    earlier place. ``removed_col`` is the number of lines deleted; it replaces a column of that name.
    No document is dropped: a later copy of a whole document is left with an empty text.
    Null texts stay null, documents without changes keep their text exactly, and all other
    columns are kept. Rows with equal ids and texts are one document and are treated
    alike; null ids come last.
    """
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"))

    def lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1_000):
                yield _lines(batch.slice(k, 1_000), min_words)

    inputs = docs.where(F.col(text_col).isNotNull()).select(key.alias("document"), F.col(text_col).cast("binary").alias("content"))
    kind = inputs.schema["document"].dataType.simpleString()
    lines = stored(inputs.mapInArrow(lines_of, f"id_a long, id_b long, document {kind}, line int, runs array<int>"), "lines")
    found = later_copies(lines)
    if found is None:
        found = docs.sparkSession.createDataFrame([], f"document {kind}, first int, lines int")
    copies = found.groupBy("document").agg(F.collect_set(F.struct("first", "lines")).alias("copies"))

    @F.pandas_udf("text string, removed int")
    def cleaned(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        results = []
        for text, runs in zip(texts, found):
            if text is None or runs is None:
                results.append((text, 0))
                continue
            lines = text.split("\n")
            stays = np.ones(len(lines), bool)
            for run in runs:
                stays[run["first"]:run["first"] + run["lines"]] = False
            results.append(("\n".join([x for x, stay in zip(lines, stays) if stay]), int((~stays).sum())))
        return pd.DataFrame(results, columns=["text", "removed"])

    kept = [F.col(f"row.`{c}`") if c != text_col else F.col("clean.text").alias(text_col) for c in docs.columns if c != removed_col]
    keyed = docs.select(F.struct("*").alias("row"), key.alias("document"))
    joined = keyed.join(copies, "document", "left")
    clean = joined.withColumn("clean", F.when(F.col("copies").isNotNull(), cleaned(F.col(f"row.`{text_col}`"), "copies")).otherwise(
        F.struct(F.col(f"row.`{text_col}`").alias("text"), F.lit(0).alias("removed"))))
    return clean.select(*kept, F.col("clean.removed").alias(removed_col))
