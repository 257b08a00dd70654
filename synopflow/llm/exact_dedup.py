"""Exact duplicates found by sorting the contents of all texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synopflow.llm.sorted_groups import sorted_groups

# Sampled splitters hold this many characters of a text and its digest, so the
# sample that Spark gathers to place them stays small however long the texts are.
HEAD_CHARS = 32


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the copy that stays for its text.

    Texts are equal when they are identical; null counts as empty. They are sorted
    by their first characters and digest, which puts equal texts side by side, and
    neighbours are compared in full. Of equal texts the largest id stays. Returns
    ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Rows with
    equal ids and texts are all kept or all dropped; a null id stays only where no
    copy has an id. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), text.alias("content"),
        F.substring(text, 1, HEAD_CHARS).alias("head"), F.sha2(text, 256).alias("text_sha256"),
    )
    groups = sorted_groups(rows, ["head", "text_sha256"], "id", descending=True, compared=["content"])
    return groups.select(
        F.col("id").alias(id_col), F.col("group_first").alias("keep_id"), F.col("group_size"),
        F.col("id").eqNullSafe(F.col("group_first")).alias("kept"), "text_sha256",
    )
