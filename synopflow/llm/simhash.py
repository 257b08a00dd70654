"""SimHash near-duplicates: fingerprints of word shingles, linked within a few bits."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from synopflow.operators.components import connected_components
from synopflow.stored import stored

# Bits set in each byte value, one row per value.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_HASHES_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """SimHash of one UTF-8 text, as a signed 64-bit integer.

    ASCII letters are lower-cased, words are runs without ASCII white space, and
    every shingle counts as often as it occurs. A text of fewer words than a
    shingle is one shingle; a text without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros((8, 8), np.int64)
    for start in range(0, n, _HASHES_AT_ONCE):
        part = words[start:min(n, start + _HASHES_AT_ONCE) + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words))) if len(part) >= shingle_words else [part]
        hashes = np.array([xxh64_intdigest(s, seed) for s in map(b" ".join, shingles)], "<u8")
        for k, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            set_bits[k] += np.bincount(column, minlength=256) @ _BITS
    return int(np.packbits(set_bits.ravel() * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint_column(text: str, shingle_words: int):
    """Column of fingerprints of a text column; null counts as empty."""

    @F.pandas_udf(LongType())
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def segment_neighbours(segment_bits: int = 32, radius: int = 1) -> list[int]:
    """Masks that turn a fingerprint into every one within ``radius`` bits inside one of
    its segments: the segments' Hamming balls, with the unchanged fingerprint once."""
    if radius == 0:
        return [0]
    masks = {0}
    for start in range(0, 64, segment_bits):
        ball = {0}
        for _ in range(radius):
            ball |= {m ^ (1 << bit) for m in ball for bit in range(start, start + segment_bits)}
        masks |= ball
    return sorted(m - (1 << 64) if m >> 63 else m for m in masks)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """One row per document with its fingerprint and the group it belongs to.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    (0 or 2) bits, and groups are what links reach. Documents with equal
    fingerprints are one node, so copies are never paired. Two fingerprints two
    bits apart share a value one bit from each, so every fingerprint looks up
    the Hamming balls of its segments in one table; a table entry links its visitors
    to the smallest of them, after the complete distance is checked, instead of
    pairing them all. Returns ``id_col``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group. Null and empty texts have
    fingerprint zero and are linked like others; rows with a null id belong to
    a group but never name it unless it has no other id.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits is 0 or 2")
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprint_column(text_col, shingle_words).alias("print")), "fingerprints")
    nodes = prints.groupBy("print").agg(F.min("id").alias("smallest_id"))
    groups = nodes
    if max_bits:
        visits = prints.select("print").distinct().select(
            "print", F.explode(F.array(*(F.col("print").bitwiseXOR(F.lit(m).cast("long")) for m in segment_neighbours()))).alias("entry"))
        # No more fingerprints than a ball holds can meet at an entry.
        links = visits.select(F.col("print").alias("from"), F.min("print").over(Window.partitionBy("entry")).alias("to"))
        close = F.bit_count(F.col("from").bitwiseXOR(F.col("to"))) <= max_bits
        links = links.where((F.col("from") != F.col("to")) & close).distinct()
        labels = connected_components(links, "from", "to")
        grouped = nodes.join(labels.withColumnRenamed("node", "print"), "print", "left").withColumn(
            "component", F.coalesce("component", "print"))
        smallest = grouped.groupBy("component").agg(F.min("smallest_id").alias("smallest_id"))
        groups = grouped.drop("smallest_id").join(smallest, "component").drop("component")
    return prints.join(groups, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("smallest_id").alias("component_id"))


def without_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest id.

    Rows that share an id are one document: they stay or go together. Documents
    without an id stay only where nothing in their group has one.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words=shingle_words, max_bits=max_bits)
    stays = groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_stays")).distinct()
    return docs.join(stays, F.col(id_col).eqNullSafe(F.col("_stays")), "left_semi")
