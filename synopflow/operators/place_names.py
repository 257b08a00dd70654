"""The registered place that a misspelt name means."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
_SEPARATORS = re.compile(r"[\W_]+")


def plain_name(name: str) -> str:
    """Lower case without combining marks, each run of other characters than letters and digits as one space."""
    letters = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
    return _SEPARATORS.sub(" ", letters).strip()


def plain_names(name: str) -> Column:
    """Column of ``plain_name``; NULL stays NULL."""

    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_name, na_action="ignore")

    return plain(F.col(name))


def _with_parts(names: DataFrame, name: str, lengths: list[int], shifts: list[int]) -> DataFrame:
    """``names`` with the keys under which a name meets others within ``MAX_EDITS`` edits.

    Cut in one part more than there are edits, a name has a part that an edited copy
    still holds, shifted by no more than the edits. Keys are a registered name's length, the
    part's number and the part.
    """
    parts = MAX_EDITS + 1
    keyed = names.withColumn("length", F.explode(F.array(*(F.char_length(name) + step for step in lengths)))).where("length >= 0")
    for column, values in (("part", range(parts)), ("shift", shifts)):
        keyed = keyed.withColumn(column, F.explode(F.array(*map(F.lit, values))))
    begin, end = (F.floor(F.col("length") * (F.col("part") + k) / parts) for k in (0, 1))
    piece = F.substring(F.col(name), (begin + F.col("shift") + 1).cast("int"), (end - begin).cast("int"))
    return keyed.where(begin + F.col("shift") >= 0).select(*names.columns, "length", "part", piece.alias("piece")).distinct()


def names_within_edits(spelt: DataFrame, registered: DataFrame) -> DataFrame:
    """Pairs of the names in ``spelt`` and ``registered`` that ``MAX_EDITS`` edits or fewer turn into each other, with their ``edits``.

    Each table has one column of distinct names. Only names that share a part in place are compared.
    """
    a, b = spelt.columns[0], registered.columns[0]
    around = list(range(-MAX_EDITS, MAX_EDITS + 1))
    pairs = _with_parts(spelt, a, around, around).join(_with_parts(registered, b, [0], [0]), ["length", "part", "piece"]).select(a, b).distinct()
    return pairs.withColumn("edits", F.levenshtein(a, b)).where(F.col("edits") <= MAX_EDITS)


def match_places(sheets: DataFrame, registry: DataFrame) -> DataFrame:
    """The registered commune and region that each sheet's names mean, and whether they are its station's.

    Candidates have a commune within ``MAX_EDITS`` edits of the sheet's. The one with the fewest
    edits in commune and region together is taken, a missing region counting none; ties go to the
    first commune and region. Names are reduced to the distinct ones before any are
    compared. A sheet without a match, or without a commune, has NULLs.
    """
    pair = ["commune_name", "region_name"]

    def distinct_pairs(table: DataFrame) -> DataFrame:
        pairs = table.where("commune_name IS NOT NULL").select(*pair).distinct()
        return pairs.select(F.struct(*pair).alias("names"), plain_names("commune_name").alias("commune"), plain_names("region_name").alias("region"))

    spelt = distinct_pairs(sheets).toDF("names", "commune", "region")
    official = distinct_pairs(registry).toDF("official", "official_commune", "official_region")
    near = names_within_edits(spelt.select("commune").distinct(), official.select("official_commune").distinct())
    edits = F.col("edits") + F.coalesce(F.levenshtein("region", "official_region"), F.lit(0))
    # NULL regions sort first in a struct.
    best = spelt.join(near, "commune").join(official, "official_commune").groupBy("names").agg(
        F.min(F.struct(edits.alias("distance"), "official")).alias("best"))

    matched = sheets.select("sheet_id", "station_id", F.struct(*pair).alias("names")).join(best, "names", "left")
    own = registry.select("station_id", F.struct(*pair).alias("own"))
    judged = matched.join(own, "station_id", "left")
    # Structs are equal when their fields are, NULLs included.
    right = F.when(F.col("best").isNotNull(), F.coalesce(F.col("own") == F.col("best.official"), F.lit(False)))
    return judged.select(
        "sheet_id", "best.official.commune_name", "best.official.region_name", "best.distance", right.alias("is_right"))
