"""Rows of documents for the tests, all made up."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Null, empty and long texts, repeated rows, a repeated id and a row without one."""
    rng = random.Random(5)
    words = ["rain", "wind", "Snow", "fog,", "héil", "storm.", "日本", "42", "it's", "sun"]
    rows = [(k, " ".join(rng.choices(words, k=rng.randint(1, 60))), f"s{k % 3}") for k in range(60)]
    rows += [(100, None, None), (101, "", "s0"), (102, " \n\t ", "s1"), (103, " ".join(rng.choices(words, k=30_000)), "s2")]
    rows += [(104, rows[7][1], "s0"), (105, rows[7][1], "s1"), rows[3], rows[3], (9, "another text", "s0"), (None, rows[8][1], "s0")]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
