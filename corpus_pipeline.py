"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the stored tables) and returns a DataFrame that
is written as Parquet and read again as the next stage's documents. All but the last
return documents with the columns they came with. Null and empty texts, repeated rows and
rows without an id pass through every stage; the stages say what becomes of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synopflow.llm.decontamination import benchmark_overlap
from synopflow.llm.line_runs import without_repeated_runs
from synopflow.llm.packing import pack_documents
from synopflow.llm.quality import quality_score, train_quality_classifier
from synopflow.llm.queries import THRESHOLD, tokenizer_file
from synopflow.llm.simhash import without_near_duplicates
from synopflow.session import new_run_dir
from synopflow.sources.tables import read_table
from synopflow.stored import removed_afterwards
from synopflow.streaming.storage import delete_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the stored labels, rejects.

    Null and empty texts score as texts without words; equal texts stay or go together.
    """
    labels = read_table(spark, tables, "labels")
    classifier = train_quality_classifier(read_table(spark, tables, "documents"), labels)
    return docs.where(quality_score(docs, classifier) >= THRESHOLD)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Delete later copies of long line runs from the texts; every document stays.

    A later copy of a whole document is left empty, and a null text stays null.
    """
    return without_repeated_runs(docs, removed_col="_removed").select(*(F.col(f"`{c}`") for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Null, empty and blank texts are duplicates of each other. Rows that share an id stay or go together.
    """
    return without_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; null and empty texts hold none."""
    found = benchmark_overlap(docs, read_table(spark, tables, "benchmark"), name="_overlap")
    return found.where(~F.col("_overlap.contaminated")).drop("_overlap")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place every document's token ids in training sequences; a null or empty text is its end token alone."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the stored ``documents``, each written before the next begins.

    What a stage needed on its way, and the documents it read, are removed once its result is written.
    """
    docs, previous = read_table(spark, tables, "documents"), None
    for name, stage in STAGES:
        folder = new_run_dir(spark, f"corpus_{name}")
        with removed_afterwards(spark):
            stage(spark, docs, tables).write.parquet(f"{folder}/rows")
        docs = spark.read.parquet(f"{folder}/rows")
        if previous:
            delete_path(spark, previous)
        previous = folder
    return docs
