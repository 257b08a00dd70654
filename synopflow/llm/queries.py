"""Jobs over stored tables of documents and pages, with production settings.

Each takes a SparkSession and the folder of the tables and returns a DataFrame over
the whole table. Jobs that tokenise read the tokenizer file from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from synopflow.llm.collocations import collocations
from synopflow.llm.decontamination import benchmark_overlap
from synopflow.llm.exact_dedup import exact_duplicates
from synopflow.llm.html_text import main_text_column
from synopflow.llm.line_runs import without_repeated_runs
from synopflow.llm.packing import pack_documents
from synopflow.llm.quality import quality_score, train_quality_classifier
from synopflow.llm.simhash import near_duplicates
from synopflow.llm.token_files import read_token_files, write_token_files
from synopflow.llm.toxicity import toxicity_score, train_toxicity_model
from synopflow.llm.warc import read_archives, write_archives
from synopflow.session import new_run_dir
from synopflow.sources.tables import read_table

# Scores from here on count as label 1.
THRESHOLD = 0.3


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, from 0, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _scored(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from the labels of four folds in five."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    classifier = train_quality_classifier(docs, labels.where(_fold(5) != 0))
    return _scored(docs, quality_score(docs, classifier), _fold(5) == 0)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three folds in four."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    model = train_toxicity_model(docs, labels.where(_fold(4) != 2))
    return _scored(docs, toxicity_score(docs, model), _fold(4) == 2)


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What every document shares with benchmark items, in runs of ten words."""
    docs, benchmark = read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    return benchmark_overlap(docs.select("doc_id", "text"), benchmark).select("doc_id", "overlap.*")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 ids."""
    return pack_documents(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"))


def token_file_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to files of token ids and report each document as read back."""
    path = f"{new_run_dir(spark, 'token_files')}/files"
    write_token_files(read_table(spark, tables, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path)


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without later copies of repeated line runs of 50 words or more."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return without_repeated_runs(docs)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash of three-word shingles and its group within two bits."""
    return near_duplicates(read_table(spark, tables, "documents"), shingle_words=3, max_bits=2)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", main_text_column("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write every page to WARC archives, repeats as revisits, and report each record as read back."""
    path = f"{new_run_dir(spark, 'archives')}/warc"
    write_archives(read_table(spark, tables, "pages"), path)
    return read_archives(spark, path).select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "intact")


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, which copy of its exact text stays."""
    return exact_duplicates(read_table(spark, tables, "documents"))


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two to five words."""
    return collocations(read_table(spark, tables, "documents"), max_words=5, min_count=100, top=2_000)
