"""The corpus jobs over stored tables with odd rows: columns, types, folds, and every row accounted for."""

from __future__ import annotations

import os
import zlib

import corpus_pipeline
import pytest

from synopflow.llm import queries
from synopflow.sources.tables import read_table

SCORES = "doc_id bigint, held_out boolean, score double, predicted int"
SHAPES = {
    "quality_scores": SCORES,
    "toxicity_scores": SCORES,
    "benchmark_passages": "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean",
    "documents_without_repeated_lines": "doc_id bigint, text string, removed_lines int",
    "near_duplicate_groups": "doc_id bigint, fingerprint string, component_id bigint",
    "exact_duplicate_groups": "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    "token_file_round_trip": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "page_texts": "page_id bigint, url string, text string, n_chars bigint",
    "archived_pages": "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
}


@pytest.mark.parametrize("name", SHAPES)
def test_job_returns_a_row_for_every_stored_row(spark, odd_dir, name):
    found = getattr(queries, name)(spark, odd_dir)
    types = dict(found.dtypes)
    assert {c.split()[0]: types.get(c.split()[0]) for c in SHAPES[name].split(", ")} == dict(c.split() for c in SHAPES[name].split(", "))
    table = "pages" if found.columns[0] == "page_id" else "documents"
    assert found.count() == read_table(spark, odd_dir, table).count()


@pytest.mark.parametrize("name, folds, fold", [("quality_scores", 5, 0), ("toxicity_scores", 4, 2)])
def test_folds_and_predictions(spark, odd_dir, name, folds, fold):
    for row in getattr(queries, name)(spark, odd_dir).collect():
        if row.doc_id is not None:
            assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)


def test_packed_sequences_hold_every_document_once(spark, odd_dir):
    pieces = queries.packed_sequences(spark, odd_dir).toPandas()
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 2048
    assert pieces["length"].sum() == pieces[pieces.start == 0]["doc_tokens"].sum()


def test_collocations_over_the_stored_documents(spark, odd_dir):
    assert dict(queries.phrase_collocations(spark, odd_dir).dtypes) == {
        "lang": "string", "phrase": "string", **dict.fromkeys(("rank", "a", "l", "r", "n", "score"), "bigint")}


@pytest.fixture()
def stored_tables(spark, scratch_dir, odd_rows):
    """Documents with odd rows and columns named like the stages' own, their labels and a benchmark, all made up."""
    rows = [(doc_id, text, source, "x", 1) for doc_id, text, source in odd_rows]
    spark.createDataFrame(rows, "doc_id long, text string, source string, overlap string, document int").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(k, 1) for k in range(40)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([("a", " ".join(odd_rows[5][1].split()[:10])), (None, None)], "item_id string, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_every_stage_takes_odd_rows_and_keeps_columns(spark, stored_tables):
    docs = read_table(spark, stored_tables, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for given in (docs, docs.limit(0)):
            found = stage(spark, given, stored_tables)
            assert found.columns == docs.columns
            assert found.count() <= given.count()


def test_pipeline_removes_what_it_no_longer_needs(spark, stored_tables):
    runs = os.path.join(spark.sparkContext.getCheckpointDir().removeprefix("file:"), "runs")
    before = {(kind, run) for kind in os.listdir(runs) for run in os.listdir(f"{runs}/{kind}")} if os.path.isdir(runs) else set()
    assert corpus_pipeline.run(spark, stored_tables).count() > 0
    after = {(kind, run) for kind in os.listdir(runs) for run in os.listdir(f"{runs}/{kind}")}
    assert {kind for kind, _ in after - before} == {"corpus_packing"}
