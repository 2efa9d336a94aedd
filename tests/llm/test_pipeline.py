"""Tests for each corpus pipeline stage in isolation, and for all queries on empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES
from lookthrough.llm import queries
from lookthrough.plans.scratch import materialize
from lookthrough.sources.register import read_table
from tests.llm.corpora import add_conflicting_columns

QUERIES = [
    queries.document_languages,
    queries.document_tokens,
    queries.pseudonymised_documents,
    queries.training_mixture,
    queries.page_verdicts,
    queries.toxicity_scores,
    queries.page_texts,
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    corpus_pipeline.run,
]
NULL, EMPTY, DIGITS, LONG, COPY, PRIVATE = range(9_001, 9_007)
# Fake card number for testing.
CARD_NUMBER = "4111111111111111"


@pytest.fixture(scope="module")
def docs(spark, data_root):
    sample_df = read_table(spark, str(data_root / "sf0.001"), "documents")
    text = (
        sample_df.filter("lang = 'en' AND n_chars > 2000")
        .orderBy("doc_id")
        .first()
        .text
    )
    edge_cases = [
        (NULL, None, "en", "src1", None),
        (EMPTY, "", None, None, 0),
        (DIGITS, "12 34", "de", None, 5),
        (LONG, " ".join(sorted(text.split()) * 300), None, "src1", None),
        (COPY, text + " the end", "en", "src2", None),
        *[(PRIVATE, f"{text[:300]} {CARD_NUMBER}", "en", None, 317)] * 2,
        (None, text[:200], "en", "src3", 200),
    ]
    return add_conflicting_columns(
        materialize(
            sample_df.union(spark.createDataFrame(edge_cases, sample_df.schema))
        )
    )


def run_stage(spark, stage, docs) -> list:
    result_df = stage(spark, docs, "unused")
    assert result_df.dtypes[: len(COLUMNS)] == docs.select(COLUMNS).dtypes
    assert result_df.columns == COLUMNS or stage is STAGES[-1][1]
    return result_df.collect()


def test_language_stage_drops_only_undetermined_documents(spark, docs):
    rows = run_stage(spark, corpus_pipeline.keep_known_languages, docs)
    lang_by_id = {row.doc_id: row.lang for row in rows}
    assert not {NULL, EMPTY, DIGITS} & lang_by_id.keys()
    assert lang_by_id[LONG] == lang_by_id[None] == "en" and len(lang_by_id) >= 200


def test_deduplication_stage_keeps_one_document_per_cluster(spark, docs):
    doc_ids = [
        row.doc_id
        for row in run_stage(spark, corpus_pipeline.drop_near_duplicates, docs)
    ]
    assert len(doc_ids) == len(set(doc_ids)) and {NULL, EMPTY, LONG, PRIVATE} <= set(
        doc_ids
    )
    assert COPY not in doc_ids and None not in doc_ids


def test_pii_stage_replaces_card_number_and_keeps_all_rows(spark, docs):
    rows = run_stage(spark, corpus_pipeline.replace_personal_data, docs)
    assert len(rows) == docs.count() and not any(
        CARD_NUMBER in (row.text or "") for row in rows
    )
    assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)


def test_mixing_stage_keeps_whole_texts_within_budget(spark, docs):
    input_df = docs.filter(F.col("doc_id") != LONG)
    before = {row.doc_id: row.text or "" for row in input_df.collect()}
    after = {
        row.doc_id: row.text
        for row in run_stage(spark, corpus_pipeline.mix_sources, input_df)
    }
    assert after.items() < before.items() and not {NULL, EMPTY} & after.keys()
    sampled_words, total_words = (
        sum(len(text.split()) for text in texts.values()) for texts in (after, before)
    )
    assert 0.8 <= sampled_words / total_words < 0.97


def test_encoding_stage_adds_token_ids_to_every_row(spark, docs):
    rows = run_stage(spark, corpus_pipeline.encode_tokens, docs)
    assert len(rows) == docs.count()
    assert all(row.n_tokens == len(row.token_ids) for row in rows)
    assert all(bool(row.n_tokens) == bool(row.text) for row in rows)


def test_pipeline_runs_end_to_end(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert 100 < len(rows) == len({row.text for row in rows}) < 200
    assert all(row.token_ids for row in rows)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []
