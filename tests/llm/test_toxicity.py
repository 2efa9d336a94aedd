"""Tests for the block-max index against brute force, and toxicity scores on held-out labels."""

from __future__ import annotations

import random
from heapq import nlargest

import numpy as np
import pyarrow as pa
import pytest

from lookthrough.llm.block_max import BlockMaxIndex
from lookthrough.llm.queries import toxicity_scores
from lookthrough.llm.toxicity import fit_toxicity, score_toxicity
from lookthrough.sources.register import read_table
from tests.llm.corpora import collect_by_id, add_conflicting_columns, documents, words

# Made-up words used as placeholders for insults.
INSULTS = ["grobnik", "zarfle", "mudwump", "skrell"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize("levels", [2, 1_000])
def test_index_finds_exact_neighbours_with_ties(levels):
    rng = np.random.default_rng(levels)
    density = np.r_[1.0, np.full(29, 0.05)]
    matrix = (
        rng.integers(1, levels + 1, (3_000, 30))
        * (rng.random((3_000, 30)) < density)
        / 1.0
    )
    index = BlockMaxIndex(*np.nonzero(matrix), matrix[matrix > 0], terms=31)
    for query in rng.integers(1, 4, (200, 31)) * (rng.random((200, 31)) < 0.08) / 1.0:
        products = matrix @ query[:30]
        expected = np.argsort(-products, kind="stable")[
            : min(7, np.count_nonzero(products))
        ]
        neighbour_ids, scores = index.nearest(
            np.flatnonzero(query), query[query > 0], 7
        )
        assert neighbour_ids.tolist() == expected.tolist()
        assert scores.tolist() == products[expected].tolist()


@pytest.mark.parametrize("common", [0, 40, 300])
@pytest.mark.parametrize("spread", [0, 1e-7, 1])
def test_batch_search_finds_exact_neighbours_with_near_ties(common, spread):
    rng = np.random.default_rng(common)
    density = np.r_[np.full(common, 0.5), np.full(60, 0.01)]
    shape = (1_650, len(density))
    vectors = (0.3 + spread * rng.random(shape)) * (rng.random(shape) < density)
    queries, matrix = vectors[:150], vectors[150:]
    index = BlockMaxIndex(*np.nonzero(matrix), matrix[matrix > 0], terms=len(density))
    results = index.nearest_to_each([(np.flatnonzero(q), q[q > 0]) for q in queries], 5)
    exact_products = sum(
        np.outer(*term_weights) for term_weights in zip(queries.T, matrix.T)
    )
    for products, (neighbour_ids, scores) in zip(exact_products, results, strict=True):
        expected = np.argsort(-products, kind="stable")[
            : min(5, np.count_nonzero(products))
        ]
        assert neighbour_ids.tolist() == expected.tolist()
        assert scores.tolist() == products[expected].tolist()


def generate_text(rng: random.Random, n_insults: int, length: int = 80) -> str:
    tokens = words(rng, length, 300) + rng.choices(INSULTS, k=n_insults)
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(1)
    return [generate_text(rng, 3 * (doc_id % 5 == 0)) for doc_id in range(300)]


@pytest.fixture(scope="module")
def model(spark, texts):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(len(texts) + 2)]
    edge_cases = [(0, 0), (1, None), (None, 1), (10**6, 1), labels[2]]
    docs = add_conflicting_columns(documents(spark, [*texts, None, ""]))
    return fit_toxicity(
        docs,
        add_conflicting_columns(
            spark.createDataFrame(labels + edge_cases, LABELS_SCHEMA)
        ),
    )


def test_evidence_contains_top_examples_by_cosine_similarity(spark, texts, model):
    def vectorize(batch: list[str]) -> np.ndarray:
        lengths, term_ids, weights = model.examples.weights.vectors(pa.array(batch))
        dense = np.zeros((len(batch), model.examples.weights.vocabulary.size))
        dense[np.repeat(np.arange(len(batch)), lengths), term_ids] = weights
        return dense

    rng = random.Random(2)
    queries = [generate_text(rng, i % 4) for i in range(20)]
    evidence = collect_by_id(
        score_toxicity(documents(spark, queries), model), "evidence"
    )
    for cosines, neighbours in zip(vectorize(queries) @ vectorize(texts).T, evidence):
        assert [n.cosine for n in neighbours] == pytest.approx(
            nlargest(model.neighbours, cosines)
        )
        assert all(n.cosine == pytest.approx(cosines[n.example_id]) for n in neighbours)
        assert all(n.toxic == (n.example_id % 5 == 0) for n in neighbours)


def test_weak_but_significant_term_retrieves_matching_examples(spark):
    # Synthetic data: "snarf" appears in 90% of toxic texts and 30% of clean texts.
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(200)]
    has_word = [doc_id % 10 < (9 if toxic else 3) for doc_id, toxic in labels]
    docs = documents(
        spark,
        [f"w{doc_id}" + " snarf" * present for doc_id, present in enumerate(has_word)],
    )
    model = fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    scored_df = score_toxicity(documents(spark, ["hello snarf", "hello"]), model)
    neighbour_has_word = [
        [has_word[n.example_id] for n in neighbours]
        for neighbours in collect_by_id(scored_df, "evidence")
    ]
    assert neighbour_has_word == [[True] * 5, [False] * 5]


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(3)
    long_text = generate_text(rng, 0, 200_000)
    clean = [None, "", "?!", long_text]
    toxic = [long_text + " zarfle" * 2_000, "GROBNIKS, zarfle!"] * 2
    scores = collect_by_id(
        score_toxicity(add_conflicting_columns(documents(spark, clean + toxic)), model),
        "score",
    )
    assert all(0 <= score < 0.1 for score in scores[:4])
    assert all(0.7 < score <= 1 for score in scores[4:]) and scores[4:6] == scores[6:]


def test_single_insult_in_long_text_changes_evidence_without_high_score(spark, model):
    long_text = generate_text(random.Random(4), 0, 200_000)
    scored_df = score_toxicity(
        documents(spark, [long_text, f"{long_text} zarfle"]), model
    )
    (_, clean_evidence), (score, insult_evidence) = collect_by_id(
        scored_df, "score", "evidence"
    )
    assert insult_evidence[0].cosine < clean_evidence[0].cosine == 1 and score < 0.7


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (0, 0, 0.2), (1, 0.8, 1)]
)
def test_scores_are_similar_with_single_class_or_no_labels(
    spark, texts, label, low, high
):
    docs = documents(spark, texts[:20])
    model = fit_toxicity(
        docs, spark.createDataFrame([(i, label) for i in range(20)], LABELS_SCHEMA)
    )
    assert all(
        low <= score <= high
        for score in collect_by_id(score_toxicity(docs, model), "score")
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    score, predicted, toxic = np.array(
        labelled_df.select("score", "predicted", "toxic").collect()
    ).T
    assert toxic[predicted == 1].mean() >= 0.9 and predicted[toxic == 1].mean() >= 0.85
    assert (
        np.mean((score - toxic) ** 2) < 0.02 and abs(score.mean() - toxic.mean()) < 0.02
    )
