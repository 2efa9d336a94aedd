"""Tests for hierarchical quotas against hand-computed values and sampling against a full sort."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lookthrough.llm.mixing import (
    MixtureLevel,
    allocate_leaf_quotas,
    sample_mixture,
    word_count,
)
from lookthrough.llm.queries import DOMAIN_WEIGHTS, training_mixture
from tests.llm.corpora import add_conflicting_columns

SCHEMA = "doc_id long, lang string, source string, text string"
LEVELS = [MixtureLevel("lang", {"en": 3, "de": 1}), MixtureLevel("source")]


def collect_quotas(
    spark, supply: dict[str, int], levels, budget: int, max_epochs: float = 1
) -> dict:
    rows = [(path.split("/"), tokens) for path, tokens in supply.items()]
    leaves_df = spark.createDataFrame(rows, "path array<string>, supply long")
    quota_rows = allocate_leaf_quotas(leaves_df, levels, budget, max_epochs).collect()
    return {"/".join(row.path): row.quota for row in quota_rows}


def test_redistributes_shortfall_to_siblings_first(spark):
    supply = {"en/a": 50, "en/b": 210, "en/c": 1_000, "de/a": 1_000}
    assert collect_quotas(spark, supply, LEVELS, 800) == {
        "en/a": 50,
        "en/b": 210,
        "en/c": 340,
        "de/a": 200,
    }


def test_redistributes_remaining_shortfall_to_parent_siblings(spark):
    levels = [MixtureLevel("domain"), *LEVELS]
    supply = {"web/en/a": 20, "web/en/b": 30, "web/de/a": 900, "books/de/a": 900}
    expected = {"web/en/a": 40, "web/en/b": 60, "web/de/a": 300, "books/de/a": 400}
    assert collect_quotas(spark, supply, levels, 800, max_epochs=2) == expected


def test_path_weight_overrides_value_weight_and_zero_excludes_leaf(spark):
    levels = [MixtureLevel("lang"), MixtureLevel("source", {"a": 1, "de/a": 0})]
    supply = {"en/a": 500, "de/a": 500, "de/b": 10}
    assert collect_quotas(spark, supply, levels, 10**6) == {"en/a": 500, "de/b": 10}
    with pytest.raises(ValueError, match="weights"):
        MixtureLevel("lang", {"en": -1})


def test_fills_leaf_quotas_in_seeded_order_by_epoch(spark):
    rng = random.Random(1)
    leaves = rng.choices(
        [("en", "hot"), ("en", "rare"), ("de", "hot")], [20, 1, 6], k=900
    )
    rows = [
        (doc_id, *leaf, "w " * rng.randint(1, 60)) for doc_id, leaf in enumerate(leaves)
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    candidates = sample_mixture(
        docs, LEVELS, word_count(), 10**9, max_epochs=3, seed=5
    ).collect()
    assert len(candidates) == 3 * len(rows) == len({row.draw for row in candidates})

    supply = Counter()
    for _, lang, source, text in rows:
        supply[f"{lang}/{source}"] += len(text.split())
    remaining = collect_quotas(spark, supply, LEVELS, 28_000, max_epochs=3)
    expected = set()
    for row in sorted(candidates, key=lambda row: (row.epoch, row.draw)):
        if tokens_taken := min(row.n_tokens, remaining[f"{row.lang}/{row.source}"]):
            remaining[f"{row.lang}/{row.source}"] -= tokens_taken
            expected.add((row.doc_id, row.epoch, tokens_taken))

    def collect_sample(seed: int) -> set:
        mixture_df = sample_mixture(
            docs.repartition(3), LEVELS, word_count(), 28_000, max_epochs=3, seed=seed
        )
        return set(
            map(tuple, mixture_df.select("doc_id", "epoch", "tokens_taken").collect())
        )

    assert collect_sample(5) == expected != collect_sample(6)
    assert sum(tokens_taken for _, _, tokens_taken in expected) == 28_000


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "en", "a", None),
        (2, "en", "a", " "),
        (3, None, None, "no language or source"),
        (4, "de", "a", "twice"),
        (4, "de", "a", "twice"),
        (None, "de", "a", "no id"),
        (5, "de", "b", "long " * 300_000),
    ]
    mixture_df = sample_mixture(
        add_conflicting_columns(spark.createDataFrame(rows, SCHEMA)),
        LEVELS,
        word_count(),
    )
    actual = Counter(
        map(tuple, mixture_df.select("doc_id", "epoch", "tokens_taken").collect())
    )
    assert actual == {(3, 0, 4): 1, (4, 0, 1): 2, (None, 0, 2): 1, (5, 0, 300_000): 1}
    assert mixture_df.select("path", "id", "tokens").distinct().collect() == [
        ("clutter",) * 3
    ]


def test_sample_corpus_mixture_matches_domain_weights(spark, corpus_dir):
    mixture_df = training_mixture(spark, corpus_dir)
    totals = dict(mixture_df.groupBy("domain").agg(F.sum("tokens_taken")).collect())
    shares = {
        domain: tokens / sum(totals.values()) for domain, tokens in totals.items()
    }
    assert shares == pytest.approx(DOMAIN_WEIGHTS, abs=1e-3)
