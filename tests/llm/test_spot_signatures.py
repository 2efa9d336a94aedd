"""Tests for spot signatures against a Python reference, and clustering against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lookthrough.llm.spot_signatures import (
    ANCHOR_WORDS,
    with_spot_signatures,
    jaccard_similarity,
    cluster_by_signatures,
    format_signatures,
    signatures,
)
from lookthrough.sources.register import read_table
from tests.llm.corpora import (
    collect_by_id,
    add_conflicting_columns,
    documents,
    apply_random_edits,
    jaccard,
    get_executed_plan,
    min_component_ids,
    words,
)


def reference_spot_signatures(text: str | None) -> set[tuple]:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())

    def build_chain(start: int) -> tuple:
        return tuple(word for word in tokens[start:] if word not in ANCHOR_WORDS)[:2]

    anchored = {
        (word, build_chain(i)) for i, word in enumerate(tokens) if word in ANCHOR_WORDS
    }
    is_prose = 10 * sum(word in ANCHOR_WORDS for word in tokens) > len(tokens)
    return anchored | {
        ("", build_chain(i)) for i in range(1 if is_prose else len(tokens))
    }


def generate_prose(rng: random.Random, length: int) -> list[str]:
    return [
        rng.choice(["the", "of", "Der", word, word, word + ","])
        for word in words(rng, length)
    ]


def compute_similarities(
    spark, pairs: list[tuple], threshold: float = 0.0
) -> list[float]:
    rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    df = spark.createDataFrame(rows, "id long, one string, other string")
    similarity = jaccard_similarity(
        signatures(F.col("one")), signatures(F.col("other")), threshold
    )
    return collect_by_id(df.withColumn("alike", similarity), "alike")


@pytest.mark.parametrize("at_least", [0.0, 0.6])
def test_signature_similarity_matches_reference_jaccard(spark, at_least):
    rng = random.Random(1)
    originals = [generate_prose(rng, rng.randint(1, 90)) for _ in range(60)] + [
        words(rng, 30)
    ]
    pairs = [
        (
            " ".join(tokens),
            " ".join(apply_random_edits(rng, tokens, 2)[: rng.randint(1, 120)]),
        )
        for tokens in originals
    ]
    expected = [
        jaccard(reference_spot_signatures(left), reference_spot_signatures(right))
        for left, right in pairs
    ]
    assert compute_similarities(spark, pairs, at_least) == [
        v if v >= at_least else 0 for v in expected
    ]


def test_non_prose_boilerplate_has_little_effect_on_signatures(spark):
    article = " ".join(generate_prose(random.Random(2), 300))
    page = (
        "Home | News | Sport | Contact\n" * 50
        + article
        + "\nImprint Privacy Terms" * 50
    )
    assert compute_similarities(spark, [(article, page)]) == [
        jaccard(reference_spot_signatures(article), reference_spot_signatures(page))
    ]
    # Only the first chain and chains truncated by the end of the article can differ.
    assert all(
        not anchor or len(chain) < 2
        for anchor, chain in reference_spot_signatures(article)
        - reference_spot_signatures(page)
    )
    assert len(reference_spot_signatures(page)) == len(
        reference_spot_signatures(article)
    )


@pytest.mark.parametrize("strays", [1, 4, 10])
def test_every_word_affects_similarity_when_anchors_are_sparse(spark, strays):
    items = [
        "de" if i % 10 == 5 and i < 10 * strays else f"item{i}" for i in range(100)
    ]
    variants = [[*items[:i], "other", *items[i + 1 :]] for i in range(len(items))]
    variants.append([item for item in items if item != "de"])
    pairs = [(" ".join(items), " ".join(variant)) for variant in variants]
    assert all(
        0.85 < similarity < 1 for similarity in compute_similarities(spark, pairs)
    )


def test_handles_edge_case_texts(spark):
    rng = random.Random(3)
    long_text = " ".join(generate_prose(rng, 200_000))
    texts = [
        None,
        "",
        "?!",
        "The Cat sat.",
        "the cat, sat",
        "the " * 100_000,
        long_text,
        f"{long_text} a b",
    ]
    signatures_df = with_spot_signatures(
        add_conflicting_columns(documents(spark, texts))
    )
    fingerprints = collect_by_id(
        signatures_df.withColumn("print", format_signatures(F.col("signatures"))),
        "print",
    )
    assert (
        fingerprints[:3] == [""] * 3
        and fingerprints[3] == fingerprints[4]
        and fingerprints[6] != fingerprints[7]
    )
    assert [len(fingerprint.split()) for fingerprint in fingerprints[3:6]] == [2, 2, 2]
    assert compute_similarities(spark, [(None, ""), ("", "a cat"), ("cat", "dog")]) == [
        1,
        0,
        0,
    ]


def test_clusters_match_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", "cat", "Cat"]
    for length, copies in [(6, 8), (20, 20), (60, 80), (200, 20)]:
        base = generate_prose(rng, length)
        variants = (
            apply_random_edits(rng, base, rng.randint(0, length // 12))
            for _ in range(copies)
        )
        texts += [
            " ".join(variant[: rng.randint(length // 2, length)])
            for variant in variants
        ]
    sets = [reference_spot_signatures(text) for text in texts]
    pairs = combinations(range(len(sets)), 2)
    edges = [(a, b) for a, b in pairs if jaccard(sets[a], sets[b]) >= 0.75]
    signatures_df = with_spot_signatures(
        add_conflicting_columns(documents(spark, texts))
    )
    actual = collect_by_id(
        cluster_by_signatures(signatures_df.union(signatures_df)), "component_id"
    )
    assert actual == min_component_ids(len(sets), edges)


def test_empty_table_returns_no_clusters(spark):
    assert cluster_by_signatures(with_spot_signatures(documents(spark, []))).isEmpty()


def test_signature_plan_has_no_python_udf_or_shuffle(spark, corpus_dir):
    plan = get_executed_plan(
        with_spot_signatures(read_table(spark, corpus_dir, "documents"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
