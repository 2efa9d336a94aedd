"""Tests for the size-aware Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from lookthrough.llm import jaccard_join
from lookthrough.llm.jaccard_join import (
    choose_size_boundary,
    cluster_near_duplicates,
    find_near_duplicate_pairs,
    size_aware_candidates,
)
from lookthrough.llm.queries import near_duplicate_documents
from lookthrough.llm.set_join import find_similar_sets, find_spanning_links
from lookthrough.sources.register import read_table
from tests.llm.corpora import (
    collect_by_id,
    add_conflicting_columns,
    documents,
    apply_random_edits,
    jaccard,
    min_component_ids,
    words,
)


def shingles(text: str | None, width: int = 5) -> set:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(1, len(tokens) - width + 1)) if tokens else []
    return {tuple(tokens[start : start + width]) for start in starts}


def links(sets: list[set], threshold: float = 0.75) -> set[tuple[int, int]]:
    pairs = combinations(range(len(sets)), 2)
    overlapping = ((a, b) for a, b in pairs if not sets[a].isdisjoint(sets[b]))
    return {(a, b) for a, b in overlapping if jaccard(sets[a], sets[b]) >= threshold}


def assert_expected_components(
    result_df, texts: list, threshold: float = 0.75, width: int = 5
) -> None:
    sets = [shingles(text, width) for text in texts]
    expected = zip(map(len, sets), min_component_ids(len(sets), links(sets, threshold)))
    assert collect_by_id(result_df, "n_shingles", "component_id") == list(expected)


def sets_frame(spark, sets: list[set]):
    rows = [(set_id, sorted(elements)) for set_id, elements in enumerate(sets)]
    return spark.createDataFrame(rows, "id long, elements array<long>")


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Near-duplicate groups of varying size, a chain of edits, and texts sharing a passage."""
    rng = random.Random(1)
    shared_passage, revision, corpus = words(rng, 120), words(rng, 100), []
    for length, copies in [
        (7, 9),
        (9, 9),
        (14, 9),
        (40, 12),
        (100, 150),
        (100, 60),
        (700, 8),
    ]:
        base = words(rng, length)
        for _ in range(copies):
            edited = apply_random_edits(rng, base, rng.randint(0, 1 + length // 30))
            corpus.append(
                edited[: length - rng.randint(0, 2)] + words(rng, rng.randint(0, 2))
            )
    corpus += [revision := apply_random_edits(rng, revision, 2) for _ in range(25)]
    corpus += [shared_passage + words(rng, rng.randint(5, 80)) for _ in range(80)]
    return [" ".join(tokens) for tokens in rng.sample(corpus, len(corpus))]


@pytest.mark.parametrize(("threshold", "width"), [(0.75, 5), (0.6, 2)])
def test_clusters_match_brute_force(spark, texts, threshold, width):
    result_df = cluster_near_duplicates(documents(spark, texts), threshold, width)
    assert_expected_components(result_df, texts, threshold, width)


def test_finds_all_similar_pairs_of_distinct_texts(spark, texts):
    sets = [shingles(text) for text in texts]
    canonical_ids = [sets.index(shingle_set) for shingle_set in sets]
    pairs_df, members_df = find_near_duplicate_pairs(documents(spark, texts))
    assert collect_by_id(members_df, "original") == canonical_ids
    expected = {
        (a, b) for a, b in links(sets) if (canonical_ids[a], canonical_ids[b]) == (a, b)
    }
    actual = {
        (min(a, b), max(a, b)): similarity for a, b, similarity in pairs_df.collect()
    }
    assert actual == {(a, b): jaccard(sets[a], sets[b]) for a, b in expected}


@pytest.mark.parametrize("boundary", [0, 7, 100])
def test_pairs_do_not_depend_on_size_boundary(spark, boundary):
    rng = random.Random(2)
    sets = list(
        {frozenset(rng.sample(range(14), rng.randint(1, 13))) for _ in range(200)}
    )
    candidate_fn = partial(size_aware_candidates, boundary=boundary)
    actual = find_similar_sets(
        sets_frame(spark, sets), Fraction(3, 4), candidate_fn
    ).collect()
    assert sorted((min(a, b), max(a, b)) for a, b, _ in actual) == sorted(links(sets))


@pytest.mark.parametrize(("scanned", "boundary"), [(1, 8), (100, 40), (10_000, 400)])
def test_longer_posting_lists_increase_size_boundary(spark, scanned, boundary):
    rows = [
        (size, size, scanned, n) for size in (8, 40, 400) for n in range(size // 4 + 1)
    ]
    postings_df = spark.createDataFrame(
        rows, "id long, size long, scanned long, sketch long"
    )
    assert choose_size_boundary(postings_df) == boundary
    assert (
        choose_size_boundary(
            postings_df.selectExpr("id", "size", "scanned", "0 AS sketch")
        )
        == 8
    )


def test_large_near_duplicate_cluster_has_linear_edge_count(spark):
    sets = [set(range(100)) - {i % 100} | {1_000 + i} for i in range(3_000)]
    edges = find_spanning_links(
        sets_frame(spark, sets), Fraction(3, 4), size_aware_candidates
    ).collect()
    assert set(min_component_ids(len(sets), edges)) == {0}
    assert len(edges) < 5 * len(sets)


def test_hot_shingle_is_emitted_once_per_batch():
    hot_shingle = 5 << 32 | 77
    sets = [np.array([hot_shingle, i << 32 | 1_000 + i]) for i in range(500)]
    posting_keys, _ = jaccard_join._build_postings(sets)
    assert (posting_keys == hot_shingle).sum() == 1
    assert np.bincount((posting_keys >> 32) % 10).max() < 150


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    long_doc = words(rng, 200_000, 10**6)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "a b",
        "A\x0b\rB ",
        "b a",
        "a b c",
        "É",
        "é",
        "a\xa0b",
    ]
    texts += [
        "a\x00",
        "a b c d e f g",
        "a b c d e f g h",
        "x " * 50,
        "x " * 5,
        "x " * 4,
    ]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[:150_001]),
        " ".join(long_doc[50_001:]),
    ]
    docs = documents(spark, texts)
    null_id_df = spark.createDataFrame([(None, "a b")], docs.schema)
    assert_expected_components(
        cluster_near_duplicates(
            add_conflicting_columns(docs.union(docs).union(null_id_df))
        ),
        texts,
    )


def test_rejects_threshold_reachable_with_one_shared_shingle(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(documents(spark, []), 0.5)


def test_sample_corpus_matches_brute_force(spark, corpus_dir):
    texts = collect_by_id(read_table(spark, corpus_dir, "documents"), "text")
    assert_expected_components(near_duplicate_documents(spark, corpus_dir), texts)
