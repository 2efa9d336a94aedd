"""Toxicity classification using k-nearest neighbours and exact TF-IDF cosine similarity.

A few words can make a text toxic while barely affecting cosine similarity over all its words. Only
terms (words and stems) significantly associated with the label therefore get their own dimension.
All other words count towards a single *background* term, which is included in normalisation.
Logistic calibration converts the neighbours' distance-weighted vote into a probability, and the
neighbours are returned as evidence.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookthrough.llm.batches import with_batch_columns, build_list_array, map_batches
from lookthrough.llm.block_max import BlockMaxIndex
from lookthrough.llm.columns import estimate_hash_rank, sanitize_text
from lookthrough.llm.hashing import (
    WordSpans,
    to_code_points,
    count_unique_values,
    in_categories,
)
from lookthrough.plans.scratch import StoredTable, discarding_scratch, store
from lookthrough.plans.windows import top_per_group

STEM_LENGTHS = (4, 6)
SKETCH_WORDS = 5
FILTER_BITS = 18
MAX_POSTINGS = 5_000_000
MIN_DISTANCE = 0.05
VOTE_DECIMALS = 2
NEWTON_STEPS = 30
COUNTING_SLICE_SIZE = 1 << 20
EVIDENCE_SCHEMA = "array<struct<example_id: bigint, cosine: double, toxic: int>>"


class Vocabulary:
    """Significant terms, indexed in hash order. The background term has the last index."""

    def __init__(self, hashes: list[int]):
        self._hashes = np.sort(np.array(hashes, np.int64))
        self._may_hold = np.zeros(1 << FILTER_BITS, bool)
        self._may_hold[self._hashes & (1 << FILTER_BITS) - 1] = True
        self.background = len(hashes)
        self.size = len(hashes) + 1

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(text_no, term, count)`` arrays, sorted by text and term."""
        words = _tokenize_words(texts)
        word_indices, hashes = _hash_terms(words)
        is_candidate = self._may_hold[hashes & (1 << FILTER_BITS) - 1]
        term_ids = np.searchsorted(self._hashes, hashes[is_candidate])
        is_known = self._hashes.take(term_ids, mode="clip") == hashes[is_candidate]
        word_indices = word_indices[is_candidate][is_known]
        term_ids = term_ids[is_known]
        term_keys = words.text_no[word_indices] * self.size + term_ids
        background_keys = (
            np.delete(words.text_no, word_indices) * self.size + self.background
        )
        keys, counts = count_unique_values(np.concatenate([term_keys, background_keys]))
        return *np.divmod(keys, self.size), counts


@dataclass(frozen=True)
class TermWeights:
    vocabulary: Vocabulary
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse, L2-normalised TF-IDF vectors as (terms per text, term ids, weights)."""
        text_indices, term_ids, counts = self.vocabulary.counts(texts)
        weights = (1 + np.log(counts)) * self.idf[term_ids]
        norms = np.sqrt(np.bincount(text_indices, weights * weights, len(texts)))
        return (
            np.bincount(text_indices, minlength=len(texts)),
            term_ids,
            weights / norms[text_indices],
        )


@dataclass(frozen=True)
class ExampleIndex:
    """Cosine similarity search index over labelled examples."""

    weights: TermWeights
    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray

    def nearest(self, texts: pa.Array, k: int) -> pa.ListArray:
        """Return each text's ``k`` nearest neighbours as ``EVIDENCE_SCHEMA``, nearest first.

        Query vectors are deduplicated before the search.
        """
        lengths, term_ids, weights = self.weights.vectors(texts)
        keys, queries = [], {}
        for start, end in pairwise([0, *np.cumsum(lengths).tolist()]):
            keys.append((term_ids[start:end].tobytes(), weights[start:end].tobytes()))
            queries[keys[-1]] = term_ids[start:end], weights[start:end]
        results_by_key = dict(
            zip(queries, self.index.nearest_to_each(list(queries.values()), k))
        )
        results = [results_by_key[key] for key in keys]
        indices, cosines = map(np.concatenate, zip(*results))
        neighbours = pa.StructArray.from_arrays(
            [self.ids[indices], np.minimum(cosines, 1.0), self.labels[indices]],
            ["example_id", "cosine", "toxic"],
        )
        return build_list_array([len(hits) for hits, _ in results], neighbours)


@dataclass(frozen=True)
class ToxicityModel:
    examples: ExampleIndex
    neighbours: int
    intercept: float
    slope: float


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``evidence`` (the nearest examples) and ``score`` (the full text's toxicity probability).

    Requires no shuffle, and identical texts get identical scores. Null texts and texts without
    words have no neighbours and are scored with a toxic vote of 0. An empty model scores 0.5.
    """
    logit = model.intercept + model.slope * _weighted_toxic_vote(F.col("evidence"))
    with_evidence = _with_evidence(docs, text_column, model.examples, model.neighbours)
    return with_evidence.withColumn("score", 1 / (1 + F.exp(-logit)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 4_096,
    min_g_statistic: float = 15.1,
    k: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a k-NN model on up to ``max_examples`` labelled documents, sampled by id hash.

    The vocabulary keeps up to ``max_terms`` terms with the highest G statistic against the label,
    subject to ``min_g_statistic`` (15.1 corresponds to p = 0.0001). IDF is computed over all
    ``docs``. Null labels are ignored, 1 takes precedence over 0 for the same id, and examples are
    deduplicated. Ties between equidistant examples are broken in a deterministic hash order.
    """
    docs = docs.select(
        F.col(id_column).cast("bigint").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    labels = labels.select(
        F.col(id_column).cast("bigint"), F.col(label_column).cast("int")
    )
    with discarding_scratch():
        examples = _sample_examples(docs, labels.toDF("id", "toxic"), max_examples)
        vocabulary = _select_significant_terms(examples, max_terms, min_g_statistic)
        term_weights = TermWeights(vocabulary, _compute_idf(docs, vocabulary))
        index = _build_example_index(examples.frame, term_weights)
        with_evidence = _with_evidence(examples.frame, "text", index, k + 1)
        leave_one_out = F.expr(
            f"slice(filter(evidence, e -> e.example_id <> id), 1, {k})"
        )
        vote_counts = with_evidence.groupBy(
            F.round(_weighted_toxic_vote(leave_one_out), VOTE_DECIMALS), "toxic"
        ).count()
        return ToxicityModel(
            index, k, *_fit_platt_scaling(sorted(vote_counts.collect()))
        )


def _with_evidence(
    docs: DataFrame, text_column: str, index: ExampleIndex, k: int
) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    schema = f"evidence {EVIDENCE_SCHEMA}"
    return with_batch_columns(
        docs,
        sanitize_text(text_column),
        lambda texts: [broadcast_index.value.nearest(texts, k)],
        schema,
    )


def _weighted_toxic_vote(evidence: Column) -> Column:
    """Return the fraction of neighbours labelled toxic, weighted by inverse distance."""

    def sum_weights(neighbours: Column) -> Column:
        weights = F.transform(
            neighbours["cosine"], lambda cosine: 1 / (1 - cosine + MIN_DISTANCE)
        )
        return F.aggregate(weights, F.lit(0.0), lambda total, weight: total + weight)

    toxic_neighbours = F.filter(evidence, lambda neighbour: neighbour["toxic"] == 1)
    return F.coalesce(
        F.try_divide(sum_weights(toxic_neighbours), sum_weights(evidence)), F.lit(0.0)
    )


def _tokenize_words(texts: pa.Array) -> WordSpans:
    code_points, offsets = to_code_points(
        [text.casefold() for text in texts.to_pylist()]
    )
    return WordSpans(code_points, offsets, in_categories("LMN")[code_points])


def _hash_terms(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and hashes for each word and its stems. Stems cover unseen word forms."""
    word_indices = [np.arange(len(words.lengths))]
    hashes = [words.hashes()]
    for stem_length in STEM_LENGTHS:
        word_indices.append(np.flatnonzero(words.lengths > stem_length))
        hashes.append(words.hashes(stem_length)[word_indices[-1]])
    return np.concatenate(word_indices), np.concatenate(hashes).view(np.int64)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> StoredTable:
    """Sample ``(id, text, toxic)`` examples, removing most near-duplicates by shingle MinHash.

    Otherwise every rare word in a heavily duplicated toxic text would appear significant.
    """

    def compute_min_hashes(texts: pa.Array) -> list[list[int]]:
        shingle_sets = _tokenize_words(texts).shingle_sets(SKETCH_WORDS)
        return [[int(shingles[0]) if len(shingles) else 0 for shingles in shingle_sets]]

    labelled = store(
        labels.filter("toxic IN (0, 1)")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("id"), "id", "left_semi")
    )
    id_hash = F.xxhash64("id")
    candidates = labelled.frame.filter(
        estimate_hash_rank(id_hash, F.lit(labelled.rows)) <= 3 * max_examples
    )
    sampled_labels = candidates.orderBy(id_hash).limit(max_examples)
    sample = docs.join(F.broadcast(sampled_labels), "id")
    with_min_hash = with_batch_columns(
        sample, F.col("text"), compute_min_hashes, "sketch long"
    )
    deduplicated = top_per_group(
        with_min_hash, ["sketch", "toxic"], ["id", "text"], 1, "place"
    )
    return store(
        deduplicated.select("id", "text", "toxic"), toxic="count_if(toxic = 1)"
    )


def _select_significant_terms(
    examples: StoredTable, max_terms: int, min_g_statistic: float
) -> Vocabulary:
    def compute_doc_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _tokenize_words(texts)
        word_indices, hashes = _hash_terms(words)
        _, first_indices = np.unique(
            hashes + words.text_no[word_indices], return_index=True
        )
        return count_unique_values(hashes[first_indices])

    def count_terms_for_label(label: int) -> DataFrame:
        texts = examples.frame.filter(F.col("toxic") == label)
        partial_counts = map_batches(
            texts,
            F.col("text"),
            compute_doc_frequencies,
            "term long, n long",
            COUNTING_SLICE_SIZE,
        )
        return partial_counts.selectExpr(
            "term", f"n * {label} AS toxic", f"n * {1 - label} AS clean"
        )

    def weighted_entropy(*counts: Column) -> Column:
        """Return the entropy of the count distribution multiplied by the total count."""
        terms = [
            F.coalesce(count * F.log(count), F.lit(0.0))
            for count in (sum(counts), *counts)
        ]
        return terms[0] - sum(terms[1:])

    n_toxic, n_clean = F.sum("toxic"), F.sum("clean")
    total_toxic = F.lit(examples.measures["toxic"])
    total_clean = examples.rows - total_toxic
    conditional_entropy = weighted_entropy(n_toxic, n_clean) + weighted_entropy(
        total_toxic - n_toxic, total_clean - n_clean
    )
    indicates_toxicity = n_toxic * total_clean > n_clean * total_toxic
    g_statistic = F.when(
        indicates_toxicity,
        2 * (weighted_entropy(total_toxic, total_clean) - conditional_entropy),
    )
    ranked = (
        count_terms_for_label(1)
        .union(count_terms_for_label(0))
        .groupBy("term")
        .agg(g_statistic.alias("statistic"))
        .filter(F.col("statistic") >= min_g_statistic)
        .orderBy(F.desc("statistic"), "term")
    )
    return Vocabulary([row.term for row in ranked.limit(max_terms).collect()])


def _compute_idf(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    partial_counts = map_batches(
        docs,
        F.col("text"),
        lambda texts: count_unique_values(vocabulary.counts(texts)[1]),
        "term int, n long",
    )
    doc_frequencies = np.zeros(vocabulary.size)
    for term_id, doc_count in partial_counts.groupBy("term").sum("n").collect():
        doc_frequencies[term_id] = doc_count
    return 1 + np.log((1 + docs.count()) / (1 + doc_frequencies))


def _build_example_index(
    examples: DataFrame, term_weights: TermWeights
) -> ExampleIndex:
    """Build the index, sorting examples by top-weighted term to keep block-max bounds tight."""

    def vectorize(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        lengths, term_ids, weights = term_weights.vectors(texts)
        return build_list_array(lengths, term_ids), build_list_array(lengths, weights)

    schema = "terms array<int>, weights array<double>"
    vectors = store(
        with_batch_columns(examples, F.col("text"), vectorize, schema).drop("text"),
        postings="coalesce(sum(size(terms)), 0)",
    )
    if vectors.measures["postings"] > MAX_POSTINGS:
        raise ValueError(
            "the index is too large to broadcast; lower max_examples or max_terms"
        )
    top_term = F.array_max(F.arrays_zip("weights", "terms"))
    table = vectors.frame.orderBy(
        top_term["terms"], top_term["weights"], F.xxhash64("id")
    ).toArrow()
    ids, labels, term_ids, weights = (
        column.combine_chunks() for column in table.columns
    )
    postings = (term_ids.value_parent_indices(), term_ids.flatten(), weights.flatten())
    index = BlockMaxIndex(
        *(array.to_numpy() for array in postings), term_weights.vocabulary.size
    )
    return ExampleIndex(term_weights, index, ids.to_numpy(), labels.to_numpy())


def _fit_platt_scaling(
    vote_counts: list[tuple[float, int, int]],
) -> tuple[float, float]:
    """Fit the calibration intercept and slope (Platt, 1999) on leave-one-out votes."""
    votes, labels, counts = np.array(vote_counts, float).reshape(-1, 3).T
    positives = counts @ labels
    negatives = counts @ (1 - labels)
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    features = np.stack([np.ones_like(votes), votes])
    coefficients = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh(coefficients @ features / 2)) / 2
        hessian = (
            features * counts * probs * (1 - probs)
        ) @ features.T + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, features @ (counts * (targets - probs))
        )
    return float(coefficients[0]), float(coefficients[1])
