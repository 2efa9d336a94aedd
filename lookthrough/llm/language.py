"""Hierarchical language identification: predict the family, then the language within it.

Each stage uses one-vs-one linear support vector machines (SVMs) on hashed character n-grams.
A classifier that only separates Spanish from French puts all of its weight on the features that
distinguish them, and the number of classifiers is quadratic in family size rather than in the
total number of languages.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.llm.batches import with_batch_columns, map_groups, iter_slices
from lookthrough.llm.columns import estimate_hash_rank, sanitize_text
from lookthrough.llm.hashing import (
    SPACE,
    to_code_points,
    count_unique_values,
    in_categories,
)
from lookthrough.plans.joins import prepare_for_skew_join, spread_work
from lookthrough.plans.scratch import discarding_scratch, materialize
from lookthrough.plans.windows import top_per_group

UNDETERMINED = "und"
# ISO 639-1 codes by language family. Unlisted languages are grouped into an "other" family.
LANGUAGE_FAMILIES = {
    "Baltic": ["lt", "lv"],
    "Celtic": ["br", "cy", "ga", "gd"],
    "Germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "Indo-Iranian": ["bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"],
    "Malayo-Polynesian": ["id", "jv", "ms", "tl"],
    "Romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "Semitic": ["am", "ar", "he", "mt"],
    "Slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "Turkic": ["az", "kk", "tr", "uz"],
    "Uralic": ["et", "fi", "hu"],
}
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 16
MAX_CLASSIFIERS = 1_000
# Short texts are rare but hard to classify, so the sample is stratified evenly by length bucket.
LENGTH_BUCKET_BOUNDS = (64, 512)
MARGIN_SLOPE = 4.0
SVM_PENALTY = 4.0
MAX_SWEEPS = 50
TOLERANCE = 0.01


class NgramMatrix(NamedTuple):
    """Sparse feature matrix with one L2-normalized row per text. ``texts`` is the row count."""

    texts: int
    text_no: np.ndarray
    bucket: np.ndarray
    value: np.ndarray

    def only(self, row_mask: np.ndarray) -> NgramMatrix:
        mask = row_mask[self.text_no]
        return NgramMatrix(
            self.texts, self.text_no[mask], self.bucket[mask], self.value[mask]
        )


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of ``names``. A positive margin predicts the first of the pair."""

    names: list[str]
    machines: list[np.ndarray]

    def decide(self, ngrams: NgramMatrix) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most-voted class and a confidence based on its smallest margin."""
        num_classes = len(self.names)
        margins = np.full((ngrams.texts, num_classes, num_classes), np.inf)
        for (i, j), weights in zip(combinations(range(num_classes), 2), self.machines):
            margin = np.bincount(
                ngrams.text_no, weights[ngrams.bucket] * ngrams.value, ngrams.texts
            )
            margins[:, i, j], margins[:, j, i] = margin, -margin
        confidence = (1 + np.tanh(MARGIN_SLOPE / 2 * margins.min(axis=2))) / 2
        predicted = ((margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
        return (
            np.array(self.names, object)[predicted],
            confidence[np.arange(ngrams.texts), predicted],
        )


@dataclass(frozen=True)
class LanguageModel:
    between_families: OneVsOneClassifier
    within_family: dict[str, OneVsOneClassifier]

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted language, score and family of each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        if not self.within_family:
            return languages, np.zeros(len(texts)), np.full(len(texts), None)
        ngrams = extract_char_ngrams(texts)
        families, scores = self.between_families.decide(ngrams)
        has_no_letters = np.array([not any(map(str.isalpha, text)) for text in texts])
        families[has_no_letters], scores[has_no_letters] = None, 0.0
        for family, classifier in self.within_family.items():
            if (in_family := families == family).any():
                predictions, confidence = classifier.decide(ngrams.only(in_family))
                languages[in_family] = predictions[in_family]
                scores[in_family] *= confidence[in_family]
        return languages, scores, families


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``family`` from each row's full text, without a shuffle.

    The score, from 0 to 1, is the product of the family and language confidences. Text that is
    null or has no letters is labelled ``und`` with score 0 and a null family, as is all text if
    the model is untrained. Ties are broken alphabetically.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return with_batch_columns(
        docs,
        sanitize_text(text_column),
        lambda texts: model_bc.value.predict(texts.to_pylist()),
        "lang_pred string, score double, family string",
    )


def fit_language_model(
    labelled_docs: DataFrame,
    sample_per_language: int = 1_200,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit the pairwise classifiers in parallel, one per task.

    Training uses at most ``sample_per_language`` distinct full texts per language, sampled by
    hash. Rows with no label or no letters are ignored, and texts are deduplicated. The model is
    broadcast later, so label sets needing over ``MAX_CLASSIFIERS`` classifiers are rejected.
    """
    with discarding_scratch():
        sample = _sample_training_texts(
            labelled_docs.select(sanitize_text(text_column), label_column),
            sample_per_language,
        )
        label_rows = (
            sample.select("lang").distinct().limit(MAX_CLASSIFIERS + 2).collect()
        )
        family_by_code = {
            code: family for family, codes in families.items() for code in codes
        }
        codes_by_family: dict[str, list[str]] = {}
        for family, code in sorted(
            (family_by_code.get(code, "other"), code) for (code,) in label_rows
        ):
            codes_by_family.setdefault(family, []).append(code)

        class_pairs = list(combinations(codes_by_family.values(), 2))
        for codes in codes_by_family.values():
            class_pairs += [
                ([first], [second]) for first, second in combinations(codes, 2)
            ]
        if len(class_pairs) > MAX_CLASSIFIERS:
            raise ValueError(
                f"these labels need over {MAX_CLASSIFIERS} machines; add families"
            )
        svm_weights = iter(
            _fit_pairwise_classifiers(sample, class_pairs, sample_per_language)
        )

    def build_classifier(names: list[str]) -> OneVsOneClassifier:
        return OneVsOneClassifier(
            names, [next(svm_weights) for _ in combinations(names, 2)]
        )

    return LanguageModel(
        build_classifier(list(codes_by_family)),
        {f: build_classifier(c) for f, c in codes_by_family.items()},
    )


def extract_char_ngrams(texts: list[str]) -> NgramMatrix:
    """Return the square roots of the relative frequencies of each text's hashed letter n-grams."""
    code_points, text_offsets = to_code_points([text.lower() for text in texts])
    is_letter = in_categories("LM")[code_points]
    keep_mask = is_letter | np.r_[is_letter[1:], False]
    keep_mask[text_offsets] = True
    chars = np.where(is_letter, code_points, np.uint32(SPACE))[keep_mask]
    key_type = np.min_scalar_type(len(texts) << BUCKET_BITS)
    text_ids = np.repeat(
        np.arange(len(texts) + 1, dtype=key_type), np.r_[np.diff(text_offsets), 1]
    )[keep_mask]

    keys, hashes = [], np.zeros(len(chars), np.uint32)
    for offset in range(min(MAX_NGRAM_LENGTH, len(chars))):
        count = len(chars) - offset
        hashes = (hashes[:count] ^ chars[offset:]) * np.uint32(0x9E3779B1)
        # An n-gram may end on the separator before the next text, but must not extend past it.
        is_valid = (
            text_ids[:count] == text_ids[offset - 1 : -1] if offset else chars != SPACE
        )
        keys.append(
            (text_ids[:count] << BUCKET_BITS | hashes >> (32 - BUCKET_BITS))[is_valid]
        )
    unique_keys, counts = count_unique_values(np.concatenate(keys))
    text_no, bucket = (
        part.astype(np.intp) for part in np.divmod(unique_keys, 1 << BUCKET_BITS)
    )
    totals = np.bincount(text_no, counts, len(texts))
    return NgramMatrix(len(texts), text_no, bucket, np.sqrt(counts / totals[text_no]))


def _sample_training_texts(
    labelled_docs: DataFrame, max_per_language: int
) -> DataFrame:
    """Return a ``(lang, text, turn)`` sample stratified by language and text length.

    ``turn`` is a 1-based rank within each language, assigned round-robin across length buckets.
    """
    length_bucket = sum(
        (F.length("text") >= bound).cast("int") for bound in LENGTH_BUCKET_BOUNDS
    )
    hashed_docs = (
        labelled_docs.toDF("text", "lang")
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .selectExpr("string(lang) AS lang", "text", "xxhash64(text) AS key")
    )
    stratum_columns = ["lang", "class"]
    num_buckets = len(LENGTH_BUCKET_BOUNDS) + 1
    keys = materialize(
        hashed_docs.select("lang", "key", length_bucket.alias("class")).distinct()
    )
    with_counts = keys.join(
        prepare_for_skew_join(keys.groupBy(stratum_columns).count()), stratum_columns
    )
    candidates = materialize(
        with_counts.filter(
            estimate_hash_rank(F.col("key"), F.col("count")) <= max_per_language
        )
    )
    sampled_keys = (
        top_per_group(
            candidates,
            stratum_columns,
            ["key"],
            -(-max_per_language // num_buckets),
            "place",
        )
        .selectExpr("lang", "key", f"place * {num_buckets} - class AS turn")
        .filter(F.col("turn") <= max_per_language)
    )
    sampled_docs = hashed_docs.join(F.broadcast(sampled_keys), ["lang", "key"])
    return materialize(sampled_docs.select("lang", "text", "turn").distinct())


def _fit_pairwise_classifiers(
    sample: DataFrame,
    class_pairs: list[tuple[list[str], list[str]]],
    texts_per_class: int,
) -> list[np.ndarray]:
    """Fit one SVM per class pair, splitting ``texts_per_class`` among each class's languages."""
    assignments = [
        (pair_id, code, sign, -(-texts_per_class // len(codes)))
        for pair_id, pair in enumerate(class_pairs)
        for sign, codes in zip((1, -1), pair)
        for code in codes
    ]
    assignments_df = sample.sparkSession.createDataFrame(
        assignments, "duel int, lang string, sign int, turns int"
    )
    examples = sample.join(F.broadcast(assignments_df), "lang").filter("turn <= turns")
    fitted = map_groups(
        spread_work(examples, "duel"),
        "duel",
        _fit_linear_svm,
        "duel int, weights binary",
    )
    weights = {
        pair_id: np.frombuffer(raw, np.float32) for pair_id, raw in fitted.collect()
    }
    zero_weights = np.zeros(1 << BUCKET_BITS, np.float32)
    return [weights.get(pair_id, zero_weights) for pair_id in range(len(class_pairs))]


def _fit_linear_svm(examples: pa.Table) -> tuple[list[int], list[bytes]]:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by([("lang", "ascending"), ("turn", "ascending")])
    labels, rows = examples["sign"].to_pylist(), []
    for batch in iter_slices(examples["text"].combine_chunks()):
        ngrams = extract_char_ngrams(batch.to_pylist())
        row_offsets = np.searchsorted(ngrams.text_no, np.arange(1, ngrams.texts))
        buckets = ngrams.bucket.astype(np.int32)
        values = ngrams.value.astype(np.float32)
        rows += zip(np.split(buckets, row_offsets), np.split(values, row_offsets))

    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    duals = [0.0] * len(rows)
    ridge = 1 / (2 * SVM_PENALTY)
    rng = np.random.default_rng(0)
    for _ in range(MAX_SWEEPS):
        max_step = 0.0
        for i in rng.permutation(len(rows)):
            buckets, values = rows[i]
            gradient = (
                labels[i] * float(weights[buckets] @ values) - 1 + ridge * duals[i]
            )
            if step := max(-duals[i], -gradient / (1 + ridge)):
                duals[i] += step
                weights[buckets] += step * labels[i] * values
                max_step = max(max_step, abs(step))
        if max_step < TOLERANCE:
            break
    return [examples["duel"][0].as_py()], [weights.tobytes()]
