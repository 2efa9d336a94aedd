"""Tests for language identification, covering held-out accuracy and edge cases."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lookthrough.llm.language import (
    extract_char_ngrams,
    fit_language_model,
    identify_languages,
)
from lookthrough.llm.queries import document_languages
from lookthrough.sources.register import read_table
from tests.llm.corpora import collect_by_id, add_conflicting_columns, documents

# Synthetic languages with real codes. Languages in the same family share most syllables.
SYLLABLES = {
    "es": "la de os ta mi co ción ñe",
    "pt": "la de os ta mi co ção nhe",
    "it": "la de os ta mi co zio gne",
    "de": "en er ge be st ver sch ung",
    "nl": "en er ge be st ver ij oe",
    "ru": "на то ко ст ро ен ва пр",
    "zz": "我 们 的 是 在 有 人 这",
}


def generate_text(rng: random.Random, lang: str, n_words: int = 30) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(generate_text(rng, lang), lang) for lang in SYLLABLES for _ in range(30)]
    edge_cases = [
        (None, "es"),
        ("", "de"),
        ("123", "xx"),
        ("la de", None),
        *[rows[0]] * 50,
    ]
    return fit_language_model(
        add_conflicting_columns(
            spark.createDataFrame(rows + edge_cases, "text string, lang string")
        )
    )


def test_groups_languages_by_family_with_one_classifier_per_pair(model):
    assert {
        family: ensemble.names for family, ensemble in model.within_family.items()
    } == {
        "Germanic": ["de", "nl"],
        "Romance": ["es", "it", "pt"],
        "Slavic": ["ru"],
        "other": ["zz"],
    }
    assert len(model.between_families.machines) == 6
    assert [len(ensemble.machines) for ensemble in model.within_family.values()] == [
        1,
        3,
        0,
        0,
    ]


def test_distinguishes_related_languages_in_unseen_texts(spark, model):
    rng = random.Random(2)
    expected = [*SYLLABLES] * 20
    predictions_df = identify_languages(
        documents(spark, [generate_text(rng, lang) for lang in expected]), model
    )
    assert collect_by_id(predictions_df, "lang_pred") == expected


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(3)
    mostly_dutch = (
        f"{generate_text(rng, 'es', 3_000)} {generate_text(rng, 'nl', 100_000)}"
    )
    texts = [None, "", " \n", "12 + 3!", "\u0301", mostly_dutch, "ÑELA", "ñela"]
    predictions_df = identify_languages(
        add_conflicting_columns(documents(spark, texts)), model
    )
    actual = collect_by_id(predictions_df, "lang_pred", "score")
    assert actual[:5] == [("und", 0.0)] * 5
    assert actual[5][0] == "nl" and 0.5 < actual[5][1] <= 1
    assert actual[6] == actual[7] and actual[6][0] == "es"


def test_unknown_script_gets_low_score(spark, model):
    (score,) = collect_by_id(
        identify_languages(documents(spark, ["αβγ δεζ ηθι"]), model), "score"
    )
    assert score < 0.55


def test_ngrams_do_not_depend_on_other_texts_in_batch():
    texts = ["ab", "", "!", "c, d!", " é", "fgh ijkl"]
    batched = extract_char_ngrams(texts)
    for i, text in enumerate(texts):
        single = extract_char_ngrams([text])
        mask = batched.text_no == i
        assert np.array_equal(single.bucket, batched.bucket[mask])
        assert np.array_equal(single.value, batched.value[mask])


def test_predicts_undetermined_without_training_data(spark):
    empty_model = fit_language_model(
        spark.createDataFrame([], "text string, lang string")
    )
    assert collect_by_id(
        identify_languages(documents(spark, ["la de"]), empty_model), "lang_pred"
    ) == ["und"]


def test_rejects_labels_requiring_too_many_classifiers(spark):
    train_df = spark.range(60).selectExpr("'abc' AS text", "string(id) AS lang")
    with pytest.raises(ValueError, match="machines"):
        fit_language_model(train_df)


def test_held_out_accuracy_on_sample_corpus(spark, corpus_dir):
    labels_df = read_table(spark, corpus_dir, "documents").select("doc_id", "lang")
    rows = (
        document_languages(spark, corpus_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.lang == row.lang_pred for row in rows]) >= 0.98
    assert all(0 <= row.score <= 1 for row in rows)
