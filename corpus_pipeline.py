"""Corpus pipeline: language ID, deduplication, PII pseudonymisation, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. All but the
last return the ``documents`` schema. Intermediate results are written as Parquet under
``spark.checkpoint.dir``, so losing an executor recomputes at most one pipeline stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookthrough.llm.byte_pairs import encode_texts
from lookthrough.llm.jaccard_join import cluster_near_duplicates
from lookthrough.llm.language import fit_language_model, identify_languages
from lookthrough.llm.mixing import sample_mixture, word_count
from lookthrough.llm.pseudonyms import pseudonymise
from lookthrough.llm.queries import (
    get_pseudonym_key,
    standard_mixture_levels,
    load_standard_tokenizer,
)
from lookthrough.plans.scratch import materialize
from lookthrough.plans.windows import top_per_group
from lookthrough.sources.register import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5
TOKEN_BUDGET_FRACTION = 0.8
# Smaller than the default because earlier stages have already grown executor heaps to their limit.
PIECE_CACHE_SIZE = 1 << 18


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language, dropping texts with no letters or a low score.

    The model is trained on rows with a ``lang`` label. If there are none, the result is empty.
    """
    predictions = identify_languages(docs, fit_language_model(docs))
    accepted = predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return accepted.withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Drop rows with null ids."""
    representatives = cluster_near_duplicates(docs).filter("doc_id = component_id")
    canonical_docs = docs.select(COLUMNS).join(representatives, "doc_id", "left_semi")
    return top_per_group(canonical_docs, ["doc_id"], COLUMNS[1:], 1, "place").select(
        COLUMNS
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving all rows, including null and empty texts."""
    pseudonymised = pseudonymise(docs, get_pseudonym_key(spark))
    return pseudonymised.withColumn("n_chars", F.length("text").cast("bigint")).select(
        COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample ``TOKEN_BUDGET_FRACTION`` of the words according to the mixture weights.

    Weights are matched as closely as one epoch allows. Documents are never split, those with no
    words are dropped, and a null language or source forms its own group.
    """
    return sample_mixture(
        docs,
        standard_mixture_levels(),
        word_count(),
        budget_share=TOKEN_BUDGET_FRACTION,
    ).select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row. Null or empty texts yield no tokens.

    The stage fails if decoding the token ids does not reproduce the original text.
    """
    tokenizer = load_standard_tokenizer(memo_size=PIECE_CACHE_SIZE)
    return encode_texts(docs.select(COLUMNS), tokenizer, verify=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
