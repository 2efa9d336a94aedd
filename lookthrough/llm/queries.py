"""Predefined corpus queries that run each operator on a full table with standard settings.

The data directory holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as NAME.parquet.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookthrough.llm.byte_pairs import Tokenizer, encode_and_decode
from lookthrough.llm.jaccard_join import cluster_near_duplicates
from lookthrough.llm.language import fit_language_model, identify_languages
from lookthrough.llm.main_text import extract_main_text
from lookthrough.llm.mixing import MixtureLevel, sample_mixture, word_count
from lookthrough.llm.near_vectors import PStableLSH, find_near_duplicate_vectors
from lookthrough.llm.pseudonyms import pseudonymise
from lookthrough.llm.toxicity import fit_toxicity, score_toxicity
from lookthrough.llm.url_rules import Rule, apply_url_rules
from lookthrough.sources.register import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
PSEUDONYM_KEY_CONFIG = "spark.lookthrough.pseudonyms.secret"
INSECURE_DEFAULT_KEY = "for trials only"
TOXICITY_THRESHOLD = 0.7
SITE_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
# Training mixture configuration. Unlisted sources default to the web domain.
DOMAIN_SOURCES = {
    "books": ["src1", "src2", "src3"],
    "news": ["src4", "src5", "src6", "src7"],
    "wikis": ["src8", "src9"],
}
DOMAIN_WEIGHTS = {"web": 0.45, "books": 0.2, "news": 0.2, "wikis": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
OTHER_LANGUAGE_WEIGHT = 0.02


def held_out() -> Column:
    """Flag the third of the documents held out from training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")


def load_standard_tokenizer(tokenizer_dir: str | None = None, **options) -> Tokenizer:
    """Load the 50k byte-level BPE tokenizer from ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Tokenizer.from_rank_file(f"{directory}/{RANK_FILE}", **options)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key set in ``PSEUDONYM_KEY_CONFIG``, or warn and return an insecure default."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONFIG, None):
        return key
    warnings.warn(
        f"{PSEUDONYM_KEY_CONFIG} is not set, so anybody can reverse the pseudonyms",
        stacklevel=2,
    )
    return INSECURE_DEFAULT_KEY


def standard_mixture_levels() -> list[MixtureLevel]:
    domain_cases = (
        F.when(F.col("source").isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return [
        MixtureLevel(F.coalesce(*domain_cases, F.lit("web")), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "family")


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_and_decode(docs, load_standard_tokenizer(tokenizer_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms and list the replacements."""
    pseudonymised = pseudonymise(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymised.select(
        "doc_id", "text", F.size("replaced").alias("n_replaced"), "replaced"
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a weighted mixture with as many words as the corpus, using up to two epochs."""
    docs = read_table(spark, data_dir, "documents")
    levels = standard_mixture_levels()
    return sample_mixture(
        docs, levels, word_count(), budget_share=1.0, max_epochs=2
    ).select(
        "doc_id",
        levels[0].column.alias("domain"),
        "lang",
        "source",
        "epoch",
        "draw",
        "n_tokens",
        "tokens_taken",
    )


PAGE_VERDICTS_SQL = """
WITH rules(verdict, rule_host, rule_path) AS (
  VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
         ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parts AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``SITE_RULES`` and return each page's allow/block verdict and matching rule."""
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), SITE_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out(), "score", predicted, "evidence"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, removing markup and boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.75 on 5-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), 0.75, width=5
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label by cosine similarity >= 0.93."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(
        vectors, PStableLSH(threshold=0.93), label="label"
    )
