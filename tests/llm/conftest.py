"""Fixtures for the corpus tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from lookthrough.llm.queries import PSEUDONYM_KEY_CONFIG


@pytest.fixture(scope="session", autouse=True)
def pseudonym_key(spark) -> None:
    # Dummy key for tests only.
    spark.conf.set(PSEUDONYM_KEY_CONFIG, "key of the tests")


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def empty_corpus_dir(corpus_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "labels", "pages", "embeddings"):
        schema = pq.read_schema(f"{corpus_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)
