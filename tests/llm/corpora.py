"""Small test corpora and shared helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """block bucket clique component_id count decoded digest draw elements epoch evidence
    family host id key lang_pred n_chars n_links n_shingles n_tokens original path place replaced
    rule score signatures size token_ids tokens tokens_taken verdict""".split()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with operator columns (some uppercase), plus a dotted name."""
    names = [
        name.upper() if i % 3 == 0 else name
        for i, name in enumerate(CONFLICTING_COLUMNS)
    ]
    extra_columns = [name for name in [*names, "a.b"] if name.lower() not in df.columns]
    return df.select("*", *(F.lit("clutter").alias(name) for name in extra_columns))


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect the values of ``columns``, sorted by the first column of ``df``."""
    rows = sorted(df.select(df.columns[0], *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def words(rng: random.Random, count: int, vocab_size: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(n_edits):
        edited[rng.randrange(len(edited))] = f"x{rng.randrange(10**6)}"
    return edited


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 0.0


def min_component_ids(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest id in each node's connected component. Node ids start at 0."""
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
