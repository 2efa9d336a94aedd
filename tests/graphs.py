"""Builders for small test ownership graphs, as Python collections and DataFrames."""

from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import to_rows

Stakes = dict[tuple[int, int], float]


def frame(spark: SparkSession, rows, schema_ddl: str) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in to_rows(rows)]
    if not records:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def relations_frame(spark: SparkSession, rows) -> DataFrame:
    return frame(
        spark, rows, "party_id bigint, child_id bigint, relations_value double"
    )


def stakes_frame(spark: SparkSession, stakes: Stakes) -> DataFrame:
    return frame(spark, stakes, "party_id bigint, child_id bigint, share double")


def links_frame(spark: SparkSession, links) -> DataFrame:
    return frame(spark, list(links), "party_id bigint, child_id bigint")


def random_reports(
    seed: int, graphs: int = 60, parties: int = 8
) -> list[tuple[int, int, float]]:
    """Generate disjoint multigraphs of varying density with cycles, duplicates and self-loops."""
    rng = Random(seed)
    return [
        (*(offset + rng.randrange(parties) for _ in range(2)), rng.uniform(0.05, 1))
        for offset in range(0, graphs * parties, parties)
        for _ in range(rng.randint(1, 2 * parties))
    ]


def random_stakes(seed: int, graphs: int = 60, parties: int = 8) -> Stakes:
    """Deduplicate ``random_reports``, drop self-loops and cap each company's ownership at 100%."""
    shares = {
        (a, b): share for a, b, share in random_reports(seed, graphs, parties) if a != b
    }
    company_totals = Counter()
    for (_, company), share in shares.items():
        company_totals[company] += share
    return {
        pair: share / max(company_totals[pair[1]], 1) for pair, share in shares.items()
    }


def chain(length: int, first: int = 0, share: float = 0.9) -> Stakes:
    return {(first + i, first + i + 1): share for i in range(length)}


def ring(size: int, first: int = 0, share: float = 0.6) -> Stakes:
    return {(first + i, first + (i + 1) % size): share for i in range(size)}


def build_lattice(layers: int, width: int, first: int = 0) -> Stakes:
    """Build fully connected layers with equal shares, so the path count is exponential in depth."""
    return {
        (first + layer * width + a, first + (layer + 1) * width + b): 1 / width
        for layer in range(layers)
        for a in range(width)
        for b in range(width)
    }
