"""Read ownership register tables, stored as ``NAME.parquet`` in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "relations",
    "relation_lines",
    "relation_changes",
    "voting_rights",
    "parties",
    "jurisdictions",
    "annual_accounts",
    "watchlist",
    "party_reviews",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
