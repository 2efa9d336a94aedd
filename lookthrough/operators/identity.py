"""Name-based entity resolution: party deduplication and watchlist matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.functions.names import normalize_name, fuzzy_match_keys
from lookthrough.operators.stakes import PAIR, as_holdings, aggregate_holdings
from lookthrough.plans.joins import prepare_for_skew_join, spread_work, tiled_join
from lookthrough.plans.scratch import materialize


def find_duplicate_persons(parties: DataFrame) -> DataFrame:
    """Return ``(merged_id, surviving_id)`` for persons matching on name, birth date and residence.

    The smallest id in each group is the surviving id and has no row of its own.
    """
    match_keys = ["name", "born_on", "jurisdiction_code"]
    persons = (
        parties.filter("party_kind = 'person'")
        .dropna(subset=["party_name", "born_on", "jurisdiction_code"])
        .withColumn("name", normalize_name("party_name"))
    )
    duplicate_groups = (
        persons.groupBy(match_keys)
        .agg(F.min("party_id").alias("surviving_id"), F.count("*").alias("ids"))
        .filter("ids > 1")
    )
    return (
        persons.join(prepare_for_skew_join(duplicate_groups), match_keys)
        .filter("party_id <> surviving_id")
        .selectExpr("party_id AS merged_id", "surviving_id")
    )


def remap_holdings(holdings: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Remap holdings to the surviving ids and aggregate them into one stake per pair."""
    for id_column in PAIR:
        holdings = (
            holdings.join(
                id_mapping.withColumnRenamed("merged_id", id_column), id_column, "left"
            )
            .withColumn(id_column, F.coalesce("surviving_id", id_column))
            .drop("surviving_id")
        )
    return as_holdings(aggregate_holdings(holdings), "relations_value")


def fuzzy_match_names(entries: DataFrame, parties: DataFrame) -> DataFrame:
    """Return ``(entry_id, party_id, distance)`` for entry and party names within edit distance 1.

    Party names are first filtered to lengths that could match an entry. Names are deduplicated
    before comparison, and only fixed-size blocking keys and ids are shuffled to find candidates.
    """
    entry_names = materialize(
        _select_normalized_names(entries, "entry_id", "listed_name")
    )
    lengths_expr = "explode(sequence(length(listed_name) - 1, length(listed_name) + 1))"
    lengths = materialize(
        entry_names.selectExpr(lengths_expr).toDF("length").distinct()
    )
    all_party_names = _select_normalized_names(
        parties, "party_id", "party_name"
    ).selectExpr("*", "len(party_name) length")
    party_names = materialize(
        all_party_names.join(lengths, "length", "left_semi").drop("length")
    )
    candidates = (
        _keys(entry_names, "entry_id", "listed_name")
        .join(_keys(party_names, "party_id", "party_name"), "typo_key")
        .select("entry_id", "party_id")
        .distinct()
    )
    matches = materialize(
        candidates.join(entry_names, "entry_id")
        .join(party_names, "party_id")
        .withColumn("distance", F.levenshtein("listed_name", "party_name", 1))
        .filter("distance >= 0")
        .select("listed_name", "party_name", "distance")
        .join(entry_names, "listed_name")
        .drop("listed_name")
    )
    return tiled_join(matches, party_names, ["party_name"]).select(
        "entry_id", "party_id", "distance"
    )


def _select_normalized_names(
    df: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    return df.select(id_column, normalize_name(name_column).alias(name_column)).filter(
        F.col(name_column) != ""
    )


def _keys(df: DataFrame, id_column: str, name_column: str) -> DataFrame:
    """Return the blocking keys of each distinct name, with its smallest id as representative."""
    distinct_names = spread_work(
        df.groupBy(name_column).agg(F.min(id_column).alias(id_column))
    )
    return distinct_names.select(
        id_column, F.explode(fuzzy_match_keys(F.col(name_column))).alias("typo_key")
    )
