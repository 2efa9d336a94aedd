"""Imputation of missing or invalid ownership shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookthrough.functions.shares import is_valid_share
from lookthrough.operators.stakes import PAIR, filter_valid_pairs
from lookthrough.plans.joins import prepare_for_skew_join
from lookthrough.plans.scratch import materialize

# Pseudocount that smooths each stake category's weight towards an equal split.
PRIOR_STAKE_COUNT = 5


def get_known_shares(relations: DataFrame, is_held_out: Column) -> DataFrame:
    """Return ``(party_id, child_id, is_held_out, share)`` with each link's maximum valid share.

    The share is null if no valid value exists. It is also masked if any of the link's records
    matches ``is_held_out``, so that estimates can be evaluated on a holdout set.
    """
    links = (
        filter_valid_pairs(relations)
        .groupBy(PAIR)
        .agg(
            F.max(
                F.when(is_valid_share("relations_value"), F.col("relations_value"))
            ).alias("known"),
            F.count_if(is_held_out).alias("hidden_reports"),
        )
    )
    return links.selectExpr(
        *PAIR,
        "known IS NOT NULL AND hidden_reports > 0 AS is_held_out",
        "if(hidden_reports > 0, NULL, known) AS share",
    )


def impute_missing_shares(links: DataFrame, parties: DataFrame) -> DataFrame:
    """Return only the links with a null ``share``, adding a ``share_estimate`` column.

    Each company's unallocated ownership is split among its holders with unknown shares. Weights
    are learned from known stakes as the smoothed mean ratio of actual share to an equal split,
    grouped by holder type, portfolio size and the company's holder count.
    """
    links = materialize(links)
    companies = links.groupBy("child_id").agg(
        F.count("*").alias("holders"),
        F.expr("greatest(1 - nvl(sum(share), 0), 0) AS remainder"),
    )
    portfolios = (
        links.groupBy("party_id")
        .agg(F.expr("floor(log2(count(1))) AS portfolio_class"))
        .join(parties.select("party_id", "party_kind"), "party_id", "left")
    )
    enriched = materialize(
        links.join(prepare_for_skew_join(portfolios), "party_id")
        .join(prepare_for_skew_join(companies), "child_id")
        .withColumn(
            "kind", F.expr("xxhash64(party_kind, portfolio_class, ceil(log2(holders)))")
        )
    )
    weights = enriched.groupBy("kind").agg(
        F.expr(
            f"(nvl(sum(share * holders), 0) + {PRIOR_STAKE_COUNT}) / (count(share) + {PRIOR_STAKE_COUNT})"
        ).alias("weight")
    )
    missing = materialize(
        enriched.filter("share IS NULL").join(prepare_for_skew_join(weights), "kind")
    )
    weight_totals = missing.groupBy("child_id").agg(
        F.sum("weight").alias("all_weights")
    )
    return missing.join(prepare_for_skew_join(weight_totals), "child_id").selectExpr(
        *links.drop("share").columns,
        "least(remainder * weight / all_weights, 1) AS share_estimate",
    )
