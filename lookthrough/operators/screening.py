"""Screening ownership against watchlists and offshore jurisdictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookthrough.functions.shares import round_for_comparison
from lookthrough.operators import blocks
from lookthrough.operators.ancestry import per_company
from lookthrough.operators.closure import compute_total_shares
from lookthrough.operators.hierarchy import MAJORITY
from lookthrough.operators.identity import fuzzy_match_names
from lookthrough.operators.reach import both_directions, stakes_below, walk_from
from lookthrough.operators.stakes import PAIR
from lookthrough.plans.joins import (
    semi_join_ids,
    flag_matching_ids,
    prepare_for_skew_join,
    tiled_join,
)
from lookthrough.plans.scratch import materialize


def is_active_on(as_of_date: Column) -> Column:
    """Check whether a watchlist entry is active on ``as_of_date``; ``delisted_on`` is exclusive."""
    return (F.col("listed_on") <= as_of_date) & (
        F.isnull("delisted_on") | (as_of_date < F.col("delisted_on"))
    )


def get_listed_parties(watchlist: DataFrame, as_of_date: date) -> DataFrame:
    """Return each distinct ``party_id`` with an active watchlist entry on ``as_of_date``."""
    return (
        watchlist.filter(is_active_on(F.lit(as_of_date)))
        .select("party_id")
        .dropna()
        .distinct()
    )


def compute_holder_totals(holders: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute total shares for the ids in ``holders``, using only their downstream stakes."""
    return semi_join_ids(
        compute_total_shares(stakes_below(holders, holdings)), "party_id", holders
    )


def compute_listed_exposure(
    holdings: DataFrame, listed_parties: DataFrame
) -> DataFrame:
    """Compute the exposure of each company held directly or indirectly by watchlisted parties.

    Returns ``(child_id, listed_count, listed_share, top_party_id)``.
    """
    share_desc_order = F.struct(-round_for_comparison("relations_value"), "party_id")
    return (
        compute_holder_totals(listed_parties, holdings)
        .groupBy("child_id")
        .agg(
            F.count("*").alias("listed_count"),
            F.sum("relations_value").alias("listed_share"),
            F.min_by("party_id", share_desc_order).alias("top_party_id"),
        )
    )


def expand_watchlist(watchlist: DataFrame, holdings: DataFrame) -> DataFrame:
    """Expand each entry to its party (``is_direct``) and that party's majority-owned companies."""
    entry_cols = ["entry_id", "listed_on", "delisted_on"]
    entries = watchlist.filter("party_id IS NOT NULL").select("party_id", *entry_cols)
    totals = compute_holder_totals(entries.select("party_id"), holdings)
    majority_pairs = materialize(
        totals.filter(round_for_comparison("relations_value") > MAJORITY).select(PAIR)
    )
    indirect_entries = tiled_join(entries, majority_pairs, ["party_id"]).selectExpr(
        "child_id", *entry_cols, "false"
    )
    return entries.withColumn("is_direct", F.lit(True)).union(indirect_entries)


def screen_owners_by_name(
    watchlist: DataFrame, parties: DataFrame, links: DataFrame
) -> DataFrame:
    """Fuzzy-match entries with no ``party_id`` to holders and count each one's reachable companies."""
    links = materialize(links)
    owners = semi_join_ids(
        parties.select("party_id", "party_name"), "party_id", links.select("party_id")
    )
    matches = materialize(
        fuzzy_match_names(watchlist.filter("party_id IS NULL"), owners)
    )
    reachable = walk_from(matches.selectExpr("party_id", "party_id AS node_id"), links)
    company_counts = reachable.groupBy("party_id").agg(
        F.expr("count_if(hops > 0) AS company_count")
    )
    return matches.join(prepare_for_skew_join(company_counts), "party_id").select(
        *matches.columns, "company_count"
    )


def find_round_trips(links: DataFrame, party_jurisdictions: DataFrame) -> DataFrame:
    """Find holder-company pairs in the same onshore jurisdiction linked through offshore parties."""
    offshore = party_jurisdictions.filter("is_offshore").select("party_id")
    onshore = party_jurisdictions.filter("NOT is_offshore").select(
        "party_id", "jurisdiction_code"
    )
    pairs_via_offshore = per_company(
        flag_matching_ids(
            links.selectExpr(*PAIR, "0d AS relations_value"), "party_id", offshore
        ),
        blocks.marked_holders,
        lambda fallback_links: _find_round_trips_with_joins(
            fallback_links.select(PAIR), party_jurisdictions
        ).drop("jurisdiction_code"),
        "party_id bigint, child_id bigint, conduit_count bigint, conduit_id bigint",
        below="is_marked",
    )
    return (
        pairs_via_offshore.join(
            onshore.withColumnRenamed("party_id", "child_id"), "child_id"
        )
        .join(onshore, onshore.columns)
        .select(*PAIR, "jurisdiction_code", "conduit_count", "conduit_id")
    )


def _find_round_trips_with_joins(
    links: DataFrame, party_jurisdictions: DataFrame
) -> DataFrame:
    """Join-based fallback for ``find_round_trips`` that handles ancestor subgraphs of any size.

    Traverses upstream and downstream from the offshore parties only. The two sides are joined on
    conduit and jurisdiction, so the join only produces pairs that belong in the result.
    """
    start_nodes = party_jurisdictions.filter("is_offshore").selectExpr(
        "party_id AS conduit_id",
        "party_id AS node_id",
        "explode(array(true, false)) AS downward",
    )
    reachable = walk_from(
        start_nodes, both_directions(materialize(links)), by=["downward"]
    )
    onshore = party_jurisdictions.filter("NOT is_offshore").withColumnRenamed(
        "party_id", "node_id"
    )
    join_keys = ["conduit_id", "jurisdiction_code"]
    endpoints = materialize(
        reachable.join(onshore, "node_id").select(*join_keys, "node_id", "downward")
    )
    holders = endpoints.filter("NOT downward").selectExpr(
        *join_keys, "node_id AS party_id"
    )
    companies = endpoints.filter("downward").selectExpr(
        *join_keys, "node_id AS child_id"
    )
    return (
        tiled_join(holders, companies, join_keys)
        .filter("party_id <> child_id")
        .groupBy(*PAIR, "jurisdiction_code")
        .agg(
            F.count("*").alias("conduit_count"), F.min("conduit_id").alias("conduit_id")
        )
    )
