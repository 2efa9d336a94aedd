"""Find the optimal ownership chain between each holder and each party reachable from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.operators.doubling import (
    JOINED_CHAIN,
    NO_REPEATS,
    ChainRule,
    compute_all_chains,
)
from lookthrough.operators.stakes import PAIR
from lookthrough.plans.joins import tiled_join
from lookthrough.plans.scratch import materialize


def find_shortest_chains(links: DataFrame) -> DataFrame:
    """Return each pair's shortest chains as ``(party_id, child_id, hops, chain_count, chain)``.

    ``chain`` lists the ids of the lexicographically smallest one.
    """
    single_hop = links.selectExpr(
        *PAIR, "1L AS chain_count", "array(party_id, child_id) AS chain"
    )
    return _aggregate_shortest_chains(single_hop, chain=JOINED_CHAIN)


def find_max_product_chains(stakes: DataFrame) -> DataFrame:
    """Return each pair's maximum-product chain as ``(party_id, child_id, chain_share, chain)``."""
    rule = ChainRule(
        carry={
            "chain_share": "head.chain_share * tail.chain_share",
            "chain": JOINED_CHAIN,
        },
        merge=lambda chains: _select_strongest_chains(chains, "chain_share", "chain"),
        outdone="old.chain_share >= new.chain_share",
        joinable=NO_REPEATS,
    )
    single_hop = stakes.selectExpr(
        *PAIR, "share AS chain_share", "array(party_id, child_id) AS chain"
    )
    return compute_all_chains(single_hop, rule).drop("hops")


def find_widest_chains(votes: DataFrame) -> DataFrame:
    """Return ``(party_id, child_id, votes)``: the bottleneck stake on each pair's widest chain."""
    rule = ChainRule(
        carry={"votes": "least(head.votes, tail.votes)"},
        merge=lambda chains: _select_strongest_chains(chains, "votes"),
        outdone="old.votes >= new.votes",
    )
    return compute_all_chains(votes, rule).drop("hops")


def betweenness(links: DataFrame) -> DataFrame:
    """Compute betweenness centrality as ``(node_id, pair_count, betweenness)``.

    A party lies on a shortest chain if and only if its distances to the two endpoints sum to the
    distance between them.
    """
    chains = materialize(
        _aggregate_shortest_chains(links.selectExpr(*PAIR, "1d AS chain_count"))
    )
    incoming = chains.toDF("party_id", "node_id", "upper_hops", "upper_count")
    outgoing = chains.toDF("node_id", "child_id", "lower_hops", "lower_count")
    chains_via_node = tiled_join(incoming, outgoing, ["node_id"]).selectExpr(
        *PAIR,
        "node_id",
        "upper_hops + lower_hops AS hops",
        "upper_count * lower_count AS through_count",
    )
    return (
        chains_via_node.join(chains, [*PAIR, "hops"])
        .groupBy("node_id")
        .agg(
            F.count("*").alias("pair_count"),
            F.sum(F.col("through_count") / F.col("chain_count")).alias("betweenness"),
        )
    )


def _aggregate_shortest_chains(links: DataFrame, **min_exprs: str) -> DataFrame:
    """Sum ``chain_count`` and take the minimum of ``min_exprs`` over a pair's shortest chains."""
    carry = {"chain_count": "head.chain_count * tail.chain_count", **min_exprs}
    tie_aggs = [
        F.sum("chain_count").alias("chain_count"),
        *(F.min(name).alias(name) for name in min_exprs),
    ]

    def merge_shortest(chains: DataFrame) -> DataFrame:
        per_length = chains.groupBy(*PAIR, "hops").agg(*tie_aggs)
        return per_length.groupBy(PAIR).agg(
            F.min("hops").alias("hops"),
            *(F.min_by(name, "hops").alias(name) for name in carry),
        )

    return compute_all_chains(links, ChainRule(carry, merge_shortest, outdone="true"))


def _select_strongest_chains(
    chains: DataFrame, score_column: str, *extra_columns: str
) -> DataFrame:
    """Select each pair's highest-scoring chain, breaking ties by fewest hops."""
    sort_key = F.struct(
        score_column, (-F.col("hops")).alias("brevity"), "hops", *extra_columns
    )
    best = chains.groupBy(PAIR).agg(F.max(sort_key).alias("best"))
    return best.select(*PAIR, "best.*").select(chains.columns)
