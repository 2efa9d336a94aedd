"""Propagate control down the ownership graph wherever pooled votes form a majority."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.operators.stakes import PAIR
from lookthrough.plans.joins import hint_shuffle_join, prefilter_by_broadcast
from lookthrough.plans.scratch import TableAccumulator, store

CONTROL_THRESHOLD = "0.5"
VOTE_TYPE = "decimal(19,6)"


def compute_pooled_control(votes: DataFrame) -> DataFrame:
    """Return ``(party_id, child_id, controlled_votes, is_direct)`` for each control relationship.

    A party pools its own votes with the full votes of every company it controls. Each step adds
    the votes of the companies that came under control in the previous step.
    """
    direct_votes = store(
        votes.selectExpr(*PAIR, "votes", f"votes > {CONTROL_THRESHOLD} AS tips"),
        tipped="count_if(tips)",
    )
    pooled_votes = TableAccumulator(direct_votes)
    frontier = direct_votes
    proxy_votes = direct_votes.frame.selectExpr(
        "party_id AS proxy_id", "child_id", "votes"
    )
    while new_control_count := frontier.measures["tipped"]:
        newly_controlled = frontier.frame.filter("tips").selectExpr(
            "party_id", "child_id AS proxy_id"
        )
        new_votes = (
            newly_controlled.join(proxy_votes, "proxy_id")
            .filter("party_id <> child_id")
            .groupBy(PAIR)
            .agg(F.sum("votes").cast(VOTE_TYPE).alias("votes"))
        )
        history = prefilter_by_broadcast(
            pooled_votes.read(),
            "party_id",
            newly_controlled.select("party_id"),
            new_control_count,
        )
        prior_votes = hint_shuffle_join(
            history.selectExpr(*PAIR, "votes AS had"), pooled_votes.rows
        )
        crosses_threshold = (
            f"had <= {CONTROL_THRESHOLD} AND had + votes > {CONTROL_THRESHOLD} AS tips"
        )
        vote_deltas = (
            new_votes.join(prior_votes, PAIR, "left")
            .groupBy(*PAIR, "votes")
            .agg(F.expr("coalesce(sum(had), 0) AS had"))
            .selectExpr(*PAIR, "votes", crosses_threshold)
        )
        frontier = pooled_votes.add(store(vote_deltas, tipped="count_if(tips)"))
    controlled = (
        pooled_votes.read()
        .groupBy(PAIR)
        .agg(F.sum("votes").cast(VOTE_TYPE).alias("controlled_votes"))
        .filter(f"controlled_votes > {CONTROL_THRESHOLD}")
    )
    return controlled.join(direct_votes.frame.filter("tips"), PAIR, "left").selectExpr(
        *PAIR, "controlled_votes", "tips IS NOT NULL AS is_direct"
    )
