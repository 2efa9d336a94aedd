"""Threshold cascades: a party is activated once its total from active parties reaches its limit."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookthrough.functions.shares import round_for_comparison
from lookthrough.plans.joins import (
    hint_shuffle_join,
    prefilter_by_broadcast,
    tiled_join,
)
from lookthrough.plans.scratch import TableAccumulator, materialize, store

BLOCKING_SHARE = 0.5


def find_blocked_parties(stakes: DataFrame, listed_ids: DataFrame) -> DataFrame:
    """Return ``(party_id, wave, blocked_share)`` for ``listed_ids`` and all parties they block.

    A party is blocked once the parties blocked in earlier waves hold at least half of it.
    """
    edges = stakes.selectExpr(
        "party_id AS source_id",
        "child_id AS node_id",
        "share AS amount",
        "1d AS capacity",
    )
    seeds = listed_ids.toDF("node_id").distinct()
    blocked = _propagate_cascade(
        seeds, edges, lambda share: round_for_comparison(share) >= BLOCKING_SHARE
    )
    return blocked.toDF("party_id", "wave", "blocked_share")


def simulate_failure_cascades(stakes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return ``(trigger_id, party_id, wave, loss)`` for the failures each single failure causes.

    A holder loses its share of each failed company's equity, and fails once its losses reach
    its own equity. Parties without positive equity neither fail nor propagate losses.
    """
    solvent = materialize(
        accounts.filter("equity > 0").selectExpr("party_id", "double(equity)")
    )
    edges = materialize(
        stakes.join(solvent.toDF("child_id", "worth"), "child_id")
        .join(solvent.toDF("party_id", "capacity"), "party_id")
        .selectExpr(
            "child_id AS source_id",
            "party_id AS node_id",
            "share * worth AS amount",
            "capacity",
        )
    )

    def is_insolvent(loss_ratio: Column) -> Column:
        return round_for_comparison(loss_ratio) >= 1

    # A cascade can only start if the trigger alone makes one of its holders insolvent.
    trigger_edges = edges.filter(is_insolvent(F.col("amount") / F.col("capacity")))
    seeds = trigger_edges.selectExpr(
        "source_id AS trigger_id", "source_id AS node_id"
    ).distinct()
    failed = _propagate_cascade(seeds, edges, is_insolvent).filter("wave > 0")
    return failed.toDF("trigger_id", "party_id", "wave", "loss")


def _propagate_cascade(
    seeds: DataFrame, edges: DataFrame, meets_threshold: Callable[[Column], Column]
) -> DataFrame:
    """Return each activated ``node_id`` with its ``wave`` and final cumulative ``amount``.

    Extra columns in ``seeds`` identify the scenario. ``meets_threshold`` receives the amount as a
    fraction of the node's capacity. Only the latest wave is joined to ``edges``; each node it
    reaches gets a new row with its running total.
    """
    key_columns = seeds.columns
    scenario_columns = [name for name in key_columns if name != "node_id"]
    edges = materialize(edges)
    initial_state = seeds.selectExpr("*", "0 AS step", "0 AS wave", "0d AS amount")
    latest = store(initial_state, fallen="count(1)")
    history, step = TableAccumulator(latest), 0
    while latest.measures["fallen"]:
        frontier = latest.frame.filter("wave = step").selectExpr(
            *scenario_columns, "node_id AS source_id"
        )
        join_fn = tiled_join if scenario_columns else DataFrame.join
        increments = store(
            join_fn(frontier, edges, ["source_id"])
            .groupBy(*key_columns, "capacity")
            .agg(F.sum("amount").alias("added"))
        )
        prior_state = prefilter_by_broadcast(
            history.read(),
            "node_id",
            increments.frame.select("node_id"),
            increments.rows,
        )
        step += 1
        amount = F.expr("added + coalesce(max_by(amount, step), 0)")
        wave = F.coalesce(
            F.min("wave"), F.when(meets_threshold(amount / F.col("capacity")), step)
        )
        running_totals = (
            increments.frame.join(
                hint_shuffle_join(prior_state, history.rows), key_columns, "left"
            )
            .groupBy(*key_columns, "capacity", "added")
            .agg(wave.alias("wave"), amount.alias("amount"))
            .selectExpr(*key_columns, f"{step} AS step", "wave", "amount")
        )
        latest = history.add(store(running_totals, fallen="count_if(wave = step)"))
    final_aggs = [
        F.min("wave").alias("wave"),
        F.max_by("amount", "step").alias("amount"),
    ]
    return (
        history.read().filter("wave IS NOT NULL").groupBy(key_columns).agg(*final_aggs)
    )
