"""Ownership history as half-open validity periods, ``[valid_from, valid_to)``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookthrough.functions.shares import finite_or_zero
from lookthrough.operators.changes import CHANGE_ORDER, filter_valid_changes
from lookthrough.operators.doubling import OPEN_ENDED, ChainRule, compute_all_chains
from lookthrough.operators.stakes import PAIR, filter_valid_pairs, aggregate_holdings
from lookthrough.plans.windows import OrderedGroups

# Sentinel end value for open-ended periods when they are compared as microseconds.
OPEN_END_MICROS = 2**63 - 1


def build_holding_periods(changes: DataFrame) -> DataFrame:
    """Build ``(party_id, child_id, valid_from, valid_to, relations_value)`` from changes only.

    Returns one row per maximal period in which a pair's share is constant; ``valid_to`` is null
    for open-ended periods. Changes with the same timestamp resolve to the highest ``change_id``.
    """
    share = F.when(F.col("change_kind") == "set", finite_or_zero("relations_value"))
    states = (
        filter_valid_changes(changes)
        .groupBy(*PAIR, F.col("effective_at").alias("valid_from"))
        .agg(F.max_by(share, "change_id").alias("state"))
    )
    return _collapse_states_to_periods(states).withColumnRenamed(
        "state", "relations_value"
    )


def build_link_periods(
    relations: DataFrame, changes: DataFrame, start: datetime
) -> DataFrame:
    """Build each direct link's periods from ``start``, with ``relations`` as the initial state."""
    return _collapse_states_to_periods(
        _build_state_history(relations, changes, start, F.lit(True))
    ).drop("state")


def build_stake_periods(
    relations: DataFrame, changes: DataFrame, start: datetime
) -> DataFrame:
    """Like ``build_link_periods``, but split whenever ``row_count`` or ``relations_value`` changes."""
    states = _build_state_history(
        relations, changes, start, F.struct("row_count", "relations_value")
    )
    return _collapse_states_to_periods(states).select("*", "state.*").drop("state")


def _build_state_history(
    relations: DataFrame, changes: DataFrame, start: datetime, state: Column
) -> DataFrame:
    """Return each pair's ``state`` at ``start`` and each later change; null when the stake ends."""
    valid_changes = filter_valid_pairs(filter_valid_changes(changes)).withColumns(
        {
            "row_count": (F.col("change_kind") == "set").cast("bigint"),
            "relations_value": finite_or_zero("relations_value"),
        }
    )
    latest_state = F.max_by(
        F.when(F.col("row_count") > 0, state), F.struct(*CHANGE_ORDER)
    )
    return (
        valid_changes.unionByName(
            aggregate_holdings(relations), allowMissingColumns=True
        )
        .groupBy(*PAIR, F.greatest("effective_at", F.lit(start)).alias("valid_from"))
        .agg(latest_state.alias("state"))
    )


def build_reachability_periods(links: DataFrame) -> DataFrame:
    """Build the periods in which each pair is connected by a path of simultaneously valid links."""
    rule = ChainRule(
        {
            "since": "greatest(head.since, tail.since)",
            "until": "least(head.until, tail.until)",
        },
        merge=lambda chains: chains.distinct(),
        outdone=_drop_contained_spans,
        joinable=f"{OPEN_ENDED} AND head.since < tail.until AND tail.since < head.until",
    )
    return as_periods(
        merge_overlapping_spans(
            compute_all_chains(as_spans(links), rule, _keep_longest_per_start).drop(
                "hops"
            )
        )
    )


def as_spans(periods: DataFrame) -> DataFrame:
    """Replace the validity timestamps with non-null ``since`` and ``until`` epoch microseconds."""
    until_expr = f"coalesce(unix_micros(valid_to), {OPEN_END_MICROS}) AS until"
    spans = periods.selectExpr("*", "unix_micros(valid_from) AS since", until_expr)
    return spans.drop("valid_from", "valid_to")


def as_periods(spans: DataFrame) -> DataFrame:
    return spans.selectExpr(
        *PAIR,
        "timestamp_micros(since) AS valid_from",
        f"timestamp_micros(nullif(until, {OPEN_END_MICROS})) AS valid_to",
    )


def _collapse_states_to_periods(states: DataFrame) -> DataFrame:
    """Collapse each pair's consecutive equal states into periods, dropping null-state periods."""
    window = OrderedGroups(states, PAIR, ["valid_from"])
    with_previous_state = window.previous(window.rows, "old_state", F.col("state"))
    transitions = with_previous_state.filter("state IS DISTINCT FROM old_state")
    periods = window.after(transitions, "valid_to", F.min, F.col("valid_from"))
    return periods.filter("state IS NOT NULL").select(
        *PAIR, "valid_from", "valid_to", "state"
    )


def _drop_contained_spans(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return the ``new`` spans not contained in any ``old`` span of the same pair.

    A single sweep in start order avoids a quadratic join for pairs with many spans.
    """
    all_spans = old.selectExpr("*", "false AS is_new").union(
        new.distinct().selectExpr("*", "true")
    )
    window = OrderedGroups(all_spans, PAIR, ["since", "is_new"])
    with_old_until = window.before(
        window.rows, "old_until", F.max, F.expr("if(is_new, NULL, until)")
    )
    return with_old_until.filter(
        "is_new AND (old_until IS NULL OR old_until < until)"
    ).select(new.columns)


def _keep_longest_per_start(spans: DataFrame) -> DataFrame:
    longest_spans = spans.groupBy(*PAIR, "since").agg(
        *(F.max(name).alias(name) for name in ("hops", "until"))
    )
    return longest_spans.select(spans.columns)


def merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each pair's overlapping or adjacent spans. ``since`` must be unique within a pair."""
    window = OrderedGroups(spans, PAIR, ["since"])
    with_covered_until = window.before(
        window.rows, "covered_until", F.max, F.col("until")
    )
    island_start = F.expr("if(covered_until >= since, NULL, since)")
    return (
        window.before(with_covered_until, "last_opening", F.max, island_start)
        .groupBy(*PAIR, F.coalesce(island_start, "last_opening").alias("since"))
        .agg(F.max("until").alias("until"))
    )
