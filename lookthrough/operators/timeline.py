"""Temporal ownership closure, computed for all points in time together.

Every contribution has a validity interval ``[since, until)``. Propagating it through a stake
intersects that interval with the stake's, and intervals covered by an earlier iteration for the
same holder, company and origin are subtracted. The cost therefore scales with the number of
changes along a path, not the number of points in time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.functions.shares import round_for_comparison, rounding_lower_bound
from lookthrough.operators import blocks
from lookthrough.operators.ancestry import per_company
from lookthrough.operators.closure import TIMED_TOTALS
from lookthrough.operators.owners import BENEFICIAL_SHARE, held_by_persons
from lookthrough.operators.periods import as_periods, as_spans, merge_overlapping_spans
from lookthrough.operators.stakes import PAIR
from lookthrough.plans.joins import (
    semi_join_ids,
    hint_shuffle_join,
    prefilter_by_broadcast,
    tiled_join,
)
from lookthrough.plans.scratch import TableAccumulator, materialize, store
from lookthrough.plans.windows import OrderedGroups

CONTRIBUTION_KEY = [*PAIR, "origin_id"]
OVERLAP_EXPRS = ["greatest(since, opens) AS since", "least(until, closes) AS until"]


def find_periods_above_threshold(
    stakes: DataFrame, parties: DataFrame, threshold: float = BENEFICIAL_SHARE
) -> DataFrame:
    """Return the maximal periods in which a person's total share exceeds ``threshold``.

    ``stakes`` is the output of ``build_stake_periods``.
    """
    persons = parties.filter("party_kind = 'person'").select("party_id")
    spans = materialize(as_spans(stakes))
    relevant_spans = semi_join_ids(
        spans, "party_id", persons.union(spans.select("child_id"))
    )

    def solve_iteratively(remaining_spans: DataFrame) -> DataFrame:
        contributions = compute_contribution_periods(materialize(remaining_spans))
        return _sum_by_interval(
            materialize(held_by_persons(contributions, parties)), PAIR
        )

    solve_block = partial(blocks.timed_totals, floor=rounding_lower_bound(threshold))
    totals = per_company(relevant_spans, solve_block, solve_iteratively, TIMED_TOTALS)
    above_threshold = held_by_persons(
        totals.filter(round_for_comparison("relations_value") > threshold), parties
    )
    periods = as_periods(
        merge_overlapping_spans(above_threshold.drop("relations_value"))
    )
    return periods.select("child_id", "party_id", "valid_from", "valid_to")


def compute_contribution_periods(stakes: DataFrame) -> DataFrame:
    """Compute contributions and their validity intervals using the closure's propagation rule.

    Returns ``(party_id, child_id, origin_id, since, until, relations_value)``.
    """
    direct = stakes.selectExpr(
        *PAIR, "party_id AS origin_id", "since", "until", "relations_value"
    )
    reports = materialize(
        semi_join_ids(stakes, "child_id", stakes.select("party_id")).selectExpr(
            *PAIR, "since AS opens", "until AS closes", "row_count"
        )
    )
    frontier = store(direct)
    contributions = TableAccumulator(frontier)
    multipliers = TableAccumulator()
    while frontier.rows:
        # A holder's new share in a directly held company also propagates later contributions.
        new_multipliers = tiled_join(frontier.frame, reports, PAIR).selectExpr(
            "party_id", "child_id", *OVERLAP_EXPRS, "row_count * relations_value"
        )
        multiplier_columns = "holder_id", "party_id", "opens", "closes", "factor"
        multipliers.add(
            store(new_multipliers.filter("since < until").toDF(*multiplier_columns))
        )
        candidates = store(
            tiled_join(frontier.frame, multipliers.read(), ["party_id"])
            .filter("holder_id <> child_id AND since < closes AND opens < until")
            .selectExpr(
                "holder_id",
                "child_id",
                "origin_id",
                *OVERLAP_EXPRS,
                "relations_value * factor",
            )
            .toDF(*direct.columns)
        )
        existing = prefilter_by_broadcast(
            contributions.read(),
            "origin_id",
            candidates.frame.select("origin_id"),
            candidates.rows,
        )
        seen = existing.join(
            hint_shuffle_join(candidates.frame, candidates.rows),
            CONTRIBUTION_KEY,
            "left_semi",
        )
        frontier = contributions.add(
            store(_sum_by_interval(candidates.frame, CONTRIBUTION_KEY, outside=seen))
        )
        candidates.discard()
    return contributions.read()


def _sum_by_interval(
    spans: DataFrame, keys: Sequence[str], outside: DataFrame | None = None
) -> DataFrame:
    """Sum each key's shares between consecutive boundaries, excluding the spans in ``outside``.

    Each interval is summed independently. A running sum would propagate the rounding error of a
    very large share, such as one entered as a percentage, into later periods. Keys with many
    spans are salted by the tiled join.
    """
    keys = list(keys)
    all_spans = spans.select(*keys, "since", "until", "relations_value")
    if outside is not None:
        all_spans = all_spans.union(outside.selectExpr(*keys, "since", "until", "NULL"))
    boundaries = all_spans.selectExpr(
        *keys, "explode(array(since, until)) AS opens"
    ).distinct()
    timeline = OrderedGroups(boundaries, keys, ["opens"])
    intervals = timeline.after(timeline.rows, "closes", F.min, F.col("opens"))
    return (
        tiled_join(intervals, all_spans, keys)
        .filter("since <= opens AND opens < until")
        .groupBy(*keys, "opens", "closes")
        .agg(
            F.sum("relations_value"),
            F.every(F.isnotnull("relations_value")).alias("is_free"),
        )
        .filter("is_free")
        .drop("is_free")
        .toDF(*all_spans.columns)
    )
