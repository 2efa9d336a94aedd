"""Compute PageRank-style influence scores that propagate from companies to their holders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.operators.doubling import compute_chain_budget, join_exceeds_budget
from lookthrough.operators.stakes import PAIR, get_intermediary_links
from lookthrough.plans.joins import semi_join_ids, prepare_for_skew_join, tiled_join
from lookthrough.plans.scratch import TableAccumulator, materialize, store

DAMPING = 0.85
# Truncate the series once the remaining terms, summed over all parties, are provably below this.
TOLERANCE = 1e-12


def compute_influence_scores(stakes: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Return ``(node_id, influence)`` by solving x = (1 - damping) + F x for F = damping * shares.

    The stakes in each company must sum to at most 1.
    The system is solved for intermediaries only, and all other scores are derived in one join.
    """
    if not 0 <= damping < 1:
        raise ValueError(
            f"influence around a ring would never fade with a damping of {damping}"
        )
    base_score = f"{1 - damping}d"
    flows = materialize(stakes.select(*PAIR, (F.col("share") * damping).alias("flow")))
    direct_scores = flows.groupBy("party_id").agg(
        F.expr(f"sum(flow) * {base_score} AS score")
    )
    intermediary_scores = semi_join_ids(
        direct_scores, "party_id", flows.select("child_id")
    )
    propagated_scores = _sum_neumann_series(
        get_intermediary_links(flows), intermediary_scores, damping
    )
    contribution_expr = f"flow * ({base_score} + coalesce(score, 0))"
    return (
        flows.join(
            prepare_for_skew_join(propagated_scores.toDF("child_id", "score")),
            "child_id",
            "left",
        )
        .selectExpr(
            f"stack(2, party_id, {contribution_expr}, child_id, 0d) AS (node_id, received)"
        )
        .groupBy("node_id")
        .agg(F.expr(f"{base_score} + sum(received) AS influence"))
    )


def _sum_neumann_series(
    flows: DataFrame, scores: DataFrame, decay_factor: float
) -> DataFrame:
    """Return ``(party_id, score)`` for (I + F + F^2 + ...) multiplied by ``scores``.

    The series equals (I + F)(I + F^2)(I + F^4)..., so eight squarings replace the two hundred
    iterations that cross-holdings would need. The join size is checked before each squaring. If it
    is over budget, the remainder is summed term by term using the current power. No party
    propagates more than ``decay_factor`` times its score, which bounds the error in both cases.
    """
    # Store scores as rows with a null child_id, so one product both squares F and applies it.
    measures = {
        "flows": "count(child_id)",
        "flowing": "coalesce(sum(if(child_id IS NULL, 0, flow)), 0)",
        "scored": "coalesce(sum(if(child_id IS NULL, flow, 0)), 0)",
    }
    state = store(
        flows.union(scores.selectExpr("party_id", "NULL", "score")), **measures
    )
    budget = compute_chain_budget(state.measures["flows"])
    while _exceeds_tolerance(
        state.measures["scored"], min(decay_factor, state.measures["flowing"])
    ):
        matrix_power = state.frame.filter("child_id IS NOT NULL")
        if join_exceeds_budget(
            budget, matrix_power, matrix_power, worst_case=state.measures["flows"] ** 2
        ):
            return _sum_series_iteratively(
                matrix_power, _select_score_rows(state.frame), decay_factor
            ).drop("child_id")
        squared = _multiply_flows(matrix_power, state.frame).union(
            _select_score_rows(state.frame)
        )
        previous_state = state
        state = store(_sum_flows(squared), **measures)
        previous_state.discard()
        decay_factor **= 2
    return _select_score_rows(state.frame).drop("child_id")


def _sum_series_iteratively(
    matrix_power: DataFrame, scores: DataFrame, decay_factor: float
) -> DataFrame:
    total_expr = "coalesce(sum(flow), 0)"
    term = store(scores, total=total_expr)
    terms = TableAccumulator(term)
    while _exceeds_tolerance(term.measures["total"], decay_factor):
        term = terms.add(
            store(
                _sum_flows(_multiply_flows(matrix_power, term.frame)), total=total_expr
            )
        )
    return _sum_flows(terms.read())


def _exceeds_tolerance(total_score: float, decay_factor: float) -> bool:
    """Return whether the geometric bound on the remaining terms exceeds ``TOLERANCE``."""
    return total_score * decay_factor / (1 - decay_factor) > TOLERANCE


def _select_score_rows(state: DataFrame) -> DataFrame:
    return state.filter("child_id IS NULL")


def _multiply_flows(left: DataFrame, right: DataFrame) -> DataFrame:
    operands = left.toDF("party_id", "via_id", "upper"), right.toDF(
        "via_id", "child_id", "lower"
    )
    return tiled_join(*operands, ["via_id"]).selectExpr(*PAIR, "upper * lower AS flow")


def _sum_flows(flows: DataFrame) -> DataFrame:
    return flows.groupBy(PAIR).agg(F.sum("flow").alias("flow"))
