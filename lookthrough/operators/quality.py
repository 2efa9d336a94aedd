"""Profiling and data quality checks for raw ownership records, to run before relying on totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.functions.shares import (
    round_for_comparison,
    finite_or_zero,
    is_finite,
    is_valid_share,
)
from lookthrough.operators.changes import HAS_BOTH_IDS
from lookthrough.operators.stakes import PAIR

QUANTILES = {"share_p50": 0.5, "share_p90": 0.9, "share_p99": 0.99}
QUANTILE_ACCURACY = 2_000
DISTINCT_SKETCH_BITS = 14

# Row-level checks: defect name to SQL predicate.
ROW_DEFECTS = {
    "null_id": f"NOT ({HAS_BOTH_IDS})",
    "null_share": "relations_value IS NULL",
    "zero_share": "relations_value = 0",
    "out_of_range": "relations_value NOT BETWEEN 0 AND 1",
    "self_holding": "party_id = child_id",
}


def compute_party_degrees(relations: DataFrame, parties: DataFrame) -> DataFrame:
    """Return ``(node_id, held_count, holder_count, is_registered)`` for each id in ``relations``."""
    endpoints = (
        relations.select(PAIR)
        .distinct()
        .selectExpr(
            "party_id <> child_id AS is_link",
            "posexplode(array(party_id, child_id)) AS (side, node_id)",
        )
    )
    degrees = (
        endpoints.filter("node_id IS NOT NULL")
        .groupBy("node_id")
        .agg(
            F.expr("count_if(is_link AND side = 0) AS held_count"),
            F.expr("count_if(is_link AND side = 1) AS holder_count"),
        )
    )
    registered_ids = parties.selectExpr("party_id AS node_id", "true AS is_registered")
    return degrees.join(registered_ids, "node_id", "left").fillna(
        {"is_registered": False}
    )


def count_defects(relations: DataFrame, parties: DataFrame) -> DataFrame:
    """Return ``(issue, row_count)`` for each defect type, in a single pass over ``relations``."""
    distinct_row_counts = relations.groupBy(relations.columns).agg(
        F.count("*").alias("copies")
    )
    pair_stats = distinct_row_counts.groupBy(PAIR).agg(
        F.expr("sum(copies) AS reports"),
        F.expr("sum(copies - 1) AS repeated_row"),
        *(
            F.expr(f"sum(if({predicate}, copies, 0)) AS {issue}")
            for issue, predicate in ROW_DEFECTS.items()
        ),
    )
    holders = parties.selectExpr("party_id", "party_id AS known_holder")
    companies = parties.selectExpr(
        "party_id AS child_id", "party_id AS known_child", "party_kind"
    )
    count_exprs = {
        **{issue: issue for issue in [*ROW_DEFECTS, "repeated_row"]},
        "repeated_pair": f"if({HAS_BOTH_IDS}, reports - 1, 0)",
        "unknown_party": "if(party_id <=> known_holder AND child_id <=> known_child, 0, reports)",
        "person_held": "if(party_kind = 'person', reports, 0)",
    }
    return (
        pair_stats.join(holders, "party_id", "left")
        .join(companies, "child_id", "left")
        .agg(
            *(
                F.expr(f"coalesce(sum({expr}), 0) AS {issue}")
                for issue, expr in count_exprs.items()
            )
        )
        .unpivot([], list(count_exprs), "issue", "row_count")
    )


def find_unbalanced_companies(
    relations: DataFrame, min_total: float = 0.999, max_total: float = 1.001
) -> DataFrame:
    """Return companies whose reported shares sum to below ``min_total`` or above ``max_total``."""
    share_sums = (
        relations.filter("child_id IS NOT NULL")
        .groupBy("child_id")
        .agg(
            F.sum(finite_or_zero("relations_value")).alias("share_sum"),
            F.count("*").alias("row_count"),
            F.count_if(~is_finite("relations_value")).alias("unknown_count"),
        )
    )
    total = round_for_comparison("share_sum")
    finding = (
        F.when(total > max_total, "over")
        .when(total < min_total, "under")
        .alias("finding")
    )
    findings = share_sums.select(
        "child_id", finding, "share_sum", "row_count", "unknown_count"
    )
    return findings.filter("finding IS NOT NULL")


def profile_stakes(relations: DataFrame, parties: DataFrame) -> DataFrame:
    """Compute the row count and approximate distinct counts and share quantiles per holder kind."""
    quantiles = F.percentile_approx(
        "relations_value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    holder_estimate, company_estimate = (
        F.hll_sketch_estimate(F.hll_sketch_agg(id_col, DISTINCT_SKETCH_BITS))
        for id_col in PAIR
    )
    return (
        relations.filter(HAS_BOTH_IDS)
        .filter(is_valid_share("relations_value"))
        .join(parties.select("party_id", "party_kind"), "party_id", "left")
        .groupBy("party_kind")
        .agg(
            F.count("*").alias("row_count"),
            holder_estimate.alias("holder_estimate"),
            company_estimate.alias("company_estimate"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
