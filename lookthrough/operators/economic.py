"""Compute economic ownership: shares summed over all routes of any length.

A route alternates between segments inside a ring (a strongly connected component) and stakes that
lead from one ring, or single party, to the next. Each ring is solved independently first. Every
stake into a ring is then replaced by *cross-component edges* to all of its members. What remains
is a sum over a DAG, in which routes of equal length are aggregated instead of enumerated.

If a company's upstream stakes fit in one task, this runs inside that task; see ``ancestry`` and
``routes``. The other companies fall back to joins.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookthrough.operators import walks
from lookthrough.operators.ancestry import CLOSURE_WORK, PartitionedStakes
from lookthrough.operators.doubling import ChainRule, compute_all_chains
from lookthrough.operators.rings import (
    ring_members,
    simple_routes,
    stakes_inside,
    with_units,
)
from lookthrough.operators.routes import chain_sums, tangled_companies, walk_sums
from lookthrough.operators.stakes import PAIR, as_holdings
from lookthrough.plans.joins import (
    semi_join_ids,
    anti_join_ids,
    prepare_for_skew_join,
    tiled_join,
)
from lookthrough.plans.scratch import materialize

# Maximum number of ids that the intra-ring chains of one block may hold at a time.
CHAIN_CELLS = 4_000_000
CHAIN_SUMS = "party_id bigint, child_id bigint, total_share double, chain_count bigint"
WALK_SUMS = "party_id bigint, child_id bigint, share double"


def compute_simple_path_shares(stakes: DataFrame | PartitionedStakes) -> DataFrame:
    """Return ``(party_id, child_id, total_share, chain_count)`` over chains that repeat no party.

    ``stakes`` may already be partitioned, in which case it must be in ``as_holdings`` format.
    """
    partitioned = (
        stakes
        if isinstance(stakes, PartitionedStakes)
        else PartitionedStakes(as_holdings(stakes))
    )
    sum_chains, find_over_budget = (
        partial(task, budget=CHAIN_CELLS) for task in (chain_sums, tangled_companies)
    )
    return partitioned.per_company(
        sum_chains, _sum_chains_with_joins, CHAIN_SUMS, left_out=find_over_budget
    )


def _sum_chains_with_joins(holdings: DataFrame) -> DataFrame:
    stakes = materialize(holdings.selectExpr(*PAIR, "relations_value AS share"))
    members = ring_members(stakes)
    routes = simple_routes(stakes_inside(stakes, members)).selectExpr(*PAIR, "share")
    identity_routes = members.selectExpr("node_id", "node_id", "1d")
    ring_routes = materialize(
        routes.union(identity_routes)
        .groupBy(PAIR)
        .agg(F.sum("share").alias("share"), F.count("*").alias("chain_count"))
    )
    stakes_with_count = stakes.withColumn("chain_count", F.lit(1).cast("bigint"))
    cross_routes = _sum_over_routes(
        _build_cross_component_edges(stakes_with_count, members, ring_routes)
    )
    return _prepend_intra_component_routes(ring_routes, cross_routes).withColumnRenamed(
        "share", "total_share"
    )


def compute_integrated_shares(
    stakes: DataFrame, top_only: bool = False, is_stored: bool = False
) -> DataFrame:
    """Return ``(party_id, child_id, share)`` summed over all walks that never revisit the holder.

    The stakes in each company must sum to at most 1. ``top_only`` keeps only root holders, which
    have no holders themselves. Set ``is_stored`` to avoid rewriting already materialized stakes.
    """

    def compute_with_joins(holdings: DataFrame) -> DataFrame:
        remaining = materialize(holdings.selectExpr(*PAIR, "relations_value AS share"))
        ring_routes, cross_edges = _compute_walks_and_component_edges(remaining)
        shares = _prepend_intra_component_routes(
            ring_routes, _sum_over_routes(cross_edges)
        )
        return (
            anti_join_ids(shares, "party_id", remaining.select("child_id"))
            if top_only
            else shares
        )

    # Above this limit, the non-root parties could form a ring too large to invert as one matrix.
    cost_expr = (
        f"if(size(above) > {walks.BLOCK_MEMBERS}, double('inf'), {CLOSURE_WORK})"
    )
    partitioned = PartitionedStakes(
        as_holdings(stakes), work=cost_expr, is_stored=is_stored
    )
    return partitioned.per_company(
        partial(walk_sums, top_only=top_only), compute_with_joins, WALK_SUMS
    )


def compute_material_shares(
    stakes: DataFrame, floor: float, tolerance: float
) -> DataFrame:
    """Approximate ``compute_integrated_shares`` for all shares of at least ``floor``.

    Most negligible pairs belong to root holders, which no other share depends on. Each root splits
    ``tolerance`` evenly among its cross-component edges, and an edge skips the companies where its
    total contribution is below that allowance. A share is therefore underestimated by less than
    ``tolerance``, however many small chains it consists of. Shares of non-root holders are exact.
    """
    stakes = materialize(stakes)
    ring_routes, cross_edges = _compute_walks_and_component_edges(stakes)
    cross_edges = materialize(cross_edges)
    child_ids = stakes.select("child_id")
    cross_routes = _sum_over_routes(semi_join_ids(cross_edges, "party_id", child_ids))
    root_edges = materialize(anti_join_ids(cross_edges, "party_id", child_ids))

    downstream = cross_routes.selectExpr(
        "party_id AS via_id", "child_id", "share AS part"
    )
    max_shares = downstream.groupBy("via_id").agg(F.max("part").alias("largest"))
    candidate_edges = root_edges.toDF("party_id", "via_id", "share").join(
        prepare_for_skew_join(max_shares), "via_id"
    )
    allowances = candidate_edges.groupBy("party_id").agg(
        (tolerance / F.count("*")).alias("allowance")
    )
    material_edges = materialize(
        candidate_edges.join(prepare_for_skew_join(allowances), "party_id").filter(
            "share * largest >= allowance"
        )
    )
    indirect = tiled_join(material_edges, downstream, ["via_id"]).filter(
        "share * part >= allowance"
    )
    root_shares = (
        root_edges.union(indirect.selectExpr(*PAIR, "share * part"))
        .groupBy(PAIR)
        .sum("share")
    )
    shares = _prepend_intra_component_routes(ring_routes, cross_routes).union(
        root_shares
    )
    return shares.filter(F.col("share") >= floor - tolerance)


def _compute_walks_and_component_edges(
    stakes: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    members = ring_members(stakes)
    ring_walks = walks.compute_ring_walks(materialize(stakes_inside(stakes, members)))
    cross_edges = _build_cross_component_edges(
        stakes, members, ring_walks.selectExpr(*PAIR, "all_walks AS share")
    )
    return ring_walks.selectExpr(*PAIR, "outbound_walks AS share"), cross_edges


def _build_cross_component_edges(
    stakes: DataFrame, members: DataFrame, ring_routes: DataFrame
) -> DataFrame:
    """Return stakes between components, extended along ``ring_routes`` if they enter a ring."""
    measures = _get_measure_columns(ring_routes)
    cross_stakes = materialize(
        with_units(stakes, members)
        .filter("party_unit <> child_unit")
        .select(*PAIR, *measures)
    )
    routes_by_entry = ring_routes.selectExpr(
        "party_id AS child_id", "struct(*) AS ring"
    )
    edges_into_rings = (
        tiled_join(cross_stakes, routes_by_entry, ["child_id"])
        .groupBy("party_id", "ring.child_id")
        .agg(*(F.expr(f"sum({name} * ring.{name})") for name in measures))
    )
    return anti_join_ids(cross_stakes, "child_id", members.select("node_id")).union(
        edges_into_rings
    )


def _sum_over_routes(cross_edges: DataFrame) -> DataFrame:
    return materialize(
        compute_all_chains(
            cross_edges, _build_sum_rule(cross_edges), _sum_routes_by_pair
        )
    )


def _prepend_intra_component_routes(
    ring_routes: DataFrame, cross_routes: DataFrame
) -> DataFrame:
    """Prepend intra-ring segments to the ``cross_routes`` that start at a ring member.

    ``ring_routes`` must include the zero-length route from each member to itself.
    """
    rule = _build_sum_rule(cross_routes)
    prefixes = rule.single(ring_routes)
    member_routes = prefixes.filter("party_id <> child_id").union(
        rule.joined(prefixes, cross_routes)
    )
    non_member_routes = anti_join_ids(
        cross_routes, "party_id", ring_routes.select("party_id")
    )
    return non_member_routes.union(_sum_routes_by_pair(member_routes)).drop("hops")


def _build_sum_rule(routes: DataFrame) -> ChainRule:
    return ChainRule(
        carry={
            name: f"head.{name} * tail.{name}" for name in _get_measure_columns(routes)
        },
        merge=lambda chains: chains.groupBy(*PAIR, "hops").agg(*_sums(routes)),
    )


def _sum_routes_by_pair(routes: DataFrame) -> DataFrame:
    return routes.groupBy(PAIR).agg(F.max("hops").alias("hops"), *_sums(routes))


def _sums(routes: DataFrame) -> list[Column]:
    return [F.sum(name).alias(name) for name in _get_measure_columns(routes)]


def _get_measure_columns(routes: DataFrame) -> list[str]:
    return [name for name in routes.columns if name not in (*PAIR, "hops")]
