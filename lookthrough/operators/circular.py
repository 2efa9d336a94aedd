"""Compute company self-ownership from treasury shares and circular holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.functions.shares import finite_or_zero
from lookthrough.operators.closure import contributions
from lookthrough.operators.rings import ring_members, stakes_inside
from lookthrough.operators.stakes import PAIR, aggregate_holdings
from lookthrough.plans.scratch import materialize


def compute_self_ownership(relations: DataFrame) -> DataFrame:
    """Return direct and indirect self-ownership as ``(party_id, treasury_share, circular_share)``.

    A path from a party to one of its own holders never leaves their ring (strongly connected
    component), so the closure is computed only on the stakes within rings.
    """
    holdings = materialize(aggregate_holdings(relations))
    ring_stakes = materialize(stakes_inside(holdings, ring_members(holdings)))
    reversed_stakes = ring_stakes.selectExpr(
        "child_id AS party_id", "party_id AS child_id", "relations_value back"
    )
    circular = contributions(ring_stakes).join(reversed_stakes, PAIR)
    treasury = relations.filter("party_id = child_id").select(
        "party_id",
        finite_or_zero("relations_value").alias("own"),
        F.lit(0.0).alias("returned"),
    )
    return (
        treasury.union(circular.selectExpr("party_id", "0d", "relations_value * back"))
        .groupBy("party_id")
        .agg(
            F.sum("own").alias("treasury_share"),
            F.sum("returned").alias("circular_share"),
        )
    )
