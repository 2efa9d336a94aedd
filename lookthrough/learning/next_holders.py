"""Link prediction for each company's most likely new direct holders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.operators.stakes import PAIR, compute_degrees, reverse_links
from lookthrough.plans.scratch import materialize
from lookthrough.plans.windows import OrderedGroups, top_per_group


def predict_next_holders(links: DataFrame, limit: int = 5) -> DataFrame:
    """Return ``(child_id, candidate_rank, party_id)`` for each company's top ``limit`` candidates.

    Most predictable new stakes come from two-hop owners converting an indirect holding into a
    direct one. They are scored by the inverse of the intermediary's holder count, with ties going
    to the candidate with more stakes. The company's own investees rank last, as potential
    cross-holders.
    """
    links = materialize(links)
    degrees = materialize(compute_degrees(links).toDF("node_id", "stakes", "holders"))
    activity = degrees.selectExpr("node_id AS party_id", "-stakes AS idleness")
    cross_holders = (
        reverse_links(links).join(activity, "party_id").withColumn("score", F.lit(0.0))
    )
    candidates = (
        _find_indirect_owners(links, degrees, activity, limit)
        .unionByName(cross_holders)
        .groupBy(PAIR)
        .agg(F.max("score").alias("score"), F.min("idleness").alias("idleness"))
        .join(links, PAIR, "left_anti")
    )
    order_by = [F.desc("score"), "idleness", "party_id"]
    ranked = top_per_group(candidates, ["child_id"], order_by, limit, "candidate_rank")
    return ranked.select("child_id", "candidate_rank", "party_id")


def _find_indirect_owners(
    links: DataFrame, degrees: DataFrame, activity: DataFrame, limit: int
) -> DataFrame:
    """Return the two-hop owners that could rank in each company's top ``limit``.

    Each intermediary's holders are ranked in the final sort order. Only the company itself and
    its existing holders can be filtered out, so fetching that many rows beyond ``limit`` keeps
    the result exact while avoiding a Cartesian product of a hub's holders and holdings.
    """
    groups = OrderedGroups(
        links.join(activity, "party_id"), ["child_id"], ["idleness", "party_id"]
    )
    ranked_holders = groups.before(groups.rows, "ahead", F.sum, F.lit(1)).selectExpr(
        "child_id AS middle_id", "nvl(ahead, 0) + 1 AS place", "party_id", "idleness"
    )
    intermediaries = degrees.filter("holders > 0").selectExpr(
        "node_id AS middle_id", "holders AS rivals"
    )
    return (
        links.withColumnRenamed("party_id", "middle_id")
        .join(intermediaries, "middle_id")
        .join(degrees.selectExpr("node_id AS child_id", "holders"), "child_id")
        .withColumn(
            "place", F.expr(f"explode(sequence(1, least(rivals, holders + {limit})))")
        )
        .join(ranked_holders, ["middle_id", "place"])
        .filter("party_id <> child_id")
        .selectExpr(*PAIR, "idleness", "1 / rivals AS score")
    )
