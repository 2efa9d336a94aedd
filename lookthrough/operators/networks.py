"""Ownership networks: the weakly connected components of the ownership graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.operators.stakes import PAIR, reverse_links
from lookthrough.plans.joins import prepare_for_skew_join
from lookthrough.plans.scratch import materialize, store


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node_id, network_id, network_size)``, identifying components by their minimum id.

    Each iteration contracts every node into the lowest-hash node among itself and its neighbours,
    until no edges remain (based on randomised contraction; Bögeholz, Brand and Todor, 2020). A path
    shrinks by a constant factor per iteration, and a hub merges with all its neighbours within two.
    """
    edges = store(links.select(PAIR))
    label_mappings: list[DataFrame] = []
    while edges.rows or not label_mappings:
        neighbourhoods = edges.frame.union(reverse_links(edges.frame)).selectExpr(
            "party_id AS node_id", "explode(array(party_id, child_id)) AS near_id"
        )
        representative = F.min_by("near_id", F.xxhash64("near_id"))
        label_mappings.append(
            materialize(
                neighbourhoods.groupBy("node_id").agg(representative.alias("label"))
            )
        )
        previous_edges = edges
        edges = store(_contract_edges(edges.frame, label_mappings[-1]).distinct())
        previous_edges.discard()
    return assign_group_ids(resolve_final_labels(label_mappings), "network")


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, smaller label first, and drop self-loops."""
    return (
        edges.join(labels.toDF("party_id", "one"), "party_id")
        .join(labels.toDF("child_id", "other"), "child_id")
        .filter("one <> other")
        .withColumns(
            {
                "party_id": F.least("one", "other"),
                "child_id": F.greatest("one", "other"),
            }
        )
        .select(edges.columns)
    )


def resolve_final_labels(label_mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose ``(node_id, label)`` mappings to get the final label of each node in the first."""
    labels = label_mappings[-1]
    for mapping in reversed(label_mappings[:-1]):
        labels = mapping.join(
            labels.toDF("label", "later"), "label", "left"
        ).selectExpr("node_id", "coalesce(later, label) AS label")
    return materialize(labels)


def assign_group_ids(labels: DataFrame, prefix: str) -> DataFrame:
    """Replace each label with ``<prefix>_id``, its group's minimum id, and add ``<prefix>_size``."""
    groups = labels.groupBy("label").agg(
        F.min("node_id").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    return labels.join(prepare_for_skew_join(groups), "label").drop("label")
