"""Connected component labelling from an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.operators.networks import find_connected_components
from lookthrough.operators.stakes import PAIR


def with_components(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id reachable from each row's ``key`` via ``edges``."""
    if edges.isEmpty():
        return nodes.withColumn("component_id", F.col(key))
    components = find_connected_components(edges.toDF(*PAIR)).selectExpr(
        f"node_id AS {key}", "network_id AS component_id"
    )
    return nodes.join(components, key, "left").withColumn(
        "component_id", F.coalesce("component_id", key)
    )
