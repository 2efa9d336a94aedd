"""Community detection on the ownership graph by greedy modularity optimisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.operators.networks import assign_group_ids
from lookthrough.operators.stakes import PAIR
from lookthrough.plans.joins import anti_join_ids, prepare_for_skew_join
from lookthrough.plans.scratch import TableAccumulator, materialize, store
from lookthrough.plans.windows import OrderedGroups


def detect_communities(links: DataFrame) -> DataFrame:
    """Return ``(node_id, community_id, community_size)``, treating the graph as undirected.

    Each party starts as a singleton. In each iteration, communities merge into their best larger
    neighbour if that is guaranteed to increase modularity, and the graph is contracted. Iteration
    stops when no pairwise merge improves modularity. Merges follow edges, so every community is
    connected.
    """
    undirected = links.select(F.least(*PAIR), F.greatest(*PAIR)).toDF(*PAIR).distinct()
    edges = store(undirected)
    endpoints = edges.frame.selectExpr("explode(array(party_id, child_id)) AS node_id")
    parties = materialize(
        endpoints.groupBy("node_id").agg(F.count("*").alias("volume"))
    )
    weighted_edges = (
        edges.frame.toDF("node_id", "host_id")
        .join(parties, "node_id")
        .join(parties.toDF("host_id", "host_volume"), "host_id")
        .selectExpr("*", "1L AS weight")
    )
    merges: list[DataFrame] = []
    graph = store(
        _build_neighbourhoods(weighted_edges, edges.rows, seed=1), wishes="count(gain)"
    )
    while graph.measures["wishes"]:
        candidates = graph.frame.filter("gain IS NOT NULL").drop("larger")
        merges.append(materialize(_select_safe_moves(candidates, edges.rows)))
        contracted = _build_neighbourhoods(
            _merge_communities(graph.frame, merges[-1]), edges.rows, len(merges) + 1
        )
        previous = graph
        graph = store(contracted, wishes="count(gain)")
        previous.discard()
    return assign_group_ids(
        _resolve_community_labels(parties.select("node_id"), merges), "community"
    )


def _resolve_community_labels(parties: DataFrame, merges: list[DataFrame]) -> DataFrame:
    """Return each party's final community label.

    A community moves at most once and inherits the final label of its merge target.
    """
    resolved = TableAccumulator(
        store(parties.selectExpr("node_id", "node_id AS label").limit(0))
    )
    for moves in reversed(merges):
        joined = moves.join(resolved.read().toDF("label", "later"), "label", "left")
        resolved.add(
            store(joined.selectExpr("node_id", "coalesce(later, label) AS label"))
        )
    party_labels = parties.join(resolved.read(), "node_id", "left")
    return materialize(
        party_labels.selectExpr("node_id", "coalesce(label, node_id) AS label")
    )


def _build_neighbourhoods(edges: DataFrame, edge_count: int, seed: int) -> DataFrame:
    """Build adjacency lists as ``(node_id, volume, larger, host_id, host_volume, gain)``.

    Each edge is stored at its lower-volume endpoint. This bounds the number of ``larger``
    neighbours by the square root of the total volume, keeping lists short around hubs. ``host_id``
    is the best merge target, ignoring concurrent moves. ``gain`` is the modularity gain multiplied
    by the edge count, or null if no merge improves modularity.
    """
    target_hash, node_hash = (
        f"hash({seed}, {id_col})" for id_col in ("host_id", "node_id")
    )
    is_larger = f"(host_volume > volume OR host_volume = volume AND {target_hash} > {node_hash})"
    is_ascending = f"array(volume, {node_hash}, node_id) < array(host_volume, {target_hash}, host_id)"
    edge_cols = ["node_id", "volume", "host_volume", "host_id"]
    oriented_cols = (
        f"if(rises, {a}, {b}) AS {a}" for a, b in zip(edge_cols, reversed(edge_cols))
    )
    gain = f"weight - double(volume) * host_volume / {2 * edge_count}"
    # Gains are multiples of 1 / (2 * edge_count), so the hash term only breaks ties.
    merge_score = f"gain + {target_hash} / {2**33 * edge_count}d"
    return (
        edges.selectExpr("*", f"{is_ascending} AS rises")
        .selectExpr(*oriented_cols, "weight")
        .repartition("node_id")
        .groupBy(edge_cols)
        .agg(F.sum("weight").alias("weight"))
        .withColumn("gain", F.expr(f"if({gain} > 0 AND {is_larger}, {gain}, NULL)"))
        .groupBy("node_id", "volume")
        .agg(
            F.expr("collect_list(struct(host_id, host_volume, weight)) AS larger"),
            F.expr(f"max_by(struct(host_id, host_volume), {merge_score}) AS host"),
            F.max("gain").alias("gain"),
        )
        .select("node_id", "volume", "larger", "host.*", "gain")
    )


def _select_safe_moves(candidates: DataFrame, edge_count: int) -> DataFrame:
    """Select one or more non-conflicting moves as ``(node_id, volume, label, host_volume)``.

    Moves are applied simultaneously, so a community that is itself a merge target cannot move.
    Candidates with the same target are ranked by gain per unit volume, and each must still have a
    positive gain after all higher-ranked candidates have merged. This also prevents a custodian
    from absorbing the many groups in which it holds small stakes.
    """
    eligible = anti_join_ids(candidates, "node_id", candidates.select("host_id"))
    sort_key = F.expr("-gain / volume")
    groups = OrderedGroups(
        eligible.withColumn("turn", sort_key), ["host_id"], ["turn", "node_id"]
    )
    return (
        groups.before(groups.rows, "ahead", F.sum, F.col("volume"))
        .filter(f"gain > volume * coalesce(ahead, 0) / {2 * edge_count}")
        .selectExpr("node_id", "volume", "host_id AS label", "host_volume")
    )


def _merge_communities(graph: DataFrame, moves: DataFrame) -> DataFrame:
    """Apply ``moves`` and return the inter-community edges with updated endpoint volumes."""
    volumes = moves.groupBy("label").agg(
        F.expr("max(host_volume) + sum(volume) AS grown")
    )
    moved = moves.join(prepare_for_skew_join(volumes), "label").select(
        "node_id", "label", "grown"
    )
    updates = materialize(moved.union(volumes.select("label", "label", "grown")))

    def relabel_endpoint(edges: DataFrame, id_col: str, volume_col: str) -> DataFrame:
        joined = edges.join(updates.toDF(id_col, "label", "grown"), id_col, "left")
        exprs = {
            id_col: F.coalesce("label", id_col),
            volume_col: F.coalesce("grown", volume_col),
        }
        return joined.withColumns(exprs).select(edges.columns)

    # Three numeric arrays produce less shuffle data than one array of structs.
    fields = ["host_id", "host_volume", "weight"]
    adjacency = graph.select(
        "node_id", "volume", *(f"larger.{name}" for name in fields)
    )
    edges = relabel_endpoint(adjacency, "node_id", "volume").select(
        "node_id", "volume", F.inline(F.arrays_zip(*fields))
    )
    return relabel_endpoint(edges, "host_id", "host_volume").filter(
        "node_id <> host_id"
    )
