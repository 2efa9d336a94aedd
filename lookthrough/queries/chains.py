"""Queries for ownership chains and for shares aggregated over all chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lookthrough.operators import chains, economic
from lookthrough.operators.ancestry import PartitionedStakes
from lookthrough.operators.closure import compute_total_shares
from lookthrough.operators.comparison import understated_totals
from lookthrough.operators.influence import compute_influence_scores
from lookthrough.operators.stakes import as_holdings
from lookthrough.queries.closure import DEDUPLICATED_CLOSURE_SQL
from lookthrough.queries.stakes import (
    CLEAN_HOLDINGS_SQL,
    LINKS_SQL,
    read_distinct_links,
    read_stakes,
)

MATERIAL_SHARE = 0.05
MATERIAL_TOLERANCE = 0.009

SIMPLE_CHAINS_SQL = """
WITH RECURSIVE stake(party_id, child_id, share) AS MATERIALIZED ({stakes}),
route AS (
  SELECT party_id, child_id, [party_id, child_id] AS chain, [share] AS shares FROM stake
  UNION ALL
  SELECT r.party_id, s.child_id, list_append(chain, s.child_id), list_append(shares, share)
  FROM route r JOIN stake s ON s.party_id = r.child_id WHERE NOT list_contains(chain, s.child_id))
SELECT *, len(shares)::INT AS hops FROM route
"""
LINK_CHAINS_SQL = SIMPLE_CHAINS_SQL.format(stakes=f"SELECT *, 1 FROM ({LINKS_SQL})")
STAKE_CHAINS_SQL = SIMPLE_CHAINS_SQL.format(stakes=CLEAN_HOLDINGS_SQL)
ALL_SHORTEST_CHAINS_SQL = f"""
SELECT * FROM ({LINK_CHAINS_SQL}) QUALIFY hops = min(hops) OVER (PARTITION BY party_id, child_id)
"""
SHORTEST_CHAINS_SQL = f"""
SELECT party_id, child_id, hops, count(*) AS chain_count, min(chain) AS chain
FROM ({ALL_SHORTEST_CHAINS_SQL}) GROUP BY party_id, child_id, hops
"""


def shortest_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest chain for each ownership relation and the count of equally short ones."""
    return chains.find_shortest_chains(read_distinct_links(spark, data_dir))


CONDUIT_CENTRALITY_SQL = f"""
SELECT node_id, count(DISTINCT (party_id, child_id)) AS pair_count, sum(part) AS betweenness
FROM (SELECT party_id, child_id, unnest(chain[2:-2]) AS node_id, part
      FROM (SELECT *, 1 / count(*) OVER (PARTITION BY party_id, child_id) AS part
            FROM ({ALL_SHORTEST_CHAINS_SQL})))
GROUP BY node_id
"""


def conduit_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the betweenness centrality of intermediate companies in the ownership graph."""
    return chains.betweenness(read_distinct_links(spark, data_dir))


def strongest_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chain with the largest product of shares for each holder-company pair."""
    return chains.find_max_product_chains(read_stakes(spark, data_dir))


SIMPLE_PATH_OWNERSHIP_SQL = f"""
SELECT party_id, child_id, sum(list_product(shares)) AS total_share, count(*) AS chain_count
FROM ({STAKE_CHAINS_SQL}) GROUP BY party_id, child_id
"""


def simple_path_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum shares over all simple paths, including the longer paths that the closure drops."""
    return economic.compute_simple_path_shares(read_stakes(spark, data_dir))


UNDERSTATED_OWNERSHIP_SQL = f"""
SELECT party_id, child_id, relations_value AS closure_share, total_share AS all_chains_share,
       chain_count
FROM ({DEDUPLICATED_CLOSURE_SQL}) JOIN ({SIMPLE_PATH_OWNERSHIP_SQL}) USING (party_id, child_id)
WHERE round(total_share - relations_value, 9) > 0.01
"""


def understated_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find totals the closure understates by over one percentage point by dropping longer paths."""
    stakes = PartitionedStakes(as_holdings(read_stakes(spark, data_dir)))
    return understated_totals(
        compute_total_shares(stakes), economic.compute_simple_path_shares(stakes)
    )


def integrated_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum shares over all walks, including cross-holding cycles, to resolve a ring's owners."""
    shares = economic.compute_integrated_shares(read_stakes(spark, data_dir))
    return shares.withColumnRenamed("share", "integrated_share")


def approx_material_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate integrated shares of 5% or more, pruning most negligible pairs.

    Estimates are accurate to within one percentage point.
    """
    stakes = read_stakes(spark, data_dir)
    shares = economic.compute_material_shares(
        stakes, MATERIAL_SHARE, MATERIAL_TOLERANCE
    )
    return shares.withColumnRenamed("share", "share_estimate")


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each party by the influence propagated from the companies it holds."""
    return compute_influence_scores(read_stakes(spark, data_dir))
