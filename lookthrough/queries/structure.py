"""Ownership graph structure: components, cycles, tiers, dominators and ownership charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lookthrough.operators import hierarchy, reach, rings
from lookthrough.operators.networks import find_connected_components
from lookthrough.queries.chains import LINK_CHAINS_SQL, STAKE_CHAINS_SQL
from lookthrough.queries.stakes import (
    DIRECT_HOLDINGS_SQL,
    LINKS_SQL,
    direct_holdings,
    read_distinct_links,
    read_stakes,
)
from lookthrough.sources.register import read_table


def ownership_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the ownership graph."""
    return find_connected_components(read_distinct_links(spark, data_dir))


REACH_SQL = f"SELECT party_id, child_id, min(hops) AS hops FROM ({LINK_CHAINS_SQL}) GROUP BY ALL"
RING_MEMBERS_SQL = f"""
WITH reach AS MATERIALIZED ({REACH_SQL})
SELECT a.party_id AS node_id, least(a.party_id, min(a.child_id)) AS ring_id,
       count(*) + 1 AS ring_size
FROM reach a JOIN reach b ON a.party_id = b.child_id AND a.child_id = b.party_id GROUP BY a.party_id
"""
CROSS_HOLDING_RINGS_SQL = f"""
WITH member AS MATERIALIZED ({RING_MEMBERS_SQL}),
outside AS (
  SELECT held.ring_id, count(DISTINCT party_id) AS holders
  FROM ({LINKS_SQL}) JOIN member held ON held.node_id = child_id
  LEFT JOIN member holder ON holder.node_id = party_id
  WHERE holder.ring_id IS DISTINCT FROM held.ring_id GROUP BY held.ring_id)
SELECT node_id, ring_id, ring_size, coalesce(holders, 0) AS outside_holder_count
FROM member LEFT JOIN outside USING (ring_id)
"""


def cross_holding_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-holding rings (strongly connected components) and external holder counts."""
    return rings.ring_profiles(read_distinct_links(spark, data_dir))


OWNERSHIP_CYCLES_SQL = f"""
WITH route AS MATERIALIZED ({STAKE_CHAINS_SQL})
SELECT out.chain AS members, out.hops + 1 AS member_count,
       list_product(out.shares) * back.shares[1] AS cycle_share
FROM route AS out JOIN route back ON back.party_id = out.child_id AND back.child_id = out.party_id
WHERE back.hops = 1 AND out.party_id = list_min(out.chain)
"""


def ownership_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every simple ownership cycle with the product of its shares."""
    return rings.simple_cycles(read_stakes(spark, data_dir))


OWNERSHIP_TIERS_SQL = f"""
WITH RECURSIVE link AS MATERIALIZED ({LINKS_SQL}),
unit AS MATERIALIZED (
  SELECT node_id, coalesce(ring_id, node_id) AS unit_id
  FROM (SELECT DISTINCT unnest([party_id, child_id]) AS node_id FROM link)
  LEFT JOIN ({RING_MEMBERS_SQL}) USING (node_id)),
descent AS MATERIALIZED (
  SELECT above.unit_id, below.unit_id AS next_id
  FROM link JOIN unit above ON above.node_id = party_id JOIN unit below ON below.node_id = child_id
  WHERE above.unit_id <> below.unit_id),
layer AS (
  SELECT unit_id, 0 AS tier FROM unit
  UNION SELECT next_id, tier + 1 FROM layer JOIN descent USING (unit_id))
SELECT node_id, unit_id, max(tier) AS tier FROM unit JOIN layer USING (unit_id) GROUP BY ALL
"""


def ownership_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's tier in the ownership hierarchy, to find deeply nested companies."""
    return hierarchy.unit_tiers(read_distinct_links(spark, data_dir))


OWNERSHIP_GATEKEEPERS_SQL = f"""
WITH route AS MATERIALIZED ({LINK_CHAINS_SQL}),
from_top AS (
  SELECT child_id, chain, hops, count(*) OVER (PARTITION BY child_id) AS routes
  FROM route WHERE party_id NOT IN (SELECT child_id FROM route)),
passed AS (
  SELECT child_id, node_id, count(*) = max(routes) AS always, max(place) AS place
  FROM (SELECT child_id, routes, unnest(chain[:-2]) AS node_id, unnest(range(hops)) AS place
        FROM from_top)
  GROUP BY child_id, node_id)
SELECT child_id, arg_max(node_id, place) FILTER (always) AS gatekeeper_id,
       (count(*) FILTER (always))::INT AS gatekeeper_count
FROM passed GROUP BY child_id
"""


def ownership_gatekeepers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's immediate dominator: the nearest party on all its ownership paths."""
    return hierarchy.gatekeepers(read_distinct_links(spark, data_dir))


OWNERSHIP_CHARTS_SQL = f"""
WITH subject AS (SELECT DISTINCT party_id AS subject_id FROM party_reviews),
above AS (
  SELECT subject_id, subject_id AS child_id, 0 AS hops FROM subject
  UNION ALL
  SELECT subject_id, party_id, hops FROM subject JOIN ({REACH_SQL}) ON child_id = subject_id)
SELECT subject_id, party_id, child_id, relations_value, hops + 1 AS layer
FROM above JOIN ({DIRECT_HOLDINGS_SQL}) USING (child_id)
"""


def ownership_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full upstream subgraph of direct stakes for each reviewed company."""
    subjects = read_table(spark, data_dir, "party_reviews").select("party_id")
    return reach.charts_above(subjects, direct_holdings(spark, data_dir))


def approx_reach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each party's descendant and ancestor counts, to size a full run."""
    return reach.estimated_reach(read_distinct_links(spark, data_dir))
