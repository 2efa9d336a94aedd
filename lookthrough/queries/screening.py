"""Sanctions and offshore screening."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lookthrough.operators import screening
from lookthrough.operators.cascades import find_blocked_parties
from lookthrough.operators.owners import located_parties
from lookthrough.queries.closure import OWNERSHIP_CLOSURE_SQL
from lookthrough.queries.owners import LOCATED_PARTIES_SQL
from lookthrough.queries.stakes import (
    CLEAN_HOLDINGS_SQL,
    direct_holdings,
    read_distinct_links,
    read_stakes,
)
from lookthrough.queries.structure import REACH_SQL
from lookthrough.sources.register import read_table, read_tables

SCREENING_DAY = date(2025, 12, 31)

LISTED_PARTIES_SQL = f"""
SELECT DISTINCT party_id FROM watchlist
WHERE party_id IS NOT NULL AND listed_on <= '{SCREENING_DAY}'
  AND (delisted_on IS NULL OR delisted_on > '{SCREENING_DAY}')
"""
WATCHLIST_OWNERSHIP_SQL = f"""
SELECT child_id, count(*) AS listed_count, sum(relations_value) AS listed_share,
       first(party_id ORDER BY round(relations_value, 9) DESC, party_id) AS top_party_id
FROM ({OWNERSHIP_CLOSURE_SQL}) JOIN ({LISTED_PARTIES_SQL}) USING (party_id) GROUP BY child_id
"""


def watchlist_ownership(
    spark: SparkSession, data_dir: str, as_of: date = SCREENING_DAY
) -> DataFrame:
    """Sum the direct and indirect shares of parties watchlisted on ``as_of``, per company."""
    listed_parties = screening.get_listed_parties(
        read_table(spark, data_dir, "watchlist"), as_of
    )
    return screening.compute_listed_exposure(
        direct_holdings(spark, data_dir), listed_parties
    )


WATCHLIST_BLOCKING_SQL = f"""
WITH RECURSIVE stake AS MATERIALIZED ({CLEAN_HOLDINGS_SQL}),
state(k, party_id, wave) AS (
  SELECT 0, party_id, 0 FROM ({LISTED_PARTIES_SQL})
  UNION ALL (
    WITH caught AS (
      SELECT max(k) + 1 AS k, child_id FROM state JOIN stake USING (party_id)
      WHERE child_id NOT IN (SELECT party_id FROM state)
      GROUP BY child_id HAVING round(sum(share), 9) >= 0.5)
    SELECT k + 1, party_id, wave FROM state WHERE EXISTS (SELECT 1 FROM caught)
    UNION ALL SELECT k, child_id, k FROM caught)),
blocked AS (SELECT DISTINCT party_id, wave FROM state),
held AS (SELECT child_id, sum(share) AS share FROM stake JOIN blocked USING (party_id) GROUP BY 1)
SELECT party_id, wave, coalesce(share, 0) AS blocked_share
FROM blocked LEFT JOIN held ON child_id = party_id
"""


def watchlist_blocking(
    spark: SparkSession, data_dir: str, as_of: date = SCREENING_DAY
) -> DataFrame:
    """Find parties watchlisted on ``as_of`` and companies blocked under the 50% rule.

    The rule applies recursively to any company of which blocked parties together own at least 50%.
    """
    listed_parties = screening.get_listed_parties(
        read_table(spark, data_dir, "watchlist"), as_of
    )
    return find_blocked_parties(read_stakes(spark, data_dir), listed_parties)


def owner_name_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match shareholder names to watchlist entries with no ID, within edit distance 1."""
    watchlist, parties = read_tables(spark, data_dir, "watchlist", "parties")
    return screening.screen_owners_by_name(
        watchlist, parties, read_distinct_links(spark, data_dir)
    )


OFFSHORE_ROUND_TRIPS_SQL = f"""
WITH reach AS MATERIALIZED ({REACH_SQL}), located AS ({LOCATED_PARTIES_SQL}),
trip AS MATERIALIZED (
  SELECT up.party_id, down.child_id, up.child_id AS via
  FROM reach up JOIN reach down ON down.party_id = up.child_id
  WHERE up.party_id <> down.child_id AND via IN (SELECT party_id FROM located WHERE is_offshore))
SELECT trip.party_id, child_id, holder.jurisdiction_code,
       count(*) AS conduit_count, min(via) AS conduit_id
FROM trip
JOIN located holder ON holder.party_id = trip.party_id
JOIN located company ON company.party_id = child_id
WHERE holder.jurisdiction_code = company.jurisdiction_code AND NOT holder.is_offshore
GROUP BY 1, 2, 3
"""


def offshore_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domestic owners who hold domestic companies through offshore intermediaries."""
    party_jurisdictions = located_parties(
        *read_tables(spark, data_dir, "parties", "jurisdictions")
    )
    return screening.find_round_trips(
        read_distinct_links(spark, data_dir), party_jurisdictions
    )
