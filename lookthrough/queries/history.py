"""History queries: validity periods of stakes and ownership."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lookthrough.operators.periods import (
    build_holding_periods,
    build_link_periods,
    build_reachability_periods,
    build_stake_periods,
)
from lookthrough.operators.timeline import find_periods_above_threshold
from lookthrough.queries.stakes import FINITE_SHARE_SQL, LINKS_SQL, USABLE_CHANGES_SQL
from lookthrough.sources.register import read_table, read_tables

FEED_START = datetime(2024, 1, 1, tzinfo=UTC)

HOLDING_HISTORY_SQL = f"""
WITH state AS (
  SELECT party_id, child_id, effective_at, if(change_kind = 'set', {FINITE_SHARE_SQL}, NULL) AS held
  FROM ({USABLE_CHANGES_SQL})
  QUALIFY change_id = max(change_id) OVER (PARTITION BY party_id, child_id, effective_at)),
turn AS (
  SELECT * FROM state WINDOW pair AS (PARTITION BY party_id, child_id ORDER BY effective_at)
  QUALIFY held IS DISTINCT FROM lag(held) OVER pair)
SELECT party_id, child_id, effective_at AS valid_from,
       lead(effective_at) OVER (PARTITION BY party_id, child_id ORDER BY effective_at) AS valid_to,
       held AS relations_value
FROM turn QUALIFY held IS NOT NULL
"""


def holding_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validity periods (SCD Type 2) of each direct stake from the change feed."""
    return build_holding_periods(read_table(spark, data_dir, "relation_changes"))


OWNERSHIP_PERIODS_SQL = f"""
WITH RECURSIVE event AS (
  SELECT party_id, child_id, effective_at, change_id, change_kind
  FROM ({USABLE_CHANGES_SQL}) WHERE party_id <> child_id
  UNION ALL SELECT *, TIMESTAMPTZ '-infinity', 0, 'set' FROM ({LINKS_SQL})),
link AS MATERIALIZED (
  SELECT party_id, child_id, greatest(effective_at, TIMESTAMPTZ '{FEED_START}') AS since,
         lead(effective_at, 1, TIMESTAMPTZ 'infinity')
           OVER (PARTITION BY party_id, child_id ORDER BY effective_at, change_id) AS till
  FROM event QUALIFY change_kind = 'set' AND since < till),
route AS (
  SELECT *, [party_id, child_id] AS chain FROM link
  UNION ALL
  SELECT r.party_id, l.child_id, greatest(r.since, l.since), least(r.till, l.till),
         list_append(chain, l.child_id)
  FROM route r JOIN link l ON l.party_id = r.child_id
  WHERE r.since < l.till AND l.since < r.till AND NOT list_contains(chain, l.child_id)),
boundary AS (
  SELECT party_id, child_id, instant, sum(step) AS step
  FROM (SELECT party_id, child_id, unnest([since, till]) AS instant, unnest([1, -1]) AS step
        FROM route)
  GROUP BY ALL),
turn AS (
  SELECT *, sum(step) OVER (PARTITION BY party_id, child_id ORDER BY instant) AS routes
  FROM boundary QUALIFY (routes > 0) <> (routes - step > 0))
SELECT party_id, child_id, instant AS valid_from,
       nullif(lead(instant) OVER (PARTITION BY party_id, child_id ORDER BY instant),
              TIMESTAMPTZ 'infinity') AS valid_to
FROM turn QUALIFY routes > 0
"""


def ownership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each party was a direct or indirect owner of each company."""
    relations, changes = read_tables(spark, data_dir, "relations", "relation_changes")
    return build_reachability_periods(
        build_link_periods(relations, changes, FEED_START)
    )


def beneficial_owner_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each person owned more than 25% of a company."""
    relations, changes = read_tables(spark, data_dir, "relations", "relation_changes")
    stake_periods = build_stake_periods(relations, changes, FEED_START)
    return find_periods_above_threshold(
        stake_periods, read_table(spark, data_dir, "parties")
    )
