"""Ownership closure queries on raw, cleaned and merged stakes, with breakdowns of the totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lookthrough.jobs.stakes import merge_persons
from lookthrough.operators import closure, comparison, owners
from lookthrough.operators.changes import apply_stake_changes
from lookthrough.operators.circular import compute_self_ownership
from lookthrough.operators.stakes import as_holdings, clean_stakes, aggregate_holdings
from lookthrough.plans.scratch import new_scratch_path
from lookthrough.queries.stakes import (
    CLEAN_HOLDINGS_SQL,
    DIRECT_HOLDINGS_SQL,
    FINITE_SHARE_SQL,
    RELATION_CHANGES_MERGE_SQL,
    direct_holdings,
)
from lookthrough.sources.register import read_table, read_tables

# A recursive CTE sees only the previous iteration's rows, so each iteration emits the full state.
CONTRIBUTIONS_SQL = f"""
WITH RECURSIVE edge AS MATERIALIZED (
  SELECT party_id AS p, child_id AS c, count(*) AS n, sum({FINITE_SHARE_SQL}) AS w
  FROM ({{stakes}}) AS stake(party_id, child_id, relations_value)
  WHERE party_id <> child_id GROUP BY party_id, child_id),
state(k, v, t, o, arrival, x) AS (
  SELECT 1, p, c, p, 1, w FROM edge
  UNION ALL (
    WITH own AS (SELECT v, t, sum(x) AS x FROM state GROUP BY v, t),
    fresh AS (
      SELECT max(d.k) + 1 AS k, edge.p AS v, d.t, d.o, sum(d.x * own.x * edge.n) AS x
      FROM state d JOIN edge ON edge.c = d.v JOIN own ON own.v = edge.p AND own.t = edge.c
      WHERE d.arrival = d.k AND d.t <> edge.p
        AND NOT EXISTS (SELECT 1 FROM state s WHERE s.v = edge.p AND s.t = d.t AND s.o = d.o)
      GROUP BY edge.p, d.t, d.o)
    SELECT k + 1, v, t, o, arrival, x FROM state WHERE EXISTS (SELECT 1 FROM fresh)
    UNION ALL SELECT k, v, t, o, k, x FROM fresh))
SELECT v AS party_id, t AS child_id, o AS origin_id, arrival AS arrival_round, x AS relations_value
FROM state WHERE k = (SELECT max(k) FROM state)
"""
TOTALS_SQL = f"""
SELECT party_id, child_id, sum(relations_value) AS relations_value
FROM ({CONTRIBUTIONS_SQL}) GROUP BY party_id, child_id
"""
RAW_STAKES_SQL = "SELECT party_id, child_id, relations_value FROM relations"
OWNERSHIP_CLOSURE_SQL = TOTALS_SQL.format(stakes=RAW_STAKES_SQL)


def ownership_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holder's total direct and indirect share in every reachable company."""
    return closure.ownership_closure(read_table(spark, data_dir, "relations"))


OWNERSHIP_BY_ORIGIN_SQL = CONTRIBUTIONS_SQL.format(stakes=RAW_STAKES_SQL)


def ownership_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each total share by the direct shareholder through which it is held."""
    return closure.contributions(direct_holdings(spark, data_dir))


DIRECT_INDIRECT_SPLIT_SQL = f"""
SELECT party_id, child_id,
       sum(if(arrival_round = 1, relations_value, 0)) AS direct_share,
       sum(if(arrival_round > 1, relations_value, 0)) AS indirect_share,
       CASE WHEN max(arrival_round) = 1 THEN 'direct'
            WHEN min(arrival_round) > 1 THEN 'indirect' ELSE 'both' END AS held_how
FROM ({OWNERSHIP_BY_ORIGIN_SQL}) GROUP BY party_id, child_id
"""


def direct_indirect_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each total share into its direct and indirect components."""
    return owners.direct_and_indirect(ownership_by_origin(spark, data_dir))


DEDUPLICATED_CLOSURE_SQL = TOTALS_SQL.format(stakes=CLEAN_HOLDINGS_SQL)


def deduplicated_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total shares from cleaned stakes so duplicate or invalid rows do not inflate them."""
    stakes = clean_stakes(read_table(spark, data_dir, "relations"))
    return closure.compute_total_shares(as_holdings(stakes))


NORMAL_NAME_SQL = r"trim(regexp_replace(lower({name}), '[ \t]+', ' ', 'g'), ' ')"
MERGED_HOLDINGS_SQL = f"""
WITH person AS (
  SELECT party_id AS id,
         min(party_id) OVER (PARTITION BY born_on, jurisdiction_code,
                                          {NORMAL_NAME_SQL.format(name="party_name")}) AS survivor
  FROM parties
  WHERE party_kind = 'person' AND born_on IS NOT NULL
    AND jurisdiction_code IS NOT NULL AND party_name IS NOT NULL)
SELECT coalesce(holder.survivor, party_id), coalesce(held.survivor, child_id), sum(relations_value)
FROM ({DIRECT_HOLDINGS_SQL})
LEFT JOIN person holder ON holder.id = party_id LEFT JOIN person held ON held.id = child_id
GROUP BY 1, 2
"""
MERGED_PARTY_CLOSURE_SQL = TOTALS_SQL.format(stakes=MERGED_HOLDINGS_SQL)


def merged_party_closure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute totals after merging duplicate persons; write their IDs to ``out_dir/merged_ids``."""
    out_dir = out_dir or new_scratch_path(spark, "identity")
    parties = read_table(spark, data_dir, "parties")
    holdings = merge_persons(
        direct_holdings(spark, data_dir), parties, f"{out_dir}/merged_ids"
    )
    return closure.compute_total_shares(holdings)


CLOSURE_AFTER_CHANGES_SQL = TOTALS_SQL.format(stakes=RELATION_CHANGES_MERGE_SQL)
CLOSURE_DIFF_REPORT_SQL = f"""
SELECT party_id, child_id,
       CASE WHEN old_share IS NULL THEN 'added'
            WHEN new_share IS NULL THEN 'removed' ELSE 'changed' END AS difference,
       old_share, new_share
FROM (SELECT party_id, child_id,
             round(before.relations_value::DECIMAL(38, 9), 2)::DOUBLE AS old_share,
             round(after.relations_value::DECIMAL(38, 9), 2)::DOUBLE AS new_share
      FROM ({OWNERSHIP_CLOSURE_SQL}) AS before
      FULL JOIN ({CLOSURE_AFTER_CHANGES_SQL}) AS after USING (party_id, child_id))
WHERE old_share IS DISTINCT FROM new_share
"""


def closure_diff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals added, removed or changed by the change feed, compared to two decimals."""
    relations, changes = read_tables(spark, data_dir, "relations", "relation_changes")
    updated_holdings = aggregate_holdings(apply_stake_changes(relations, changes))
    return comparison.reported_differences(
        aggregate_holdings(relations), updated_holdings
    )


CIRCULAR_SELF_OWNERSHIP_SQL = f"""
SELECT party_id, sum(treasury) AS treasury_share, sum(circular) AS circular_share
FROM (SELECT party_id, {FINITE_SHARE_SQL} AS treasury, 0 AS circular
      FROM relations WHERE party_id = child_id
      UNION ALL
      SELECT total.party_id, 0, total.relations_value * back.relations_value
      FROM ({OWNERSHIP_CLOSURE_SQL}) total JOIN ({DIRECT_HOLDINGS_SQL}) back
        ON back.party_id = total.child_id AND back.child_id = total.party_id)
GROUP BY party_id
"""


def circular_self_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's treasury and circular self-ownership, which the closure excludes."""
    return compute_self_ownership(read_table(spark, data_dir, "relations"))
