"""Corporate control queries: majority chains, corporate groups and voting rights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookthrough.operators.accounts import consolidate_group_accounts
from lookthrough.operators.chains import find_widest_chains
from lookthrough.operators.changes import apply_stake_changes
from lookthrough.operators.comparison import (
    new_ultimate_parents,
    reported_majorities,
    votes_beyond_capital,
)
from lookthrough.operators.control import compute_pooled_control
from lookthrough.operators.hierarchy import majority_chains
from lookthrough.operators.stakes import as_holdings, sum_votes_by_pair
from lookthrough.operators.voting_power import compute_swing_probabilities
from lookthrough.queries.chains import SIMPLE_CHAINS_SQL
from lookthrough.queries.closure import DEDUPLICATED_CLOSURE_SQL, TOTALS_SQL
from lookthrough.queries.owners import LATEST_ACCOUNTS_SQL, read_accounts
from lookthrough.queries.stakes import CLEAN_HOLDINGS_SQL, read_stakes
from lookthrough.sources.register import read_table, read_tables

VOTING_NAMES = {"party_id": "holder_no", "child_id": "company_no"}

MAJORITY_STAKES_SQL = (
    f"SELECT * FROM ({CLEAN_HOLDINGS_SQL}) WHERE round(share, 9) > 0.5"
)
ULTIMATE_PARENTS_SQL = f"""
WITH parent AS MATERIALIZED ({MAJORITY_STAKES_SQL}),
from_top AS (
  SELECT * FROM ({SIMPLE_CHAINS_SQL.format(stakes="SELECT * FROM parent")})
  WHERE party_id NOT IN (SELECT child_id FROM parent))
SELECT child_id, parent.party_id AS parent_id, from_top.party_id AS ultimate_parent_id, hops,
       list_product(shares) AS chain_share
FROM parent LEFT JOIN from_top USING (child_id)
"""


def ultimate_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ultimate parent of each majority-owned company by following majority stakes."""
    return majority_chains(read_stakes(spark, data_dir))


def change_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies whose ultimate parent the change feed alters, directly or indirectly."""
    relations, changes = read_tables(spark, data_dir, "relations", "relation_changes")
    baseline = relations.withColumn("effective_at", F.lit(None).cast("timestamp"))
    snapshots = baseline, apply_stake_changes(baseline, changes)
    return new_ultimate_parents(
        *(majority_chains(reported_majorities(df)) for df in snapshots)
    )


GROUP_CONSOLIDATION_SQL = f"""
WITH subsidiary AS MATERIALIZED (SELECT * FROM ({ULTIMATE_PARENTS_SQL}) WHERE hops IS NOT NULL),
member AS (
  SELECT ultimate_parent_id, child_id AS party_id, chain_share FROM subsidiary
  UNION SELECT ultimate_parent_id, ultimate_parent_id, 1 FROM subsidiary)
SELECT ultimate_parent_id, count(*) AS member_count, count(filing_id) AS filer_count,
       coalesce(sum(revenue), 0)::BIGINT AS revenue,
       coalesce(sum(employees), 0)::BIGINT AS employees,
       coalesce(sum(equity * chain_share), 0) AS owned_equity
FROM member LEFT JOIN ({LATEST_ACCOUNTS_SQL}) USING (party_id) GROUP BY ultimate_parent_id
"""


def group_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the accounts of each corporate group by ultimate parent."""
    return consolidate_group_accounts(
        ultimate_parents(spark, data_dir), read_accounts(spark, data_dir)
    )


PAIR_VOTES_SQL = """
SELECT holder_no, company_no, sum(vote_share)::DECIMAL(19, 6) AS votes
FROM (SELECT DISTINCT * FROM voting_rights WHERE holder_no <> company_no AND vote_share > 0)
GROUP BY holder_no, company_no
"""
JOINT_CONTROL_SQL = f"""
WITH RECURSIVE vote AS MATERIALIZED ({PAIR_VOTES_SQL}),
control(k, holder_no, company_no, pooled, own) AS (
  SELECT 1, holder_no, company_no, votes, votes FROM vote WHERE votes > 0.5
  UNION ALL (
    WITH wider AS (
      SELECT holder_no, company_no, sum(votes) AS pooled, sum(own) AS own
      FROM (SELECT *, votes AS own FROM vote
            UNION ALL
            SELECT c.holder_no, v.company_no, v.votes, 0
            FROM control c JOIN vote v ON v.holder_no = c.company_no)
      WHERE holder_no <> company_no GROUP BY holder_no, company_no HAVING sum(votes) > 0.5)
    SELECT (SELECT max(k) + 1 FROM control), * FROM wider
    WHERE (SELECT sum(pooled) FROM wider) > (SELECT sum(pooled) FROM control)))
SELECT holder_no, company_no, pooled AS controlled_votes, own > 0.5 AS is_direct
FROM control WHERE k = (SELECT max(k) FROM control)
"""


def joint_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find controlling holders, counting in full the votes of companies they already control."""
    return compute_pooled_control(_votes(spark, data_dir)).withColumnsRenamed(
        VOTING_NAMES
    )


WEAKEST_LINK_CONTROL_SQL = f"""
SELECT party_id AS holder_no, child_id AS company_no, max(list_min(shares)) AS control_share
FROM ({SIMPLE_CHAINS_SQL.format(stakes=PAIR_VOTES_SQL)}) GROUP BY party_id, child_id
"""


def weakest_link_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control rights as the minimum voting stake on a chain, maximised over all chains."""
    control_rights = find_widest_chains(_votes(spark, data_dir))
    return control_rights.withColumnsRenamed({**VOTING_NAMES, "votes": "control_share"})


VOTE_TOTALS_SQL = TOTALS_SQL.format(
    stakes=f"SELECT holder_no, company_no, votes::DOUBLE FROM ({PAIR_VOTES_SQL})"
)
VOTING_CAPITAL_GAP_SQL = f"""
SELECT party_id, child_id, vote.relations_value AS vote_total,
       coalesce(capital.relations_value, 0) AS capital_total
FROM ({VOTE_TOTALS_SQL}) vote
LEFT JOIN ({DEDUPLICATED_CLOSURE_SQL}) capital USING (party_id, child_id)
WHERE round(vote_total - capital_total, 9) > 0.1
"""


def voting_capital_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holders whose total vote share in a company exceeds their capital share by over 0.1."""
    votes = as_holdings(_votes(spark, data_dir), "votes")
    return votes_beyond_capital(votes, as_holdings(read_stakes(spark, data_dir)))


def voting_power_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shareholder's swing vote probability to detect control without a majority."""
    voting_power = compute_swing_probabilities(
        _votes(spark, data_dir)
    ).withColumnsRenamed(VOTING_NAMES)
    return voting_power.selectExpr("company_no", "holder_no", "power AS power_estimate")


def _votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sum_votes_by_pair(read_table(spark, data_dir, "voting_rights"))
