"""Ownership concentration by company and market, and cross-border investment flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lookthrough.operators import markets, owners
from lookthrough.operators.economic import compute_integrated_shares
from lookthrough.plans.scratch import materialize
from lookthrough.queries.control import ULTIMATE_PARENTS_SQL, ultimate_parents
from lookthrough.queries.owners import LATEST_ACCOUNTS_SQL, read_accounts
from lookthrough.queries.stakes import read_stakes
from lookthrough.sources.register import read_table


def ownership_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's ownership concentration for both direct and ultimate owners."""
    stakes = materialize(read_stakes(spark, data_dir))
    return owners.concentration(stakes, _top_totals(stakes, is_stored=True))


def market_common_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market concentration and the increase due to common ownership of competitors."""
    ultimate_shares = _top_totals(read_stakes(spark, data_dir))
    parties = read_table(spark, data_dir, "parties")
    return markets.compute_common_ownership(
        ultimate_shares, parties, read_accounts(spark, data_dir)
    )


ULTIMATE_INVESTOR_FLOWS_SQL = f"""
SELECT host.jurisdiction_code AS host_code, parent.jurisdiction_code AS parent_code,
       top.jurisdiction_code AS ultimate_code, count(*) AS company_count,
       coalesce(sum(equity * chain_share), 0) AS owned_equity
FROM ({ULTIMATE_PARENTS_SQL})
LEFT JOIN parties host ON host.party_id = child_id
LEFT JOIN parties parent ON parent.party_id = parent_id
LEFT JOIN parties top ON top.party_id = ultimate_parent_id
LEFT JOIN ({LATEST_ACCOUNTS_SQL}) account ON account.party_id = child_id
WHERE hops IS NOT NULL
  AND (host_code IS DISTINCT FROM parent_code OR host_code IS DISTINCT FROM ultimate_code)
GROUP BY 1, 2, 3
"""


def ultimate_investor_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cross-border investment by host, direct parent and ultimate parent jurisdiction."""
    parties = read_table(spark, data_dir, "parties")
    accounts = read_accounts(spark, data_dir)
    return markets.compute_investor_flows(
        ultimate_parents(spark, data_dir), parties, accounts
    )


def _top_totals(stakes: DataFrame, is_stored: bool = False) -> DataFrame:
    """Sum the shares of ultimate owners (holders with no owner) over paths of any length."""
    shares = compute_integrated_shares(stakes, top_only=True, is_stored=is_stored)
    return shares.withColumnRenamed("share", "relations_value")
