"""Look-through aggregation of company accounts by ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.operators.ancestry import with_facts


def get_latest_accounts(
    filings: DataFrame, fiscal_year: int | None = None
) -> DataFrame:
    """Return ``(party_id, equity, revenue, employees)`` from each party's latest filing.

    Uses the latest restatement for ``fiscal_year``, defaulting to the party's latest filed year.
    """
    if fiscal_year is not None:
        filings = filings.filter(F.col("fiscal_year") == fiscal_year)
    metrics = F.struct("equity", "revenue", "employees")
    latest_metrics = F.max_by(
        metrics, F.struct("fiscal_year", "filed_on", "filing_id")
    ).alias("last")
    filings_by_party = filings.filter("party_id IS NOT NULL").groupBy("party_id")
    return filings_by_party.agg(latest_metrics).select("party_id", "last.*")


def get_company_revenues(accounts: DataFrame) -> DataFrame:
    """Return ``(child_id, revenue)`` for use as ``facts`` in the transitive closure."""
    return accounts.selectExpr("party_id AS child_id", "revenue")


def compute_portfolio_revenue(
    totals: DataFrame, accounts: DataFrame | None = None
) -> DataFrame:
    """Return ``(party_id, company_count, valued_count, owned_revenue)`` for each holder.

    If ``totals`` was computed with ``get_company_revenues``, omit ``accounts`` to skip the join.
    """
    return (
        with_facts(totals, None if accounts is None else get_company_revenues(accounts))
        .groupBy("party_id")
        .agg(
            F.count("*").alias("company_count"),
            F.count("revenue").alias("valued_count"),
            F.expr("coalesce(sum(relations_value * revenue), 0) AS owned_revenue"),
        )
    )


def consolidate_group_accounts(chains: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate the accounts of each ultimate parent and all its subsidiaries.

    Revenue and employees are summed in full; equity is weighted by the parent's ``chain_share``.
    """
    subsidiaries = chains.filter("ultimate_parent_id IS NOT NULL").selectExpr(
        "ultimate_parent_id", "child_id AS party_id", "chain_share"
    )
    parents = subsidiaries.select("ultimate_parent_id").distinct()
    return (
        subsidiaries.union(
            parents.selectExpr("ultimate_parent_id", "ultimate_parent_id", "1d")
        )
        .join(accounts.withColumn("has_filed", F.lit(True)), "party_id", "left")
        .groupBy("ultimate_parent_id")
        .agg(
            F.count("*").alias("member_count"),
            F.count("has_filed").alias("filer_count"),
            F.expr("coalesce(sum(revenue), 0) AS revenue"),
            F.expr("coalesce(sum(employees), 0) AS employees"),
            F.expr("coalesce(sum(equity * chain_share), 0) AS owned_equity"),
        )
    )
