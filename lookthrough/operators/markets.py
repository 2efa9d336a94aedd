"""Ownership aggregations by market and jurisdiction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.plans.joins import prefilter_by_bloom, prepare_for_skew_join
from lookthrough.plans.scratch import materialize

MARKET_KEYS = ["jurisdiction_code", "sector"]


def compute_common_ownership(
    top_totals: DataFrame, parties: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute concentration and common ownership indices for each market.

    Returns ``(jurisdiction_code, sector, company_count, revenue_index, common_owner_index)``.

    ``revenue_index`` is the Herfindahl-Hirschman index (HHI) of a market's revenue shares r.
    ``common_owner_index`` is the modified HHI delta (O'Brien and Salop, 2000): the sum of
    r(j) r(k) b(i,j) b(i,k) / h(j) over owners i and competitors j and k, where b are the ownership
    shares and h(j) is the sum of their squares in j. For each owner this factors into a product
    of two sums minus the j = k terms, which avoids a self-join of competitors.
    """
    revenues = accounts.filter("revenue > 0").selectExpr(
        "party_id", "double(revenue) AS revenue"
    )
    competitors = materialize(
        parties.dropna(subset=MARKET_KEYS)
        .join(revenues, "party_id")
        .selectExpr("party_id AS child_id", *MARKET_KEYS, "revenue")
    )
    shares = top_totals.withColumnRenamed("relations_value", "share")
    stakes = materialize(prefilter_by_bloom(shares, competitors, ["child_id"]))
    squared_share_sums = stakes.groupBy("child_id").agg(
        F.expr("sum(share * share) AS squares")
    )
    overlaps = (
        stakes.join(
            prepare_for_skew_join(squared_share_sums.join(competitors, "child_id")),
            "child_id",
        )
        .withColumn("owned", F.expr("share * revenue"))
        .withColumn("steered", F.try_divide("owned", "squares"))
        .groupBy(*MARKET_KEYS, "party_id")
        .agg(F.expr("sum(owned) * sum(steered) - sum(owned * steered) AS overlap"))
    )
    return (
        competitors.unionByName(overlaps, allowMissingColumns=True)
        .groupBy(MARKET_KEYS)
        .agg(
            F.count("revenue").alias("company_count"),
            F.expr("sum(revenue * revenue) / pow(sum(revenue), 2) AS revenue_index"),
            F.expr(
                "greatest(sum(overlap), 0) / pow(sum(revenue), 2) AS common_owner_index"
            ),
        )
    )


def compute_investor_flows(
    chains: DataFrame, parties: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Aggregate cross-border majority ownership by jurisdiction.

    Returns ``(host_code, parent_code, ultimate_code, company_count, owned_equity)``.

    Groups by the jurisdictions of the company, its parent and its ultimate parent, excluding
    companies where all three match. A null code means the jurisdiction is unknown.
    """
    jurisdiction_cols = {
        "child_id": "host_code",
        "parent_id": "parent_code",
        "ultimate_parent_id": "ultimate_code",
    }
    equities = accounts.selectExpr("party_id AS child_id", "equity")
    subsidiaries = chains.filter("ultimate_parent_id IS NOT NULL").join(
        equities, "child_id", "left"
    )
    for id_col, code_col in jurisdiction_cols.items():
        jurisdictions = parties.selectExpr(
            f"party_id AS {id_col}", f"jurisdiction_code AS {code_col}"
        )
        subsidiaries = subsidiaries.join(jurisdictions, id_col, "left")
    return (
        subsidiaries.filter(
            "NOT (host_code <=> parent_code AND host_code <=> ultimate_code)"
        )
        .groupBy(*jurisdiction_cols.values())
        .agg(
            F.count("*").alias("company_count"),
            F.expr("coalesce(sum(equity * chain_share), 0) AS owned_equity"),
        )
    )
