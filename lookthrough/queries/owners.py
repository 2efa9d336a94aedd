"""Queries for beneficial and ultimate owners, and for overlap between companies or holders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lookthrough.operators import closure, overlap, owners
from lookthrough.operators.accounts import (
    get_company_revenues,
    get_latest_accounts,
    compute_portfolio_revenue,
)
from lookthrough.operators.cascades import simulate_failure_cascades
from lookthrough.operators.closure import contributions
from lookthrough.operators.reliance import find_decisive_sales
from lookthrough.plans.joins import semi_join_ids
from lookthrough.queries.closure import (
    OWNERSHIP_CLOSURE_SQL,
    ownership_by_origin,
    ownership_closure,
)
from lookthrough.queries.stakes import (
    CLEAN_HOLDINGS_SQL,
    DIRECT_HOLDINGS_SQL,
    LINKS_SQL,
    direct_holdings,
    read_held_company_ids,
    read_distinct_links,
    read_stakes,
)
from lookthrough.sources.register import read_table, read_tables

FISCAL_YEAR = 2023

BENEFICIAL_OWNERS_SQL = f"""
SELECT child_id, party_id, total.relations_value AS total_share,
       coalesce(direct.relations_value, 0) AS direct_share,
       round(direct_share, 9) <= 0.25 AS is_hidden
FROM ({OWNERSHIP_CLOSURE_SQL}) total
JOIN parties USING (party_id) LEFT JOIN ({DIRECT_HOLDINGS_SQL}) direct USING (party_id, child_id)
WHERE party_kind = 'person' AND round(total.relations_value, 9) > 0.25
"""


def beneficial_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persons who own over 25% of a company, flagging those who hold at most 25% directly."""
    parties = read_table(spark, data_dir, "parties")
    return owners.persons_above(contributions(_below_persons(spark, data_dir)), parties)


def stake_sale_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the direct or downstream stakes whose sale alone ends a beneficial owner's status."""
    return find_decisive_sales(
        _below_persons(spark, data_dir), read_table(spark, data_dir, "parties")
    )


def failure_contagion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each company's failure and return the direct and indirect holders that also fail."""
    return simulate_failure_cascades(
        read_stakes(spark, data_dir), read_accounts(spark, data_dir)
    )


def _below_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read holdings, excluding non-person ultimate owners, which cannot affect a person's share."""
    persons = read_table(spark, data_dir, "parties").filter("party_kind = 'person'")
    holder_ids = persons.select("party_id").union(
        read_held_company_ids(spark, data_dir)
    )
    return semi_join_ids(direct_holdings(spark, data_dir), "party_id", holder_ids)


TOTALS_WITH_TOP_FLAG_SQL = f"""
WITH total AS MATERIALIZED ({OWNERSHIP_CLOSURE_SQL})
SELECT *, party_id NOT IN (SELECT child_id FROM total) AS is_top FROM total
"""
TOP_OWNERS_SQL = f"""
SELECT child_id,
       row_number() OVER (PARTITION BY child_id
                          ORDER BY round(relations_value, 9) DESC, party_id)::INT AS owner_rank,
       party_id, relations_value AS total_share
FROM ({TOTALS_WITH_TOP_FLAG_SQL}) WHERE is_top QUALIFY owner_rank <= 3
"""


def top_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest ultimate owners of each company."""
    shares = ownership_by_origin(spark, data_dir)
    return owners.largest_owners(
        owners.top_holder_totals(shares, read_held_company_ids(spark, data_dir))
    )


OWNERSHIP_TRANSPARENCY_SQL = f"""
SELECT child_id,
       sum(if(is_top AND party_kind = 'person', relations_value, 0)) AS person_share,
       sum(if(is_top AND party_kind = 'state', relations_value, 0)) AS state_share,
       sum(if(NOT is_top OR party_kind IN ('person', 'state'), 0, relations_value)) AS other_share,
       round(person_share + state_share, 9) < 0.75 AS is_opaque
FROM ({TOTALS_WITH_TOP_FLAG_SQL}) LEFT JOIN parties USING (party_id) GROUP BY child_id
"""


def ownership_transparency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each company traceable to persons or states; flag it if below 75%."""
    company_ids = read_held_company_ids(spark, data_dir)
    parties = read_table(spark, data_dir, "parties")
    return owners.traced_shares(
        ownership_by_origin(spark, data_dir), company_ids, parties
    )


LATEST_ACCOUNTS_SQL = f"""
SELECT * FROM annual_accounts WHERE fiscal_year = {FISCAL_YEAR}
QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY filed_on DESC, filing_id DESC) = 1
"""


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_accounts(
        read_table(spark, data_dir, "annual_accounts"), FISCAL_YEAR
    )


LOOK_THROUGH_REVENUE_SQL = f"""
SELECT total.party_id, count(*) AS company_count, count(revenue) AS valued_count,
       coalesce(sum(relations_value * revenue), 0) AS owned_revenue
FROM ({OWNERSHIP_CLOSURE_SQL}) total
LEFT JOIN ({LATEST_ACCOUNTS_SQL}) account ON account.party_id = total.child_id
GROUP BY total.party_id
"""


def look_through_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue attributable to each holder's direct and indirect shares."""
    relations = read_table(spark, data_dir, "relations")
    revenues = get_company_revenues(read_accounts(spark, data_dir))
    return compute_portfolio_revenue(
        closure.ownership_closure(relations, facts=revenues)
    )


LOCATED_PARTIES_SQL = (
    "SELECT * FROM parties JOIN jurisdictions USING (jurisdiction_code)"
)
FOREIGN_OWNERSHIP_ROLLUP_SQL = f"""
WITH located AS ({LOCATED_PARTIES_SQL}),
per_company AS (
  SELECT company.jurisdiction_code, company.sector,
         sum(if(is_top AND holder.jurisdiction_code <> company.jurisdiction_code,
                relations_value, 0)) AS share
  FROM ({TOTALS_WITH_TOP_FLAG_SQL}) total
  JOIN located company ON company.party_id = total.child_id
  LEFT JOIN located holder ON holder.party_id = total.party_id
  GROUP BY child_id, company.jurisdiction_code, company.sector)
SELECT CASE grouping(jurisdiction_code, sector)
       WHEN 0 THEN 'sector' WHEN 1 THEN 'jurisdiction' ELSE 'all' END AS grain,
       jurisdiction_code, sector, count(*) AS company_count,
       count(*) FILTER (round(share, 9) > 0.5) AS foreign_owned_count,
       avg(share) AS mean_foreign_share
FROM per_company GROUP BY ROLLUP (jurisdiction_code, sector) HAVING count(*) > 0
"""


def foreign_ownership_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ultimate foreign ownership by jurisdiction and sector, with subtotals."""
    party_jurisdictions = owners.located_parties(
        *read_tables(spark, data_dir, "parties", "jurisdictions")
    )
    company_ids = read_held_company_ids(spark, data_dir)
    return owners.foreign_rollup(
        ownership_by_origin(spark, data_dir), company_ids, party_jurisdictions
    )


RELATED_COMPANIES_SQL = f"""
WITH owner AS MATERIALIZED ({BENEFICIAL_OWNERS_SQL})
SELECT a.child_id AS company_a, b.child_id AS company_b, count(*) AS owner_count,
       sum(least(a.total_share, b.total_share)) AS common_share
FROM owner a JOIN owner b ON a.party_id = b.party_id AND a.child_id < b.child_id GROUP BY 1, 2
"""


def related_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of companies that are related parties through a common beneficial owner."""
    return overlap.find_commonly_owned_pairs(beneficial_owners(spark, data_dir))


CO_INVESTOR_PAIRS_SQL = f"""
WITH stake AS (SELECT * FROM ({CLEAN_HOLDINGS_SQL}) WHERE round(share, 9) >= 0.05)
SELECT a.party_id AS party_a, b.party_id AS party_b, count(*) AS company_count,
       count(*) FILTER (round(a.share + b.share, 9) > 0.5 AND round(a.share, 9) <= 0.5
                        AND round(b.share, 9) <= 0.5) AS joint_majority_count
FROM stake a JOIN stake b ON a.child_id = b.child_id AND a.party_id < b.party_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def co_investor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holder pairs that repeatedly co-invest at 5% or more each and may act in concert."""
    return overlap.find_co_investors(read_stakes(spark, data_dir))


SIMILAR_HOLDER_SETS_SQL = f"""
WITH sized AS (
  SELECT *, count(*) OVER (PARTITION BY child_id) AS size FROM ({LINKS_SQL}) QUALIFY size >= 3)
SELECT a.child_id AS company_a, b.child_id AS company_b, count(*) AS common_count,
       max(a.size + b.size) - count(*) AS union_count
FROM sized a JOIN sized b ON a.party_id = b.party_id AND a.child_id < b.child_id
GROUP BY 1, 2 HAVING 5 * common_count >= 3 * union_count
"""


def similar_holder_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair companies by Jaccard similarity of direct holders to find possible undeclared groups."""
    return overlap.find_similar_holder_sets(read_distinct_links(spark, data_dir))
