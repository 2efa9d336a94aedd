"""Find pairs of parties that have owners or holdings in common."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookthrough.functions.shares import round_for_comparison
from lookthrough.operators.hierarchy import MAJORITY
from lookthrough.operators.stakes import PAIR
from lookthrough.plans.joins import prepare_for_skew_join, tiled_join
from lookthrough.plans.scratch import materialize
from lookthrough.plans.windows import OrderedGroups


def find_commonly_owned_pairs(owners: DataFrame) -> DataFrame:
    """Return ``(company_a, company_b, owner_count, common_share)`` for companies sharing an owner.

    Every such pair is in the result, so there are no candidates to prune. The tiled join handles
    skew from owners of many companies.
    """
    owners = materialize(owners.select(*PAIR, "total_share"))
    pairs = tiled_join(
        owners.toDF("party_id", "company_a", "share_a"),
        owners.toDF("party_id", "company_b", "share_b"),
        ["party_id"],
    )
    return (
        pairs.filter("company_a < company_b")
        .groupBy("company_a", "company_b")
        .agg(
            F.count("*").alias("owner_count"),
            F.sum(F.least("share_a", "share_b")).alias("common_share"),
        )
    )


def find_co_investors(
    stakes: DataFrame, min_share: float = 0.05, min_companies: int = 2
) -> DataFrame:
    """Return ``(party_a, party_b, company_count, joint_majority_count)`` for co-investor pairs.

    Cleaned stakes sum to at most 1, so a company has at most 1 / ``min_share`` significant
    holders, and the self-join stays linear in the number of stakes.
    """
    significant_stakes = materialize(
        stakes.filter(round_for_comparison("share") >= min_share).select(*PAIR, "share")
    )
    is_joint_majority = (
        round_for_comparison(F.col("share_a") + F.col("share_b")) > MAJORITY
    ) & (round_for_comparison(F.greatest("share_a", "share_b")) <= MAJORITY)
    return (
        significant_stakes.toDF("party_a", "child_id", "share_a")
        .join(significant_stakes.toDF("party_b", "child_id", "share_b"), "child_id")
        .filter("party_a < party_b")
        .groupBy("party_a", "party_b")
        .agg(
            F.count("*").alias("company_count"),
            F.count_if(is_joint_majority).alias("joint_majority_count"),
        )
        .filter(F.col("company_count") >= min_companies)
    )


def find_similar_holder_sets(
    links: DataFrame, min_similarity: Fraction = Fraction(3, 5), min_holders: int = 3
) -> DataFrame:
    """Find company pairs whose holder sets have a Jaccard similarity of ``min_similarity`` or more.

    Returns ``(company_a, company_b, common_count, union_count)``.

    Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): with holders sorted by ascending
    frequency, the prefixes of two similar companies must overlap. There are no false negatives,
    and a custodian that holds every company sorts last, so it generates almost no candidates.
    """
    ranked_links = materialize(
        _rank_holders_by_frequency(materialize(links), min_holders)
    )

    def select_prefix(min_overlap: Fraction, side: str) -> DataFrame:
        remaining_holders = F.col("size") - F.col("rarer_holders")
        prefix_links = ranked_links.filter(
            _meets_min_ratio(remaining_holders, min_overlap, F.col("size"))
        )
        return prefix_links.selectExpr(
            "party_id", f"child_id AS {side}_id", f"size AS {side}_size"
        )

    small_prefixes = select_prefix(2 * min_similarity / (1 + min_similarity), "small")
    candidates = (
        tiled_join(small_prefixes, select_prefix(min_similarity, "large"), ["party_id"])
        .filter(
            "small_size < large_size OR small_size = large_size AND small_id < large_id"
        )
        .filter(
            _meets_min_ratio(F.col("small_size"), min_similarity, F.col("large_size"))
        )
        .selectExpr("small_id", "large_id", "small_size + large_size AS sizes")
        .distinct()
    )
    return (
        candidates.join(
            ranked_links.selectExpr("party_id", "child_id AS small_id"), "small_id"
        )
        .join(
            ranked_links.selectExpr("party_id", "child_id AS large_id"),
            ["party_id", "large_id"],
        )
        .groupBy("small_id", "large_id", "sizes")
        .count()
        .selectExpr(
            "least(small_id, large_id) AS company_a",
            "greatest(small_id, large_id) AS company_b",
            "count AS common_count",
            "sizes - count AS union_count",
        )
        .filter(
            _meets_min_ratio(
                F.col("common_count"), min_similarity, F.col("union_count")
            )
        )
    )


def _rank_holders_by_frequency(links: DataFrame, min_holders: int) -> DataFrame:
    """Rank each company's holders by ascending number of stakes.

    Adds the company's holder count (``size``) and the holder's zero-based rank (``rarer_holders``).
    Single-stake holders rank first and cannot be shared with another company, so they count
    towards both columns but their rows are dropped.
    """
    stake_counts = links.groupBy("party_id").agg(F.count("*").alias("stakes"))
    links_with_counts = materialize(
        links.join(prepare_for_skew_join(stake_counts), "party_id")
    )
    holder_counts = links_with_counts.groupBy("child_id").agg(
        F.count("*").alias("size"),
        F.count_if(F.col("stakes") == 1).alias("lone_holders"),
    )
    shared_holder_links = links_with_counts.filter("stakes > 1").join(
        prepare_for_skew_join(holder_counts.filter(F.col("size") >= min_holders)),
        "child_id",
    )
    window = OrderedGroups(shared_holder_links, ["child_id"], ["stakes", "party_id"])
    return window.before(window.rows, "earlier", F.sum, F.lit(1)).selectExpr(
        *PAIR, "size", "lone_holders + coalesce(earlier, 0) AS rarer_holders"
    )


def _meets_min_ratio(count: Column, min_ratio: Fraction, total: Column) -> Column:
    """Check ``count >= min_ratio * total`` using integer arithmetic."""
    return count * min_ratio.denominator >= total * min_ratio.numerator
