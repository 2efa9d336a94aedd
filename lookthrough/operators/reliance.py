"""Impact analysis: how suspect stakes and simulated sales affect ownership totals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.functions.shares import (
    round_for_comparison,
    is_valid_share,
    rounding_lower_bound,
)
from lookthrough.operators import ancestry, blocks
from lookthrough.operators.closure import (
    HOLDING,
    TOTALS,
    stepwise_totals,
    compute_total_shares,
)
from lookthrough.operators.owners import BENEFICIAL_SHARE, held_by_persons
from lookthrough.operators.stakes import PAIR
from lookthrough.plans.joins import (
    semi_join_ids,
    flag_matching_ids,
    prepare_for_skew_join,
    tiled_join,
)
from lookthrough.plans.scratch import materialize

STAKE_KEYS = ["holder_id", "company_id"]
SALE_KEYS = ["seller_id", "sold_id"]
SALES_SCHEMA = (
    "party_id bigint, child_id bigint, seller_id bigint, sold_id bigint, "
    "total_share double, remaining_share double"
)
# Each link upstream of a company may need a scenario with the transitive closure of all the others.
SALES_COST_EXPR = "(links + 1d) * (stakes + pow(links, 2))"


def audit_totals(holdings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all totals with their quarantine ``reason``, if any, and the stakes to repair.

    A stake is suspect if it is reported more than once or has an invalid share. The reason is
    ``impossible`` for totals outside [0, 1], otherwise ``doubtful_stake`` if a suspect stake lies
    between the holder and the company. For each suspect stake, ``total_count`` and
    ``impossible_count`` count the totals that depend on it.
    """
    is_suspect = (F.col("row_count") > 1) | ~is_valid_share("relations_value")
    stakes = holdings.select(*HOLDING, is_suspect.alias("is_marked"))
    schema = f"{TOTALS}, is_tainted boolean, holder_id bigint, company_id bigint"
    traced_totals = materialize(
        ancestry.per_company(
            stakes, blocks.totals_on_marked, _trace_marked_stakes_stepwise, schema
        )
    ).withColumn(
        "is_impossible", ~round_for_comparison("relations_value").between(0, 1)
    )
    reason_expr = "CASE WHEN is_impossible THEN 'impossible' WHEN is_tainted THEN 'doubtful_stake' END"
    audited_totals = traced_totals.filter("holder_id IS NULL").withColumn(
        "reason", F.expr(reason_expr)
    )
    dependencies = traced_totals.filter("holder_id IS NOT NULL")
    stakes_to_repair = dependencies.groupBy(STAKE_KEYS).agg(
        F.count("*"), F.count_if("is_impossible")
    )
    return (
        audited_totals.select(*PAIR, "relations_value", "reason"),
        stakes_to_repair.toDF(*PAIR, "total_count", "impossible_count"),
    )


def _trace_marked_stakes_stepwise(holdings: DataFrame) -> DataFrame:
    """Trace each total to the marked stakes it depends on, using joins.

    Each total gets one row with null stake keys, plus one row per marked stake it depends on.
    """
    holdings = materialize(holdings)
    totals = materialize(stepwise_totals(holdings))
    marked_pairs = (
        holdings.filter("is_marked").select(*PAIR, *PAIR).toDF(*STAKE_KEYS, *PAIR)
    )
    dependencies = materialize(
        _extend_pairs(
            materialize(_extend_pairs(marked_pairs, "party_id", totals)),
            "child_id",
            totals,
        )
        .join(totals, PAIR)
        .withColumn("is_tainted", F.lit(True))
    )
    tainted_pairs = dependencies.select(*PAIR, "is_tainted").distinct()
    return totals.join(tainted_pairs, PAIR, "left").unionByName(
        dependencies, allowMissingColumns=True
    )


def find_decisive_sales(
    holdings: DataFrame, parties: DataFrame, threshold: float = BENEFICIAL_SHARE
) -> DataFrame:
    """Find stakes whose sale alone takes a person's total from above ``threshold`` to at most that.

    A total depends only on the stakes between its holder and company, so each of those gets a
    leave-one-out scenario. Scenarios run within one task if the company's ancestor subgraph fits.
    """
    persons = parties.filter("party_kind = 'person'").select("party_id")
    sales = ancestry.per_company(
        flag_matching_ids(holdings.select(HOLDING), "party_id", persons),
        partial(
            blocks.sales,
            floor=rounding_lower_bound(threshold),
            budget=ancestry.BLOCK_WORK,
        ),
        partial(_simulate_sales_stepwise, parties=parties, threshold=threshold),
        SALES_SCHEMA,
        below="is_marked",
        work=SALES_COST_EXPR,
    )
    return (
        sales.filter(round_for_comparison("total_share") > threshold)
        .filter(round_for_comparison("remaining_share") <= threshold)
        .select("child_id", "party_id", *SALE_KEYS, "total_share", "remaining_share")
    )


def _simulate_sales_stepwise(
    holdings: DataFrame, parties: DataFrame, threshold: float
) -> DataFrame:
    """Compute the share remaining after each sale, using joins.

    If a pair is connected by a single path, selling any stake on it leaves a share of zero.
    Otherwise each stake gets a scenario made of the other stakes that contribute to the same
    totals. All scenarios are evaluated in one transitive closure.
    """
    holdings = materialize(holdings.select(HOLDING))
    totals = materialize(stepwise_totals(holdings))
    above_threshold = totals.filter(round_for_comparison("relations_value") > threshold)
    person_totals = materialize(
        held_by_persons(above_threshold, parties).toDF(*PAIR, "total_share")
    )
    path_stakes = find_stakes_between(person_totals.select(PAIR), holdings, totals)
    is_chain_expr = "count(1) = count(DISTINCT sold_id) AND NOT some(sold_id = party_id) AS is_chain"
    chain_flags = path_stakes.groupBy(PAIR).agg(F.expr(is_chain_expr))
    sales = materialize(
        path_stakes.join(
            prepare_for_skew_join(person_totals.join(chain_flags, PAIR)), PAIR
        )
    )

    multipath_sales = sales.filter("NOT is_chain").select(*PAIR, *SALE_KEYS)
    unsold_stakes = (
        tiled_join(
            multipath_sales,
            multipath_sales.toDF(*PAIR, "holder_id", "company_id"),
            PAIR,
        )
        .filter("holder_id <> seller_id OR company_id <> sold_id")
        .selectExpr(*SALE_KEYS, "holder_id AS party_id", "company_id AS child_id")
        .distinct()
    )
    remaining_totals = compute_total_shares(
        unsold_stakes.join(holdings, PAIR), by=SALE_KEYS
    )
    return (
        sales.join(remaining_totals, [*SALE_KEYS, *PAIR], "left")
        .withColumn("remaining_share", F.expr("coalesce(relations_value, 0)"))
        .select(*PAIR, *SALE_KEYS, "total_share", "remaining_share")
    )


def find_stakes_between(
    pairs: DataFrame, holdings: DataFrame, totals: DataFrame
) -> DataFrame:
    """Add ``(seller_id, sold_id)`` for each stake on any walk from a pair's holder to its company.

    The search runs upstream from the company and skips the many root holders, which have no
    owners and so cannot be intermediate nodes.
    """
    owned_ids = holdings.select("child_id")
    non_root_totals, non_root_stakes = (
        materialize(semi_join_ids(df.select(PAIR), "party_id", owned_ids))
        for df in (totals, holdings)
    )
    intermediate_nodes = tiled_join(
        pairs, non_root_totals.toDF("sold_id", "child_id"), ["child_id"]
    ).join(
        totals.select(PAIR).toDF("party_id", "sold_id"),
        ["party_id", "sold_id"],
        "left_semi",
    )
    endpoints = pairs.selectExpr(*PAIR, "explode(array(party_id, child_id)) AS sold_id")
    nodes = materialize(endpoints.unionByName(intermediate_nodes))
    direct_stakes = nodes.withColumn("seller_id", F.col("party_id")).join(
        holdings.select(PAIR).toDF(*SALE_KEYS), SALE_KEYS, "left_semi"
    )
    indirect_stakes = (
        tiled_join(nodes, non_root_stakes.toDF(*SALE_KEYS), ["sold_id"])
        .filter("seller_id <> party_id")
        .join(nodes.toDF(*PAIR, "seller_id"), [*PAIR, "seller_id"], "left_semi")
    )
    return materialize(direct_stakes.unionByName(indirect_stakes))


def _extend_pairs(pairs: DataFrame, endpoint_col: str, totals: DataFrame) -> DataFrame:
    """Return ``pairs`` plus copies with ``endpoint_col`` extended through the transitive closure.

    ``party_id`` is replaced by each of its ancestors, or ``child_id`` by each of its descendants.
    """
    (opposite_col,) = (name for name in PAIR if name != endpoint_col)
    reachable = totals.selectExpr(
        f"{opposite_col} AS {endpoint_col}", f"{endpoint_col} AS beyond"
    )
    extended_pairs = tiled_join(pairs, reachable, [endpoint_col]).withColumn(
        endpoint_col, F.col("beyond")
    )
    return pairs.union(extended_pairs.select(pairs.columns))
