"""Transform raw ownership reports into the three direct-stake views used by other operators.

* **links** ``(party_id, child_id)``: distinct holder-company pairs, regardless of share.
* **holdings** ``(party_id, child_id, row_count, relations_value)``: all reports, summed per pair.
* **clean stakes** ``(party_id, child_id, share)``: the latest valid stake per pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookthrough.functions.names import quoted
from lookthrough.functions.shares import finite_or_zero, is_valid_share
from lookthrough.plans.joins import prepare_for_skew_join

PAIR = ["party_id", "child_id"]
CROWD_REPORTS = 50_000
PROBES_PER_CROWD = 100


class StakeColumns(NamedTuple):
    """Source column names for the holder, the held company and the share."""

    parent: str = "party_id"
    child: str = "child_id"
    relation: str = "relations_value"


STANDARD_COLUMNS = StakeColumns()


def standardize_stake_columns(
    source: DataFrame, columns: StakeColumns = STANDARD_COLUMNS
) -> DataFrame:
    """Select the three stake columns and convert them to the standard names and types."""
    parent, child, relation = (F.col(quoted(name)) for name in columns)
    return source.select(
        parent.cast("bigint").alias("party_id"),
        child.cast("bigint").alias("child_id"),
        relation.cast("double").alias("relations_value"),
    )


def filter_valid_pairs(relations: DataFrame) -> DataFrame:
    """Drop self-holdings and rows with a null id."""
    return relations.filter("party_id <> child_id")


def get_distinct_links(relations: DataFrame) -> DataFrame:
    return filter_valid_pairs(relations).select(PAIR).distinct()


def reverse_links(links: DataFrame) -> DataFrame:
    """Reverse the links, for traversal from companies to their holders."""
    return links.selectExpr("child_id AS party_id", "party_id AS child_id")


def get_linked_parties(links: DataFrame) -> DataFrame:
    """Return the distinct ids on either side of a link as ``node_id``."""
    return links.selectExpr("explode(array(party_id, child_id)) AS node_id").distinct()


def compute_degrees(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each party's out- and in-degree as ``(*by, node_id, held_count, holder_count)``."""
    return (
        links.selectExpr(
            *by, "posexplode(array(party_id, child_id)) AS (side, node_id)"
        )
        .groupBy(*by, "node_id")
        .agg(
            F.expr("count_if(side = 0) AS held_count"),
            F.expr("count_if(side = 1) AS holder_count"),
        )
    )


def find_intermediaries(links: DataFrame) -> DataFrame:
    """Return the ``node_id`` of each party with both incoming and outgoing links."""
    return (
        compute_degrees(links)
        .filter("held_count > 0 AND holder_count > 0")
        .select("node_id")
    )


def get_intermediary_links(links: DataFrame) -> DataFrame:
    """Return the links whose endpoints are both intermediaries."""
    intermediaries = prepare_for_skew_join(find_intermediaries(links))
    for endpoint in PAIR:
        links = links.join(intermediaries, F.expr(f"{endpoint} = node_id"), "left_semi")
    return links


def aggregate_holdings(relations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum each pair's reports. Null and non-finite shares count as 0; ranges are not validated."""
    return (
        filter_valid_pairs(relations)
        .groupBy(*by, *PAIR)
        .agg(
            F.count("*").alias("row_count"),
            F.sum(finite_or_zero("relations_value")).alias("relations_value"),
        )
    )


def clean_stakes(relations: DataFrame) -> DataFrame:
    """Keep each pair's latest valid report, and normalize companies whose shares exceed 100%.

    Both steps share one shuffle by company. Companies with more than about ``CROWD_REPORTS``
    reports have their totals precomputed and are salted by holder. Sampling only decides which
    companies are treated as hot keys; it does not affect the result.
    """
    valid = filter_valid_pairs(relations).filter(is_valid_share("relations_value"))
    valid = valid.select(*PAIR, "reported_on", "relations_value")
    latest_share = F.max(F.struct("reported_on", "relations_value"))[
        "relations_value"
    ].alias("share")
    sample = valid.select("child_id").sample(PROBES_PER_CROWD / CROWD_REPORTS, seed=0)
    hot_keys = (
        sample.groupBy("child_id").count().filter(F.col("count") > PROBES_PER_CROWD)
    )
    hot_key_totals = (
        valid.join(F.broadcast(hot_keys), "child_id", "left_semi")
        .groupBy(PAIR)
        .agg(latest_share)
        .groupBy("child_id")
        .agg(F.sum("share").alias("crowd_share"))
    )
    total_share = F.coalesce(
        "crowd_share", F.sum("share").over(Window.partitionBy("child_id", "slot"))
    )
    return (
        valid.join(F.broadcast(hot_key_totals), "child_id", "left")
        .withColumn("slot", F.expr("if(crowd_share IS NULL, 0, hash(party_id))"))
        .repartition("child_id", "slot")
        .groupBy("child_id", "slot", "party_id")
        .agg(latest_share, F.max("crowd_share").alias("crowd_share"))
        .select(
            *PAIR, (F.col("share") / F.greatest(total_share, F.lit(1))).alias("share")
        )
    )


def find_invalid_reports(relations: DataFrame) -> DataFrame:
    """Return the rows that ``clean_stakes`` rejects, each with the first matching ``reason``."""
    return relations.withColumn("reason", _rejection_reason()).filter(
        "reason IS NOT NULL"
    )


def sum_votes_by_pair(voting_rights: DataFrame) -> DataFrame:
    """Return ``(party_id, child_id, votes)``, summed over all share classes as exact decimals."""
    return (
        voting_rights.filter("holder_no <> company_no AND vote_share > 0")
        .distinct()
        .groupBy(
            F.col("holder_no").alias("party_id"), F.col("company_no").alias("child_id")
        )
        .agg(F.sum("vote_share").cast("decimal(19,6)").alias("votes"))
    )


def as_holdings(stakes: DataFrame, share: str = "share") -> DataFrame:
    """Convert a table with one row per pair to the holdings schema, with ``row_count`` set to 1."""
    return stakes.selectExpr(
        *PAIR, "1L AS row_count", f"double({share}) AS relations_value"
    )


def _rejection_reason() -> Column:
    share = F.col("relations_value")
    return (
        F.when(F.isnull("party_id") | F.isnull("child_id"), "null_id")
        .when(F.col("party_id") == F.col("child_id"), "self_holding")
        .when(share.isNull(), "null_share")
        .when(share == 0, "zero_share")
        .when(~is_valid_share(share), "out_of_range")
    )
