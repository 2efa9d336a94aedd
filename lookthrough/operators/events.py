"""Detect notable events in ownership changes. Input changes must be valid and deduplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookthrough.functions.shares import round_for_comparison, finite_or_zero
from lookthrough.functions.times import (
    MICROS_PER_HOUR,
    period_number,
    utc_date,
    utc_midnight,
)
from lookthrough.operators.changes import CHANGE_ORDER
from lookthrough.operators.screening import is_active_on
from lookthrough.operators.stakes import PAIR
from lookthrough.plans.joins import semi_join_on_keys, prepare_for_skew_join, tiled_join
from lookthrough.plans.windows import OrderedGroups

NOTIFIABLE_SHARES = (0.25, 0.5, 0.75)
SALE_WINDOW_HOURS = 72
WINDOW_COUNT_COLUMNS = ["change_count", "end_count", "late_count"]


def find_threshold_crossings(
    changes: DataFrame,
    holdings: DataFrame,
    thresholds: Sequence[float] = NOTIFIABLE_SHARES,
) -> DataFrame:
    """Return changes that move a stake across a threshold, with ``holdings`` as the baseline."""

    def count_exceeded(share_column: str) -> Column:
        return sum(
            (round_for_comparison(share_column) > threshold).cast("int")
            for threshold in thresholds
        )

    new_share = finite_or_zero(
        F.when(F.col("change_kind") == "set", F.col("relations_value"))
    )
    history = OrderedGroups(
        changes.select(*PAIR, *CHANGE_ORDER, new_share.alias("new_share")),
        PAIR,
        CHANGE_ORDER,
    )
    return (
        prepare_for_skew_join(
            history.previous(history.rows, "previous", F.col("new_share"))
        )
        .join(prepare_for_skew_join(holdings), PAIR, "left")
        .withColumn("old_share", F.expr("coalesce(previous, relations_value, 0)"))
        .filter(count_exceeded("old_share") != count_exceeded("new_share"))
        .select("change_id", *PAIR, "old_share", "new_share")
    )


def aggregate_weekly_activity(
    changes: DataFrame, parties: DataFrame, late_hours: int = 720
) -> DataFrame:
    """Count changes, ends and late filings per jurisdiction in 7-day windows sliding by UTC day.

    Changes are pre-aggregated by company and day before the join to ``parties``, and by
    jurisdiction and day before each day is expanded into its seven windows.
    """
    filing_delay = F.unix_micros("filed_at") - F.unix_micros("effective_at")
    sum_exprs = [F.sum(name).alias(name) for name in WINDOW_COUNT_COLUMNS]
    return (
        changes.groupBy("child_id", utc_midnight(utc_date("effective_at")).alias("day"))
        .agg(
            F.count("*").alias("change_count"),
            F.count_if(F.col("change_kind") == "end").alias("end_count"),
            F.count_if(filing_delay > late_hours * MICROS_PER_HOUR).alias("late_count"),
        )
        .join(
            parties.selectExpr("party_id AS child_id", "jurisdiction_code"),
            "child_id",
            "left",
        )
        .groupBy("day", "jurisdiction_code")
        .agg(*sum_exprs)
        .groupBy(F.window("day", "7 days", "1 day"), "jurisdiction_code")
        .agg(*sum_exprs)
        .selectExpr(
            "window.start AS window_start", "jurisdiction_code", *WINDOW_COUNT_COLUMNS
        )
    )


def restructurings(
    changes: DataFrame, gap_hours: int = 72, min_holders: int = 3
) -> DataFrame:
    """Sessionize changes into ``(child_id, first_at, last_at, change_count, holder_count)``.

    Time is bucketed by the session gap, so all changes in a bucket belong to one session. The
    window that links buckets then processes one row per bucket, however skewed the company is.
    """
    gap_micros = gap_hours * MICROS_PER_HOUR
    bucketed = changes.withColumn(
        "slot", period_number(F.unix_micros("effective_at"), gap_micros)
    )
    company_window = Window.partitionBy("child_id").orderBy("slot")
    idle_micros = F.unix_micros("opens") - F.unix_micros(
        F.lag("closes").over(company_window)
    )
    session_starts = (
        bucketed.groupBy("child_id", "slot")
        .agg(
            F.min("effective_at").alias("opens"), F.max("effective_at").alias("closes")
        )
        .withColumn(
            "fresh_start",
            F.when(idle_micros <= gap_micros, None).otherwise(F.col("opens")),
        )
        .select(
            "child_id",
            "slot",
            F.max("fresh_start").over(company_window).alias("first_at"),
        )
    )
    return (
        bucketed.join(session_starts, ["child_id", "slot"])
        .groupBy("child_id", "first_at")
        .agg(
            F.max("effective_at").alias("last_at"),
            F.count("*").alias("change_count"),
            F.count_distinct("party_id").alias("holder_count"),
        )
        .filter(F.col("holder_count") >= min_holders)
    )


def filter_by_time_proximity(
    changes: DataFrame, reference_changes: DataFrame, hours: int = SALE_WINDOW_HOURS
) -> DataFrame:
    """Return a superset of the changes within ``hours`` of a same-company reference change."""
    bucket = period_number(F.unix_micros("effective_at"), hours * MICROS_PER_HOUR)
    nearby_buckets = reference_changes.select(
        "child_id", F.explode(F.sequence(bucket - 1, bucket + 1)).alias("slot")
    )
    return semi_join_on_keys(
        changes.withColumn("slot", bucket), nearby_buckets, ["child_id", "slot"]
    ).drop("slot")


def find_likely_sales(
    exits: DataFrame,
    entries: DataFrame,
    within_hours: int = SALE_WINDOW_HOURS,
    min_share: float = 0.05,
) -> DataFrame:
    """Match each ``end`` in ``exits`` to other parties' significant ``set`` rows shortly after it.

    The join key is company and time bucket, so each exit is compared with only two buckets.
    """
    window_micros = within_hours * MICROS_PER_HOUR
    effective_micros = F.unix_micros("effective_at")
    bucket = period_number(effective_micros, window_micros)
    sellers = exits.filter("change_kind = 'end'").select(
        "child_id",
        F.explode(F.array(bucket, bucket + 1)).alias("slot"),
        F.col("change_id").alias("end_change_id"),
        F.col("party_id").alias("seller_id"),
        effective_micros.alias("sold_at"),
    )
    is_significant = F.col("relations_value").between(min_share, 1)
    buyers = entries.filter((F.col("change_kind") == "set") & is_significant).select(
        "child_id",
        bucket.alias("slot"),
        F.col("change_id").alias("set_change_id"),
        F.col("party_id").alias("buyer_id"),
        effective_micros.alias("bought_at"),
        "relations_value",
    )
    return (
        tiled_join(sellers, buyers, ["child_id", "slot"])
        .filter(
            f"seller_id <> buyer_id AND bought_at - sold_at BETWEEN 0 AND {window_micros}"
        )
        .select(
            "end_change_id",
            "set_change_id",
            "child_id",
            "seller_id",
            "buyer_id",
            "relations_value",
        )
    )


def watchlist_hits(changes: DataFrame, watched_parties: DataFrame) -> DataFrame:
    """Return watched parties' ``set`` changes, one row per entry active on the UTC change date."""
    return (
        tiled_join(changes.filter("change_kind = 'set'"), watched_parties, ["party_id"])
        .filter(is_active_on(utc_date("effective_at")))
        .select("change_id", "entry_id", *PAIR, "is_direct")
    )
