"""Backfill point-in-time ownership closures for past reporting dates."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from lookthrough.functions.shares import finite_or_zero
from lookthrough.functions.times import utc_midnight
from lookthrough.operators.changes import get_latest_changes
from lookthrough.operators.closure import HOLDING, compute_versioned_totals
from lookthrough.operators.stakes import PAIR, filter_valid_pairs, aggregate_holdings


def backfill_closure(
    relations: DataFrame, changes: DataFrame, dates: Collection[date], result_dir: str
) -> DataFrame:
    """Write start-of-day totals for each date, partitioned by ``as_of``, and return the table.

    Each snapshot includes all changes effective before 00:00 UTC on its date, regardless of filing
    time. Results shared by several dates are computed once. Rerunning a date overwrites only that
    date's partition.
    """
    sorted_dates = sorted(set(dates))
    as_of = F.slice(
        F.lit(sorted_dates), F.expr("int(since + 1)"), F.expr("int(until - since)")
    )
    totals = compute_versioned_totals(
        _get_holdings_at_dates(relations, changes, sorted_dates)
    ).select(F.explode(as_of).alias("as_of"), *PAIR, "relations_value")

    observation = Observation()
    days = F.expr("array_join(collect_set(string(as_of)), ' ') AS days")
    writer = totals.observe(observation, days).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(
        result_dir, mode="overwrite", partitionBy="as_of", compression="zstd"
    )
    # Dynamic partition overwrite leaves stale rows for dates with no output, so clear them here.
    for day in set(map(str, dates)).difference(observation.get["days"].split()):
        totals.drop("as_of").limit(0).write.parquet(
            f"{result_dir}/as_of={day}", "overwrite"
        )
    result = relations.sparkSession.read.schema(totals.schema).parquet(result_dir)
    return result.select(totals.columns)


def _get_holdings_at_dates(
    relations: DataFrame, changes: DataFrame, dates: list[date]
) -> DataFrame:
    """Return holdings with validity intervals ``[since, until)`` as indices into ``dates``."""
    indexed_date = F.posexplode(F.lit(dates)).alias("since", "as_of")
    effective_changes = filter_valid_pairs(changes).select("*", indexed_date)
    effective_changes = effective_changes.filter(
        F.col("effective_at") < utc_midnight("as_of")
    )
    latest = get_latest_changes(effective_changes, by=["since"]).select(
        *PAIR,
        F.expr("bigint(change_kind = 'set')"),
        finite_or_zero("relations_value"),
        "since",
    )
    versions = (
        aggregate_holdings(relations).selectExpr(*HOLDING, "-1 AS since").union(latest)
    )
    until = F.lead("since", 1, len(dates)).over(
        Window.partitionBy(PAIR).orderBy("since")
    )
    history = versions.withColumn("until", until).withColumn(
        "since", F.expr("greatest(since, 0)")
    )
    return history.filter("row_count > 0 AND since < until")
