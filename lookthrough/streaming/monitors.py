"""Streaming alerts and activity metrics over the change feed, allowing arbitrarily late data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.operators.changes import FEED_SCHEMA, filter_valid_changes
from lookthrough.operators.events import (
    WINDOW_COUNT_COLUMNS,
    find_likely_sales,
    filter_by_time_proximity,
    restructurings,
    find_threshold_crossings,
    watchlist_hits,
    aggregate_weekly_activity,
)
from lookthrough.operators.screening import expand_watchlist
from lookthrough.operators.stakes import PAIR, filter_valid_pairs, aggregate_holdings
from lookthrough.plans.joins import (
    semi_join_ids,
    prefilter_by_pushdown,
    semi_join_on_keys,
)
from lookthrough.plans.scratch import materialize
from lookthrough.sources.revisions import BatchLog, RevisedTable, SortedLog
from lookthrough.streaming.feed import StreamJob

LOG_ORDER = ["child_id", "effective_at"]
TRANSFER_SCHEMA = (
    "end_change_id bigint, set_change_id bigint, child_id bigint, "
    "seller_id bigint, buyer_id bigint, relations_value double"
)
HIT_SCHEMA = "change_id bigint, entry_id bigint, party_id bigint, child_id bigint, is_direct boolean"


def threshold_alert_job(feed: DataFrame, relations: DataFrame, path: str) -> StreamJob:
    """Maintain threshold alerts. A late change updates or retracts subsequent alerts."""
    initial_holdings = materialize(
        aggregate_holdings(relations).orderBy("child_id", "party_id")
    )

    def compute_alerts(history: DataFrame, batch: DataFrame) -> DataFrame:
        return find_threshold_crossings(
            history,
            semi_join_on_keys(
                _prefilter_by_batch_companies(initial_holdings, batch), batch, PAIR
            ),
        )

    key = ["child_id", "change_id"]
    return _build_group_recompute_job(
        filter_valid_pairs(feed), path, compute_alerts, group=PAIR, key=key
    )


def restructuring_job(feed: DataFrame, path: str) -> StreamJob:
    """Sessionize each company's changes. A late change can merge two sessions."""

    def sessionize_changes(history: DataFrame, _: DataFrame) -> DataFrame:
        return restructurings(history)

    return _build_group_recompute_job(
        feed, path, sessionize_changes, group=["child_id"], key=["child_id", "first_at"]
    )


def filing_window_job(feed: DataFrame, parties: DataFrame, path: str) -> StreamJob:
    """Maintain sliding weekly counts per jurisdiction, adding each batch to the stored windows."""
    key = ["window_start", "jurisdiction_code"]
    windows = RevisedTable(feed.sparkSession, f"{path}/windows", key)

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        counts = aggregate_weekly_activity(
            changes, semi_join_ids(parties, "party_id", changes.select("child_id"))
        )
        if batch_id > 0:
            combined_counts = counts.unionByName(windows.read(batch_id - 1))
            counts = combined_counts.groupBy(key).agg(
                *(F.sum(name).alias(name) for name in WINDOW_COUNT_COLUMNS)
            )
        # Table size depends on days and jurisdictions, not feed volume, so overwrite it in full.
        windows.replace(batch_id, counts)

    return StreamJob(_deduplicate_feed(feed), path, process_batch, windows.read)


def transfer_job(feed: DataFrame, path: str) -> StreamJob:
    """Append each likely sale once, in the batch where the second of its two filings arrives."""
    change_log = SortedLog(feed.sparkSession, f"{path}/changes", FEED_SCHEMA, LOG_ORDER)
    sales = BatchLog(feed.sparkSession, f"{path}/transfers", TRANSFER_SCHEMA)

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        batch = change_log.append(batch_id, changes)
        prior_changes = materialize(
            filter_by_time_proximity(
                _prefilter_by_batch_companies(change_log.read(before=batch_id), batch),
                batch,
            )
        )
        sales.append(
            batch_id,
            find_likely_sales(batch, prior_changes.union(batch)).union(
                find_likely_sales(prior_changes, batch)
            ),
        )

    return StreamJob(_deduplicate_feed(feed), path, process_batch, sales.read)


def watchlist_job(
    feed: DataFrame, relations: DataFrame, watchlist: DataFrame, path: str
) -> StreamJob:
    """Append an alert for each stake set by a watchlisted party or its majority-owned companies."""
    expanded_watchlist = materialize(
        expand_watchlist(watchlist, aggregate_holdings(relations))
    )
    hits = BatchLog(feed.sparkSession, f"{path}/hits", HIT_SCHEMA)

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        hits.append(batch_id, watchlist_hits(changes, expanded_watchlist))

    return StreamJob(_deduplicate_feed(feed), path, process_batch, hits.read)


def _deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate valid changes using streaming state, because delivery is at-least-once."""
    return filter_valid_changes(feed).dropDuplicates(["change_id"])


def _prefilter_by_batch_companies(df: DataFrame, batch: DataFrame) -> DataFrame:
    return prefilter_by_pushdown(df, "child_id", batch.select("child_id"))


def _build_group_recompute_job(
    feed: DataFrame,
    path: str,
    compute_fn: Callable[[DataFrame, DataFrame], DataFrame],
    group: Sequence[str],
    key: Sequence[str],
) -> StreamJob:
    """Build a job that logs changes and recomputes only the groups affected by each batch.

    ``compute_fn`` receives the full history of those groups and the current batch. History is
    stored in the change log rather than a single state store entry, so its size is not limited.
    """
    change_log = SortedLog(feed.sparkSession, f"{path}/changes", FEED_SCHEMA, LOG_ORDER)
    result_table = RevisedTable(
        feed.sparkSession, f"{path}/result", key, is_sorted=True
    )

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        batch = change_log.append(batch_id, changes)
        if batch_id == 0:
            result_table.replace(0, compute_fn(batch, batch))
        else:
            stale_results, history = (
                semi_join_on_keys(
                    _prefilter_by_batch_companies(df, batch), batch, group
                )
                for df in (
                    result_table.read(batch_id - 1),
                    change_log.read(before=batch_id + 1),
                )
            )
            result_table.reconcile(batch_id, stale_results, compute_fn(history, batch))

    return StreamJob(_deduplicate_feed(feed), path, process_batch, result_table.read)
