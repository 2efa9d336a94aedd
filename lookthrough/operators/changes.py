"""Validate the change feed and apply it to a table of stakes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.operators.stakes import PAIR
from lookthrough.plans.joins import prepare_for_skew_join

FEED_SCHEMA = (
    "change_id bigint, party_id bigint, child_id bigint, change_kind string, "
    "relations_value double, effective_at timestamp, filed_at timestamp"
)
HAS_BOTH_IDS = "party_id IS NOT NULL AND child_id IS NOT NULL"
CHANGE_ORDER = ["effective_at", "change_id"]


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the ``set`` and ``end`` changes that have both ids. Duplicates are retained."""
    return changes.filter(f"{HAS_BOTH_IDS} AND change_kind IN ('set', 'end')")


def find_changes_missing_ids(changes: DataFrame) -> DataFrame:
    return changes.filter(f"NOT ({HAS_BOTH_IDS})")


def get_latest_changes(changes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each pair's latest valid change by ``effective_at``, then by highest ``change_id``.

    This is a plain aggregation, so it ignores duplicates and arrival order, and works on streams.
    """
    latest = F.max(F.struct(*CHANGE_ORDER, "change_kind", "relations_value")).alias(
        "last"
    )
    return (
        filter_valid_changes(changes)
        .groupBy(*by, *PAIR)
        .agg(latest)
        .select(*by, *PAIR, "last.*")
    )


def apply_stake_changes(
    stakes: DataFrame, changes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Merge ``changes`` into ``stakes``. Columns missing from the feed are null in upserted rows.

    A pair's latest change replaces all of its rows with one (``set``) or deletes them (``end``).
    Other pairs keep all their rows, including duplicates. Rows with a null id are dropped.
    """
    join_keys = [*by, *PAIR]
    latest = get_latest_changes(changes, by)
    unchanged = stakes.filter(HAS_BOTH_IDS).join(
        prepare_for_skew_join(latest.select(join_keys)), join_keys, "left_anti"
    )
    upserts = latest.filter("change_kind = 'set'")
    return unchanged.unionByName(upserts, allowMissingColumns=True).select(
        unchanged.columns
    )
