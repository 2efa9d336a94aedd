"""Maintenance jobs for the direct stakes table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lookthrough.operators.changes import (
    FEED_SCHEMA,
    HAS_BOTH_IDS,
    find_changes_missing_ids,
    get_latest_changes,
)
from lookthrough.operators.identity import find_duplicate_persons, remap_holdings
from lookthrough.operators.stakes import (
    PAIR,
    clean_stakes,
    find_invalid_reports,
    standardize_stake_columns,
)
from lookthrough.plans.joins import anti_join_ids, prepare_for_skew_join
from lookthrough.sources.files import Folder
from lookthrough.sources.revisions import BatchLog, RevisedTable


class StakeTable:
    """Versioned table of direct stakes under ``path``, updated by upserting change feed batches.

    The table keeps the latest change for each pair, including ``end`` tombstones, so merges are
    idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._rows = RevisedTable(spark, f"{path}/stakes")
        self.quarantine = BatchLog(spark, f"{path}/quarantine", FEED_SCHEMA)

    def initialise(self, relations: DataFrame) -> None:
        """Write the rows that have both ids as revision 0, unless it already exists."""
        empty_changes = get_latest_changes(self.quarantine.read(before=0))
        initial_stakes = standardize_stake_columns(relations).filter(HAS_BOTH_IDS)
        self._rows.replace(
            0, initial_stakes.unionByName(empty_changes, allowMissingColumns=True)
        )

    def merge(self, feed: DataFrame) -> None:
        """Upsert ``feed`` into a new revision. Readers see the old one until the write completes.

        Changes with a missing id are deduplicated and quarantined.
        """
        invalid = find_changes_missing_ids(feed).distinct()
        quarantined_ids = self.quarantine.read().select("change_id")
        self.quarantine.append(
            self.quarantine.latest() + 1,
            anti_join_ids(invalid, "change_id", quarantined_ids),
        )
        existing = self._rows.read()
        latest = get_latest_changes(existing.unionByName(feed.select(existing.columns)))
        unchanged = existing.join(
            prepare_for_skew_join(latest.select(PAIR)), PAIR, "left_anti"
        )
        self._rows.replace(self._rows.latest() + 1, unchanged.unionByName(latest))

    def read(self) -> DataFrame:
        return standardize_stake_columns(
            self._rows.read().filter("change_kind IS DISTINCT FROM 'end'")
        )


def clean_with_quarantine(relations: DataFrame, quarantine_dir: str) -> DataFrame:
    """Return cleaned stakes and quarantine any invalid records not already quarantined."""
    spark = relations.sparkSession
    invalid = find_invalid_reports(relations)
    if Folder(spark, quarantine_dir).exists():
        invalid = invalid.exceptAll(
            spark.read.schema(invalid.schema).parquet(quarantine_dir)
        )
    invalid.write.mode("append").parquet(quarantine_dir)
    return clean_stakes(relations)


def merge_persons(
    holdings: DataFrame, parties: DataFrame, mapping_dir: str
) -> DataFrame:
    """Remap holdings to one canonical id per person. Each run saves its id mapping as ``run=N``."""
    spark = holdings.sparkSession
    path = Folder(spark, mapping_dir).publish_next(
        "run", find_duplicate_persons(parties).write.parquet
    )
    return remap_holdings(holdings, spark.read.parquet(path))
