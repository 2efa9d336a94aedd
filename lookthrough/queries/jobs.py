"""Batch jobs on the register tables. Each job reads back and returns its written output."""

from __future__ import annotations

from contextlib import suppress
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookthrough import cli
from lookthrough.jobs.backfill import backfill_closure
from lookthrough.jobs.ownership import run_ownership_job
from lookthrough.jobs.refresh import MaintainedClosure
from lookthrough.jobs.resumable import run_resumable_job
from lookthrough.jobs.reviews import publish_validated_totals
from lookthrough.operators.closure import StepLimitReached
from lookthrough.plans.scratch import new_scratch_path
from lookthrough.queries.closure import (
    CLOSURE_AFTER_CHANGES_SQL,
    OWNERSHIP_CLOSURE_SQL,
    TOTALS_SQL,
)
from lookthrough.queries.stakes import STAKES_AFTER_CHANGES_SQL, USABLE_CHANGES_SQL
from lookthrough.sources.endpoints import ParquetFolder
from lookthrough.sources.register import read_table, read_tables, table_path

REPORTING_DATES = (date(2024, 7, 1), date(2025, 1, 1), date(2025, 7, 1))
LAST_DELIVERY_FROM = datetime(2025, 12, 1, tzinfo=UTC)

PARQUET_OWNERSHIP_JOB_SQL = OWNERSHIP_CLOSURE_SQL


def parquet_ownership_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the ownership closure of the relations to the Parquet directory ``out_dir``."""
    out_dir = out_dir or new_scratch_path(spark, "totals")
    source = ParquetFolder(table_path(data_dir, "relations"))
    run_ownership_job(spark, source, ParquetFolder(out_dir))
    return spark.read.parquet(out_dir)


VOTE_ROWS_SQL = "SELECT holder_no, company_no, vote_share::DOUBLE FROM voting_rights"
COMMAND_LINE_JOB_SQL = f"""
SELECT party_id AS holder_no, child_id AS company_no, relations_value AS vote_share
FROM ({TOTALS_SQL.format(stakes=VOTE_ROWS_SQL)})
"""


def command_line_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the CLI on the voting rights table, which has non-default column names and types."""
    out_dir = out_dir or new_scratch_path(spark, "votes")
    options = {
        "--path": table_path(data_dir, "voting_rights"),
        "--target-name": out_dir,
        "--parent-column": "holder_no",
        "--child-column": "company_no",
        "--relation-column": "vote_share",
    }
    cli.main(
        ["parquet", *(f"{flag}={value}" for flag, value in options.items())], spark
    )
    return spark.read.parquet(out_dir)


CLOSURE_RESTART_JOB_SQL = OWNERSHIP_CLOSURE_SQL


def closure_restart_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stop_after: int = 3
) -> DataFrame:
    """Exercise job recovery: stop after ``stop_after`` steps, resume to completion, then rerun."""
    out_dir = out_dir or new_scratch_path(spark, "drill")
    run_job = partial(
        run_resumable_job,
        spark,
        ParquetFolder(table_path(data_dir, "relations")),
        result_dir=f"{out_dir}/totals",
        progress_dir=f"{out_dir}/progress",
        run_id="drill",
    )
    with suppress(StepLimitReached):
        run_job(max_steps=stop_after, publish=False)
    run_job()
    run_job()
    return spark.read.parquet(f"{out_dir}/totals").drop("run")


CLOSURE_INCREMENTAL_REFRESH_SQL = CLOSURE_AFTER_CHANGES_SQL


def closure_incremental_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the closure and apply the change feed in two batches: backlog, then final month."""
    relations, changes = read_tables(spark, data_dir, "relations", "relation_changes")
    stored_closure = MaintainedClosure(
        spark, out_dir or new_scratch_path(spark, "closure")
    )
    stored_closure.initialise(relations)
    stored_closure.apply(changes.filter(F.col("filed_at") < LAST_DELIVERY_FROM))
    stored_closure.apply(changes.filter(F.col("filed_at") >= LAST_DELIVERY_FROM))
    return stored_closure.totals.read()


def _snapshot_sql(day: date) -> str:
    changes_sql = (
        f"{USABLE_CHANGES_SQL} AND effective_at < TIMESTAMPTZ '{day} 00:00:00+00'"
    )
    totals_sql = TOTALS_SQL.format(
        stakes=STAKES_AFTER_CHANGES_SQL.format(changes=changes_sql)
    )
    return f"SELECT DATE '{day}' AS as_of, * FROM ({totals_sql})"


CLOSURE_SNAPSHOT_BACKFILL_SQL = " UNION ALL ".join(map(_snapshot_sql, REPORTING_DATES))


def closure_snapshot_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill closure snapshots for ``REPORTING_DATES`` into one table partitioned by date."""
    relations, changes = read_tables(spark, data_dir, "relations", "relation_changes")
    out_dir = out_dir or new_scratch_path(spark, "snapshots")
    return backfill_closure(relations, changes, REPORTING_DATES, out_dir)


def result_release_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish totals derived from valid records and list the stakes that block the other totals."""
    relations = read_table(spark, data_dir, "relations")
    return publish_validated_totals(
        relations, out_dir or new_scratch_path(spark, "releases")
    )
