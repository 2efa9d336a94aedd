"""Checkpointed ownership closure job that can resume after an interruption at any point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lookthrough.operators.closure import INPUT_LABEL, sum_contributions, contributions
from lookthrough.operators.stakes import (
    STANDARD_COLUMNS,
    StakeColumns,
    aggregate_holdings,
    standardize_stake_columns,
)
from lookthrough.plans.scratch import StoredTable, reopen
from lookthrough.sources.endpoints import Endpoint
from lookthrough.sources.files import Folder


def run_resumable_job(
    spark: SparkSession,
    source: Endpoint,
    result_dir: str,
    progress_dir: str,
    run_id: str,
    columns: StakeColumns = STANDARD_COLUMNS,
    max_steps: int | None = None,
    publish: bool = True,
) -> bool:
    """Append the closure of ``source`` to ``result_dir`` as the Parquet partition ``run=<run_id>``.

    Each step is checkpointed under ``progress_dir``. Restarting with the same ``run_id`` reuses
    completed steps, and the source is read only once. Checkpoints and the result are written
    atomically. If ``publish`` is false, the job stops after the last step without writing a result.
    Returns whether this call wrote the result.
    """
    result = Folder(spark, result_dir)
    partition = f"run={run_id}"
    if result.child(partition).exists():
        return False
    checkpoints = Folder(spark, progress_dir).child(partition)

    def checkpoint_step(df: DataFrame, label: str, **measures: str) -> StoredTable:
        checkpoints.publish(label, df.write.parquet)
        return reopen(df, checkpoints.child(label).path, **measures)

    def snapshot_input(path: str) -> None:
        aggregate_holdings(
            standardize_stake_columns(source.read(spark, columns), columns)
        ).write.parquet(path)

    checkpoints.publish(INPUT_LABEL, snapshot_input)
    holdings = spark.read.parquet(checkpoints.child(INPUT_LABEL).path)
    totals = sum_contributions(
        contributions(holdings, max_steps=max_steps, keep=checkpoint_step)
    )
    return publish and result.publish(partition, totals.toDF(*columns).write.parquet)
