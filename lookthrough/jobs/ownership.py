"""Main batch job: read direct stakes, compute the ownership closure and write the result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lookthrough.operators.closure import ownership_closure
from lookthrough.operators.stakes import STANDARD_COLUMNS, StakeColumns
from lookthrough.plans.scratch import discarding_scratch
from lookthrough.sources.endpoints import SAVE_MODES, Endpoint, endpoints_overlap


def run_ownership_job(
    spark: SparkSession,
    source: Endpoint,
    target: Endpoint,
    columns: StakeColumns = STANDARD_COLUMNS,
    save_mode: str = "append",
    after_save: Callable[[], object] | None = None,
    max_steps: int | None = None,
) -> None:
    """Write the ownership closure of ``source`` to ``target``, using the source's column names.

    Fails fast on a missing column, an unknown save mode or a target that overlaps the source.
    Skips computation if the target exists and the save mode is ``ignore`` or ``errorifexists``.
    """
    if save_mode not in SAVE_MODES:
        raise ValueError(
            f"the save mode must be one of {SAVE_MODES}, not {save_mode!r}"
        )
    if endpoints_overlap(spark, source, target):
        raise ValueError(f"the result would be written into its own source, {source}")
    if save_mode in ("ignore", "errorifexists") and target.exists(spark):
        save_result(spark.range(0), target, save_mode, after_save)
        return
    with discarding_scratch():
        totals = ownership_closure(
            source.read(spark, columns), *columns, max_steps=max_steps
        )
        save_result(totals, target, save_mode, after_save)


def save_result(
    totals: DataFrame,
    target: Endpoint,
    save_mode: str = "append",
    after_save: Callable[[], object] | None = None,
) -> None:
    """Write ``totals`` using one of ``SAVE_MODES`` and call ``after_save`` on success."""
    target.write(totals, save_mode)
    if after_save is not None:
        after_save()
