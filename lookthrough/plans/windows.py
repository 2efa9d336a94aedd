"""Ranking and running aggregates over groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookthrough.plans.scratch import materialize, store

WINDOW_ROWS = 500_000

Aggregate = Callable[[str], Column]


def top_per_group(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits each group to ``limit`` rows per task before the shuffle (WindowGroupLimit), so no
    task receives all rows of a hot key. This applies only up to a threshold, which is checked here.
    """
    conf_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if limit >= int(frame.sparkSession.conf.get(conf_key)):
        raise ValueError(f"a limit of {limit} needs a greater {conf_key}")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return frame.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


class OrderedGroups:
    """Running aggregates partitioned by ``keys`` and ordered by ``order``.

    If no group exceeds ``window_rows``, these are plain window functions. Otherwise the rows are
    range-partitioned, each range gets its own window, and one summary row per range supplies the
    aggregate of the group's preceding ranges. Order columns must be non-null and break all ties
    that affect the result. The methods accept the ``rows`` attribute, optionally filtered or with
    columns added.
    """

    def __init__(
        self,
        frame: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        window_rows: int | None = None,
    ):
        self._keys, self._order = list(keys), list(order)
        limit = window_rows or WINDOW_ROWS
        stored = store(frame)
        oversized = (
            stored.frame.groupBy(self._keys).count().filter(F.col("count") > limit)
        )
        self._ranged = stored.rows > limit and not oversized.isEmpty()
        self.rows = stored.frame
        if self._ranged:
            partitioned = self.rows.repartitionByRange(*keys, *order)
            self.rows = materialize(
                partitioned.withColumn("range_no", F.spark_partition_id())
            )

    def before(
        self, rows: DataFrame, name: str, aggregate: Aggregate, value: Column
    ) -> DataFrame:
        """Add column ``name``: the ``min``, ``max`` or ``sum`` of ``value`` over preceding rows."""
        return self._running(rows, name, aggregate, value, F.asc_nulls_first)

    def after(
        self, rows: DataFrame, name: str, aggregate: Aggregate, value: Column
    ) -> DataFrame:
        """Add column ``name``: the ``min``, ``max`` or ``sum`` of ``value`` over following rows."""
        return self._running(rows, name, aggregate, value, F.desc_nulls_first)

    def previous(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add column ``name``: ``value`` lagged by one row, or null for a group's first row."""
        sortable_value = F.struct(*self._order, value.alias("value"))
        return self.before(rows, name, F.max, sortable_value).withColumn(
            name, F.col(name)["value"]
        )

    def _running(
        self,
        rows: DataFrame,
        name: str,
        aggregate: Aggregate,
        value: Column,
        direction: Callable[[str], Column],
    ) -> DataFrame:
        def aggregate_preceding(keys: list[str], order: list[str]) -> Column:
            window = Window.partitionBy(*keys).orderBy(*map(direction, order))
            return aggregate(name).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        with_value = rows.withColumn(name, value)
        if not self._ranged:
            return with_value.withColumn(
                name, aggregate_preceding(self._keys, self._order)
            )
        range_keys = [*self._keys, "range_no"]
        summaries = with_value.groupBy(range_keys).agg(aggregate(name).alias(name))
        # The prefix rows have null order columns, so they sort first in their range.
        prefix_rows = summaries.withColumn(
            name, aggregate_preceding(self._keys, ["range_no"])
        )
        return (
            with_value.unionByName(prefix_rows, allowMissingColumns=True)
            .withColumn(name, aggregate_preceding(range_keys, self._order))
            .filter(F.col(self._order[0]).isNotNull())
        )
