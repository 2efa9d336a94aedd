"""Count the distinct pairs in a large table of stakes or totals."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.operators.stakes import PAIR
from lookthrough.plans.parcels import apply_to_buckets
from lookthrough.plans.scratch import materialize

LOT_ROWS = 1_000_000
PROBES_PER_LOT = 1_000


def pair_count(rows: DataFrame) -> DataFrame:
    """Return one row with ``pair_count``, the exact number of distinct pairs of non-null ids.

    Pairs are bucketed by company, so the company id adds little to the shuffle size. Pairs of
    skewed companies are shuffled row by row instead. Sampling is only used to detect skew and
    does not affect the count. ``rows`` is scanned several times.
    """
    pairs = rows.select(PAIR).dropna()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(math.ceil(rows.count() / LOT_ROWS), parallelism)
    sampled_pairs = pairs.filter(
        F.xxhash64(*PAIR) % math.ceil(LOT_ROWS / PROBES_PER_LOT) == 0
    )
    sample_counts = sampled_pairs.groupBy("child_id").count()
    skewed_keys = F.broadcast(
        materialize(sample_counts.filter(F.col("count") > PROBES_PER_LOT / 4))
    )
    skewed_count = pairs.join(skewed_keys, "child_id", "left_semi").agg(
        F.count_distinct(*PAIR)
    )
    bucket_id = F.expr(f"int(pmod(xxhash64(child_id), {num_buckets}))")
    bucketed_pairs = pairs.join(skewed_keys, "child_id", "left_anti").withColumn(
        "lot", bucket_id
    )

    def deduplicate(table: pa.Table) -> pa.Table:
        return table.group_by(table.column_names, use_threads=False).aggregate([])

    def count_distinct_pairs(table: pa.Table) -> pa.Table:
        return pa.table({"pairs": [len(deduplicate(table))]})

    bucket_counts = apply_to_buckets(
        bucketed_pairs,
        "lot",
        num_buckets,
        count_distinct_pairs,
        "pairs bigint",
        PAIR[::-1],
        deduplicate,
    )
    return bucket_counts.union(skewed_count).selectExpr(
        "nvl(sum(pairs), 0) AS pair_count"
    )
