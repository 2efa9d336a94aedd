"""Tests for packed shuffles, both direct and through intermediate partitions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lookthrough.llm.batches import map_batches
from lookthrough.llm.hashing import mix_hash64
from lookthrough.llm.packing import PACK_FIELDS, HashRangePartitioner


@pytest.mark.parametrize("direct", [10, 100])
def test_colocates_pairs_by_key_in_balanced_ranges(spark, direct):
    partitioner = HashRangePartitioner(50, direct=direct)

    def pack_batch(batch):
        values = batch.flatten().to_numpy() % 5_000
        return partitioner.pack(mix_hash64(values).view(np.int64), values)

    def count_values(keys, values):
        assert np.array_equal(keys, mix_hash64(values).view(np.int64))
        distinct, counts = np.unique(values, return_counts=True)
        return distinct, counts, np.full(len(distinct), len(values))

    sequence_col = F.expr("sequence(id * 100, id * 100 + 99)")
    packed_df = map_batches(
        spark.range(200), sequence_col, pack_batch, PACK_FIELDS, size=1_000
    )
    rows = partitioner.gather(
        packed_df, count_values, "value long, copies long, load long"
    ).collect()
    assert sorted(row[:2] for row in rows) == [(value, 4) for value in range(5_000)]
    assert max(row.load for row in rows) < 600
