"""Group large numbers of narrow rows by shuffling them as compressed Arrow batches.

Spark shuffles row by row, and for a row of a few numbers, framing overhead is half the size even
after compression. Here each task buffers its rows and emits one compressed batch (a *parcel*) per
group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

GATHERED_ROWS = 1_000_000

ArrowTransform = Callable[[pa.Table], pa.Table]


def apply_to_buckets(
    frame: DataFrame,
    lot: str,
    num_partitions: int,
    func: ArrowTransform,
    schema: StructType | str,
    alike: Sequence[str] = (),
    combine: ArrowTransform | None = None,
) -> DataFrame:
    """Apply ``func`` to each bucket, like ``groupBy(lot).applyInArrow(func, schema)``.

    ``lot`` names a non-null int column that identifies buckets of bounded size; it is not passed
    to ``func``. Rows are sorted by the ``alike`` columns to improve compression. ``combine`` is an
    optional map-side combiner that reduces the rows before the shuffle.
    """
    payload_schema = to_arrow_schema(frame.drop(lot).schema)
    flush_threshold = GATHERED_ROWS
    sort_keys = [(name, "ascending") for name in (lot, *alike)]

    def compress_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        table = (
            (combine(table) if combine else table).combine_chunks().sort_by(sort_keys)
        )
        bucket_ids, *slices = np.unique(
            table[lot].to_numpy(), return_index=True, return_counts=True
        )
        (batch,) = table.drop_columns(lot).cast(payload_schema).to_batches()
        serialized = [
            batch.slice(offset, length).serialize() for offset, length in zip(*slices)
        ]
        compressed = [
            pa.compress(payload, "zstd", asbytes=True) for payload in serialized
        ]
        return pa.record_batch(
            {
                "lot": bucket_ids,
                "size": list(map(len, serialized)),
                "parcel": compressed,
            }
        )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += len(batch)
            if row_count >= flush_threshold:
                yield compress_batches(buffer)
                buffer, row_count = [], 0
        if row_count:
            yield compress_batches(buffer)

    def process_bucket(bucket: pa.Table) -> pa.Table:
        batches = [
            pa.ipc.read_record_batch(
                pa.decompress(payload, size, "zstd"), payload_schema
            )
            for payload, size in zip(
                bucket["parcel"].to_pylist(), bucket["size"].to_pylist()
            )
        ]
        return func(pa.Table.from_batches(batches).combine_chunks())

    payloads = frame.mapInArrow(
        compress_partition, "lot int, size bigint, parcel binary"
    )
    return (
        payloads.repartitionById(num_partitions, "lot")
        .groupBy("lot")
        .applyInArrow(process_bucket, schema)
    )
