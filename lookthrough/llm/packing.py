"""Shuffle large volumes of integer pairs as packed arrays, one row per mapper and key range.

One row per pair would take several times the space. With millions of ranges, however, a mapper has
barely more than one pair per range. Pairs are then shuffled in two stages, via intermediate groups
that each merge a coarse range from a subset of the mappers, so rows stay densely packed at scale.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lookthrough.llm.batches import map_groups
from lookthrough.llm.hashing import find_runs

DIRECT_RANGES = 4_096
PACK_FIELDS = "range_no long, keys binary, values binary, repeats binary"


@dataclass(frozen=True)
class HashRangePartitioner:
    """Partitions keys into at least ``count`` ranges by their upper 32 bits.

    Keys must be 64-bit hashes. With a 32-bit ``key_type``, only their lower 32 bits are retained.
    Up to ``direct`` ranges need only a single shuffle stage.
    """

    count: int
    key_type: type = np.int64
    direct: int = DIRECT_RANGES

    def pack(self, keys: np.ndarray, values: np.ndarray) -> Sequence:
        """Pack one mapper's key-value pairs into the ``PACK_FIELDS`` columns."""
        if self.count <= self.direct:
            return _pack_pairs(keys, values, self.count, self.key_type)
        range_offset = int(keys.sum()) % self._coarse * self._coarse
        return _pack_pairs(keys, values, self._coarse, np.int64, range_offset)

    def gather(
        self,
        packed_df: DataFrame,
        reduce_fn: Callable[[np.ndarray, np.ndarray], Sequence],
        schema: str,
    ) -> DataFrame:
        """Apply ``reduce_fn`` to each range's keys and values, returning rows with ``schema``."""

        def repartition_group(group: pa.Table) -> Sequence:
            return _pack_pairs(
                *_unpack_pairs(group, np.int64), self._coarse**2, self.key_type
            )

        def reduce_group(group: pa.Table) -> Sequence:
            return reduce_fn(*_unpack_pairs(group, self.key_type))

        if self.count > self.direct:
            packed_df = map_groups(
                packed_df, "range_no", repartition_group, PACK_FIELDS
            )
        return map_groups(packed_df, "range_no", reduce_group, schema)

    @property
    def _coarse(self) -> int:
        return math.isqrt(self.count) + 1


def _pack_pairs(
    keys: np.ndarray,
    values: np.ndarray,
    n_ranges: int,
    key_type: type,
    range_offset: int = 0,
) -> Sequence:
    """Pack pairs into one row per range, preserving their order and run-length encoding values."""
    range_ids = ((keys >> 32) % n_ranges).astype(np.min_scalar_type(n_ranges))
    order = np.argsort(range_ids, kind="stable")
    rows = []
    for start, count in zip(*find_runs(range_ids[order])):
        indices = order[start : start + count]
        run_starts, run_lengths = find_runs(values[indices])
        arrays = (
            keys[indices].astype(key_type),
            values[indices[run_starts]],
            run_lengths.astype(np.int32),
        )
        rows.append(
            (
                range_offset + int(range_ids[indices[0]]),
                *(array.tobytes() for array in arrays),
            )
        )
    return [[row[column] for row in rows] for column in range(4)]


def _unpack_pairs(packed: pa.Table, key_type: type) -> tuple[np.ndarray, np.ndarray]:
    keys, values, run_lengths = (
        np.frombuffer(b"".join(packed[name].to_pylist()), dtype)
        for name, dtype in (
            ("keys", key_type),
            ("values", np.int64),
            ("repeats", np.int32),
        )
    )
    return keys, np.repeat(values, run_lengths)
