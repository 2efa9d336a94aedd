"""Run NumPy code on Arrow batches, slicing them to limit Python worker memory usage."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lookthrough.llm.columns import with_struct_fields
from lookthrough.session import is_local

SLICE_SIZE = 1 << 17
ROW_SIZE = 32
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

BatchFunction = Callable[[pa.Array], Sequence]


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    func: BatchFunction,
    schema_ddl: str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``func`` to each slice of ``input_col`` and add the columns in ``schema_ddl``."""
    schema = _prepare_arrow_execution(df.sparkSession, schema_ddl)

    @F.arrow_udf(StructType.fromDDL(schema_ddl))
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, size):
                yield _build_record_batch(func(batch_slice), schema).to_struct_array()

    return with_struct_fields(df, process_batches(input_col))


def map_batches(
    df: DataFrame,
    input_col: Column,
    func: BatchFunction,
    schema_ddl: str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Map each ``input_col`` slice to any number of rows with only the ``schema_ddl`` columns."""
    schema = _prepare_arrow_execution(df.sparkSession, schema_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch.column(0), size):
                yield _build_record_batch(func(batch_slice), schema)

    return df.select(input_col.alias("source")).mapInArrow(process_batches, schema_ddl)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Sequence], schema_ddl: str
) -> DataFrame:
    """Map each ``key`` group to rows matching ``schema_ddl``. The caller must bound group sizes."""
    schema = _prepare_arrow_execution(df.sparkSession, schema_ddl)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_build_record_batch(func(group), schema)])

    return df.groupBy(key).applyInArrow(process_group, schema_ddl)


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` text bytes or list items, keeping values whole."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) + (
        1 if is_list else ROW_SIZE
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // size, prepend=-1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def build_list_array(
    lengths: Sequence[int], values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def _build_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_arrow_execution(spark: SparkSession, schema_ddl: str) -> pa.Schema:
    """Configure the session for Arrow execution and return the Arrow schema for ``schema_ddl``.

    In local mode, adds this package to the workers' ``PYTHONPATH``. Also caps the batch size unless
    the session already sets a limit, because executors hold several off-heap copies of each batch
    and do not release that memory.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    project_root = str(Path(__file__).resolve().parents[2])
    python_paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local(sc.master) and project_root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*python_paths, project_root])
    return to_arrow_schema(StructType.fromDDL(schema_ddl))
