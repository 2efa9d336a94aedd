"""Read CSV files of stakes line by line so that no record is silently dropped."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lookthrough.functions.csv_lines import field_text, parse_stake_lines, split_fields
from lookthrough.plans.scratch import materialize
from lookthrough.sources.files import Folder


class InvalidDeliveryError(ValueError):
    """Raised when a delivered file fails validation."""


class HiddenFileError(UserWarning):
    """Warning for a delivered file that Spark skips because its name marks it as hidden."""


def warn_of_hidden_files(spark: SparkSession, path: str) -> None:
    """Warn about hidden files without failing the job, as they are usually uploads in progress."""
    if file_names := Folder(spark, path).hidden_files():
        message = f"{path} has files that are not read while their names start with _ or a dot"
        warnings.warn(
            f"{message}: {', '.join(file_names)}", HiddenFileError, stacklevel=2
        )


def read_text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read lines from a file or directory, in batch or streaming mode. Files remain splittable."""
    return reader.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_path"),
        # The file name is URI-encoded, so escape literal plus signs before decoding it.
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_split"),
        F.regexp_replace("value", r"\r\z", "").alias("line_text"),
    )


def in_file_order(lines: DataFrame) -> DataFrame:
    """Add a unique ``position`` to ``read_text_lines`` output, increasing within each file split.

    Each split is read sequentially by one task, so a retry produces the same positions.
    """
    return lines.withColumn("position", F.monotonically_increasing_id())


def parse_and_validate_lines(
    numbered_lines: DataFrame,
    columns: Sequence[str],
    layout: Sequence[str] | None = None,
) -> DataFrame:
    """Parse the data lines from ``in_file_order`` once, for both accepted and rejected rows.

    ``columns`` are resolved against each file's header, case-insensitively as in Spark.
    If provided, ``layout`` overrides the column names in the headers.
    """
    columns = [name.lower() for name in columns]
    if layout is None:
        header = F.transform(
            split_fields(F.lower(F.min_by("line_text", "position"))), field_text
        )
    else:
        header = F.lit([name.lower() for name in layout])
    headers = materialize(
        numbered_lines.filter("in_first_split")
        .groupBy("file_path")
        .agg(F.min("position").alias("header_position"), header.alias("header"))
    )
    has_all_columns = F.size(F.array_except(F.lit(columns), "header")).eqNullSafe(0)
    if invalid_header := headers.filter(~has_all_columns).first():
        raise InvalidDeliveryError(
            f"the header of {invalid_header.file_path} does not name all of {columns}"
        )
    data_lines = numbered_lines.join(headers, "file_path").filter(
        "position <> header_position"
    )
    return materialize(
        parse_stake_lines(data_lines, F.col("header"), columns).selectExpr(
            "file_name",
            "status",
            "party_id",
            "child_id",
            "relations_value",
            "if(status = 'ok', NULL, line_text) AS line_text",
        )
    )


def get_accepted_rows(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.filter("status = 'ok'").drop("status", "line_text")


def get_rejected_rows(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.filter("status <> 'ok'").selectExpr(
        "file_name", "status AS reason", "line_text"
    )
