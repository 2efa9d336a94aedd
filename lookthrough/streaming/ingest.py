"""Streaming ingestion of CSV deliveries from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookthrough.operators.stakes import STANDARD_COLUMNS
from lookthrough.sources.deliveries import (
    get_accepted_rows,
    parse_and_validate_lines,
    in_file_order,
    get_rejected_rows,
    read_text_lines,
    warn_of_hidden_files,
)
from lookthrough.sources.revisions import BatchLog
from lookthrough.streaming.feed import StreamJob

STAKES_SCHEMA = (
    "file_name string, party_id bigint, child_id bigint, relations_value double"
)
QUARANTINE_SCHEMA = "file_name string, reason string, line_text string"


def ingest_job(
    spark: SparkSession, landing_dir: str, path: str, files_per_batch: int | None = None
) -> StreamJob:
    """Append valid rows to ``path/stakes`` and invalid rows to ``path/quarantine``.

    The job's result has the columns ``(file_name, accepted_count, rejected_count, share_sum)``.
    """
    stakes = BatchLog(spark, f"{path}/stakes", STAKES_SCHEMA)
    quarantine = BatchLog(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        parsed_lines = parse_and_validate_lines(
            lines, STANDARD_COLUMNS, layout=STANDARD_COLUMNS
        )
        stakes.append(batch_id, get_accepted_rows(parsed_lines))
        quarantine.append(batch_id, get_rejected_rows(parsed_lines))

    def summarize_by_file() -> DataFrame:
        warn_of_hidden_files(spark, landing_dir)
        lines = stakes.read().unionByName(quarantine.read(), allowMissingColumns=True)
        return lines.groupBy("file_name").agg(
            F.count("relations_value").alias("accepted_count"),
            F.count("reason").alias("rejected_count"),
            F.expr("coalesce(sum(relations_value), 0) AS share_sum"),
        )

    warn_of_hidden_files(spark, landing_dir)
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return StreamJob(
        read_text_lines(reader, landing_dir),
        path,
        process_batch,
        summarize_by_file,
        prepare=in_file_order,
    )
