"""Jobs that validate and reconcile ownership totals before downstream use."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lookthrough.operators.comparison import owner_discrepancies
from lookthrough.operators.reliance import audit_totals
from lookthrough.operators.stakes import aggregate_holdings
from lookthrough.plans.scratch import discarding_scratch
from lookthrough.sources.files import Folder


def publish_validated_totals(relations: DataFrame, output_dir: str) -> DataFrame:
    """Publish valid totals and return the stakes that cause other totals to fail validation.

    Each run atomically creates a ``release=N`` directory containing ``totals``, ``quarantine``
    and ``repairs``.
    """

    def write_release(path: str) -> None:
        audited, repairs = audit_totals(aggregate_holdings(relations))
        audited.filter("reason IS NULL").drop("reason").write.parquet(f"{path}/totals")
        audited.filter("reason IS NOT NULL").write.parquet(f"{path}/quarantine")
        repairs.write.parquet(f"{path}/repairs")

    spark = relations.sparkSession
    with discarding_scratch():
        release_path = Folder(spark, output_dir).publish_next("release", write_release)
    return spark.read.parquet(f"{release_path}/repairs")


def report_discrepancies(
    declared: DataFrame, recorded: DataFrame, parties: DataFrame, output_dir: str
) -> DataFrame:
    """Publish beneficial owners found in only one of the two totals tables as ``report=N``."""
    spark = declared.sparkSession
    report = owner_discrepancies(declared, recorded, parties)
    return spark.read.parquet(
        Folder(spark, output_dir).publish_next("report", report.write.parquet)
    )
