"""CSV, Parquet and catalog endpoints for reading direct stakes and writing ownership totals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lookthrough.functions.names import quoted
from lookthrough.sources.deliveries import (
    InvalidDeliveryError,
    get_accepted_rows,
    parse_and_validate_lines,
    in_file_order,
    get_rejected_rows,
    read_text_lines,
    warn_of_hidden_files,
)
from lookthrough.sources.files import Folder

SAVE_MODES = ("append", "overwrite", "ignore", "errorifexists")


@dataclass(frozen=True)
class CsvFolder:
    """A directory of CSV files with headers.

    On read, invalid lines are appended as Parquet to the ``quarantine`` directory, or raise
    ``InvalidDeliveryError`` if none is set. ``layout`` overrides the column names in the headers.
    On write, ``single_file`` repartitions to one partition, so use it only for small results.
    """

    path: str
    quarantine: str | None = None
    layout: Sequence[str] | None = None
    single_file: bool = False

    def read(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        warn_of_hidden_files(spark, self.path)
        lines = in_file_order(read_text_lines(spark.read, self.path))
        parsed_lines = parse_and_validate_lines(lines, columns, self.layout)
        if self.quarantine:
            get_rejected_rows(parsed_lines).write.mode("append").parquet(
                self.quarantine
            )
        elif rejected_row := get_rejected_rows(parsed_lines).first():
            raise InvalidDeliveryError(
                f"{rejected_row.file_name} has a bad line ({rejected_row.reason}); name a quarantine"
            )
        return get_accepted_rows(parsed_lines).drop("file_name").toDF(*columns)

    def write(self, df: DataFrame, save_mode: str) -> None:
        # Use repartition instead of coalesce to preserve upstream parallelism.
        output_df = df.repartition(1) if self.single_file else df
        output_df.write.csv(self.path, mode=save_mode, header=True)

    def exists(self, spark: SparkSession) -> bool:
        return Folder(spark, self.path).exists()


@dataclass(frozen=True)
class ParquetFolder:
    """A Parquet file or directory, read with its stored schema and written with ``compression``."""

    path: str
    compression: str = "zstd"

    def read(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        return spark.read.parquet(self.path).select(*map(quoted, columns))

    def write(self, df: DataFrame, save_mode: str) -> None:
        df.write.parquet(self.path, mode=save_mode, compression=self.compression)

    def exists(self, spark: SparkSession) -> bool:
        return Folder(spark, self.path).exists()


@dataclass(frozen=True)
class CatalogTable:
    """A table in the session's catalog. A new Parquet table is written with ``compression``."""

    database: str
    table: str
    compression: str = "zstd"

    @property
    def name(self) -> str:
        return f"{quoted(self.database)}.{quoted(self.table)}"

    def read(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """Refresh and read the table, picking up file changes made outside the catalog."""
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name).select(*map(quoted, columns))

    def write(self, df: DataFrame, save_mode: str) -> None:
        """Write to the table, creating it if needed. Appends keep its format and column order."""
        spark = df.sparkSession
        if save_mode == "append" and self.exists(spark):
            df.select(*map(quoted, spark.table(self.name).columns)).write.insertInto(
                self.name
            )
        elif spark.conf.get("spark.sql.sources.default").lower() == "parquet":
            df.write.saveAsTable(
                self.name, mode=save_mode, compression=self.compression
            )
        else:
            df.write.saveAsTable(self.name, mode=save_mode)

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.name)


Endpoint = CsvFolder | ParquetFolder | CatalogTable


def endpoints_overlap(spark: SparkSession, left: Endpoint, right: Endpoint) -> bool:
    """Return whether writing to one endpoint would modify the other's data."""
    if isinstance(left, CatalogTable) and isinstance(right, CatalogTable):
        return left.name.lower() == right.name.lower()
    if isinstance(left, CatalogTable) or isinstance(right, CatalogTable):
        return False
    return Folder(spark, left.path).overlaps(Folder(spark, right.path))
