"""Look-through ownership on Apache Spark: compute direct and indirect shares at any depth."""

from lookthrough.jobs.ownership import run_ownership_job
from lookthrough.operators.closure import StepLimitReached, ownership_closure
from lookthrough.operators.stakes import StakeColumns
from lookthrough.session import build_session
from lookthrough.sources.endpoints import CatalogTable, CsvFolder, ParquetFolder

__all__ = [
    "CatalogTable",
    "CsvFolder",
    "ParquetFolder",
    "StakeColumns",
    "StepLimitReached",
    "build_session",
    "ownership_closure",
    "run_ownership_job",
]
