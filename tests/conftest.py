"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lookthrough import build_session
from tests.registers import write_empty_register, write_edge_case_register

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    with build_session("tests", "local[*]", settings=settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample registers sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    """Create a copy of the smallest sample register with edge-case rows added to its tables."""
    return write_edge_case_register(
        data_root / "sf0.001", tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def tiny_dir(empty_dir, tmp_path_factory) -> str:
    """Create a register containing only the edge-case rows."""
    return write_edge_case_register(Path(empty_dir), tmp_path_factory.mktemp("tiny"))


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory) -> str:
    return write_empty_register(data_root / "sf0.001", tmp_path_factory.mktemp("empty"))
