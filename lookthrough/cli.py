"""Compute all direct and indirect ownership shares from a table of direct stakes."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lookthrough.jobs.ownership import run_ownership_job
from lookthrough.operators.stakes import STANDARD_COLUMNS, StakeColumns
from lookthrough.session import command_session
from lookthrough.sources.endpoints import (
    SAVE_MODES,
    CatalogTable,
    CsvFolder,
    Endpoint,
    ParquetFolder,
)

DEFAULTS = {
    "parent_column": STANDARD_COLUMNS.parent,
    "child_column": STANDARD_COLUMNS.child,
    "relation_column": STANDARD_COLUMNS.relation,
    "save_mode": "append",
    "max_steps": None,
    "log_level": "WARN",
    "master": None,
    "name": "lookthrough",
    "hive_support": False,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job. Invalid arguments exit with status 2 before any data is read or written."""
    args = parse_arguments(argv)
    source, target = _resolve_endpoints(args)
    columns = StakeColumns(args.parent_column, args.child_column, args.relation_column)
    with command_session(
        spark, args.name, args.master, args.hive_support, args.log_level
    ) as session:
        run_ownership_job(
            session, source, target, columns, args.save_mode, max_steps=args.max_steps
        )


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser("lookthrough", description=__doc__, add_help=False)
    _add_shared_options(parser, parent_flags=["-p", "--parent-column"])
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, target_help: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, add_help=False
        )
        subparser.add_argument("-tgt", "--target-name", required=True, help=target_help)
        _add_shared_options(subparser, parent_flags=["--parent-column"])
        return subparser

    csv = add_command("csv", "read and write CSV files with a header", "result folder")
    csv.add_argument(
        "-p", "--path", required=True, help="file or folder of direct stakes"
    )
    csv.add_argument(
        "--quarantine", help="folder for bad lines (RESULT_FOLDER.quarantine)"
    )
    csv.add_argument(
        "--single-file", action="store_true", help="write the result as one file"
    )

    parquet = add_command("parquet", "read and write Parquet files", "result folder")
    parquet.add_argument(
        "-p", "--path", required=True, help="file or folder of direct stakes"
    )

    database = add_command("database", "read and write catalog tables", "result table")
    database.add_argument(
        "-d", "--database-name", required=True, help="database of both tables"
    )
    database.add_argument(
        "-t", "--table-name", required=True, help="table of direct stakes"
    )

    return parser.parse_args(argv, argparse.Namespace(**DEFAULTS))


def _add_shared_options(
    parser: argparse.ArgumentParser, parent_flags: list[str]
) -> None:
    """Add the options accepted both before and after the subcommand."""
    add = parser.add_argument_group(
        "any command", argument_default=argparse.SUPPRESS
    ).add_argument
    add(*parent_flags, help=f"column of the holder's id ({STANDARD_COLUMNS.parent})")
    add(
        "-c",
        "--child-column",
        help=f"column of the company's id ({STANDARD_COLUMNS.child})",
    )
    add(
        "-r",
        "--relation-column",
        help=f"column of the share ({STANDARD_COLUMNS.relation})",
    )
    add(
        "--save-mode",
        choices=SAVE_MODES,
        help="what to do with an earlier result (append)",
    )
    add("--max-steps", type=int, help="fail rather than take more steps than this")
    add("-l", "--log-level", help="Spark's log level (WARN)")
    add("-m", "--master", help="Spark master")
    add("-n", "--name", help="Spark application name")
    add("-h", "--hive-support", action="store_true", help="use the Hive metastore")
    add("--help", action="help", help="show this help and exit")


def _resolve_endpoints(args: argparse.Namespace) -> tuple[Endpoint, Endpoint]:
    if args.command == "csv":
        default_quarantine_dir = f"{args.target_name.rstrip('/')}.quarantine"
        return (
            CsvFolder(args.path, quarantine=args.quarantine or default_quarantine_dir),
            CsvFolder(args.target_name, single_file=args.single_file),
        )
    if args.command == "parquet":
        return ParquetFolder(args.path), ParquetFolder(args.target_name)
    return (
        CatalogTable(args.database_name, args.table_name),
        CatalogTable(args.database_name, args.target_name),
    )
