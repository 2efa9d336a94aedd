"""Run a predefined query, a long-running batch job or a streaming job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from lookthrough.catalogue import FEED_JOBS, QUERIES
from lookthrough.jobs.backfill import backfill_closure
from lookthrough.jobs.resumable import run_resumable_job
from lookthrough.session import command_session
from lookthrough.sources.endpoints import ParquetFolder
from lookthrough.sources.register import read_tables, table_path
from lookthrough.streaming.feed import feed_stream
from lookthrough.streaming.ingest import ingest_job


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = parse_arguments(argv)
    with command_session(spark, master=options.master) as session:
        options.run(session, options)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser("lookthrough.run", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    query = subparsers.add_parser("query", help="save a query's rows to TARGET/result")
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of %(choices)s"
    )
    query.set_defaults(run=_run_query)

    resume = subparsers.add_parser(
        "resume", help="start or go on with a long run of the closure"
    )
    resume.add_argument("run_id", help="the same for every start of one run")
    resume.add_argument(
        "--progress", required=True, help="folder for the finished steps"
    )
    resume.set_defaults(run=_run_resume)

    backfill = subparsers.add_parser(
        "backfill", help="write the closure for past reporting dates"
    )
    backfill.add_argument(
        "dates", nargs="+", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    backfill.set_defaults(run=_run_backfill)

    follow = subparsers.add_parser(
        "follow", help="keep a result current from the change feed"
    )
    follow.add_argument("name", choices=FEED_JOBS)
    follow.set_defaults(run=_run_follow)

    ingest = subparsers.add_parser("ingest", help="load CSV deliveries as they land")
    ingest.set_defaults(run=_run_ingest)

    for subparser in (query, resume, backfill, follow):
        subparser.add_argument(
            "--register", required=True, help="folder of the register's tables"
        )
    for subparser in (follow, ingest):
        subparser.add_argument(
            "--path", required=True, help="folder where the new files land"
        )
        subparser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    for subparser in subparsers.choices.values():
        subparser.add_argument("--target", required=True, help="folder for all output")
        subparser.add_argument("--master", help="Spark master")
    return parser.parse_args(argv)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a query's rows to ``result`` and side outputs, such as a quarantine, to ``stored``."""
    query = QUERIES[options.name]
    accepts_out_dir = "out_dir" in inspect.signature(query).parameters
    query_kwargs = {"out_dir": f"{options.target}/stored"} if accepts_out_dir else {}
    query(spark, options.register, **query_kwargs).write.parquet(
        f"{options.target}/result"
    )


def _run_resume(spark: SparkSession, options: argparse.Namespace) -> None:
    source = ParquetFolder(table_path(options.register, "relations"))
    run_resumable_job(spark, source, options.target, options.progress, options.run_id)


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    relations, feed = read_tables(
        spark, options.register, "relations", "relation_changes"
    )
    backfill_closure(relations, feed, options.dates, options.target)


def _run_follow(spark: SparkSession, options: argparse.Namespace) -> None:
    build_job, table_names = FEED_JOBS[options.name]
    tables = read_tables(spark, options.register, *table_names)
    job = build_job(feed_stream(spark, options.path), *tables, options.target)
    job.start(options.every).awaitTermination()


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    ingest_job(spark, options.path, options.target).start(
        options.every
    ).awaitTermination()


if __name__ == "__main__":
    main()
