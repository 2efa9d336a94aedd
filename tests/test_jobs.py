"""Tests for reads, writes, the CLI, and jobs that maintain persisted results."""

from __future__ import annotations

from datetime import date
from functools import partial
from pathlib import Path
from random import Random
from unittest.mock import Mock
from uuid import uuid4

import pytest
from pyspark.errors import AnalysisException

from lookthrough import (
    CatalogTable,
    CsvFolder,
    ParquetFolder,
    StakeColumns,
    StepLimitReached,
    cli,
    run,
    run_ownership_job,
)
from lookthrough.jobs.backfill import backfill_closure
from lookthrough.jobs.ownership import save_result
from lookthrough.jobs.resumable import run_resumable_job
from lookthrough.jobs.reviews import publish_validated_totals, report_discrepancies
from lookthrough.jobs.stakes import StakeTable, merge_persons
from lookthrough.operators.changes import FEED_SCHEMA
from lookthrough.operators.stakes import STANDARD_COLUMNS, aggregate_holdings
from lookthrough.queries.closure import merged_party_closure
from lookthrough.queries.stakes import (
    CLEAN_HOLDINGS_SQL,
    clean_holdings,
    relation_changes_merge,
)
from lookthrough.sources.deliveries import HiddenFileError
from lookthrough.sources.register import read_table
from tests import brute
from tests.compare import assert_matches_sql, assert_same_rows, to_rows
from tests.graphs import chain, frame, relations_frame
from tests.registers import make_change

STAKES = [(1, 2, 0.5), (2, 3, 1 / 3)]
TOTALS = [*STAKES, (1, 3, 1 / 6)]


@pytest.fixture
def database(spark, tmp_path) -> str:
    name = f"db_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}'")
    return name


@pytest.fixture(params=["csv", "parquet", "table"])
def endpoint(request, tmp_path, database):
    """Return a factory that builds a CSV, Parquet or table endpoint from a name."""
    return {
        "csv": lambda name: CsvFolder(f"{tmp_path}/{name}"),
        "parquet": lambda name: ParquetFolder(f"{tmp_path}/{name}"),
        "table": partial(CatalogTable, database),
    }[request.param]


def seed_target(spark, target, rows):
    target.write(relations_frame(spark, rows).coalesce(2), "append")
    return target


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_job_calls_hook_after_saving_totals(spark, endpoint):
    source = seed_target(spark, endpoint("stakes"), STAKES)
    target = endpoint("totals")
    snapshots = []

    def hook() -> None:
        snapshots.append(to_rows(target.read(spark, STANDARD_COLUMNS)))

    run_ownership_job(spark, source, target, after_save=hook)
    assert [sorted(rows) for rows in snapshots] == [sorted(TOTALS)]
    assert_same_rows(source.read(spark, STANDARD_COLUMNS), STAKES)


def test_save_modes(spark, endpoint):
    target = seed_target(spark, endpoint("totals"), STAKES)
    hook = Mock()
    totals = relations_frame(spark, TOTALS)
    with pytest.raises(AnalysisException):
        save_result(totals, target, "errorifexists", hook)
    hook.assert_not_called()
    for mode, expected in (
        ("ignore", STAKES),
        ("append", STAKES + TOTALS),
        ("overwrite", TOTALS),
    ):
        save_result(totals, target, mode)
        assert_same_rows(target.read(spark, STANDARD_COLUMNS), expected)


def test_invalid_arguments_fail_before_writing(spark, endpoint, tmp_path):
    source = seed_target(spark, endpoint("stakes"), STAKES)
    target = endpoint("totals")
    with pytest.raises(ValueError, match="its own source"):
        run_ownership_job(spark, source, source)
    with pytest.raises(ValueError, match="save mode"):
        run_ownership_job(spark, source, target, save_mode="merge")
    with pytest.raises((AnalysisException, ValueError), match="owner"):
        run_ownership_job(spark, source, target, StakeColumns(parent="owner"))
    assert not (tmp_path / "totals").exists()


def test_catalog_table_is_refreshed_before_read(spark, database, tmp_path):
    source = seed_target(spark, CatalogTable(database, "stakes"), STAKES[:1])
    assert spark.table(source.name).count() == 1
    seed_target(spark, ParquetFolder(f"{tmp_path}/stakes"), STAKES[1:])
    cli.main(["database", "-d", database, "-t", "stakes", "-tgt", "totals"], spark)
    assert_same_rows(spark.table(f"{database}.totals"), TOTALS)


def test_cli_accepts_custom_column_names_and_writes_single_file(spark, tmp_path):
    (tmp_path / "in.csv").write_text("part,note,owned,owner\n0.5,a,2,1\n0.5,b,3,2\n")
    file_args = ["-p", f"{tmp_path}/in.csv", "-tgt", f"{tmp_path}/out", "--single-file"]
    cli.main(["-p", "owner", "-c", "owned", "csv", *file_args, "-r", "part"], spark)
    [output_file] = (tmp_path / "out").glob("*.csv")
    header, *lines = output_file.read_text().splitlines()
    assert (header, sorted(lines)) == (
        "owner,owned,part",
        ["1,2,0.5", "1,3,0.25", "2,3,0.5"],
    )


def test_cli_runs_query_by_name(spark, odd_dir, tmp_path):
    run.main(
        ["query", "clean_holdings", "--register", odd_dir, "--target", str(tmp_path)],
        spark,
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), CLEAN_HOLDINGS_SQL, odd_dir
    )
    assert not spark.read.parquet(f"{tmp_path}/stored/quarantine").isEmpty()


def test_cli_runs_resume_and_backfill_jobs(spark, tmp_path):
    seed_target(spark, ParquetFolder(f"{tmp_path}/relations.parquet"), STAKES)
    frame(spark, [], FEED_SCHEMA).write.parquet(f"{tmp_path}/relation_changes.parquet")
    for command in ["resume", "a", "--progress", f"{tmp_path}/steps"], [
        "backfill",
        "2024-01-01",
    ]:
        target = f"{tmp_path}/{command[0]}"
        run.main([*command, "--register", str(tmp_path), "--target", target])
        assert_same_rows(spark.read.parquet(target).select(*STANDARD_COLUMNS), TOTALS)


@pytest.mark.parametrize(
    "arguments",
    ["", "-c x", "csv -p a", "parquet -tgt b", "database -t a -tgt b", "orc -p a"],
)
def test_cli_exits_with_error_on_invalid_usage(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.split())
    assert exc_info.value.code == 2


def test_interrupted_run_resumes_and_writes_result_once(spark, tmp_path):
    reports = to_rows({**chain(6), (0, 2): 0.1})
    source = seed_target(spark, ParquetFolder(f"{tmp_path}/stakes"), reports)
    result_dir = tmp_path / "totals"
    progress_dir = tmp_path / "progress"
    run_job = partial(
        run_resumable_job, spark, source, str(result_dir), str(progress_dir), "first"
    )
    with pytest.raises(StepLimitReached):
        run_job(max_steps=3)
    assert not result_dir.exists()
    # Simulate the staging files left by a step that was interrupted mid-write.
    (progress_dir / "run=first/_staging-0").mkdir()
    (progress_dir / "run=first/_staging-0/part-0.parquet").write_text("cut off")
    mtimes_before = get_file_mtimes(progress_dir)

    assert run_job() and not run_job()
    assert get_file_mtimes(progress_dir).items() > mtimes_before.items()
    assert_same_rows(
        spark.read.parquet(str(result_dir)).drop("run"), brute.closure(reports)
    )


def test_backfill_overwrites_only_rerun_dates(spark, tmp_path):
    relations = relations_frame(spark, [(1, 2, 0.5)])
    day1, day2, day3 = (date(2024, 3, day) for day in (1, 2, 3))
    feed = [make_change(1, 1, 2, 0.7, hours=0)]
    backfill = partial(backfill_closure, relations, result_dir=str(tmp_path))
    backfill(frame(spark, feed, FEED_SCHEMA), [day1, day2, day3])
    feed += [
        make_change(2, 1, 2, 0.1, -5),
        make_change(3, 1, 2, 0.9, 5),
        make_change(4, 1, 2, None, 30, "end"),
    ]
    actual = backfill(frame(spark, feed, FEED_SCHEMA), [day2, day3])
    assert_same_rows(actual, [(day1, 1, 2, 0.5), (day2, 1, 2, 0.9)])


def test_cleaning_quarantines_invalid_reports_with_a_reason(spark, odd_dir, tmp_path):
    for _ in range(2):
        clean_holdings(spark, odd_dir, str(tmp_path))
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine").filter("party_id = -1")
    assert quarantine.count() == 6
    assert dict(to_rows(quarantine.select("child_id", "reason"))) == {
        None: "null_id",
        **dict.fromkeys([-3, -4, -5], "out_of_range"),
        -6: "null_share",
        -7: "zero_share",
    }


def test_feed_merge_quarantines_changes_with_missing_id(spark, odd_dir, tmp_path):
    relation_changes_merge(spark, odd_dir, str(tmp_path))
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert to_rows(quarantine.filter("change_id < 0").select("change_id")) == [(-1,)]


def test_merge_persons_writes_id_mapping(spark, odd_dir, tmp_path):
    merged_party_closure(spark, odd_dir, str(tmp_path))
    holdings = aggregate_holdings(relations_frame(spark, STAKES))
    merge_persons(
        holdings, read_table(spark, odd_dir, "parties"), f"{tmp_path}/merged_ids"
    )
    mapping = spark.read.parquet(f"{tmp_path}/merged_ids")
    assert_same_rows(mapping.filter("merged_id < 0"), [(-20, -21, 1), (-20, -21, 2)])


def test_merge_handles_duplicate_and_out_of_order_batches(spark, tmp_path):
    table = StakeTable(spark, str(tmp_path))
    table.initialise(relations_frame(spark, STAKES * 2))
    newer_batch = [
        make_change(2, 1, 2, None, 9, "end"),
        make_change(3, None, 2, 0.1, 0),
    ]
    for batch in (
        newer_batch,
        newer_batch,
        [make_change(1, 1, 2, 0.9, 0), make_change(4, 5, 6, None, 0)],
    ):
        table.merge(frame(spark, batch, FEED_SCHEMA))
    assert_same_rows(table.read(), [STAKES[1], STAKES[1], (5, 6, None)])
    assert to_rows(table.quarantine.read().select("change_id")) == [(3,)]


def test_run_on_shallow_graph_can_defer_publishing(spark, tmp_path):
    source = seed_target(spark, ParquetFolder(f"{tmp_path}/stakes"), STAKES)
    result_dir = tmp_path / "totals"
    progress_dir = tmp_path / "progress"
    run_job = partial(
        run_resumable_job, spark, source, str(result_dir), str(progress_dir), "first"
    )
    assert not run_job(max_steps=3, publish=False) and not result_dir.exists()
    mtimes_before = get_file_mtimes(progress_dir)
    assert run_job() and get_file_mtimes(progress_dir) == mtimes_before
    assert_same_rows(spark.read.parquet(str(result_dir)).drop("run"), TOTALS)


def test_skips_source_read_when_save_mode_prevents_write(spark, endpoint):
    target = seed_target(spark, endpoint("totals"), STAKES)
    run_ownership_job(spark, endpoint("absent"), target, save_mode="ignore")
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        run_ownership_job(spark, endpoint("absent"), target, save_mode="errorifexists")
    assert_same_rows(target.read(spark, STANDARD_COLUMNS), STAKES)


def test_default_csv_command_quarantines_malformed_lines_and_warns_on_hidden_files(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    # The last two lines are intentionally malformed.
    lines = [",".join(STANDARD_COLUMNS), "1,2,0.5", "1,2", "1,2,3,4"]
    for name in ("a.csv", "_b.csv"):
        (tmp_path / "in" / name).write_text("\n".join(lines))
    with pytest.warns(HiddenFileError, match="_b.csv"):
        cli.main(["csv", "-p", f"{tmp_path}/in", "-tgt", f"{tmp_path}/out/"], spark)
    assert_same_rows(
        CsvFolder(f"{tmp_path}/out").read(spark, STANDARD_COLUMNS), [(1, 2, 0.5)]
    )
    rejected = [("a.csv", "field_count", line) for line in ("1,2", "1,2,3,4")]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out.quarantine"), rejected)


def test_publish_quarantines_each_invalid_total_once(spark, tmp_path):
    stakes = [(1, 2, 0.5), (2, 3, 0.1), (2, 3, 0.1), (3, 4, 2.0)]
    stakes += [(5, 6, 1.0), (6, 7, 0.6), (5, 7, 0.6)]
    repairs = publish_validated_totals(relations_frame(spark, stakes), str(tmp_path))
    assert_same_rows(repairs, [(2, 3, 4, 0), (3, 4, 3, 1)])
    published, quarantined = (
        spark.read.parquet(f"{tmp_path}/release=1/{name}")
        for name in ("totals", "quarantine")
    )
    assert_same_rows(published, [(1, 2, 0.5), (5, 6, 1.0), (6, 7, 0.6)])
    reasons = dict.fromkeys([(1, 3), (1, 4), (2, 3), (2, 4)], "doubtful_stake")
    reasons |= dict.fromkeys([(3, 4), (5, 7)], "impossible")
    assert_same_rows(quarantined.drop("relations_value"), reasons)


def test_discrepancies_are_reported_for_declared_companies_only(spark, tmp_path):
    declared = relations_frame(
        spark, [(1, 7, 0.3), (2, 7, 0.25), (3, 7, 0.4), (4, 7, 0.9)]
    )
    recorded = relations_frame(spark, [(2, 7, 0.3), (3, 7, 0.5), (1, 8, 1.0)])
    persons = frame(
        spark, dict.fromkeys([1, 2, 3], "person"), "party_id bigint, party_kind string"
    )
    actual = report_discrepancies(declared, recorded, persons, str(tmp_path))
    assert_same_rows(
        actual, [(7, 1, "unconfirmed", 0.3, None), (7, 2, "undeclared", 0.25, 0.3)]
    )
