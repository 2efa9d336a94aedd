"""Test what-if and temporal operators on complex graphs, and control on hand-computed cases."""

from __future__ import annotations

from random import Random
from types import SimpleNamespace

from lookthrough.operators.cascades import simulate_failure_cascades
from lookthrough.operators.changes import FEED_SCHEMA
from lookthrough.operators.periods import build_stake_periods
from lookthrough.operators.reliance import find_decisive_sales
from lookthrough.operators.stakes import aggregate_holdings
from lookthrough.operators.timeline import find_periods_above_threshold
from lookthrough.queries.control import change_of_control
from lookthrough.queries.markets import ownership_concentration
from tests import models
from tests.compare import assert_same_rows
from tests.graphs import (
    chain,
    frame,
    random_reports,
    random_stakes,
    relations_frame,
    stakes_frame,
)
from tests.registers import DAY, make_change

PERSONS = set(range(0, 480, 2))


def persons_frame(spark):
    return frame(
        spark, dict.fromkeys(PERSONS, "person"), "party_id bigint, party_kind string"
    )


def register(spark, register_dir, stakes: list[tuple], feed: list[tuple] = ()) -> str:
    relations = relations_frame(spark, stakes).selectExpr(
        "*", f"DATE '{DAY}' AS reported_on"
    )
    relations.write.parquet(f"{register_dir}/relations.parquet")
    frame(spark, feed, FEED_SCHEMA).write.parquet(
        f"{register_dir}/relation_changes.parquet"
    )
    return str(register_dir)


def test_decisive_sales_match_reference_model(spark):
    reports = [report for report in random_reports(21) if report[0] != report[1]]
    actual = find_decisive_sales(
        aggregate_holdings(relations_frame(spark, reports)), persons_frame(spark)
    )
    assert_same_rows(actual, models.compute_sale_impacts(reports, PERSONS))


def test_owner_periods_match_point_in_time_closures(spark):
    rng, reports = Random(22), random_reports(22)
    pairs = [
        report[:2] for report in rng.choices(reports, k=400) + random_reports(23)[::3]
    ]
    changes = [
        make_change(
            change_id, *pair, rng.random(), rng.randrange(9), rng.choice(["set", "end"])
        )
        for change_id, pair in enumerate(pairs)
    ]
    feed = frame(spark, changes, FEED_SCHEMA)
    stakes = build_stake_periods(relations_frame(spark, reports), feed, models.START)
    sorted_changes = feed.orderBy("effective_at", "change_id").toArrow().to_pylist()
    expected = models.compute_owner_periods(
        reports, [SimpleNamespace(**row) for row in sorted_changes], PERSONS
    )
    assert_same_rows(
        find_periods_above_threshold(stakes, persons_frame(spark)), expected
    )


def test_failures_cascade_and_losses_accumulate(spark):
    rng = Random(24)
    stakes = random_stakes(24) | chain(5, first=500, share=1.0)
    equity = {
        party: rng.choice([None, -5, 1, 2, 3, 10, 30, 100]) for party in range(480)
    }
    equity |= dict.fromkeys(range(500, 506), 7)
    accounts = frame(spark, equity, "party_id bigint, equity bigint")
    expected = models.simulate_failures(
        stakes, {p: amount for p, amount in equity.items() if (amount or 0) > 0}
    )
    assert max(wave for _, _, wave, _ in expected) >= 3
    assert_same_rows(
        simulate_failure_cascades(stakes_frame(spark, stakes), accounts), expected
    )


def test_detects_majority_across_paths_of_unequal_length(spark, tmp_path):
    stakes = [(1, 2, 1.0), (1, 3, 0.4), (2, 3, 0.6), (3, 9, 0.5), (1, 9, 0.2)]
    actual = ownership_concentration(spark, register(spark, tmp_path, stakes))
    assert_same_rows(actual.filter("child_id = 9"), [(9, 0.5, 0.7, 0.29, 0.49, True)])


def test_control_changes_only_when_majority_ownership_changes(spark, tmp_path):
    pairs = [(1, 2), (10, 11), (11, 12), (20, 21), (30, 31), (40, 41), (41, 40)]
    feed = [
        make_change(1, 3, 2, 0.45, 0),
        make_change(2, 4, 2, 0.45, 0),
        make_change(3, 19, 11, 0.6, 0),
        make_change(4, 20, 21, 0.5, 0),
        make_change(5, 31, 30, 0.7, 0),
        make_change(6, 41, 40, None, 0, "end"),
    ]
    register_dir = register(spark, tmp_path, [(*pair, 0.65) for pair in pairs], feed)
    expected = [
        (11, 10, 19, "sold"),
        (12, 10, 19, "carried"),
        (21, 20, None, "released"),
        (30, None, None, "acquired"),
        (31, 30, None, "entered_circle"),
        (40, None, None, "released"),
        (41, None, 40, "left_circle"),
    ]
    assert_same_rows(change_of_control(spark, register_dir), expected)
