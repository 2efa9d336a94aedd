"""Test that block-based plans match join-based plans at any block size and shuffle less."""

from __future__ import annotations
from datetime import date
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from lookthrough.jobs.backfill import backfill_closure
from lookthrough.operators import ancestry, closure, economic, reliance
from lookthrough.operators.changes import FEED_SCHEMA
from lookthrough.operators.periods import build_stake_periods
from lookthrough.operators.screening import find_round_trips
from lookthrough.operators.stakes import aggregate_holdings
from lookthrough.operators.timeline import find_periods_above_threshold
from lookthrough.plans import joins
from lookthrough.plans.scratch import StoredTable, store
from lookthrough.queries.chains import understated_ownership
from tests import brute, models
from tests.compare import assert_same_rows, to_rows
from tests.graphs import (
    chain,
    frame,
    build_lattice,
    links_frame,
    random_reports,
    random_stakes,
    relations_frame,
    ring,
    stakes_frame,
)
from tests.registers import make_change

DEPTH = 30


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the block work limit so only some companies in the random graphs fit in a block."""
    monkeypatch.setattr(ancestry, "BLOCK_WORK", 60)


@pytest.fixture
def steps(spark, monkeypatch):
    """Return a function that counts the scratch tables written since the test started."""
    monkeypatch.setattr(StoredTable, "discard", lambda table: None)
    scratch_dir = Path(store(spark.range(0)).path).parent
    existing_paths = set(scratch_dir.iterdir())
    return lambda: len(set(scratch_dir.iterdir()) - existing_paths)


def persons_frame(spark, ids):
    return frame(
        spark, dict.fromkeys(ids, "person"), "party_id bigint, party_kind string"
    )


def test_owner_periods_limit_scratch_writes(spark, steps):
    relations = relations_frame(spark, chain(DEPTH, share=1.0))
    stakes = build_stake_periods(relations, frame(spark, [], FEED_SCHEMA), models.START)
    assert (
        find_periods_above_threshold(stakes, persons_frame(spark, [0])).count() == DEPTH
    )
    assert steps() < DEPTH


def test_owner_periods_with_oversized_ancestries(spark, small_blocks):
    rng = Random(31)
    reports = random_reports(31, graphs=20)
    persons = set(range(0, 160, 2))
    changes = [
        make_change(
            change_id, *pair, rng.random(), rng.randrange(9), rng.choice(["set", "end"])
        )
        for change_id, (*pair, _) in enumerate(rng.choices(reports, k=60))
    ]
    feed = frame(spark, changes, FEED_SCHEMA)
    stakes = build_stake_periods(relations_frame(spark, reports), feed, models.START)
    sorted_changes = feed.orderBy("effective_at", "change_id").toArrow().to_pylist()
    expected = models.compute_owner_periods(
        reports, [SimpleNamespace(**row) for row in sorted_changes], persons
    )
    assert_same_rows(
        find_periods_above_threshold(stakes, persons_frame(spark, persons)), expected
    )


def test_closure_limits_scratch_writes(spark, steps):
    totals = closure.ownership_closure(relations_frame(spark, chain(DEPTH)))
    assert totals.count() == DEPTH * (DEPTH + 1) / 2
    assert steps() < DEPTH / 2


def test_closure_with_oversized_ancestries_and_large_input_plans(
    spark, monkeypatch, small_blocks
):
    for name in ("HOLDERS_PER_SLOT", "LEAVES_PER_BUNDLE"):
        monkeypatch.setattr(closure, name, 2)
    for name in ("PRUNE_FROM_ROWS", "PRUNE_AFTER_DECLINE"):
        monkeypatch.setattr(closure, name, 0)
    for name in ("BROADCAST_ROWS", "HASH_TABLE_ROWS"):
        monkeypatch.setattr(joins, name, 0)
    reports = random_reports(32, graphs=25)
    reports += [
        (party, -1 - party * leaf % 50, 0.1)
        for party in range(200)
        for leaf in range(5)
    ]
    totals = closure.ownership_closure(relations_frame(spark, reports))
    assert_same_rows(totals, brute.closure(reports))


def test_decisive_sales_limit_scratch_writes(spark, steps):
    holdings = aggregate_holdings(relations_frame(spark, chain(DEPTH, share=1.0)))
    actual = reliance.find_decisive_sales(holdings, persons_frame(spark, [0]))
    assert actual.count() == DEPTH * (DEPTH + 1) / 2
    assert steps() < DEPTH / 2


def test_decisive_sales_with_oversized_ancestries(spark, small_blocks):
    reports = [report for report in random_reports(35, 30, 6) if report[0] != report[1]]
    holdings = aggregate_holdings(relations_frame(spark, reports))
    persons = set(range(0, 180, 2))
    actual = reliance.find_decisive_sales(holdings, persons_frame(spark, persons))
    assert_same_rows(actual, models.compute_sale_impacts(reports, persons))


@pytest.mark.parametrize(("depth", "work"), [(DEPTH, ancestry.BLOCK_WORK), (3, 4)])
def test_backfill_limits_scratch_writes(
    spark, tmp_path, monkeypatch, steps, depth, work
):
    monkeypatch.setattr(ancestry, "BLOCK_WORK", work)
    before = chain(depth)
    after = chain(depth) | {(1, 2): 0.3}
    snapshots = {
        date(2024, 3, 1): before,
        date(2024, 3, 2): after,
        date(2024, 3, 3): after,
    }
    feed = frame(spark, [make_change(1, 1, 2, 0.3, hours=0)], FEED_SCHEMA)
    actual = backfill_closure(
        relations_frame(spark, before), feed, snapshots, str(tmp_path)
    )
    expected = [
        (day, *row)
        for day in snapshots
        for row in to_rows(brute.closure(to_rows(snapshots[day])))
    ]
    assert_same_rows(actual, expected)
    assert steps() < DEPTH


@pytest.mark.parametrize(("depth", "work"), [(DEPTH, ancestry.BLOCK_WORK), (3, 4)])
def test_audit_limits_scratch_writes(spark, monkeypatch, steps, depth, work):
    monkeypatch.setattr(ancestry, "BLOCK_WORK", work)
    reports = [*to_rows(chain(depth, share=0.4)), (1, 2, 0.1)]
    audited_totals, repairs = reliance.audit_totals(
        aggregate_holdings(relations_frame(spark, reports))
    )
    expected = [
        (holder, company, total, "doubtful_stake" if holder <= 1 < company else None)
        for holder, company, total in to_rows(brute.closure(reports))
    ]
    assert_same_rows(audited_totals, expected)
    assert_same_rows(repairs, [(1, 2, 2 * (depth - 1), 0)])
    assert steps() < DEPTH


@pytest.mark.parametrize(("depth", "work"), [(2 * DEPTH, ancestry.BLOCK_WORK), (5, 16)])
def test_round_trips_limit_scratch_writes(spark, monkeypatch, steps, depth, work):
    monkeypatch.setattr(ancestry, "BLOCK_WORK", work)
    jurisdictions = {0: "A", 1: "X", 2: "X", 3: "A", 4: "B", depth: "A"}
    rows = [(party, code, code == "X") for party, code in jurisdictions.items()]
    parties = frame(
        spark, rows, "party_id bigint, jurisdiction_code string, is_offshore boolean"
    )
    actual = find_round_trips(links_frame(spark, [*chain(depth), (1, 3)]), parties)
    assert_same_rows(actual, [(0, 3, "A", 2, 1), (0, depth, "A", 2, 1)])
    assert steps() < DEPTH


def sum_chain_shares(stakes):
    sums = {}
    for path, share in brute.enumerate_simple_chains(stakes):
        total, count = sums.get((path[0], path[-1]), (0, 0))
        sums[path[0], path[-1]] = total + share, count + 1
    return sums


def test_simple_path_shares_limit_scratch_writes(spark, steps):
    stakes = chain(DEPTH) | ring(5, first=DEPTH, share=0.1)
    assert_same_rows(
        economic.compute_simple_path_shares(stakes_frame(spark, stakes)),
        sum_chain_shares(stakes),
    )
    assert steps() < DEPTH / 2


def test_simple_path_shares_with_oversized_ancestries_and_complex_upstream_cycles(
    spark, monkeypatch, small_blocks
):
    monkeypatch.setattr(economic, "CHAIN_CELLS", 6)
    stakes = random_stakes(36) | ring(4, first=1_000) | chain(12, first=1_003)
    assert_same_rows(
        economic.compute_simple_path_shares(stakes_frame(spark, stakes)),
        sum_chain_shares(stakes),
    )


def test_chain_count_is_exact_beyond_double_precision(spark):
    actual = economic.compute_simple_path_shares(
        stakes_frame(spark, build_lattice(layers=39, width=3))
    )
    assert actual.filter("party_id = 0 AND child_id = 117").first().chain_count == 3**38


def write_stakes_register(spark, output_dir, stakes):
    relations = relations_frame(spark, stakes).selectExpr(
        "*", "DATE '2024-01-01' AS reported_on"
    )
    relations.write.parquet(f"{output_dir}/relations.parquet")
    return str(output_dir)


def test_understated_ownership_computes_ancestries_once(spark, tmp_path, steps):
    stakes = chain(DEPTH, share=1.0) | {
        (-1, 0): 0.5,
        (-3, 0): 0.5,
        (-1, -2): 0.8,
        (-2, -3): 0.9,
    }
    actual = understated_ownership(
        spark, write_stakes_register(spark, tmp_path, stakes)
    )
    totals = brute.closure(to_rows(stakes))
    sums = {
        pair: (totals[pair], *path_stats)
        for pair, path_stats in sum_chain_shares(stakes).items()
    }
    expected = {pair: row for pair, row in sums.items() if row[1] - row[0] > 0.01}
    assert_same_rows(actual, expected)
    assert expected and steps() < DEPTH / 2


@pytest.mark.parametrize(("words", "most"), [(joins.SIEVE_WORDS, 210), (1, 10_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    join_keys = spark.range(-5_000, 5_000, 50).selectExpr("int(id) AS id")
    candidates = [
        id_
        for (id_,) in joins.prefilter_by_bloom(
            spark.range(-5_000, 5_000), join_keys, ["id"]
        ).collect()
    ]
    assert (
        set(candidates) >= set(range(-5_000, 5_000, 50))
        and len(set(candidates)) == len(candidates) <= most
    )


def test_integrated_shares_limit_scratch_writes(spark, steps):
    stakes = (
        chain(DEPTH) | ring(5, first=DEPTH, share=0.1) | ring(3, first=100, share=1.0)
    )
    stakes |= {(100, 200): 0.5}
    actual = economic.compute_integrated_shares(stakes_frame(spark, stakes))
    assert_same_rows(actual, brute.solve_integrated_ownership(stakes))
    assert steps() < DEPTH / 2


def test_top_only_integrated_shares_with_oversized_ancestries(spark, small_blocks):
    stakes = random_stakes(38) | chain(12, first=1_000)
    child_ids = {company for _, company in stakes}
    expected = [
        row
        for row in to_rows(brute.solve_integrated_ownership(stakes))
        if row[0] not in child_ids
    ]
    actual = economic.compute_integrated_shares(
        stakes_frame(spark, stakes), top_only=True
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("max_steps", [None, 5])
def test_closure_includes_fact_columns_in_block_and_join_plans(
    spark, monkeypatch, max_steps
):
    monkeypatch.setattr(ancestry, "BLOCK_WORK", 4)
    facts_by_id = {1: (2**63 - 1, None), 3: (None, "c"), 9: (1, "i")}
    reports = to_rows(chain(4))
    facts = frame(spark, facts_by_id, "child_id bigint, revenue bigint, sector string")
    actual = closure.ownership_closure(
        relations_frame(spark, reports), max_steps=max_steps, facts=facts
    )
    totals = to_rows(brute.closure(reports))
    assert_same_rows(
        actual, [(*row, *facts_by_id.get(row[1], (None, None))) for row in totals]
    )
