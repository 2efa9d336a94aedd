"""Tests for ownership periods where a frequently changing pair is connected by two paths."""

from __future__ import annotations

import pytest

from lookthrough.operators.periods import build_reachability_periods
from lookthrough.operators.timeline import find_periods_above_threshold
from lookthrough.plans import windows
from tests.compare import assert_same_rows
from tests.graphs import frame

CYCLES, CYCLE_SECONDS = 400, 10
ALWAYS = [(0, None)]


def repeat_per_cycle(*intervals: tuple[int, int]) -> list[tuple[int, int]]:
    offsets = range(0, CYCLES * CYCLE_SECONDS, CYCLE_SECONDS)
    return [
        (offset + start, offset + end) for offset in offsets for start, end in intervals
    ]


# 2 holds 3 directly and via 5. The indirect periods fall within, equal or extend past the direct ones.
DIRECT = repeat_per_cycle((0, 3), (4, 5), (6, 8))
THROUGH = repeat_per_cycle((1, 2), (4, 5), (7, 9))
EITHER_PATH_PERIODS = repeat_per_cycle((0, 3), (4, 5), (6, 9))
STAKES = {
    (1, 2): ALWAYS,
    (2, 3): DIRECT,
    (2, 5): ALWAYS,
    (5, 3): THROUGH,
    (3, 4): ALWAYS,
}


def flatten_periods(periods: dict) -> list[tuple]:
    return [
        (*pair, *interval)
        for pair, intervals in periods.items()
        for interval in intervals
    ]


def links(spark):
    schema = "party_id bigint, child_id bigint, opens bigint, closes bigint"
    time_exprs = (
        "timestamp_seconds(opens) AS valid_from",
        "timestamp_seconds(closes) AS valid_to",
    )
    return frame(spark, flatten_periods(STAKES), schema).selectExpr(
        "party_id", "child_id", *time_exprs
    )


def to_seconds(periods):
    time_exprs = "unix_seconds(valid_from) AS opens", "unix_seconds(valid_to) AS closes"
    return periods.selectExpr("party_id", "child_id", *time_exprs)


@pytest.mark.parametrize(
    "window_rows", [windows.WINDOW_ROWS, CYCLES], ids=["whole", "in ranges"]
)
def test_merges_overlapping_periods_from_both_paths(spark, monkeypatch, window_rows):
    monkeypatch.setattr(windows, "WINDOW_ROWS", window_rows)
    expected = STAKES | {(1, 5): ALWAYS, (5, 4): THROUGH}
    expected |= {
        (holder, company): EITHER_PATH_PERIODS
        for holder in (1, 2)
        for company in (3, 4)
    }
    assert_same_rows(
        to_seconds(build_reachability_periods(links(spark))), flatten_periods(expected)
    )


def test_share_exceeds_threshold_only_while_both_paths_are_active(spark):
    share_exprs = "1L AS row_count", "if(child_id = 3, 0.2d, 1d) AS relations_value"
    parties = frame(spark, [(1, "person")], "party_id bigint, party_kind string")
    actual = find_periods_above_threshold(
        links(spark).selectExpr("*", *share_exprs), parties
    )
    overlap_periods = repeat_per_cycle((1, 2), (4, 5), (7, 8))
    # Company 4 is excluded: both paths to it end in the same edge, so only the shorter counts.
    expected = {(1, 2): ALWAYS, (1, 5): ALWAYS, (1, 3): overlap_periods}
    assert_same_rows(to_seconds(actual), flatten_periods(expected))
