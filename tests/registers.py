"""Test register builders. All rows and names, including the corrupt lines, are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lookthrough.sources.register import TABLES, table_path

LOWEST, HIGHEST = -(2**63), 2**63 - 1
DAY = date(2023, 5, 1)
BIRTHDAY = date(1970, 1, 2)


def at(hours: float) -> datetime:
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_change(change_id, holder, company, share, hours, kind="set", lag=1) -> tuple:
    return change_id, holder, company, kind, share, at(hours), at(hours + lag)


# The sample registers use only positive IDs, so these rows are disconnected from the sample graph.
EDGE_CASE_STAKES = [
    # Null IDs and invalid share values.
    (None, None, None),
    (None, -2, 0.1),
    (-1, None, 0.2),
    (-2, -2, 0.1),
    (-2, -2, nan),
    (-1, -3, nan),
    (-1, -4, inf),
    (-1, -5, -inf),
    (-1, -6, None),
    (-1, -7, 0.0),
    (-7, -8, -0.5),
    # Duplicates, and a second path that increases a stake while shares propagate through it.
    (-1, -2, 0.3),
    (-1, -2, 0.3),
    (-1, -2, 0.2),
    (-2, -3, 0.5),
    (-3, -9, 1.0),
    (-9, -10, 40.0),
    # A closed cycle with a subsidiary, and a cycle with one external owner.
    (-11, -12, 1.0),
    (-12, -11, 1.0),
    (-12, -13, 0.6),
    (-14, -15, 0.2),
    (-15, -16, 1.0),
    (-16, -15, 0.8),
    # Shares exactly on the thresholds, one of them only after rounding.
    (-20, -22, 0.25),
    (-21, -22, 0.25),
    (-23, -22, 0.5),
    (-20, -23, 0.125),
    (-21, -23, 0.125),
    (-24, -25, 0.1),
    (-24, -25, 0.15),
    (-26, -25, 0.05),
    # Minimum and maximum int64 IDs.
    (LOWEST, HIGHEST, 0.7),
    (HIGHEST, 0, 0.7),
    (0, LOWEST, 0.1),
]

EDGE_CASE_ROWS = {
    "relations": [
        *((*stake, "registry", DAY, None) for stake in EDGE_CASE_STAKES),
        (-26, -25, 0.9, None, None, "x" * 30_000),
    ],
    "relation_lines": [
        ("only header.csv", 1, "party_id,child_id,relations_value"),
        *(
            ("odd+50% é.csv", line_number, text)
            for line_number, text in enumerate(
                [
                    "party_id,child_id,relations_value",
                    "-1,-2,.5",
                    "-1,-2,.5",
                    ' "-2" ,-3,',
                    "   ",
                    "party_id,child_id,relations_value",
                    '"-1,-2,0.5',
                    "-1,-2,1e999",
                    "１,2,0.5",
                ],
                start=1,
            )
        ),
    ],
    "relation_changes": [
        make_change(-1, None, -2, 0.5, 0),
        make_change(-2, -2, -2, 0.3, 0),
        make_change(-3, -1, -2, None, 1, "note"),
        make_change(-4, -1, -2, 0.9, 1, "SET"),
        # A duplicate delivery, a timestamp tie, and an "end" followed by an older, late-filed "set".
        make_change(-5, -1, -2, 0.6, 2),
        make_change(-5, -1, -2, 0.6, 2),
        make_change(-7, -2, -3, 0.8, 24),
        make_change(-6, -2, -3, nan, 24),
        make_change(-8, -14, -15, None, 100, "end"),
        make_change(-9, -14, -15, 0.9, 50, lag=16_000),
        # Exactly 72 hours apart, filed exactly 720 hours late, and effective before the feed began.
        make_change(-10, -23, -22, None, 0, "end"),
        make_change(-11, -20, -22, 0.75, 72, lag=720),
        make_change(-12, -24, -22, 0.05, 144),
        make_change(-13, -12, -11, None, -9_000, "end"),
        make_change(-14, -13, -14, None, -500_000),
    ],
    "voting_rights": [
        (company, holder, share_class, None if votes is None else Decimal(votes))
        for company, holder, share_class, votes in [
            (None, -1, None, "0.5"),
            (-2, None, None, "0.5"),
            (-2, -2, "ordinary", "0.9"),
            (-2, -1, "ordinary", "0.3"),
            (-2, -1, "ordinary", "0.3"),
            (-2, -1, "founder", "0.3"),
            (-3, -1, None, "0.25"),
            (-3, -2, None, "0.25"),
            (-3, -4, None, None),
            (-4, -1, None, "0.25"),
            (-4, -2, None, "0.250001"),
            (-5, -4, None, "-0.2"),
            (-11, -12, None, "1"),
            (-12, -11, None, "1"),
            (-13, -12, None, "0"),
        ]
    ],
    "parties": [
        (-1, "person", "Ödön  Testő", "ZZ", None, BIRTHDAY),
        (-14, "person", None, "ZZ", None, BIRTHDAY),
        (-20, "person", " Ann\tExample ", "ZZ", None, BIRTHDAY),
        (-21, "person", "ANN EXAMPLE", "ZZ", None, BIRTHDAY),
        (-24, "Person", "Ann Example", "ZZ", None, BIRTHDAY),
        (-26, None, "\U0001d49c\U0001d4b7", None, None, None),
        (-2, "company", " \t ", None, None, None),
        (-99, "company", None, None, None, None),
    ],
    "annual_accounts": [
        (-1, None, 2023, DAY, 1, 1, 1),
        (-3, -2, 2023, DAY, 5, 100, 3),
        (-2, -2, 2023, DAY, -5, None, None),
        (-4, -9, 2022, DAY, 5, 100, 3),
    ],
    "watchlist": [
        (-1, -1, None, "test", date(2024, 3, 1), None),
        (-2, -1, None, "test", DAY, date(2024, 3, 2)),
        (-3, -23, None, "test", date(2025, 12, 31), date(2026, 1, 1)),
        (-4, -11, None, "test", DAY, date(2025, 12, 31)),
        *(
            (-5 - index, None, name, "test", DAY, None)
            for index, name in enumerate(
                [
                    None,
                    " ",
                    "ann exampl",
                    "ann exampl",
                    "ann exapmle",
                    "ÖDÖN TESTO",
                    "\U0001d49cb",
                ]
            )
        ),
    ],
    "party_reviews": [(-1, -11, DAY, None), (-2, -2, DAY, True), (-3, -2, DAY, False)],
}


def write_edge_case_register(sample_dir: Path, output_dir: Path) -> str:
    for name in TABLES:
        table = pq.read_table(table_path(sample_dir, name))
        rows = [
            dict(zip(table.column_names, row, strict=True))
            for row in EDGE_CASE_ROWS.get(name, [])
        ]
        edge_cases = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), table_path(output_dir, name)
        )
    return str(output_dir)


def write_empty_register(sample_dir: Path, output_dir: Path) -> str:
    for name in TABLES:
        schema = pq.read_schema(table_path(sample_dir, name))
        pq.write_table(schema.empty_table(), table_path(output_dir, name))
    return str(output_dir)
