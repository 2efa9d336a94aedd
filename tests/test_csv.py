"""Tests for strict CSV parsing. The malformed lines are synthetic."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from lookthrough import CsvFolder
from lookthrough.functions.csv_lines import parse_stake_lines
from lookthrough.operators.stakes import STANDARD_COLUMNS
from lookthrough.sources.deliveries import InvalidDeliveryError
from tests.compare import assert_same_rows
from tests.graphs import frame

HEADER = "party_id,child_id,relations_value"
ACCEPTED_LINES = {
    "1,2,0.5": (1, 2, 0.5),
    ' "1" , +002 ,"5E-1"': (1, 2, 0.5),
    "1,1,": (1, 1, 0.0),
    '1,2,""': (1, 2, 0.0),
    "-9223372036854775808,9223372036854775807,-7.": (-(2**63), 2**63 - 1, -7.0),
}
REJECTED_LINES = {
    "field_count": [
        "1,2",
        "1;2;0.5",
        "1,2,0,5",
        '"1,2,0.5',
        '1,"2,0.5"',
        "\t",
        '"a",' * 20_000,
    ],
    "missing_id": [",2,0.5", '1,"",x', " , , "],
    "bad_id": [
        "P1,2,0.5",
        "1.0,2,0.5",
        "1,9223372036854775808,x",
        "\t1,2,1",
        '" 1",2,1',
        "١,2,1",
    ],
    "bad_share": [
        "1,2,n/a",
        "1,2,50%",
        '1,2,"0,5"',
        "1,2,NaN",
        "1,2,1e999",
        "1,2,1d",
        "1,2,.",
    ],
}


def test_parses_each_line_or_reports_first_error(spark):
    expected = [(line, "ok", *values) for line, values in ACCEPTED_LINES.items()]
    expected += [
        (line, reason, None, None, None)
        for reason, lines in REJECTED_LINES.items()
        for line in lines
    ]
    lines_df = frame(
        spark, [("",), ("  ",), *(row[:1] for row in expected)], "line_text string"
    )
    header = F.lit(list(STANDARD_COLUMNS))
    assert_same_rows(parse_stake_lines(lines_df, header, STANDARD_COLUMNS), expected)


def test_resolves_header_per_file(spark, tmp_path):
    (tmp_path / "plain.csv").write_text(f"{HEADER}\n1,2,0.1")
    (tmp_path / "windows.csv").write_text(f"{HEADER}\r\n3,4,0.2\r\n", "utf-8-sig")
    (tmp_path / "turned.csv").write_text(
        'Relations_Value,"child_id",x,party_id\n0.3,6,"a,b",5\n'
    )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n7,8,0.4\n".encode())
    )
    (tmp_path / "bare.csv").write_text(f"{HEADER}\n")
    (tmp_path / "empty.csv").write_text("")
    actual = CsvFolder(str(tmp_path)).read(spark, STANDARD_COLUMNS)
    assert_same_rows(actual, [(1, 2, 0.1), (3, 4, 0.2), (5, 6, 0.3), (7, 8, 0.4)])


def test_multi_partition_read_drops_only_header(spark, tmp_path):
    rows = [(party_id, party_id + 1, 0.5) for party_id in range(1_000)]
    (tmp_path / "long.csv").write_text(
        "\n".join([HEADER, *(f"{a},{b},{s}" for a, b, s in rows)])
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1_000)
    assert_same_rows(CsvFolder(str(tmp_path)).read(session, STANDARD_COLUMNS), rows)


def test_malformed_lines_are_quarantined_or_raise(spark, tmp_path):
    csv_path = tmp_path / "a.csv"
    quarantine_path = f"{tmp_path}/quarantine"
    csv_path.write_text(f"{HEADER}\n1,2,0.5\n\n1,2,half\n{HEADER}\n")
    with pytest.raises(InvalidDeliveryError, match="a.csv"):
        CsvFolder(str(csv_path)).read(spark, STANDARD_COLUMNS)
    actual = CsvFolder(str(csv_path), quarantine_path).read(spark, STANDARD_COLUMNS)
    assert_same_rows(actual, [(1, 2, 0.5)])
    expected = [("a.csv", "bad_share", "1,2,half"), ("a.csv", "bad_id", HEADER)]
    assert_same_rows(spark.read.parquet(quarantine_path), expected)
