"""Compare the shuffle write volume of expensive operators with naive baselines."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from lookthrough.operators import closure, pairs, stakes
from lookthrough.operators.ancestry import PartitionedStakes
from lookthrough.operators.stakes import PAIR
from lookthrough.plans import parcels
from tests.compare import assert_same_rows
from tests.graphs import frame, links_frame


@contextmanager
def traffic(spark) -> Iterator[Counter]:
    """Yield a counter of the bytes and rows shuffled by the block's jobs, populated on exit."""
    sc = spark.sparkContext
    tag = uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics["shuffled"] += stage.shuffleWriteBytes()
        metrics["shuffled_rows"] += stage.shuffleWriteRecords()


def test_pair_count_shuffles_less_than_count_distinct(spark):
    df = spark.range(0, 200_000, 1, 2).selectExpr(
        "pmod(xxhash64(id), 10000000) AS party_id", "id DIV 10 AS child_id"
    )
    with traffic(spark) as baseline:
        (expected,) = df.agg(F.count_distinct(*PAIR)).first()
    with traffic(spark) as metrics:
        assert pairs.pair_count(df).first().pair_count == expected
    assert 0 < metrics["shuffled"] < 0.6 * baseline["shuffled"]


@pytest.mark.parametrize("holders", [0, 300])
def test_pair_count_deduplicates_across_batches_and_skewed_companies(
    spark, monkeypatch, holders
):
    monkeypatch.setattr(parcels, "GATHERED_ROWS", 1)
    monkeypatch.setattr(pairs, "LOT_ROWS", 100)
    monkeypatch.setattr(pairs, "PROBES_PER_LOT", 20)
    links = [(n, company) for n in range(holders) for company in (-(2**63), n % 40)]
    df = links_frame(spark, [*links, (None, 1), (1, None), *links[::3]])
    assert pairs.pair_count(df).first().pair_count == 2 * holders


def test_cleaning_shuffles_each_report_once(spark):
    reports = spark.range(9_000).selectExpr(
        "-1 - id AS party_id",
        "id % 3000 AS child_id",
        "0.5d AS relations_value",
        "1 reported_on",
    )
    with traffic(spark) as metrics:
        assert [row.share for row in stakes.clean_stakes(reports).collect()] == [
            1 / 3
        ] * 9_000
    assert 9_000 <= metrics["shuffled_rows"] < 9_500


def test_cleaning_distributes_skewed_company_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(stakes, "CROWD_REPORTS", stakes.PROBES_PER_CROWD)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    shares = {-1: (0.5, 1 / 200), -2: (0.001, 0.001)}
    reports = [(n, company, 0.9, None) for n in range(200) for company in shares]
    reports += [(n, company, shares[company][0], 1) for n, company, *_ in reports]
    schema = "party_id bigint, child_id bigint, relations_value double, reported_on int"
    actual = stakes.clean_stakes(
        frame(session, [*reports, (1, 2, 0.9, 1), (3, 2, 0.3, 1)], schema)
    )
    expected = {(n, company): shares[company][1] for n, company, *_ in reports}
    assert_same_rows(actual, expected | {(1, 2): 0.75, (3, 2): 0.25})
    row_counts = Counter(
        actual.select("child_id", "share", F.spark_partition_id()).collect()
    )
    assert max(row_counts.values()) < 200 / 3


def test_partitioning_stakes_costs_less_than_two_full_shuffles(spark):
    reports = spark.range(200_000).selectExpr(
        "-1 - pmod(xxhash64(id), 10000000) AS party_id",
        "id % 5000 AS child_id",
        "round(rand(1), 3) AS relations_value",
    )
    partitioned = PartitionedStakes(stakes.aggregate_holdings(reports))
    with traffic(spark) as baseline:
        partitioned.stakes.repartition("child_id").write.format("noop").mode(
            "append"
        ).save()
    with traffic(spark) as metrics:
        assert (
            closure.compute_total_shares(partitioned).count()
            == partitioned.stakes.count()
        )
    assert 0 < metrics["shuffled"] < 1.6 * baseline["shuffled"]
