"""Tests for scratch tables and for skew-tolerant joins and window functions."""

from __future__ import annotations

import os
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lookthrough.plans import joins, scratch
from lookthrough.plans.scratch import discarding_scratch, reopen, store
from lookthrough.plans.windows import OrderedGroups, top_per_group
from tests.compare import assert_same_rows, to_rows
from tests.graphs import frame


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_store_collects_metrics_and_writes_to_checkpoint_dir(spark):
    table = store(spark.range(5), largest="max(id)")
    assert (table.rows, table.measures) == (5, {"largest": 4})
    assert table.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert all(table.path in file for file in table.frame.inputFiles())


def test_store_computes_metrics_from_files_on_timeout(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MEASURES_WAIT_SECONDS", 0)
    table = store(spark.range(5), largest="max(id)")
    assert (table.rows, table.measures) == (5, {"largest": 4})


def test_discards_only_scratch_tables_written_inside_context(spark, tmp_path):
    outside = store(spark.range(1))
    spark.range(1).write.parquet(f"{tmp_path}/own")
    with discarding_scratch():
        inside = store(spark.range(1))
        external = reopen(spark.range(1), f"{tmp_path}/own")
    external.discard()
    assert [os.path.exists(t.path) for t in (outside, inside, external)] == [
        True,
        False,
        True,
    ]


def test_join_to_aggregate_splits_skewed_partition(spark, final_plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 50_000, 1, 8).selectExpr("if(id % 5 = 0, id, 0) AS key", "id")
    assert "skew=true" in final_plan(joins.semi_join_ids(df, "key", df.select("key")))


def test_broadcasts_ids_only_within_size_limit(spark, final_plan, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 3)
    df, ids = spark.range(10), spark.range(3)
    assert_same_rows(joins.prefilter_by_broadcast(df, "id", ids, rows=3), ids)
    assert_same_rows(
        joins.prefilter_by_broadcast(df, "id", ids.union(ids), rows=6), ids
    )
    assert "Broadcast" not in final_plan(
        joins.prefilter_by_broadcast(df, "id", spark.range(4), rows=4)
    )


def test_pushes_down_id_filter_only_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "LOOKUP_IDS", 3)
    for id_count, expected in (0, 0), (3, 3), (4, 10):
        assert (
            joins.prefilter_by_pushdown(
                spark.range(10), "id", spark.range(id_count)
            ).count()
            == expected
        )


def test_tiled_join_matches_inner_join_and_distributes_hot_key(spark):
    left = spark.range(300).selectExpr(
        "if(id < 200, 0, nullif(id % 40, 1)) AS key", "id % 150 a"
    )
    right = spark.range(200).selectExpr(
        "if(id < 100, 0, nullif(id % 50, 1)) AS key", "id AS b"
    )
    actual = joins.tiled_join(left, right, ["key"], tile_rows=10)
    assert_same_rows(actual, left.join(right, "key"))
    partition_sizes = [
        size for _, size in to_rows(actual.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_top_per_group_applies_limit_before_shuffle(spark, final_plan):
    df = spark.range(0, 100, 1, 4).selectExpr("id % 2 AS key", "id")
    actual = top_per_group(df, ["key"], [F.desc("id")], 2, "place")
    assert_same_rows(actual, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    assert "WindowGroupLimit" in final_plan(actual).split("Exchange")[-1]
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_per_group(df, ["key"], ["id"], 5_000, "place")


@pytest.mark.parametrize("window_rows", [20, 10_000])
def test_running_aggregates_are_independent_of_partitioning(spark, window_rows):
    rng = Random(5)
    readings = [
        (rng.choice([0, 0, 0, 1, None, time]), time, rng.choice([None, 1, 2, 3]))
        for time in range(400)
    ]
    df = frame(spark, readings, "key int, time int, value int")
    groups = OrderedGroups(df, ["key"], ["time"], window_rows)
    value = F.col("value")
    actual = groups.before(groups.rows, "so_far", F.sum, value)
    actual = groups.previous(
        groups.after(actual, "to_come", F.min, value), "last", value
    )
    window = Window.partitionBy("key").orderBy("time")
    expected = df.select(
        "*",
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
        F.lag(value).over(window),
    )
    assert_same_rows(actual.select(*df.columns, "so_far", "to_come", "last"), expected)
