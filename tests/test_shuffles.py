"""Test that rows and columns that cannot affect a result are pruned before shuffles."""

from __future__ import annotations

from random import Random

from lookthrough.learning.communities import detect_communities
from lookthrough.plans.scratch import StoredTable
from lookthrough.queries.markets import ownership_concentration
from lookthrough.queries.owners import look_through_revenue
from tests.compare import assert_same_rows
from tests.graphs import links_frame
from tests.test_ancestry import write_stakes_register


def shuffled_rows(df) -> int:
    """Execute ``df`` and return the number of shuffle records written by its final plan."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    row_count = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return row_count


def test_concentration_shuffles_companies_rather_than_pairs(spark, tmp_path):
    stakes = {(-n, 0): 0.01 for n in range(1, 101)} | {
        (0, n): 1.0 for n in range(1, 101)
    }
    actual = ownership_concentration(
        spark, write_stakes_register(spark, tmp_path, stakes)
    )
    assert 0 < shuffled_rows(actual) < 100 * 100
    subsidiary_rows = [(n, 1.0, 0.01, 1.0, 0.01, False) for n in range(1, 101)]
    assert_same_rows(actual, [(0, 0.01, 0.01, 0.01, 0.01, False), *subsidiary_rows])


def test_merge_step_stores_rows_per_community_not_per_edge(spark, monkeypatch):
    row_counts, rng = [], Random(39)
    monkeypatch.setattr(
        StoredTable, "discard", lambda table: row_counts.append(table.rows)
    )
    links = [rng.sample(range(12), 2) for _ in range(60)]
    assert detect_communities(links_frame(spark, map(tuple, links))).count() == 12
    assert row_counts and max(row_counts) < 12


def test_revenue_join_does_not_shuffle_ownership_totals(spark, tmp_path):
    stakes = {(-n, 0): 0.01 for n in range(1, 101)} | {
        (0, n): 1.0 for n in range(1, 101)
    }
    account_exprs = (
        f"id AS {name}" for name in ("filing_id", "party_id", "equity", "employees")
    )
    spark.range(1, 52).selectExpr(
        *account_exprs,
        "nullif(id, 51) AS revenue",
        "2023 AS fiscal_year",
        "DATE '2024-03-01' filed_on",
    ).write.parquet(f"{tmp_path}/annual_accounts.parquet")
    actual = look_through_revenue(spark, write_stakes_register(spark, tmp_path, stakes))
    assert 0 < shuffled_rows(actual) < 100 * 100
    assert_same_rows(
        actual, [(0, 100, 50, 1275.0), *((-n, 101, 50, 12.75) for n in range(1, 101))]
    )
