"""Compare graph operators with brute-force results on dense, deep and cyclic graphs.

Operators that select an algorithm by input size are tested with each algorithm.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations
from math import erf, sqrt
from random import Random

import pytest

from lookthrough.operators import chains, doubling, economic, walks
from lookthrough.operators.influence import compute_influence_scores
from lookthrough.operators.networks import find_connected_components
from lookthrough.operators.overlap import find_similar_holder_sets
from lookthrough.operators.voting_power import compute_swing_probabilities
from tests import brute
from tests.compare import assert_same_rows, to_rows
from tests.graphs import (
    chain,
    frame,
    build_lattice,
    links_frame,
    random_stakes,
    ring,
    stakes_frame,
)

RANDOM_GRAPH = random_stakes(8)
DEEP_GRAPH = {
    **RANDOM_GRAPH,
    **chain(70, first=1_000),
    **ring(40, first=2_000),
    (1_070, 2_000): 0.3,
}


@pytest.fixture(scope="module")
def routes() -> dict[tuple[int, int], list]:
    paths_by_pair = defaultdict(list)
    for path, share in brute.enumerate_simple_chains(DEEP_GRAPH):
        paths_by_pair[path[0], path[-1]].append((path, share))
    return paths_by_pair


@pytest.fixture
def no_budget(monkeypatch):
    for limit_name in ("CHAINS_PER_LINK", "MIN_CHAIN_BUDGET", "UNCOUNTED_WORST_CASE"):
        monkeypatch.setattr(doubling, limit_name, 0)


def test_connected_components(spark):
    links = [
        *DEEP_GRAPH,
        *((5_000, 5_001 + spoke) for spoke in range(2_000)),
        *chain(3_000, 10_000),
    ]
    assert_same_rows(
        find_connected_components(links_frame(spark, links)),
        brute.connected_components(links),
    )


def test_shortest_chains_and_betweenness(spark, routes):
    expected = {}
    pair_counts = Counter()
    centrality = Counter()
    for pair, paths in routes.items():
        min_length = min(len(path) for path, _ in paths)
        shortest = [path for path, _ in paths if len(path) == min_length]
        expected[pair] = min_length - 1, len(shortest), min(shortest)
        for node, path_count in Counter(
            node for path in shortest for node in path[1:-1]
        ).items():
            pair_counts[node] += 1
            centrality[node] += path_count / len(shortest)
    links = links_frame(spark, DEEP_GRAPH)
    assert_same_rows(chains.find_shortest_chains(links), expected)
    assert_same_rows(
        chains.betweenness(links),
        {n: (pair_counts[n], centrality[n]) for n in pair_counts},
    )


def test_max_product_chains(spark, routes):
    expected = {
        pair: max(share for _, share in paths) for pair, paths in routes.items()
    }
    assert_same_rows(
        chains.find_max_product_chains(stakes_frame(spark, DEEP_GRAPH)).drop("chain"),
        expected,
    )


def test_simple_path_shares(spark, routes):
    expected = {
        pair: (sum(s for _, s in paths), len(paths)) for pair, paths in routes.items()
    }
    assert_same_rows(
        economic.compute_simple_path_shares(stakes_frame(spark, DEEP_GRAPH)), expected
    )


def test_counts_paths_without_enumerating_them(spark):
    actual = economic.compute_simple_path_shares(
        stakes_frame(spark, build_lattice(layers=30, width=3))
    )
    assert_same_rows(
        actual.filter("party_id = 0 AND child_id = 90"), [(0, 90, 1 / 3, 3**29)]
    )


def test_integrated_shares(spark):
    assert_same_rows(
        economic.compute_integrated_shares(stakes_frame(spark, DEEP_GRAPH)),
        brute.solve_integrated_ownership(DEEP_GRAPH),
    )


def test_integrated_shares_with_cycles_too_large_for_one_task(spark, monkeypatch):
    monkeypatch.setattr(walks, "BLOCK_MEMBERS", 2)
    stakes = {**ring(4, share=0.5), (2, 1): 0.001, (9, 0): 0.4, (3, 8): 1.0}
    stakes |= {
        **ring(3, first=10, share=1.0),
        **ring(2, first=20),
        **ring(12, 30, 0.01),
    }
    stakes |= {
        (a + 100, b + 100): share
        for (a, b), share in random_stakes(8, graphs=9).items()
    }
    actual = economic.compute_integrated_shares(stakes_frame(spark, stakes))
    assert_same_rows(actual, brute.solve_integrated_ownership(stakes))
    assert actual.filter("share <= 0").isEmpty()


def test_material_shares_sum_small_chains_and_prune_negligible_pairs(spark):
    stakes = {(0, n): 0.1 for n in range(10, 510)} | {
        (n, 1): 0.0015 for n in range(10, 510)
    }
    stakes |= (
        {(2, 3): 0.2} | {(3, n): 0.04 for n in range(1_000, 1_500)} | {(3, 4): 0.5}
    )
    actual = economic.compute_material_shares(
        stakes_frame(spark, stakes), floor=0, tolerance=0.009
    )
    assert_same_rows(actual, stakes | {(0, 1): 0.075, (2, 4): 0.1})


def test_large_cycle_matches_closed_form(spark):
    size, share = 2_500, 0.99
    ring_stakes = stakes_frame(spark, ring(size, share=share)).selectExpr(
        "0L AS ring_id", "*"
    )
    expected_expr = f"pow({share}d, pmod(child_id - party_id, {size}))"
    error_expr = f"abs(outbound_walks / {expected_expr} - 1) + abs(all_walks * {1 - share**size} / {expected_expr} - 1)"
    count, max_error = (
        walks.compute_ring_walks(ring_stakes)
        .selectExpr("count(1)", f"max({error_expr})")
        .first()
    )
    assert count == size**2 and max_error < 1e-10


def test_influence(spark):
    assert_same_rows(
        compute_influence_scores(stakes_frame(spark, DEEP_GRAPH)),
        brute.influence(DEEP_GRAPH),
    )


def test_influence_without_repeated_squaring(spark, no_budget):
    stakes = {**chain(5), **ring(3, first=5, share=0.01)}
    assert_same_rows(
        compute_influence_scores(stakes_frame(spark, stakes)), brute.influence(stakes)
    )


def test_similar_holder_sets_with_custodian_in_every_company(spark):
    rng = Random(10)
    holders = {
        c: {0, *rng.sample(range(1, 14), rng.randint(1, 8))} for c in range(100, 300)
    }
    holders |= {c: {0, 1, 2, -c} for c in range(300, 305)}
    expected = [
        (a, b, len(left & right), len(left | right))
        for (a, left), (b, right) in combinations(holders.items(), 2)
        if min(len(left), len(right)) >= 3
        and 5 * len(left & right) >= 3 * len(left | right)
    ]
    links = [(holder, company) for company, ids in holders.items() for holder in ids]
    assert_same_rows(find_similar_holder_sets(links_frame(spark, links)), expected)


def test_voting_power_in_small_tied_and_widely_held_companies(spark):
    rng = Random(11)
    weights_by_company = {
        1: [49, 49, 2],
        2: [50, 25, 25],
        3: [51, 49],
        4: [rng.randint(1, 40) for _ in range(30)],
        5: [150, 90, *[1] * 3_000, *[2] * 1_000],
        6: [30_000, 20_000, *range(1, 1_001)],
    }
    votes = [
        (holder, company, Decimal(weight).scaleb(-6))
        for company, weights in weights_by_company.items()
        for holder, weight in enumerate(weights)
    ]
    schema = "party_id bigint, child_id bigint, votes decimal(19,6)"
    actual = {
        row[:2]: row[2]
        for row in to_rows(compute_swing_probabilities(frame(spark, votes, schema)))
    }
    assert len(actual) == len(votes)
    for company, weights in weights_by_company.items():
        for holder in (0, 1, len(weights) - 1):
            other_weights = weights[:holder] + weights[holder + 1 :]
            expected = brute.swing_probability(weights[holder], other_weights)
            assert actual[holder, company] == pytest.approx(expected, abs=0.02)


def test_voting_power_covers_all_holders_with_many_distinct_weights(spark):
    """Two dominant holders each swing half of all votes; others only matter when they disagree."""
    small_weights = range(1, 5_001)
    votes = [
        (n, 1, Decimal(w).scaleb(-6))
        for n, w in enumerate([10**8, 10**8, *small_weights])
    ]
    schema = "party_id bigint, child_id bigint, votes decimal(19,6)"
    scale = sqrt(2 * sum(weight**2 for weight in small_weights))
    expected = [0.5, 0.5, *(erf(weight / scale) / 2 for weight in small_weights)]
    actual = sorted(to_rows(compute_swing_probabilities(frame(spark, votes, schema))))
    assert [row[2] for row in actual[:2]] == pytest.approx(expected[:2], abs=0.02)
    assert [row[2] for row in actual[2:]] == pytest.approx(expected[2:], abs=0.004)
