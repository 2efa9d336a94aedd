"""Compare queries that have no SQL equivalent with brute force on the edge-case register."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import pairwise
from math import prod

import numpy as np
import pytest

from lookthrough.queries import chains, control, screening, stakes, structure
from tests import brute
from tests.compare import assert_same_rows, to_rows, run_sql


@pytest.fixture(scope="module")
def links(odd_dir):
    return to_rows(run_sql(stakes.LINKS_SQL, odd_dir))


@pytest.fixture(scope="module")
def shares(odd_dir):
    return {
        (a, b): share
        for a, b, share in to_rows(run_sql(stakes.CLEAN_HOLDINGS_SQL, odd_dir))
    }


def test_ownership_networks(spark, odd_dir, links):
    assert_same_rows(
        structure.ownership_networks(spark, odd_dir), brute.connected_components(links)
    )


def test_strongest_chains(spark, odd_dir, shares):
    max_shares = defaultdict(float)
    for chain, share in brute.enumerate_simple_chains(shares):
        max_shares[chain[0], chain[-1]] = max(max_shares[chain[0], chain[-1]], share)
    actual = to_rows(chains.strongest_chains(spark, odd_dir))
    assert_same_rows([row[:3] for row in actual], max_shares)
    for holder, company, share, chain in actual:
        assert (chain[0], chain[-1], len(chain)) == (holder, company, len(set(chain)))
        assert prod(shares[pair] for pair in pairwise(chain)) == pytest.approx(share)


def test_integrated_ownership(spark, odd_dir, shares):
    assert_same_rows(
        chains.integrated_ownership(spark, odd_dir),
        brute.solve_integrated_ownership(shares),
    )


def test_material_ownership(spark, odd_dir, shares):
    expected = brute.solve_integrated_ownership(shares)
    actual = {
        (a, b): s
        for a, b, s in to_rows(chains.approx_material_ownership(spark, odd_dir))
    }
    assert actual.keys() >= {pair for pair, share in expected.items() if share >= 0.05}
    for pair, estimate in actual.items():
        assert expected[pair] >= 0.03 and abs(estimate - expected[pair]) <= 0.01


def test_influence(spark, odd_dir, shares):
    assert_same_rows(chains.influence_rank(spark, odd_dir), brute.influence(shares))


def test_reach_estimates(spark, odd_dir, links):
    actual = to_rows(structure.approx_reach_counts(spark, odd_dir))
    assert sorted(row[0] for row in actual) == sorted(brute.get_nodes(links))
    for direction in (0, 1):
        counts = Counter(pair[direction] for pair in brute.reach(links))
        for row in actual:
            expected = counts[row[0]]
            estimate = row[1 + direction]
            assert (estimate == 0) == (expected == 0)
            assert abs(estimate - expected) <= max(1, 0.1 * expected)


def test_stake_profile(spark, odd_dir):
    sql = """
    SELECT party_kind, list(party_id), list(child_id), list(relations_value)
    FROM relations LEFT JOIN parties USING (party_id)
    WHERE party_id IS NOT NULL AND child_id IS NOT NULL
      AND relations_value > 0 AND relations_value <= 1
    GROUP BY party_kind
    """
    groups = {kind: columns for kind, *columns in to_rows(run_sql(sql, odd_dir))}
    actual = to_rows(stakes.approx_stake_profile(spark, odd_dir))
    assert len(actual) == len(groups)
    for kind, row_count, holder_estimate, company_estimate, *quantiles in actual:
        holders, companies, values = groups[kind]
        assert row_count == len(values)
        assert holder_estimate == pytest.approx(len(set(holders)), rel=0.05, abs=2)
        assert company_estimate == pytest.approx(len(set(companies)), rel=0.05, abs=2)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in values
            assert np.less(values, value).mean() <= probability + 0.01
            assert np.less_equal(values, value).mean() >= probability - 0.01


def test_voting_power(spark, odd_dir):
    votes = defaultdict(dict)
    for holder, company, share in to_rows(run_sql(control.PAIR_VOTES_SQL, odd_dir)):
        votes[company][holder] = int(share * 1_000_000)
    actual = to_rows(control.voting_power_index(spark, odd_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (c, h) for c in votes for h in votes[c]
    )
    for company, holder, power in actual:
        holder_weight = votes[company][holder]
        weights = list(votes[company].values())
        if 2 * max(weights) > sum(weights):
            assert power == (holder_weight == max(weights))
        else:
            weights.remove(holder_weight)
            assert power == pytest.approx(
                brute.swing_probability(holder_weight, weights), abs=0.02
            )


def test_name_screening(spark, odd_dir, links):
    def load_normalised_names(sql: str) -> dict[int, str]:
        rows = to_rows(run_sql(sql, odd_dir))
        names = {
            key: re.sub("[ \t]+", " ", name or "").strip(" ").lower()
            for key, name in rows
        }
        return {key: name for key, name in names.items() if name}

    entries = load_normalised_names(
        "SELECT entry_id, listed_name FROM watchlist WHERE party_id IS NULL"
    )
    parties = load_normalised_names("SELECT party_id, party_name FROM parties")
    reach_counts = Counter(holder for holder, _ in brute.reach(links))
    expected = [
        (entry, party, distance, reach_counts[party])
        for entry, listed_name in entries.items()
        for party, name in parties.items()
        if party in reach_counts
        and (distance := brute.bounded_edit_distance(listed_name, name)) is not None
    ]
    assert {row[2] for row in expected} == {0, 1}
    assert_same_rows(screening.owner_name_screening(spark, odd_dir), expected)
