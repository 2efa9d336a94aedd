"""Evaluate machine learning results on held-out data."""

from __future__ import annotations
from datetime import date
from statistics import mean

import numpy as np
import pytest
from lookthrough.learning.communities import detect_communities
from lookthrough.queries.control import ULTIMATE_PARENTS_SQL
from lookthrough.queries.stakes import LINKS_SQL
from tests import brute
from tests.compare import to_rows
from tests.graphs import frame, links_frame, random_stakes

COMPANIES_SQL = "SELECT party_id FROM parties WHERE party_kind = 'company'"


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


def compute_auc(scores: dict[int, float], labels: list[tuple[int, bool]]) -> float:
    positive_scores, negative_scores = (
        [
            scores[party]
            for party, label in labels
            if label is target_label and party in scores
        ]
        for target_label in (True, False)
    )
    return brute.area_under_roc(positive_scores, negative_scores)


def test_shared_custodian_does_not_merge_communities(spark):
    groups = [range(first_id, first_id + 5) for first_id in (10, 20, 30, 40)]
    links = [(a, b) for group in groups for a in group for b in group if a < b]
    links += [(99, group[0]) for group in groups]
    labels = {
        row[0]: row[1] for row in to_rows(detect_communities(links_frame(spark, links)))
    }
    assert [{labels[node] for node in group} for group in groups] == [
        {10},
        {20},
        {30},
        {40},
    ]


def test_communities_merge_until_modularity_stops_improving(spark):
    links = list(random_stakes(13, graphs=3, parties=60))
    labels = {
        row[0]: row[1] for row in to_rows(detect_communities(links_frame(spark, links)))
    }
    final_modularity = brute.modularity(links, labels)
    for left, right in {(labels[a], labels[b]) for a, b in links}:
        merged_labels = {
            node: left if label == right else label for node, label in labels.items()
        }
        assert brute.modularity(links, merged_labels) <= final_modularity + 1e-12
