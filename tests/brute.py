"""Brute-force reference implementations of the graph algorithms in plain Python.

``stakes`` is a dict from ``(holder, company)`` to a share; ``links`` is any iterable of such pairs.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np


def build_adjacency(links) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for holder, company in links:
        adjacency[holder].add(company)
    return adjacency


def get_nodes(links) -> set[int]:
    return {node for link in links for node in link}


def shortest_distances(adjacency, sources, avoid=None) -> dict[int, int]:
    distances = {source: 0 for source in sources if source != avoid}
    queue = list(distances)
    for node in queue:
        for neighbor in adjacency.get(node, ()):
            if neighbor not in distances and neighbor != avoid:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def reach(links) -> dict[tuple[int, int], int]:
    adjacency = build_adjacency(links)
    return {
        (a, b): hops
        for a in adjacency
        for b, hops in shortest_distances(adjacency, [a]).items()
        if a != b
    }


def closure(rows) -> dict[tuple[int, int], float]:
    """Compute the ownership closure, one reported stake and one contribution at a time."""
    edges = [
        (p, c, w if w is not None and math.isfinite(w) else 0.0)
        for p, c, w in rows
        if p is not None and c is not None and p != c
    ]
    totals, seen = defaultdict(float), set()
    frontier = [(p, c, p, w) for p, c, w in edges]
    while frontier:
        frontier_by_holder = defaultdict(list)
        for holder, target, origin, value in frontier:
            totals[holder, target] += value
            seen.add((holder, target, origin))
            frontier_by_holder[holder].append((target, origin, value))
        frontier = [
            (p, target, origin, value * totals[p, c])
            for p, c, _ in edges
            for target, origin, value in frontier_by_holder[c]
            if target != p and (p, target, origin) not in seen
        ]
    return dict(totals)


def enumerate_simple_chains(stakes):
    """Yield every simple path with the product of its shares."""
    adjacency = build_adjacency(stakes)
    stack = [(list(pair), share) for pair, share in stakes.items()]
    while stack:
        chain, share = stack.pop()
        yield chain, share
        for company in adjacency.get(chain[-1], set()).difference(chain):
            stack.append(([*chain, company], share * stakes[chain[-1], company]))


def connected_components(links) -> dict[int, tuple[int, int]]:
    adjacency = build_adjacency([*links, *((b, a) for a, b in links)])
    components = {}
    for node in sorted(adjacency):
        if node not in components:
            members = shortest_distances(adjacency, [node])
            components.update(dict.fromkeys(members, (node, len(members))))
    return components


def strongly_connected_components(links) -> dict[int, int]:
    reachable_pairs, components = reach(links), {}
    for a, b in reachable_pairs:
        if (b, a) in reachable_pairs:
            components[a] = min(components.get(a, a), b)
    return components


def gatekeepers(links) -> dict[int, tuple[int | None, int]]:
    """Find dominators by removing each node and checking what is unreachable from the roots."""
    adjacency = build_adjacency(links)
    roots = set(adjacency) - {company for _, company in links}
    depths = shortest_distances(adjacency, roots)
    dominators = {node: [] for node in depths if node not in roots}
    for removed in depths:
        for unreachable in (
            depths.keys()
            - shortest_distances(adjacency, roots, avoid=removed).keys()
            - {removed}
        ):
            dominators[unreachable].append(removed)
    return {
        n: (max(ids, key=depths.get, default=None), len(ids))
        for n, ids in dominators.items()
    }


def solve_integrated_ownership(stakes) -> dict[tuple[int, int], float]:
    """Solve one linear system per holder, over the parties reachable from it."""
    adjacency, ownership = build_adjacency(stakes), {}
    for holder in adjacency:
        index = {
            node: i for i, node in enumerate(shortest_distances(adjacency, [holder]))
        }
        shares = np.zeros((len(index), len(index)))
        for a in index:
            for b in adjacency.get(a, set()) - {holder}:
                shares[index[a], index[b]] = stakes[a, b]
        identity = np.eye(len(index))
        solution = np.linalg.solve((identity - shares).T, identity[0])
        ownership.update(
            {(holder, node): float(solution[i]) for node, i in index.items() if i}
        )
    return ownership


def influence(stakes, iterations: int = 250) -> dict[int, float]:
    scores = dict.fromkeys(get_nodes(stakes), 0.15)
    for _ in range(iterations):
        previous = scores
        scores = dict.fromkeys(scores, 0.15)
        for (holder, company), share in stakes.items():
            scores[holder] += 0.85 * share * previous[company]
    return scores


def swing_probability(voter_weight: int, other_weights: list[int]) -> float:
    """Compute the swing probability from the exact distribution of the other integer votes."""
    total = voter_weight + sum(other_weights)
    pmf = np.zeros(total + 1)
    pmf[0] = 1
    for weight in other_weights:
        pmf = (pmf + np.roll(pmf, weight)) / 2
    yes_votes = np.arange(total + 1)
    return float(
        pmf[(2 * yes_votes <= total) & (2 * (yes_votes + voter_weight) > total)].sum()
    )


def bounded_edit_distance(a: str, b: str) -> int | None:
    """Return the edit distance between two strings, or None if it exceeds 1."""
    if a == b:
        return 0
    a, b = sorted([a, b], key=len)
    prefix_len = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return (
        1
        if b[prefix_len + 1 :]
        == (a[prefix_len + 1 :] if len(a) == len(b) else a[prefix_len:])
        else None
    )


def modularity(links, community: dict[int, int]) -> float:
    edges = {(min(link), max(link)) for link in links}
    internal_edge_count = sum(community[a] == community[b] for a, b in edges)
    degree_sums = Counter(community[node] for edge in edges for node in edge)
    return internal_edge_count / len(edges) - sum(
        (n / (2 * len(edges))) ** 2 for n in degree_sums.values()
    )


def area_under_roc(positives: list[float], negatives: list[float]) -> float:
    margins = np.subtract.outer(positives, negatives)
    return float(((margins > 0) + (margins == 0) / 2).mean())
