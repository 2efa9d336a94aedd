"""Path aggregations for a block of companies, computed within a single task.

Uses the same algorithm as ``economic``: strongly connected components (SCCs) are solved first,
then equal-length paths between them are aggregated rather than enumerated. A ``Table`` is a tuple
of two arrays: pair keys, encoded as in ``blocks``, and one row of measures per key.
"""

from __future__ import annotations

import numpy as np

from lookthrough.operators.blocks import Block, find_matching_indices

# An SCC has no external owner if every member is fully owned internally, within this tolerance.
CLOSED_WITHIN = 1e-12

Table = tuple[np.ndarray, np.ndarray]


def chain_sums(block: Block, budget: int) -> tuple:
    """Return ``party_id, child_id, total_share, chain_count``, excluding ``tangled_companies``."""
    scc_labels = _label_strong_components(block)
    (scc_pairs, scc_sums), over_budget_sccs = _enumerate_simple_paths(
        block, scc_labels, budget
    )
    target_companies = np.setdiff1d(
        block.company[block["is_own"]], _find_descendants(block, over_budget_sccs)
    )
    pairs, shares = _sum_path_products(
        block,
        target_companies,
        scc_labels,
        block.stakes.value,
        scc_pairs,
        scc_sums[:, 0],
    )
    unit_weights = np.ones_like(block.holder)
    _, counts = _sum_path_products(
        block, target_companies, scc_labels, unit_weights, scc_pairs, scc_sums[:, 1]
    )
    if counts.max(initial=0) >= 2.0**63:
        raise OverflowError("a pair has more chains than a bigint can count")
    if counts.max(initial=0) >= 2.0**53:
        _, counts = _sum_path_products(
            block,
            target_companies,
            scc_labels,
            unit_weights,
            scc_pairs,
            scc_sums[:, 1].astype(np.int64),
        )
    return *block.ends(pairs), shares, counts.astype(np.int64)


def tangled_companies(block: Block, budget: int) -> tuple:
    """Return each ``child_id`` in or downstream of an SCC whose paths exceed ``budget`` cells."""
    _, over_budget_sccs = _enumerate_simple_paths(
        block, _label_strong_components(block), budget
    )
    return (
        block.ids[
            np.intersect1d(
                block.company[block["is_own"]],
                _find_descendants(block, over_budget_sccs),
            )
        ],
    )


def walk_sums(block: Block, top_only: bool) -> tuple:
    """Return ``party_id, child_id, share``, summed over all walks that never revisit the holder."""
    size = block.size
    scc_labels = _label_strong_components(block)
    internal_edges = np.flatnonzero(
        scc_labels[block.holder] == scc_labels[block.company]
    )
    internal_edges = internal_edges[
        np.argsort(scc_labels[block.holder[internal_edges]])
    ]
    acyclic_nodes = np.setdiff1d(np.arange(size), block.holder[internal_edges])
    scc_tables = [(acyclic_nodes * (size + 1), np.ones((len(acyclic_nodes), 2)))]
    scc_offsets = np.flatnonzero(
        np.diff(scc_labels[block.holder[internal_edges]], prepend=-1)
    )
    for scc_edges in np.split(internal_edges, scc_offsets)[1:]:
        endpoints = np.stack([block.holder[scc_edges], block.company[scc_edges]])
        members, (holders, companies) = np.unique(endpoints, return_inverse=True)
        shares = np.zeros((len(members), len(members)))
        shares[holders, companies] = block.stakes.value[scc_edges]
        walk_weights = np.dstack(sum_walks_in_component(shares)).reshape(-1, 2)
        scc_tables.append(((members[:, None] + members * size).ravel(), walk_weights))
    (scc_pairs, walk_weights), target_companies = _sum_by_key(*scc_tables), np.unique(
        block.company[block["is_own"]]
    )
    pairs, shares = _sum_path_products(
        block,
        target_companies,
        scc_labels,
        block.stakes.value,
        scc_pairs,
        *walk_weights.T,
    )
    row_filter = ~np.isin(pairs % size, block.company) if top_only else slice(None)
    return *block.ends(pairs[row_filter]), shares[row_filter]


def sum_walks_in_component(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given an SCC's share matrix, sum over all walks and over those never revisiting the start."""
    if shares.sum(axis=0).min() > 1 - CLOSED_WITHIN:
        return np.zeros_like(shares), np.ones_like(shares)
    walk_weights = np.linalg.inv(np.eye(len(shares)) - shares)
    return walk_weights, walk_weights / walk_weights.diagonal()[:, None]


def find_reachable_pairs(block: Block) -> tuple:
    """Return ``party_id, child_id`` for each pair with a path from the holder to the company."""
    self_pairs = np.unique(block.company[block["is_own"]]) * (block.size + 1)
    return block.ends(
        _expand_reachable_pairs(self_pairs, block.company, block.holder, block.size)[
            len(self_pairs) :
        ]
    )


def _sum_path_products(
    block: Block,
    companies: np.ndarray,
    scc_labels: np.ndarray,
    weights: np.ndarray,
    scc_pairs: np.ndarray,
    transit_weights: np.ndarray,
    terminal_weights: np.ndarray | None = None,
) -> Table:
    """For each pair, sum the product of edge ``weights`` over all its paths.

    A segment within an SCC (``scc_pairs``) uses ``terminal_weights`` if the pair's holder belongs
    to that SCC, and ``transit_weights`` otherwise.
    """
    size = block.size
    terminal_weights = transit_weights if terminal_weights is None else terminal_weights
    cross_edges = np.flatnonzero(scc_labels[block.holder] != scc_labels[block.company])
    scc_companies = scc_pairs // size
    cross_edge_companies = block.company[cross_edges]
    pairs = companies * (size + 1)
    values = np.ones(len(companies), transit_weights.dtype)
    partial_sums = [(pairs[:0], values[:0])]
    while len(pairs):
        pair_idx, match_idx = find_matching_indices(pairs % size, scc_companies)
        products = values[pair_idx, None] * np.column_stack(
            [transit_weights[match_idx], terminal_weights[match_idx]]
        )
        pairs, products = _sum_by_key(
            (pairs[pair_idx] // size * size + scc_pairs[match_idx] % size, products)
        )
        partial_sums.append((pairs, products[:, 1]))
        pair_idx, match_idx = find_matching_indices(pairs % size, cross_edge_companies)
        next_pairs = (
            pairs[pair_idx] // size * size + block.holder[cross_edges[match_idx]]
        )
        pairs, values = _sum_by_key(
            (next_pairs, products[pair_idx, 0] * weights[cross_edges[match_idx]])
        )
    pairs, values = _sum_by_key(*partial_sums)
    has_distinct_endpoints = pairs // size != pairs % size
    return pairs[has_distinct_endpoints], values[has_distinct_endpoints]


def _enumerate_simple_paths(
    block: Block, scc_labels: np.ndarray, budget: int
) -> tuple[Table, np.ndarray]:
    """Return per-pair shares and counts of simple paths within SCCs, and the SCCs over budget."""
    internal_edges = np.flatnonzero(
        scc_labels[block.holder] == scc_labels[block.company]
    )
    companies = block.company[internal_edges]
    size = block.size
    in_degrees = np.bincount(companies, minlength=size)
    paths = np.arange(size)[:, None]
    shares = np.ones(size)
    partial_sums = []
    is_over_budget = np.zeros(size, bool)
    while len(paths):
        measures = np.column_stack([shares, np.ones_like(shares)])
        partial_sums.append(_sum_by_key((paths[:, 0] * size + paths[:, -1], measures)))
        scc_ids, cell_counts = _sum_by_key(
            (scc_labels[paths[:, 0]], in_degrees[paths[:, -1]] * paths.shape[1])
        )
        order = np.argsort(cell_counts, kind="stable")
        is_over_budget[scc_ids[order[np.cumsum(cell_counts[order]) > budget]]] = True
        path_idx, edge_idx = find_matching_indices(
            np.where(is_over_budget[scc_labels[paths[:, 0]]], -1, paths[:, -1]),
            companies,
        )
        is_unvisited = (
            paths[path_idx] != block.holder[internal_edges[edge_idx], None]
        ).all(axis=1)
        path_idx = path_idx[is_unvisited]
        edge_idx = internal_edges[edge_idx[is_unvisited]]
        paths = np.column_stack([paths[path_idx], block.holder[edge_idx]])
        shares = shares[path_idx] * block.stakes.value[edge_idx]
    return _sum_by_key(*partial_sums), np.flatnonzero(is_over_budget)


def _label_strong_components(block: Block) -> np.ndarray:
    """Label each node with the minimum index in its SCC, or its own index if it is on no cycle."""
    holder = block.holder
    company = block.company
    size = block.size
    while not (
        is_cycle_candidate := np.isin(holder, company) & np.isin(company, holder)
    ).all():
        holder = holder[is_cycle_candidate]
        company = company[is_cycle_candidate]
    pairs = _expand_reachable_pairs(
        np.unique(company) * (size + 1), company, holder, size
    )
    descendants, ancestors = np.divmod(pairs, size)
    is_mutually_reachable = np.isin(ancestors * size + descendants, pairs)
    scc_labels = np.arange(size)
    np.minimum.at(
        scc_labels, descendants[is_mutually_reachable], ancestors[is_mutually_reachable]
    )
    return scc_labels


def _find_descendants(block: Block, parties: np.ndarray) -> np.ndarray:
    order = np.argsort(block.holder)
    return _expand_reachable_pairs(
        parties, block.holder[order], block.company[order], block.size
    )


def _expand_reachable_pairs(
    pairs: np.ndarray, sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    """Return ``pairs`` followed by all pairs found by breadth-first search from their second node.

    The edges must be sorted by ``sources``.
    """
    frontiers, visited = [pairs], pairs
    while len(pairs):
        pair_idx, edge_idx = find_matching_indices(pairs % size, sources)
        pairs = np.setdiff1d(
            np.unique(pairs[pair_idx] // size * size + targets[edge_idx]), visited, True
        )
        visited = np.append(visited[np.isin(visited // size, pairs // size)], pairs)
        frontiers.append(pairs)
    return np.concatenate(frontiers)


def _sum_by_key(*tables: Table) -> Table:
    """Return the sorted distinct keys and the sums of their measures."""
    keys, values = map(np.concatenate, zip(*tables))
    order = np.argsort(keys, kind="stable")
    group_offsets = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[group_offsets]], np.add.reduceat(values[order], group_offsets)
