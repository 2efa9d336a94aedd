"""In-memory computations that a single task runs on a block of companies and their upstream stakes.

Parties are indexed within the block, and each pair is encoded as ``company * size + holder``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Spans(NamedTuple):
    """Keyed values, each valid over an interval ``[since, until)`` of time indices."""

    key: np.ndarray
    since: np.ndarray
    until: np.ndarray
    value: np.ndarray

    def at(self, rows: np.ndarray | slice) -> Spans:
        return Spans(*(column[rows] for column in self))

    def within(self, other: Spans, key: np.ndarray, value: np.ndarray) -> Spans:
        """Return the non-empty row-wise interval intersections, with ``key`` and ``value``."""
        since = np.maximum(self.since, other.since)
        until = np.minimum(self.until, other.until)
        return Spans(key, since, until, value).at(since < until)


class Block:
    """Stakes sorted by company and holder; always valid if ``since`` and ``until`` are absent."""

    def __init__(self, columns: Mapping[str, np.ndarray]):
        self.ids, holder, company = _factorize_columns(
            columns["party_id"], columns["child_id"]
        )
        self.size = len(self.ids)
        ones = np.ones_like(holder)
        order = np.argsort(company * self.size + holder)
        self.holder = holder[order]
        self.company = company[order]
        defaults = {
            "since": ones - 1,
            "until": ones,
            "row_count": ones,
            "is_leaf": ones < 0,
        }
        defaults["relations_value"] = ones.astype(float)
        self.columns = {
            name: column[order] for name, column in {**defaults, **columns}.items()
        }
        self.instants, since, until = _factorize_columns(self["since"], self["until"])
        self.stakes = Spans(
            np.arange(len(order)), since, until, self["relations_value"]
        )

    @classmethod
    def of(cls, table: pa.Table) -> Block:
        return cls({name: table[name].to_numpy() for name in table.column_names})

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name]

    def is_own(self, pairs: np.ndarray) -> np.ndarray:
        return np.isin(pairs // self.size, self.company[self["is_own"]], kind="table")

    def ends(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode ``pairs`` into holder ids and company ids."""
        return self.ids[pairs % self.size], self.ids[pairs // self.size]


def contributions(block: Block) -> tuple:
    """Return contributions as ``party_id, child_id, origin_id, arrival_round, relations_value``."""
    steps = []
    for round_number, (origin_stake, pair_spans) in enumerate(
        _iter_contributions(block), 1
    ):
        is_own = block["is_own"][origin_stake]
        origins = block["party_id"][origin_stake[is_own]]
        rounds = np.full(is_own.sum(), round_number)
        steps.append(
            (
                *block.ends(pair_spans.key[is_own]),
                origins,
                rounds,
                pair_spans.value[is_own],
            )
        )
    return tuple(map(np.concatenate, zip(*steps)))


def totals(block: Block) -> tuple:
    """``party_id, child_id, relations_value``."""
    own_totals = _totals(block, block["is_own"])
    return *block.ends(own_totals.key), own_totals.value


def compute_paired_totals(block: Block) -> tuple:
    """Return ``party_id, child_id`` and the totals at instants 0 and 1, null where absent."""
    own_totals = _totals(block, block["is_own"])
    pairs, row = np.unique(own_totals.key, return_inverse=True)

    def build_total_column(is_active: np.ndarray) -> pa.Array:
        values = np.zeros(len(pairs))
        null_mask = np.ones(len(pairs), bool)
        values[row[is_active]], null_mask[row[is_active]] = (
            own_totals.value[is_active],
            False,
        )
        return pa.array(values, mask=null_mask)

    since = block.instants[own_totals.since]
    until = block.instants[own_totals.until]
    return (
        *block.ends(pairs),
        build_total_column(since == 0),
        build_total_column(until == 2),
    )


def timed_totals(block: Block, floor: float = -np.inf) -> tuple:
    """Return ``party_id, child_id, since, until, relations_value``; omit totals below ``floor``."""
    own_totals = _totals(block, block["is_own"])
    own_totals = own_totals.at(~(own_totals.value < floor))
    since = block.instants[own_totals.since]
    until = block.instants[own_totals.until]
    return *block.ends(own_totals.key), since, until, own_totals.value


def sales(block: Block, floor: float, budget: int) -> tuple:
    """Compute the ownership that would remain if each stake were sold individually.

    Returns ``party_id, child_id, seller_id, sold_id, total_share, remaining_share``. Each total of
    at least ``floor`` whose holder ``is_marked`` gets one row per stake between holder and company.
    """
    size, all_totals = block.size, _totals(block)
    is_marked = np.isin(all_totals.key % size, block.holder[block["is_marked"]])
    selected = all_totals.at(
        block.is_own(all_totals.key) & is_marked & ~(all_totals.value < floor)
    )
    total_idx, stake_idx = _find_stakes_on_walks(
        block, all_totals, selected, block.stakes.key
    )
    first = total_idx.searchsorted(total_idx)
    end = total_idx.searchsorted(total_idx, "right")
    company, holder = np.divmod(selected.key[total_idx], size)
    remaining = np.zeros(len(total_idx))
    batch_ids = np.cumsum((end - first) ** 2) // budget
    for batch in np.split(
        np.arange(len(total_idx)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        row, other = _expand_ranges(first[batch], end[batch])
        sale, unsold = (
            batch[row][other != batch[row]],
            stake_idx[other[other != batch[row]]],
        )
        holders = sale * size + block.holder[unsold]
        companies = sale * size + block.company[unsold]
        scenarios = Block(
            {
                "party_id": holders,
                "child_id": companies,
                "is_leaf": ~np.isin(companies, holders),
            }
            | {name: block[name][unsold] for name in ("row_count", "relations_value")}
        )
        sale, party = np.divmod(scenarios["child_id"], size)
        post_sale = _totals(scenarios, party == company[sale])
        sale, party = np.divmod(scenarios.ends(post_sale.key)[0], size)
        remaining[sale[party == holder[sale]]] = post_sale.value[party == holder[sale]]
    sold_pairs = block["party_id"][stake_idx], block["child_id"][stake_idx]
    return (
        *block.ends(selected.key[total_idx]),
        *sold_pairs,
        selected.value[total_idx],
        remaining,
    )


def totals_on_marked(block: Block) -> tuple:
    """``party_id, child_id, relations_value, is_tainted, holder_id, company_id``.

    Each total once without a stake, and once with each between its ends that ``is_marked``.
    """
    own_totals, total_idx, stake_idx = _find_marked_stakes_on_walks(block)
    rows = np.append(np.arange(len(own_totals.key)), total_idx)
    stake_columns = (
        pa.chunked_array(
            [pa.nulls(len(own_totals.key), pa.int64()), block[name][stake_idx]],
            pa.int64(),
        )
        for name in ("party_id", "child_id")
    )
    return (
        *block.ends(own_totals.key[rows]),
        own_totals.value[rows],
        np.isin(rows, total_idx),
        *stake_columns,
    )


def marked_holders(block: Block) -> tuple:
    """Summarize the holders of marked stakes on each pair's walks.

    Returns ``party_id, child_id``, the distinct holder count and the minimum holder id.
    """
    own_totals, total_idx, stake_idx = _find_marked_stakes_on_walks(block)
    total_idx, holder = np.divmod(
        np.unique(total_idx * block.size + block.holder[stake_idx]), block.size
    )
    total_idx, first, count = np.unique(
        total_idx, return_index=True, return_counts=True
    )
    return *block.ends(own_totals.key[total_idx]), count, block.ids[holder[first]]


def _find_marked_stakes_on_walks(block: Block) -> tuple:
    all_totals = _totals(block)
    own_totals = all_totals.at(block.is_own(all_totals.key))
    return own_totals, *_find_stakes_on_walks(
        block, all_totals, own_totals, np.flatnonzero(block["is_marked"])
    )


def _find_stakes_on_walks(
    block: Block, all_totals: Spans, selected: Spans, stakes: np.ndarray
) -> tuple:
    """Return sorted indices of ``selected`` totals, paired with the ``stakes`` on their walks."""
    size = block.size
    descendant, ancestor = np.divmod(
        np.sort(np.append(all_totals.key, np.arange(size) * (size + 1))), size
    )
    candidate_idx = np.flatnonzero(np.isin(descendant, selected.key // size))
    row, match = find_matching_indices(ancestor[candidate_idx], block.company[stakes])
    company = descendant[candidate_idx[row]]
    stake_idx = stakes[match]
    row, ancestor_idx = find_matching_indices(block.holder[stake_idx], descendant)
    walk_idx, total_idx = find_matching_indices(
        company[row] * size + ancestor[ancestor_idx], selected.key
    )
    order = np.argsort(total_idx, kind="stable")
    return total_idx[order], stake_idx[row[walk_idx[order]]]


def _iter_contributions(block: Block) -> Iterator[tuple[np.ndarray, Spans]]:
    """Yield each closure iteration's origin stake indices and its contributions, keyed by pair.

    A leaf's share is multiplied in last to match the join-based closure's floating-point rounding.
    """
    size = block.size
    holder = block.holder
    company = block.company
    stakes = block.stakes
    pairs = company * size + holder
    scale = np.where(block["is_leaf"], stakes.value, 1)
    initial_values = np.where(block["is_leaf"], 1, stakes.value)
    frontier = visited = stakes._replace(
        key=stakes.key * size + holder, value=initial_values
    )
    edge_weights = stakes.at(slice(0))
    while len(frontier.key):
        origin_stake, party = np.divmod(frontier.key, size)
        pair_spans = frontier._replace(key=company[origin_stake] * size + party)
        yield origin_stake, pair_spans._replace(
            value=frontier.value * scale[origin_stake]
        )

        row, stake_idx = find_matching_indices(pair_spans.key, pairs)
        increments = frontier.at(row).within(
            stakes.at(stake_idx), stake_idx, frontier.value[row]
        )
        is_updated = np.isin(edge_weights.key, increments.key)
        edge_weights = _concat_spans(
            edge_weights.at(~is_updated),
            _sum_spans(_concat_spans(edge_weights.at(is_updated), increments)),
        )
        edge_weights = edge_weights.at(np.argsort(edge_weights.key, kind="stable"))

        row, edge_idx = find_matching_indices(party, company[edge_weights.key])
        can_extend = holder[edge_weights.key[edge_idx]] != company[origin_stake[row]]
        row = row[can_extend]
        edges = edge_weights.at(edge_idx[can_extend])
        value = frontier.value[row] * (block["row_count"][edges.key] * edges.value)
        candidates = frontier.at(row).within(
            edges, origin_stake[row] * size + holder[edges.key], value
        )
        visited = visited.at(np.isin(visited.key // size, origin_stake[row]))
        frontier = _sum_spans(candidates, outside=visited)
        visited = _concat_spans(visited, frontier)


def _totals(block: Block, stake_mask: np.ndarray | None = None) -> Spans:
    """Return totals sorted by pair, for all companies or those selected by ``stake_mask``."""
    stake_mask = np.ones(len(block.holder), bool) if stake_mask is None else stake_mask
    steps = (
        pair_spans.at(stake_mask[origin_stake])
        for origin_stake, pair_spans in _iter_contributions(block)
    )
    return _sum_spans(_concat_spans(block.stakes.at(slice(0)), *steps))


def _sum_spans(spans: Spans, outside: Spans | None = None) -> Spans:
    """Sum values per key between consecutive boundaries, excluding the intervals in ``outside``."""
    keys, rank = np.unique(spans.key, return_inverse=True)
    intervals = spans._replace(key=rank)
    if outside is not None:
        row, rank = find_matching_indices(outside.key, keys)
        intervals = _concat_spans(intervals, outside.at(row)._replace(key=rank))
    stride = intervals.until.max(initial=0) + 1
    bounds, first, end = _factorize_columns(
        *(intervals.key * stride + time for time in intervals[1:3])
    )
    row, segment = _expand_ranges(first, end)
    sums = np.bincount(segment, intervals.value[row], len(bounds)).astype(float)
    is_included = np.bincount(segment, minlength=len(bounds)) > 0
    is_included[segment[row >= len(spans.key)]] = False
    included_idx = np.flatnonzero(is_included)
    rank, since = np.divmod(bounds[included_idx], stride)
    return Spans(
        keys[rank], since, bounds[included_idx + 1] % stride, sums[included_idx]
    )


def _concat_spans(*parts: Spans) -> Spans:
    return Spans(*map(np.concatenate, zip(*parts)))


def _factorize_columns(column: np.ndarray, other: np.ndarray) -> tuple:
    """Return the sorted distinct values of two columns, and each column as indices into them."""
    values, codes = np.unique(np.concatenate([column, other]), return_inverse=True)
    return values, *np.split(codes, 2)


def find_matching_indices(
    lookup_keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into both arrays of every pair of equal values, as in an inner join."""
    return _expand_ranges(
        sorted_keys.searchsorted(lookup_keys),
        sorted_keys.searchsorted(lookup_keys, "right"),
    )


def _expand_ranges(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Explode each row's range ``[first, end)`` into parallel arrays of row indices and values."""
    row = np.repeat(np.arange(len(first)), end - first)
    return row, np.arange(len(row)) + (end - np.cumsum(end - first))[row]
