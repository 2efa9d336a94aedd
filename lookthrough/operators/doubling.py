"""Compute ownership chains of any length in logarithmically many iterations by path doubling.

Once all chains of up to *n* hops are known, a longer chain of up to 2 *n* hops splits uniquely
into a head of *n* hops and a known tail. Each join therefore doubles the maximum chain length
without producing duplicates. A chain is a row ``(party_id, child_id, hops, *carry)``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.operators.stakes import PAIR, find_intermediaries
from lookthrough.plans.joins import (
    hint_shuffle_join,
    prefilter_by_broadcast,
    tiled_join,
)
from lookthrough.plans.scratch import TableAccumulator, materialize, store

# SQL expressions for chains that store their node ids, including both endpoints, in ``chain``.
TAIL_BEYOND_HEAD = "slice(tail.chain, 2, tail.hops)"
JOINED_CHAIN = f"concat(head.chain, {TAIL_BEYOND_HEAD})"
NO_REPEATS = f"NOT arrays_overlap(head.chain, {TAIL_BEYOND_HEAD})"
OPEN_ENDED = "head.party_id <> tail.child_id"

CHAINS_PER_LINK = 20
MIN_CHAIN_BUDGET = 2_000_000
# Skip the size check for joins whose worst case (all rows share one key) is within this row count.
UNCOUNTED_WORST_CASE = 100_000_000


class ChainBudgetExceededError(RuntimeError):
    """Raised when the next iteration would produce more chains than the budget allows."""


@dataclass(frozen=True)
class ChainRule:
    """Define how chains are joined, aggregated and pruned.

    ``carry`` maps each additional column to a SQL expression over ``head`` and ``tail``.
    ``joinable`` is a SQL predicate over the same structs that selects valid combinations.
    ``merge`` aggregates the chains of each ``(party_id, child_id)`` pair.

    ``outdone`` is a dominance predicate: a chain ``new`` is dropped if it holds for any shorter
    chain ``old`` of the same pair. This comparison is quadratic, so if a pair can have very many
    chains, pass a function that takes the new and old chains and returns the new ones to keep.
    """

    carry: Mapping[str, str]
    merge: Callable[[DataFrame], DataFrame]
    outdone: str | Callable[[DataFrame, DataFrame], DataFrame] | None = None
    joinable: str = OPEN_ENDED

    def single(self, stakes: DataFrame) -> DataFrame:
        return stakes.selectExpr(*PAIR, "1 AS hops", *self.carry)

    def joined(self, heads: DataFrame, tails: DataFrame) -> DataFrame:
        """Extend each head with every matching tail, using a tiled join to handle skewed keys."""
        keyed_heads = heads.selectExpr("child_id AS node_id", "struct(*) AS head")
        keyed_tails = tails.selectExpr("party_id AS node_id", "struct(*) AS tail")
        return (
            tiled_join(keyed_heads, keyed_tails, ["node_id"])
            .filter(self.joinable)
            .selectExpr(
                "head.party_id AS party_id",
                "tail.child_id AS child_id",
                "head.hops + tail.hops AS hops",
                *(f"{sql} AS {name}" for name, sql in self.carry.items()),
            )
        )


def compute_all_chains(
    stakes: DataFrame,
    rule: ChainRule,
    finalize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute all chains, aggregating each pair once with ``finalize`` (default: ``rule.merge``).

    Path doubling runs only on stakes between intermediaries. The far more numerous leaf and root
    edges can only end or start a chain, so each of those sets is joined once.
    """
    finalize = finalize or rule.merge
    edges = materialize(rule.single(stakes))
    intermediaries = materialize(find_intermediaries(edges))

    def split_by_intermediary(chains: DataFrame, endpoint_col: str) -> list[DataFrame]:
        condition = F.expr(f"{endpoint_col} = node_id")
        return [
            chains.join(intermediaries, condition, how)
            for how in ("left_semi", "left_anti")
        ]

    non_root_edges, root_edges = split_by_intermediary(edges, "party_id")
    inner_edges, leaf_edges = split_by_intermediary(non_root_edges, "child_id")
    inner_chains = grow_chains(inner_edges, rule)
    non_root_chains = materialize(
        finalize(
            inner_chains.union(leaf_edges).union(rule.joined(inner_chains, leaf_edges))
        )
    )
    return non_root_chains.union(
        finalize(root_edges.union(rule.joined(root_edges, non_root_chains)))
    )


def grow_chains(
    stakes: DataFrame, rule: ChainRule, budget: int | None = None
) -> DataFrame:
    """Return the stakes and all longer chains the rule keeps, merged only within each iteration.

    If ``budget`` is set, raise ``ChainBudgetExceededError`` before a join that would produce more
    rows than it allows.
    """
    latest = store(rule.single(stakes), heads="count(1)")
    accumulator = TableAccumulator(latest)
    max_hops = 1
    while head_count := latest.measures["heads"]:
        heads = latest.frame.filter(f"hops = {max_hops}")
        old_chains = accumulator.read()
        if budget is not None and join_exceeds_budget(
            budget, heads, old_chains, head_count * accumulator.rows
        ):
            raise ChainBudgetExceededError(
                f"over {budget} chains of up to {2 * max_hops} hops"
            )
        new_chains = rule.joined(heads, old_chains)
        if rule.outdone:
            prefiltered = prefilter_by_broadcast(
                old_chains, "party_id", heads.select("party_id"), head_count
            )
            if callable(rule.outdone):
                new_chains = rule.outdone(new_chains, prefiltered)
            else:
                new_chains = _drop_dominated_chains(
                    new_chains,
                    hint_shuffle_join(prefiltered, accumulator.rows),
                    rule.outdone,
                )
        max_hops *= 2
        latest = accumulator.add(
            store(rule.merge(new_chains), heads=f"count_if(hops = {max_hops})")
        )
    return accumulator.read()


def compute_chain_budget(edge_count: int) -> int:
    """Return the per-iteration limit for chains built as an optimization rather than as output."""
    return max(MIN_CHAIN_BUDGET, CHAINS_PER_LINK * edge_count)


def join_exceeds_budget(
    budget: int, heads: DataFrame, tails: DataFrame, worst_case: int
) -> bool:
    """Return whether joining heads to their matching tails would exceed the row budget."""
    if worst_case <= max(budget, UNCOUNTED_WORST_CASE):
        return False
    join_keys = heads.selectExpr("child_id AS node_id", "true AS is_head").union(
        tails.selectExpr("party_id", "false")
    )
    counts_per_node = join_keys.groupBy("node_id").agg(
        F.expr("double(count_if(is_head)) * count_if(NOT is_head) AS chains")
    )
    return counts_per_node.agg(F.sum("chains")).first()[0] > budget


def _drop_dominated_chains(
    new_chains: DataFrame, old_chains: DataFrame, outdone: str
) -> DataFrame:
    same_pair = "new.party_id = old.party_id AND new.child_id = old.child_id"
    condition = F.expr(f"{same_pair} AND ({outdone})")
    return new_chains.alias("new").join(old_chains.alias("old"), condition, "left_anti")
