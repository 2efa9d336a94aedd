"""Compute the ownership closure: each holder's direct and indirect share in every company.

Shares propagate up the graph as *contributions*. A contribution records that ``party_id`` holds
``relations_value`` of ``child_id`` through ``origin_id``, a direct holder of that company.

1. In the first step, each direct holding is a contribution whose origin is its holder.
2. In each later step, a party's new contributions propagate to its direct holders, once per
   source row of the holding, multiplied by the direct and indirect share that the holder has
   accumulated in that party in earlier steps.
3. A contribution is dropped if it points back to its holder, or if the same company and origin
   reached that holder in an earlier step. This breaks cycles, and it also drops the longer of
   two paths to the same origin.

A pair's total is the sum of its contributions. Contributions are aggregated by holder, company
and origin before they propagate further, so the cost does not grow with the number of paths.

If a company's upstream stakes fit in one task, these steps run inside that task; see
``ancestry``. For the other companies, and in runs that limit or checkpoint their steps, each step
is a join.

The two widest layers of the graph are excluded from the loop and joined back once at the end.
*Leaves* are companies that hold nothing: all leaves of a holder share the same paths, so one
placeholder row represents a whole bundle of them. *Followers* have one holding and no holder:
they simply receive a fraction of their company's contributions. Most of a custodian's holdings
and of a mutual's members fall into these two categories.

A company's holders are salted into *slots* of bounded size, and its incoming contributions are
replicated to each slot. A row therefore joins to at most one slot of holders or bundle of leaves.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.operators import blocks
from lookthrough.operators.ancestry import PartitionedStakes, per_company, with_facts
from lookthrough.operators.stakes import (
    PAIR,
    StakeColumns,
    compute_degrees,
    aggregate_holdings,
    standardize_stake_columns,
)
from lookthrough.plans.joins import (
    hint_shuffle_join,
    prepare_for_skew_join,
    prefilter_by_broadcast,
)
from lookthrough.plans.scratch import TableAccumulator, StoredTable, store

HOLDERS_PER_SLOT = 1_000
LEAVES_PER_BUNDLE = 1_000
# Every step reads the history, so prune it once it is large and the number of new rows per step
# has dropped by the factor below, or once it spans many steps.
PRUNE_FROM_ROWS = 20_000_000
PRUNE_AFTER_DECLINE = 8
PRUNE_AFTER_STEPS = 24

# Columns that stay constant as a contribution propagates. Placeholders have child_id = origin_id.
CARGO = ["child_id", "origin_id", "bundle"]
INPUT_LABEL = "holdings"
HOLDING = [*PAIR, "row_count", "relations_value"]
TOTALS = "party_id bigint, child_id bigint, relations_value double"
CONTRIBUTIONS = "party_id bigint, child_id bigint, origin_id bigint, arrival_round int, relations_value double"
TIMED_TOTALS = "party_id bigint, child_id bigint, since bigint, until bigint, relations_value double"


class StepLimitReached(RuntimeError):
    """Raised when contributions are still propagating after ``max_steps`` steps."""


def ownership_closure(
    edges: DataFrame,
    parent_column: str = "party_id",
    child_column: str = "child_id",
    relation_column: str = "relations_value",
    max_steps: int | None = None,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Compute all direct and indirect shares from a table of direct stakes.

    The three columns are resolved by name and may have any integer and numeric types; the result
    uses the same names with types ``bigint, bigint, double``. Self-loops and rows with a null id
    are ignored, null or non-finite shares are treated as 0, and duplicate rows are all counted.

    ``facts`` must have at most one row per ``child_id``. Its other columns are attached to that
    company's totals, which is far cheaper than joining them to the result.
    """
    columns = StakeColumns(parent_column, child_column, relation_column)
    holdings = aggregate_holdings(standardize_stake_columns(edges, columns))
    totals = compute_total_shares(holdings, max_steps=max_steps, facts=facts)
    return totals.toDF(*columns, *totals.columns[len(columns) :])


def compute_total_shares(
    holdings: DataFrame | PartitionedStakes,
    by: Sequence[str] = (),
    max_steps: int | None = None,
    facts: DataFrame | None = None,
) -> DataFrame:
    """``(*by, party_id, child_id, relations_value)`` and any ``facts``, for each reachable pair."""
    is_partitioned = isinstance(holdings, PartitionedStakes)
    if by or max_steps is not None:
        totals = stepwise_totals(
            holdings.stakes if is_partitioned else holdings, by, max_steps
        )
        return with_facts(totals, facts)
    partitioned = (
        holdings if is_partitioned else PartitionedStakes(holdings.select(HOLDING))
    )
    return partitioned.per_company(blocks.totals, stepwise_totals, TOTALS, facts=facts)


def stepwise_totals(
    holdings: DataFrame, by: Sequence[str] = (), max_steps: int | None = None
) -> DataFrame:
    """Like ``compute_total_shares``, but join-based, so upstream stakes need not fit in a task."""
    return sum_contributions(
        _compute_stepwise_contributions(holdings, by, max_steps), by
    )


def compute_versioned_totals(versioned_holdings: DataFrame) -> DataFrame:
    """Compute totals from holdings, both valid over version ranges ``[since, until)``."""

    def compute_with_joins(remaining: DataFrame) -> DataFrame:
        range_exprs = "bigint(version) AS since", "version + 1L AS until"
        return compute_totals_per_version(remaining).selectExpr(
            *PAIR, *range_exprs, "relations_value"
        )

    return per_company(
        versioned_holdings, blocks.timed_totals, compute_with_joins, TIMED_TOTALS
    )


def compute_totals_per_version(versioned_holdings: DataFrame) -> DataFrame:
    """Explode each ``[since, until)`` range and compute ``stepwise_totals`` by ``version``."""
    exploded = versioned_holdings.withColumn(
        "version", F.expr("explode(sequence(since, until - 1))")
    )
    return stepwise_totals(exploded, by=["version"])


def sum_contributions(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum contributions into one total per pair."""
    return df.groupBy(*by, *PAIR).agg(F.sum("relations_value").alias("relations_value"))


def contributions(
    holdings: DataFrame,
    by: Sequence[str] = (),
    max_steps: int | None = None,
    keep: Callable[..., StoredTable] | None = None,
) -> DataFrame:
    """Return ``(*by, party_id, child_id, origin_id, arrival_round, relations_value)`` rows.

    The non-null ``by`` columns split the holdings into independent graphs, processed in one loop.
    Exceeding ``max_steps`` raises ``StepLimitReached`` instead of truncating the result. ``keep``
    is a checkpoint function like ``store``; its labels are deterministic for a given input.
    """
    if by or keep or max_steps is not None:
        return _compute_stepwise_contributions(holdings, by, max_steps, keep or store)
    return per_company(
        holdings.select(HOLDING),
        blocks.contributions,
        _compute_stepwise_contributions,
        CONTRIBUTIONS,
    )


def _compute_stepwise_contributions(
    holdings: DataFrame,
    by: Sequence[str] = (),
    max_steps: int | None = None,
    keep: Callable[..., StoredTable] = store,
) -> DataFrame:
    by = list(by)
    holdings = keep(
        holdings.select(*by, *PAIR, "row_count", "relations_value"), INPUT_LABEL
    ).frame
    core_parties = keep(_find_core_parties(holdings, by), "parties").frame
    stakes = keep(_with_roles(holdings, core_parties, by), "roles")
    measures = {"travelling": "count_if(slots > 0)", "gains": "count(row_count)"}
    frontier = keep(
        _build_initial_contributions(stakes.frame, by), "step-1", **measures
    )
    results, history, stake_updates = (TableAccumulator(frontier) for _ in range(3))
    step = 1
    while frontier.measures["travelling"]:
        if max_steps is not None and step >= max_steps:
            raise StepLimitReached(
                f"contributions are still travelling after step {step}"
            )
        if _should_prune_history(history):
            pruned = _prune_history(history.read(), frontier.frame, by)
            history = TableAccumulator(keep(pruned, f"history-{step}"))
        step += 1
        frontier = keep(
            _compute_next_contributions(history, stake_updates, frontier, by),
            f"step-{step}",
            **measures,
        )
        results.add(frontier)
        history.add(frontier)
        if frontier.measures["gains"]:
            stake_updates.add(frontier)
    direct = stakes.frame.selectExpr(
        *by, *PAIR, "party_id AS origin_id", "1 AS arrival_round", "relations_value"
    )
    return direct.unionByName(
        _expand_indirect_contributions(results.read(), stakes, by)
    )


def _find_core_parties(holdings: DataFrame, by: list[str]) -> DataFrame:
    """Return parties that are neither leaves nor followers, with their bundle and slot counts."""
    bundles_expr = f"int(ceil(held_count / {LEAVES_PER_BUNDLE})) AS bundles"
    slots_expr = f"int(ceil(holder_count / {HOLDERS_PER_SLOT})) AS slots"
    return (
        compute_degrees(holdings, by)
        .filter("held_count > 0 AND held_count + holder_count > 1")
        .selectExpr(*by, "node_id", f"struct({bundles_expr}, {slots_expr}) AS sizes")
    )


def _with_roles(
    holdings: DataFrame, core_parties: DataFrame, by: list[str]
) -> DataFrame:
    """Annotate each stake with the role and salt columns that the loop needs.

    ``follows`` flags a holder that is a follower, and ``slots`` is the number of salt buckets for
    its own holders, 0 if it has none. ``in_leaf`` flags a company that is a leaf. Stakes in leaves
    are assigned to a ``bundle``, and all others to the holder's ``slot``.
    """
    return (
        holdings.join(
            core_parties.toDF(*by, "party_id", "holder"), [*by, "party_id"], "left"
        )
        .join(core_parties.toDF(*by, "child_id", "company"), [*by, "child_id"], "left")
        .selectExpr(
            *holdings.columns,
            "holder IS NULL AS follows",
            "coalesce(holder.slots, 0) AS slots",
            "company IS NULL AS in_leaf",
            "pmod(hash(child_id), holder.bundles) AS bundle",
            "pmod(hash(party_id), company.slots) AS slot",
        )
    )


def _build_initial_contributions(stakes: DataFrame, by: list[str]) -> DataFrame:
    """Seed the loop with direct contributions, using a placeholder of value 1 per leaf bundle.

    Non-leaf rows also serve as the edges for propagation, so they keep ``row_count`` and ``slot``.
    """
    return (
        stakes.filter("slots > 0 OR NOT (in_leaf OR follows)")
        .selectExpr(
            *by,
            "party_id",
            "if(in_leaf, party_id, child_id) AS child_id",
            "party_id AS origin_id",
            "if(in_leaf, bundle, 0) AS bundle",
            "1 AS arrival_round",
            "slots",
            "if(in_leaf, 1, relations_value) AS relations_value",
            "if(in_leaf, NULL, row_count) AS row_count",
            "slot",
        )
        .distinct()
    )


def _compute_next_contributions(
    history: TableAccumulator,
    stake_updates: TableAccumulator,
    frontier: StoredTable,
    by: list[str],
) -> DataFrame:
    """Propagate the frontier by one step, dropping contributions that were already seen.

    A contribution that adds to a direct stake is a *gain*, tagged with that stake's ``row_count``
    and ``slot``. ``stake_updates`` holds the first step (the stakes) and all steps with gains.
    """
    key_columns = [*by, "party_id", *CARGO]
    active = frontier.frame.filter("slots > 0")
    active_count = frontier.measures["travelling"]
    stakes_and_gains = stake_updates.read().filter("row_count IS NOT NULL")
    edges = _add_gains_to_stakes(
        prefilter_by_broadcast(
            stakes_and_gains, "child_id", active.select("party_id"), active_count
        ),
        by,
    )
    seen = prefilter_by_broadcast(
        history.read(), "origin_id", active.select("origin_id"), active_count
    )
    stakes = stake_updates.parts[0].frame.filter("row_count IS NOT NULL")
    stake_tags = stakes.selectExpr(
        *by, *PAIR, "false AS stands_in", "row_count", "slot"
    )
    return (
        _propagate_to_holders(active, edges, by)
        .groupBy(key_columns)
        .agg(
            F.expr("max(arrival_round) AS arrival_round"),
            F.expr("max(slots) AS slots"),
            F.expr("sum(relations_value) AS relations_value"),
            F.expr("child_id = origin_id AS stands_in"),
        )
        .join(
            hint_shuffle_join(seen.filter("arrival_round > 1"), history.rows),
            key_columns,
            "left_anti",
        )
        .join(stake_tags, [*by, *PAIR, "stands_in"], "left")
        .drop("stands_in")
    )


def _add_gains_to_stakes(stakes_and_gains: DataFrame, by: list[str]) -> DataFrame:
    """Sum each direct stake with the gains accumulated so far for the same pair."""
    return stakes_and_gains.groupBy(*by, *PAIR, "slots", "row_count", "slot").agg(
        F.expr("sum(relations_value) AS relations_value")
    )


def _propagate_to_holders(
    incoming: DataFrame, edges: DataFrame, by: list[str]
) -> DataFrame:
    """Propagate each party's incoming contributions to its direct holders in ``edges``."""
    holders = edges.selectExpr(
        *by,
        "child_id AS party_id",
        "slot",
        "party_id AS holder_id",
        "slots AS holder_slots",
        "row_count * relations_value AS factor",
    )
    return (
        incoming.withColumn("slot", F.expr("explode(sequence(0, slots - 1))"))
        .join(holders, [*by, "party_id", "slot"])
        .filter("holder_id <> child_id AND holder_id <> origin_id")
        .selectExpr(
            *by,
            "holder_id AS party_id",
            *CARGO,
            "arrival_round + 1 AS arrival_round",
            "holder_slots AS slots",
            "relations_value * factor AS relations_value",
        )
    )


def _expand_indirect_contributions(
    core_contributions: DataFrame, stakes: StoredTable, by: list[str]
) -> DataFrame:
    """Return all indirect contributions, adding followers and expanding leaf placeholders."""
    followers = hint_shuffle_join(
        stakes.frame.filter("follows AND NOT in_leaf"), stakes.rows
    )
    follower_rows = _propagate_to_holders(
        core_contributions.filter("slots > 0"), followers, by
    )
    leaves = stakes.frame.filter("slots > 0 AND in_leaf").selectExpr(
        *by,
        "party_id AS child_id",
        "party_id AS origin_id",
        "bundle",
        "child_id AS leaf_id",
        "relations_value AS leaf_share",
    )
    return (
        follower_rows.union(
            core_contributions.filter("arrival_round > 1").select(follower_rows.columns)
        )
        .join(hint_shuffle_join(leaves, stakes.rows), [*by, *CARGO], "left")
        .selectExpr(
            *by,
            "party_id",
            "coalesce(leaf_id, child_id) AS child_id",
            "origin_id",
            "arrival_round",
            "relations_value * coalesce(leaf_share, 1) AS relations_value",
        )
    )


def _should_prune_history(history: TableAccumulator) -> bool:
    row_counts = [part.rows for part in history.parts[1:]] or [0]
    has_declined = row_counts[-1] * PRUNE_AFTER_DECLINE < max(row_counts)
    return (
        len(row_counts) >= PRUNE_AFTER_STEPS
        or has_declined
        and history.rows > PRUNE_FROM_ROWS
    )


def _prune_history(history: DataFrame, frontier: DataFrame, by: list[str]) -> DataFrame:
    """Keep only the history of contributions that are still propagating."""
    join_keys = [*by, *CARGO]
    active_keys = prepare_for_skew_join(
        frontier.filter("slots > 0").select(join_keys).distinct()
    )
    seen = history.filter("arrival_round > 1").join(active_keys, join_keys, "left_semi")
    return seen.select(*join_keys, "party_id", "arrival_round")
