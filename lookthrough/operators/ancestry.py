"""Partition companies into blocks that each contain all of their upstream stakes.

A company's ownership depends only on its *ancestry* (its upstream stakes), which is small for most
companies. Shuffling those stakes once is far cheaper than shuffling every share at every level.

1. Collect each company's ancestors that are themselves held. The search depth doubles in each
   iteration.
2. Assign blocks so that companies with a common ancestor tend to be co-located, and replicate
   their upstream stakes to each block. A single task then finds all owners of those companies.
3. Stop collecting ancestors for oversized companies, whose ancestry is too expensive for one task.
   Their upstream stakes are processed with iterative joins instead, one level at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lookthrough.operators import blocks, routes
from lookthrough.operators.stakes import PAIR
from lookthrough.plans.joins import (
    semi_join_ids,
    hint_shuffle_join,
    get_shuffle_partitions,
    prepare_for_skew_join,
    prefilter_by_broadcast,
)
from lookthrough.plans.parcels import apply_to_buckets
from lookthrough.plans.scratch import TableAccumulator, StoredTable, materialize, store

BLOCK_STAKES = 300_000
BLOCK_WORK = 6_000_000
BLOCKS_PER_TASK = 8
# Upper bound on an ancestry's contribution count. ``links`` counts its stakes whose holder is held.
CLOSURE_WORK = "(links + 1d) * stakes"

# Pickle by value so that executors need numpy and pyarrow, but not this package.
cloudpickle.register_pickle_by_value(blocks)
cloudpickle.register_pickle_by_value(routes)

BlockFunction = Callable[[blocks.Block], Sequence]


def per_company(
    stakes: DataFrame,
    block_fn: BlockFunction,
    fallback_fn: Callable[[DataFrame], DataFrame],
    schema: str,
    below: str = "true",
    work: str = CLOSURE_WORK,
    direct_only: bool = False,
) -> DataFrame:
    """Compute rows matching ``schema`` for each ``child_id`` from its upstream stakes.

    ``block_fn`` returns the columns for the companies assigned to a block. ``fallback_fn`` computes
    the same result from a stakes DataFrame of any size. Companies with no upstream stake matching
    the SQL predicate ``below`` may be omitted. With ``direct_only``, only stakes in the company
    itself count as a match.
    """
    return PartitionedStakes(stakes, below, work, direct_only).per_company(
        block_fn, fallback_fn, schema
    )


def with_facts(rows: DataFrame, facts: DataFrame | None) -> DataFrame:
    """Left join ``facts``, which must have at most one row per ``child_id``."""
    if facts is None:
        return rows
    joined = rows.join(prepare_for_skew_join(facts), "child_id", "left")
    return joined.select(*rows.columns, *facts.drop("child_id").columns)


class PartitionedStakes:
    """Stakes and their block assignments. Operators that share an instance reuse its shuffles.

    Set ``is_stored`` to skip materialization when the stakes are read directly from a stored table.
    """

    def __init__(
        self,
        stakes: DataFrame,
        below: str = "true",
        work: str = CLOSURE_WORK,
        direct_only: bool = False,
        is_stored: bool = False,
    ):
        self.stakes = stakes if is_stored else materialize(stakes)
        self._found = _AncestorSets(self.stakes, below, work, direct_only)
        self._members = store(self._found.members())

    def per_company(
        self,
        block_fn: BlockFunction,
        fallback_fn: Callable[[DataFrame], DataFrame],
        schema: str,
        left_out: BlockFunction | None = None,
        facts: DataFrame | None = None,
    ) -> DataFrame:
        """Compute rows for each company; see the module-level ``per_company``.

        ``left_out`` returns the companies that ``block_fn`` skips, which are treated as oversized.
        It receives only the stakes whose holder is itself held, without their shares.
        ``facts`` are added as in ``with_facts``, but inside the blocks to avoid shuffling results.
        """
        rows = self._solved(self.stakes, block_fn, schema, facts)
        companies = self._found.oversized()
        count = self._found.oversized_count
        if left_out:
            skipped = store(self._solved(self._found.links, left_out, "node_id bigint"))
            companies = companies.union(skipped.frame)
            count = count + skipped.rows
        if not count:
            return rows
        fallback_rows = prefilter_by_broadcast(
            fallback_fn(self._above(companies, count)), "child_id", companies, count
        )
        return rows.unionByName(
            with_facts(semi_join_ids(fallback_rows, "child_id", companies), facts)
        )

    def in_blocks(self, block_fn: BlockFunction, schema: str) -> DataFrame:
        """Apply ``block_fn`` to each block. Oversized companies are excluded."""
        return self._solved(self.stakes, block_fn, schema)

    def above_oversized(self) -> DataFrame | None:
        """Return the upstream stakes of oversized companies, or None if no company is oversized."""
        count = self._found.oversized_count
        return self._above(self._found.oversized(), count) if count else None

    def _above(self, companies: DataFrame, count: int) -> DataFrame:
        return _filter_stakes_by_company(
            self.stakes, store(self._found.above(companies, count))
        )

    def _solved(
        self,
        stakes: DataFrame,
        block_fn: BlockFunction,
        schema: str,
        facts: DataFrame | None = None,
    ) -> DataFrame:
        members = self._members.frame
        if facts is not None:
            members = prepare_for_skew_join(with_facts(members, facts))
        fact_schema = members.drop(*self._members.frame.columns).schema
        output_schema = StructType([*StructType.fromDDL(schema), *fact_schema])
        arrow_schema = to_arrow_schema(output_schema)
        fact_columns = fact_schema.names

        def process_block(table: pa.Table) -> pa.Table:
            arrays = list(block_fn(blocks.Block.of(table.drop_columns(fact_columns))))
            if fact_columns:
                rows = pc.index_in(
                    arrays[arrow_schema.get_field_index("child_id")], table["child_id"]
                )
                arrays += table.select(fact_columns).take(rows).columns
            return pa.Table.from_arrays(arrays, schema=arrow_schema)

        num_blocks = self._found.block_count
        num_tasks = max(
            min(num_blocks, get_shuffle_partitions(stakes)),
            math.ceil(num_blocks / BLOCKS_PER_TASK),
        )
        block_stakes = stakes.join(
            hint_shuffle_join(members, self._members.rows), "child_id"
        )
        return apply_to_buckets(
            block_stakes,
            "block",
            num_tasks,
            process_block,
            output_schema,
            alike=["child_id"],
        )


class _AncestorSets:
    """Each company's ancestor set and the number of stakes in those ancestors.

    ``above`` lists the company and its ancestors that are themselves held. While a set is
    incomplete, ``rim`` is its frontier: the held parties to add next.
    """

    def __init__(self, stakes: DataFrame, below: str, work: str, direct_only: bool):
        self._work = work
        self._inherits = F.lit(not direct_only)
        self._load = f"greatest(stakes / {BLOCK_STAKES}, {work} / {BLOCK_WORK})"
        self._parts = TableAccumulator()
        self._companies = store(
            stakes.groupBy(F.col("child_id").alias("node_id")).agg(
                F.count("*").alias("stakes"), F.expr(f"some({below}) AS is_wanted")
            )
        )
        held_parties = self._keyed(
            self._companies.frame.selectExpr("node_id AS party_id")
        )
        self.links = materialize(
            stakes.select(PAIR).join(held_parties, "party_id", "left_semi")
        )

        is_needed = self._inherits | F.expr("holds OR is_wanted")
        initial = latest = self._kept(self._direct().where(is_needed))
        known_sets = initial.frame.where("holds")
        while frontier_size := latest.measures["growing"]:
            growing = latest.frame.where("holds AND size(rim) > 0")
            frontier_sets = prefilter_by_broadcast(
                known_sets, "node_id", growing.selectExpr("explode(rim)"), frontier_size
            )
            latest = self._kept(self._deepened(growing, frontier_sets))
            known_sets = (
                self._complete()
                .where("holds")
                .union(latest.frame.where("size(rim) > 0"))
            )
        self._kept(
            self._deepened(
                initial.frame.where("NOT holds AND size(rim) > 0"), known_sets
            )
        )
        self.oversized_count, total_load = (
            sum(part.measures[name] or 0 for part in self._parts.parts)
            for name in ("oversized", "load")
        )
        self.block_count = max(
            math.ceil(total_load), stakes.sparkSession.sparkContext.defaultParallelism
        )

    def members(self) -> DataFrame:
        """Return ``(child_id, block, is_own, is_leaf)`` for companies whose stakes a block needs.

        Companies are partitioned by their minimum ancestor hash. If that key is skewed, they are
        partitioned by their own id instead.
        """
        anchor = "array_min(transform(above.node_id, id -> hash(id))) AS anchor"
        anchored = (
            self._complete()
            .where("is_wanted AND size(above) > 0")
            .selectExpr("*", anchor)
        )
        anchor_loads = anchored.groupBy("anchor").agg(
            F.expr(f"sum({self._load}) AS crowd")
        )
        partition_hash = "if(crowd IS NULL, xxhash64(anchor), xxhash64(node_id))"
        return (
            anchored.join(
                F.broadcast(anchor_loads.where("crowd > 0.25")), "anchor", "left"
            )
            .withColumn(
                "block", F.expr(f"int(pmod({partition_hash}, {self.block_count}))")
            )
            .withColumn("child_id", F.explode("above.node_id"))
            .groupBy("child_id", "block")
            .agg(
                F.expr("some(child_id = node_id) AS is_own"),
                F.expr("some(child_id = node_id AND NOT holds) AS is_leaf"),
            )
        )

    def oversized(self) -> DataFrame:
        return self._complete().where("size(above) = 0").select("node_id")

    def above(self, companies: DataFrame, count: int) -> DataFrame:
        """Return the ids of ``companies`` and of their ancestors that are themselves held.

        ``companies`` must include every oversized company.
        """
        links = prefilter_by_broadcast(self.links, "child_id", companies, count)
        holders = store(
            semi_join_ids(links, "child_id", companies).select("party_id").distinct()
        )
        ancestor_sets = _filter_stakes_by_company(
            self._complete().withColumnRenamed("node_id", "child_id"), holders
        )
        return companies.union(
            ancestor_sets.selectExpr("explode(above.node_id)")
        ).distinct()

    def _direct(self) -> DataFrame:
        parent_links = self.links.selectExpr(
            "child_id AS node_id", "party_id", "false AS holds"
        )
        holder_flags = (
            self.links.select("party_id").distinct().selectExpr("*", "NULL", "true")
        )
        return (
            self._companies.frame.join(
                parent_links.union(holder_flags), "node_id", "left"
            )
            .groupBy("node_id", "stakes", "is_wanted")
            .agg(
                F.expr("count_if(holds) > 0 AS holds"),
                F.expr("count(party_id) AS links"),
                F.expr(
                    f"collect_set(if(stakes <= {BLOCK_WORK}, party_id, NULL)) AS rim"
                ),
            )
            .selectExpr(
                "*", "array(struct(node_id, stakes, links)) AS above", "true AS fits"
            )
            .drop("stakes", "links")
        )

    def _deepened(self, growing: DataFrame, known_sets: DataFrame) -> DataFrame:
        """Extend each ancestor set with the ``known_sets`` of the parties on its frontier."""
        known_sets = known_sets.withColumn(
            "is_wanted", self._inherits & F.col("is_wanted")
        )
        ancestor_sets = self._keyed(
            known_sets.selectExpr("node_id AS rim_id", "is_wanted", "above", "rim")
        )
        frontier = growing.selectExpr("node_id", "holds", "explode(rim) AS rim_id")
        dedup_expr = "filter(listed, (party, i) -> i = 0 OR party.node_id <> listed[i - 1].node_id)"
        return (
            frontier.join(ancestor_sets, "rim_id")
            .drop("rim_id")
            .union(growing.selectExpr("node_id", "holds", "is_wanted", "above", "NULL"))
            .repartition("node_id")
            .groupBy("node_id", "holds")
            .agg(
                F.expr("some(is_wanted) AS is_wanted"),
                F.expr("every(size(above) > 0) AS fits"),
                F.expr("sort_array(flatten(collect_list(above))) AS listed"),
                F.expr("flatten(collect_list(rim)) AS rim"),
            )
            .withColumn("above", F.expr(dedup_expr))
            .withColumn("rim", F.array_except("rim", "above.node_id"))
        )

    def _kept(self, ancestor_sets: DataFrame) -> StoredTable:
        """Store one iteration. Oversized companies and their descendants get empty arrays."""
        size_exprs = (
            f"aggregate(above.{name}, 0L, (a, b) -> a + b) AS {name}"
            for name in ("stakes", "links")
        )
        within_budget = F.expr(f"fits AND {self._work} <= {BLOCK_WORK}")
        bounded_exprs = (
            f"if(fits, {name}, array()) AS {name}" for name in ("above", "rim")
        )
        sized_sets = ancestor_sets.selectExpr("*", *size_exprs).withColumn(
            "fits", within_budget
        )
        return self._parts.add(
            store(
                sized_sets.selectExpr(
                    "node_id", "holds", "is_wanted", "stakes", "links", *bounded_exprs
                ),
                "ancestries",
                growing="sum(if(holds, size(rim), 0))",
                oversized="count_if(size(above) = 0)",
                load=f"sum(if(is_wanted AND size(rim) = 0 AND size(above) > 0, {self._load}, 0))",
            )
        )

    def _complete(self) -> DataFrame:
        return self._parts.read().where("size(rim) = 0")

    def _keyed(self, company_rows: DataFrame) -> DataFrame:
        return hint_shuffle_join(company_rows, self._companies.rows)


def _filter_stakes_by_company(stakes: DataFrame, companies: StoredTable) -> DataFrame:
    candidates = prefilter_by_broadcast(
        stakes, "child_id", companies.frame, companies.rows
    )
    return semi_join_ids(candidates, "child_id", companies.frame)
