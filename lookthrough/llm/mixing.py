"""Sample a corpus to target mixture weights by allocating a token budget hierarchically.

Each level of the tree is a column, such as domain, language or source. A node splits its budget
among its children in proportion to their weights. A child's shortfall is redistributed to its
siblings, and only their combined shortfall is redistributed to the parent's siblings.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookthrough.llm.columns import temp_column_name, sanitize_text, explode_structs
from lookthrough.plans.joins import prepare_for_skew_join
from lookthrough.plans.scratch import materialize, store
from lookthrough.plans.windows import OrderedGroups

MAX_SAMPLING_KEY = 2**63 - 1


@dataclass(frozen=True)
class MixtureLevel:
    """A level of the tree, with the weights of its nodes relative to their siblings.

    A weight is looked up by the node's path (``"books/en"``), then by its value (``"en"``).
    Unlisted nodes, including null values, use ``default``. Weight 0 excludes the whole subtree.
    """

    column: str | Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in [*self.weights.values(), self.default]
        ):
            raise ValueError("weights must be finite and not negative")

    def weight(self, node: Column) -> Column:
        names = F.array_join(node, "/", ""), F.element_at(node, -1)
        cases = (
            F.when(name == k, float(w))
            for name in names
            for k, w in self.weights.items()
        )
        return F.coalesce(*cases, F.lit(float(self.default)))


def word_count(text_column: str = "text") -> Column:
    """Count words as a proxy for tokens in corpora that are not tokenized yet."""
    return F.regexp_count(sanitize_text(text_column), F.lit(r"\S+"))


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    token_count: Column,
    budget: int | None = None,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Sample the mixture, returning one row per document and ``epoch`` in which it is used.

    The mixture has ``budget`` tokens (by default ``budget_share`` times the corpus total), unless
    all leaves are exhausted first. Each leaf is read until its quota is met, at most ``max_epochs``
    times, ordered by ``draw``, a seeded hash of id and epoch. ``tokens_taken`` equals ``n_tokens``
    except in the last document of a leaf, whose text is not truncated.

    Documents without tokens are never sampled. Rows of a leaf with duplicate ids, including null,
    are sampled together. Texts are only shuffled if there are too many leaves to broadcast.
    """
    path = F.array(*(_as_column(level.column).cast("string") for level in levels))
    doc_id = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    metadata_columns = [
        path.alias("path"),
        doc_id.alias("id"),
        token_count.cast("bigint").alias("tokens"),
    ]
    doc_sizes = store(
        docs.select(metadata_columns), total="coalesce(sum(greatest(tokens, 0)), 0)"
    )
    nonempty_docs = doc_sizes.frame.filter("tokens > 0")
    leaves = nonempty_docs.groupBy("path").agg(
        F.sum("tokens").alias("supply"), F.count("*").alias("docs")
    )
    if budget is None:
        budget = round(budget_share * doc_sizes.measures["total"])
    quotas = materialize(
        allocate_leaf_quotas(leaves, levels, budget, max_epochs)
        .filter("quota > 0")
        .selectExpr(
            "path",
            "(quota - 1) DIV supply AS last_epoch",
            "(quota - 1) % supply + 1 AS last_tokens",
            "ceil(sqrt(docs)) AS bands",
        )
    )
    cutoffs = materialize(
        _find_cutoff_documents(nonempty_docs.join(quotas, "path"), seed)
    )
    doc_sizes.discard()

    doc_alias = temp_column_name()
    cutoff_alias = temp_column_name()
    doc = F.col(doc_alias)
    cutoff = F.col(cutoff_alias)

    def build_epoch_sample(epoch: Column) -> Column:
        sampling_key = _sampling_key(doc["id"], epoch, seed).alias("draw")
        position = F.struct(epoch.alias("epoch"), sampling_key, doc["id"].alias("id"))
        tokens_taken = F.when(position < cutoff["place"], doc["tokens"]).when(
            position == cutoff["place"], cutoff["rest"]
        )
        return F.struct(
            epoch.cast("int").alias("epoch"),
            sampling_key,
            doc["tokens"].alias("n_tokens"),
            F.when(tokens_taken <= doc["tokens"], tokens_taken)
            .when(tokens_taken > doc["tokens"], doc["tokens"])
            .alias("tokens_taken"),
        )

    docs_with_cutoff = docs.join(
        cutoffs.select(F.struct("*").alias(cutoff_alias)), path == cutoff["path"]
    )
    docs_with_cutoff = explode_structs(
        docs_with_cutoff,
        F.array(F.struct(F.struct(*metadata_columns).alias(doc_alias))),
    )
    samples = F.transform(
        F.sequence(F.lit(0), cutoff["place"]["epoch"]), build_epoch_sample
    )
    return (
        explode_structs(docs_with_cutoff, samples)
        .filter("tokens_taken > 0")
        .drop(doc_alias, cutoff_alias)
    )


def allocate_leaf_quotas(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int,
    max_epochs: float = 1.0,
) -> DataFrame:
    """Add an integer token ``quota`` to ``(path, supply)`` leaves, dropping zero-weight ones."""
    if budget < 0 or not 0 < max_epochs < math.inf:
        raise ValueError(
            "the budget must not be negative, and max_epochs positive and finite"
        )
    indexed_levels = list(enumerate(levels, 1))
    for depth, level in indexed_levels:
        leaves = leaves.filter(level.weight(F.slice("path", 1, depth)) > 0)
    leaves = materialize(leaves)
    capacity = F.sum(F.floor(F.col("supply") * float(max_epochs))).alias("capacity")

    allocations = None
    for depth, level in indexed_levels:
        nodes = (
            leaves.groupBy(F.slice("path", 1, depth).alias("node"))
            .agg(capacity)
            .withColumn("parent", F.slice("node", 1, depth - 1))
            .withColumn("weight", level.weight(F.col("node")))
        )
        if allocations is None:
            allocations = _allocate_sibling_budgets(
                nodes.withColumn("pot", F.lit(float(budget)))
            )
        else:
            allocations = _allocate_sibling_budgets(
                nodes.join(allocations.toDF("parent", "pot"), "parent")
            )
    quotas = allocations.selectExpr("node AS path", "bigint(round(granted)) AS quota")
    return leaves.join(quotas, "path")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Return ``(node, granted)``: equal tokens per unit weight among siblings, capped at capacity.

    Siblings are exhausted in order of capacity per weight. Each gives a candidate rate at which it
    and later siblings would share the budget left by earlier ones; the actual rate is the maximum.
    """
    siblings = OrderedGroups(
        nodes.withColumn("dry_at", F.expr("capacity / weight")),
        ["parent"],
        ["dry_at", "node"],
    )
    running_totals = siblings.before(siblings.rows, "drained", F.sum, F.col("capacity"))
    running_totals = siblings.after(running_totals, "later", F.sum, F.col("weight"))
    rate = F.expr(
        "max((pot - coalesce(drained, 0)) / (weight + coalesce(later, 0))) AS rate"
    )
    nodes_with_rate = siblings.rows.join(
        prepare_for_skew_join(running_totals.groupBy("parent").agg(rate)), "parent"
    )
    return nodes_with_rate.selectExpr(
        "node", "least(capacity, weight * rate) AS granted"
    )


def _find_cutoff_documents(docs: DataFrame, seed: int) -> DataFrame:
    """Return ``(path, place, rest)``: each leaf's last document and the tokens needed from it.

    To avoid sorting a whole leaf, its tokens are summed over about sqrt(n) sampling key ranges
    (bands), where n is its document count. Only the band in which the quota is met is sorted.
    """

    def find_cutoff_row(df: DataFrame, target_column: str, *order_by: str) -> DataFrame:
        running_window = Window.partitionBy("path").orderBy(*order_by)
        remaining = (
            F.col(target_column)
            - F.sum("tokens").over(running_window)
            + F.col("tokens")
        )
        return df.withColumn("rest", remaining).filter("rest BETWEEN 1 AND tokens")

    token_sum = F.sum("tokens").alias("tokens")
    banded_docs = docs.withColumn(
        "draw", _sampling_key(F.col("id"), F.col("last_epoch"), seed)
    ).withColumn("band", F.expr(f"draw DIV ({MAX_SAMPLING_KEY} DIV bands)"))
    cutoff_bands = find_cutoff_row(
        banded_docs.groupBy("path", "last_tokens", "band").agg(token_sum),
        "last_tokens",
        "band",
    )
    cutoff_band_docs = banded_docs.join(
        cutoff_bands.select("path", "band", "rest"), ["path", "band"]
    )
    doc_totals = cutoff_band_docs.groupBy(
        "path", "rest", "last_epoch", "draw", "id"
    ).agg(token_sum)
    return find_cutoff_row(doc_totals, "rest", "draw", "id").selectExpr(
        "path", "struct(last_epoch AS epoch, draw, id) AS place", "rest"
    )


def _sampling_key(doc_id: Column, epoch: Column, seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), epoch.cast("bigint"), doc_id), 1
    )


def _as_column(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column
