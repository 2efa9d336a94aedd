"""Detect near-duplicate embeddings with Euclidean p-stable LSH (Datar et al., 2004).

Unit vectors with high cosine similarity are close together, so their projections on a random
Gaussian direction usually fall in the same interval. Several intervals form a bucket key, and
multiple hash tables improve recall. Vectors that share a bucket are compared by exact cosine
similarity in tiles of bounded size. A pair is counted only in the first table where it collides.

Large groups of near-duplicates skip pairwise comparison. Vectors within half the threshold angle
of the same anchor all match each other: they form a *clique*, whose size gives their link counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.llm.batches import with_batch_columns, build_list_array, map_batches
from lookthrough.llm.components import with_components
from lookthrough.llm.hashing import mix_hash64
from lookthrough.plans.joins import prepare_for_skew_join
from lookthrough.plans.scratch import (
    TableAccumulator,
    materialize,
    releasing_shuffles,
    store,
)

CROWDED_BUCKET = 64
BLOCK_VECTORS = 256
TILE_SLICE = 4_096
TABLES_PER_SHUFFLE = 5
# The width of an interval, in units of the distance between two vectors at the threshold.
INTERVAL = 4.0
ROUNDING_MARGIN = 1e-12


@dataclass(frozen=True)
class PStableLSH:
    """LSH with enough tables to find a pair exactly at ``threshold`` with probability ``recall``.

    Closer pairs have higher recall. Increasing ``projections`` per table by one makes buckets
    about 2.5 times smaller and requires 25% more tables, a good trade-off for large corpora.
    """

    threshold: float = 0.93
    recall: float = 0.99
    projections: int = 8
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1 and 0 < self.recall < 1 and self.projections > 0
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, projections above 0"
            )

    @property
    def tables(self) -> int:
        tail = math.sqrt(2 / math.pi) / INTERVAL * (1 - math.exp(-(INTERVAL**2) / 2))
        collision_prob = math.erf(INTERVAL / math.sqrt(2)) - tail
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-(collision_prob**self.projections))
        )

    def cells(self, vectors: pa.ListArray) -> list[pa.ListArray]:
        """Hash each vector's projection intervals, returning one hash per table."""
        width = INTERVAL * math.sqrt(2 - 2 * self.threshold)
        hashes = np.zeros((len(vectors), self.tables), np.uint64)
        for indices, unit_vectors in _group_by_dimension(vectors):
            rng = np.random.default_rng(self.seed)
            group_hashes = np.full(
                (len(indices), self.tables), unit_vectors.shape[1], np.uint64
            )
            for _ in range(self.projections):
                projected = unit_vectors @ rng.standard_normal(
                    (unit_vectors.shape[1], self.tables)
                )
                interval = np.floor(projected / width + rng.random(self.tables))
                group_hashes = mix_hash64(
                    mix_hash64(group_hashes) + interval.astype(np.int64).view(np.uint64)
                )
            hashes[indices] = group_hashes
        return [
            build_list_array(
                [self.tables] * len(vectors), hashes.view(np.int64).ravel()
            )
        ]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    lsh: PStableLSH = PStableLSH(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label: str | None = None,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest connected id) and ``kept`` for each id.

    Two vectors are linked if they are an LSH candidate pair, have the same dimension and ``label``
    (if given), and their double-precision cosine similarity reaches the threshold. A vector that is
    null, empty or zero, has a null or non-finite element, or has a null label gets no links. Rows
    with a null id are dropped, and the rest are deduplicated by id, independent of row order.
    """
    inputs = vectors.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.struct(F.col(label) if label else F.lit(0), F.col(vector_column)).alias(
            "item"
        ),
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    with releasing_shuffles(vectors.sparkSession):
        deduplicated = (
            inputs.filter("id IS NOT NULL")
            .groupBy("id")
            .agg(F.max("item").alias("item"))
        )
        deduplicated = deduplicated.select("id", "item.*").toDF("id", "label", "vector")
        valid_vectors = deduplicated.filter(
            f"label IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
        )
        hashed = materialize(
            with_batch_columns(
                valid_vectors, F.col("vector"), lsh.cells, "buckets array<long>"
            ).withColumn(
                "buckets",
                F.expr("transform(buckets, (cell, t) -> xxhash64(label, t, cell))"),
            )
        )
        hot_buckets = materialize(
            _explode_buckets(hashed)
            .groupBy("bucket")
            .agg(F.count("*"), F.min("id"))
            .toDF("bucket", "members", "anchor")
            .filter(F.col("members") > CROWDED_BUCKET)
        )
        cliques = _assign_cliques(hashed, hot_buckets, lsh.threshold)
        blocked_vectors = _assign_bucket_blocks(hashed, hot_buckets, cliques)
        pairwise_links = TableAccumulator()
        for first_table in range(0, lsh.tables, TABLES_PER_SHUFFLE):
            pairwise_links.add(
                store(
                    _find_links_in_tables(blocked_vectors, first_table, lsh.threshold)
                )
            )

        clique_sizes = cliques.groupBy("clique").agg(
            F.min("id").alias("root"), F.count("*").alias("n")
        )
        clique_links = cliques.join(
            prepare_for_skew_join(clique_sizes), "clique"
        ).selectExpr("id", "root", "n - 1")
        links = pairwise_links.read().union(clique_links)
        components = with_components(
            deduplicated.select("id"), "id", links.filter("id <> root").drop("n_links")
        )
    link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return components.join(link_counts, "id", "left").select(
        F.col("id").alias(id_column),
        F.expr("coalesce(n_links, 0) AS n_links"),
        "component_id",
        F.expr("id = component_id AS kept"),
    )


def _explode_buckets(hashed: DataFrame, *extra_columns: str) -> DataFrame:
    return hashed.select("id", *extra_columns, F.explode("buckets").alias("bucket"))


def _assign_cliques(
    hashed: DataFrame, hot_buckets: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(id, clique)``: the smallest hot-bucket anchor within half the threshold angle."""

    def compute_cosines(concatenated: pa.ListArray) -> list[np.ndarray]:
        halves = build_list_array(
            np.repeat(concatenated.value_lengths().to_numpy() // 2, 2),
            concatenated.flatten(),
        )
        cosines = np.zeros(len(concatenated))
        for indices, unit_vectors in _group_by_dimension(halves):
            cosines[indices[::2] // 2] = np.vecdot(
                unit_vectors[::2], unit_vectors[1::2]
            )
        return [cosines]

    candidates = (
        _explode_buckets(hashed)
        .join(hot_buckets, "bucket")
        .select("id", "anchor")
        .distinct()
    )
    anchors = hashed.selectExpr("id AS anchor", "vector AS centre")
    pairs = candidates.join(hashed, "id").join(anchors, "anchor")
    return materialize(
        with_batch_columns(
            pairs, F.concat("vector", "centre"), compute_cosines, "cosine double"
        )
        .filter(F.col("cosine") >= math.sqrt((1 + threshold) / 2) + ROUNDING_MARGIN)
        .groupBy("id")
        .agg(F.min("anchor").alias("clique"))
    )


def _assign_bucket_blocks(
    hashed: DataFrame, hot_buckets: DataFrame, cliques: DataFrame
) -> DataFrame:
    """Add ``clique`` and ``layouts``, a map from each of a vector's hot buckets to its block.

    The first ``inner`` of a bucket's ``blocks`` hold its largest clique; the others hold the rest.
    """
    members = hashed.select("id", "buckets").join(cliques, "id", "left")
    hot_members = materialize(
        _explode_buckets(members, "clique").join(hot_buckets.drop("anchor"), "bucket")
    )
    largest_cliques = (
        hot_members.groupBy("bucket", "clique")
        .agg(F.count("clique").alias("n"))
        .groupBy("bucket")
        .agg(F.max(F.struct("n", "clique")).alias("main"))
    )
    layouts = (
        hot_members.join(prepare_for_skew_join(largest_cliques), "bucket")
        .withColumn("inner", F.ceil(F.col("main.n") / BLOCK_VECTORS))
        .withColumn(
            "outer", F.ceil((F.col("members") - F.col("main.n")) / BLOCK_VECTORS)
        )
        .selectExpr(
            "id",
            "bucket",
            """named_struct('inner', `inner`, 'blocks', `inner` + `outer`, 'block', if(
                clique = main.clique,
                pmod(xxhash64(id), `inner`),
                `inner` + pmod(xxhash64(id), `outer`))) AS layout""",
        )
        .groupBy("id")
        .agg(
            F.expr("map_from_entries(collect_list(struct(bucket, layout))) AS layouts")
        )
    )
    return materialize(hashed.join(layouts, "id", "left").join(cliques, "id", "left"))


def _find_links_in_tables(
    blocked_vectors: DataFrame, first: int, threshold: float
) -> DataFrame:
    """Return ``(id, root, n_links)`` for one batch of hash tables, to limit shuffle disk usage.

    A tile compares two blocks of a bucket, at least one of them outside its largest clique.
    """
    default_layout = "named_struct('inner', 0L, 'blocks', 1L, 'block', 0L)"
    tiles = (
        blocked_vectors.selectExpr(
            "*",
            f"posexplode(slice(buckets, {first + 1}, {TABLES_PER_SHUFFLE})) AS (step, bucket)",
        )
        .selectExpr(
            "*", f"coalesce(try_element_at(layouts, bucket), {default_layout}) AS at"
        )
        .filter("at.inner < at.blocks")
        .selectExpr(
            "*",
            "explode(sequence(if(at.block < at.inner, at.inner, 0), at.blocks - 1)) AS other",
        )
        .selectExpr(
            "label",
            "size(vector) AS dimension",
            "bucket",
            "least(at.block, other) AS low",
            "greatest(at.block, other) AS high",
            f"""struct(id, vector, clique, int(sign(at.block - other)) AS side,
                slice(buckets, 1, {first} + step) AS earlier) AS member""",
        )
        .groupBy("label", "dimension", "bucket", "low", "high")
        .agg(F.collect_list("member").alias("members"))
        .filter("size(members) > 1")
    )
    schema = "id long, root long, n_links long"
    return map_batches(
        tiles, F.col("members"), partial(_compare_tiles, threshold), schema, TILE_SLICE
    )


def _compare_tiles(
    threshold: float, tiles: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the id, local component root and number of new links for each linked tile member."""
    ids, vectors, cliques, sides, earlier_buckets = tiles.flatten().flatten()
    sizes = tiles.value_lengths().to_numpy()
    pairs = [np.empty((2, 0), np.int64)]
    for indices, unit_vectors in _group_by_dimension(vectors):
        tile_sizes = np.repeat(sizes, sizes)[indices]
        for size in np.unique(tile_sizes):
            stacked = unit_vectors[tile_sizes == size].reshape(
                -1, size, unit_vectors.shape[1]
            )
            tile, left, right = np.nonzero(
                np.triu(stacked @ stacked.mT >= threshold, 1)
            )
            pairs.append(
                indices[tile_sizes == size][tile * size + np.stack([left, right])]
            )
    left, right = np.concatenate(pairs, axis=1)

    ids, sides = ids.to_numpy(), sides.to_numpy()
    no_clique = np.array(cliques.is_null())
    clique_ids = cliques.fill_null(0).to_numpy()
    no_shared_clique = (
        no_clique[left] | no_clique[right] | (clique_ids[left] != clique_ids[right])
    )
    is_new = no_shared_clique & (sides[left] == -sides[right])
    table_counts = earlier_buckets.value_lengths().to_numpy()
    buckets = earlier_buckets.flatten().to_numpy()
    offsets = np.cumsum(table_counts) - table_counts
    for table in range(table_counts.max()):
        to_check = np.flatnonzero(is_new & (table_counts[left] > table))
        is_new[to_check] = (
            buckets[offsets[left[to_check]] + table]
            != buckets[offsets[right[to_check]] + table]
        )

    edges = np.stack([left[is_new], right[is_new]])
    link_counts = np.bincount(edges.ravel(), minlength=len(ids))
    roots = np.arange(len(ids))
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return (
        ids[link_counts > 0],
        ids[roots[link_counts > 0]],
        link_counts[link_counts > 0],
    )


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of L2-normalized vectors for each distinct dimension."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        matrix = (
            vectors.take(indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
