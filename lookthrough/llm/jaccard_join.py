"""Near-duplicate document detection using exact Jaccard similarity of word shingles.

The join is size-aware (after Deng, Tao and Li, 2018). Matching sets share two prefix elements.
A *light* set enumerates all pairs of its prefix elements and joins only to sets with the same
pair. A *heavy* set has too many pairs, so it scans each element's posting list and keeps the sets
that appear at least twice. The size boundary between the two is chosen by estimated cost.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookthrough.llm.batches import (
    with_batch_columns,
    build_list_array,
    iter_slices,
    map_batches,
)
from lookthrough.llm.columns import sanitize_text
from lookthrough.llm.components import with_components
from lookthrough.llm.hashing import (
    SPACE,
    WordSpans,
    to_code_points,
    count_unique_values,
    find_runs,
)
from lookthrough.llm.packing import PACK_FIELDS, HashRangePartitioner
from lookthrough.llm.set_join import (
    to_exact_threshold,
    probe_index,
    filter_repeated_matches,
    find_similar_sets,
    find_spanning_links,
)
from lookthrough.plans.joins import (
    BROADCAST_ROWS,
    get_shuffle_partitions,
    prepare_for_skew_join,
)
from lookthrough.plans.scratch import (
    StoredTable,
    materialize,
    releasing_shuffles,
    store,
)

# Approximate cost of writing, shuffling and sorting one row, relative to scanning one posting.
ROW_COST = 8
SHINGLES_PER_RANGE = 2_000_000
PACKING_SLICE_SIZE = 8 << 20
# Sentinels: an owner key that no real set has, and a tag that always counts as shared.
SEVERAL, KNOWN_SHARED = 0, 0


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id`` (the smallest id in its cluster) for each id.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by the
    64-bit hashes of its distinct ``width``-word shingles, or of its whole text if that is shorter.
    Two documents match if their Jaccard similarity is at least ``threshold``. Text that is null
    or has no words matches nothing. Rows with a null id are dropped, and rows that share an id
    are deduplicated deterministically, regardless of input order.
    """
    exact_threshold = to_exact_threshold(threshold)
    with releasing_shuffles(docs.sparkSession):
        digests, sets = _build_distinct_shingle_sets(
            docs, exact_threshold, width, id_column, text_column
        )
        edges = find_spanning_links(sets, exact_threshold, size_aware_candidates)
        canonical_ids = digests.groupBy("digest").agg(F.min("id").alias("original"))
        clusters = prepare_for_skew_join(
            with_components(canonical_ids, "original", edges)
        )
    return digests.join(clusters, "digest").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.expr("if(n_shingles = 0, id, component_id) AS component_id"),
    )


def find_near_duplicate_pairs(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Find all matching pairs as defined in ``cluster_near_duplicates``.

    The first DataFrame holds ``(small_id, large_id, jaccard)`` for pairs of distinct sets, and is
    quadratic in the size of a near-duplicate group. The second maps each id to ``original``, the
    smallest id with the same set, which represents it in the first DataFrame.
    """
    exact_threshold = to_exact_threshold(threshold)
    with releasing_shuffles(docs.sparkSession):
        digests, sets = _build_distinct_shingle_sets(
            docs, exact_threshold, width, id_column, text_column
        )
        pairs = find_similar_sets(sets, exact_threshold, size_aware_candidates)
    canonical_ids = prepare_for_skew_join(
        digests.groupBy("digest").agg(F.min("id").alias("original"))
    )
    return pairs, digests.join(canonical_ids, "digest").select(
        F.col("id").alias(id_column),
        F.expr("if(n_shingles = 0, id, original) AS original"),
    )


def size_aware_candidates(
    postings: DataFrame, threshold: Fraction, boundary: int | None = None
) -> DataFrame:
    """Generate candidate pairs, treating sets of up to ``boundary`` elements as light.

    The larger set in a pair determines whether the light or heavy strategy applies.
    """
    boundary = choose_size_boundary(postings) if boundary is None else boundary
    window = Window.partitionBy("id").orderBy(F.desc("rest"))
    preceding = F.collect_list("element").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    element_pairs = materialize(
        postings.filter(F.col("size") <= boundary)
        .withColumn("partner", preceding)
        .withColumn("partner", F.explode("partner"))
    )
    light_matches = probe_index(element_pairs, element_pairs, ["partner", "element"])
    heavy_matches = probe_index(
        postings.filter(F.col("reach") > boundary),
        postings.filter((F.col("size") > boundary) & (F.col("scanned") > 0)),
        ["element"],
    )
    return light_matches.union(filter_repeated_matches(heavy_matches))


def choose_size_boundary(postings: DataFrame) -> int:
    """Return the size cutoff at which pair enumeration saves most over posting list scans, or 0.

    An element pair is only selective if its two posting lists differ. Within a group of near
    duplicates they do not, so the pair matches as many sets as either element alone.
    """
    sketch_stats = postings.groupBy("id", "size", "sketch").agg(
        F.count("*").cast("double").alias("n"), F.sum("scanned").alias("scanned")
    )
    set_costs = sketch_stats.groupBy("id", "size").agg(
        F.expr(f"sum(n) * {ROW_COST} + sum(scanned) AS heavy"),
        F.expr(
            f"sum(n) * (sum(n) - 1) / 2 * {ROW_COST} + sum(scanned * (n - 1) / 2) AS light"
        ),
    )
    # Four buckets per doubling in size, so only a few dozen rows are collected for any corpus.
    size_buckets = set_costs.groupBy(F.floor(4 * F.log2("size"))).agg(
        F.max("size").alias("size"), F.expr("sum(heavy - light) AS saving")
    )
    sizes, savings = zip(
        (0, 0.0), *sorted(size_buckets.select("size", "saving").collect())
    )
    return max(zip(accumulate(savings), sizes))[1]


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles."""
    sets = []
    for batch in iter_slices(texts):
        lowercased = [
            text.lower().decode() for text in batch.cast(pa.large_binary()).to_pylist()
        ]
        code_points, text_offsets = to_code_points(lowercased)
        word_mask = (code_points != SPACE) & (
            (code_points < 0x09) | (code_points > 0x0D)
        )
        sets += WordSpans(code_points, text_offsets, word_mask).shingle_sets(width)
    return sets


def _build_distinct_shingle_sets(
    docs: DataFrame, threshold: Fraction, width: int, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``(n_shingles, digest)`` for each id and ``(id, elements)`` for each candidate set.

    Shingles are recomputed on each use, which is cheaper than storing or shuffling the sets.
    """

    def summarize_sets(texts: pa.Array) -> Sequence:
        sets = shingle_sets(texts, width)
        return (
            list(map(len, sets)),
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            _keys(sets),
        )

    def build_sets(texts: pa.Array) -> Sequence:
        sets = shingle_sets(texts, width)
        elements = build_list_array(
            [len(shingles) for shingles in sets], np.concatenate(sets)
        )
        return [xxhash.xxh3_128_digest(shingles) for shingles in sets], elements

    docs = docs.select(
        F.col(id_column).cast("bigint").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    docs = docs.filter("id IS NOT NULL")
    digests = store(
        with_batch_columns(
            docs,
            F.col("text"),
            summarize_sets,
            "n_shingles long, digest binary, owner long",
        )
        .groupBy("id")
        .agg(F.min(F.struct("digest", "n_shingles", "owner")).alias("first"))
        .select("id", "first.*"),
        shingles="coalesce(sum(n_shingles), 0)",
    )
    candidates = _find_candidate_sets(docs, digests, threshold, width)
    ids = (
        F.broadcast(candidates.frame)
        if candidates.rows <= BROADCAST_ROWS
        else candidates.frame
    )
    candidate_docs = docs.join(ids, "id", "left_semi")
    sets = with_batch_columns(
        candidate_docs, F.col("text"), build_sets, "digest binary, elements array<long>"
    )
    canonical_elements = F.min_by("elements", "digest").alias("elements")
    return digests.frame, materialize(sets.groupBy("id").agg(canonical_elements))


def _find_candidate_sets(
    docs: DataFrame, digests: StoredTable, threshold: Fraction, width: int
) -> StoredTable:
    """Return the smallest id of each set that shares enough shingles with all other sets combined.

    Most documents have too many unique shingles to match anything. This is the only step that
    shuffles every shingle in the corpus, so shingles are packed (4 to 16 bytes each) into hash
    ranges of bounded size, and their counts are shuffled back the same way. Counts can only be
    overestimated, so there are no false negatives.
    """
    num_ranges = max(
        get_shuffle_partitions(docs),
        digests.measures["shingles"] // SHINGLES_PER_RANGE + 1,
    )
    shingle_partitioner = HashRangePartitioner(num_ranges, np.int32)
    owner_partitioner = HashRangePartitioner(num_ranges)

    def pack_postings(texts: pa.Array) -> Sequence:
        return shingle_partitioner.pack(*_build_postings(shingle_sets(texts, width)))

    def pack_shared_counts(tags: np.ndarray, owners: np.ndarray) -> Sequence:
        return owner_partitioner.pack(*_count_shared_shingles(tags, owners))

    packed_postings = map_batches(
        docs, F.col("text"), pack_postings, PACK_FIELDS, PACKING_SLICE_SIZE
    )
    partial_counts = shingle_partitioner.gather(
        packed_postings, pack_shared_counts, PACK_FIELDS
    )
    shared_counts = owner_partitioner.gather(
        partial_counts, _sum_counts_by_owner, "owner long, shared long"
    )
    canonical_ids = digests.frame.groupBy("owner", "digest", "n_shingles").agg(
        F.min("id").alias("id")
    )
    meets_threshold = (
        f"shared * {threshold.denominator} >= n_shingles * {threshold.numerator}"
    )
    return store(
        canonical_ids.join(shared_counts, "owner").filter(meets_threshold).select("id")
    )


def _keys(sets: list[np.ndarray]) -> np.ndarray:
    """Hash each shingle set to its owner key. Exact duplicates share the same key."""
    return np.array(
        [xxhash.xxh3_64_intdigest(shingles) | 1 for shingles in sets], np.uint64
    ).view(np.int64)


def _build_postings(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Build ``(shingle, owner)`` postings for a batch. A shingle's low 32 bits are its *tag*.

    A shingle with multiple owners in the batch is emitted once, with owner ``SEVERAL``. Each owner
    instead emits the ``KNOWN_SHARED`` tag to a salted range, which avoids skew from hot shingles.
    """
    keys, first_indices = np.unique(_keys(sets), return_index=True)
    shingles = np.concatenate([sets[index] for index in first_indices])
    owners = np.repeat(keys, [len(sets[index]) for index in first_indices])
    order = np.argsort(shingles)
    starts, counts = find_runs(shingles[order])
    repeated = shingles[order[starts[counts > 1]]]
    shared_indices = order[np.repeat(counts > 1, counts)]
    shingles[shared_indices] = (
        shingles[shared_indices] ^ owners[shared_indices]
    ) >> 32 << 32 | KNOWN_SHARED
    return np.r_[shingles, repeated], np.r_[owners, np.full_like(repeated, SEVERAL)]


def _count_shared_shingles(
    tags: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the shingles each owner shares with any other owner within one hash range."""
    order = np.argsort(tags)
    tags, owners = tags[order], owners[order]
    starts, lengths = find_runs(tags)
    has_multiple_owners = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(
        owners, starts
    )
    is_shared = np.repeat(has_multiple_owners, lengths) | (tags == KNOWN_SHARED)
    return count_unique_values(owners[is_shared & (owners != SEVERAL)])


def _sum_counts_by_owner(
    owners: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_owners, inverse = np.unique(owners, return_inverse=True)
    return unique_owners, np.bincount(inverse, counts).astype(np.int64)
