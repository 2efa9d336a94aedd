"""Shared steps of an exact Jaccard self-join, independent of the candidate generation strategy.

*Prefix filtering.* With elements in a global order, rarest first, the first two elements that two
similar sets share fall within a short prefix of each. Only these prefixes go into the inverted
index, so passages common to many documents are rarely looked up. Each posting stores ``reach``: the
largest set size that its set's remaining elements could still match (after Xiao et al., 2008).

*Near-duplicate clusters.* Connected components need only a path between two sets, not every edge.
Members of a long posting list are first compared with one pivot, and pairs within a list's largest
component are then skipped. A cluster of any size therefore costs about one comparison per member.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookthrough.llm.components import with_components
from lookthrough.plans.joins import (
    prepare_for_skew_join,
    prefilter_by_broadcast,
    tiled_join,
)
from lookthrough.plans.scratch import materialize, store

LONG_POSTING_LIST_SIZE = 32

# Maps postings to (small_id, large_id) pairs. Must include every pair ``probe_index`` finds twice.
CandidateGenerator = Callable[[DataFrame, Fraction], DataFrame]


def to_exact_threshold(threshold: float) -> Fraction:
    """Validate the threshold and convert it to a fraction.

    It must exceed 0.5 so that distinct matching sets share at least two elements.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError("the threshold must be above 0.5 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def size_class(threshold: Fraction) -> Column:
    """Bucket ``size`` so that matching sets always fall in the same or adjacent buckets."""
    return F.floor(F.log(1.01 / float(threshold), F.col("size")))


def find_similar_sets(
    sets: DataFrame, threshold: Fraction, generate_candidates: CandidateGenerator
) -> DataFrame:
    """Return all ``(small_id, large_id, jaccard)`` matches among distinct ``(id, elements)``."""
    postings = _build_prefix_postings(sets, threshold).withColumn(
        "component_id", F.col("id")
    )
    return _verify_candidate_pairs(
        generate_candidates(_filter_cross_component_postings(postings), threshold),
        sets,
        threshold,
    )


def find_spanning_links(
    sets: DataFrame, threshold: Fraction, generate_candidates: CandidateGenerator
) -> DataFrame:
    """Return a subset of the ``find_similar_sets`` pairs with the same connected components."""
    postings = _build_prefix_postings(sets, threshold)
    pivot_edges = _verify_candidate_pairs(
        _generate_pivot_pairs(postings, threshold), sets, threshold
    ).drop("jaccard")
    remaining = _filter_cross_component_postings(
        with_components(postings, "id", pivot_edges)
    )
    return pivot_edges.union(
        _verify_candidate_pairs(
            generate_candidates(remaining, threshold), sets, threshold
        ).drop("jaccard")
    )


def probe_index(
    indexed: DataFrame, probes: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return ``(small_id, large_id)`` for each probe hit on a smaller set in another component.

    Each posting list is split by ``lane`` into its largest component and the rest. Members of the
    largest component probe only the rest. Large lanes are tiled to handle skew.
    """
    posting = F.struct("size", "id", "reach", "component_id")
    probe_lanes = F.expr(
        "explode(if(in_main, array(false), array(false, true))) AS lane"
    )
    return (
        tiled_join(
            indexed.filter("reach >= size").select(
                *join_keys, F.col("in_main").alias("lane"), posting.alias("small")
            ),
            probes.select(*join_keys, probe_lanes, posting.alias("large")),
            [*join_keys, "lane"],
        )
        .filter(
            "small.size < large.size OR small.size = large.size AND small.id < large.id"
        )
        .filter("small.reach >= large.size AND large.reach >= small.size")
        .filter("small.component_id <> large.component_id")
        .selectExpr("small.id AS small_id", "large.id AS large_id")
    )


def filter_repeated_matches(matches: DataFrame) -> DataFrame:
    return (
        matches.groupBy("small_id", "large_id")
        .count()
        .filter("count >= 2")
        .drop("count")
    )


def _build_prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build the prefix postings ``(element, id, size, rest, reach)``.

    ``rest`` is the length of the set's suffix starting at this element.
    """
    numerator, denominator = threshold.as_integer_ratio()
    exploded = sets.selectExpr(
        "id", "bigint(size(elements)) size", "explode(elements) element"
    )
    shared_elements = exploded.groupBy("element").count().filter("count > 1")
    frequency_window = Window.partitionBy("id").orderBy(F.desc("count"), "element")
    return materialize(
        exploded.join(prepare_for_skew_join(shared_elements), "element")
        .withColumn("rest", F.row_number().over(frequency_window).cast("bigint"))
        .filter(f"(rest + 1) * {denominator} >= size * {numerator}")
        .withColumn(
            "reach",
            F.expr(
                f"least(rest + 1, size) * {numerator + denominator} DIV {numerator} - size"
            ),
        )
        .drop("count")
    )


def _generate_pivot_pairs(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each set with the best pivot across its long posting lists and the rarest list's pivot.

    Within each size bucket, a list's pivot is the member with the fewest rarer elements.
    """
    bucketed = postings.withColumn("size_class", size_class(threshold))
    pivots = (
        bucketed.groupBy("element", "size_class")
        .agg(
            F.count("*").alias("length"),
            F.expr("min(struct(size - rest, id)) AS centre"),
        )
        .filter(F.col("length") > LONG_POSTING_LIST_SIZE)
    )
    return (
        bucketed.join(prepare_for_skew_join(pivots), ["element", "size_class"])
        .filter("centre.id <> id")
        .groupBy("id")
        .agg(F.expr("array(min(centre).id, max_by(centre.id, rest)) AS chosen"))
        .selectExpr("explode(chosen) AS small_id", "id AS large_id")
    )


def _filter_cross_component_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings that could match a set from another component in the same posting list.

    ``scanned`` is the number of entries a probe scans. ``sketch`` is the MinHash of the list's ids,
    so two lists share a sketch with probability roughly equal to their Jaccard similarity.
    """
    min_hash = F.min("sketch").alias("sketch")
    min_size = F.min("smallest").alias("smallest")
    component_stats = (
        postings.selectExpr(
            "*", "xxhash64(id) AS sketch", "if(reach >= size, size, NULL) smallest"
        )
        .groupBy("element", "component_id")
        .agg(
            F.count("*").alias("members"),
            F.count("smallest").alias("indexed"),
            min_hash,
            min_size,
        )
    )
    largest_component = F.max(F.struct("members", "component_id", "indexed")).alias(
        "main"
    )
    list_stats = (
        component_stats.groupBy("element")
        .agg(
            F.count("*").alias("parts"),
            F.sum("indexed").alias("indexed"),
            largest_component,
            min_hash,
            min_size,
        )
        .filter("parts > 1")
    )
    return materialize(
        postings.join(prepare_for_skew_join(list_stats), "element")
        .filter("reach >= smallest")
        .withColumn("in_main", F.expr("component_id = main.component_id"))
        .withColumn("scanned", F.expr("indexed - if(in_main, main.indexed, 0)"))
        .select(*postings.columns, "in_main", "scanned", "sketch")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the candidate pairs whose exact Jaccard similarity meets the threshold.

    The pivot side is joined last so that Spark sees a hot key's size in bytes and splits the
    skewed partition.
    """
    numerator, denominator = threshold.as_integer_ratio()
    pairs = store(pairs.distinct())
    joined = pairs.frame
    for side in ("large", "small"):
        candidate_sets = prefilter_by_broadcast(
            sets, "id", pairs.frame.select(f"{side}_id"), pairs.rows
        )
        joined = joined.join(candidate_sets.toDF(f"{side}_id", side), f"{side}_id")
    return materialize(
        joined.selectExpr(
            "small_id",
            "large_id",
            "bigint(size(array_intersect(small, large))) AS common",
            "bigint(size(small)) + size(large) AS both",
        )
        .filter(f"common * {numerator + denominator} >= both * {numerator}")
        .selectExpr("small_id", "large_id", "common / (both - common) AS jaccard")
    )
