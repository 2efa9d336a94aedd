"""Spot signatures (Theobald, Siddharth and Paepcke, 2008) using only built-in Spark functions.

Stopwords such as "the" are frequent in prose but rare in menus, tables or adverts. Each of these
*anchors* is combined with the next few content words to form a signature. A document's fingerprint
is the set of its signatures, so it captures the prose and ignores boilerplate.
"""

from __future__ import annotations

from collections.abc import Collection
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookthrough.llm.columns import bind_once, sanitize_text, with_struct_fields
from lookthrough.llm.components import with_components
from lookthrough.llm.set_join import (
    to_exact_threshold,
    probe_index,
    filter_repeated_matches,
    size_class,
    find_spanning_links,
)
from lookthrough.plans.joins import prepare_for_skew_join
from lookthrough.plans.scratch import materialize, releasing_shuffles

# Articles, forms of "to be", and the most common prepositions and conjunctions, by language.
STOPWORDS = {
    "de": "der die das den dem des ein eine ist sind war und in im zu von mit auf für als",
    "en": "the a an this that is are was be and of to in for with from by",
    "es": "el la los las un una es son y de del en al con por para que",
    "fr": "le la les un une est sont et de du des dans au sur pour que qui",
}
ANCHOR_WORDS = frozenset(" ".join(STOPWORDS.values()).split())
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
SIGNATURE_BITS = 48
# Prose has an anchor every three or four words. At this spacing or wider, text counts as non-prose.
SPARSE_SPACING = 10


def signatures(
    text: Column, anchors: Collection[str] = ANCHOR_WORDS, chain_length: int = 2
) -> Column:
    """Return sorted, distinct hashes of each anchor and its next ``chain_length`` content words.

    Chains skip anchors and are truncated at the end of the text. The start of the text also counts
    as an anchor. Texts with at most one anchor per ``SPARSE_SPACING`` words also get a chain at
    every word, so lists and other languages are fully covered even if they contain a few anchors.
    Null texts and texts without words have no signatures.
    """

    def is_anchor(word: Column) -> Column:
        return word.isin(sorted(anchors))

    def hash_chains(words: Column, content_words: Column) -> Column:
        def hash_chain(anchor: Column, offset: Column) -> Column:
            hashed = F.xxhash64(
                anchor, F.slice(content_words, offset + 1, chain_length)
            )
            return F.shiftrightunsigned(hashed, 64 - SIGNATURE_BITS)

        anchor_positions = F.array_compact(
            F.transform(words, lambda word, pos: F.when(is_anchor(word), pos))
        )
        # An anchor's offset into the content words is its position minus the earlier anchor count.
        anchor_hashes = F.transform(
            anchor_positions, lambda pos, i: hash_chain(words[pos], pos - i)
        )
        start_hash = F.array(hash_chain(F.lit(""), F.lit(0)))
        shingle_hashes = F.transform(
            content_words, lambda _, offset: hash_chain(F.lit(""), offset)
        )
        is_prose = (F.size(words) - F.size(content_words)) > F.size(
            words
        ) / SPARSE_SPACING
        return F.concat(
            F.when(is_prose, start_hash).otherwise(shingle_hashes), anchor_hashes
        )

    def build_signatures(words: Column) -> Column:
        return bind_once(
            F.filter(words, lambda w: ~is_anchor(w)),
            lambda content_words: hash_chains(words, content_words),
        )

    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    return F.sort_array(F.array_distinct(bind_once(words, build_signatures)))


def format_signatures(signature_set: Column) -> Column:
    """Format a signature set as a space-separated string of hexadecimal values."""
    return F.array_join(
        F.transform(signature_set, lambda signature: F.hex(signature)), " "
    )


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below ``threshold``.

    The size ratio is an upper bound, so the intersection is skipped when that ratio is too low.
    Two empty sets have a similarity of 1.
    """
    sizes = F.size(left), F.size(right)
    min_size = F.least(*sizes)
    max_size = F.greatest(*sizes)

    def compute_similarity(overlap: Column) -> Column:
        jaccard = overlap / (min_size + max_size - overlap)
        return F.when(jaccard >= threshold, jaccard).otherwise(0.0)

    return (
        F.when(max_size == 0, 1.0)
        .when((min_size == 0) | (min_size / max_size < threshold), 0.0)
        .otherwise(
            bind_once(F.size(F.array_intersect(left, right)), compute_similarity)
        )
    )


def with_spot_signatures(
    docs: DataFrame,
    anchors: Collection[str] = ANCHOR_WORDS,
    chain_length: int = 2,
    text_column: str = "text",
    signature_column: str = "signatures",
) -> DataFrame:
    """Add the ``signatures`` of each full text as ``signature_column``, without a shuffle."""
    return with_struct_fields(
        docs,
        F.struct(
            signatures(sanitize_text(text_column), anchors, chain_length).alias(
                signature_column
            )
        ),
    )


def cluster_by_signatures(
    docs: DataFrame,
    threshold: float = 0.75,
    id_column: str = "doc_id",
    signature_column: str = "signatures",
) -> DataFrame:
    """Cluster documents connected by a ``jaccard_similarity`` of at least ``threshold``.

    Returns each id with its ``component_id``, the smallest id in its connected component. Sets are
    bucketed by size, and each probes the pruned posting lists of its own bucket and the one below.
    Empty or null sets match nothing. Rows with a null id are dropped, and rows sharing an id are
    deduplicated independently of input order.
    """
    exact_threshold = to_exact_threshold(threshold)
    rows = docs.select(F.col(id_column).cast("bigint"), signature_column).toDF(
        "id", "elements"
    )
    with releasing_shuffles(docs.sparkSession):
        members = materialize(
            rows.filter("id IS NOT NULL")
            .groupBy("id")
            .agg(F.max("elements").alias("elements"))
            .withColumn(
                "digest", F.sha2(F.expr("concat_ws(' ', string(elements))"), 256)
            )
        )
        representatives = materialize(
            members.groupBy("digest").agg(F.min("id").alias("original"))
        )
        distinct_sets = members.join(
            representatives, F.expr("id = original"), "left_semi"
        ).drop("digest")
        edges = find_spanning_links(
            materialize(distinct_sets), exact_threshold, _generate_candidates_by_length
        )
        components = prepare_for_skew_join(
            with_components(representatives, "original", edges)
        )
    return members.join(components, "digest").select(
        F.col("id").alias(id_column),
        F.expr("if(size(elements) > 0, component_id, id) AS component_id"),
    )


def _generate_candidates_by_length(
    postings: DataFrame, threshold: Fraction
) -> DataFrame:
    bucket = size_class(threshold)
    indexed = postings.withColumn("length_class", bucket)
    probes = postings.withColumn("length_class", F.explode(F.array(bucket, bucket - 1)))
    return filter_repeated_matches(
        probe_index(indexed, probes, ["length_class", "element"])
    )
