"""Join utilities for skewed data, where one party accounts for a large fraction of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.plans.scratch import store

BROADCAST_ROWS = 500_000
HASH_TABLE_ROWS = 2_000_000
TILE_ROWS = 300
LOOKUP_IDS = 2_000
SIEVE_WORDS = 1_000_000


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping key when the other side has hot keys.

    Adaptive execution splits a skewed join partition only if both sides come directly from a
    shuffle. An aggregate would otherwise reuse its partitioning and pin the hot key to one task.
    """
    return aggregated.hint("rebalance")


def hint_shuffle_join(frame: DataFrame, rows: int) -> DataFrame:
    """Add a join strategy hint to a side that has ``rows`` rows and no hot keys.

    Uses a shuffle hash join if each partition fits in memory, and a sort-merge join otherwise.
    """
    fits_in_memory = rows <= HASH_TABLE_ROWS * get_shuffle_partitions(frame)
    return frame.hint("shuffle_hash" if fits_in_memory else "merge")


def spread_work(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy rows, with an explicit count to prevent coalescing."""
    return frame.repartition(get_shuffle_partitions(frame), *keys)


def semi_join_ids(frame: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Keep rows whose ``column`` is in the single-column ``ids``, which may contain duplicates."""
    return semi_join_on_keys(frame, ids.toDF(column), [column])


def semi_join_on_keys(
    frame: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``keys`` are in ``other``. If it is small, ``frame`` is only scanned."""
    distinct_keys = prepare_for_skew_join(other.select(*keys).distinct())
    return frame.join(distinct_keys, list(keys), "left_semi").select(frame.columns)


def anti_join_ids(frame: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Keep rows whose ``column`` is not in the single-column ``ids``."""
    excluded_ids = prepare_for_skew_join(ids.toDF(column).distinct())
    return frame.join(excluded_ids, column, "left_anti").select(frame.columns)


def flag_matching_ids(frame: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Add an ``is_marked`` flag for whether ``column`` is in the single-column ``ids``.

    The ids are counted first so that a hash join can be chosen, which avoids sorting hot keys.
    """
    lookup = store(ids.toDF(column).distinct().withColumn("is_marked", F.lit(True)))
    joined = frame.join(hint_shuffle_join(lookup.frame, lookup.rows), column, "left")
    return joined.select(*frame.columns, F.isnotnull("is_marked").alias("is_marked"))


def prefilter_by_broadcast(
    frame: DataFrame, column: str, ids: DataFrame, rows: int
) -> DataFrame:
    """Return a superset of the rows whose ``column`` is in ``ids``, which has ``rows`` rows.

    Up to ``BROADCAST_ROWS`` distinct ids are broadcast to drop unmatched rows before a shuffle.
    Above that, filtering would need the shuffle it is meant to avoid, so all rows are returned.
    """
    if rows > BROADCAST_ROWS:
        distinct_ids = store(ids.distinct())
        if distinct_ids.rows > BROADCAST_ROWS:
            distinct_ids.discard()
            return frame
        ids = distinct_ids.frame
    broadcast_ids = F.broadcast(ids.toDF("wanted_id"))
    return frame.join(broadcast_ids, F.expr(f"{column} = wanted_id"), "left_semi")


def prefilter_by_bloom(
    frame: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows whose integer ``keys`` are in ``other``.

    The keys are broadcast as a Bloom filter of at most ``SIEVE_WORDS`` words, so ``frame`` is not
    shuffled. False positives increase with the number of keys, so an exact join must follow.
    """
    key_hash = f"xxhash64({', '.join(f'bigint({key})' for key in keys)})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 18), {SIEVE_WORDS})")
    bit_positions = (
        f"int(shiftright({key_hash}, {shift}) & 63)" for shift in (0, 6, 12)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = other.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    might_contain = (word_index == F.col("sieve_word")) & (
        mask.bitwiseAND(F.col("sieve_bits")) == mask
    )
    return frame.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def prefilter_by_pushdown(frame: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Return a superset of the rows whose ``column`` is in the integer ``ids``.

    Up to ``LOOKUP_IDS`` ids are pushed down as an ``IN`` predicate, so the scan can skip pages and
    row groups in files sorted by the column. Above that, all rows are returned.
    """
    id_rows = ids.dropna().distinct().limit(LOOKUP_IDS + 1).collect()
    if len(id_rows) > LOOKUP_IDS:
        return frame
    return frame.filter(
        f"{column} IN ({', '.join(f'{id_}L' for (id_,) in id_rows) or 'NULL'})"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner-join two DataFrames, salting keys that have many rows on both sides.

    Such keys have small inputs but huge outputs, so adaptive execution does not detect the skew.
    Their rows are salted into a grid of tiles of about ``tile_rows`` by ``tile_rows``, and every
    match falls in exactly one tile. Other keys are not replicated. Each side is read twice.
    """
    keys = list(keys)
    tagged_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    grids = store(
        tagged_keys.groupBy(keys)
        .agg(
            F.expr("count_if(is_left) AS lefts"),
            F.expr("count_if(NOT is_left) AS rights"),
        )
        .filter(f"double(lefts) * rights > {tile_rows * tile_rows}")
        .selectExpr(
            *keys,
            f"ceil(lefts / {tile_rows}) AS grid_rows",
            f"ceil(rights / {tile_rows}) AS grid_columns",
        )
    )
    if not grids.rows:
        return left.join(right, keys)

    salted_keys = [*keys, "tile_row", "tile_column"]

    def add_salt(side: DataFrame, axis: str, other: str) -> DataFrame:
        axis_size, other_size = (
            F.coalesce(f"grid_{a}s", F.lit(1)) for a in (axis, other)
        )
        return (
            side.join(grids.frame, keys, "left")
            .withColumn(f"tile_{axis}", F.pmod(F.xxhash64(*side.columns), axis_size))
            .withColumn(
                f"tile_{other}", F.explode(F.sequence(F.lit(0), other_size - 1))
            )
            .drop("grid_rows", "grid_columns")
            .transform(spread_work, *salted_keys)
        )

    joined = add_salt(left, "row", "column").join(
        add_salt(right, "column", "row"), salted_keys
    )
    return joined.drop("tile_row", "tile_column")


def get_shuffle_partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
