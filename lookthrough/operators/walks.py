"""Sum over all walks within each ownership ring by inverting I - A, where A is its share matrix.

A small ring is solved as one matrix in a single task. A large ring is split into square tiles and
inverted by block Gauss-Jordan elimination, one block of members per step. Both methods are exact
and use bounded memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookthrough.operators.routes import CLOSED_WITHIN, sum_walks_in_component
from lookthrough.operators.stakes import PAIR
from lookthrough.plans.joins import anti_join_ids, prepare_for_skew_join, spread_work
from lookthrough.plans.scratch import materialize, store

BLOCK_MEMBERS = 500

TILE = ["ring_id", "blocks", "row_block", "column_block"]
# Store one matrix row per record rather than a whole tile: Spark reads thousands per batch.
LINE_SCHEMA = "ring_id bigint, blocks int, row_block int, column_block int, cells array<double>, line int"


def compute_ring_walks(ring_stakes: DataFrame) -> DataFrame:
    """Return ``(party_id, child_id, all_walks, outbound_walks)`` for each pair in a ring.

    ``all_walks`` sums over all walks within the ring, including the empty walk; ``outbound_walks``
    only over those that do not return to their start. A closed ring has no external holders, so
    its ``all_walks`` are 0, and each member is treated as fully owning every other.
    """
    internal_shares = ring_stakes.groupBy("ring_id", "child_id").agg(
        F.sum("share").alias("owned")
    )
    rings = internal_shares.groupBy("ring_id").agg(
        F.expr(f"int(ceil(count(1) / {BLOCK_MEMBERS})) AS blocks"),
        (F.min("owned") > 1 - CLOSED_WITHIN).alias("is_closed"),
    )
    large_rings = store(rings.filter("blocks > 1"), blocks="max(blocks)")
    if not large_rings.rows:
        return materialize(_solve_per_ring(ring_stakes))
    small_ring_walks = _solve_per_ring(
        anti_join_ids(ring_stakes, "ring_id", large_rings.frame.select("ring_id"))
    )
    members = (
        prepare_for_skew_join(internal_shares)
        .join(large_rings.frame, "ring_id")
        .drop("owned")
    )
    return materialize(
        small_ring_walks.union(
            _solve_tiled(ring_stakes, members, large_rings.measures["blocks"])
        )
    )


def _solve_per_ring(ring_stakes: DataFrame) -> DataFrame:
    def solve_ring(ring: pa.Table) -> pa.Table:
        endpoints = np.stack([ring["party_id"].to_numpy(), ring["child_id"].to_numpy()])
        ids, (holder_idx, company_idx) = np.unique(endpoints, return_inverse=True)
        shares = np.zeros((len(ids), len(ids)))
        shares[holder_idx, company_idx] = ring["share"].to_numpy()
        all_walks, outbound_walks = sum_walks_in_component(shares)
        return pa.table(
            {
                "party_id": ids.repeat(len(ids)),
                "child_id": np.tile(ids, len(ids)),
                "all_walks": all_walks.ravel(),
                "outbound_walks": outbound_walks.ravel(),
            }
        )

    schema = "party_id bigint, child_id bigint, all_walks double, outbound_walks double"
    return (
        spread_work(ring_stakes, "ring_id")
        .groupBy("ring_id")
        .applyInArrow(solve_ring, schema)
    )


def _solve_tiled(
    ring_stakes: DataFrame, members: DataFrame, num_steps: int
) -> DataFrame:
    block_window = Window.partitionBy("ring_id", "block").orderBy("child_id")
    indexed_members = store(
        members.withColumn("block", F.pmod(F.hash("child_id"), "blocks")).withColumn(
            "seat", F.row_number().over(block_window) - 1
        ),
        side="max(seat) + 1",
    )
    tile_size = indexed_members.measures["side"]
    holders = indexed_members.frame.selectExpr(
        "ring_id",
        "child_id AS party_id",
        "is_closed",
        "block AS row_block",
        "seat AS line",
    )
    companies = indexed_members.frame.selectExpr(
        "ring_id", "child_id", "blocks", "block AS column_block", "seat AS place"
    )
    entries = (
        ring_stakes.select("ring_id", *PAIR, "share")
        .union(
            indexed_members.frame.selectExpr("ring_id", "child_id", "child_id", "0d")
        )
        .join(holders, ["ring_id", "party_id"])
        .join(companies, ["ring_id", "child_id"])
        .withColumn("share", F.expr("if(is_closed, 0, share)"))
    )

    def build_tile(key: tuple, tile_entries: pa.Table) -> pa.Table:
        cells = np.zeros((tile_size, tile_size))
        cells[tile_entries["line"].to_numpy(), tile_entries["place"].to_numpy()] = (
            tile_entries["share"].to_numpy()
        )
        return tile_to_rows(key, cells)

    def apply_pivot(key: tuple, tile_rows: pa.Table) -> pa.Table:
        row, column, pivot = (part.as_py() for part in key[2:])
        tiles = np.zeros((2, 2, tile_size, tile_size))
        indices = tuple(
            tile_rows[name].to_numpy()
            for name in ("in_pivot_row", "in_pivot_column", "line")
        )
        tiles[indices] = (
            tile_rows["cells"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, tile_size)
        )
        identity = np.eye(tile_size)
        to_pivot = identity if row == pivot else tiles[0, 1]
        from_pivot = identity if column == pivot else tiles[1, 0]
        via_pivot = to_pivot @ np.linalg.solve(identity - tiles[1, 1], from_pivot)
        return tile_to_rows(key, tiles[0, 0] + via_pivot)

    def tile_to_rows(key: tuple, cells: np.ndarray) -> pa.Table:
        key_columns = {
            name: pa.repeat(value, tile_size) for name, value in zip(TILE, key)
        }
        return pa.table(
            {
                **key_columns,
                "cells": list(cells),
                "line": np.arange(tile_size, dtype=np.int32),
            }
        )

    tiles = store(
        spread_work(entries, *TILE).groupBy(TILE).applyInArrow(build_tile, LINE_SCHEMA)
    )
    for step in range(num_steps):
        step_inputs = spread_work(
            _replicate_pivot_tiles(tiles.frame.filter(f"blocks > {step}"), step), *TILE
        )
        updated = step_inputs.groupBy(*TILE, "pivot").applyInArrow(
            apply_pivot, LINE_SCHEMA
        )
        previous, tiles = tiles, store(
            updated.union(tiles.frame.filter(f"blocks <= {step}"))
        )
        previous.discard()

    row_keys = ["ring_id", "row_block", "line"]
    diagonal = tiles.frame.filter("row_block = column_block").selectExpr(
        *row_keys, "cells[line] AS back"
    )
    return (
        tiles.frame.join(holders.join(diagonal, row_keys), row_keys)
        .selectExpr("*", "posexplode(cells) AS (place, walks)")
        .join(companies, ["ring_id", "blocks", "column_block", "place"])
        .selectExpr(*PAIR, "if(is_closed, 0, walks)", "if(is_closed, 1, walks / back)")
    )


def _replicate_pivot_tiles(tiles: DataFrame, pivot: int) -> DataFrame:
    """Replicate each pivot-row tile down its column and each pivot-column tile across its row."""
    for axis in ("row", "column"):
        block_col = f"{axis}_block"
        targets = (
            f"if({block_col} = {pivot}, sequence(0, blocks - 1), array({block_col}))"
        )
        tiles = tiles.withColumn(
            f"in_pivot_{axis}", F.expr(f"int({block_col} = {pivot})")
        )
        tiles = tiles.withColumn(block_col, F.explode(F.expr(targets)))
    return tiles.withColumn("pivot", F.lit(pivot))
