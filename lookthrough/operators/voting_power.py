"""Voting power: the probability that a holder's vote is decisive (the Penrose-Banzhaf measure)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookthrough.operators.stakes import PAIR
from lookthrough.plans.joins import prepare_for_skew_join, spread_work
from lookthrough.plans.scratch import materialize

# With 2**14 ballots, the standard error of a voting power estimate is at most 0.004.
BALLOT_BITS = 14
BLOCS_PER_CHUNK = 128
UNITS_PER_WHOLE = 1_000_000
CHUNK_COLUMNS = ["child_id", "chunk", "voters", "weights", "members"]


def compute_swing_probabilities(votes: DataFrame) -> DataFrame:
    """Return each holder's probability of casting a swing vote as ``(party_id, child_id, power)``.

    A motion needs more than half of the company's votes, and the other holders vote yes or no
    with equal probability. If nobody has a majority, all holders are evaluated on the same
    simulated ballots. All vote combinations are enumerated for up to ``BALLOT_BITS`` holders, so
    the result is exact up to that size. Any remaining holders' votes are sampled at random.

    Holders with equal votes form a bloc, and each task processes one chunk of a company's blocs.
    The chunks' seeded tallies are summed first, and each chunk then counts its own swing votes.
    """
    weights = votes.selectExpr(*PAIR, f"bigint(votes * {UNITS_PER_WHOLE}) AS weight")
    company_stats = weights.groupBy("child_id").agg(
        F.expr("sum(weight) AS total"),
        F.expr("2 * max(weight) > sum(weight) AS is_decided"),
        F.expr("count(1) AS voters"),
        F.expr(f"ceil(count(DISTINCT weight) / {BLOCS_PER_CHUNK}) AS chunks"),
    )
    holders = materialize(
        weights.join(prepare_for_skew_join(company_stats), "child_id")
    )
    decided = holders.where("is_decided").selectExpr(
        *PAIR, "double(2 * weight > total) AS power"
    )

    contested = holders.where("NOT is_decided")
    chunks = materialize(
        contested.groupBy("child_id", "voters", "chunks", "weight")
        .count()
        .groupBy(
            "child_id",
            "voters",
            "chunks",
            F.expr("pmod(hash(weight), chunks) AS chunk"),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("weight", "count")), asc=False).alias(
                "blocs"
            )
        )
        .withColumns(
            {"weights": F.col("blocs.weight"), "members": F.col("blocs.count")}
        )
        .drop("blocs")
    )
    margin_udf, power_udf = _build_ballot_udfs()
    margins = (
        spread_work(chunks.where("chunks > 1"), "child_id", "chunk")
        .select(
            "child_id",
            F.posexplode(margin_udf(F.struct(CHUNK_COLUMNS))).alias("ballot", "lead"),
        )
        .groupBy("child_id", "ballot")
        .agg(F.sum("lead").alias("lead"))
        .groupBy("child_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("ballot", "lead")))["lead"].alias(
                "leads"
            )
        )
    )
    bloc_powers = (
        spread_work(chunks.join(margins, "child_id", "left"), "child_id", "chunk")
        .select(
            "child_id",
            "weights",
            power_udf(F.struct(CHUNK_COLUMNS), "leads").alias("power"),
        )
        .selectExpr("child_id", "inline(arrays_zip(weights, power)) AS (weight, power)")
    )
    return decided.union(
        contested.join(bloc_powers, ["child_id", "weight"]).select(*PAIR, "power")
    )


def _build_ballot_udfs() -> tuple[Callable[..., Column], Callable[..., Column]]:
    """Build UDFs for a chunk's yes-minus-no margin per ballot and a member's power per bloc."""

    def simulate_ballots(chunk) -> tuple[np.ndarray, np.ndarray]:
        ballots = np.arange(2 ** min(chunk.voters, BALLOT_BITS))[:, None]
        end_bit = np.minimum(chunk.members.cumsum(), 0 if chunk.chunk else BALLOT_BITS)
        num_bits = np.diff(end_bit, prepend=0)
        yes_counts = np.bitwise_count(
            ballots >> end_bit - num_bits & (1 << num_bits) - 1
        ).astype(np.int64)
        if (num_sampled := chunk.members - num_bits).any():
            rng = np.random.default_rng([chunk.child_id % 2**63, chunk.chunk])
            yes_counts += rng.binomial(num_sampled, 0.5, yes_counts.shape)
        return yes_counts, (2 * yes_counts - chunk.members) @ chunk.weights

    def compute_bloc_powers(chunk, company_margins: np.ndarray | None) -> np.ndarray:
        yes_counts, chunk_margins = simulate_ballots(chunk)
        margin = (chunk_margins if company_margins is None else company_margins)[
            :, None
        ]
        yes_swings = yes_counts * ((margin > 0) & (margin <= 2 * chunk.weights))
        no_swings = (chunk.members - yes_counts) * (
            (margin <= 0) & (margin > -2 * chunk.weights)
        )
        return (yes_swings + no_swings).mean(axis=0) / chunk.members

    @F.pandas_udf("array<bigint>")
    def margin_udf(chunks: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [simulate_ballots(chunk)[1] for chunk in chunks.itertuples()], dtype=object
        )

    @F.pandas_udf("array<double>")
    def power_udf(chunks: pd.DataFrame, margins: pd.Series) -> pd.Series:
        return pd.Series(
            map(compute_bloc_powers, chunks.itertuples(), margins), dtype=object
        )

    return margin_udf, power_udf
