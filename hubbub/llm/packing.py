"""Pack document pieces into as few training sequences as possible with an island-model grouping genetic algorithm.

Pieces are sorted by length and assigned round-robin to pools of bounded size, so each pool has the same length
distribution as the corpus. Each pool is optimized by several islands, which are Spark groups with separate
populations. Between epochs, a shuffle migrates each island's best packing to the next island in a ring topology.
Crossover operates on whole bins, following Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996).
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from hubbub.llm.tokens import SEQUENCE_TOKENS
from hubbub.operators.skew import add_global_row_number
from hubbub.sources.folders import materialize, materialize_with_metrics, scratch_scope

_MAX_INJECTED_BINS = 24
_MUTATED_BINS = 3
_ISLANDS_PER_TASK = 1000


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings for each pool. Every island generates `children` offspring per epoch."""

    pool_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 30


class Island:
    """Evolves packings for one pool. A packing maps each piece to a bin index, and bin indices are contiguous."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths
        self._capacity = capacity
        self._random = rng

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favours fewer bins, then uneven fills, as a nearly empty bin is easiest to eliminate."""
        fills = self._fills(packing)
        return len(fills), -int(fills @ fills)

    def _best_fit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Place unassigned pieces (marked -1) by best-fit decreasing, with the sort order perturbed by `noise`."""
        fills = self._fills(packing)
        packing = np.append(np.cumsum(fills > 0) - 1, -1)[packing].astype(np.int32)
        remaining = self._capacity - fills[fills > 0]
        open_bins = sorted(
            zip(remaining[remaining > 0].tolist(), np.flatnonzero(remaining).tolist())
        )
        num_bins = len(remaining)

        unassigned = np.flatnonzero(packing < 0)
        priority = self._lengths[unassigned] * self._random.lognormal(
            0, noise, len(unassigned)
        )
        unassigned = unassigned[np.argsort(-priority, kind="stable")]
        for piece, length in zip(
            unassigned.tolist(), self._lengths[unassigned].tolist()
        ):
            idx = bisect_left(open_bins, (length, 0))
            free_space, bin_id = (
                open_bins.pop(idx)
                if idx < len(open_bins)
                else (self._capacity, num_bins)
            )
            packing[piece], num_bins = bin_id, max(num_bins, bin_id + 1)
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        return packing

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population: the best-fit decreasing packing, plus variants with increasing noise."""
        return [
            self._best_fit(np.full(len(self._lengths), -1), noise)
            for noise in np.linspace(0, 0.3, count)
        ]

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child packing by injecting whole, well-filled bins from `donor` into `recipient`.

        Recipient bins that would duplicate a piece are removed, and the mutation step also removes its emptiest
        bins. The displaced pieces are reinserted by best fit.
        """
        donor_fills = self._fills(donor)
        recipient_fills = self._fills(recipient)
        well_filled = self._random.permutation(
            np.flatnonzero(donor_fills >= np.median(donor_fills))
        )
        num_injected = (
            self._random.integers(min(len(well_filled), _MAX_INJECTED_BINS)) + 1
        )
        is_injected = np.isin(donor, well_filled[:num_injected])
        emptiest_bins = np.argsort(recipient_fills, kind="stable")[
            : self._random.integers(_MUTATED_BINS + 1)
        ]
        child = np.where(
            np.isin(recipient, np.append(recipient[is_injected], emptiest_bins)),
            -1,
            recipient,
        )
        return self._best_fit(
            np.where(is_injected, donor + len(recipient_fills), child),
            self._random.choice([0, 0.2]),
        )

    def evolve(
        self, packings: list[np.ndarray], population_size: int, num_children: int
    ) -> list[np.ndarray]:
        """Evolve the population and return it best first, deduplicated by cost to preserve diversity."""
        population = {
            self.cost(packing): packing
            for packing in sorted(packings, key=np.ndarray.tobytes)
        }
        for _ in range(num_children):
            ranked = sorted(population)[:population_size]
            rank_a, rank_b, donor_rank = self._random.integers(len(ranked), size=3)
            child = self.cross(
                population[ranked[min(rank_a, rank_b)]], population[ranked[donor_rank]]
            )
            population = {cost: population[cost] for cost in ranked} | {
                self.cost(child): child
            }
        return [population[cost] for cost in sorted(population)[:population_size]]


def _run_epoch(
    population_df: DataFrame, epoch: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Evolve each island for one epoch and migrate a copy of its best packing to the next island."""

    def evolve_island(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        (pool, island_id), lengths = key, pdf["lengths"].iloc[0]
        island = Island(
            lengths, capacity, np.random.default_rng([pool, island_id, epoch])
        )
        packings = list(pdf["packing"]) if epoch else island.founders(config.population)
        survivors = island.evolve(packings, config.population, config.children)
        target_islands = [island_id] * len(survivors) + [
            (island_id + 1) % config.islands
        ]
        assignments = zip(target_islands, [*survivors, survivors[0]])
        return pd.DataFrame(
            [
                (pool, target, lengths, packing, *island.cost(packing))
                for target, packing in assignments
            ]
        )

    schema = "pool bigint, island int, lengths array<int>, packing array<int>, bins int, evenness bigint"
    return population_df.groupBy("pool", "island").applyInPandas(evolve_island, schema)


def _place(
    short_pieces_df: DataFrame, num_pools: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Assign consecutively numbered pieces to sequences, returning ``(item, sequence_id, offset)``.

    The sequence ID is the number of the sequence's first piece.
    """
    member = struct("number", "item", col("length").cast("int").alias("length"))
    pools = short_pieces_df.groupBy((col("number") % num_pools).alias("pool"))
    pools = materialize(pools.agg(sort_array(collect_list(member)).alias("members")))

    population_df = pools.selectExpr(
        "pool",
        f"explode(sequence(0, {config.islands - 1})) AS island",
        "members.length AS lengths",
    )
    # Islands are small but CPU-intensive, so set the partition count explicitly instead of letting Spark choose it.
    num_partitions = max(
        short_pieces_df.sparkSession.sparkContext.defaultParallelism,
        num_pools * config.islands // _ISLANDS_PER_TASK,
    )
    for epoch in range(config.epochs):
        population_df = _run_epoch(
            population_df.repartition(num_partitions, "pool", "island"),
            epoch,
            capacity,
            config,
        )
    best_df = population_df.groupBy("pool").agg(
        expr("min(struct(bins, evenness, packing)).packing AS bin")
    )

    binned_df = pools.join(best_df.hint("merge"), "pool").selectExpr(
        "pool", "inline(arrays_zip(members, bin))"
    )
    bin_window = Window.partitionBy("pool", "bin").orderBy("number")
    return binned_df.select("pool", "bin", "members.*").select(
        "item",
        F.min("number").over(bin_window).alias("sequence_id"),
        (F.sum("length").over(bin_window) - col("length")).alias("offset"),
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``, as returned by `tokenize`.

    Each sequence holds at most `capacity` contiguous tokens, and no pool uses more sequences than best-fit decreasing
    would. The genetic algorithm only uses lengths; all other columns are shuffled at most once.

    Ties in length are broken by ID and piece, so the result is independent of partitioning. Rows with null or
    duplicate IDs are packed normally. Existing ``sequence_id`` and ``offset`` columns are overwritten, and empty input
    produces empty output. Raises ValueError if any length is null or outside the range 1 to `capacity`.
    """
    rows_df = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"), "doc_id", "piece", "length"
    )
    staged_df, counts = materialize_with_metrics(
        rows_df.withColumn("item", monotonically_increasing_id()),
        short=expr(f"count_if(length < {capacity})"),
        unfit=expr(f"count_if((length BETWEEN 1 AND {capacity}) IS NOT TRUE)"),
    )
    if counts["unfit"]:
        raise ValueError(
            f"{counts['unfit']} pieces do not have a length from 1 to {capacity}"
        )

    with scratch_scope():
        numbered_df = add_global_row_number(
            staged_df.drop("row"), [desc("length"), "doc_id", "piece", "item"], "number"
        )
        assignments_df = numbered_df.where(f"length = {capacity}").selectExpr(
            "item", "number AS sequence_id", "0L AS offset"
        )
        if counts["short"]:
            num_pools = -(-counts["short"] // config.pool_pieces)
            assignments_df = assignments_df.union(
                _place(
                    numbered_df.where(f"length < {capacity}"),
                    num_pools,
                    capacity,
                    config,
                )
            )
        assignments_df = materialize(assignments_df, lasting=True)
    return staged_df.join(assignments_df.hint("shuffle_hash"), "item").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' ordered ``doc_ids`` and ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )
