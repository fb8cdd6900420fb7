"""Partition a corpus into contiguous shards, minimising the largest shard without splitting any group of rows.

Each group has a cumulative end offset in bytes, and every end offset is a candidate shard boundary. The shard
capacity is found by binary search, where a capacity is feasible if greedy packing covers all groups. The search does
not collect every offset. It works on a few coarse offset ranges, and Spark subdivides only those containing a boundary.
"""

from bisect import bisect_left, bisect_right
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    get,
    greatest,
    lit,
    md5,
    octet_length,
    struct,
    unhex,
    when,
)

from hubbub.llm.documents import text_or_empty
from hubbub.operators.skew import add_global_row_number, add_running_totals
from hubbub.sources.folders import materialize, materialize_with_metrics, scratch_scope

ROW_OVERHEAD_BYTES = 8

# Each pass splits a few ranges per shard into 2 ** CELL_BITS subranges each, or as few as 8 if there are many ranges.
CELL_BITS = 10
_CELLS_PER_PASS = 1 << 16

_ROWS_PER_STRETCH = 1 << 16


def document_bytes() -> Column:
    return octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES


class _OffsetRange(NamedTuple):
    """The minimum and maximum of the group end offsets that differ only in their lowest `bits` bits."""

    first: int
    last: int
    bits: int


def _subdivide_ranges(
    offsets_df: DataFrame, ranges: set[_OffsetRange]
) -> list[_OffsetRange]:
    split_bits = min(
        max((_CELLS_PER_PASS // len(ranges)).bit_length() - 1, 3), CELL_BITS
    )

    def subrange_bits(bits: int) -> Column:
        prefixes = ", ".join(
            f"{bounds.first >> bits}L" for bounds in ranges if bounds.bits == bits
        )
        return when(
            expr(f"shiftright(end, {bits}) IN ({prefixes})"), max(bits - split_bits, 0)
        )

    in_range_df = offsets_df.select(
        "end",
        coalesce(*map(subrange_bits, {bounds.bits for bounds in ranges})).alias("bits"),
    ).dropna()
    subranges_df = in_range_df.groupBy("bits", expr("shiftright(end, bits)")).agg(
        F.min("end"), F.max("end")
    )
    return [
        _OffsetRange(first, last, bits)
        for bits, _, first, last in subranges_df.collect()
    ]


class _BoundaryIndex:
    """An approximate index of group end offsets.

    Any offset strictly inside a range is assumed to be a group end, and the range is added to `guessed` for refinement.
    """

    def __init__(self, ranges: set[_OffsetRange]):
        self._cells = sorted({_OffsetRange(0, 0, 0), *ranges})
        self._total = self._cells[-1].last
        self.guessed: set[_OffsetRange] = set()

    def _around(self, offset: int) -> tuple[int, int]:
        """Return the nearest group end at or before `offset`, and the nearest at or after it."""
        offset = min(max(offset, 0), self._total)
        index = bisect_right(self._cells, offset, key=lambda bounds: bounds.first) - 1
        bounds = self._cells[index]
        if offset > bounds.last:
            return bounds.last, self._cells[index + 1].first
        if bounds.first < offset < bounds.last:
            self.guessed.add(bounds)
        return offset, offset

    def _latest_end(self, start: int, capacity: int) -> int:
        end, _ = self._around(start + capacity)
        return end if end > start else self._around(start + 1)[1]

    def _earliest_start(self, end: int, capacity: int) -> int:
        _, start = self._around(end - capacity)
        return start if start < end else self._around(end - 1)[0]

    def is_feasible(self, capacity: int, num_shards: int) -> bool:
        offset = 0
        for _ in range(num_shards):
            offset = self._latest_end(offset, capacity)
        return offset == self._total

    def cuts(self, capacity: int, num_shards: int) -> list[int]:
        """Return the shard start offsets, splitting the remaining data as evenly as a feasible `capacity` allows."""
        earliest_starts = [self._total]
        for _ in range(num_shards - 1):
            earliest_starts.append(self._earliest_start(earliest_starts[-1], capacity))
        starts = [0]
        for remaining_shards in range(num_shards - 1, 0, -1):
            target = (
                starts[-1] + (self._total - starts[-1]) // (remaining_shards + 1) + 1
            )
            lower, upper = self._around(target)
            nearest = (
                lower
                if starts[-1] < lower and target - lower <= upper - target
                else upper
            )
            starts.append(
                min(
                    max(nearest, earliest_starts[remaining_shards]),
                    self._latest_end(starts[-1], capacity),
                )
            )
        return starts


def _find_minimax_boundaries(
    offsets_df: DataFrame, total: int, num_shards: int
) -> set[int]:
    """Return the boundary offsets between shards that minimise the shard capacity.

    Ranges are refined until neither the boundaries nor the feasibility checks at and just below that capacity depend
    on an approximate offset, so the result is exact.
    """
    ranges = set()
    unresolved = {_OffsetRange(0, total, total.bit_length())}
    while unresolved:
        ranges = ranges - unresolved | {*_subdivide_ranges(offsets_df, unresolved)}
        index = _BoundaryIndex(ranges)
        capacity = bisect_left(
            range(total + 1),
            True,
            lo=1,
            key=lambda size: index.is_feasible(size, num_shards),
        )
        index.guessed.clear()
        for candidate in (capacity - 1, capacity):
            index.is_feasible(candidate, num_shards)
        boundaries = index.cuts(capacity, num_shards)
        unresolved = index.guessed
    return {*boundaries} - {0, total}


def _find_shard_start_rows(numbered_df: DataFrame, num_shards: int) -> list[int]:
    """Return the first row number of each non-empty shard."""
    groups_df = numbered_df.groupBy("group").agg(
        F.max("number").alias("last_row"), F.sum("size").alias("size")
    )
    with scratch_scope():
        groups_df, metrics = materialize_with_metrics(
            groups_df.drop("group"), total=F.sum("size")
        )
        if not metrics["total"]:
            return [1]
        cumulative_df = add_running_totals(
            groups_df,
            [],
            "last_row",
            expr(f"last_row DIV {_ROWS_PER_STRETCH}"),
            ["size"],
        )
        offsets_df = materialize(
            cumulative_df.selectExpr("last_row", "size_so_far AS end")
        )
        last_rows = offsets_df.filter(
            col("end").isin(
                _find_minimax_boundaries(offsets_df, metrics["total"], num_shards)
            )
        ).collect()
    return [1, *sorted(row.last_row + 1 for row in last_rows)]


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` id, and ``slot``, the row's zero-based position within its shard.

    Rows are ordered by `group`, then by id, and each shard holds a contiguous range of whole groups. By default `group`
    is a hash of the text, which co-locates duplicates and randomises the order of the rest, and `size` is
    `document_bytes`. A group larger than the capacity gets its own shard and does not raise the capacity of the others.
    Spare capacity is spread across all shards. The rows are shuffled once, and a large group spans many tasks.

    Null text is treated as empty, null group keys form one group, null ids sort first, and a size that is null or below
    1 is treated as 1. Duplicate rows each get their own slot. Existing ``size``, ``shard`` and ``slot`` columns are
    overwritten and all others are preserved. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    group = unhex(md5(text_or_empty())) if group is None else group
    size = greatest((document_bytes() if size is None else size).cast("bigint"), lit(1))
    row_struct = struct("*").dropFields("size", "shard", "slot")
    keyed_df = docs.select(
        row_struct.alias("row"), group.alias("group"), size.alias("size")
    )
    numbered_df = add_global_row_number(keyed_df, ["group", "row.doc_id"], "number")

    start_rows = expr(
        f"array({', '.join(f'{row_number}L' for row_number in _find_shard_start_rows(numbered_df, num_shards))})"
    )
    strides = lit([1 << bit for bit in reversed(range(num_shards.bit_length()))])

    def binary_search_step(shard: Column, stride: Column) -> Column:
        return when(
            get(start_rows, shard + stride) <= col("number"), shard + stride
        ).otherwise(shard)

    sharded_df = numbered_df.withColumn(
        "shard", aggregate(strides, lit(0), binary_search_step)
    )
    return sharded_df.select(
        "row.*",
        "size",
        "shard",
        (col("number") - start_rows[col("shard")]).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet partitioned by shard, without a shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
