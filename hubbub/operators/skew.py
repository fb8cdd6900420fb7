"""Skew-resistant joins, deduplication, running totals and rankings."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)

from hubbub.sources.folders import materialize, materialize_with_metrics
from hubbub.sources.tables import (
    MIB,
    estimate_decoded_bytes,
    file_count,
    is_stored_size_within,
)

BROADCAST_BYTES = 10 * MIB
BROADCAST_DECODED_BYTES = 32 * MIB
ROWS_PER_TASK = 100_000

# Caps the broadcast list of skewed keys. Less frequent keys are still joined, just without salting.
_MAX_SPLIT_KEYS = 100_000

# Expected number of sampled rows for a key that fills one task, which estimates its row count to within about 10%.
_HITS_PER_SHARE = 100


def fits_broadcast(table: DataFrame) -> bool:
    """Check if a stored table can be broadcast: first by file size, then by decoded size, which may be far larger."""
    return (
        is_stored_size_within(table, BROADCAST_BYTES)
        and estimate_decoded_bytes(table) <= BROADCAST_DECODED_BYTES
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if it is small enough, to avoid shuffling the other side of a join."""
    return broadcast(table) if fits_broadcast(table) else table


def get_task_count(table: DataFrame) -> int:
    """Return the task count for a stored table: one per file, and at least one per core."""
    return max(table.sparkSession.sparkContext.defaultParallelism, file_count(table))


def spread(table: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a stored table across all cores ahead of a step that multiplies its rows."""
    return table.repartition(get_task_count(table), partition_col)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Column | None = None,
    rereadable: bool = False,
) -> DataFrame:
    """Join possibly skewed `rows` to a stored `table`, with a broadcast join if it is small, else a salted join."""
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(on), how)
    return salted_join(rows, table, on, how, spread_by, rereadable=rereadable)


def _find_skewed_keys(
    rows: DataFrame, key: Column, rows_per_task: int
) -> DataFrame | None:
    """Return each ``_key`` too large for one task with its salt count (``_shares``), or None if no key is skewed.

    Row counts are estimated from a sample, which only affects the balance of a join, not its result. The estimates
    are materialized so that both sides of the join and any retried tasks see the same values.
    """
    fraction = min(1.0, _HITS_PER_SHARE / rows_per_task)
    sample_counts = (
        rows.select(key.alias("_key")).sample(fraction, seed=0).groupBy("_key").count()
    )
    salt_counts = sample_counts.selectExpr(
        "_key", f"ceil(count / {fraction * rows_per_task}D) AS _shares"
    ).filter("_shares > 1")
    skewed_keys, metrics = materialize_with_metrics(
        salt_counts.orderBy(desc("_shares")).limit(_MAX_SPLIT_KEYS), keys=F.count("*")
    )
    return skewed_keys if metrics["keys"] else None


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Column | None = None,
    rows_per_task: int | None = None,
    rereadable: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting each skewed key of `rows` across several tasks.

    A first pass over `rows` detects the skewed keys, and only their matches in `other` are replicated. To avoid
    recomputation, `rows` is materialized first unless it is `rereadable`, i.e. cheap to recompute from files. The
    salt is derived from the hash `spread_by`, which defaults to a hash of the whole row. It is deterministic, so a
    retried task sends every row to the same partition.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    rows = rows if rereadable else materialize(rows)
    key_hash = xxhash64(*on)
    skewed_keys = _find_skewed_keys(rows, key_hash, rows_per_task or ROWS_PER_TASK)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key", key_hash).join(
            broadcast(skewed_keys), "_key", "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    if skewed_keys is not None:
        num_salts = expr("coalesce(_shares, 1)")
        row_salt = pmod(
            xxhash64(*rows.columns) if spread_by is None else spread_by, num_salts
        )
        all_salts = explode(sequence(lit(0), num_salts - 1))
        rows = add_salt(rows, row_salt)
        other = add_salt(other, all_salts)
        on = [*on, "_salt"]
    # Force a sort-merge join: Spark's size estimate is far too low after an explode and could trigger a broadcast.
    return rows.join(other.hint("merge"), list(on), how).drop("_salt")


def deduplicate(rows: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame on `keys`, which defaults to all columns.

    Spark deduplicates batch data map-side before the shuffle, but sends all duplicates in a stream to one task. For
    streams, each task therefore first deduplicates its own Arrow batches. The state store holds a 128-bit hash per
    key regardless of the number of key columns, which must have atomic types.
    """
    keys = list(keys or rows.columns)
    if not rows.isStreaming:
        return rows.dropDuplicates(keys)
    # xxhash64 skips nulls, so include a bitmask of the null columns in the hash.
    null_mask = " + ".join(
        f"if(`{name}` IS NULL, {1 << i}L, 0)" for i, name in enumerate(keys)
    )
    digest_exprs = {
        f"_digest{seed}": xxhash64(lit(seed), expr(null_mask), *keys) for seed in (0, 1)
    }
    digest_cols = list(digest_exprs)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                batch.select(digest_cols).append_column(
                    "_row", pa.array(np.arange(len(batch)))
                )
            )
            first_rows = indexed.group_by(digest_cols, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    hashed = rows.withColumns(digest_exprs)
    return (
        hashed.mapInArrow(deduplicate_batches, hashed.schema)
        .dropDuplicates(digest_cols)
        .drop(*digest_cols)
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top `count` rows of each group, with their row number in ``ranking``.

    For counts under 1,000, Spark applies the group limit within each task before the shuffle.
    """
    ranking = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("ranking", ranking).filter(f"ranking <= {count}")


def add_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add each value column's per-key running total by `order` (``_so_far``) and overall total (``_total``).

    `bucket` must be non-decreasing in `order`, e.g. a timestamp truncated to the hour. Each bucket is summed
    separately, so the window over a whole key sees only one subtotal per bucket. Neither the keys nor
    `order` may be null. Reads `rows` twice.
    """
    bucketed = rows.withColumn("_stretch", bucket)
    key_window = Window.partitionBy(*keys).orderBy("_stretch")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_offsets = bucketed.groupBy(*keys, "_stretch").agg(
        *(
            F.sum(F.sum(name)).over(preceding_window).alias(f"_carried_{name}")
            for name in value_cols
        ),
        *(
            F.sum(F.sum(name)).over(full_window).alias(f"{name}_total")
            for name in value_cols
        ),
    )
    bucket_window = Window.partitionBy(*keys, "_stretch").orderBy(order)
    running_totals = [
        (F.sum(name).over(bucket_window) + expr(f"coalesce(_carried_{name}, 0)")).alias(
            f"{name}_so_far"
        )
        for name in value_cols
    ]
    joined = bucketed.join(bucket_offsets.hint("merge"), [*keys, "_stretch"])
    return joined.select(
        *rows.columns, *running_totals, *(f"{name}_total" for name in value_cols)
    )


def add_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number by the total ordering `order`, without moving all rows to a single partition.

    Rows are range-partitioned and numbered within each partition; only the partition offsets are computed in one task.
    """
    indexed = materialize(
        rows.orderBy(*order).withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_place").alias("last_place")
    )
    offsets = partition_stats.selectExpr(
        "_range", "sum(size) OVER (ORDER BY _range) - last_place AS _shift"
    )
    return indexed.join(broadcast(offsets), "_range").select(
        *rows.columns, expr("_place + _shift").alias(name)
    )
