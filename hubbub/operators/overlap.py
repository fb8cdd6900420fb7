"""Generate candidate pairs for set similarity joins, with no all-pairs comparison and no false negatives.

Uses prefix filtering (Chaudhuri et al. 2006; Xiao et al. 2008; Wang et al. 2012). With every set sorted in the same
global order, by ascending element frequency, two sets that share `n` elements have the first three of those among
their first ``size - n + 3``. Each such triple is a signature, and only sets with a matching signature are compared.

Input DataFrames have an ``item`` that identifies the set, an array of ``elements``, and a blocking key ``block``:
sets in different blocks are never paired.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, greatest, lit

from hubbub.operators.skew import lookup_join, salted_join, spread
from hubbub.sources.folders import materialize

_TRIPLE = 3

# The number of triples is cubic in set size, so sets that require a larger overlap use single-element signatures.
_MAX_SHARED_BY_TRIPLES = 40

# The cost per signature is the product of both sides' row counts, so salt much earlier than for an ordinary join key.
PAIRED_ROWS_PER_TASK = 2_000


@dataclass(frozen=True)
class OverlapRule:
    """Overlap thresholds: `needed` for two given set sizes, and `least` as one size's lower bound against any set.

    `needed` must be non-decreasing in both sizes. Both thresholds may be fractional.
    """

    needed: Callable[[Column, Column], Column]
    least: Callable[[Column], Column]


def find_candidates_between(
    left: DataFrame, right: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return distinct candidate pairs of a `left` ``item`` and a `right` ``other_item``, covering all `rule` matches."""
    combined = left.withColumn("is_left", lit(True)).unionByName(
        right.withColumn("is_left", lit(False))
    )
    sorted_sets = _sort_elements_by_frequency(combined)
    min_overlap = rule.least(col("size"))
    left_sigs, right_sigs = (
        _build_signatures(sorted_sets.filter(side), min_overlap)
        for side in ("is_left", "NOT is_left")
    )
    return (
        _join_signatures(left_sigs, right_sigs, rule)
        .select("item", "other_item")
        .distinct()
    )


def find_candidates_within(sets: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return distinct self-join candidate pairs with ``item < other_item``, covering all `rule` matches."""
    sorted_sets = _sort_elements_by_frequency(sets)
    size = col("size")
    larger_set_sigs = _build_signatures(sorted_sets, rule.least(size))
    smaller_set_sigs = _build_signatures(sorted_sets, rule.needed(size, size))
    return (
        _join_signatures(larger_set_sigs, smaller_set_sigs, rule)
        .filter("size > other_size OR (size = other_size AND item > other_item)")
        .selectExpr(
            "least(item, other_item) AS item",
            "greatest(item, other_item) AS other_item",
        )
        .distinct()
    )


def _whole(count: Column) -> Column:
    """Round `count` up to an integer of at least 1, with a tolerance for floating-point error."""
    return greatest(ceil(count - 1e-9), lit(1)).cast("int")


def _sort_elements_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set's ``size``, its hashed ``elements`` in ascending frequency order, and their 64-bit ``mask``.

    Elements unique to one set cannot overlap, so they count towards the size and mask but are omitted from the array.
    """
    key_columns = [name for name in sets.columns if name != "elements"]
    exploded = sets.selectExpr(
        *key_columns,
        "explode(transform(elements, element -> xxhash64(element))) AS element",
    )
    frequencies = materialize(exploded.groupBy("element").count())
    grouped = lookup_join(exploded, frequencies, ["element"]).groupBy(*key_columns)
    return materialize(
        grouped.agg(
            expr(
                "sort_array(collect_list(if(count > 1, struct(count, element), NULL))).element AS elements"
            ),
            expr("CAST(count(*) AS INT) AS size"),
            expr("bit_or(shiftleft(1L, CAST(element & 63 AS INT))) AS mask"),
        )
    )


def _build_signatures(sorted_sets: DataFrame, least: Column) -> DataFrame:
    """Generate each set's signatures with ``room``, an upper bound on the overlap if no earlier element matches."""
    sets = spread(sorted_sets, "item").withColumns(
        {"least": _whole(least), "listed": F.size("elements")}
    )
    sets = sets.filter("listed >= least")
    set_columns = ("item", "size", "mask")
    triples = (
        sets.filter(f"least <= {_MAX_SHARED_BY_TRIPLES}")
        .selectExpr(
            "*",
            f"posexplode(slice(elements, 1, listed - least + {_TRIPLE})) AS (at_third, third)",
        )
        .selectExpr(
            "*", "posexplode(slice(elements, 1, at_third)) AS (at_second, second)"
        )
        .selectExpr("*", "explode(slice(elements, 1, at_second)) AS first")
        .selectExpr(
            *set_columns,
            "xxhash64(block, first, second, third) AS signature",
            "listed - at_third + 2 AS room",
        )
    )
    singles = (
        sets.filter(f"least < {_TRIPLE} OR size > {_MAX_SHARED_BY_TRIPLES}")
        .selectExpr(
            "*",
            "posexplode(slice(elements, 1, listed - least + 1)) AS (at_first, first)",
        )
        .selectExpr(
            *set_columns,
            "xxhash64(block, first) AS signature",
            "listed - at_first AS room",
        )
    )
    return triples.union(singles)


def _join_signatures(left: DataFrame, right: DataFrame, rule: OverlapRule) -> DataFrame:
    renamed = right.withColumnsRenamed(
        {name: f"other_{name}" for name in ("item", "size", "mask", "room")}
    )
    candidates = salted_join(
        left, renamed, ["signature"], rows_per_task=PAIRED_ROWS_PER_TASK
    )
    max_overlap = expr(
        "least(room, other_room, size - bit_count(mask & ~other_mask), other_size - bit_count(other_mask & ~mask))"
    )
    return candidates.filter(
        max_overlap >= _whole(rule.needed(col("size"), col("other_size")))
    )
