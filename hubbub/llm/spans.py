"""Find, filter and replace text spans using only built-in Spark SQL functions.

A span is a struct with a ``start`` and an exclusive ``end``, both zero-based code point offsets. All operations are
row-local, and none has a cost proportional to the text length times the number of spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    element_at,
    expr,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

CONTEXT_CHARS = 32


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark otherwise re-evaluates expressions in a lambda per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of `values` with `combine` in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    strides = expr(f"array({', '.join(str(1 << bit) for bit in range(31))})")
    return let(
        values,
        lambda arr: aggregate(
            F.filter(strides, lambda stride: stride < size(arr)), arr, scan_step
        ),
    )


def find_spans(text: Column, pattern: str) -> Column:
    """Return the spans of the leftmost non-overlapping matches of `pattern`, which must not match the empty string.

    Each span also holds the matched ``value`` and up to `CONTEXT_CHARS` characters ``before`` and ``after`` it,
    stopping at adjacent matches. Null text produces no spans.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        ends = _prefix_scan(
            transform(matches, lambda value, i: length(gaps[i]) + length(value)),
            operator.add,
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def spans_or_empty(matches: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), spans_or_empty)


def sorted_by(spans: Column, key: Callable[[Column], list[Column]]) -> Column:
    def add_sort_keys(span: Column) -> Column:
        return struct(
            *(key_col.alias(f"key{i}") for i, key_col in enumerate(key(span))),
            span.alias("span"),
        )

    return transform(
        sort_array(transform(spans, add_sort_keys)), lambda entry: entry["span"]
    )


def _prefix_max_end(sorted_spans: Column) -> Column:
    """Return an array whose element `i` is the maximum end offset of the first `i` spans."""
    return concat(
        array(lit(0)),
        _prefix_scan(transform(sorted_spans, lambda span: span["end"]), greatest),
    )


def drop_covered(spans: Column) -> Column:
    """Sort spans by start offset and drop those contained in another span, unless they are marked ``certain``."""

    def filter_spans(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans, lambda span, i: span["certain"] | (span["end"] > max_ends[i])
        )

    by_start = sorted_by(
        spans, lambda span: [span["start"], -span["end"], ~span["certain"]]
    )
    return let(
        by_start,
        lambda sorted_spans: let(
            _prefix_max_end(sorted_spans),
            lambda max_ends: filter_spans(sorted_spans, max_ends),
        ),
    )


def replace(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in `text` with its `replacement`. Overlapping spans merge and use the first's replacement."""

    def rebuild_text(sorted_spans: Column, max_ends: Column, chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), replacement(span)),
            )

        suffix = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def apply_replacements(sorted_spans: Column) -> Column:
        replaced = let(
            _prefix_max_end(sorted_spans),
            lambda max_ends: let(
                split(text, ""),
                lambda chars: rebuild_text(sorted_spans, max_ends, chars),
            ),
        )
        return when(size(sorted_spans) > 0, replaced).otherwise(text)

    return let(
        sorted_by(spans, lambda span: [span["start"], -span["end"]]), apply_replacements
    )
