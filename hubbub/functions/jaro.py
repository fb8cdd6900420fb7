"""Jaro similarity between two string columns, for which Spark has no built-in function."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LENGTH_STEP = 16


def _batch_similarities(pairs: pd.DataFrame, halve_transpositions: bool) -> np.ndarray:
    """Compute vectorized Jaro similarities using two code point matrices with one row per string pair."""
    left_len = pairs["a"].to_numpy("int64")
    right_len = pairs["b"].to_numpy("int64")
    width = max(left_len.max(), right_len.max(), 1)
    left, right = (
        pairs[side].to_numpy(f"U{width}").view("uint32").reshape(-1, width)
        for side in ("left", "right")
    )
    rows = np.arange(len(pairs))
    columns = np.arange(width)
    match_window = (np.maximum(left_len, right_len) // 2 - 1).clip(
        0 if halve_transpositions else -1
    )[:, None]

    # Match each left character to the first equal, unmatched right character within the match window.
    right_valid = columns < right_len[:, None]
    right_unmatched = right_valid.copy()
    left_matched = np.zeros_like(right_valid)
    for column in range(left_len.max()):
        candidates = (
            right_unmatched
            & (right == left[:, [column]])
            & (abs(columns - column) <= match_window)
        )
        first_match = candidates.argmax(axis=1)
        left_matched[:, column] = candidates[rows, first_match] & (column < left_len)
        right_unmatched[rows, first_match] &= ~left_matched[:, column]

    m = left_matched.sum(axis=1)
    transposed = np.bincount(
        rows.repeat(m),
        left[left_matched] != right[right_valid & ~right_unmatched],
        minlength=len(pairs),
    )
    in_order = m - (transposed // 2 if halve_transpositions else transposed)
    # Use integer arithmetic and divide only once, so equal fractions give identical floats and ties are preserved.
    return np.where(
        left_len + right_len == 0,
        1.0,
        (m * m * (left_len + right_len) + left_len * right_len * in_order)
        / (3 * left_len * right_len * m).clip(1),
    )


def jaro_similarity(
    left_col: Column | str, right_col: Column | str, halve_transpositions: bool = False
) -> Column:
    """Return the Jaro similarity (0 to 1) of two strings compared by code point, or null if either is null.

    By default, each out-of-order matched character counts as a full transposition, which is stricter
    than standard Jaro. Set `halve_transpositions` to use the standard definition.
    """

    @pandas_udf("double")
    def jaro(left: pd.Series, right: pd.Series) -> pd.Series:
        pairs = pd.DataFrame({"left": left, "right": right}).dropna()
        pairs = pairs.assign(a=pairs["left"].map(len), b=pairs["right"].map(len))
        scores = pd.Series(np.nan, left.index)
        # Bucket pairs by length so one long string does not increase the padding for the whole batch.
        for _, bucket in pairs.groupby((pairs["a"] + pairs["b"]) // _LENGTH_STEP):
            scores[bucket.index] = _batch_similarities(bucket, halve_transpositions)
        return scores

    # Mark as nondeterministic, or a filter on the score is pushed below the projection and scores every pair twice.
    return jaro.asNondeterministic()(left_col, right_col)
