"""Tokenization of post text and profile locations."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    replace,
)

from hubbub.schemas import UNKNOWN

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def words(text: Column | str) -> Column:
    """Tokenize `text` into lowercase runs of letters, marks and digits, in order, without Unicode normalization."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def tokenize_location(location: Column | str) -> Column:
    """Split a location on Unicode whitespace into lowercase tokens.

    Commas are removed rather than treated as delimiters, so ``Aa,Bb`` becomes the single token ``aabb``.
    """
    return regexp_extract_all(lower(replace(location, lit(","))), lit(r"(?U)\S+"), 0)


def normalize_address(location: Column | str) -> Column:
    """Lowercase a location, remove commas and normalize whitespace. Return an empty string if it has no tokens."""
    return array_join(tokenize_location(location), " ")


def coalesce_unknown(label: Column | str) -> Column:
    return coalesce(label, lit(UNKNOWN))
