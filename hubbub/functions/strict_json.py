"""Strict JSON parsing for posts, working around two limitations of Spark's built-in parser.

Spark ignores anything after the first value, so the payload is wrapped in an envelope to detect trailing content. It
also rejects a type mismatch even if a duplicate key later overrides the value, so a payload that fails to parse is
retried once with the overridden keys renamed.
"""

import re
import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    transform,
    when,
)

from hubbub.schemas import PAYLOAD_SCHEMA

# Both values are random so a malicious payload cannot close the envelope and forge the rest of it.
_LIST_KEY = f"list_{secrets.token_hex(8)}"
_SENTINEL = secrets.randbits(63)

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Maximum nesting depth of the values between a key and its duplicate.
_MAX_NESTING_DEPTH = 32


def _build_duplicate_key_pattern() -> str:
    """Build a regex for the opening quote of a non-string field's key that recurs in its object, with any escaping."""
    field_names = sorted(set(re.findall(r"(\w+): (?!STRING)", PAYLOAD_SCHEMA)))
    key_patterns = [
        "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name) + '"'
        for name in field_names
    ]
    token = flat_token = r'"(?:[^"\\]|\\.)*+"|[^"{}\[\]]'
    for _ in range(_MAX_NESTING_DEPTH):
        token = rf"{flat_token}|[{{\[](?:{token})*+[}}\]]"
    # Each key sets its own empty capture group, and a backreference to an unset group never matches.
    first_key = "|".join(f"{key}()" for key in key_patterns)
    duplicate_key = (
        r',\s*+"(?:'
        + "|".join(rf"\{group}{key}" for group, key in enumerate(key_patterns, 1))
        + ")"
    )
    return (
        rf'(?<=[{{,])\s*+"(?=(?:{first_key})\s*+:(?:(?!{duplicate_key})(?:{token}))*+,)'
    )


_DUPLICATE_KEY_PATTERN = _build_duplicate_key_pattern()


def _parse(text: Column) -> Column:
    wrapped = concat(lit(f'{{"{_LIST_KEY}":['), text, lit(f',{{"id":{_SENTINEL}}}]}}'))
    envelope = from_json(
        wrapped, f"{_LIST_KEY} ARRAY<{PAYLOAD_SCHEMA}>, corrupt STRING", _OPTIONS
    )

    def extract_post(parsed: Column) -> Column:
        is_intact = (size(parsed[_LIST_KEY]) == 2) & (
            get(parsed[_LIST_KEY], 1)["id"] == _SENTINEL
        )
        return when(parsed["corrupt"].isNull() & is_intact, get(parsed[_LIST_KEY], 0))

    return transform(array(envelope), extract_post)[0]


def parse_post(payload_col: str) -> Column:
    """Parse the post in `payload_col`, returning null unless it is a single JSON object matching the schema's types.

    For duplicate keys, the last value is used. A payload that parses on the first attempt is not parsed again.
    """

    def try_parse(post: Column, rename_keys: Column) -> Column:
        text = when(
            rename_keys,
            regexp_replace(payload_col, _DUPLICATE_KEY_PATTERN, '"overridden '),
        ).otherwise(col(payload_col))
        return coalesce(post, _parse(text))

    return aggregate(
        expr("array(false, true)"), lit(None).cast(PAYLOAD_SCHEMA), try_parse
    )
