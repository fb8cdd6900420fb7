"""Licence detection by canonical digest: texts are normalised, hashed, and joined to the digests of known licences.

Normalisation loosely follows the SPDX matching guidelines. It ignores case, whitespace, punctuation, comment markers,
list numbering, copyright lines and equivalent spellings. Any change in wording prevents a match.
"""

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
)

from hubbub.llm.documents import row_fingerprint, join_findings
from hubbub.llm.licence_texts import known_texts, notice_parts
from hubbub.llm.spans import let
from hubbub.operators.skew import lookup_join
from hubbub.sources.folders import materialize

# Maps spelling variants to their canonical form. Applied after whitespace and punctuation are stripped.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
    "wilful": "willful",
}

# A wrapped line can also start with "copyright", so require a copyright symbol, a year or a year placeholder.
_COPYRIGHT_LINE = r"(?:copyright\h*+(?:\(c\)|©|[0-9]{4}|[<\[{]y)|(?:\(c\)|©)\h*+(?:copyright\h*+)?[0-9]{4})[^\n]*+"
_LIST_NUMBER = r"(?:[0-9]{1,2}|[a-h]|i{1,3}|iv)[.)](?=\h)"
_IGNORED_TEXT_PATTERN = rf"(?m)^[^\p{{L}}\p{{N}}\n]{{0,80}}?(?:{_COPYRIGHT_LINE}|all rights reserved|{_LIST_NUMBER})"


def _normalize_lines(text: Column) -> Column:
    """Lowercase the text, strip ignored boilerplate, and keep only letters, digits and newlines."""
    cleaned = replace(
        regexp_replace(lower(text), _IGNORED_TEXT_PATTERN, ""), lit("&"), lit("and")
    )
    return regexp_replace(cleaned, r"[^\p{L}\p{N}\n]++", "")


def _digest(text: Column) -> Column:
    canonical = reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        text,
    )
    return unhex(sha2(regexp_replace(canonical, r"v(?:ersion)?(?=[0-9])", ""), 256))


def _remove_newlines(lines: Column) -> Column:
    return replace(lines, lit("\n"))


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the normalised text, or null if the text is null."""
    return _digest(_remove_newlines(_normalize_lines(text)))


def known_licences(spark: SparkSession) -> DataFrame:
    """Return ``(licence, text)`` rows: full texts of common permissive licences and notices for about 30 more."""
    prefixes, suffixes = notice_parts()
    texts, suffixes = (
        spark.createDataFrame(pd.DataFrame(rows, columns=["licence", "text"]))
        for rows in (known_texts(), suffixes)
    )
    notices = transform(lit(prefixes), lambda prefix: concat(prefix, "text"))
    return texts.union(suffixes.select("licence", explode(notices)))


def match_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return ``(key, licence, whole_text)`` for each text, paragraph or line that fully matches a `catalogue` entry."""
    valid_entries = catalogue.where(
        col("licence").isNotNull()
        & (_remove_newlines(_normalize_lines(col("text"))) != "")
    )
    digests = materialize(
        valid_entries.select(
            "licence", canonical_digest(col("text")).alias("digest")
        ).distinct()
    )

    def split_segments(lines: Column) -> Column:
        paragraphs = transform(split(lines, "\n\n"), _remove_newlines)
        return array_distinct(
            concat(array(_remove_newlines(lines)), paragraphs, split(lines, "\n"))
        )

    segments = docs.select(row_fingerprint(), "text").select(
        "key", posexplode(let(_normalize_lines(col("text")), split_segments))
    )
    hashed = segments.select(
        "key",
        (col("pos") == 0).alias("whole_text"),
        _digest(col("col")).alias("digest"),
    )
    # Make the digest non-nullable so Spark does not recompute it for the null check on the join key.
    non_nullable = hashed.withColumn("digest", coalesce("digest", lit(b"")))
    return lookup_join(non_nullable, digests, ["digest"]).drop("digest")


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Add ``licences``, a sorted array of each detected ``licence`` and whether it matched the ``whole_text``.

    `catalogue` has columns ``(licence, text)`` and defaults to `known_licences`. The full text is matched regardless
    of length. Paragraphs and lines are also matched, to detect embedded headers and notices. A text listed under
    several licences matches all of them. Catalogue entries with a null licence or no words are ignored.

    Null and empty texts match no licence. All rows are preserved, including those with null or duplicate ids. An
    existing ``licences`` column is replaced, and empty input produces empty output.
    """
    matches = match_licences(
        docs, known_licences(docs.sparkSession) if catalogue is None else catalogue
    )
    per_licence = matches.groupBy("key", "licence").agg(
        F.max("whole_text").alias("whole_text")
    )
    licences_col = sort_array(collect_list(struct("licence", "whole_text"))).alias(
        "licences"
    )
    return join_findings(
        docs, materialize(per_licence.groupBy("key").agg(licences_col)), "licences"
    )
