"""Fuzzy gazetteer matching and clustering of misspelled locations, using Jaro similarity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    substring,
)

from hubbub.functions.jaro import jaro_similarity
from hubbub.functions.text import tokenize_location
from hubbub.operators.geolocation import Atlas, match_gazetteer
from hubbub.operators.graphs import with_component_summary
from hubbub.operators.overlap import (
    OverlapRule,
    find_candidates_between,
    find_candidates_within,
)
from hubbub.operators.skew import lookup_join, spread
from hubbub.sources.folders import materialize

MATCH_THRESHOLD = 0.85
VARIANT_THRESHOLD = 0.9

# Blocking key length: two addresses count as variants only if they share a prefix this long.
VARIANT_COMMON_START = 2


def _jaro_overlap_rule(threshold: float) -> OverlapRule:
    """Build the rule for the minimum character overlap needed to reach a Jaro similarity of `threshold`.

    Jaro is at most ``(m/a + m/b + 1) / 3`` for lengths `a` and `b`, and the `m` matches are all shared characters.
    """
    if not 0 < threshold <= 1:
        raise ValueError("a similarity threshold lies above 0 and at most at 1")
    return OverlapRule(
        needed=lambda a, b: (3 * threshold - 1) * a * b / (a + b),
        least=lambda a: (3 * threshold - 2) * a,
    )


def _character_sets(df: DataFrame, col_name: str, blocking_key: Column) -> DataFrame:
    """Convert each string to a set of characters, numbering repeated characters to keep them distinct."""
    characters = sort_array(regexp_extract_all(col_name, lit("(?s)."), 0))
    elements_expr = "transform(characters, (char, at) -> struct(char, at - array_position(characters, char))) AS elements"
    with_characters = spread(df, col_name).withColumns(
        {"block": blocking_key, "characters": characters}
    )
    return with_characters.selectExpr(f"{col_name} AS item", "block", elements_expr)


def find_unmatched_words(locations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the distinct tokens, as ``word``, of locations with no token in the gazetteer."""
    unmatched = match_gazetteer(locations.select("location"), gazetteer).filter(
        "tier IS NULL"
    )
    return unmatched.select(
        explode(tokenize_location("location")).alias("word")
    ).distinct()


def find_closest_entries(
    words: DataFrame,
    gazetteer: DataFrame,
    threshold: float = MATCH_THRESHOLD,
    halve_transpositions: bool = False,
) -> DataFrame:
    """Return the most similar gazetteer entry for each distinct ``word``, if it meets `threshold`.

    Ties are broken by lowest tier, then by token sort order.
    """
    candidates = find_candidates_between(
        _character_sets(materialize(words), "word", lit(0)),
        _character_sets(gazetteer.select("token").distinct(), "token", lit(0)),
        _jaro_overlap_rule(threshold),
    ).toDF("word", "token")
    scored = candidates.withColumn(
        "similarity", jaro_similarity("word", "token", halve_transpositions)
    )
    return (
        lookup_join(scored.filter(col("similarity") >= threshold), gazetteer, ["token"])
        .groupBy("word")
        .agg(expr("min(struct(-similarity AS distance, tier, token, code)) AS best"))
        .selectExpr(
            "word",
            "best.token",
            "best.tier",
            "best.code AS country",
            "-best.distance AS similarity",
        )
    )


def resolve_with_corrections(
    locations: DataFrame, atlas: Atlas, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Run `Atlas.resolve`, falling back to the best fuzzy match for any word of a location (method ``corrected``)."""
    resolved = materialize(atlas.resolve(locations))
    unresolved_words = resolved.filter("country IS NULL").select(
        "location", posexplode(tokenize_location("location")).alias("position", "word")
    )
    matches = materialize(
        find_closest_entries(
            unresolved_words.select("word").distinct(), atlas.gazetteer, threshold
        )
    )
    corrections = (
        lookup_join(unresolved_words, matches, ["word"])
        .groupBy("location")
        .agg(
            expr(
                "min(struct(-similarity AS distance, tier, position, token, country)) AS best"
            )
        )
    )
    return resolved.join(corrections, "location", "left").selectExpr(
        *locations.columns,
        "coalesce(country, best.country) AS country",
        "if(best IS NULL, method, 'corrected') AS method",
        "best.token AS corrected_to",
    )


def cluster_spelling_variants(
    addresses: DataFrame, threshold: float = VARIANT_THRESHOLD
) -> DataFrame:
    """Cluster ``(address, messages)`` rows into connected components of spelling variants.

    The address with the most messages is the cluster's canonical spelling.
    """
    addresses = materialize(addresses.select("address", "messages"))
    character_sets = _character_sets(
        addresses, "address", substring("address", 1, VARIANT_COMMON_START)
    )
    candidates = find_candidates_within(character_sets, _jaro_overlap_rule(threshold))
    variants = candidates.filter(jaro_similarity("item", "other_item") >= threshold)
    return with_component_summary(
        addresses, variants, node="address", weight="messages"
    ).selectExpr(
        "address",
        "messages",
        "leader AS canonical",
        "members",
        "group_weight AS cluster_messages",
    )
