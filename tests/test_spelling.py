import random
from fractions import Fraction
from itertools import combinations

import pytest

from hubbub.functions.jaro import jaro_similarity
from hubbub.operators import overlap, spelling
from hubbub.plans import geo
from hubbub.plans.geo_sql import LOCATE_BY_GAZETTEER, UNRESOLVED_LOCATIONS, tokens_sql
from hubbub.schemas import TABLE_SCHEMAS
from tests import brute_force
from tests.samples import LOOKUP_TABLES
from tests.support import (
    assert_rows_equal,
    at,
    get_data_dir,
    create_df,
    payload,
    create_duckdb_connection,
    write_tables,
)


def generate_misspellings(count: int, seed: int) -> list[str]:
    """Generate distinct strings over a small alphabet by randomly editing a few base strings of varying length."""
    rng = random.Random(seed)
    alphabet = "abcdeé🔥 "
    base_strings = [
        "".join(random.Random(length).choices(alphabet, k=length))
        for length in (1, 3, 5, 8, 12, 20, 41, 60, 130)
    ]
    misspellings = set()
    while len(misspellings) < count:
        chars = list(rng.choice(base_strings))
        for _ in range(rng.randint(0, 1 + len(chars) // 4)):
            pos = rng.randrange(len(chars) + 1)
            transposition = chars[pos : pos + 2][::-1]
            deletion = chars[pos : pos + 1]
            substitution = rng.choices(alphabet, k=3)
            chars[pos : pos + 2] = rng.choice([transposition, deletion, substitution])
        misspellings.add("".join(chars))
    return sorted(misspellings)


def find_best_matches(words, entries, threshold, halve_transpositions=False):
    for word in words:
        candidates = (
            (-brute_force.jaro(word, token, halve_transpositions), tier, token, code)
            for token, tier, code in entries
        )
        neg_similarity, tier, token, code = min(candidates)
        if -neg_similarity >= Fraction(str(threshold)):
            yield word, token, tier, code, float(-neg_similarity)


def test_jaro_similarity_matches_known_values(spark):
    cases = [
        ("martha", "marhta", 8 / 9, 17 / 18),
        ("abcdef", "bcadef", 5 / 6, 17 / 18),
        ("dixon", "dicksonx", 23 / 30, 23 / 30),
        ("méxico", "mexico", 8 / 9, 8 / 9),
        ("a", "a", 0.0, 1.0),
        ("", "", 1.0, 1.0),
        ("abc", "", 0.0, 0.0),
        ("abc", None, None, None),
    ]
    pairs_df = create_df(spark, cases, "a STRING, b STRING")
    strict_jaro = jaro_similarity("a", "b")
    standard_jaro = jaro_similarity("a", "b", halve_transpositions=True)
    assert_rows_equal(pairs_df.select("*", strict_jaro, standard_jaro), cases)


@pytest.mark.parametrize(("threshold", "halve"), [(0.85, False), (0.7, True)])
def test_closest_entries_match_brute_force_search(spark, threshold, halve):
    words = generate_misspellings(120, seed=1)
    entries = [
        (token, n % 2, f"c{n}")
        for n, token in enumerate(generate_misspellings(60, seed=2))
    ]
    entries += [(token, 1 - tier, "twin") for token, tier, _ in entries[:20]]
    words_df = create_df(spark, [(word,) for word in words], "word STRING")
    matches_df = spelling.find_closest_entries(
        words_df,
        create_df(spark, entries, TABLE_SCHEMAS["gazetteer"]),
        threshold,
        halve,
    )
    assert_rows_equal(matches_df, find_best_matches(words, entries, threshold, halve))


@pytest.mark.parametrize(
    ("query", "halve"), [(geo.fuzzy_place_match, False), (geo.fuzzy_lookup, True)]
)
def test_fuzzy_queries_match_brute_force_gazetteer_search(spark, tables, query, halve):
    conn = create_duckdb_connection(tables)
    words = conn.sql(
        f"SELECT DISTINCT unnest({tokens_sql('location')}) FROM ({LOCATE_BY_GAZETTEER}) WHERE tier IS NULL"
    )
    words, entries = [word for (word,) in words.fetchall()], conn.sql(
        "FROM gazetteer"
    ).fetchall()
    expected = list(find_best_matches(words, entries, 0.85, halve))
    assert ("germnay", "germany", 0, "de", 20 / 21 if halve else 19 / 21) in expected
    assert_rows_equal(query(spark, tables), expected)


def compute_expected_clusters(message_counts: dict[str, int]) -> list[tuple]:
    same_prefix_pairs = [
        (a, b) for a, b in combinations(sorted(message_counts), 2) if a[:2] == b[:2]
    ]
    similar_pairs = [
        pair for pair in same_prefix_pairs if brute_force.jaro(*pair) >= Fraction(9, 10)
    ]
    return [
        (
            address,
            message_counts[address],
            max(sorted(cluster), key=message_counts.get),
            len(cluster),
            sum(map(message_counts.get, cluster)),
        )
        for address, cluster in brute_force.components(
            message_counts, similar_pairs
        ).items()
    ]


def test_spelling_clusters_match_brute_force(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(overlap, "PAIRED_ROWS_PER_TASK", 3)
    message_counts = {
        address: 1 + len(address) % 3 for address in generate_misspellings(150, seed=3)
    }
    expected = compute_expected_clusters(message_counts)
    assert sum(cluster_size > 1 for *_, cluster_size, _ in expected) > 30
    assert_rows_equal(
        spelling.cluster_spelling_variants(
            create_df(spark, message_counts.items(), "address STRING, messages BIGINT")
        ),
        expected,
    )


def test_unresolved_location_clusters_match_brute_force(spark):
    data_dir = get_data_dir("sf0.01")
    message_counts = dict(
        create_duckdb_connection(data_dir)
        .sql(f"SELECT address, messages FROM ({UNRESOLVED_LOCATIONS})")
        .fetchall()
    )
    assert_rows_equal(
        geo.location_spelling_clusters(spark, data_dir),
        compute_expected_clusters(message_counts),
    )


def test_spelling_corrections_apply_only_to_unresolved_locations(
    spark, tmp_path, either_size
):
    cases = [
        ("Lyon Germnay", "fr", "city", None),
        ("sunny Germnay", "de", "corrected", "germany"),
        ("Farnce Mexicoo", "mx", "corrected", "mexico"),
        ("Atlantis", None, "none", None),
    ]
    feed_rows = [
        (message_id, at(0), payload(location))
        for message_id, (location, *_) in enumerate(cases)
    ]
    resolved_df = geo.resolve_misspelt_countries(
        spark, write_tables(tmp_path, feed_messages=feed_rows, **LOOKUP_TABLES)
    )
    assert_rows_equal(
        resolved_df, [(location, 1, *expected) for location, *expected in cases]
    )
