import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, lit

from hubbub.llm import near_duplicates, queries
from hubbub.llm.minhash import MinHash
from hubbub.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from hubbub.operators import skew
from hubbub.sources.folders import materialize
from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENTS,
    documents,
    read_input_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_data_dir, create_df


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 400, 800])
def test_minhash_estimates_are_unbiased_across_bit_widths(bits, shared):
    minhash = MinHash(bits=bits)
    num_exclusive = (1000 - shared) // 2
    hashes = np.random.default_rng(shared).integers(
        1 << 63, size=(100, 1000), dtype=np.uint64
    )
    (left, left_keys), (right, right_keys) = minhash.sketch(
        [*hashes[:, num_exclusive:]]
    ), minhash.sketch([*hashes[:, :-num_exclusive]])
    estimates = minhash.estimates(left, right).diagonal()
    assert left.nbytes == 100 * 256 * bits // 8
    assert estimates.mean() == pytest.approx(shared / 1000, abs=0.02)
    is_candidate = (left_keys == right_keys).any(axis=1) & (
        estimates >= minhash.lowest_estimate()
    )
    assert is_candidate.all() if shared == 800 else not is_candidate.any()


def test_corpus_duplicate_groups_match_brute_force(spark):
    expected = brute_force.near_duplicate_groups(
        dict(read_input_rows("documents", "doc_id", "text")), 4
    )
    assert sum(doc_id != canonical_id for doc_id, _, canonical_id in expected) > 50
    groups_df = queries.near_duplicates(spark, get_data_dir("sf0.01"))
    assert_rows_equal(groups_df, [(*row, row[0] == row[2]) for row in expected])


def test_groups_spanning_many_tiles_stay_connected(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 16)
    base_text = generate_text(100, 0)
    chain_words = generate_text(400, 1).split()
    boilerplate = generate_text(60, 2)
    texts = [apply_random_edits(base_text, 1 + seed % 3, seed) for seed in range(120)]
    texts += [
        " ".join(chain_words[start : start + 94])
        for start in (*range(0, 100, 10), *range(101, 200, 10))
    ]
    texts += [
        f"{boilerplate} {generate_text(6 + seed % 5, seed + 10)}" for seed in range(40)
    ]
    random.Random(0).shuffle(texts)
    expected = brute_force.near_duplicate_groups(dict(enumerate(texts)), 5)
    assert 20 < len({canonical_id for *_, canonical_id in expected}) < 140
    assert_rows_equal(near_duplicate_groups(documents(spark, texts)), expected)


def test_tiles_cover_cross_component_pairs_and_scale_linearly_with_component_size(
    spark,
):
    members_df = materialize(
        spark.range(1000).selectExpr(
            "0L AS group", "id AS node", "if(id < 15, id, 15) AS component"
        )
    )
    tiles_df = (
        near_duplicates._assign_covering_tiles(members_df, lit(0.1))
        .groupBy("tile")
        .agg(collect_list("node"))
    )
    tiles = [sorted(nodes) for _, nodes in tiles_df.collect()]
    covered_pairs = {pair for nodes in tiles for pair in combinations(nodes, 2)}
    assert covered_pairs >= {
        (left, right) for left in range(15) for right in range(left + 1, 1000)
    }
    assert max(map(len, tiles)) < 40 and sum(map(len, tiles)) < 4000


def test_handles_edge_case_rows(spark):
    long_text = generate_text(100_000, 3)
    retained_rows = [
        (1, None),
        (2, None),
        (3, " \n"),
        (4, "Two words"),
        (6, "ÉTÉ"),
        (7, "été"),
        (8, long_text),
        (None, "alone"),
    ]
    retained_rows += [(4, "the same id again")]
    duplicate_rows = [
        (1, None),
        (4, "Two words"),
        (5, "two\tWORDS "),
        (None, "two words"),
        (9, apply_random_edits(long_text, 50, 0)),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, duplicate_rows + retained_rows, DOCUMENTS)
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        with_clashing_columns(create_df(spark, retained_rows, DOCUMENTS)),
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(near_duplicate_groups(documents(spark, [])), [])


def test_candidates_too_large_to_broadcast_do_not_shuffle_all_texts(spark, monkeypatch):
    original_salted_join = skew.salted_join
    shuffled_columns = []

    def salted_join_spy(df, *args, **kwargs):
        shuffled_columns.extend(df.columns)
        return original_salted_join(df, *args, **kwargs)

    monkeypatch.setattr(skew, "salted_join", salted_join_spy)
    # The broadcast limit fits the keys of 40 candidates, but not their signatures.
    monkeypatch.setattr(skew, "BROADCAST_DECODED_BYTES", 4000)
    texts = [
        generate_text(80, n) + suffix for suffix in ("", " more") for n in range(20)
    ]
    assert_rows_equal(
        drop_near_duplicates(materialize(documents(spark, texts))),
        list(enumerate(texts[:20])),
    )
    assert shuffled_columns and "text" not in shuffled_columns
