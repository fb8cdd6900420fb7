import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hubbub.llm import packing, queries
from hubbub.llm.packing import EvolutionConfig, Island, assemble_sequences, pack
from hubbub.llm.tokens import ID_TYPE, tokenize, get_tokenizer_path
from tests.llm.support import (
    DOCUMENTS,
    documents,
    read_input_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_data_dir, create_df

PIECES_SCHEMA = "doc_id BIGINT, piece INT, length BIGINT"

# With a bin capacity of 100, best-fit decreasing uses 11 bins; the optimum is 9.
HARD_LENGTHS = 6 * [51] + 6 * [27] + 6 * [26] + 12 * [23]


def compute_expected_pieces(rows, tokenizer_file: str, max_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        for start in range(0, len(ids), max_length):
            pieces.append(
                (
                    doc_id,
                    start // max_length,
                    start,
                    min(max_length, len(ids) - start),
                    ids[start:][:max_length].tobytes(),
                )
            )
    return pieces


def count_sequences(rows, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and fits within `capacity`."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("file", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_piece_token_ids_match_full_text_tokenization(spark, file):
    rng = random.Random(0)
    characters = "aBé's \n\t\u0301\u00a0\u2003\x1cΣİЖ1🔥.<|>"
    random_texts = ["".join(rng.choices(characters, k=40)) for _ in range(500)]
    texts = [
        *random_texts,
        None,
        "",
        " ",
        "a<|endoftext|> b",
        generate_text(20_000, 1),
        "x" * 5000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, "the same id")]
    pieces_df = tokenize(
        with_clashing_columns(create_df(spark, rows, DOCUMENTS)).coalesce(2),
        get_tokenizer_path(file),
        16,
    )
    assert_rows_equal(pieces_df, compute_expected_pieces(rows, file, 16))


def test_corpus_packing_is_lossless_and_near_optimal(spark):
    packed_df = queries.packed_pieces(spark, get_data_dir("sf0.001"))
    pieces = compute_expected_pieces(
        read_input_rows("documents", "doc_id", "text", scale="sf0.001"),
        queries.TOKENIZER,
        2048,
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*piece, zlib.crc32(ids)) for *piece, ids in pieces],
    )
    assert (
        count_sequences(packed_df.collect(), 2048)
        <= math.ceil(sum(piece[3] for piece in pieces) / 2048) + 1
    )


def test_genetic_algorithm_outperforms_best_fit_decreasing(spark):
    island = Island(np.array(HARD_LENGTHS), 100, np.random.default_rng(0))
    assert island.cost(island.founders(1)[0])[0] == 11
    pieces_df = create_df(
        spark, [(n, 0, length) for n, length in enumerate(HARD_LENGTHS)], PIECES_SCHEMA
    )
    assert count_sequences(pack(pieces_df, 100).collect(), 100) == 9


def test_crossover_assigns_each_piece_once_and_preserves_a_donor_bin():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 70, 300)
    island = Island(lengths, 100, rng)
    recipient, donor = island.founders(2)
    for _ in range(50):
        recipient = island.cross(recipient, donor)
        bin_loads = np.bincount(recipient, lengths)
        assert (
            bin_loads.min() > 0
            and bin_loads.max() <= 100
            and bin_loads.sum() == lengths.sum()
        )
        assert any(len(set(recipient[donor == bin_id])) == 1 for bin_id in set(donor))


def test_best_packing_migrates_to_next_island(spark):
    islands_df = create_df(
        spark,
        [(0, island_id, HARD_LENGTHS) for island_id in range(3)],
        "pool BIGINT, island INT, lengths ARRAY<INT>",
    )
    config = EvolutionConfig(population=1, children=5)
    epoch_results = [
        packing._run_epoch(
            islands_df.filter(f"island = {island_id}"), 0, 100, config
        ).collect()
        for island_id in (0, 2)
    ]
    assert [[row.island for row in rows] for rows in epoch_results] == [[0, 1], [2, 0]]
    assert all(
        local_best.packing == migrant.packing for local_best, migrant in epoch_results
    )


def test_multi_pool_packing_with_ties_and_duplicates_is_independent_of_partitioning(
    spark,
):
    rows = [(n, 0, 1 + n % 10) for n in range(200)] + 100 * [(None, None, 5)]
    pieces_df = with_clashing_columns(create_df(spark, rows, PIECES_SCHEMA))
    config = EvolutionConfig(pool_pieces=40, children=5)
    packed_df = pack(pieces_df, 10, config)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), pieces_df)
    assert count_sequences(packed_df.collect(), 10) <= 160 + 8
    assert_rows_equal(pack(pieces_df.repartition(3), 10, config), packed_df)


def test_assembled_sequences_preserve_tokens_and_document_boundaries(spark):
    texts = ["one two three", None, "four"]
    packed_df = pack(
        tokenize(documents(spark, texts), get_tokenizer_path(queries.TOKENIZER), 7), 7
    )
    first_ids, empty_ids, last_ids = (
        piece[-1]
        for piece in compute_expected_pieces(enumerate(texts), queries.TOKENIZER, 7)
    )
    assert_rows_equal(
        assemble_sequences(packed_df).drop("sequence_id"),
        [(first_ids + last_ids + empty_ids, [0, 2, 1], [4, 2, 1])],
    )


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert_rows_equal(
        pack(tokenize(documents(spark, []), get_tokenizer_path(queries.TOKENIZER))), []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack(
            create_df(
                spark, [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, 0, 10)], PIECES_SCHEMA
            ),
            10,
        )
