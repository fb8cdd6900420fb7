import hashlib
import random

from hubbub.llm import phrase_index, queries
from hubbub.llm.decontamination import (
    drop_contaminated,
    measure_contamination,
    summarize_matches,
)
from hubbub.llm.phrase_index import build_index, search
from tests.llm.brute_force import find_matches, index_words, windows_by_first_word
from tests.llm.support import (
    DOCUMENTS,
    documents,
    read_input_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_data_dir, create_df

ITEMS = "item_id BIGINT, text STRING"


def test_exact_and_near_phrase_search_matches_brute_force_on_small_vocabulary(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(phrase_index, "ITEM_BLOCK_BYTES", 300)
    monkeypatch.setattr(phrase_index, "_CANDIDATES_AT_ONCE", 500)
    rng = random.Random(0)

    def generate_random_text(min_words: int, max_words: int) -> str:
        return " ".join(
            rng.choices(
                [*"aabcdefÉé1", "A,", "b_c"], k=rng.randint(min_words, max_words)
            )
        )

    texts = [generate_random_text(0, 40) for _ in range(200)]
    items = [(n, generate_random_text(2, 9)) for n in range(30)]
    index = build_index(
        documents(spark, texts).coalesce(2), str(tmp_path / "index"), segment_bytes=1000
    )
    assert index.count() > 5
    windows = windows_by_first_word(items, 4)
    expected = [
        (
            n,
            len(index_words(text)),
            *find_matches(text, windows, 0),
            *find_matches(text, windows, 2),
        )
        for n, text in enumerate(texts)
    ]
    assert_rows_equal(
        summarize_matches(
            index, search(index, create_df(spark, items, ITEMS), width=4, slop=2)
        ),
        expected,
    )


def test_search_returns_match_offsets_and_exact_flag(spark, tmp_path):
    texts = [
        "so: One, two; THREE four!",
        "one and two three",
        "ends with one two",
        "three begins",
    ]
    index = build_index(documents(spark, texts).coalesce(1), str(tmp_path / "index"))
    matches_df = search(
        index,
        create_df(spark, [("q", "one two three four")], "item_id STRING, text STRING"),
        width=3,
        slop=1,
    )
    assert_rows_equal(
        matches_df.drop("key"), [(0, "q", 1, 5, True), (1, "q", 0, 4, False)]
    )


def test_search_handles_segments_with_more_or_fewer_terms_than_items(spark, tmp_path):
    long_word = "é" * 70_000
    texts = [
        " ".join(f"w{n}" for n in range(70_000)),
        f"{'a ' * 70_000}{long_word}",
        "w69998 w69999",
        "?!",
    ]
    items_df = create_df(
        spark,
        [(1, "w69998 w69999"), (2, f"a {long_word}"), (3, "w1 w0"), (4, "w5 missing")],
        ITEMS,
    )
    index = build_index(
        documents(spark, texts), str(tmp_path / "index"), segment_bytes=1
    )
    expected = [(0, 1, 69_998, 70_000), (1, 2, 69_999, 70_001), (2, 1, 0, 2)]
    assert_rows_equal(search(index, items_df).drop("key", "exact"), expected)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    question = generate_text(12, 0)
    items_df = create_df(
        spark,
        [(1, question), (1, question), (None, "leak"), (2, None), (3, "?!")],
        ITEMS,
    )
    clean_rows = [(1, None), (2, ""), (None, "fine"), (3, "fine"), (3, "fine")]
    contaminated_rows = [
        (3, "a leak"),
        (3, "a leak"),
        (None, f"{generate_text(400_000, 1)} {question}"),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, clean_rows + contaminated_rows, DOCUMENTS)
    )
    metrics_df = measure_contamination(docs_df, with_clashing_columns(items_df)).drop(
        "n_near", "near_item_ids"
    )
    clean_metrics = [
        (doc_id, len(index_words(text)), 0, []) for doc_id, text in clean_rows
    ]
    assert_rows_equal(
        metrics_df,
        [*clean_metrics, (3, 2, 1, []), (3, 2, 1, []), (None, 400_012, 12, [1])],
    )
    assert_rows_equal(
        drop_contaminated(docs_df, items_df),
        with_clashing_columns(create_df(spark, clean_rows, DOCUMENTS)),
    )


def test_handles_empty_inputs(spark):
    assert_rows_equal(
        measure_contamination(
            documents(spark, []), create_df(spark, [(1, "a")], ITEMS)
        ),
        [],
    )
    assert_rows_equal(
        drop_contaminated(documents(spark, ["a", None]), create_df(spark, [], ITEMS)),
        [(0, "a"), (1, None)],
    )


def test_corpus_report_matches_brute_force(spark):
    windows = windows_by_first_word(
        read_input_rows("benchmark", "item_id", "text", scale="sf0.001"), 10
    )
    expected = []
    for doc_id, text in read_input_rows("documents", "doc_id", "text", scale="sf0.001"):
        count, item_ids = find_matches(text, windows, 0)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (doc_id, len(index_words(text)), count, len(item_ids), digest, count > 0)
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(
        queries.benchmark_contamination(spark, get_data_dir("sf0.001")).drop(
            "n_near", "n_near_items"
        ),
        expected,
    )
