"""Tests for the corpus pipeline. The toxic term and the credential are synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hubbub.llm.queries import TOKENIZER
from hubbub.sources.folders import materialize
from tests.llm.support import generate_text, with_clashing_columns
from tests.llm.test_packing import compute_expected_pieces, count_sequences
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    create_df,
    get_physical_plan,
    session_settings,
)

COLUMNS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
QUESTION = generate_text(20, 1000)


def row(doc_id: int | None, text: str | None) -> tuple:
    return doc_id, text, "en", "one", len(text or "")


CLEAN = [row(n, generate_text(80, n)) for n in range(100)] + [
    row(100, generate_text(5000, 100)),
    row(101, ""),
    (None,) * 5,
]
TOXIC = [row(200 + n, f"{generate_text(80, 200 + n)} zorgblat") for n in range(40)]
DUPLICATES = [
    CLEAN[0],
    row(300, CLEAN[1][1].upper()),
    row(301, CLEAN[2][1] + " more"),
    row(None, CLEAN[3][1]),
]
CONTAMINATED = [row(400, f"{generate_text(50, 400)} {QUESTION}")]
SECRET, REDACTED = (
    row(500, f"{generate_text(30, 500)} token={value}")
    for value in ("made-up-1234-QRST", "[SECRET]")
)
DOCUMENTS = [*CLEAN, *TOXIC, *DUPLICATES, *CONTAMINATED, SECRET]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    labels = [(doc[0], int(doc in TOXIC)) for doc in CLEAN + TOXIC]
    pq.write_table(create_arrow_table(DOCUMENTS, COLUMNS), path / "documents.parquet")
    pq.write_table(
        create_arrow_table(labels, "doc_id BIGINT, toxic INT"), path / "labels.parquet"
    )
    pq.write_table(
        create_arrow_table([(1, QUESTION)], "item_id BIGINT, text STRING"),
        path / "benchmark.parquet",
    )
    return str(path)


def test_each_stage_returns_expected_rows_and_preserves_schema(spark, folder):
    docs_df = with_clashing_columns(create_df(spark, DOCUMENTS, COLUMNS))
    expected_by_stage = (
        [*CLEAN, *DUPLICATES, *CONTAMINATED, SECRET],
        [*CLEAN, *CONTAMINATED, SECRET],
        [*CLEAN, SECRET],
        [*CLEAN, REDACTED],
    )
    for (_, stage), rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, folder))
        expected_df = with_clashing_columns(create_df(spark, rows, COLUMNS))
        assert docs_df.dtypes == expected_df.dtypes
        assert_rows_equal(docs_df, expected_df)
    assert corpus_pipeline.pack_sequences(spark, docs_df, folder).filter(
        "piece = 0"
    ).count() == len(expected_by_stage[-1])


@pytest.mark.parametrize(
    "name, kept",
    [("decontamination", [SECRET]), ("secrets", [*CONTAMINATED, REDACTED])],
)
def test_stage_avoids_shuffling_texts_with_few_findings(spark, folder, name, kept):
    docs_df = materialize(create_df(spark, [*CLEAN, *CONTAMINATED, SECRET], COLUMNS))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
        assert "Exchange hashpartitioning" not in get_physical_plan(result_df)
        assert_rows_equal(result_df, [*CLEAN, *kept])


@pytest.mark.parametrize(
    "name, kept",
    [("decontamination", [SECRET]), ("secrets", [*CONTAMINATED, REDACTED])],
)
def test_stage_handles_findings_too_large_to_broadcast(
    spark, folder, as_if_large, name, kept
):
    docs_df = materialize(create_df(spark, [*CLEAN, *CONTAMINATED, SECRET], COLUMNS))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
        assert "Broadcast" not in get_physical_plan(result_df)
        assert_rows_equal(result_df, [*CLEAN, *kept])


def test_full_pipeline_packs_retained_documents(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder)
    expected = compute_expected_pieces(
        [doc[:2] for doc in (*CLEAN, REDACTED)], TOKENIZER, 2048
    )
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length", "ids"), expected
    )
    assert count_sequences(packed_df.collect(), 2048) < len(expected) / 4


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input(spark, folder, name):
    assert_rows_equal(
        dict(corpus_pipeline.STAGES)[name](
            spark, materialize(create_df(spark, [], COLUMNS)), folder
        ),
        [],
    )
