import pytest

from hubbub.llm import queries
from hubbub.llm.language_id import identify_languages, train_language_model
from tests.llm.support import (
    DOCUMENTS,
    documents,
    read_input_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_data_dir, create_df

EXAMPLES = f"{DOCUMENTS}, lang STRING"

# Syllables for two synthetic languages.
SYLLABLES = {"aa": "ka lo mi nu ta", "bb": "szy prz brö tch wę"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(50, n, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    edge_case_rows = [
        rows[0],
        (None, "kalo", "aa"),
        (50, None, "cc"),
        (51, "123", "cc"),
        (52, "kalo", None),
    ]
    return train_language_model(
        with_clashing_columns(create_df(spark, rows + edge_case_rows, EXAMPLES)),
        steps=100,
    )


def test_identifies_language_of_held_out_documents(spark):
    predictions = (
        queries.document_languages(spark, get_data_dir("sf0.01"))
        .where("held_out")
        .toPandas()
    )
    is_correct = predictions.lang_pred == predictions.doc_id.map(
        dict(read_input_rows("documents", "doc_id", "lang"))
    )
    assert (
        is_correct.mean() > 0.98
        and predictions.accepted.mean() > 0.95
        and is_correct[predictions.accepted].mean() > 0.99
    )


def test_uses_full_text_and_rejects_unknown_language(spark, model):
    mixed_text = (
        generate_text(5_000, 1, SYLLABLES["aa"])
        + " "
        + generate_text(200_000, 2, SYLLABLES["bb"])
    )
    predictions_df = identify_languages(
        documents(spark, [mixed_text, "Съешь же ещё этих мягких булок"]), model
    )
    known, unknown = (
        row.language for row in predictions_df.orderBy("doc_id").collect()
    )
    assert (known.code, known.accepted, unknown.accepted) == ("bb", True, False)


def test_handles_edge_case_rows(spark, model):
    cases = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 🔥!", "und"),
        (None, "KALOMI", "aa"),
        *2 * [(4, "szyprz", "bb")],
    ]
    docs_df = with_clashing_columns(create_df(spark, cases, DOCUMENTS))
    assert model.languages == ["aa", "bb"]
    assert_rows_equal(
        identify_languages(docs_df, model).select("doc_id", "text", "language.code"),
        cases,
    )
    assert_rows_equal(identify_languages(docs_df.limit(0), model), [])


def test_small_training_sample_includes_rare_language(spark):
    rows = [(n, generate_text(50, n, SYLLABLES["aa"]), "aa") for n in range(500)] + [
        (500, generate_text(50, 0, SYLLABLES["bb"]), "bb")
    ]
    assert train_language_model(
        create_df(spark, rows, EXAMPLES), max_examples=10, steps=1
    ).languages == ["aa", "bb"]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    predictions_df = identify_languages(
        documents(spark, ["kalo"]), train_language_model(create_df(spark, [], EXAMPLES))
    )
    assert_rows_equal(predictions_df.select("language.*"), [("und", 0.0, False)])
