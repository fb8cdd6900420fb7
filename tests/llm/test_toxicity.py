import pytest

from hubbub.llm import queries
from hubbub.llm.toxicity import drop_toxic, train_toxicity
from tests.llm.support import (
    DOCUMENTS,
    documents,
    read_input_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_data_dir, create_df, get_physical_plan

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"

# Synthetic placeholder for a toxic term.
TOXIC_TOKEN = "zorgblat"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(30, n) + f" {TOXIC_TOKEN}" * (n % 4 == 0)) for n in range(200)
    ]
    rows += [
        (0, rows[0][1]),
        (200, None),
        (201, ""),
        (None, "grumph"),
        (202, "grumph"),
        (203, "grumph"),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (4, 0),
        (200, 0),
        (201, 0),
        (202, None),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity(
        with_clashing_columns(create_df(spark, rows, DOCUMENTS)),
        create_df(spark, labels, LABELS_SCHEMA),
    )


def test_classifies_held_out_documents(spark):
    labels = dict(read_input_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    predictions = queries.toxicity_scores(spark, get_data_dir("sf0.1")).toPandas()
    assert (
        predictions.score.between(0, 1).all()
        and (predictions.predicted == (predictions.score >= 0.5)).all()
    )
    positive_rate_by_label = (
        predictions[predictions.held_out]
        .groupby(predictions.doc_id.map(labels))
        .predicted.mean()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.005


def test_detects_toxic_token_at_end_of_long_text_and_in_variant_form(spark, model):
    cases = {
        f"{generate_text(200_000, 1)} {TOXIC_TOKEN}": True,
        f"«{TOXIC_TOKEN.upper()}S!»": True,
        generate_text(200_000, 1): False,
    }
    predictions_df = documents(spark, cases).select(
        "doc_id", model.score("text") >= 0.5
    )
    assert_rows_equal(predictions_df, enumerate(cases.values()))


def test_classifies_edge_case_rows_by_text_only(spark, model):
    clean_rows = [(1, None), (2, ""), (None, "grumph"), (3, "..."), (3, "...")]
    docs_df = with_clashing_columns(
        create_df(
            spark, [*clean_rows, (3, TOXIC_TOKEN), (None, TOXIC_TOKEN)], DOCUMENTS
        )
    )
    assert_rows_equal(
        drop_toxic(docs_df, model),
        with_clashing_columns(create_df(spark, clean_rows, DOCUMENTS)),
    )
    assert_rows_equal(drop_toxic(docs_df.limit(0), model), [])
    assert "Exchange" not in get_physical_plan(drop_toxic(docs_df, model))


def test_training_adds_ngrams_outside_initial_working_set(spark):
    toxic_tokens = [TOXIC_TOKEN, TOXIC_TOKEN, "quuxfeg", "", "", "", "", ""]
    docs_df = documents(
        spark, [f"{generate_text(30, n)} {toxic_tokens[n % 8]}" for n in range(200)]
    )
    labels_df = create_df(
        spark, [(n, int(n % 8 < 3)) for n in range(200)], LABELS_SCHEMA
    )
    trained_model = train_toxicity(docs_df, labels_df, ngrams_per_pass=20)
    assert_rows_equal(
        drop_toxic(documents(spark, ["kalo", TOXIC_TOKEN, "quuxfeg"]), trained_model),
        [(0, "kalo")],
    )


def test_distinguishes_multiple_toxic_variants_from_single_incidental_match(spark):
    def generate_text_with_variants(count: int, seed: int) -> str:
        suffixes = generate_text(count, seed, "ab ec id of ug yx az ew").split()
        return " ".join(
            [generate_text(30, seed), *(f"zorg{suffix}" for suffix in suffixes)]
        )

    docs_df = documents(
        spark, [generate_text_with_variants([4, 1, 1, 0][n % 4], n) for n in range(300)]
    )
    trained_model = train_toxicity(
        docs_df,
        create_df(spark, [(n, int(n % 4 == 0)) for n in range(200)], LABELS_SCHEMA),
    )
    non_toxic_df = drop_toxic(docs_df.where("doc_id >= 200"), trained_model).select(
        "doc_id"
    )
    assert_rows_equal(non_toxic_df, [(n,) for n in range(200, 300) if n % 4])


def test_model_trained_on_empty_input_drops_no_documents(spark):
    empty_model = train_toxicity(
        documents(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert drop_toxic(documents(spark, [TOXIC_TOKEN, None]), empty_model).count() == 2
