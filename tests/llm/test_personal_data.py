"""Tests for PII detection and redaction. All personal data is synthetic."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from hubbub.llm import queries
from hubbub.llm.boosting import fit_trees
from hubbub.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    train_personal_data_model,
)
from hubbub.llm.personal_examples import generate_synthetic_examples
from tests.llm.brute_force import PERSONAL_RULES, rule_spans
from tests.llm.support import (
    DOCUMENTS,
    documents,
    read_input_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_data_dir, create_df, get_physical_plan


@pytest.fixture(scope="module")
def model(spark):
    return train_personal_data_model(generate_synthetic_examples(spark))


def test_trees_learn_feature_interaction_and_sql_log_odds_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 6, (400, 3))
    targets = (features[:, 0] > 3) != (features[:, 1] > 1)
    trees = fit_trees(features, targets, trees=20, depth=3)
    assert ((trees.log_odds(features) > 0) == targets).all()
    features_df = create_df(
        spark, enumerate(features.tolist()), "id INT, features ARRAY<INT>"
    )
    assert_rows_equal(
        features_df.select("id", trees.log_odds_column(col("features"))),
        enumerate(trees.log_odds(features).tolist()),
    )


def test_spans_flagged_certain_match_reference_rules(spark, model):
    rng = random.Random(0)
    fragments = [
        *"a b.c @ _ . . - + +1 ( ) 0 25 255 256 007 1.2. 4111 4111111111111111 🔥 é x@y.z".split(),
        " ",
        " ",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=50)) for _ in range(400)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "999.1.1.1.1 0000000000001.2.3.4",
        "🔥 a@b.c" * 3_000,
        "1 " * 20_000,
    ]
    for row in (
        find_personal_data(documents(spark, texts), model).drop("text").collect()
    ):
        certain_spans = [span[:3] for span in row.personal_data if span.certain]
        assert sorted(certain_spans) == sorted(
            rule_spans(texts[row.doc_id], PERSONAL_RULES)
        )


def test_regexes_do_not_hang_or_overflow_on_long_repetitive_input(spark, model):
    texts = ["7" * 200_000, "x" * 200_000 + " @", "a@" + "b." * 50_000 + "c"]
    result_df = find_personal_data(documents(spark, texts), model).selectExpr(
        "doc_id", "personal_data.end"
    )
    assert_rows_equal(result_df, [(0, []), (1, []), (2, [100_003])])


def test_redaction_uses_context_to_resolve_ambiguous_matches(spark, model):
    cases = {
        "Please call 212-555-0147 today": "Please call [PHONE] today",
        "Your order 212-555-0147 has shipped": None,
        "She was born on 03/14/1982 in Lyon": "She was born on [BIRTHDATE] in Lyon",
        "The law was published 03/14/1982 in full": None,
        "SSN: 219099999.": "SSN: [SSN].",
        "It weighs 219099999 kg": None,
        "Write to jo.doe [at] mail [dot] example soon": "Write to [EMAIL] soon",
        "We met at noon. Then we left": None,
        "Pay to GB82 WEST 1234 5698 7654 32, thanks": "Pay to [IBAN], thanks",
        "From 2001:db8::8a2e:370:7334 at 12:30:45": "From [IP] at 12:30:45",
        "🔥 jo@mail.example, +1 (212) 555-0147 or 4111 1111 1111 1111!": "🔥 [EMAIL], [PHONE] or [CARD]!",
    }
    expected = [
        (n, redacted or text) for n, (text, redacted) in enumerate(cases.items())
    ]
    assert_rows_equal(redact_personal_data(documents(spark, cases), model), expected)


def test_model_outperforms_rule_baseline_on_held_out_examples(spark, model):
    rows = find_personal_data(
        generate_synthetic_examples(spark, 1500, seed=1), model
    ).collect()
    expected = {(n, *span) for n, row in enumerate(rows) for span in row.spans}
    detected = {
        (n, *span[:3]): span.certain
        for n, row in enumerate(rows)
        for span in row.personal_data
    }
    model_spans = {span for span, is_certain in detected.items() if not is_certain}
    assert (
        len(expected & detected.keys())
        > 0.95 * len(expected)
        > 2 * len(expected & detected.keys() - model_spans)
    )
    assert len(model_spans & expected) > 0.95 * len(model_spans)


def test_scans_edge_case_rows_without_shuffle_or_python_udf(spark, model):
    cases = [
        (1, None, []),
        (2, "", []),
        (None, "a@b.c", ["email"]),
        *2 * [(3, "1.2.3.4", ["ip"])],
    ]
    result_df = find_personal_data(
        with_clashing_columns(create_df(spark, cases, DOCUMENTS)).coalesce(1), model
    )
    assert_rows_equal(result_df.select("doc_id", "text", "personal_data.kind"), cases)
    assert not any(
        operator in get_physical_plan(result_df) for operator in ("Python", "Exchange")
    )
    assert_rows_equal(redact_personal_data(documents(spark, []), model), [])


def test_training_rejects_empty_input(spark):
    with pytest.raises(ValueError, match="too few"):
        train_personal_data_model(generate_synthetic_examples(spark, 0))


def test_corpus_report_includes_all_rule_based_spans(spark):
    texts = dict(read_input_rows("documents", "doc_id", "text"))
    report = queries.personal_data_spans(spark, get_data_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in rule_spans(texts[row.doc_id], PERSONAL_RULES)
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in spans] == spans
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in PERSONAL_RULES
        )
