import pytest
from hubbub.operators.messages import extract_interactions
from hubbub.plans import language
from hubbub.sources.tables import read_table
from tests.support import assert_rows_equal

PARAMETRIZE_INLINE_LIMIT = pytest.mark.parametrize(
    "inline_limit", [100, 0], ids=["inline", "joined"]
)
TEXTS_SCHEMA = "id INT, kind STRING, text STRING"
KEYWORD_TEXTS_SCHEMA = "id INT, lang STRING, keyword_text STRING"


def test_stub_taggers_match_dictionary_keywords(spark, tables):
    expected_df = language.extract_keywords(spark, tables)
    assert_rows_equal(
        language.tag_tokens_with_models(spark, tables).select(expected_df.columns),
        expected_df,
    )


def test_stub_classifier_matches_lexicon_polarity(spark, tables):
    polarity_exprs = ["message_id", "sign(positive_score - 0.5)"]
    expected_df = language.score_sentiment_lexicon(spark, tables).selectExpr(
        *polarity_exprs
    )
    assert_rows_equal(
        language.score_sentiment_zero_shot(spark, tables).selectExpr(*polarity_exprs),
        expected_df,
    )
