"""Check that the models beat simple baselines on held-out data and that it does not leak into training."""

import random
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, substring

from hubbub.learning import countries, forecasts, topics
from hubbub.plans import models
from hubbub.plans.discussions_sql import INTERACTIONS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    get_data_dir,
    post,
    create_posts_df,
)


def split(df, label_col):
    labeled = df.toPandas().dropna(subset=label_col)
    return labeled[~labeled.held_out], labeled[labeled.held_out]


def mean_squared_error(predicted, actual):
    return ((predicted - actual) ** 2).mean(skipna=False)


def test_sentiment_classifier_auc_on_held_out_posts(spark):
    _, test = split(
        models.train_sentiment_classifier(spark, get_data_dir("sf0.01")), "verdict"
    )
    positive_scores, negative_scores = (
        test[test.verdict == label].predicted_score.to_numpy()
        for label in ("positive", "negative")
    )
    assert (positive_scores[:, None] > negative_scores).mean() > 0.78


def test_distilled_scorer_beats_mean_baseline(spark):
    train, test = split(
        models.distill_sentiment_scorer(spark, get_data_dir("sf0.01")), "stored_score"
    )
    baseline_mse = mean_squared_error(train.stored_score.mean(), test.stored_score)
    assert (
        mean_squared_error(test.predicted_score, test.stored_score) < 0.3 * baseline_mse
    )


def test_country_inference_beats_majority_class_baseline(spark):
    train, test = split(
        models.infer_missing_country(spark, get_data_dir("sf0.01")), "country"
    )
    assert (test.predicted_country == test.country).mean() > (
        test.country == train.country.mode()[0]
    ).mean() + 0.2


def test_only_countries_seen_in_training_are_predicted(spark):
    train_examples = [("moin", "de"), ("moin", "de"), ("hallo", "de"), ("servus", "at")]
    posts = [
        post(5 * n + k, reply_to=1, text=text, country=country)
        for n in range(10)
        for k, (text, country) in enumerate(train_examples, 1)
    ]
    test_examples = {500: ("servus", "en"), 505: ("grüezi", "en"), 510: ("", None)}
    posts += [
        post(post_id, reply_to=1, text=text, lang=lang, country="ch")
        for post_id, (text, lang) in test_examples.items()
    ]
    predictions_df = countries.infer_countries(create_posts_df(spark, posts)).where(
        "held_out"
    )
    assert_rows_equal(
        predictions_df.select("id", "predicted_country"),
        [(500, "at"), (505, "de"), (510, "de")],
    )


def test_size_forecast_beats_first_hour_baseline(spark):
    _, test = split(
        models.forecast_discussion_size(spark, get_data_dir("sf0.01")), "day_size"
    )
    assert (test.predicted_size >= test.hour_size).all()
    actual = np.log(test.day_size)
    assert mean_squared_error(
        np.log(test.predicted_size), actual
    ) < 0.85 * mean_squared_error(np.log(test.hour_size), actual)


def test_first_hour_and_first_day_sizes_match_sql(spark, tables):
    sql = f"""
        SELECT original, count(*) FILTER (time - start <= 3600e6) AS hour_size,
               if(max(finish - start) >= 86400e6, count(*) FILTER (time - start <= 86400e6), NULL) AS day_size,
               original % 5 = 0 AS held_out
        FROM (SELECT original, epoch_us(created_at) AS time, min(time) OVER (PARTITION BY original) AS start,
                     max(time) OVER () AS finish
              FROM ({INTERACTIONS}) WHERE created_at IS NOT NULL)
        GROUP BY original"""
    assert_matches_sql(
        models.forecast_discussion_size(spark, tables).drop("predicted_size"),
        sql,
        tables,
    )


def test_controversy_forecast_beats_early_value_and_mean_baselines(spark):
    large_discussions_df = models.forecast_controversy(
        spark, get_data_dir("sf0.1")
    ).where("reactions >= 10")
    train, test = split(large_discussions_df, "controversiality")
    model_mse = mean_squared_error(
        test.predicted_controversiality, test.controversiality
    )
    for baseline in (test.early_controversiality, train.controversiality.mean()):
        assert model_mse < 0.85 * mean_squared_error(baseline, test.controversiality)


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_sizes, forecasts.forecast_controversy]
)
def test_held_out_outcomes_do_not_leak_into_forecasts(spark, forecast):
    rng = random.Random(1)
    posts = [
        post(
            n,
            reply_to=original,
            created_at=at(0, 10 * n),
            positive_score=rng.random(),
            keywords=[keyword],
        )
        for original, keyword in zip(range(20), cycle(["k0", "k1", "k2"]))
        for n in range(rng.randint(10, 20))
    ] + [post(0, reply_to=99, created_at=at(100))]
    later_posts = [
        post(50 + n, reply_to=5, created_at=at(9), positive_score=0.5)
        for n in range(40)
    ]

    def predict(rows):
        forecast_df = forecast(create_posts_df(spark, rows))
        return forecast_df.select("original", forecast_df.columns[-1])

    assert_rows_equal(predict(posts + later_posts), predict(posts))


def test_discussions_on_same_subject_share_topic(spark):
    rng = random.Random(2)
    vocabularies = [[f"{subject}{n}" for n in range(6)] for subject in ("ball", "vote")]
    rows = [
        post(n, reply_to=n, keywords=rng.sample(vocabularies[n % 2], 4))
        for n in range(40)
    ]
    posts_df = create_posts_df(
        spark,
        [
            *rows,
            post(1, reply_to=98, keywords=None),
            post(1, reply_to=99, keywords=["unique"]),
        ],
    )
    comparison_df = topics.compare_topics(
        posts_df, topics.assign_topics(posts_df, topics=2)
    )
    subject = substring("topic_keywords", 1, 4)
    odd_id_count = F.sum(col("original") % 2)
    summary_df = comparison_df.groupBy(subject, "topic_discussions").agg(odd_id_count)
    assert_rows_equal(summary_df, [("ball", 20, 0), ("vote", 20, 20), ("", 2, 1)])


def test_keyword_outside_top_ten_can_determine_topic(spark):
    top_ten_posts = [
        post(post_id, reply_to=n, keywords=[f"common{k}" for k in range(10)])
        for n in range(20)
        for post_id in (1, 2)
    ]
    eleventh_keyword_posts = [
        post(3, reply_to=n, keywords=[("vote", "zoo")[n % 2]]) for n in range(20)
    ]
    assignments_df = topics.assign_topics(
        create_posts_df(spark, top_ten_posts + eleventh_keyword_posts), topics=2
    )
    summary_df = assignments_df.groupBy("topic").agg(
        count("*"), F.sum(col("original") % 2)
    )
    assert_rows_equal(summary_df.drop("topic"), [(10, 0), (10, 10)])


def test_topics_cover_all_discussions_with_consistent_totals(spark, tables):
    topics_df = models.discussion_topics(spark, tables)
    sizes_sql = f"SELECT original, count(*) AS resonance FROM ({INTERACTIONS}) GROUP BY original"
    assert_matches_sql(topics_df.select("original", "resonance"), sizes_sql, tables)
    expected_totals_df = topics_df.groupBy("topic").agg(
        count("*"), F.sum("resonance"), avg("controversiality")
    )
    actual_totals_df = topics_df.select(
        "topic", "topic_discussions", "topic_resonance", "topic_controversiality"
    )
    assert_rows_equal(actual_totals_df.distinct(), expected_totals_df)
    assert (
        topics_df.where("topic_keywords <> ''").select("topic").distinct().count()
        == topics.NUM_TOPICS
    )
