"""Lightweight sentiment scorer: bag-of-words logistic regression trained on ratings or another scorer's output."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from hubbub.functions.text import words
from hubbub.learning.examples import get_posts_with_text
from hubbub.operators.evaluation import majority_vote_labels
from hubbub.sources.folders import materialize, materialize_with_metrics

# Feature hashing bounds the model size without dropping any words.
NUM_FEATURES = 1 << 18

# L2 regularization strength. Individual ratings are much noisier than model scores.
_PRIOR_FOR_RATINGS = 4.0
_PRIOR_FOR_SCORES = 0.7


class LearnedScorer:
    """Scorer for the ingest job, backed by the model saved at `path`."""

    def __init__(self, path: str):
        self._model = PipelineModel.load(path)

    def __call__(self, df: DataFrame, text: str) -> DataFrame:
        predictions = self._model.transform(
            df.withColumn("_words", words(coalesce(text, lit(""))))
        )
        return predictions.select(
            *df.columns, vector_to_array(col("_probability"))[1].alias("positive_score")
        )


def fit_scorer(
    examples: DataFrame, model_path: str, reg_strength: float
) -> LearnedScorer:
    """Fit and save a model on rows of ``text`` and ``target``, the positive-class probability.

    Each example becomes a positive row with weight ``target`` and a negative row with weight ``1 - target``.
    """
    # Add two neutral examples with a token no text contains, so both classes always exist and empty input yields 0.5.
    neutral_df = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        "array('') AS _words", "0.5D AS target"
    )
    tokenized_df = examples.select(words("text").alias("_words"), "target").union(
        neutral_df
    )
    training_df, metrics = materialize_with_metrics(tokenized_df, examples=count("*"))

    hashing_tf = HashingTF(
        inputCol="_words", outputCol="_features", numFeatures=NUM_FEATURES
    )
    regression = LogisticRegression(
        featuresCol="_features",
        weightCol="weight",
        rawPredictionCol="_margin",
        probabilityCol="_probability",
        predictionCol="_prediction",
        regParam=reg_strength / metrics["examples"],
        standardization=False,
        maxIter=20,
        tol=1e-4,
    )
    weighted_df = training_df.selectExpr(
        "_words", "stack(2, 1D, target, 0D, 1 - target) AS (label, weight)"
    )
    Pipeline(stages=[hashing_tf, regression]).fit(
        weighted_df.filter("weight > 0")
    ).save(model_path)
    return LearnedScorer(model_path)


def train_from_ratings(
    posts: DataFrame, labels: DataFrame, model_path: str
) -> DataFrame:
    """Train on non-holdout majority-vote labels, then score every post with the saved model."""
    labeled_df = materialize(
        get_posts_with_text(posts)
        .select("id", "text", "held_out")
        .join(majority_vote_labels(labels), "id", "left")
    )
    examples = labeled_df.filter("verdict IS NOT NULL AND NOT held_out")
    training_df = examples.selectExpr("text", "double(verdict = 'positive') AS target")
    scorer = fit_scorer(training_df, model_path, _PRIOR_FOR_RATINGS)
    return scorer(labeled_df, "text").selectExpr(
        "id", "verdict", "held_out", "positive_score AS predicted_score"
    )


def train_from_scores(posts: DataFrame, model_path: str) -> DataFrame:
    """Train on non-holdout stored scores as soft labels, then score every post with the saved model."""
    scored_df = materialize(
        get_posts_with_text(posts).select("id", "text", "stored_score", "held_out")
    )
    examples = scored_df.filter("stored_score IS NOT NULL AND NOT held_out")
    scorer = fit_scorer(
        examples.withColumnRenamed("stored_score", "target"),
        model_path,
        _PRIOR_FOR_SCORES,
    )
    return scorer(scored_df, "text").selectExpr(
        "id", "stored_score", "held_out", "positive_score AS predicted_score"
    )
