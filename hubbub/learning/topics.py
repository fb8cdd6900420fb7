"""Cluster discussions into topics using spherical k-means on TF-IDF keyword vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    lit,
    pmod,
    unwrap_udt,
    when,
)

from hubbub.functions.posts import controversiality, is_interaction
from hubbub.operators.metrics import tallies
from hubbub.operators.reactions import explode_keywords, attribute_to_original
from hubbub.operators.skew import lookup_join, spread, top_per_group
from hubbub.operators.subjects import keyword_uses
from hubbub.sources.folders import materialize

NUM_TOPICS = 20

# Sentinel topic for discussions that share no informative keyword with any other discussion.
NO_TOPIC = -1

# Hashing keywords bounds both the model size and a viral discussion's term list without dropping any keywords.
_NUM_FEATURES = 1 << 15
_NUM_TERMS = 1 << 20


def assign_topics(
    posts: DataFrame, topics: int = NUM_TOPICS, seed: int = 0
) -> DataFrame:
    """Return ``(original, topic)``, clustering discussions on all their keywords with log-scaled term frequencies."""
    by_term = keyword_uses(posts).groupBy(
        "original", pmod(F.hash("keyword"), _NUM_TERMS).alias("term")
    )
    repeated_terms = by_term.agg(
        expr("array_repeat(term, 1 + int(log2(sum(count)))) AS terms")
    )
    terms_df = materialize(
        repeated_terms.groupBy("original").agg(
            flatten(collect_list("terms")).alias("terms")
        )
    )
    unassigned_df = terms_df.select("original", lit(NO_TOPIC).alias("topic"))
    if terms_df.isEmpty():
        return unassigned_df

    hashing_tf = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=_NUM_FEATURES
    )
    tf_df = hashing_tf.transform(
        spread(terms_df, "original").sortWithinPartitions("original")
    )
    tfidf_df = (
        IDF(inputCol="counts", outputCol="features", minDocFreq=2)
        .fit(tf_df)
        .transform(tf_df)
    )
    # Cosine distance is undefined for zero vectors.
    nonzero_df = tfidf_df.filter(array_max(unwrap_udt("features")["values"]) > 0)
    nonzero_df = materialize(nonzero_df.select("original", "features"))
    if nonzero_df.isEmpty():
        return unassigned_df
    model = KMeans(
        k=topics, distanceMeasure="cosine", maxIter=15, seed=seed, predictionCol="topic"
    ).fit(nonzero_df)
    return materialize(model.transform(nonzero_df).drop("features"))


def compare_topics(
    posts: DataFrame, assignments: DataFrame, num_keywords: int = 8
) -> DataFrame:
    """Return each discussion with its topic and the topic's top keywords, size, resonance and mean controversiality."""
    metrics = tallies(posts).select(
        "original",
        "resonance",
        when(col("reactions") > 0, controversiality()).alias("controversiality"),
    )
    discussions = materialize(
        metrics.join(assignments, "original", "left").fillna({"topic": NO_TOPIC})
    )
    keywords = (
        explode_keywords(attribute_to_original(posts.filter(is_interaction())))
        .select("original", "keyword")
        .distinct()
    )
    keyword_counts = (
        lookup_join(keywords, assignments.filter(f"topic <> {NO_TOPIC}"), ["original"])
        .groupBy("topic", "keyword")
        .count()
    )
    labels = (
        top_per_group(
            keyword_counts, ["topic"], [desc("count"), "keyword"], num_keywords
        )
        .groupBy("topic")
        .agg(
            expr(
                "listagg(keyword, ' ') WITHIN GROUP (ORDER BY ranking) AS topic_keywords"
            )
        )
    )
    totals = discussions.groupBy("topic").agg(
        count("*").alias("topic_discussions"),
        F.sum("resonance").alias("topic_resonance"),
        avg("controversiality").alias("topic_controversiality"),
    )
    summary = materialize(
        labels.join(totals, "topic", "right").fillna({"topic_keywords": ""})
    )
    return lookup_join(discussions, summary, ["topic"]).select(
        *discussions.columns, *summary.drop("topic").columns
    )
