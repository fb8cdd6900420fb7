"""Topic analysis of discussions, based on their stored keywords."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    unix_date,
)

from hubbub.functions.posts import (
    controversiality,
    distinct_keywords,
    is_reaction,
    keywords_digest,
    sentiment_counts,
)
from hubbub.functions.times import utc_day
from hubbub.operators.graphs import with_component_summary
from hubbub.operators.overlap import (
    PAIRED_ROWS_PER_TASK,
    OverlapRule,
    find_candidates_within,
)
from hubbub.operators.reactions import (
    explode_keywords,
    attribute_to_original,
    distinct_interactions,
    reactions,
    filter_timestamped,
)
from hubbub.operators.skew import (
    lookup_join,
    salted_join,
    spread,
    get_task_count,
    top_per_group,
)
from hubbub.sources.folders import materialize, materialize_with_metrics

MIN_USES = 5
PROFILE_SIZE = 10

# Chunk size for pairing keywords with those before them in a list, so that a long list is split across tasks.
KEYWORDS_PER_TASK = 32


def side_keywords(posts: DataFrame, count: int = 5) -> DataFrame:
    """Return each side's top `count` keywords per two-sided discussion, with the opposing side's usage counts."""
    sentiment_totals = (
        attribute_to_original(posts.filter(is_reaction()))
        .groupBy("original")
        .agg(*sentiment_counts())
    )
    two_sided = sentiment_totals.filter("positive > 0 AND negative > 0")
    keyword_counts = (
        explode_keywords(reactions(posts, keep_keywords=True))
        .groupBy("original", "keyword")
        .agg(*sentiment_counts())
    )
    by_side = keyword_counts.selectExpr(
        "original",
        "keyword",
        "stack(2, 'positive', positive, negative, 'negative', negative, positive) AS (side, reactions, other_side)",
    ).filter("reactions > 0")
    return (
        top_per_group(
            by_side, ["original", "side"], [desc("reactions"), "keyword"], count
        )
        .join(two_sided, "original", "left_semi")
        .select("original", "side", "ranking", "keyword", "reactions", "other_side")
    )


def keyword_controversy(posts: DataFrame, min_reactions: int = MIN_USES) -> DataFrame:
    """Compute each keyword's controversiality over all reactions that contain it, across discussions."""
    return (
        explode_keywords(reactions(posts, keep_keywords=True))
        .groupBy("keyword")
        .agg(
            F.count("*").alias("reactions"),
            count_distinct("original").alias("discussions"),
            count_distinct("country").alias("countries"),
            *sentiment_counts(),
            count_if("factchecked").alias("factchecked"),
        )
        .filter(col("reactions") >= min_reactions)
        .withColumn("controversiality", controversiality())
        .withColumn(
            "controversiality_adjusted", expr("controversiality * log10(reactions)")
        )
    )


def generate_pairs(id_lists: DataFrame, num_partitions: int) -> DataFrame:
    """Return ``(count, number_a, number_b)`` for all pairs in each row's sorted ``numbers`` array.

    Pair generation is distributed over `num_partitions` partitions.
    """
    chunks = id_lists.withColumn(
        "first", expr(f"explode(sequence(0, size(numbers) - 1, {KEYWORDS_PER_TASK}))")
    )
    explode_chunk_expr = f"posexplode(slice(numbers, first + 1, {KEYWORDS_PER_TASK})) AS (place, number_b)"
    return (
        chunks.repartition(num_partitions, "list_id", "first")
        .selectExpr("count", "numbers", "first", explode_chunk_expr)
        .selectExpr(
            "count", "explode(slice(numbers, 1, first + place)) AS number_a", "number_b"
        )
    )


def keyword_pairs(posts: DataFrame, min_cooccurrences: int = MIN_USES) -> DataFrame:
    """Return the keyword pairs that co-occur in at least `min_cooccurrences` reactions, with their lift.

    Pairs are generated once per distinct keyword list, regardless of how many reactions share it, and only
    from keywords that meet the threshold individually.
    """
    list_counts = (
        reactions(posts, keep_keywords=True)
        .groupBy(sort_array(distinct_keywords()).alias("keywords"))
        .count()
    )
    keyword_lists, metrics = materialize_with_metrics(
        list_counts.withColumn("list_id", keywords_digest()), reactions=F.sum("count")
    )
    exploded = explode_keywords(keyword_lists)
    keyword_counts = exploded.groupBy("keyword").agg(F.sum("count").alias("reactions"))
    # Pairs dominate the data volume, so count them using integer IDs that preserve keyword order.
    frequent_keywords = keyword_counts.filter(
        col("reactions") >= min_cooccurrences
    ).orderBy("keyword")
    vocabulary = materialize(
        frequent_keywords.withColumn("number", monotonically_increasing_id())
    )
    # Encode keywords as IDs before repartitioning to avoid shuffling the strings.
    encoded = lookup_join(
        exploded, vocabulary.drop("reactions"), ["keyword"], rereadable=True
    ).drop("keyword")
    id_lists = (
        spread(encoded, "list_id")
        .groupBy("list_id", "count")
        .agg(sort_array(collect_list("number")).alias("numbers"))
    )
    pairs = (
        generate_pairs(id_lists, get_task_count(keyword_lists))
        .groupBy("number_a", "number_b")
        .agg(F.sum("count").alias("together"))
        .filter(col("together") >= min_cooccurrences)
    )
    for suffix in ("a", "b"):
        pairs = lookup_join(
            pairs,
            vocabulary.toDF(*(f"{name}_{suffix}" for name in vocabulary.columns)),
            [f"number_{suffix}"],
        )
    lift_expr = f"together * {metrics['reactions'] or 0}D / (double(reactions_a) * reactions_b) AS lift"
    return pairs.selectExpr(
        "keyword_a", "keyword_b", "together", "reactions_a", "reactions_b", lift_expr
    )


def keyword_communities(pairs: DataFrame, inverse_min_jaccard: int = 5) -> DataFrame:
    """Find connected components of keywords linked by a Jaccard similarity of at least ``1 / inverse_min_jaccard``."""
    edges = materialize(
        pairs.filter(
            f"{inverse_min_jaccard} * together >= reactions_a + reactions_b - together"
        )
    )
    keywords = (
        edges.selectExpr(
            "stack(2, keyword_a, reactions_a, keyword_b, reactions_b) AS (keyword, reactions)"
        )
        .groupBy("keyword", "reactions")
        .agg(F.count("*").alias("links"))
    )
    components = with_component_summary(
        keywords,
        edges.select("keyword_a", "keyword_b"),
        node="keyword",
        weight="reactions",
    )
    return components.selectExpr(
        "keyword", "reactions", "links", "leader AS community", "members"
    )


def trending_keywords(
    posts: DataFrame, count: int = 10, min_uses: int = MIN_USES, lookback_days: int = 7
) -> DataFrame:
    """Return each day's top `count` keywords by the smoothed ratio of their usage to its trailing daily average."""
    daily_counts = (
        explode_keywords(
            distinct_interactions(filter_timestamped(posts), keep_keywords=True)
        )
        .groupBy(utc_day("created_at").alias("day"), "keyword")
        .agg(F.count("*").alias("uses"))
    )
    lookback_window = (
        Window.partitionBy("keyword")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    with_growth = (
        daily_counts.withColumn(
            "prior_uses", coalesce(F.sum("uses").over(lookback_window), lit(0))
        )
        .filter(col("uses") >= min_uses)
        .withColumn(
            "growth",
            expr(f"{lookback_days} * (uses + 1) / (prior_uses + {lookback_days})"),
        )
    )
    top_keywords = top_per_group(
        with_growth, ["day"], [desc("growth"), desc("uses"), "keyword"], count
    )
    return top_keywords.select(
        "day", "ranking", "keyword", "uses", "prior_uses", "growth"
    )


def keyword_uses(posts: DataFrame) -> DataFrame:
    """Count the interactions containing each keyword per discussion, as ``(original, keyword, count)``."""
    return (
        explode_keywords(distinct_interactions(posts, keep_keywords=True))
        .groupBy("original", "keyword")
        .count()
    )


def keyword_profiles(posts: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Return ``(original, keywords)`` with a sorted array of each discussion's `size` most frequent keywords."""
    top_keywords = top_per_group(
        keyword_uses(posts), ["original"], [desc("count"), "keyword"], size
    )
    return top_keywords.groupBy("original").agg(
        sort_array(collect_list("keyword")).alias("keywords")
    )


def similar_discussions(
    posts: DataFrame,
    min_jaccard: float = 0.5,
    profile_size: int = PROFILE_SIZE,
    min_profile_size: int = 5,
) -> DataFrame:
    """Return all discussion pairs whose top keywords have a Jaccard similarity of at least `min_jaccard`.

    Identical profiles are deduplicated for the search, then expanded back to their discussions in the result.
    """
    discussions = keyword_profiles(posts, profile_size).filter(
        F.size("keywords") >= min_profile_size
    )
    discussions = materialize(discussions.withColumn("digest", keywords_digest()))
    representatives = materialize(
        discussions.groupBy("digest", "keywords").agg(F.min("original").alias("item"))
    )
    profiles = representatives.selectExpr("item", "keywords AS elements")
    members = lookup_join(
        discussions.drop("keywords"),
        representatives.drop("keywords"),
        ["digest"],
        rereadable=True,
    )
    members = materialize(members.drop("digest"))
    rule = OverlapRule(
        needed=lambda a, b: (a + b) * min_jaccard / (1 + min_jaccard),
        least=lambda a: a * min_jaccard,
    )
    candidates = materialize(
        find_candidates_within(profiles.withColumn("block", lit(0)), rule)
    )

    profile_pairs = lookup_join(candidates, profiles, ["item"], rereadable=True)
    profile_pairs = lookup_join(
        profile_pairs, profiles.toDF("other_item", "other_elements"), ["other_item"]
    )
    self_pairs = profiles.selectExpr(
        "*", "item AS other_item", "elements AS other_elements"
    )
    similar_pairs = materialize(
        profile_pairs.unionByName(self_pairs)
        .withColumn(
            "shared_keywords", expr("size(array_intersect(elements, other_elements))")
        )
        .withColumn(
            "overlap",
            expr(
                "shared_keywords / (size(elements) + size(other_elements) - shared_keywords)"
            ),
        )
        .filter(col("overlap") >= min_jaccard)
        .drop("elements", "other_elements")
    )

    left_members = lookup_join(members, similar_pairs, ["item"], rereadable=True)
    right_members = members.selectExpr("original AS other", "item AS other_item")
    return (
        salted_join(
            left_members,
            right_members,
            ["other_item"],
            rows_per_task=PAIRED_ROWS_PER_TASK,
        )
        .filter("item <> other_item OR original < other")
        .selectExpr(
            "least(original, other) AS original_a",
            "greatest(original, other) AS original_b",
            "shared_keywords",
            "overlap",
        )
    )
