"""Detect and drop documents that contain benchmark passages, using the positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline

from hubbub.llm.documents import keyed_rows
from hubbub.llm.phrase_index import WINDOW_WORDS, build_index, search
from hubbub.operators.skew import broadcast_if_small
from hubbub.sources.folders import materialize, create_scratch_folder, scratch_scope

SLOP_WORDS = 2


def _count_covered_words(condition: str) -> Column:
    """Build an aggregate that counts the words covered by matches satisfying `condition`, counting overlaps once."""
    return expr(f"""
        aggregate(
            sort_array(collect_set(if({condition}, struct(start, end), NULL))),
            struct(0L AS words, 0L AS reach),
            (seen, next) -> struct(
                seen.words + greatest(next.end - greatest(next.start, seen.reach), 0) AS words,
                greatest(seen.reach, next.end) AS reach
            )
        ).words
    """)


def _build_temporary_index(docs: DataFrame) -> DataFrame:
    return build_index(docs, f"{create_scratch_folder(docs.sparkSession)}/index")


def summarize_matches(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate `search` results into one row per indexed document.

    ``n_hit`` is how many of the document's ``n_words`` are covered by exact matches, and ``item_ids`` lists the
    matched benchmark items. ``n_near`` and ``near_item_ids`` are the same but also include proximity matches.
    """
    match_stats = matches.groupBy("key").agg(
        _count_covered_words("exact").alias("n_hit"),
        expr("sort_array(collect_set(if(exact, item_id, NULL))) AS item_ids"),
        _count_covered_words("true").alias("n_near"),
        expr("sort_array(collect_set(item_id)) AS near_item_ids"),
    )
    return (
        index.select(inline("documents"))
        .join(materialize(match_stats), "key", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(n_near, 0) AS n_near",
            "coalesce(near_item_ids, array()) AS near_item_ids",
        )
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = SLOP_WORDS,
) -> DataFrame:
    """Index `docs`, search for the `benchmark` items ``(item_id, text)`` and aggregate with `summarize_matches`.

    Every row is evaluated on its full text, including rows with null or duplicate ids. Null and empty texts have no
    words. Items with a null id count toward matched words but are not listed. Other columns are ignored, an empty
    benchmark matches nothing, and an empty corpus returns no rows. For repeated searches, reuse an index from
    `build_index`.
    """
    with scratch_scope():
        index = _build_temporary_index(docs)
        return materialize(
            summarize_matches(index, search(index, benchmark, window_size, slop)),
            lasting=True,
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows that match any word window of `benchmark`, preserving all columns and duplicates in the rest.

    Edge cases are handled as in `measure_contamination`, so rows with null or empty text are kept.
    """
    with scratch_scope():
        contaminated_keys = materialize(
            search(_build_temporary_index(docs), benchmark, window_size, slop)
            .select("key")
            .distinct(),
            lasting=True,
        )
    return (
        keyed_rows(docs)
        .join(broadcast_if_small(contaminated_keys), "key", "anti")
        .select("row.*")
    )
