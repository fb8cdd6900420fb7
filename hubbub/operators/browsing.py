"""Client queries over the metrics view and the posts table: filtering, pagination and keyword search."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    arrays_overlap,
    col,
    desc,
    lit,
    row_number,
    sort_array,
)

from hubbub.operators.reactions import explode_keywords
from hubbub.operators.skew import add_global_row_number

# Pages ending at or before this row number use a per-partition top-N. Deeper pages require a distributed sort.
SHALLOW_ROWS = 10_000


def browse(
    df: DataFrame,
    order: Sequence[Column | str],
    where: Column | str = "true",
    columns: Sequence[str] | None = None,
    offset: int = 0,
    page_size: int = 50,
) -> DataFrame:
    """Return one page of the rows matching `where`, each with its ``row_no`` and the ``total`` count across all pages.

    `order` should end in a unique column so that consecutive pages neither overlap nor skip rows. Scans `df`
    twice, once for the count and once for the page.
    """
    if offset < 0 or page_size < 0:
        raise ValueError("offset and page size must not be negative")
    filtered_df = df.filter(where)
    page_end = offset + page_size
    if page_end <= SHALLOW_ROWS:
        top_n_df = filtered_df.orderBy(*order).limit(page_end)
        numbered_df = top_n_df.withColumn(
            "row_no", row_number().over(Window.orderBy(*order)).cast("bigint")
        )
    else:
        numbered_df = add_global_row_number(filtered_df, order, "row_no")
    total = filtered_df.agg(F.count("*")).scalar().alias("total")
    return numbered_df.filter(col("row_no").between(offset + 1, page_end)).select(
        "row_no", *(columns or df.columns), total
    )


def get_top_keywords(posts: DataFrame, count: int = 10) -> list[str]:
    """Return the `count` keywords that appear in the most rows, for use as search suggestions."""
    ranked_df = (
        explode_keywords(posts.select("keywords"))
        .groupBy("keyword")
        .count()
        .orderBy(desc("count"), "keyword")
    )
    return [row.keyword for row in ranked_df.take(count)]


def search_posts(
    posts: DataFrame,
    terms: Sequence[str],
    factchecked: bool | None = None,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the posts that have any of `terms` as a keyword and pass the given filters, with the ``matched`` terms."""
    if factchecked is not None:
        posts = posts.filter(col("factchecked") == factchecked)
    if languages is not None:
        posts = posts.filter(col("lang").isin(*languages))
    search_terms = array(*map(lit, terms)).cast("array<string>")
    matched_terms = array_join(
        sort_array(array_intersect("keywords", search_terms)), " "
    )
    return posts.filter(arrays_overlap("keywords", search_terms)).withColumn(
        "matched", matched_terms
    )
