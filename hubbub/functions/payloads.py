"""Extract text and links from a parsed post, whether top-level or nested in a message."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, lower, nullif, regexp_extract, when


def full_text(post: Column) -> Column:
    """Return the post's full text, which is in ``extended_tweet`` if the post is truncated."""
    return when(post["truncated"], post["extended_tweet"]["full_text"]).otherwise(
        post["text"]
    )


def entity_links(post: Column) -> Column:
    """Return the URLs in a post's entities. If ``extended_tweet`` is present, use only its list, even if empty."""
    extended = post["extended_tweet"]
    entities = when(extended.isNotNull(), extended["entities"]).otherwise(
        post["entities"]
    )
    return entities["urls"]["expanded_url"]


def top_level_links(post: Column) -> Column:
    """Return the URLs that some producers put at the top level of a post, or null if the list is missing."""
    return post["urls"]["expanded_url"]


def first_link(links: Column | str) -> Column:
    return get(links, 0)


def link_host(link: Column | str) -> Column:
    """Return the lowercase host of an HTTP(S) URL with one leading ``www.`` stripped, or null if there is no host."""
    host = regexp_extract(lower(link), r"\Ahttps?://(?:www\.)?([^/?#:]*)", 1)
    return nullif(host, lit(""))
