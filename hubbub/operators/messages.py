"""Parse raw feed messages into flat interactions. Parsing is row-wise and supports batch and streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, explode, expr, lit, when

from hubbub.functions.payloads import (
    entity_links,
    first_link,
    full_text,
    top_level_links,
)
from hubbub.functions.posts import is_supported_language
from hubbub.functions.strict_json import parse_post
from hubbub.functions.times import parse_post_time
from hubbub.schemas import COMMON_POST_FIELDS, BARE_RETWEET_TEXT, LANGUAGES

INTERACTION_COLUMNS = (
    "kind",
    "id",
    "text",
    "lang",
    "created_at",
    "user_verified",
    "user_followers",
    "location",
    "reply_to",
    "retweet_of",
    "keyword_text",
)

# The legacy rules reject a reaction if its author's location has at most this many characters.
LEGACY_SHORT_LOCATION = 4

_AUTHOR_FIELDS = {
    "user_verified": "post.user.verified",
    "user_followers": "post.user.followers_count",
    "location": "post.user.location",
}

_KIND_EXPR = """CASE
    WHEN post IS NULL THEN NULL
    WHEN post.in_reply_to_status_id IS NOT NULL THEN if(post.is_quote_status, 'reply_quote', 'reply')
    WHEN post.retweeted_status IS NOT NULL THEN if(post.is_quote_status, 'retweeted_quote', 'retweet')
    WHEN post.is_quote_status THEN 'quote'
    ELSE 'standalone'
END"""

_OUTER_POST = ", ".join(f"post.{name}" for name in COMMON_POST_FIELDS)
_SOURCE_POST = (
    f"if(kind = 'retweeted_quote', post.retweeted_status, struct({_OUTER_POST}))"
)

_RETWEET_OF = """CASE kind
    WHEN 'reply' THEN NULL
    WHEN 'retweet' THEN post.retweeted_status.id
    ELSE source.quoted_status_id
END"""

_KEYWORD_TEXT = """CASE kind
    WHEN 'reply' THEN text
    WHEN 'retweet' THEN post.retweeted_status.text
    WHEN 'reply_quote' THEN concat(post.text, ': "', post.quoted_status.text, '"')
    ELSE coalesce(post.quoted_status.text, text)
END"""

_REJECT_REASON = f"""CASE
    WHEN post IS NULL THEN 'bad_json'
    WHEN post.lang NOT IN {LANGUAGES} THEN 'language'
    WHEN kind = 'standalone' THEN 'not_interaction'
    WHEN post.user IS NULL OR id IS NULL OR text IS NULL OR keyword_text IS NULL
        OR (retweet_of IS NULL AND kind <> 'reply') THEN 'missing_field'
    WHEN created_at IS NULL THEN 'bad_time'
END"""


def decode(feed: DataFrame) -> DataFrame:
    """Parse ``payload`` into a ``post`` struct; null unless it is a single JSON object with valid field types."""
    # The generator blocks predicate pushdown, which would otherwise re-parse the payload for every filter term.
    return feed.withColumn("post", explode(array(parse_post("payload"))))


def extract_outer_fields(feed: DataFrame) -> DataFrame:
    """Return a ``valid`` flag and the raw top-level post fields for each message."""
    return decode(feed).selectExpr(
        "message_id",
        "post IS NOT NULL AS valid",
        "post.id",
        "post.text",
        "post.lang",
        "post.created_at AS created_at_text",
        "post.user.followers_count AS user_followers",
        "post.user.location",
        "post.in_reply_to_status_id",
        "post.is_quote_status",
        "post.quoted_status_id",
        "post.retweeted_status.id AS retweeted_id",
    )


def flatten(feed: DataFrame) -> DataFrame:
    """Return top-level posts whose language is supported or null, with full text, event time and author fields."""
    posts = (
        decode(feed)
        .filter("post.id IS NOT NULL")
        .filter(coalesce(is_supported_language("post.lang"), lit(True)))
    )
    return posts.select(
        "message_id",
        "post.id",
        full_text(col("post")).alias("text"),
        "post.lang",
        parse_post_time(col("post.created_at")).alias("created_at"),
        *(col(field).alias(name) for name, field in _AUTHOR_FIELDS.items()),
    )


def classify(feed: DataFrame) -> DataFrame:
    """Decode each message and add the `INTERACTION_COLUMNS`, its link arrays and a ``reject_reason``.

    The reason is null for a valid interaction. A retweet of a quote is treated as the quote itself: it takes the
    quote's id, text and timestamp, but the retweeter's profile.
    """
    source = col("source")
    return (
        decode(feed)
        .withColumn("kind", expr(_KIND_EXPR))
        .withColumn("source", expr(_SOURCE_POST))
        .withColumns(
            {
                "id": source["id"],
                "text": when(expr("kind = 'retweet'"), BARE_RETWEET_TEXT).otherwise(
                    full_text(source)
                ),
                "lang": source["lang"],
                "created_at": parse_post_time(source["created_at"]),
                **{name: col(field) for name, field in _AUTHOR_FIELDS.items()},
                "reply_to": col("post.in_reply_to_status_id"),
                "retweet_of": expr(_RETWEET_OF),
                "top_level_links": top_level_links(source),
                "links": coalesce(top_level_links(source), entity_links(source)),
            }
        )
        .withColumn("keyword_text", expr(_KEYWORD_TEXT))
        .withColumn("reject_reason", expr(f"explode(array({_REJECT_REASON}))"))
        .drop("source")
    )


def legacy_reject_reason() -> Column:
    """Return the reason the legacy rules reject an otherwise valid interaction, or null if they accept it."""
    return expr(f"""CASE
            WHEN kind = 'quote' THEN 'legacy_quote'
            WHEN kind <> 'retweet' AND length(location) <= {LEGACY_SHORT_LOCATION} THEN 'legacy_short_location'
        END""")


def apply_legacy_rules(classified: DataFrame) -> DataFrame:
    """Apply the additional legacy rejection rules and restrict ``links`` to top-level links."""
    return classified.withColumns(
        {
            "reject_reason": coalesce("reject_reason", legacy_reject_reason()),
            "links": col("top_level_links"),
        }
    )


def accepted(classified: DataFrame) -> DataFrame:
    return classified.filter("reject_reason IS NULL")


def filter_rejected(classified: DataFrame) -> DataFrame:
    return classified.filter("reject_reason IS NOT NULL")


def select_outcomes(classified: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the quarantine columns. Only rejected messages keep their payload, so the result is cheap to persist."""
    payload_expr = "if(reject_reason IS NULL, NULL, payload) AS payload"
    return classified.selectExpr(
        "message_id", "received_at", payload_expr, "reject_reason", *extra_columns
    )


def extract_interactions(feed: DataFrame) -> DataFrame:
    """Return valid replies, quotes and retweets in one flat schema, without deduplicating redeliveries."""
    return accepted(classify(feed)).select(
        "message_id", *INTERACTION_COLUMNS, "links", "top_level_links"
    )


def extract_links(feed: DataFrame) -> DataFrame:
    """Return the nested post's id and first link for each message that quotes or retweets a post."""
    quotes_and_retweets = decode(feed).filter(
        "post.quoted_status IS NOT NULL OR post.retweeted_status IS NOT NULL"
    )
    columns = []
    for prefix in ("quoted", "retweeted"):
        nested = col(f"post.{prefix}_status")
        columns += [
            nested["id"].alias(f"{prefix}_id"),
            first_link(entity_links(nested)).alias(f"{prefix}_link"),
        ]
    return quotes_and_retweets.select("message_id", *columns)


def extract_nested_posts(feed: DataFrame) -> DataFrame:
    """Return one row per quoted (``slot`` 0) or retweeted (``slot`` 1) post nested in each message."""
    exploded = decode(feed).selectExpr(
        "message_id",
        "received_at",
        "posexplode(array(post.quoted_status, post.retweeted_status)) AS (slot, copy)",
    )
    nested = col("copy")
    return exploded.filter("copy.id IS NOT NULL").select(
        "message_id",
        "received_at",
        "slot",
        nested["id"].alias("post_id"),
        full_text(nested).alias("text"),
        "copy.lang",
        parse_post_time(nested["created_at"]).alias("created_at"),
        first_link(entity_links(nested)).alias("link"),
    )


def extract_profile_locations(feed: DataFrame) -> DataFrame:
    """Return ``location`` and ``received_at`` for every valid message with a non-null author location."""
    return (
        decode(feed)
        .select("post.user.location", "received_at")
        .filter("location IS NOT NULL")
    )


def count_messages_by_location(feed: DataFrame) -> DataFrame:
    """Count ``messages`` per distinct profile location."""
    return (
        extract_profile_locations(feed)
        .groupBy("location")
        .agg(count("*").alias("messages"))
    )
