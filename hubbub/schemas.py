"""Schemas for the feed, its JSON payloads and the stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

# Languages supported by keyword extraction; posts in other languages are not stored.
LANGUAGES = ("de", "en", "es", "fr", "it", "pt", "el", "ru")

# Placeholder text stored in the posts table for a retweet with no added comment.
BARE_RETWEET_TEXT = "RT"

# Label used in reports for a missing language, country or day.
UNKNOWN = "unknown"

FEED_SCHEMA = "message_id BIGINT, received_at TIMESTAMP, payload STRING"

_URLS = "ARRAY<STRUCT<expanded_url: STRING>>"
COMMON_POST_FIELDS = {
    "id": "BIGINT",
    "text": "STRING",
    "lang": "STRING",
    "created_at": "STRING",
    "truncated": "BOOLEAN",
    "quoted_status_id": "BIGINT",
    "urls": _URLS,
    "entities": f"STRUCT<urls: {_URLS}>",
    "extended_tweet": f"STRUCT<full_text: STRING, entities: STRUCT<urls: {_URLS}>>",
}
_COMMON_POST_DDL = ", ".join(
    f"{name}: {type_}" for name, type_ in COMMON_POST_FIELDS.items()
)

# Posts can be nested to any depth, but only the first level of nesting is needed.
PAYLOAD_SCHEMA = f"""STRUCT<{_COMMON_POST_DDL},
    user: STRUCT<verified: BOOLEAN, followers_count: INT, location: STRING>,
    in_reply_to_status_id: BIGINT, is_quote_status: BOOLEAN,
    quoted_status: STRUCT<{_COMMON_POST_DDL}>, retweeted_status: STRUCT<{_COMMON_POST_DDL}>>"""

POSTS_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("text", StringType())
    .add("lang", StringType())
    .add("created_at", TimestampType())
    .add("user_verified", BooleanType())
    .add("user_followers", IntegerType())
    .add("reply_to", LongType())
    .add("retweet_of", LongType())
    .add("factchecked", BooleanType())
    .add("positive_score", DoubleType())
    .add("negative_score", DoubleType())
    .add("country", StringType())
    .add("keywords", ArrayType(StringType()))
)
POST_COLUMNS = tuple(POSTS_SCHEMA.names)


def as_ddl(schema: StructType) -> str:
    """Convert `schema` to a DDL string in which every column is nullable."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


POSTS_DDL = as_ddl(POSTS_SCHEMA)

METRICS_SCHEMA = """
    tweet_id BIGINT, earliest TIMESTAMP, latest TIMESTAMP, resonance BIGINT, resonance_adjusted DOUBLE,
    pos_re DOUBLE, neu_re DOUBLE, neg_re DOUBLE, bare_rts BIGINT, all_re DOUBLE, positivity DOUBLE,
    negativity DOUBLE, neutrality_abs DOUBLE, controversiality DOUBLE, controversiality_adjusted DOUBLE,
    countries STRING, countries_count BIGINT"""

TABLE_SCHEMAS = {
    "feed_messages": FEED_SCHEMA,
    "stored_posts": POSTS_DDL,
    "sentiment_labels": "post_id BIGINT, sentiment STRING",
    "address_points": "address_id BIGINT, address STRING, lat DOUBLE, lon DOUBLE, importance DOUBLE",
    "gazetteer": "token STRING, tier INT, code STRING",
    "places": "place_id BIGINT, lat DOUBLE, lon DOUBLE, code STRING",
    "stop_words": "word STRING, lang STRING",
    "word_tags": "word STRING, lang STRING, pos STRING",
    "sentiment_words": "word STRING, polarity INT",
    "factcheck_sites": "fragment STRING",
}


def check_posts_schema(schema: StructType) -> None:
    """Validate `schema` against the posts schema, raising a ValueError that lists all mismatched columns."""
    expected = {field.name: field.dataType.simpleString() for field in POSTS_SCHEMA}
    actual = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        f"{name}: expected {expected.get(name, 'no such column')}, found {actual.get(name, 'no such column')}"
        for name in {**expected, **actual}
        if expected.get(name) != actual.get(name)
    ]
    if mismatches:
        raise ValueError("not a posts table (" + "; ".join(mismatches) + ")")
