import json
import random

from pyspark.sql.types import ArrayType, DataType, StructType

from hubbub.operators import messages
from hubbub.schemas import PAYLOAD_SCHEMA
from tests.samples import (
    MALFORMED_PAYLOADS,
    NESTED_QUOTE,
    QUOTE_FIELDS,
    TRUNCATED_FIELDS,
    links,
    reply,
)
from tests.support import at, create_feed_df, payload, get_physical_plan, rows_of


def collect_ordered_rows(df, *columns):
    return rows_of(df.orderBy("message_id").select(*columns))


def test_malformed_payloads_are_invalid_with_null_fields(spark):
    decoded_df = messages.extract_outer_fields(
        create_feed_df(spark, MALFORMED_PAYLOADS)
    )
    assert collect_ordered_rows(decoded_df, "valid", "id", "text") == len(
        MALFORMED_PAYLOADS
    ) * [(False, None, None)]


def test_accepts_whitespace_unknown_fields_and_duplicate_keys(spark):
    cases = {
        "{}": (None, None),
        ' \n{"other": [1, {"id": "x"}],\n "id": 9007199254740993}\r\n': (
            9007199254740993,
            None,
        ),
        '{"id": 1, "id": 2, "t\\u0065xt": "\\ud83d\\udd25"}': (2, "🔥"),
        '{"id": "x", "id": 2}': (2, None),
        '{"text": {"a": [1, true]}}': (None, '{"a":[1,true]}'),
    }
    decoded_df = messages.extract_outer_fields(create_feed_df(spark, cases))
    assert collect_ordered_rows(decoded_df, "valid", "id", "text") == [
        (True, *fields) for fields in cases.values()
    ]


def has_type(value, data_type: DataType) -> bool:
    if value is None or data_type.typeName() == "string":
        return True
    if isinstance(data_type, StructType):
        return isinstance(value, dict) and all(
            has_type(value.get(field.name), field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return isinstance(value, list) and all(
            has_type(element, data_type.elementType) for element in value
        )
    limit = {"long": 2**63, "integer": 2**31}.get(data_type.typeName())
    return (
        type(value) is int and -limit <= value < limit
        if limit
        else isinstance(value, bool)
    )


def generate_json_object(rng: random.Random, depth: int = 2) -> str:
    """Generate a JSON object with mixed value types, using a small key set to make duplicate keys likely."""
    keys = [
        "id",
        "id",
        "i\\u0064",
        "user",
        "verified",
        "followers_count",
        "urls",
        "quoted_status",
        "lang",
        "other",
    ]
    values = [
        "1",
        "2",
        "null",
        "null",
        "true",
        "1.0",
        "3000000000",
        '"3"',
        '"],\\"id\\":{"',
        "[]",
    ]
    if depth:
        values += [
            generate_json_object(rng, depth - 1),
            f"[{generate_json_object(rng, depth - 1)}]",
        ]
    return (
        "{"
        + " ,".join(
            f' "{key}" : {rng.choice(values)}' for key in rng.choices(keys, k=3)
        )
        + "}"
    )


def test_validation_matches_strict_json_parser(spark):
    rng = random.Random(0)
    schema = DataType.fromDDL(PAYLOAD_SCHEMA)
    payloads = [generate_json_object(rng) for _ in range(4000)]
    # Add deliberately corrupted copies.
    for text in payloads[:2000]:
        pos = rng.choice([0, len(text), rng.randrange(len(text))])
        payloads.append(
            text[:pos] + rng.choice([*',]}{"0', "]}", '],"x":[1', ",{}"]) + text[pos:]
        )

    def get_expected_row(text: str) -> tuple:
        try:
            post = json.loads(text)
        except ValueError:
            return False, None
        return (True, post.get("id")) if has_type(post, schema) else (False, None)

    expected = list(map(get_expected_row, payloads))
    assert sum(valid for valid, _ in expected) > 400
    assert (
        collect_ordered_rows(
            messages.extract_outer_fields(create_feed_df(spark, payloads)),
            "valid",
            "id",
        )
        == expected
    )


def test_timestamps_are_parsed_strictly(spark):
    cases = {
        "Wed Mar 10 12:00:00 +0100 2021": at(11),
        "Sun Mar 10 12:00:00 -0330 2021": at(15, 30),
        "Tue Mar 9 23:00:00 +0000 2021": at(-1),
        "Sat Apr 31 09:30:00 +0000 2021": None,
        "Wed Mar 10 24:00:00 +0000 2021": None,
        "Xyz Mar 10 12:00:00 +0000 2021": None,
        "Wed Mar 10 12:00:00 +0000 2021\n": None,
        "2021-03-10T12:00:00Z": None,
        None: None,
    }
    flattened_df = messages.flatten(
        create_feed_df(spark, [payload(created_at=text) for text in cases])
    )
    assert collect_ordered_rows(flattened_df, "created_at") == [
        (timestamp,) for timestamp in cases.values()
    ]


def test_each_interaction_kind_extracts_fields_from_correct_post(spark):
    without_quoted_post = payload(is_quote_status=True, retweeted_status=NESTED_QUOTE)
    cases = {
        reply(): ("reply", 1, "short", 100, None, "short"),
        reply(**TRUNCATED_FIELDS): ("reply", 1, "long", 100, None, "long"),
        reply(**TRUNCATED_FIELDS, **QUOTE_FIELDS): (
            "reply_quote",
            1,
            "long",
            100,
            200,
            'short: "quoted"',
        ),
        payload(**QUOTE_FIELDS, retweeted_status=NESTED_QUOTE): (
            "retweeted_quote",
            7,
            "inner",
            None,
            200,
            "quoted",
        ),
        without_quoted_post: ("retweeted_quote", 7, "inner", None, 200, "inner"),
        payload(**QUOTE_FIELDS): ("quote", 1, "short", None, 200, "quoted"),
        payload(retweeted_status={"id": 300, "text": "shared"}): (
            "retweet",
            1,
            "RT",
            None,
            300,
            "shared",
        ),
    }
    interactions_df = messages.extract_interactions(create_feed_df(spark, cases))
    assert collect_ordered_rows(
        interactions_df, "kind", "id", "text", "reply_to", "retweet_of", "keyword_text"
    ) == list(cases.values())


def test_first_matching_reject_reason_takes_precedence(spark):
    cases = {
        "{oops": "bad_json",
        payload(lang="ja"): "language",
        payload(): "not_interaction",
        json.dumps({"limit": {"track": 5}}): "not_interaction",
        reply(
            is_quote_status=True, quoted_status_id=200, created_at="junk"
        ): "missing_field",
        reply(user=None): "missing_field",
        reply(truncated=True): "missing_field",
        reply(created_at="junk"): "bad_time",
        reply(lang=None): None,
    }
    assert collect_ordered_rows(
        messages.classify(create_feed_df(spark, cases)), "reject_reason"
    ) == [(reason,) for reason in cases.values()]


def test_legacy_rules_reject_quotes_and_reactions_with_short_locations(spark):
    cases = {
        payload(**QUOTE_FIELDS, location="USA"): "legacy_quote",
        reply(location="Rome"): "legacy_short_location",
        reply(location=""): "legacy_short_location",
        reply(location="🔥🔥🔥🔥"): "legacy_short_location",
        reply(location="Rome "): None,
        reply(location=None): None,
        payload(location="USA", retweeted_status={"id": 300, "text": "shared"}): None,
    }
    classified_df = messages.apply_legacy_rules(
        messages.classify(create_feed_df(spark, cases))
    )
    assert collect_ordered_rows(classified_df, "reject_reason") == [
        (reason,) for reason in cases.values()
    ]


def test_extended_post_uses_only_extended_links(spark):
    base_post = {"id": 5, "entities": {"urls": links("B", "C")}, "urls": links("top")}
    quoted_posts = [
        base_post,
        base_post | {"extended_tweet": {"entities": {"urls": links("A")}}},
        base_post | {"extended_tweet": {}},
    ]
    links_df = messages.extract_links(
        create_feed_df(spark, [payload(quoted_status=post) for post in quoted_posts])
    )
    assert collect_ordered_rows(links_df, "quoted_link", "retweeted_id") == [
        ("B", None),
        ("A", None),
        (None, None),
    ]


def test_payload_is_parsed_once_with_downstream_filters(spark, tables):
    feed_df = spark.read.parquet(f"{tables}/feed_messages.parquet")
    plan = get_physical_plan(
        messages.extract_interactions(feed_df).filter(
            "kind = 'reply' AND location IS NOT NULL"
        )
    )
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan
