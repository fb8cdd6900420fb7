"""Test named queries on a small synthetic dataset against hand-calculated results."""

from datetime import date

import pytest

from hubbub.cli import get_named_queries
from tests.samples import LOOKUP_TABLES, links, reply
from tests.support import assert_rows_equal, at, payload, post, write_tables

DAY_1 = date(2021, 3, 10)
DAY_2 = date(2021, 3, 11)
BOTH_KEYWORDS = ["tax", "vote"]

# Post 100 receives six reactions and a plain retweet on day 1, and one more reaction on day 2. Post 1, one of
# these reactions, receives two replies on day 2.
POSTS = [
    *2
    * [
        post(
            1,
            reply_to=100,
            created_at=at(0),
            positive_score=0.9,
            country="de",
            keywords=BOTH_KEYWORDS,
        )
    ],
    post(
        2,
        reply_to=100,
        created_at=at(0, 10),
        positive_score=0.8,
        country="de",
        keywords=BOTH_KEYWORDS,
    ),
    post(
        3,
        reply_to=100,
        created_at=at(0, 20),
        positive_score=0.1,
        country="de",
        keywords=BOTH_KEYWORDS,
        factchecked=True,
    ),
    post(
        4,
        reply_to=100,
        created_at=at(1),
        positive_score=0.2,
        country="fr",
        keywords=[*BOTH_KEYWORDS, "lie", "lie", None],
    ),
    post(
        5,
        retweet_of=100,
        created_at=at(1, 5),
        positive_score=0.5,
        country="fr",
        keywords=BOTH_KEYWORDS,
        lang="fr",
    ),
    post(
        6,
        reply_to=100,
        created_at=at(3),
        positive_score=0.3,
        country="fr",
        user_verified=True,
        user_followers=999,
    ),
    post(7, retweet_of=100, created_at=at(4), text="RT", keywords=["tax"]),
    post(8, reply_to=100, created_at=at(24), positive_score=0.7, keywords=None),
    post(9, reply_to=1, created_at=at(25), positive_score=0.65, user_followers=-1),
    post(10, reply_to=1, created_at=at(26), lang="xx"),
]
LABELS = [
    (1, "positive"),
    (2, "negative"),
    (3, "negative"),
    (4, "positive"),
    (4, "negative"),
    (5, "positive"),
]

FACT_CHECK_URL = "https://checks.example/a"
SHARED_POST = {
    "id": 200,
    "text": "shared",
    "entities": {"urls": links("https://WWW.Paper.example:80/story")},
}
PAYLOADS = [
    *2
    * [reply(id=1, location="Paris, Texas", entities={"urls": links(FACT_CHECK_URL)})],
    reply(
        id=2,
        location="Lyon",
        text="good",
        in_reply_to_status_id=200,
        urls=links("https://other.example", FACT_CHECK_URL),
    ),
    payload(
        "Far Rock",
        id=3,
        text="bad bad",
        is_quote_status=True,
        quoted_status_id=200,
        urls=links(FACT_CHECK_URL),
    ),
    *[
        payload(location, id=4, lang=None, retweeted_status=SHARED_POST)
        for location in ("The Moon", "the,  moon", "the,  moon")
    ],
]
GAZETTEER = [
    ("paris", 0, "fr"),
    ("texas", 0, "us"),
    ("lyon", 1, "fr"),
    ("rome", 1, "it"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    feed_rows = [(message_id, at(12), text) for message_id, text in enumerate(PAYLOADS)]
    example_tables = {
        "stored_posts": POSTS,
        "sentiment_labels": LABELS,
        "feed_messages": feed_rows,
        "gazetteer": GAZETTEER,
    }
    return write_tables(
        tmp_path_factory.mktemp("worked"), **LOOKUP_TABLES | example_tables
    )


def test_only_minority_sentiment_counts_as_against_majority(spark, tmp_path):
    scores = {1: 0.9, 2: 0.9, 3: 0.1, 4: 0.5}
    posts = [
        post(id, reply_to=100, positive_score=score, user_verified=id > 2 or None)
        for id, score in scores.items()
    ]
    result_df = get_named_queries()["audience_sentiment"](
        spark, write_tables(tmp_path, stored_posts=posts)
    )
    assert_rows_equal(
        result_df, [(False, 2, 2, 2, 0, 0, 0.9, 0), (True, 2, 2, 0, 1, 1, 0.3, 1)]
    )
