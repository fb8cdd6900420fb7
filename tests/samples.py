"""Hand-written test data. All posts, links and malformed payloads here are synthetic."""

import json

from tests.support import at, payload, post

LOOKUP_TABLES = {
    "gazetteer": [
        *[(token, 0, "de") for token in ("berlin", "germany", "🇩🇪")],
        *[(token, 0, "fr") for token in ("paris", "france")],
        *[(token, 0, "us") for token in ("texas", "usa", "or", "new york")],
        ("mexico", 0, "mx"),
        ("lyon", 1, "fr"),
        ("paris", 1, "us"),
    ],
    "address_points": [
        (1, "Old Harbour", 10.0, 179.9, 0.5),
        (2, "old,  HARBOUR", 50.0, 50.0, 0.5),
        (3, "Old Harbour", None, 3.0, 0.9),
        (4, "Old Harbour", 50.0, 50.0, None),
        (5, "Far Rock", -60.0, -120.0, 0.9),
        (6, "Far Rock", 10.0, 179.9, 0.1),
        (7, "abc", 10.0, 179.9, 0.1),
        (8, " , ", 10.0, 179.9, 0.1),
        (9, "Polar Camp", 90.0, 17.0, 0.1),
        (10, "Nowhere", 91.0, 0.0, 0.1),
        (11, "Not A Number", float("nan"), 0.0, 0.1),
    ],
    "places": [
        (2, 10.0, 180.0, "fj"),
        (1, 10.0, -180.0, "ws"),
        (3, 50.0, 50.1, "kz"),
        (5, 89.5, -100.0, "ca"),
        (4, 89.5, 60.0, None),
        (6, 90.2, 0.0, "xx"),
    ],
    "stop_words": [("the", "en"), ("die", "de"), ("o'clock", "en")],
    "word_tags": [
        ("work", "en", "VERB"),
        ("really", "en", "ADV"),
        ("die", "en", "VERB"),
        ("work", "de", "X"),
    ],
    "sentiment_words": [("good", 1), ("καλός", 1), ("bad", -1), ("isn't", -1)],
    "factcheck_sites": [("checks.example",), ("news.example/claims/",)],
}

VERIFIED_USER_FIELDS = {"user_verified": True}

# One discussion per rule of the metrics view; see `test_metrics` for the expected results.
GOLDEN_POSTS = [
    *2
    * [
        post(
            1,
            created_at=at(10),
            user_followers=100,
            reply_to=100,
            positive_score=0.9,
            country="us",
            **VERIFIED_USER_FIELDS,
        )
    ],
    post(
        2,
        created_at=at(10, 1),
        user_followers=1000,
        reply_to=100,
        positive_score=0.1,
        country="de",
    ),
    post(3, created_at=at(10, 2), retweet_of=100, positive_score=0.6, country="us"),
    post(
        4,
        created_at=at(10, 3),
        user_followers=0,
        reply_to=999,
        retweet_of=100,
        positive_score=0.4,
    ),
    *2
    * [
        post(
            5,
            text="RT",
            created_at=at(10, 4),
            user_followers=10_000,
            retweet_of=100,
            country="fr",
            **VERIFIED_USER_FIELDS,
        )
    ],
    post(6, created_at=at(11), user_followers=1, reply_to=200, positive_score=0.8),
    post(7, text="RT", created_at=at(12), retweet_of=300, country="us"),
    post(8, created_at=at(13), user_followers=None, reply_to=400),
    post(9, created_at=at(13, 1), reply_to=400, positive_score=0.7, country="gb"),
    post(10, created_at=at(14), retweet_of=500, positive_score=0.2, country="es"),
    post(
        10,
        created_at=at(14),
        user_followers=100,
        retweet_of=500,
        positive_score=0.2,
        country="es",
    ),
    post(
        11,
        text="RT",
        created_at=at(14, 1),
        reply_to=999,
        retweet_of=500,
        positive_score=0.95,
        country="es",
    ),
    post(12, created_at=at(15), reply_to=600, positive_score=0.9, country="it"),
    post(12, created_at=at(15), reply_to=600, positive_score=0.1, country="it"),
    post(
        13,
        text=None,
        created_at=at(16),
        retweet_of=700,
        positive_score=0.9,
        country="us",
    ),
    post(14, created_at=at(17), positive_score=0.9, country="us"),
]

# Distinct lists that would collide under a naive comparison or hash.
AMBIGUOUS_KEYWORD_LISTS = [
    *(None, [], [None], [""], ["null"]),
    *(["a"], ["a", None], [None, "a"], ["a", "b"], ["b", "a"], ["a b"]),
]

EDGE_CASE_POSTS = [
    *GOLDEN_POSTS,
    *[
        post(20, reply_to=800, positive_score=0.9, keywords=keywords)
        for keywords in AMBIGUOUS_KEYWORD_LISTS
    ],
    *[
        post(
            21, reply_to=800, positive_score=0.1, factchecked=flag, keywords=["a", "a"]
        )
        for flag in (True, False, None)
    ],
    *[
        post(None, reply_to=800, positive_score=score, country="")
        for score in (0.0, 1.0, 0.9, 0.9)
    ],
    *[
        post(22 + n, reply_to=900, created_at=at(minutes=30 * n, seconds=n // 3 * 1e-6))
        for n in range(5)
    ],
    post(30, reply_to=30),
    post(31, reply_to=32),
    post(32, retweet_of=31),
    post(
        33,
        reply_to=31,
        created_at=None,
        user_followers=-5,
        user_verified=None,
        lang=None,
    ),
    post(34, reply_to=1, text="Good, GOOD_bad ΚΑΛΌΣ", user_followers=2**31 - 1),
    post(
        35,
        reply_to=1,
        text="🔥" * 500,
        lang="🔥" * 10,
        country="",
        keywords=['"', "\\", "🔥", "￿"],
    ),
    post(36, reply_to=1, text="x" * 501, lang="x" * 11),
    post(37, reply_to=1, text="", country="x" * 11),
    post(38, retweet_of=1, text="RT "),
    {"id": None},
    {"id": None},
]

# Deliberately corrupted payloads.
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "17",
    '"text"',
    "[]",
    f"[{payload()}]",
    "{oops",
    payload()[:-1],
    payload() + " trailing",
    payload() + payload(),
    payload() + "," + payload(),
    payload() + "]}",
    "{'id': 1}",
    '{"id":1}],"x":[1',
    '{"id":1}],"complete":true} junk',
    '],"posts":[{"id":9}',
    '{"id":1},{"id":2}]} junk',
    payload(id="1"),
    payload(id=1.5),
    payload(id=2**63),
    payload(truncated="yes"),
    payload(user="nobody"),
    payload(user={"followers_count": 2**31}),
    payload(urls=["https://checks.example"]),
    payload(quoted_status={"entities": {"urls": {}}}),
]


def links(*urls: str | None) -> list[dict]:
    return [{"expanded_url": url} for url in urls]


def reply(**changes) -> str:
    return payload(**{"in_reply_to_status_id": 100} | changes)


QUOTE_FIELDS = {
    "is_quote_status": True,
    "quoted_status_id": 200,
    "quoted_status": {"id": 200, "text": "quoted"},
}
TRUNCATED_FIELDS = {"truncated": True, "extended_tweet": {"full_text": "long"}}
NESTED_QUOTE = {
    "id": 7,
    "text": "inner",
    "lang": "ja",
    "created_at": "Tue Mar 9 08:00:00 +0000 2021",
    "quoted_status_id": 200,
}

LOCATIONS = [
    *(
        "Paris, Texas",
        "Lyon, USA",
        "Lyon",
        "New Mexico",
        "here or there",
        "🇩🇪",
        "Paris,France",
        "new york",
        "BERLIN",
    ),
    *(
        "Old Harbour",
        "old harbour,",
        "Far Rock",
        "Polar Camp",
        "abc",
        "abc ",
        "",
        " ,, ",
        "Berlni",
        "Germnay",
        None,
    ),
]

EDGE_CASE_PAYLOADS = [
    *MALFORMED_PAYLOADS,
    "{}",
    json.dumps({"corrupt": "x", "posts": 1, "complete": False}),
    json.dumps(json.loads(reply()), indent=1),
    *[reply(id=100 + i, location=location) for i, location in enumerate(LOCATIONS)],
    *[
        reply(lang=lang, text="The work really is GOOD, die x")
        for lang in ("en", "de", "EN", None)
    ],
    reply(text=""),
    reply(text="ΚΑΛΌΣ İyi café good_bad\nbad", lang="el"),
    reply(user={}),
    reply(user=None),
    reply(truncated=True),
    reply(created_at="Sat Apr 31 09:30:00 +0000 2021"),
    reply(**QUOTE_FIELDS, **TRUNCATED_FIELDS),
    reply(urls=[], entities={"urls": links("https://checks.example")}),
    reply(urls=[None, *links("https://checks.example")]),
    reply(entities={"urls": links("https://news.example/claims/?from=checks.example")}),
    payload(is_quote_status=True, retweeted_status=NESTED_QUOTE),
    payload(
        **QUOTE_FIELDS, retweeted_status={"id": 200, "text": "same id in both slots"}
    ),
    *[
        payload(
            retweeted_status={
                "id": 300,
                "text": "shared",
                "entities": {"urls": links(url)},
            }
        )
        for url in (
            "HTTPS://WWW.News.example:80/a",
            "http://www.www.example?x",
            "http://www./",
            "news.example",
            None,
        )
    ],
]

EDGE_CASE_ROWS = {
    **LOOKUP_TABLES,
    **{
        name: 2 * rows
        for name, rows in LOOKUP_TABLES.items()
        if name != "address_points"
    },
    "stored_posts": EDGE_CASE_POSTS,
    "feed_messages": [
        (-1 - i, at(11, i // 3), text) for i, text in enumerate(EDGE_CASE_PAYLOADS)
    ],
    "sentiment_labels": [
        *((1, "positive"), (12, "negative")),
        *((2, "positive"), (2, "negative"), (3, "Positive"), (4, None)),
    ],
}
