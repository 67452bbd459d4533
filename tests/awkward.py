"""Generate small input tables dominated by edge cases: nulls, ties, duplicates and boundary values.

All data is synthetic, including the deliberately malformed JSON and CSV.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import ms

_USERS = [None, 1, 78, 7, 7, 7, 7, 7, 7, -3, 2**53 + 1, *range(10, 22)]
_TAGS = [1, 1, 1, 2, 3, 147, 174, 20, 21, 22, 23, 9001]
_COUNTS = [None, -1, 0, 0, 1, 1, 2, 10, 11, 2000, 2001, 2**33]
_TEXTS = [
    None,
    "",
    "house",
    "House",
    "house ",
    'a, "b"\\',
    "x\ny",
    "x\r\ny",
    "NULL",
    "\u095b",
    "😀",
]
_DAYS = [
    "10-01",
    "10-03",
    "10-09",
    "10-28",
    "11-04",
    "11-21",
    "11-24",
    "11-26",
    "11-27",
    "11-30",
]
_OFFSETS_MS = [-1, 0, 0, 1, 1_800_000, 3_600_001, 5_400_000, 21_600_000, 50_000_000]
_MALFORMED_TAGS_JSON = [
    None,
    "",
    "[]",
    "{}",
    "null",
    "5",
    '["1"',
    "[1] x",
    "['1']",
    '[null,"x",[2],true,3]',
]
_MALFORMED_LIST_LITERALS = [
    None,
    "",
    "NULL",
    "[]",
    "[1 2]",
    "[None, 4]",
    "[1,]",
    "1",
    "skipped",
    "(2.9, -3)",
]
_METRICS = [
    "VIEW",
    "VIEW",
    "VIEW",
    "LIKE",
    "SHARE",
    "DOWNLOAD",
    "WATCH_LATER",
    "COMMENT",
]
_LIST_KEYS = {
    "VIEW": ["weeklyVideoView", "dailyVideoView"],
    "LIKE": ["weeklyVideoLike", "weeklyVideoShare"],
    "SHARE": ["dailyVideoShare"],
    "DOWNLOAD": ["weeklyVideoDownload"],
    "WATCH_LATER": ["weeklyVideoWatchLater"],
    "posts": ["list"],
    "followers": ["list"],
    "following": ["list"],
    "uninstalls": ["list"],
    "comments": ["list"],
}
_MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[1]",
    "<html>busy</html>",
    '{"data":null}',
    '{"data":{"list":{}}}',
    '{"data":{"list":"[1]"}}',
    '{"data":{"list":[]}}',
    '{"data":{"list":[{"id":10}]}}}',
    '{"data":{"list":[{"id":10}]}},"status":"ok"',
    '{"data":{"list":[{"id":10},{"i',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Return generated rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    posts = [
        (
            _random_video_id(rng, 150),
            choice(_USERS),
            _random_publish_ms(rng),
            _random_tags_json(rng),
        )
        + tuple(rng.choices(_COUNTS, k=4))
        + (_random_fetched_at(rng),)
        for _ in range(400)
    ]
    return {
        "posts": posts
        + [row[:-1] + (_random_fetched_at(rng),) for row in posts[:40]]
        + posts[:20],
        "video_metrics": [
            (
                _random_video_id(rng),
                choice(_METRICS),
                _random_publish_ms(rng),
                choice(_TEXTS),
                choice(_TEXTS),
            )
            + (_random_tag_array(rng), choice(_COUNTS))
            for _ in range(300)
        ],
        "daily_views": [
            (
                _random_video_id(rng),
                _random_publish_ms(rng),
                _random_tag_array(rng),
                choice(_COUNTS),
            )
            for _ in range(120)
        ],
        "interests": [
            (choice(["login", "anonymous", "guest"]), _random_list_literal(rng))
            for _ in range(30)
        ],
        "bot_accounts": [(None,), (78,), (10,), (10,), (11,), (999,)],
        "uninstalled_users": [(None,), (11,), (12,), (12,), (13,)],
        "user_names": [
            (user_id, choice(_TEXTS), choice(_TEXTS)) for user_id in [7, *range(10, 19)]
        ],
        "user_followers": [(choice(_USERS), choice(_COUNTS)) for _ in range(40)],
        "user_following": [(choice(_USERS), choice(_COUNTS[1:])) for _ in range(40)]
        + [(12, None)],
        "tag_names": [
            (tag, choice(_TEXTS)) for tag in (1, 2, 4, 20, 21, 22, 23, 24, 147)
        ],
        "api_responses": [_random_response(rng, index) for index in range(150)],
        "export_lines": [_random_export_line(rng, index) for index in range(120)],
    }


def _random_video_id(rng, n_ids=60):
    return rng.randrange(n_ids) or None


def _random_publish_ms(rng):
    if rng.random() < 0.08:
        return rng.choice([None, None, 0, -1, 1_543_190_400])
    return ms(f"2018-{rng.choice(_DAYS)}") + rng.choice(_OFFSETS_MS)


def _random_fetched_at(rng):
    day = datetime.fromisoformat(f"2018-{rng.choice(_DAYS)}")
    return day + timedelta(
        microseconds=rng.choice([-1, 0, 0, 1, 600_000_000, 5_400_000_000])
    )


def _random_tags(rng):
    return rng.choices(_TAGS, k=rng.randint(1, 4))


def _random_tag_array(rng):
    return rng.choice([None, [], [None, 1], *(_random_tags(rng) for _ in range(5))])


def _random_tags_json(rng):
    if rng.random() < 0.2:
        return rng.choice(_MALFORMED_TAGS_JSON)
    convert_tag = rng.choice([int, str, float, lambda tag: f"{tag}.7"])
    return json.dumps([convert_tag(tag) for tag in _random_tags(rng)])


def _random_list_literal(rng):
    if rng.random() < 0.3:
        return rng.choice(_MALFORMED_LIST_LITERALS)
    convert_tag = rng.choice([int, str, float])
    return str(rng.choice([list, tuple])(map(convert_tag, _random_tags(rng))))


def _random_record(rng, endpoint):
    count_fields = ["count", "viewCount", "likeCount", "shareCount", "commentCount"]
    record = {
        "videoId": _random_video_id(rng),
        "userId": rng.choice(_USERS),
        "id": rng.choice([None, 12, 13]),
        "publishDate": _random_publish_ms(rng),
        "title": rng.choice(_TEXTS),
        "channelName": rng.choice(_TEXTS),
        "tags": (
            _random_tags_json(rng) if endpoint == "posts" else _random_tag_array(rng)
        ),
        "extra": {"count": 5, "userId": 5},
        **{
            name: rng.choice(_COUNTS)
            for name in (*count_fields, "followers", "following")
        },
    }
    record[rng.choice(list(record))] = rng.choice(
        ["n/a", "12", 12, True, [1, "x", 2], {"a": 1}]
    )
    del record[rng.choice(list(record))]
    return record if rng.random() < 0.95 else rng.choice([None, 3, [record]])


def _random_response(rng, index):
    endpoint = rng.choice(list(_LIST_KEYS))
    records_by_key = {
        key: [_random_record(rng, endpoint) for _ in range(rng.randrange(9))]
        for key in _LIST_KEYS[endpoint]
    }
    json_options = {"indent": rng.choice([None, 2]), "ensure_ascii": rng.random() < 0.5}
    payload = json.dumps({"data": records_by_key}, **json_options)
    if rng.random() < 0.35:
        payload = rng.choice(_MALFORMED_PAYLOADS)
    return (1000 - index, endpoint, _random_fetched_at(rng), payload)


def _random_export_line(rng, index):
    kind = rng.choice(
        ["login_interests", "anonymous_interests", "user_names", "tag_names"]
    )
    folder = rng.choice(
        ["05-11-2018/", "2018-11-05/", "31-11-2018/", "5-11-2018/", "latest/", ""]
    )
    ids = [
        "7",
        "10",
        "011",
        "12",
        "500",
        "NULL",
        "",
        " 13",
        "-4",
        "1.0",
        "9" * 19,
        "५",
        '"14"',
    ]
    names = [
        "",
        "NULL",
        '""',
        "Asha",
        " padded ",
        '"a, b"',
        '"say ""hi"""',
        "back\\slash",
        "#1",
    ]
    if kind.endswith("interests"):
        fields = [
            f'"{_random_list_literal(rng) or ""}"',
            *rng.choices(names, k=rng.randrange(2)),
        ]
    else:
        fields = [rng.choice(ids), *rng.choices(names, k=rng.randrange(4))]
    return (
        index,
        kind,
        f"{folder}{rng.randrange(2)}.csv",
        rng.randint(1, 9),
        ",".join(fields),
    )
