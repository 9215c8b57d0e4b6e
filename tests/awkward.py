"""A small edge-case dataset. All reviews and corrupt lines are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_dataset

STOP_WORDS = ["The", "and", "WAS", "not", "wasn't", "t"]
SENTIMENT_WORDS = {1: "awful", 2: "bland", 3: "okay", 4: "tasty", 5: "superb"}
FILLER_WORDS = [
    "soup",
    "Bread",
    "the",
    "and",
    "was",
    "café",
    "wasn't",
    "no_1",
    "42",
    "STAFF",
    "😋",
]
SEPARATORS = [
    " ",
    " ",
    " ",
    "  ",
    "\t",
    "\n",
    "\u00a0",
    "\u2028",
    "\u200b",
    "\x1f",
    "\u3000",
    ", ",
]

EDGE_CASE_IDS = [None, "", "HOT", "é", "😋", "\uffee"]
EDGE_CASE_STARS = [None, math.nan, 0.0, -0.5, -1.0, 2.9, 4.7, 10.0, 3e9, -3e9]
EDGE_CASE_VOTES = [None, -1, 2**31 - 1, 2**31, -(2**31) - 1, 2**40]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \u00a0\t",
    "the AND was",
    "!!!",
    "long " * 3000,
    'a "quoted" \\ word',
]
EDGE_CASE_DATES = [
    None,
    "",
    "2019",
    "2019-3-4",
    "2019-3-4 10:00",
    " 2019-03-04",
    "2019-02-29 10:00:00",
    "2020-02-29",
    "2019-12-31T23:59:59",
    "2019-12-31junk",
    "2018-13-01 09:00:00",
    "0000-00-00 00:00:00",
    "07/04/2016 18:30",
    "1500-06-15",
]
EDGE_CASE_LINES = [
    "",
    " \t ",
    "{}",
    "null",
    "17",
    '"text"',
    "review_id,text,stars",
    '{"review_id":"cut","stars":4,"text":"cut of',
    '[{"stars":4,"text":"in an array"}]',
    '{"stars":4,"text":"trailing"} junk',
    '{"stars":4,"text":"one"}{"stars":2,"text":"two"}',
    '{"stars":4,"text":"one"},{"stars":2,"text":"two"}',
    "{'stars':4,'text':'single quotes'}",
    '  {"stars":4,"text":"padded"}\t',
    '{"Stars":4,"text":"wrong case"}',
    '{"stars":"4","text":"quoted number"}',
    '{"stars":"NaN","text":"quoted NaN"}',
    '{"stars":true,"text":"boolean"}',
    '{"stars":{"text":"nested"},"text":"object"}',
    '{"reply":{"stars":1,"text":"nested only"}}',
    '{"stars":4,"text":12,"review_id":7,"user_id":true,"business_id":["b",1]}',
    '{"useful":1.0,"funny":1e2,"cool":"3","stars":3e0,"text":"mistyped votes"}',
    '{"useful":9223372036854775808,"funny":9223372036854775807,"stars":2,"text":"huge votes"}',
    '{"stars":5,"text":"caf\\u00e9 \\ud83d\\ude0b","photos":[],"tip":1,"seen":null,"":false}',
    '{"stars":5,"text":"more keys","photos":["a"],"tip":0.5,"a.b":1}',
]
FILE_NAMES = [
    "a.json",
    "A.json",
    "007",
    "_under.json",
    "two words+%20=.json",
    "café.json",
    "",
]


def write_edge_case_dataset(output_dir: Path) -> str:
    """Write about 600 skewed reviews: one user, one business and one duplicated row each make up a third."""
    rng = random.Random(7)
    reviews = [_random_review(rng, f"r{i}") for i in range(400)]
    reviews += [{**row, "stars": 2.0} for row in reviews[:10]]
    duplicate_review = {
        **_random_review(rng, "copied"),
        "stars": 4.0,
        "text": "Tasty soup",
        "date": "2019-05-05",
    }
    reviews += [duplicate_review] * 200
    rng.shuffle(reviews)

    arrivals = []
    for arrival_id in rng.sample(range(1000), 150):
        review_id = rng.choice(
            [f"r{rng.randrange(400)}", f"n{rng.randrange(60)}", "copied"]
        )
        arrived_at = datetime(2020, 3, 1) + timedelta(hours=36 * rng.randrange(12))
        row = {
            **_random_review(rng, review_id),
            "arrival_id": arrival_id,
            "arrived_at": arrived_at,
        }
        if rng.random() < 0.5:
            row["date"] = str(arrived_at - timedelta(days=rng.choice([-1, 0, 1, 7, 8])))
        if rng.random() < 0.2:
            row["user_id"] = f"newcomer{rng.randrange(8)}"
        arrivals.append(row)

    lines = [
        _to_json_line(rng, _random_review(rng, f"f{i}")) for i in range(200)
    ] + 2 * EDGE_CASE_LINES
    return write_dataset(
        output_dir,
        reviews=reviews,
        review_arrivals=arrivals,
        review_lines=[(rng.choice(FILE_NAMES), line) for line in lines],
        stop_words=[(word,) for word in STOP_WORDS],
    )


def _random_review(rng: random.Random, review_id: str) -> dict:
    def maybe_edge_case(value: object, edge_cases: list) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.12 else value

    def skewed_id(prefix: str, cardinality: int) -> str | None:
        return maybe_edge_case(
            "hot" if rng.random() < 0.35 else f"{prefix}{rng.randrange(cardinality)}",
            EDGE_CASE_IDS,
        )

    stars = rng.choice([1, 2, 3, 4, 5, 5, 5])
    words = [
        SENTIMENT_WORDS[stars],
        *rng.choices(FILLER_WORDS, k=rng.randrange(12)),
        f"dish{rng.randrange(70)}",
    ]
    date = datetime(2018, 10, 1) + timedelta(
        days=5 * rng.randrange(100), hours=rng.randrange(24)
    )
    return {
        "review_id": maybe_edge_case(review_id, EDGE_CASE_IDS),
        "user_id": skewed_id("u", 90),
        "business_id": skewed_id("b", 25),
        "stars": maybe_edge_case(float(stars), EDGE_CASE_STARS),
        **{
            vote: maybe_edge_case(int(rng.expovariate(0.3)), EDGE_CASE_VOTES)
            for vote in ("useful", "funny")
        },
        "cool": int(rng.expovariate(0.1)),
        "text": maybe_edge_case(
            "".join(word + rng.choice(SEPARATORS) for word in words), EDGE_CASE_TEXTS
        ),
        "date": maybe_edge_case(str(date), EDGE_CASE_DATES),
    }


def _to_json_line(rng: random.Random, row: dict) -> str:
    fields = [(key, value) for key, value in row.items() if value == value]
    rng.shuffle(fields)
    return json.dumps(dict(fields), ensure_ascii=rng.random() < 0.5)
