"""Small edge-case tables for tests. All data is synthetic, and much of it is deliberately malformed."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_tables

NAN, INF = math.nan, math.inf
HUGE_ID = 2**62 + 1
SCHEDULED_BATCH_ID = "scheduled__2024-03-31T00:00:00+00:00"
BATCHES = {
    "0042": "2024-03-29 10:00:00",
    "42": "2024-03-30 10:00:00",
    "it's/a=b %20": "2024-03-30 10:00:00",
    "": "2024-03-30 23:59:59.999999",
    SCHEDULED_BATCH_ID: "2024-03-31 02:30:00",
}

TITLES = [
    *[
        None,
        "",
        " ",
        " padded ",
        "NULL",
        "0451",
        "#1",
        "a",
        "B",
        "～",
        "\U0001f3ac",
        "é",
        "é",
    ],
    *[
        '"',
        'say "hi", then\\',
        "two\nlines",
        "cr\rlf\r\n",
        "\\N",
        "nul\x00",
        "long " * 3000,
    ],
]
DATES = [
    *[
        None,
        "",
        "2001",
        "2001-02",
        "2001-2-3",
        " 2001-02-03",
        "2001-02-03\n",
        "2001-02-03T00",
        "2001-02-30",
    ],
    *[
        "1900-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "٢٠٠١-02-03",
    ],
    *[
        "2000-02-29",
        "2000-03-15",
        "2001-02-03",
        "2001-07-31",
        "2002-01-01",
        "2020-01-01",
        "2021-06-06",
    ]
    * 2,
]
MONEY = [
    None,
    0,
    -5,
    1000,
    1001,
    2002,
    32_000,
    1_000_000,
    47_000_000,
    10**12 - 1,
    10**12,
    2**62,
]
POPULARITY = [
    None,
    NAN,
    INF,
    -INF,
    -3.0,
    0.0,
    0.00005,
    1.23455,
    2.5,
    7.25,
    30.0,
    999_999.99994,
    999_999.99995,
]
GENRE_LISTS = [
    *[
        None,
        "",
        "|",
        " | ",
        "Drama",
        "Drama|Drama",
        " Drama |drama||Noir",
        "Noir\t| Noir",
        "a,b|(none)|all",
    ],
    *["～|\U0001f3ac", "x" * 51, "\U0001f3ac" * 50, "Farce|Noir", "Farce"],
]
RATINGS = [
    None,
    NAN,
    INF,
    -1.0,
    0.0,
    3.75,
    10.0,
    99.0,
    *[half_stars / 2 for half_stars in range(1, 11)] * 3,
]

MOVIE_LINES = [
    None,
    "",
    " ",
    "movie_id,title,release_date,runtime,budget,revenue,popularity,original_language,genres",
    "MOVIE_ID,title,release_date,runtime,budget,revenue,popularity,original_language,genres",
    "1,Plain,2001-02-03,90,5000,9000,1.5,en,Drama",
    '"2","Say ""hi"", \\",x,"007",-0,"",-1.50,"""",a|b',
    "3, padded ,, 90,9223372036854775807,9223372036854775808,1.,en,",
    '4,"two\nlines",\n,2147483648,+5,1e3,.5,,\n',
    ",,,,,,,,",
    ",,,,,,,",
    ",,,,,,,,,",
    '5,"open,2001-02-03,90,1,1,1,en,Drama',
    '6,in"side,2001-02-03,90,1,1,1,en,Drama',
    '7,"closed"early,2001-02-03,90,1,1,1,en,Drama',
    '8,"' + 'a ""long"", title ' * 5000 + '",,90\n,١,1.0,NaN,en,Drama',
]
RATING_LINES = [
    *[
        None,
        "",
        "movie_id,user_id,rating",
        "1,2,3.5",
        "1,2,3.5",
        '"1","2","-7"',
        ",,",
        '"","",""',
        "1,2",
    ],
    *[
        "1,2,3,4",
        "1;2;3",
        '1,"2,3',
        '1,2,"3,5"',
        "1, 2,NaN",
        "-9223372036854775808,x,4.0\n",
        "1,2,4d",
    ],
]
SINGLE_MONTH_RESPONSE = '{"observations":[{"date":"2001-01-01","value":"1.5"}]}'
CPI_RESPONSES = [
    *[
        None,
        "",
        "null",
        "<html>",
        "{}",
        '{"observations":[]}',
        '{"observations":null}',
        '{"observations":"[]"}',
    ],
    *[
        SINGLE_MONTH_RESPONSE,
        f" \n{SINGLE_MONTH_RESPONSE}\n",
        SINGLE_MONTH_RESPONSE[:-1],
        f"{SINGLE_MONTH_RESPONSE} x",
        SINGLE_MONTH_RESPONSE * 2,
        f"{SINGLE_MONTH_RESPONSE},{SINGLE_MONTH_RESPONSE}",
    ],
    *[
        f"[{SINGLE_MONTH_RESPONSE}]",
        f"{SINGLE_MONTH_RESPONSE}]",
        SINGLE_MONTH_RESPONSE.replace('"', "'"),
        SINGLE_MONTH_RESPONSE.replace("obs", "Obs"),
    ],
    '{"observations":{"date":"2001-01-01","value":"1.5"}}',
    '{"count":"many","observations":[{"value":"2.5","extra":{"date":1},"date":"2001-01-31"}],"more":[1]}',
    """{"observations": [1, null, "x", [], {}, {"date": 20010101, "value": "1"}, {"date": "2001", "value": "1"},
        {"date": ["2001-01-01"], "value": "1"}, {"date": "2001-02-01", "value": "."},
        {"date": "2001-02-01", "value": true}, {"date": "2001-02-01", "value": " 1"},
        {"date": "2001-02-01", "value": "1e3"}, {"date": "2001-02-01", "value": [1]},
        {"date": "2001-03-01", "value": 12345678.5}, {"date": "2001-04", "value": -7},
        {"date": "a,\\"b\\"\\n c d", "value": "007.10"}, {"date": "2001-04-02", "value": "8"},
        {"date": "2001-04-03", "value": "9\\n"}]}""",
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write tables of randomly combined edge cases. Only surrogate keys are unique; foreign keys may be orphaned."""
    rng = random.Random(seed)
    choice = rng.choice
    movie_ids = [-1, 0, HUGE_ID, *range(1, 70)]
    months = [
        f"{year}-{month:02d}" for year in (2000, 2001, 2002) for month in range(1, 13)
    ]

    def make_movie() -> tuple:
        return (
            choice([None, *movie_ids]),
            choice(TITLES),
            choice(DATES),
            choice([None, -1, 0, 1, 90, 600, 601]),
            choice(MONEY),
            choice(MONEY),
            choice(POPULARITY),
            choice([None, "", "en", "x" * 11, "\U0001f3ac" * 10]),
            choice(GENRE_LISTS),
        )

    def make_vote() -> tuple:
        received_on = date(2024, 1, 20) + timedelta(days=10 * rng.randrange(8))
        rated_at = datetime(2024, 1, 31, 23, 59, 59, 999_999) + timedelta(
            days=13 * rng.randrange(5)
        )
        return (
            choice([None, 999, *[7] * 30, *movie_ids[:-10]]),
            choice([None, HUGE_ID, *range(12)]),
            choice(RATINGS),
            choice(
                [
                    None,
                    datetime(2024, 3, 31, 2, 30),
                    datetime(1500, 1, 1),
                    *[rated_at] * 6,
                ]
            ),
            received_on,
        )

    def make_dim_movie(key: int) -> tuple:
        return (
            key,
            choice([*movie_ids[:50], *range(100, 110)]),
            choice(TITLES),
            choice([None, "", "en", "x" * 11]),
            choice([None, 90]),
            choice([None, "2001-02-03"]),
            choice([None, "1001.00"]),
            choice([None, "2002.00"]),
            choice([None, "0", "1.2346", "2.5", "999999.9999"]),
            "2024-01-01 00:00:00",
        )

    def make_fact(key: int) -> tuple:
        batch_id = choice(list(BATCHES))
        return (
            key,
            choice([*range(1, 90, 2), 4, 130, *[9] * 15]),
            choice([None, 99, *range(1, 9)]),
            choice([None, None, 99, *range(1, 7)]),
            choice([None, "-0.001", "0", "2.5", "3.333", "4.125", "5", "5.001"]),
            choice([None, 0, -1, 1, 5, 5, 2**40]),
            choice(
                [
                    None,
                    "0",
                    "-10.01",
                    "0.01",
                    "5000",
                    "5000",
                    "123456.78",
                    "999999999999.99",
                ]
            ),
            choice([None, "0", "-1", "5000", "999999.99", "1000000", "10000000"]),
            choice([None, "1.5"]),
            choice([None, -1, 3, *[0, 1, 2] * 3]),
            batch_id,
            choice([BATCHES[batch_id]] * 9 + ["2024-03-01 00:00:00"]),
        )

    def make_log_entry(key: int) -> tuple:
        return (
            key,
            choice(["manual", "2024-04-01", "～", "\U0001f3ac", SCHEDULED_BATCH_ID]),
            datetime(2024, 3, 31, rng.randrange(6), 30),
            choice(["cpi_coverage", "duplicate_movie_ids"]),
            choice(["PASS", "PASS", "WARN", "FAIL", "fail"]),
            choice([None, "seen"]),
        )

    raw_movies = [make_movie() for _ in range(130)]
    # Add rows that share their leading columns, so that each column in turn is the deduplication tie-breaker.
    raw_movies += [
        row[: 2 + i % 8] + make_movie()[2 + i % 8 :] for i, row in enumerate(raw_movies)
    ]
    updates = [
        (update_id, date(2024, 4, 2 + rng.randrange(3)), *make_movie())
        for update_id in range(90)
    ]
    votes = [make_vote() for _ in range(700)]
    duplicate_votes = [(*vote[:4], date(2024, 3, 30)) for vote in votes[:60]]
    cpi_outliers = {
        "2000-02": 0.0,
        "2000-04": NAN,
        "2000-05": INF,
        "2000-06": 1e7,
        "2000-07": 0.01,
        "2000-08": -5.0,
    }
    cpi_rows = [
        (month, cpi_outliers.get(month, 100.0005 + i))
        for i, month in enumerate(months)
        if i != 9
    ]
    feed_payloads = [
        ("movies", MOVIE_LINES),
        ("ratings", RATING_LINES),
        ("CPI", [SINGLE_MONTH_RESPONSE]),
        ("cpi", CPI_RESPONSES),
    ]
    feed_records = [
        (feed, payload) for feed, payloads in feed_payloads for payload in payloads
    ]
    dim_date_months = [
        "2001-02",
        "2000-03",
        "2001-02",
        "2002-01",
        "2002-12",
        "1999-12",
        "2004-01",
        "2001-08",
    ]

    return write_tables(
        output_dir,
        raw_movies=rng.sample(raw_movies, len(raw_movies)),
        raw_ratings=[*votes, *duplicate_votes, (998, 1, None, None, "2024-03-30")],
        raw_cpi=rng.sample(cpi_rows, len(cpi_rows))
        + [("2001-13", 5.0), ("2002-13", 6.0), ("later", 7.0)],
        movie_updates=updates + updates[:10],
        raw_feed=[
            (
                i,
                feed,
                f"{feed}.txt",
                datetime(2024, 4, 5 if i + 3 > len(feed_records) else 2 + i % 3),
                payload,
            )
            for i, (feed, payload) in enumerate(feed_records)
        ],
        dim_movie=[make_dim_movie(key) for key in range(1, 120, 2)],
        dim_genre=[
            (2, "Drama"),
            (3, "drama"),
            (5, "Noir\t"),
            (7, "Unused"),
            (8, "(none)"),
            (9, "all"),
        ],
        dim_movie_genre=sorted(
            {
                (choice([*range(1, 120, 2), 4, 125]), choice([2, 2, 3, 5, 8, 9, 6]))
                for _ in range(110)
            }
        ),
        dim_date=[
            (
                key,
                f"{month}-01",
                int(month[:4]),
                int(month[5:]),
                (int(month[5:]) + 2) // 3,
                month,
            )
            for key, month in enumerate(dim_date_months, start=1)
        ],
        dim_cpi=[
            (1, "2001-02", "100.001", None),
            (2, "2001-02", "100.001", None),
            (3, "2000-04", "0.001", "1.5"),
            (4, "2002-01", "250", "-2"),
            (5, "1999-12", "333.333", "999.999"),
            (6, "2030-01", "0", "0"),
        ],
        fact_movie_performance=[
            make_fact(key) for key in rng.sample(range(1, 900), 300)
        ],
        etl_validation_log=[
            make_log_entry(key) for key in rng.sample(range(1, 500), 90)
        ],
    )
