"""Small tables covering the invalid data and edge cases that the jobs must handle.

All rows are synthetic, and the malformed text is intentional.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from tests.support import ORDER_LINE_SCHEMA, write_table, write_tables

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
NAN, INFINITY = float("nan"), float("inf")
HOT_USER, HOT_MOVIE = 7, 5

# A Saturday, the day before daylight saving time starts in North America.
START_TIME = datetime(2024, 3, 9, tzinfo=timezone.utc)
ONE_MICROSECOND = timedelta(microseconds=1)
EDGE_CASE_EPOCHS = [
    None,
    -1,
    0,
    979_646_399,
    979_646_400,
    4_102_444_799,
    4_102_444_800,
    1_600_000_000_000,
    LARGEST,
    SMALLEST,
]

USER_IDS = [0, -3, LARGEST, SMALLEST, *range(1, 40)]
EDGE_CASE_MOVIES = [
    (0, "Zero (0000)", ""),
    (-1, "Twin (1984) (1956)", None),
    (LARGEST, None, "drama|Drama| DRAMA |"),
    (SMALLEST, "2001: Trip (1968)", "Comedy|Drama"),
    (101, "Span (2007-2009)", "Drama|Comedy"),
    (102, "Wide digits (１９９９)", "Ärger|ärger|\tTab"),
    (103, ' "Quoted", The ( 1999 ) (19999) (1999)', "|"),
]
UNRATED_MOVIES = [
    (200, "Unrated (1991)", "Drama"),
    (201, "Unrated and unlike any other (1888)", "Mime"),
]
UNLISTED_MOVIE_IDS = [300, 301]

EDGE_CASE_RATING_LINES = [
    "",
    "   ",
    "user::movie::rating::time",
    "1::2",
    "1::2::3",
    "1::2::3::",
    "1,2,3,4",
    "1::2:::3::4",
    "1::::3::4",
    "::::::",
    " 1 ::\t2\t:: 3.5　:: 4 ",
    "+01::-0::+4.::-5::extra::more",
    "1::2.0::4::5",
    "1e3::2::4::5",
    "1::2::4,5::5",
    "1::2::NaN::5",
    "1::2::Infinity::5",
    "1::2::1e999::5",
    "1::2::4d::5",
    "1::2::0x1p2::5",
    "1::2::.5e1::2004-10-25",
    "1::2::35E-1::5",
    "1::2::.::5",
    "1::2::４::5",
    "１::2::4::5",
    "1\x01::2::4::5",
    "1::2::70::5",
    "1::2::0.49::5",
    f"{LARGEST}::{SMALLEST}::5::{LARGEST + 1}",
    f"{LARGEST + 1}::2::5::6",
    "0" * 40 + "1::2::5::6",
    "9" * 5000 + "::2::" + "9" * 5000 + "x::6",
]
EDGE_CASE_MOVIE_LINES = [
    "",
    "50",
    "51::No genres (1990)",
    "52::::",
    " 53 :: Padded (1991) :: Drama ",
    "m54::Lettered (1992)::Drama",
    "55::Split:: title (1993)::Crime",
    "56:::Colon: Café (1994)::A::B",
    "2::Again (1950)::Drama",
    "2::Again (1950)::Drama",
    "+2::Signed again (1951)::Drama",
    "3::Ａ full-width letter (1952)::Drama",
    "3::\U0001f3ac beyond the basic plane (1953)::Drama",
]


def write_edge_case_tables(output_dir: Path) -> str:
    """Write all edge-case tables to ``output_dir``. The data is deterministic."""
    rng = random.Random(11)
    genres = ["Drama", "Drama", "Comedy", "Action|Comedy", "Crime | Drama "]
    movies = [
        *EDGE_CASE_MOVIES,
        *((i, f"Film {i} ({1990 + i % 4})", rng.choice(genres)) for i in range(1, 41)),
    ]
    rated_movie_ids = [movie[0] for movie in movies] + UNLISTED_MOVIE_IDS

    history = _generate_ratings(rng, 500, USER_IDS, rated_movie_ids)
    history += [
        (HOT_USER, movie, _random_rating(rng), 1_300_000_000)
        for movie in rated_movie_ids * 3
    ]
    history += [
        (8, movie, _random_rating(rng), 1_310_000_000) for movie in rated_movie_ids[4:]
    ]
    history += [
        (user, HOT_MOVIE, _random_rating(rng), 1_400_000_000) for user in USER_IDS * 4
    ]
    history += [(9, 9, 4.0, 1_350_000_000)] * 200
    history += [
        (500, 400, 2.0, 1),
        (501, 400, 3.0, 2),
        (501, 401, 5.0, 3),
        (400, 402, 1.0, None),
    ]
    history += [
        (1, 1, 2.0, int(START_TIME.timestamp())),
        (2, 2, 2.0, int(START_TIME.timestamp()) + 10**7),
    ]
    ids_with_unseen = (
        [*USER_IDS, 600, 601, 602],
        [*rated_movie_ids, 200, 201, 302, 303],
    )
    feed = _generate_feed_events(rng, *ids_with_unseen)

    order_lines = [
        (
            rng.choice([None, 0, 1, 2, 3, 3, 3]),
            rng.choice([None, 0, 1]),
            rng.choice([None, "", "A", "a"]),
            quantity,
        )
        for quantity in [
            None,
            NAN,
            INFINITY,
            -INFINITY,
            *(rng.uniform(-50, 5e4) for _ in range(100)),
        ]
    ]
    write_table(output_dir / "lineitem.parquet", order_lines, ORDER_LINE_SCHEMA)
    well_formed_lines = (
        f"{rng.randint(1, 30)}::{rng.randint(1, 57)}::{_random_rating(rng):g}::{n % 300}"
        for n in range(600)
    )
    return write_tables(
        output_dir,
        ratings=history,
        holdout_ratings=[
            *_generate_ratings(rng, 400, *ids_with_unseen),
            *[(9, 9, 3.0, 5)] * 30,
            (600, 200, 4.0, 5),
        ],
        final_ratings=_generate_ratings(rng, 150, *ids_with_unseen),
        movies=movies + UNRATED_MOVIES,
        rating_lines=_assign_line_numbers(
            rng, [*EDGE_CASE_RATING_LINES, *well_formed_lines, *["4::4::4::4"] * 100]
        ),
        movie_lines=_assign_line_numbers(
            rng,
            [
                *EDGE_CASE_MOVIE_LINES,
                *("::".join(map(str, movie)) for movie in movies[10:]),
            ],
        ),
        rating_feed=feed,
        score_requests=_requests(rng, feed, *ids_with_unseen),
        movie_updates=[
            (
                1,
                1,
                "Logged first, changed last (2001)",
                None,
                False,
                START_TIME + ONE_MICROSECOND,
            ),
            (2, 1, "Logged last (2002)", "Drama", False, START_TIME),
            (3, 2, "Tied (2003)", "Drama", False, START_TIME),
            (4, 2, None, None, True, START_TIME),
            (5, 3, None, None, True, START_TIME),
            (6, 3, "Back again", "", False, START_TIME + ONE_MICROSECOND),
            (7, 900, None, None, True, START_TIME),
            (8, 901, "New (2024)", "Comedy", False, START_TIME),
        ],
    )


def _random_rating(rng: random.Random) -> float:
    return (
        rng.randint(1, 10) / 2 if rng.random() < 0.95 else round(rng.uniform(0.5, 5), 1)
    )


def _generate_ratings(
    rng: random.Random, n: int, user_ids: list, movie_ids: list
) -> list[tuple]:
    timestamps = [
        *EDGE_CASE_EPOCHS,
        *(rng.randint(1_250_000_000, 1_450_000_000) for _ in range(n)),
    ]
    rows = [
        (rng.choice(user_ids), rng.choice(movie_ids), _random_rating(rng), timestamp)
        for timestamp in timestamps
    ]
    invalid_rows = [
        (1, 1, rating, 1) for rating in (None, NAN, INFINITY, -1.0, 0.0, 0.49, 5.01)
    ]
    return [
        *rows,
        *rows[:5],
        *invalid_rows * 2,
        (None, 1, 3.0, 1),
        (1, None, 3.0, 1),
        *[(None, None, None, None)] * 2,
    ]


def _generate_feed_events(
    rng: random.Random, user_ids: list, movie_ids: list
) -> list[tuple]:
    day = timedelta(days=1)
    events = [
        (
            1,
            1,
            5.0,
            START_TIME + 999_999 * ONE_MICROSECOND,
            START_TIME + day,
        ),  # in the same second as a historical rating
        (2, 2, 5.0, START_TIME, START_TIME),  # older than the historical rating
        (
            3,
            3,
            1.0,
            START_TIME + 1.25 * day,
            START_TIME + 2.25 * day,
        ),  # exactly a day late, across the DST transition
        (3, 3, 2.0, START_TIME + 1.25 * day, START_TIME + 2.25 * day + ONE_MICROSECOND),
        (
            4,
            4,
            3.0,
            None,
            START_TIME + 2 * day - ONE_MICROSECOND,
        ),  # the last microsecond of a week
        (600, 4, 3.0, None, START_TIME + 2 * day),
        (
            5,
            4,
            3.0,
            datetime(1970, 1, 1, tzinfo=timezone.utc) - ONE_MICROSECOND,
            START_TIME,
        ),
        (6, 4, 3.0, datetime(2100, 1, 1, tzinfo=timezone.utc), START_TIME),
        (None, 4, 3.0, START_TIME, START_TIME + 60 * day),
        (4, None, 3.0, START_TIME, START_TIME),
        (4, 4, None, START_TIME, START_TIME),
        (4, 4, NAN, START_TIME, START_TIME),
    ]
    for _ in range(200):
        rated_at = START_TIME + timedelta(seconds=rng.randrange(6 * 86_400))
        movie = HOT_MOVIE if rng.random() < 0.4 else rng.choice(movie_ids)
        events.append(
            (
                rng.choice(user_ids),
                movie,
                _random_rating(rng),
                rated_at,
                rated_at + timedelta(hours=rng.choice([0, 1, 80])),
            )
        )
    events_with_ids = [(event_id, *event) for event_id, event in enumerate(events)]
    return events_with_ids + events_with_ids[:30] + [events_with_ids[40]] * 50


def _requests(
    rng: random.Random, feed: list[tuple], user_ids: list, movie_ids: list
) -> list[tuple]:
    week = timedelta(days=7)
    lead_times = [
        timedelta(0),
        -ONE_MICROSECOND,
        week,
        week + ONE_MICROSECOND,
        timedelta(hours=5),
    ]
    requests = [
        (user, movie, rated_at - lead_time)
        for _, user, movie, _, rated_at, _ in feed[:25]
        if rated_at
        for lead_time in lead_times
    ]
    requests += [
        (rng.choice([None] * 20 + user_ids), rng.choice([None, *movie_ids]), START_TIME)
        for _ in range(150)
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _assign_line_numbers(rng: random.Random, lines: list[str]) -> list[tuple]:
    return list(zip(rng.sample(range(10 * len(lines)), len(lines)), lines))
