"""A small edge-case test dataset. All data, including the corrupted text, is synthetic."""

import csv
import io
import random
from datetime import date

from reelmart.model import MOVIES_FILE
from tests.support import NAN

INF = float("inf")
HUGE_ID = 2**63 - 1

# Skewed keys: one user and one movie each account for about a third of the samples.
USERS = [*range(1, 29), -4, HUGE_ID, HUGE_ID - 1, *[7] * 15]
MOVIE_IDS = [*range(1, 37), 0, -(2**63), HUGE_ID, *[3] * 20]
RATINGS = [
    *[0.5, 2.0, 3.5, 4.0, 4.0, 4.5, 5.0] * 4,
    3.25,
    0.0,
    -0.0,
    5.5,
    -1.0,
    NAN,
    INF,
    None,
]

# Midnights at a year boundary, on a leap day and in early July 2024, with gaps around 1800 s.
BASE_TIMESTAMPS = [1_704_067_200, 1_709_164_800, 1_719_792_000, 1_720_396_800]
OFFSETS = [-1801, -1, 0, 0, 1799, 1800, 3600, 5401, 604_800, -604_800]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    1,
    4_000_000_000,
    1_719_792_000_123,
    4_000_000_000_000,
    HUGE_ID,
]

DATES = [
    date(1910, 1, 1),
    date(2018, 12, 31),
    date(2020, 2, 14),
    date(2020, 2, 15),
    date(2021, 1, 1),
]
TITLES = [
    "Été",
    " été ",
    "ÉTÉ",
    "a\tb",
    "A \n b",
    " ",
    'say "hi", ok',
    "x" * 300 + "  ",
    "🎬" * 300,
]

LISTS = [
    "[{'id': 1, 'name': 'Zany'}, {'id': 2, 'name': \"Children's\"}]",
    '[{"id": 1, "name": "zany"}, {"id": 1, "name": "Zany "}]',
    "[{'name': 'No id'}, {'id': 3}, {'id': 'tbd', 'name': 'Word id'}]",
    "{'id': 4, 'name': 'Lone', 'extra': [1]}",
    "[{'ID': 5, 'Name': 'Wrong case'}]",
    "[{'id': 9223372036854775807, 'name': ''}, {'id': 4, 'name': 'Écho'}]",
    "[{'id': 6, 'name': None}]",
    "[{'id': 7, 'name': 'a\\xa9b'}]",
    "[{'id': 8, 'name': 'Cut",
    "[]",
    "",
    "12",
    "see notes",
    None,
]

EDGE_CASE_RATING_RECORDS = [
    "",
    "   ",
    ",,,",
    '""',
    "1,2",
    '"1","2","3.0","5"',
    '1,2,3.0,5,"a note\nover two lines"',
    "1,2,four,soon",
    "1,2,NaN,",
    "1,2,NaN,",
    "+1,-2,1e0,007",
    "5,5,-0.0,1",
    "5,5,0.0,1",
    "1.5,2,3.0,5",
    "9223372036854775808,2,3.0,5",
    "١,2,3.5d,5",
    "user_id,movie_id,rating,rated_at",
    "#1,2,3.0,5",
]

CPI_RECORDS = [
    "2020-01-01,100.5",
    "2020-02-01,.",
    "2020-03-01,7",
    "2020-03-01,7",
    "2020-02-30,1",
    '"2020-04-01","NaN",revised',
    "2020-05-01",
    ",5",
    " ",
]


def movie(**overrides) -> dict:
    """Build a complete raw movie row, applying `overrides` to the defaults."""
    defaults = dict.fromkeys(MOVIES_FILE.columns, "text") | {
        "adult": "False",
        "belongs_to_collection": 1,
        "budget": 100,
        "genres": "[]",
        "id": 1,
        "original_language": "en",
        "popularity": 1.5,
        "release_date": date(2020, 1, 1),
        "revenue": 300,
        "runtime": 90.0,
        "video": False,
        "vote_average": 5.5,
        "vote_count": 5,
        "batch_no": 1,
    }
    return defaults | overrides


def csv_record(values) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(
        ["NaN" if value != value else value for value in values]
    )
    return buffer.getvalue().removesuffix("\r\n")


def movie_record(row: dict) -> str:
    return csv_record(row[name] for name in MOVIES_FILE.columns)


def with_line_numbers(records: list[str]) -> list[tuple[int, str]]:
    return [(3 * index, record) for index, record in enumerate(records)]


def _random_delivered_movie(choice) -> dict:
    return movie(
        id=choice([*MOVIE_IDS, 90, 91, None]),
        adult=choice(["False", "True", "False  ", "False", "unrated", None]),
        belongs_to_collection=choice([None, 1, 1, 1, 2, 3]),
        budget=choice([0, -5, 100, 100, 5000, None]),
        genres=choice(LISTS),
        original_language=choice(["en", "en", "EN", "fr ", "fr", "eng", ""]),
        overview=choice(
            [
                None,
                " ",
                'one, two\n"three" four\\ five',
                _random_plot(choice),
                _random_plot(choice),
                _random_plot(choice),
            ]
        ),
        popularity=choice([1.5, 1.5000000001, 0.25, 7.0, NAN]),
        production_companies=choice(LISTS),
        production_countries=choice(
            ["[{'iso_3166_1': 'XA', 'name': 'Arv, Isle of'}, {}]", "[", None]
        ),
        release_date=choice([*DATES, date(2031, 6, 30), None]),
        revenue=choice([0, 50, 300, 300, HUGE_ID, None]),
        spoken_languages=choice(["{'iso_639_1': 'en', 'name': ''}", "[]"]),
        title=choice([*TITLES, "x" * 301, None]),
        vote_count=choice([5, 5, 5, 9, None]),
        batch_no=choice([-1, 2, 5, 9]),
    )


def _random_plot(choice) -> str:
    return " ".join(
        choice("Ship sea storm love War spy город ночь l'été 7".split())
        for _ in range(9)
    )


def _random_rating(choice) -> tuple:
    rated_at = choice(
        [
            choice(EDGE_CASE_TIMESTAMPS),
            *(choice(BASE_TIMESTAMPS) + choice(OFFSETS) for _ in range(9)),
        ]
    )
    return choice(USERS), choice([*MOVIE_IDS, 90, 99]), choice(RATINGS), rated_at


def _random_stored_movie(choice, movie_id: int) -> tuple:
    return (
        movie_id,
        "False",
        choice([0, 100, 100, 7, 2**62]),
        choice(["en", "EN", "fr"]),
        choice(TITLES),
        choice([None, NAN, INF, 1.5, 2.5, 8.0]),
        choice([*DATES, date(2031, 6, 30), None]),
        choice([0, -1, 100, 300, 300, 2**62]),
        choice([None, 5, 9]),
        5.5,
    )


def build_edge_case_tables() -> dict[str, list]:
    choice = random.Random(11).choice
    ratings = [(*_random_rating(choice), choice([-1, 2, 5, 7])) for _ in range(900)]
    movies = [_random_delivered_movie(choice) for _ in range(200)]
    stored_pairs = [(choice(USERS), choice(MOVIE_IDS)) for _ in range(1500)]
    return {
        "raw_ratings": [
            *ratings,
            *((*row[:4], 7) for row in ratings[:40]),
            (None, 3, 4.0, BASE_TIMESTAMPS[0], 2),
            (7, None, 1e20, BASE_TIMESTAMPS[0], 2),
            (None, None, 2.82879384806159e17, None, 2),
        ],
        "raw_movies": movies + movies[:10],
        "raw_cpi": [
            (date(2020, 1, 1), None, 1),
            (None, 1.0, 1),
            (None, 1.0, 1),
            (date(2022, 1, 1), 7.0, 2),
            (date(2022, 1, 1), 7.0, 2),
            (date(2022, 2, 1), 8.0, 2),
            (date(2022, 3, 1), NAN, 5),
            (date(2022, 3, 1), 9.0, 7),
        ],
        "ratings_csv": with_line_numbers(
            [
                *(csv_record(_random_rating(choice)) for _ in range(200)),
                *EDGE_CASE_RATING_RECORDS,
            ]
        ),
        "movies_csv": with_line_numbers(
            [
                *map(movie_record, movies[:120]),
                "",
                "  ",
                "True,,5",
                movie_record(movie(id=95)) + ",extra",
            ]
        ),
        "cpi_csv": with_line_numbers(CPI_RECORDS),
        "stored_ratings": [
            (2 * i - 50, *pair, choice(RATINGS)) for i, pair in enumerate(stored_pairs)
        ],
        "stored_movies": [
            _random_stored_movie(choice, movie_id)
            for movie_id in sorted({*MOVIE_IDS, 70} - {5, 6})
        ],
        "stored_movie_genre": sorted(
            {(choice(MOVIE_IDS), choice([1, 2, 3, 4, 50, -1])) for _ in range(90)}
        ),
        "stored_genre": [
            (1, "Old name"),
            (3, None),
            (4, "Twin"),
            (50, "Twin"),
            (60, ""),
        ],
        "stored_date": [
            (date(2021, 1, 1), 1, 1, 1, 1, 2021),
            (date(1999, 9, 9), *[None] * 5),
        ],
        "stored_cpi": [
            (date(2018, 11, 1), None),
            (date(2018, 12, 31), 80.0),
            (date(2019, 6, 1), 0.0),
            (date(2020, 1, 1), NAN),
            (date(2020, 2, 1), 90.0),
            (date(2020, 2, 15), 95.5),
            (date(2021, 1, 1), INF),
            (date(2021, 3, 1), 120.0),
        ],
    }
