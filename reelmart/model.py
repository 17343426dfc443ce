"""Schemas for the three source files and the six warehouse tables built from them."""

from reelmart.tables import CsvLayout, Table

# Source file names and schemas. Columns are matched by position.
RATINGS_FILE = CsvLayout(
    "ratings",
    "ratings.csv",
    {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "rated_at": "bigint",
    },
)
MOVIES_FILE = CsvLayout(
    "movies",
    "movies_metadata.csv",
    {
        "adult": "string",
        "belongs_to_collection": "bigint",
        "budget": "bigint",
        "genres": "string",
        "homepage": "string",
        "id": "bigint",
        "imdb_id": "string",
        "original_language": "string",
        "original_title": "string",
        "overview": "string",
        "popularity": "double",
        "poster_path": "string",
        "production_companies": "string",
        "production_countries": "string",
        "release_date": "date",
        "revenue": "bigint",
        "runtime": "float",
        "spoken_languages": "string",
        "status": "string",
        "tagline": "string",
        "title": "string",
        "video": "boolean",
        "vote_average": "float",
        "vote_count": "int",
    },
    multiline=True,
)
CPI_FILE = CsvLayout(
    "cpi", "consumer_price_index.csv", {"obs_date": "date", "index_value": "float"}
)
FILES = (RATINGS_FILE, MOVIES_FILE, CPI_FILE)

# Movie columns that hold a list of records, mapped to the name and type of the record key.
MOVIE_LISTS = {
    "genres": ("id", "bigint"),
    "production_companies": ("id", "bigint"),
    "production_countries": ("iso_3166_1", "string"),
    "spoken_languages": ("iso_639_1", "string"),
}

RATED_PAIR = ("user_id", "movie_id")

RATINGS = Table(
    "ratings",
    {
        "user_movie_id": "bigint",
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
    },
    key=("user_movie_id",),
    required=RATED_PAIR,
    incremental=True,
)
MOVIES = Table(
    "movies",
    {
        "movie_id": "bigint",
        "is_adult": "string",
        "budget": "bigint",
        "original_language": "string",
        "title": "string",
        "popularity": "float",
        "release_date": "date",
        "revenue": "bigint",
        "vote_count": "int",
        "vote_average": "float",
    },
    key=("movie_id",),
    required=("is_adult", "budget", "original_language", "title", "revenue"),
    max_length={"is_adult": 5, "original_language": 2, "title": 300},
    required_in_staging=("release_date",),
)
MOVIE_GENRE = Table(
    "movie_genre",
    {"movie_id": "bigint", "genre_id": "bigint"},
    key=("movie_id", "genre_id"),
)
GENRE = Table(
    "genre",
    {"genre_id": "bigint", "genre_name": "string"},
    key=("genre_id",),
    max_length={"genre_name": 300},
)
DATE = Table(
    "date",
    {
        "release_date": "date",
        "day_no": "int",
        "week_no": "int",
        "month_no": "int",
        "quarter_no": "int",
        "year_no": "int",
    },
    key=("release_date",),
)
CPI = Table(
    "cpi", {"date_cd": "date", "consumer_price_index": "float"}, key=("date_cd",)
)
TABLES = (RATINGS, MOVIES, MOVIE_GENRE, GENRE, DATE, CPI)

# Historical batches, typed but not cleaned. Constraints mirror the warehouse's, using source column names.
RAW_RATINGS = Table(
    "ratings", {**RATINGS_FILE.columns, "batch_no": "int"}, key=RATED_PAIR
)
RAW_MOVIES = Table(
    "movies",
    {**MOVIES_FILE.columns, "batch_no": "int"},
    key=("id",),
    required=(
        "adult",
        "budget",
        "original_language",
        "title",
        "release_date",
        "revenue",
    ),
    max_length={"adult": 5, "original_language": 2, "title": 300},
)
RAW_CPI = Table("cpi", {**CPI_FILE.columns, "batch_no": "int"}, key=("obs_date",))
RAW_TABLES = (RAW_RATINGS, RAW_MOVIES, RAW_CPI)
