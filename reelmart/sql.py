"""Helpers for the DuckDB reference queries that compute expected job output independently of Spark.

Each package keeps its reference queries in its `sql` module. They read a dataset's tables as views,
and the tests compare job output against them. They are never run by the jobs themselves.
"""

from reelmart.tables import CsvLayout

INTEGER_PATTERN = "[+-]?[0-9]+"
NUMBER_PATTERN = r"NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "float": NUMBER_PATTERN,
    "double": NUMBER_PATTERN,
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": "(?i)true|false",
}

HAS_BOTH_IDS = "user_id IS NOT NULL AND movie_id IS NOT NULL"
IS_VALID_RATING = "rating BETWEEN 0.5 AND 5"
HAS_VALID_TIMESTAMP = "rated_at > 0 AND rated_at < 4000000000"
RATING_DATE = "(DATE '1970-01-01' + (rated_at // 86400)::INT)"

CURRENT_RATINGS = f"""(
    SELECT user_id, movie_id, rating FROM stored_ratings WHERE {IS_VALID_RATING}
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY user_movie_id DESC) = 1
)"""

LIKES = f"(SELECT user_id, movie_id FROM {CURRENT_RATINGS} WHERE rating >= 4)"

RATING_EVENTS = f"""(
    SELECT DISTINCT user_id, movie_id, rating, rated_at, {RATING_DATE} AS rating_date
    FROM raw_ratings WHERE {HAS_BOTH_IDS} AND {IS_VALID_RATING} AND {HAS_VALID_TIMESTAMP}
)"""


def try_cast_text(expr: str, sql_type: str) -> str:
    """Build SQL that casts a string expression to `sql_type`, returning null if it is malformed."""
    if sql_type == "string":
        return expr
    well_formed = f"regexp_full_match({expr}, '{_PATTERNS[sql_type]}')"
    return f"CASE WHEN {well_formed} THEN try_cast({expr} AS {sql_type}) END"


def is_number(column: str) -> str:
    """Build a predicate that excludes null and NaN.

    Avoids `isnan`, which DuckDB would evaluate from Parquet statistics that omit NaN.
    """
    return f"{column}::VARCHAR NOT LIKE '%nan'"


def csv_fields(layout: CsvLayout) -> str:
    """Build a subquery returning `line_no` and the string `fields` of each non-blank archived record."""
    return f"""(
        SELECT line_no, list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
        ) AS fields
        FROM {layout.name}_csv WHERE trim(line_text, ' ') <> ''
    )"""


def csv_rows(layout: CsvLayout) -> str:
    """Build a subquery that parses archived records into the layout's column names and types."""
    columns = (
        f"{try_cast_text(f'fields[{position}]', sql_type)} AS {name}"
        for position, (name, sql_type) in enumerate(layout.columns.items(), start=1)
    )
    return f"(SELECT {', '.join(columns)} FROM {csv_fields(layout)})"


def json_elements(column: str) -> str:
    """Build SQL that parses a serialized list into JSON objects, returning null if it is unparsable."""
    token_pattern = (
        r""" "(?:[^"\\]|\\.)*" | ''(?:[^''\\]|\\.)*'' | [^"'']+ | ["''] """.replace(
            " ", ""
        )
    )
    requoted = r"""'"' || replace(replace(t[2:-2], '\''', ''''), '"', '\"') || '"'"""
    json_text = f"""array_to_string(list_transform(
        regexp_extract_all({column}, '{token_pattern}'),
        lambda t: if(starts_with(t, '''') AND length(t) > 1, {requoted}, t)), '')"""
    return f"""CASE json_type(try_cast({json_text} AS JSON))
        WHEN 'ARRAY' THEN json_extract({json_text}, '$[*]') WHEN 'OBJECT' THEN [({json_text})::JSON] END"""


def list_items(movies: str, column: str, key: str = "id") -> str:
    """Build a subquery that explodes a list column, adding `item_no`, `item_key` and `item_name`."""
    item_key = f"item ->> '{key}'"
    if key == "id":
        is_integer = "json_type(item, '$.id') IN ('BIGINT', 'UBIGINT')"
        item_key = f"CASE WHEN {is_integer} THEN try_cast({item_key} AS BIGINT) END"
    return f"""(
        SELECT *, {item_key} AS item_key, item ->> 'name' AS item_name
        FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_no
              FROM (SELECT *, {json_elements(column)} AS items FROM {movies}))
    )"""


def latest_ratings(ratings: str) -> str:
    """Build a subquery for the latest rating per user and movie, breaking ties by highest rating."""
    return f"""(
        SELECT user_id, movie_id, rating, rated_at FROM {ratings} WHERE {HAS_BOTH_IDS}
        QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
            ORDER BY rated_at DESC NULLS LAST, rating DESC NULLS LAST) = 1
    )"""


def deduplicate_movies(
    movies: str, order_by_prefix: str = "", extra_columns: str = ""
) -> str:
    """Build a subquery that keeps the top-ranked valid row per movie.

    `order_by_prefix` is prepended to the sort keys and `extra_columns` is appended to the select list.
    """
    return f"""(
        SELECT id AS movie_id, adult AS is_adult, budget, original_language, title,
               popularity::FLOAT AS popularity, release_date, revenue, vote_count, vote_average {extra_columns}
        FROM {movies}
        WHERE id IS NOT NULL AND budget IS NOT NULL AND release_date IS NOT NULL
          AND revenue IS NOT NULL AND vote_count IS NOT NULL
          AND {is_number("popularity")} AND {is_number("vote_average")}
          AND length(rtrim(adult, ' ')) <= 5 AND length(rtrim(original_language, ' ')) <= 2
          AND length(rtrim(title, ' ')) <= 300
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order_by_prefix} vote_count DESC, adult, budget,
            original_language, title, popularity::FLOAT, release_date, revenue, vote_average) = 1
    )"""


def union_all(statements) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)
