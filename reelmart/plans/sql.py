"""DuckDB SQL queries that define the expected output of the warehouse jobs."""

from reelmart.model import (
    CPI,
    CPI_FILE,
    DATE,
    FILES,
    GENRE,
    MOVIE_GENRE,
    MOVIE_LISTS,
    MOVIES,
    MOVIES_FILE,
    RATINGS,
    RATINGS_FILE,
    RAW_TABLES,
    TABLES,
)
from reelmart.sql import (
    HAS_BOTH_IDS,
    IS_VALID_RATING,
    deduplicate_movies,
    csv_fields,
    csv_rows,
    is_number,
    json_elements,
    latest_ratings,
    list_items,
    try_cast_text,
    union_all,
)
from reelmart.tables import Table

_RATINGS_FILE, _MOVIES_FILE, _CPI_FILE = map(
    csv_rows, (RATINGS_FILE, MOVIES_FILE, CPI_FILE)
)


def _genres(source: str, condition: str = "item_name IS NOT NULL") -> str:
    return f"""(
        SELECT item_key AS genre_id, min(item_name) AS genre_name FROM {list_items(source, "genres")}
        WHERE item_key IS NOT NULL AND {condition} GROUP BY ALL
    )"""


def _links(source: str) -> str:
    return f"""(
        SELECT DISTINCT id AS movie_id, item_key AS genre_id FROM {list_items(source, "genres")}
        WHERE id IS NOT NULL AND item_key IS NOT NULL
    )"""


def _calendar(source: str, condition: str) -> str:
    return f"""(
        SELECT DISTINCT release_date, day(release_date)::INT AS day_no,
               week(release_date)::INT AS week_no, month(release_date)::INT AS month_no,
               quarter(release_date)::INT AS quarter_no, year(release_date)::INT AS year_no
        FROM {source} WHERE {condition}
    )"""


def _upsert(target: str, source: str, merge_key: str) -> str:
    return f"""
        WITH staged AS {source}
        SELECT *, 'kept' AS merge_action FROM {target} ANTI JOIN staged USING ({merge_key})
        UNION ALL SELECT *, 'updated' FROM staged SEMI JOIN {target} USING ({merge_key})
        UNION ALL SELECT *, 'inserted' FROM staged ANTI JOIN {target} USING ({merge_key})
    """


def _merged_ratings(source: str) -> str:
    """Build the ratings upsert query. New rows have no id, since any id above the stored ones is valid."""
    return f"""
        SELECT user_movie_id AS stored_id, user_id, movie_id,
               if(n.user_id IS NULL, s.rating, n.rating) AS rating
        FROM stored_ratings s LEFT JOIN {latest_ratings(source)} n USING (user_id, movie_id)
        UNION ALL
        SELECT NULL, user_id, movie_id, rating
        FROM {source} ANTI JOIN stored_ratings USING (user_id, movie_id) WHERE {HAS_BOTH_IDS}
    """


_NAME_WITHIN_MAX_LENGTH = "length(rtrim(item_name, ' ')) <= 300"
_ALL_FIELDS_PRESENT = " AND ".join(
    is_number(name) if sql_type in ("float", "double") else f"{name} IS NOT NULL"
    for name, sql_type in MOVIES_FILE.columns.items()
)

STAGED_RATINGS = (
    f"SELECT user_id, movie_id, rating FROM {_RATINGS_FILE} WHERE {HAS_BOTH_IDS}"
)
STAGED_MOVIES = f"SELECT * FROM {deduplicate_movies(_MOVIES_FILE)}"
STAGED_GENRES = f"SELECT * FROM {_genres(_MOVIES_FILE)}"
STAGED_MOVIE_GENRES = f"SELECT * FROM {_links(_MOVIES_FILE)}"
STAGED_DATES = f"SELECT * FROM {_calendar(_MOVIES_FILE, _ALL_FIELDS_PRESENT)}"
STAGED_CPI = f"""
    SELECT obs_date AS date_cd, index_value AS consumer_price_index FROM {_CPI_FILE}
    WHERE obs_date IS NOT NULL QUALIFY count(*) OVER (PARTITION BY obs_date) = 1
"""

MERGED_RATINGS = _merged_ratings("raw_ratings")
RATINGS_AFTER_FILE_LOAD = _merged_ratings(_RATINGS_FILE)
MERGED_MOVIES = _upsert("stored_movies", deduplicate_movies("raw_movies"), "movie_id")
MERGED_GENRES = _upsert(
    "stored_genre", _genres("raw_movies", _NAME_WITHIN_MAX_LENGTH), "genre_id"
)
MERGED_DATES = _upsert(
    "stored_date", _calendar("raw_movies", "release_date IS NOT NULL"), "release_date"
)
MERGED_MOVIE_GENRES = f"""
    SELECT DISTINCT *, 'kept' AS merge_action FROM stored_movie_genre
    UNION ALL
    SELECT *, 'inserted' FROM {_links("raw_movies")}
    ANTI JOIN stored_movie_genre USING (movie_id, genre_id)
"""

_ACCEPTED_EDITIONS = """(
    SELECT * FROM raw_cpi WHERE obs_date IS NOT NULL AND batch_no IN (
        SELECT batch_no FROM raw_cpi GROUP BY ALL HAVING count(obs_date) = count(DISTINCT obs_date))
)"""

MERGED_CPI = f"""
    SELECT * FROM (
        SELECT *, NULL::INT AS source_batch FROM stored_cpi
        UNION ALL SELECT obs_date, index_value, batch_no FROM {_ACCEPTED_EDITIONS})
    QUALIFY row_number() OVER (PARTITION BY date_cd ORDER BY source_batch DESC NULLS LAST) = 1
"""

MERGED_LATEST_RATINGS = f"""
    WITH latest AS {latest_ratings("raw_ratings")}
    SELECT user_movie_id, user_id, movie_id, if(n.user_id IS NULL, s.rating, n.rating) AS rating
    FROM stored_ratings s LEFT JOIN latest n USING (user_id, movie_id)
    UNION ALL
    SELECT (SELECT coalesce(max(user_movie_id), 0) FROM stored_ratings)
           + row_number() OVER (ORDER BY user_id, movie_id), user_id, movie_id, rating
    FROM latest ANTI JOIN stored_ratings USING (user_id, movie_id)
"""

GENRES_AFTER_LOAD = f"""
    SELECT movie_id, genre_id, coalesce(delivered.genre_name, stored_genre.genre_name) AS genre_name
    FROM (SELECT * FROM stored_movie_genre UNION SELECT * FROM {_links("raw_movies")})
    LEFT JOIN {_genres("raw_movies")} delivered USING (genre_id)
    LEFT JOIN stored_genre USING (genre_id)
"""

ALL_OR_NOTHING_LOAD_COUNTS = f"""
    WITH batches AS (
        SELECT batch_no, count(*) FILTER (NOT ({HAS_BOTH_IDS})) AS bad_rows FROM raw_ratings GROUP BY ALL
    ), sent AS (
        SELECT batch_no, user_id, movie_id, count(*) AS n FROM raw_ratings
        WHERE batch_no IN (SELECT batch_no FROM batches WHERE bad_rows = 0) GROUP BY ALL
        UNION ALL SELECT NULL, user_id, movie_id, count(*) FROM stored_ratings GROUP BY ALL
    ), effects AS (
        SELECT batch_no, first(n) OVER pair AS n, row_number() OVER pair = 1 AS is_new FROM sent
        WINDOW pair AS (PARTITION BY user_id, movie_id ORDER BY batch_no NULLS FIRST)
    ), counts AS (
        SELECT batch_no, bad_rows = 0 AS accepted, bad_rows,
               coalesce(sum(n) FILTER (NOT is_new), 0)::BIGINT AS rows_updated,
               coalesce(sum(n) FILTER (is_new), 0)::BIGINT AS rows_inserted
        FROM batches LEFT JOIN effects USING (batch_no) GROUP BY ALL
    )
    SELECT *, (SELECT count(*) FROM stored_ratings)
              + (sum(rows_inserted) OVER (ORDER BY batch_no))::BIGINT AS rows_after
    FROM counts
"""

_STAGED_FILES = {
    "ratings": (STAGED_RATINGS, "user_id, movie_id"),
    "movies": (STAGED_MOVIES, "movie_id"),
    "movie_genre": (STAGED_MOVIE_GENRES, "movie_id, genre_id"),
    "genre": (STAGED_GENRES, "genre_id"),
    "date": (STAGED_DATES, "release_date"),
    "cpi": (STAGED_CPI, "date_cd"),
}
_FILE_COUNTS = union_all(
    f"""WITH staged AS ({staged_query})
        SELECT '{name}' AS table_name, (SELECT count(*) FROM stored_{name}) AS rows_before,
               (SELECT count(*) FROM staged) AS rows_staged,
               (SELECT count(*) FROM staged ANTI JOIN stored_{name} USING ({join_key})) AS rows_inserted"""
    for name, (staged_query, join_key) in _STAGED_FILES.items()
)
FILE_LOAD_COUNTS = f"""
    SELECT *, rows_before + rows_inserted AS rows_after,
           min(rows_before + rows_inserted) OVER () > 0 AS gate_passed
    FROM ({_FILE_COUNTS})
"""

_GENRE_ITEMS = f"{list_items('raw_movies', 'genres')} WHERE item_key IS NOT NULL"
_STAGED_BATCH_KEYS = {
    "ratings": f"SELECT batch_no, [user_id, movie_id] FROM raw_ratings WHERE {HAS_BOTH_IDS}",
    "movies": f"""SELECT batch_no, movie_id FROM batches b, LATERAL
        {deduplicate_movies("(SELECT * FROM raw_movies m WHERE m.batch_no = b.batch_no)")}""",
    "movie_genre": f"SELECT DISTINCT batch_no, [id, item_key] FROM {_GENRE_ITEMS} AND id IS NOT NULL",
    "genre": f"SELECT DISTINCT batch_no, item_key FROM {_GENRE_ITEMS} AND item_name IS NOT NULL",
    "date": "SELECT DISTINCT batch_no, release_date FROM raw_movies WHERE release_date IS NOT NULL",
    "cpi": f"SELECT batch_no, obs_date FROM {_ACCEPTED_EDITIONS}",
}
_BATCH_COUNTS = union_all(
    f"""SELECT batch_no, '{name}' AS table_name, count(k) AS rows_staged,
               count(*) FILTER (batch_no = first_batch) AS rows_inserted
        FROM batches LEFT JOIN (
            SELECT *, min(batch_no) OVER (PARTITION BY k) AS first_batch FROM ({keys_query}) s (batch_no, k)
        ) USING (batch_no) GROUP BY batch_no"""
    for name, keys_query in _STAGED_BATCH_KEYS.items()
)
BACKFILL_AUDIT = f"""
    WITH batches AS (
        SELECT batch_no FROM raw_ratings UNION SELECT batch_no FROM raw_movies
        UNION SELECT batch_no FROM raw_cpi
    )
    SELECT *,
           (sum(rows_inserted) OVER (PARTITION BY table_name ORDER BY batch_no))::BIGINT AS rows_after
    FROM ({_BATCH_COUNTS})
"""

WAREHOUSE_COLUMNS = union_all(
    f"""SELECT '{prefix}{table.name}' AS table_name, name AS column_name, (cid + 1)::INT AS column_no,
               replace(replace(lower(type), 'varchar', 'string'), 'integer', 'int') AS data_type,
               (SELECT count(*) FROM stored_{table.name} WHERE '{prefix}' = '') AS row_count
        FROM pragma_table_info('stored_{table.name}')"""
    for table in TABLES
    for prefix in ("", "stage_")
)

_ROW_CHECKS = union_all(
    f"""SELECT '{table.name}' AS table_name, 'has_rows' AS check_name, count(*) AS observed,
               count(*) > 0 AS passed FROM stored_{table.name}"""
    for table in TABLES
)
_KEY_CHECKS = union_all(
    f"SELECT '{name}', 'null_keys', count(*), count(*) = 0 FROM stored_{name} WHERE {key} IS NULL"
    for name, key in (
        ("movies", "movie_id"),
        ("genre", "genre_id"),
        ("date", "release_date"),
        ("cpi", "date_cd"),
    )
)
QUALITY_GATE = f"""
    SELECT *, bool_and(passed) OVER () AS gate_passed FROM ({_ROW_CHECKS} UNION ALL {_KEY_CHECKS})
"""


def _violations(table: Table, source: str, group_by: str) -> str:
    """Build a query counting violations per constraint. `group_by` is empty or a column followed by a comma."""
    key = ",".join(table.key)
    has_key = " AND ".join(f"{name} IS NOT NULL" for name in table.key)
    rules = [
        *(("required", name, f"{name} IS NULL") for name in table.not_null),
        *(
            ("length", name, f"length(rtrim({name}, ' ')) > {limit}")
            for name, limit in table.max_length.items()
        ),
        ("unique", key, f"copy_no = 2 AND {has_key}"),
    ]
    return union_all(
        f"""SELECT '{table.name}' AS table_name, {group_by} '{rule}' AS rule_name, '{name}' AS column_name,
                   count(*) FILTER ({is_violation}) AS violations, count(*) FILTER ({is_violation}) = 0 AS passed,
                   count(*) AS n_rows
            FROM (SELECT *, row_number() OVER (PARTITION BY {group_by} {key}) AS copy_no FROM {source})
            GROUP BY {group_by} ()"""
        for rule, name, is_violation in rules
    )


_DELIVERY_RULES = union_all(
    _violations(table, f"raw_{table.name}", "batch_no,") for table in RAW_TABLES
)
DELIVERY_VIOLATIONS = f"SELECT * EXCLUDE (n_rows) FROM ({_DELIVERY_RULES})"
WAREHOUSE_VIOLATIONS = union_all(
    _violations(table, f"stored_{table.name}", "") for table in TABLES
)

TYPED_MOVIE_FILE = f"SELECT * FROM {_MOVIES_FILE}"

UNTYPED_RATINGS_FILE = f"""
    SELECT fields[1] AS user_id, fields[2] AS movie_id, fields[3] AS rating, fields[4] AS rated_at
    FROM {csv_fields(RATINGS_FILE)}
"""

_DISTINCT_VALUE_COUNTS = union_all(
    f"SELECT 'distinct_values', '{name}', count(DISTINCT fields[{position}]) FROM records"
    for position, name in enumerate(MOVIES_FILE.columns, start=1)
)
MOVIE_FILE_PROFILE = f"""
    WITH records AS {csv_fields(MOVIES_FILE)}
    SELECT 'rows' AS metric, '*' AS column_name, count(*) AS observed FROM records
    UNION ALL {_DISTINCT_VALUE_COUNTS}
    UNION ALL
    SELECT 'distinct_genre_names', 'genres', count(DISTINCT item_name)
    FROM {list_items(_MOVIES_FILE, "genres")}
"""

_FILE_RECORDS = ", ".join(
    f"{layout.name}_records AS {csv_fields(layout)}" for layout in FILES
)
_TYPE_MATCH_COUNTS = union_all(
    f"""SELECT '{layout.name}' AS file_name, '{name}' AS column_name, count(v) AS n_values,
               count({try_cast_text("v", "bigint")}) AS n_integer, count({try_cast_text("v", "double")}) AS n_number,
               count({try_cast_text("v", "date")}) AS n_date, count({try_cast_text("v", "boolean")}) AS n_boolean,
               '{sql_type}' AS declared_type, count({try_cast_text("v", sql_type)}) AS n_declared
        FROM (SELECT fields[{position}] AS v FROM {layout.name}_records)"""
    for layout in FILES
    for position, (name, sql_type) in enumerate(layout.columns.items(), start=1)
)
_FIELD_TYPES = f"""(
    WITH {_FILE_RECORDS}
    SELECT *, CASE n_values WHEN 0 THEN 'string' WHEN n_integer THEN 'bigint' WHEN n_number THEN 'double'
                  WHEN n_date THEN 'date' WHEN n_boolean THEN 'boolean' ELSE 'string'
              END AS inferred_type
    FROM ({_TYPE_MATCH_COUNTS})
)"""
INFERRED_CSV_TYPES = f"SELECT * EXCLUDE (declared_type, n_declared) FROM {_FIELD_TYPES}"
SCHEMA_DRIFT = f"""
    SELECT file_name, column_name, declared_type, inferred_type, n_values,
           n_values - n_declared AS values_lost
    FROM {_FIELD_TYPES}
"""


def _type_mismatches(columns) -> str:
    return ", ".join(
        f"if(fields[{i}] IS NOT NULL AND {try_cast_text(f'fields[{i}]', sql_type)} IS NULL, '{name}', NULL)"
        for i, (name, sql_type) in enumerate(columns.items(), start=1)
    )


MALFORMED_CSV_RECORDS = union_all(
    f"""SELECT '{layout.name}' AS file_name, line_no, len(fields)::INT AS field_count,
               concat_ws(',', {_type_mismatches(layout.columns)}) AS bad_columns
        FROM {csv_fields(layout)} WHERE field_count <> {len(layout.columns)} OR bad_columns <> ''"""
    for layout in FILES
)

DATABASE_RATING_TOTALS = f"""
    SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
           count(*) - count(*) FILTER (isfinite(rating)) AS n_null_ratings,
           sum(rating) FILTER (isfinite(rating)) AS rating_sum
    FROM raw_ratings WHERE {HAS_BOTH_IDS} GROUP BY ALL
"""

FIRST_DATABASE_SYNC = union_all(
    f"""SELECT '{table.name}' AS table_name, count(*) AS rows_sent, count(*) AS rows_in_database,
               0::BIGINT AS rows_differing FROM (SELECT DISTINCT * FROM stored_{table.name})"""
    for table in TABLES
)

RATINGS_BY_MONTH = """
    SELECT user_id, movie_id, rating,
           CASE WHEN rated_at > 0 AND rated_at < 4000000000 THEN epoch_ms(rated_at * 1000)
                WHEN rated_at > 0 AND rated_at < 4000000000000 THEN epoch_ms(rated_at)
           END AS rated_time,
           coalesce(strftime(rated_time, '%Y-%m'), 'unknown') AS rated_month
    FROM raw_ratings
"""

CONFORMED_RATINGS = """
    SELECT user_id, movie_id, exact AS rating,
           CASE WHEN user_id IS NULL THEN 'missing_user' WHEN movie_id IS NULL THEN 'missing_movie'
                WHEN sent IS NOT NULL AND exact IS NULL THEN 'bad_number' END AS problem
    FROM (SELECT user_id, movie_id, rating AS sent, try_cast(rating::VARCHAR AS DECIMAL(38, 18)) AS exact
          FROM raw_ratings)
"""

FLATTENED_RECORD_LISTS = union_all(
    f"""SELECT id AS movie_id, '{name}' AS list_name, item_no, item_key::VARCHAR AS item_key, item_name
        FROM {list_items("raw_movies", name, key)}"""
    for name, (key, _) in MOVIE_LISTS.items()
)

RATINGS_PROFILE = union_all(
    f"""SELECT coalesce(batch_no::VARCHAR, 'all') AS batch_scope, '{name}' AS column_name,
               count(*) AS n_rows, count(*) - count(v) AS n_missing, count(DISTINCT v) AS n_distinct,
               min(v)::DOUBLE AS min_value, max(v)::DOUBLE AS max_value
        FROM (SELECT batch_no, if({is_number(name)}, {name}, NULL) AS v FROM raw_ratings)
        GROUP BY ROLLUP (batch_no)"""
    for name in RATINGS_FILE.columns
)

_CHANGED_COLUMNS = ", ".join(
    f"if(bool_or(s.movie_id IS NOT NULL AND r.{name} IS DISTINCT FROM s.{name}), '{name}', NULL)"
    for name in (
        "budget",
        "original_language",
        "release_date",
        "revenue",
        "title",
        "vote_count",
    )
)
MOVIE_CHANGES = f"""
    SELECT batch_no, id AS movie_id, n_rows,
           CASE WHEN n_stored = 0 THEN 'new' WHEN changed_columns = '' THEN 'same' ELSE 'changed'
           END AS change_type, changed_columns
    FROM (SELECT batch_no, id, count(*) AS n_rows, count(s.movie_id) AS n_stored,
                 concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns
          FROM raw_movies r LEFT JOIN stored_movies s ON id = s.movie_id
          WHERE id IS NOT NULL GROUP BY batch_no, id)
"""

ORPHAN_REFERENCES = union_all(
    f"""SELECT '{relation}' AS relation, {key}::VARCHAR AS missing_key, count(*) AS n_rows
        FROM {source} WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {target})
        GROUP BY {key}"""
    for relation, source, key, target in (
        ("rating_movie", "stored_ratings", "movie_id", "stored_movies"),
        ("link_movie", "stored_movie_genre", "movie_id", "stored_movies"),
        ("link_genre", "stored_movie_genre", "genre_id", "stored_genre"),
        ("movie_date", "stored_movies", "release_date", "stored_date"),
    )
)

STALE_GENRE_LINKS = f"""
    WITH newest AS (
        SELECT id AS movie_id, max(batch_no) AS last_batch FROM raw_movies
        WHERE {json_elements("genres")} IS NOT NULL GROUP BY ALL
    ), listed AS (
        SELECT id AS movie_id, item_key AS genre_id, batch_no AS last_batch FROM {_GENRE_ITEMS}
    )
    SELECT * FROM stored_movie_genre JOIN newest USING (movie_id)
    ANTI JOIN listed USING (movie_id, genre_id, last_batch)
"""

REPAIRED_RATINGS = f"""
    SELECT min(user_movie_id) AS user_movie_id, user_id, movie_id,
           last(rating ORDER BY user_movie_id) FILTER ({is_number("rating")}) AS rating,
           count(*) - 1 AS rows_removed
    FROM stored_ratings GROUP BY user_id, movie_id
"""

DUPLICATE_MOVIE_LISTINGS = r"""
    SELECT movie_id, match_title, release_year,
           first(movie_id) OVER (listing ORDER BY vote_count DESC NULLS LAST, movie_id) AS kept_id,
           count(*) OVER listing AS group_size
    FROM (SELECT *, trim(regexp_replace(lower(title), '[ \t\r\n]+', ' ', 'g'), ' ') AS match_title,
                 year(release_date)::INT AS release_year FROM stored_movies)
    WHERE match_title <> '' AND release_year IS NOT NULL
    WINDOW listing AS (PARTITION BY match_title, release_year)
    QUALIFY group_size > 1
"""

_TRACKED_COLUMNS = "is_adult, budget, original_language, title, release_date, revenue"
MOVIE_VERSIONS = f"""
    WITH states AS (
        SELECT movie_id, {_TRACKED_COLUMNS}, NULL::INT AS from_batch FROM stored_movies
        UNION ALL
        SELECT movie_id, {_TRACKED_COLUMNS}, batch_no FROM (SELECT DISTINCT batch_no FROM raw_movies) b, LATERAL
            {deduplicate_movies("(SELECT * FROM raw_movies m WHERE m.batch_no = b.batch_no)")}
    ), changed AS (
        SELECT * FROM states WINDOW w AS (PARTITION BY movie_id ORDER BY from_batch NULLS FIRST)
        QUALIFY lag(row({_TRACKED_COLUMNS})) OVER w IS DISTINCT FROM row({_TRACKED_COLUMNS})
    )
    SELECT movie_id, (row_number() OVER w)::INT AS version_no, {_TRACKED_COLUMNS}, from_batch,
           lead(from_batch) OVER w AS to_batch
    FROM changed WINDOW w AS (PARTITION BY movie_id ORDER BY from_batch NULLS FIRST)
"""

_LATEST_FIRST = (
    "ORDER BY s.batch_no DESC, s.rated_at DESC NULLS LAST, s.rating DESC NULLS LAST"
)
RATING_TOTALS_BY_DELIVERY = f"""
    WITH sent AS (SELECT * FROM raw_ratings WHERE {HAS_BOTH_IDS}), table_rows AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_no FROM (
            SELECT user_id, movie_id, rating, -9999999999 AS born FROM stored_ratings
            UNION ALL
            SELECT user_id, movie_id, rating, batch_no
            FROM sent ANTI JOIN stored_ratings USING (user_id, movie_id)
            QUALIFY batch_no = min(batch_no) OVER (PARTITION BY user_id, movie_id))
    ), states AS (
        SELECT b.batch_no, row_no, t.movie_id, born,
               if(count(s.batch_no) > 0, first(s.rating {_LATEST_FIRST}), first(t.rating)) AS rating
        FROM table_rows t JOIN (SELECT DISTINCT batch_no FROM sent) b ON b.batch_no >= born
        LEFT JOIN sent s ON (s.user_id, s.movie_id) = (t.user_id, t.movie_id)
            AND s.batch_no > born AND s.batch_no <= b.batch_no
        GROUP BY ALL
        UNION ALL SELECT NULL, row_no, movie_id, born, rating FROM table_rows
    ), compared AS (
        SELECT *, lag(rating) OVER (PARTITION BY row_no ORDER BY batch_no NULLS FIRST) AS old FROM states
    )
    SELECT batch_no, movie_id, count(*) FILTER (born = batch_no) AS n_inserted,
           count(*) FILTER (old IS DISTINCT FROM rating) AS n_altered,
           count(*) FILTER ({IS_VALID_RATING}) AS n_ratings, avg(rating) FILTER ({IS_VALID_RATING}) AS mean_rating
    FROM compared WHERE batch_no IS NOT NULL GROUP BY ALL HAVING n_inserted + n_altered > 0
"""


def _valid_stored_rows(table: Table) -> str:
    length_checks = (
        f"coalesce(length(rtrim({name}, ' ')), 0) <= {limit}"
        for name, limit in table.max_length.items()
    )
    return f"(SELECT DISTINCT * FROM stored_{table.name} WHERE {' AND '.join(length_checks) or 'true'})"


_LOADED_INTO_DATABASE = {
    RATINGS: (RATINGS_AFTER_FILE_LOAD, "rating"),
    MOVIES: (
        _upsert(_valid_stored_rows(MOVIES), f"({STAGED_MOVIES})", "movie_id"),
        "revenue",
    ),
    MOVIE_GENRE: (
        f"SELECT * FROM stored_movie_genre UNION {STAGED_MOVIE_GENRES}",
        "genre_id",
    ),
    GENRE: (
        _upsert(
            _valid_stored_rows(GENRE),
            _genres(_MOVIES_FILE, _NAME_WITHIN_MAX_LENGTH),
            "genre_id",
        ),
        "length(genre_name)",
    ),
    DATE: (
        _upsert(_valid_stored_rows(DATE), f"({STAGED_DATES})", "release_date"),
        "week_no",
    ),
    CPI: (
        _upsert(_valid_stored_rows(CPI), f"({STAGED_CPI})", "date_cd"),
        "consumer_price_index",
    ),
}
DATABASE_LOAD_TOTALS = union_all(
    f"""SELECT 'movies' AS schema_name, '{table.name}' AS table_name,
               (SELECT count(*) FROM {_valid_stored_rows(table)}) AS rows_before, count(*) AS rows_after,
               coalesce(sum({value_expr}) FILTER (isfinite({value_expr}::DOUBLE)), 0)::DOUBLE AS control_total
        FROM ({merge_query})"""
    for table, (merge_query, value_expr) in _LOADED_INTO_DATABASE.items()
)
