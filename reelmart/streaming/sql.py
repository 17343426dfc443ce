"""DuckDB reference queries for each streaming job's output once all input has been processed."""

from reelmart.model import RATINGS_FILE
from reelmart.sql import (
    HAS_BOTH_IDS,
    HAS_VALID_TIMESTAMP,
    IS_VALID_RATING,
    RATING_DATE,
    RATING_EVENTS,
    deduplicate_movies,
    csv_rows,
    latest_ratings,
)

INGESTED_RATINGS = (
    f"SELECT DISTINCT * FROM {csv_rows(RATINGS_FILE)} WHERE {HAS_BOTH_IDS}"
)

LATEST_RATINGS = f"SELECT * FROM {latest_ratings('raw_ratings')}"

LATEST_MOVIES = f"""
    WITH delivered AS {deduplicate_movies("raw_movies", "batch_no DESC,", ", batch_no AS source_batch")}
    SELECT * FROM delivered
    UNION ALL SELECT *, NULL FROM stored_movies ANTI JOIN delivered USING (movie_id)
"""

DAILY_MOVIE_RATINGS = f"""
    SELECT movie_id, rating_date, count(*) AS n_ratings, avg(rating) AS mean_rating,
           count(*) FILTER (rating >= 4) AS n_likes
    FROM {RATING_EVENTS} GROUP BY ALL
"""

GENRE_SLIDING_WEEK = f"""
    SELECT genre_id, window_start, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM (SELECT *, {RATING_DATE} - unnest(range(7))::INT AS window_start
          FROM raw_ratings WHERE {IS_VALID_RATING} AND {HAS_VALID_TIMESTAMP})
    JOIN stored_movie_genre USING (movie_id) GROUP BY ALL
"""

RATING_SESSIONS = f"""
    WITH gaps AS (
        SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS gap
        FROM raw_ratings WHERE user_id IS NOT NULL AND {HAS_VALID_TIMESTAMP}
    )
    SELECT user_id, epoch_ms(min(rated_at) * 1000) AS first_at, epoch_ms(max(rated_at) * 1000) AS last_at,
           count(*) AS n_rows, avg(rating) FILTER ({IS_VALID_RATING}) AS mean_rating
    FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting
          FROM gaps)
    GROUP BY user_id, sitting
"""

DAILY_LATENESS = f"""
    WITH timed AS (SELECT * FROM raw_ratings WHERE {HAS_VALID_TIMESTAMP}), judged AS (
        SELECT *, coalesce(
            rated_at < (SELECT max(e.rated_at) FROM timed e WHERE e.batch_no < t.batch_no) - 604800,
            false) AS is_late
        FROM timed t
    )
    SELECT {RATING_DATE} AS rating_date, count(*) FILTER (NOT is_late) AS n_on_time,
           count(*) FILTER (is_late) AS n_late,
           avg(rating) FILTER (NOT is_late AND {IS_VALID_RATING}) AS mean_rating
    FROM judged GROUP BY ALL
"""

RATINGS_AWAITING_MOVIES = f"""
    WITH known AS (
        SELECT movie_id, min(batch_no) AS known_from FROM (
            SELECT id AS movie_id, batch_no FROM raw_movies
            UNION ALL SELECT movie_id, '-infinity'::DOUBLE FROM stored_movies
        ) GROUP BY ALL
    )
    SELECT movie_id, count(*) FILTER (known_from <= batch_no) AS n_direct,
           count(*) FILTER (known_from > batch_no) AS n_delayed,
           count(*) FILTER (known_from IS NULL) AS n_pending
    FROM raw_ratings LEFT JOIN known USING (movie_id) WHERE {HAS_BOTH_IDS} GROUP BY ALL
"""
