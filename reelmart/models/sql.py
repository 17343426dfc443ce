"""DuckDB reference SQL for the rating bias baseline, the only model with an exact expected result."""

from reelmart.sql import CURRENT_RATINGS

_ITERATION_CTES = ", ".join(f"""movies_{iteration + 1} AS (
        SELECT movie_id, count(*) AS n_ratings, sum(excess - bias) / (count(*) + 10) AS bias
        FROM ratings JOIN users_{iteration} USING (user_id) GROUP BY movie_id
    ), users_{iteration + 1} AS (
        SELECT user_id, count(*) AS n_ratings, sum(excess - bias) / (count(*) + 15) AS bias
        FROM ratings JOIN movies_{iteration + 1} USING (movie_id) GROUP BY user_id
    )""" for iteration in range(10))

RATING_BIAS_BASELINE = f"""
    WITH ratings AS (SELECT *, rating - avg(rating) OVER () AS excess FROM {CURRENT_RATINGS}),
    users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM ratings), {_ITERATION_CTES}
    SELECT entity_type, entity_id, n_ratings, bias + (SELECT avg(rating) FROM ratings) AS baseline
    FROM (SELECT 'user', * FROM users_10 UNION ALL SELECT 'movie', * FROM movies_10)
        AS fitted (entity_type, entity_id, n_ratings, bias)
"""
