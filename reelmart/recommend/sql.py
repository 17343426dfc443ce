"""Brute-force DuckDB reference queries that define the expected output of the recommendation jobs."""

from reelmart.sql import CURRENT_RATINGS, LIKES, RATING_EVENTS, latest_ratings

SIMILAR_MOVIES = f"""
    WITH ratings AS (
        SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY movie_id)) AS norm FROM {CURRENT_RATINGS}
    ), pairs AS (
        SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS common_users,
               sum(a.rating * b.rating) / (a.norm * b.norm) AS similarity
        FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
        GROUP BY a.movie_id, b.movie_id, a.norm, b.norm HAVING count(*) >= 3
    )
    SELECT movie_id,
           (row_number() OVER (PARTITION BY movie_id
                ORDER BY round(similarity, 9) DESC, similar_id))::INT AS rank_no,
           similar_id, common_users, similarity
    FROM pairs QUALIFY rank_no <= 10
"""

ITEM_BASED_RECOMMENDATIONS = f"""
    WITH scores AS (
        SELECT user_id, similar_id AS movie_id, sum(similarity) AS score
        FROM {LIKES} JOIN ({SIMILAR_MOVIES}) USING (movie_id) GROUP BY user_id, similar_id
    )
    SELECT user_id,
           (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id))::INT
               AS rank_no,
           movie_id, score
    FROM scores ANTI JOIN stored_ratings USING (user_id, movie_id) QUALIFY rank_no <= 5
"""

SIMILAR_USERS = """
    WITH lists AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS size
        FROM (SELECT DISTINCT user_id, movie_id FROM stored_ratings) QUALIFY size >= 20
    )
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS common_movies,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM lists a JOIN lists b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id, a.size, b.size HAVING jaccard >= 0.5
"""

SIMILAR_OVERVIEWS = r"""
    WITH plots AS (
        SELECT id AS movie_id,
               regexp_extract_all(lower(first(overview ORDER BY batch_no DESC, overview)), '\pL+') AS words
        FROM raw_movies WHERE id IS NOT NULL AND overview IS NOT NULL
        GROUP BY id HAVING list_unique(words) >= 5
    ), weights AS (
        SELECT movie_id, word,
               count(*) * ln((SELECT count(*) FROM plots) / count(*) OVER (PARTITION BY word)) AS w
        FROM (SELECT movie_id, unnest(words) AS word FROM plots) GROUP BY movie_id, word
    ), vectors AS (
        SELECT movie_id, word, w / sqrt(sum(w * w) OVER (PARTITION BY movie_id)) AS unit
        FROM weights WHERE w > 0
    )
    SELECT a.movie_id, b.movie_id AS similar_id, sum(a.unit * b.unit) AS similarity
    FROM vectors a JOIN vectors b ON a.word = b.word AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id HAVING similarity >= 0.3
    QUALIFY row_number() OVER (PARTITION BY a.movie_id ORDER BY round(similarity, 9) DESC, similar_id) <= 5
"""

POPULAR_UNSEEN_MOVIES = f"""
    WITH likes AS {LIKES}, chart AS (SELECT movie_id, count(*) AS n_likes FROM likes GROUP BY ALL),
    favourites AS (
        SELECT user_id, genre_id FROM likes JOIN stored_movie_genre USING (movie_id)
        GROUP BY user_id, genre_id
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre_id) = 1
    ), candidates AS (
        SELECT user_id, movie_id, genre_id, n_likes
        FROM favourites JOIN stored_movie_genre USING (genre_id) JOIN chart USING (movie_id)
        UNION ALL
        SELECT user_id, movie_id, NULL, n_likes
        FROM (SELECT user_id FROM stored_ratings EXCEPT SELECT user_id FROM favourites), chart
    )
    SELECT user_id,
           (row_number() OVER (PARTITION BY user_id ORDER BY n_likes DESC, movie_id))::INT AS rank_no,
           movie_id, genre_id, n_likes
    FROM candidates ANTI JOIN stored_ratings USING (user_id, movie_id) QUALIFY rank_no <= 5
"""

RECOMMENDATION_BACKTEST = f"""
    WITH kept AS {latest_ratings(RATING_EVENTS)},
    past AS (SELECT * FROM kept WHERE rated_at < epoch(DATE '2024-07-01')),
    relevant AS (SELECT * FROM kept WHERE rated_at >= epoch(DATE '2024-07-01') AND rating >= 4),
    chart AS (SELECT movie_id, count(*) AS n_likes FROM past WHERE rating >= 4 GROUP BY ALL),
    lists AS (
        SELECT user_id, movie_id,
               row_number() OVER (PARTITION BY user_id ORDER BY n_likes DESC, movie_id) AS place
        FROM (SELECT * FROM (SELECT DISTINCT user_id FROM relevant), chart)
        ANTI JOIN past USING (user_id, movie_id) QUALIFY place <= 10
    )
    SELECT user_id, n_relevant, n_hits, n_hits / 10 AS precision_at_10,
           n_hits / n_relevant AS recall_at_10,
           gain / list_sum([1 / log2(i + 1) FOR i IN generate_series(1, least(10, n_relevant))])
               AS ndcg_at_10
    FROM (SELECT user_id, count(*) AS n_relevant, count(place) AS n_hits,
                 coalesce(sum(1 / log2(place + 1)), 0) AS gain
          FROM relevant LEFT JOIN lists USING (user_id, movie_id) GROUP BY ALL)
"""

LIKED_TOGETHER_RULES = f"""
    WITH likes AS {LIKES}, conditions AS (
        SELECT *, count(*) OVER (PARTITION BY if_movie_a, if_movie_b) AS n_if FROM (
            SELECT user_id, movie_id AS if_movie_a, NULL::BIGINT AS if_movie_b FROM likes
            UNION ALL
            SELECT user_id, a.movie_id, b.movie_id FROM likes a JOIN likes b USING (user_id)
            WHERE a.movie_id < b.movie_id
        ) QUALIFY n_if >= 5
    )
    SELECT if_movie_a, if_movie_b, movie_id AS then_movie, count(*) AS n_users,
           count(*) / n_if AS confidence,
           count(*) / n_if * (SELECT count(DISTINCT user_id) FROM likes) / n_then AS lift
    FROM conditions
    JOIN (SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_then FROM likes) USING (user_id)
    WHERE movie_id <> if_movie_a AND movie_id IS DISTINCT FROM if_movie_b
    GROUP BY if_movie_a, if_movie_b, movie_id, n_if, n_then HAVING n_users >= 5 AND confidence >= 0.25
"""

NEXT_MOVIE_TRANSITIONS = f"""
    WITH steps AS (
        SELECT movie_id,
               lead(movie_id) OVER (PARTITION BY user_id ORDER BY min(rated_at), movie_id)
                   AS next_movie_id
        FROM {RATING_EVENTS} GROUP BY user_id, movie_id
    )
    SELECT movie_id,
           (row_number() OVER (PARTITION BY movie_id ORDER BY count(*) DESC, next_movie_id))::INT
               AS rank_no,
           next_movie_id, count(*) AS n_users,
           count(*) / sum(count(*)) OVER (PARTITION BY movie_id) AS probability
    FROM steps WHERE next_movie_id IS NOT NULL GROUP BY movie_id, next_movie_id QUALIFY rank_no <= 5
"""

_WALK_STEPS = ", ".join(f"""step_{step + 1} AS (
        SELECT movie_id, count(*) AS n_likes,
               0.15 / (SELECT count(*) FROM step_0) + 0.85 * sum(received / n_liked) AS score
        FROM likes JOIN (
            SELECT user_id, sum(score / n_likes) AS received, count(*) AS n_liked
            FROM likes JOIN step_{step} USING (movie_id) GROUP BY user_id
        ) USING (user_id) GROUP BY movie_id
    )""" for step in range(10))
MOVIE_WALK_RANK = f"""
    WITH likes AS {LIKES}, step_0 AS (
        SELECT movie_id, count(*) AS n_likes, 1 / count(*) OVER () AS score FROM likes GROUP BY movie_id
    ), {_WALK_STEPS}
    SELECT * FROM step_10
"""
