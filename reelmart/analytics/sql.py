"""DuckDB reference queries that define the expected output of the analytics reports."""

from reelmart.sql import CURRENT_RATINGS, RATING_EVENTS, list_items, union_all

_PRICE_INDEX = """(
    SELECT date_cd, consumer_price_index::DOUBLE AS price_index FROM stored_cpi
    WHERE consumer_price_index > 0 AND isfinite(consumer_price_index)
)"""

_FINANCED = "stored_movies WHERE budget > 0 AND revenue > 0"
_DECADE = "(year(release_date) // 10 * 10)::INT"

_CREDITS = f"""(
    SELECT id AS movie_id, item_key AS studio_id, min(item_name) AS studio_name
    FROM {list_items("raw_movies", "production_companies")}
    WHERE id IS NOT NULL AND item_key IS NOT NULL GROUP BY ALL
)"""

CPI_MONTHLY_SERIES = f"""
    WITH months AS (
        SELECT unnest(generate_series(date_trunc('month', min(date_cd)), max(date_cd),
                                      INTERVAL 1 MONTH))::DATE AS month_start
        FROM {_PRICE_INDEX}
    )
    SELECT month_start, price_index, date_cd < month_start AS is_filled,
           price_index / lag(price_index, 12) OVER (ORDER BY month_start) AS yearly_ratio
    FROM months ASOF JOIN {_PRICE_INDEX} ON last_day(month_start) >= date_cd
"""

INFLATION_ADJUSTED_BOX_OFFICE = f"""
    WITH base AS (SELECT arg_max(price_index, date_cd) FROM {_PRICE_INDEX})
    SELECT movie_id, date_cd AS index_date,
           if(budget > 0, budget * (FROM base) / price_index, NULL) AS real_budget,
           if(revenue > 0, revenue * (FROM base) / price_index, NULL) AS real_revenue
    FROM stored_movies ASOF LEFT JOIN {_PRICE_INDEX} ON release_date >= date_cd
"""

_BOX_OFFICE_TOTALS = """
    count(*) AS n_movies, sum(budget)::DOUBLE AS total_budget, sum(revenue)::DOUBLE AS total_revenue,
    sum(revenue) / sum(budget) AS return_multiple
"""
GENRE_YEAR_BOX_OFFICE = f"""
    WITH movies AS (
        SELECT *, year(release_date)::INT AS release_year FROM {_FINANCED} AND release_date IS NOT NULL
    ), linked AS (SELECT * FROM movies LEFT JOIN stored_movie_genre USING (movie_id))
    SELECT 'genre_year' AS grain, genre_id, release_year, {_BOX_OFFICE_TOTALS} FROM linked GROUP BY ALL
    UNION ALL SELECT 'genre', genre_id, NULL, {_BOX_OFFICE_TOTALS} FROM linked GROUP BY ALL
    UNION ALL SELECT 'year', NULL, release_year, {_BOX_OFFICE_TOTALS} FROM movies GROUP BY ALL
    UNION ALL SELECT 'all', NULL, NULL, {_BOX_OFFICE_TOTALS} FROM movies HAVING count(*) > 0
"""

RELEASE_MONTH_RETURNS = f"""
    SELECT release_decade, release_month, count(*) AS n_movies,
           median(revenue / budget) AS median_multiple,
           avg((revenue > budget)::INT) AS profitable_share,
           sum(revenue) / sum(sum(revenue)) OVER (PARTITION BY release_decade) AS revenue_share
    FROM (SELECT *, {_DECADE} AS release_decade, month(release_date)::INT AS release_month
          FROM {_FINANCED} AND release_date IS NOT NULL)
    GROUP BY release_decade, release_month
"""

BUDGET_DECILE_RETURNS = f"""
    SELECT decile, count(*) AS n_movies, min(budget) AS min_budget, max(budget) AS max_budget,
           sum(revenue) / sum(budget) AS return_multiple,
           avg((revenue > budget)::INT) AS profitable_share
    FROM (SELECT *, (ntile(10) OVER (ORDER BY budget, movie_id))::INT AS decile FROM {_FINANCED})
    GROUP BY ALL
"""

_FACTOR_CORRELATIONS = union_all(
    f"""SELECT '{name}' AS factor, count(*) AS n_movies,
               if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
               if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS spearman
        FROM (SELECT x, y,
                     rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS x_rank,
                     rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS y_rank
              FROM (SELECT ({value})::DOUBLE AS x, revenue AS y FROM movies) WHERE isfinite(x))"""
    for name, value in {
        "budget": "if(budget > 0, budget, NULL)",
        "popularity": "popularity",
        "vote_count": "vote_count",
        "vote_average": "vote_average",
        "release_year": "year(release_date)",
        "mean_rating": "mean_rating",
    }.items()
)
SUCCESS_FACTOR_CORRELATIONS = f"""
    WITH means AS (SELECT movie_id, avg(rating) AS mean_rating FROM {CURRENT_RATINGS} GROUP BY ALL),
    movies AS (SELECT * FROM stored_movies LEFT JOIN means USING (movie_id) WHERE revenue > 0)
    {_FACTOR_CORRELATIONS}
"""

GENRE_PAIR_LIFT = """
    WITH links AS (
        SELECT movie_id, genre_id, revenue, count(*) OVER (PARTITION BY genre_id) AS genre_size
        FROM stored_movie_genre JOIN stored_movies USING (movie_id)
    )
    SELECT a.genre_id AS genre_a, b.genre_id AS genre_b, count(*) AS n_movies,
           count(*) * (SELECT count(DISTINCT movie_id) FROM links)
               / (a.genre_size * b.genre_size) AS lift,
           avg(a.revenue) FILTER (a.revenue > 0) AS mean_revenue
    FROM links a JOIN links b ON a.movie_id = b.movie_id AND a.genre_id < b.genre_id
    GROUP BY a.genre_id, b.genre_id, a.genre_size, b.genre_size
"""

STUDIO_PERFORMANCE = f"""
    SELECT studio_id, min(studio_name) AS studio_name, count(*) AS n_movies,
           count(revenue) AS n_with_revenue, sum(revenue)::DOUBLE AS total_revenue,
           first(movie_id ORDER BY revenue DESC, movie_id) FILTER (revenue > 0) AS top_movie_id
    FROM {_CREDITS} LEFT JOIN (
        SELECT id AS movie_id, max(revenue) AS revenue FROM raw_movies WHERE revenue > 0 GROUP BY ALL
    ) USING (movie_id)
    GROUP BY ALL
"""

COPRODUCTION_GROUPS = f"""
    WITH RECURSIVE credits AS {_CREDITS}, partners AS (
        SELECT DISTINCT a.studio_id, b.studio_id AS partner_id
        FROM credits a JOIN credits b USING (movie_id)
    ), reached (studio_id, origin) AS (
        SELECT studio_id, studio_id FROM partners GROUP BY studio_id
        HAVING min(partner_id) = studio_id
        UNION
        SELECT partner_id, origin FROM reached JOIN partners USING (studio_id)
        WHERE partner_id > origin
    )
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT studio_id, min(origin) AS group_id FROM reached GROUP BY ALL)
"""

FRANCHISE_SEQUELS = """
    WITH films AS (
        SELECT id AS movie_id, belongs_to_collection AS collection_id, release_date,
               if(revenue > 0, revenue, NULL) AS earned
        FROM raw_movies
        WHERE id IS NOT NULL AND belongs_to_collection IS NOT NULL AND release_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id
            ORDER BY batch_no DESC, revenue DESC NULLS LAST, belongs_to_collection, release_date) = 1
    )
    SELECT movie_id, collection_id, (row_number() OVER series)::INT AS film_no,
           (release_date - lag(release_date) OVER series)::INT AS days_since_previous,
           earned / lag(earned) OVER series AS ratio_to_previous,
           earned / first_value(earned) OVER series AS ratio_to_first
    FROM films
    WINDOW series AS (PARTITION BY collection_id ORDER BY release_date, movie_id)
    QUALIFY count(*) OVER (PARTITION BY collection_id) > 1
"""

MOVIE_RATING_SUMMARY = f"""
    SELECT movie_id, title, count(*) AS n_ratings, avg(rating) AS mean_rating,
           stddev_samp(rating) AS stddev_rating, median(rating) AS median_rating,
           avg((rating >= 4)::INT) AS like_share
    FROM {CURRENT_RATINGS} LEFT JOIN stored_movies USING (movie_id) GROUP BY ALL
"""

TOP_MOVIES_BY_GENRE = f"""
    WITH ratings AS {CURRENT_RATINGS}, scores AS (
        SELECT movie_id, count(*) AS n_ratings,
               (sum(rating) + 25 * (SELECT avg(rating) FROM ratings)) / (count(*) + 25) AS score
        FROM ratings GROUP BY movie_id
    )
    SELECT genre_id,
           (row_number() OVER (PARTITION BY genre_id ORDER BY round(score, 9) DESC, movie_id))::INT
               AS rank_no,
           movie_id, title, n_ratings, score
    FROM scores JOIN stored_movies USING (movie_id) JOIN stored_movie_genre USING (movie_id)
    QUALIFY rank_no <= 10
"""

RATINGS_CUBE = f"""
    SELECT ['language_decade', 'language', 'decade', 'all']
               [grouping(original_language, release_decade) + 1] AS grain,
           original_language, release_decade, count(*) AS n_ratings,
           count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
           avg(rating) AS mean_rating
    FROM {CURRENT_RATINGS}
    LEFT JOIN (SELECT *, {_DECADE} AS release_decade FROM stored_movies) USING (movie_id)
    GROUP BY CUBE (original_language, release_decade) HAVING count(*) > 0
"""

RATINGS_WIDE_TABLE = """
    SELECT user_movie_id, user_id, movie_id, rating, title, release_date,
           coalesce(names, '') AS genre_names, consumer_price_index AS release_index
    FROM stored_ratings
    LEFT JOIN stored_movies USING (movie_id)
    LEFT JOIN (SELECT movie_id, string_agg(genre_name, '|' ORDER BY genre_id) AS names
               FROM stored_movie_genre JOIN stored_genre USING (genre_id) GROUP BY ALL) USING (movie_id)
    LEFT JOIN stored_cpi ON date_cd = date_trunc('month', release_date)
"""

RATING_CONCENTRATION = """
    WITH audiences AS (
        SELECT movie_id, count(DISTINCT user_id) AS n_users
        FROM stored_ratings FULL JOIN stored_movies USING (movie_id) GROUP BY ALL
    )
    SELECT movie_id, n_users, row_number() OVER chart AS rank_no,
           sum(n_users) OVER chart / nullif(sum(n_users) OVER (), 0) AS cumulative_share,
           5 * (sum(n_users) OVER chart - n_users) < 4 * sum(n_users) OVER () AS in_head
    FROM audiences WINDOW chart AS (ORDER BY n_users DESC, movie_id)
"""

MOVIE_MONTHLY_TREND = f"""
    WITH ratings AS (
        SELECT *, date_trunc('month', rating_date)::DATE AS month_start FROM {RATING_EVENTS}
    )
    SELECT DISTINCT movie_id, month_start,
           count(*) OVER this_month AS n_ratings, avg(rating) OVER this_month AS mean_rating,
           count(*) OVER so_far AS running_ratings, avg(rating) OVER so_far AS running_mean,
           avg(rating) OVER (PARTITION BY movie_id ORDER BY month_start
               RANGE BETWEEN INTERVAL 2 MONTH PRECEDING AND CURRENT ROW) AS trailing_mean
    FROM ratings
    WINDOW this_month AS (PARTITION BY movie_id, month_start),
           so_far AS (PARTITION BY movie_id ORDER BY month_start)
"""

WEEKLY_TRENDING_MOVIES = f"""
    WITH weeks AS (
        SELECT movie_id, date_trunc('week', rating_date)::DATE AS week_start,
               count(DISTINCT user_id) AS n_users
        FROM {RATING_EVENTS} GROUP BY ALL
    ), compared AS (
        SELECT w.*, coalesce(p.n_users, 0) AS previous_users
        FROM weeks w LEFT JOIN weeks p ON p.movie_id = w.movie_id AND p.week_start = w.week_start - 7
    )
    SELECT week_start,
           (row_number() OVER (PARTITION BY week_start
                ORDER BY n_users - previous_users DESC, movie_id))::INT AS rank_no,
           movie_id, n_users, previous_users
    FROM compared WHERE n_users > previous_users QUALIFY rank_no <= 10
"""

RATING_BURSTS = f"""
    WITH ratings AS {RATING_EVENTS}, busy AS (
        SELECT movie_id, rating_date, count(*) AS n_ratings, avg(rating) AS mean_rating
        FROM ratings GROUP BY ALL HAVING count(*) >= 20
    )
    SELECT b.*, count(r.rating) AS prior_ratings, avg(r.rating) AS prior_mean
    FROM busy b LEFT JOIN ratings r
      ON r.movie_id = b.movie_id AND r.rating_date BETWEEN b.rating_date - 28 AND b.rating_date - 1
    GROUP BY ALL HAVING 28 * n_ratings > 10 * prior_ratings
"""

COHORT_RETENTION = f"""
    WITH ratings AS {RATING_EVENTS}, members AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_users
        FROM (SELECT user_id, date_trunc('month', min(rating_date))::DATE AS cohort_month
              FROM ratings GROUP BY ALL)
    )
    SELECT cohort_month, date_diff('month', cohort_month, rating_date)::INT AS months_since,
           count(DISTINCT user_id) AS active_users, cohort_users,
           count(DISTINCT user_id) / cohort_users AS retention
    FROM ratings JOIN members USING (user_id) GROUP BY cohort_month, months_since, cohort_users
"""

USER_ACTIVITY_SUMMARY = f"""
    SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
           avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating,
           epoch_ms(min(rated_at) * 1000) AS first_at, epoch_ms(max(rated_at) * 1000) AS last_at,
           count(DISTINCT rating_date) AS active_days, max(that_day) AS busiest_day_ratings
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id, rating_date) AS that_day FROM {RATING_EVENTS})
    GROUP BY ALL
"""

USER_GENRE_AFFINITY = f"""
    SELECT user_id, genre_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
           count(*) / n_all AS rating_share, avg(rating) / mean_all AS affinity
    FROM (SELECT *, count(*) OVER own AS n_all, avg(rating) OVER own AS mean_all
          FROM {CURRENT_RATINGS} WINDOW own AS (PARTITION BY user_id))
    JOIN stored_movie_genre USING (movie_id) GROUP BY user_id, genre_id, n_all, mean_all
"""
