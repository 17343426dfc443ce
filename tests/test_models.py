"""Tests for ML models: holdout accuracy, data leakage, and valid output on edge-case or empty input."""

import math
import random
from datetime import date

import numpy as np
import pytest
from reelmart.models.forecasts import predict_hits, predict_revenue
from reelmart.models.genres import suggest_genres
from reelmart.models.segments import audience_segments
from reelmart.models.success_factors import FACTORS, success_factor_importance
from reelmart.scratch import materialize
from reelmart.sql import RATING_EVENTS, latest_ratings, list_items
from tests.awkward import build_edge_case_tables, movie
from tests.support import assert_rows_equal, query, write_dataset

DEDUPLICATED_RATINGS = latest_ratings(RATING_EVENTS)
IS_HELD_OUT = """count(*) OVER (PARTITION BY user_id) >= 5
    AND row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC) = 1"""
MOVIES_WITH_FINANCIALS = "stored_movies WHERE budget > 0 AND revenue > 0"
IS_RECENT = "release_date >= '2015-01-01'"


def rmse(labels, predictions) -> float:
    return float(np.sqrt(np.mean((np.array(labels) - np.array(predictions)) ** 2)))


def area_under_curve(positives, negatives) -> float:
    return float(np.mean(np.sign(np.subtract.outer(positives, negatives))) + 1) / 2


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_within_segment_variance_is_below_total_variance(
    spark, request, tmp_path, dataset
):
    data_dir = request.getfixturevalue(dataset)
    profiles_path = str(tmp_path / "profiles")
    genre_counts = query(
        data_dir,
        """SELECT user_id, n_movies, genre_id, count(*)
           FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n_movies
                 FROM (SELECT DISTINCT user_id, movie_id FROM stored_ratings))
           JOIN stored_movie_genre USING (movie_id) WHERE n_movies >= 10 GROUP BY ALL""",
    )
    rows = audience_segments(spark, data_dir, output=profiles_path).collect()
    assert_rows_equal(
        [row[:2] for row in rows], list({count_row[:2] for count_row in genre_counts})
    )

    users = [row.user_id for row in rows]
    genres = sorted({count_row[2] for count_row in genre_counts})
    genre_shares = np.zeros((len(users), len(genres)))
    for user, _, genre, n in genre_counts:
        genre_shares[users.index(user), genres.index(genre)] = n
    genre_shares /= genre_shares.sum(axis=1, keepdims=True)
    segments = {
        n: genre_shares[[row.segment_no == n for row in rows]] for n in range(1, 9)
    }
    within_segment_sse = sum(
        len(members) * members.var(axis=0).sum() for members in segments.values()
    )
    assert (
        within_segment_sse < 0.68 * len(genre_shares) * genre_shares.var(axis=0).sum()
    )
    for segment_no, n_users, genre, share in spark.read.parquet(
        profiles_path
    ).collect():
        members = segments[segment_no]
        assert (n_users, share) == (
            len(members),
            pytest.approx(members[:, genres.index(genre)].mean()),
        )


def test_revenue_forecasts_outperform_mean_baseline(spark, sample_dir):
    rows = predict_revenue(spark, sample_dir).collect()
    holdout_rows = query(
        sample_dir,
        f"SELECT movie_id, ln(revenue) FROM {MOVIES_WITH_FINANCIALS} AND {IS_RECENT}",
    )
    ((train_mean,),) = query(
        sample_dir,
        f"SELECT avg(ln(revenue)) FROM {MOVIES_WITH_FINANCIALS} AND NOT {IS_RECENT}",
    )
    assert_rows_equal([row[:2] for row in rows], holdout_rows)
    labels = [row.log_revenue for row in rows]
    assert rmse(labels, [row.predicted_log_revenue for row in rows]) < 0.8 * rmse(
        labels, train_mean
    )


def test_hit_predictions_exceed_auc_threshold(spark, larger_dir):
    rows = predict_hits(spark, larger_dir).collect()
    positives, negatives = (
        [row.hit_probability for row in rows if row.is_hit == label]
        for label in (True, False)
    )
    assert area_under_curve(positives, negatives) > 0.7


@pytest.mark.parametrize("job", [predict_revenue, predict_hits])
def test_post_release_data_does_not_leak_into_forecasts(
    spark, awkward_dir, tmp_path, job
):
    tables = build_edge_case_tables()
    tables["stored_movies"] = [
        (
            (*row[:5], 99.0, row[6], 12_345, 99, 9.9)
            if row[6] and row[6].year >= 2015 and row[7] > 0
            else row
        )
        for row in tables["stored_movies"]
    ]
    forecasts, perturbed_forecasts = (
        [row[::2] for row in job(spark, data_dir).collect()]
        for data_dir in (awkward_dir, write_dataset(tmp_path, **tables))
    )
    assert forecasts and all(math.isfinite(value) for _, value in forecasts)
    assert_rows_equal(perturbed_forecasts, forecasts)


def test_forecasts_fall_back_to_neutral_defaults_without_training_data(spark, tmp_path):
    new_movie = (1, "False", 100, "en", "New", None, date(2020, 1, 1), 200, None, None)
    data_dir = write_dataset(tmp_path, stored_movies=[new_movie])
    assert_rows_equal(
        predict_revenue(spark, data_dir), [(1, math.log(200), math.log(100))]
    )
    assert_rows_equal(predict_hits(spark, data_dir), [(1, True, 0.5)])


def test_suggested_genres_mostly_match_source_genres(spark, sample_dir):
    suggested = dict(suggest_genres(spark, sample_dir).collect())
    items_sql = f"{list_items('raw_movies', 'genres')} WHERE item_key IS NOT NULL"
    source_genres = dict(
        query(sample_dir, f"SELECT id, list(item_key) FROM {items_sql} GROUP BY id")
    )
    matches = [
        genre in source_genres[movie_id]
        for movie_id, genre in suggested.items()
        if movie_id in source_genres
    ]
    assert len(matches) > 100 and np.mean(matches) > 0.7


def test_out_of_vocabulary_overview_falls_back_to_most_frequent_genre(spark, tmp_path):
    overviews = [
        "ghost house",
        "laugh joke",
        "joke party",
        "A GHOST!",
        " ",
        "unheard",
        None,
    ]
    movies = [movie(id=i, overview=overview) for i, overview in enumerate(overviews)]
    movie_genres = [(0, 27), (1, 35), (2, 35)]
    labeled_dir = write_dataset(
        tmp_path / "linked", raw_movies=movies, stored_movie_genre=movie_genres
    )
    assert_rows_equal(suggest_genres(spark, labeled_dir), [(3, 27), (4, 35), (5, 35)])
    assert suggest_genres(
        spark, write_dataset(tmp_path / "unlinked", raw_movies=movies)
    ).isEmpty()


def test_factor_importance_recovers_known_effects_in_synthetic_data(spark, tmp_path):
    rng = random.Random(10)
    movies = []
    for i in range(1_500):
        budget = math.exp(rng.uniform(10, 18))
        genre = rng.randrange(2)
        movies.append(
            movie(
                id=i,
                budget=int(budget),
                genres=f"[{{'id': {genre}}}]",
                production_companies=f"[{{'id': {rng.randrange(700)}}}]",
                belongs_to_collection=i,
                release_date=date(2020, rng.randint(1, 12), 1),
                revenue=int(budget * math.exp(2 * genre + rng.gauss(0, 1))),
            )
        )
    data_dir = write_dataset(
        tmp_path, raw_movies=movies, stored_cpi=[(date(2000, 1, 1), 100.0)]
    )
    actual = {
        row.factor: row.importance
        for row in success_factor_importance(spark, data_dir).collect()
    }

    # Log budget has variance 64 / 12; the genre effect and the noise each have variance 1.
    expected = {"budget": 64 / 88, "genre": 12 / 88}
    assert actual == {
        name: pytest.approx(expected.get(name, 0), abs=0.03) for name in FACTORS
    }


@pytest.mark.parametrize("dataset", ["awkward_dir", "empty_dir"])
def test_importances_are_non_negative_and_sum_to_at_most_one(spark, request, dataset):
    rows = success_factor_importance(spark, request.getfixturevalue(dataset)).collect()
    assert sorted(row.factor for row in rows) == sorted(FACTORS)
    assert (
        all(row.importance >= -1e-9 for row in rows)
        and sum(row.importance for row in rows) <= 1 + 1e-9
    )


def test_rarest_of_300_genres_still_separate_user_segments(spark, tmp_path):
    movie_genres = [(1, genre) for genre in range(298)] + [(2, 298), (3, 299)]
    ratings = [(user, user, max(1, user - 2), 3.0) for user in range(6)]
    data_dir = write_dataset(
        tmp_path, stored_ratings=ratings, stored_movie_genre=movie_genres
    )
    segments = {
        row.user_id: row.segment_no
        for row in audience_segments(spark, data_dir, min_movies=1).collect()
    }
    assert len({segments[0], segments[4], segments[5]}) == 3


@pytest.mark.parametrize("job", [predict_revenue, predict_hits])
def test_rarest_of_1500_features_still_affects_forecast(spark, tmp_path, job):
    def make_row(movie_id, year, revenue):
        return (
            movie_id,
            "False",
            10_000,
            "en",
            "title",
            1.0,
            date(year, 1, 1),
            revenue,
            1,
            5.0,
        )

    movies = [make_row(n, 2000, 10_000 + n) for n in range(20)] + [
        make_row(20, 2000, 10**7)
    ]
    genre_rows = [
        (n, genre) for genre in range(1_499) for n in (genre % 10, genre % 10 + 10)
    ] + [(20, -1), (21, -1)]
    tables = {
        "stored_movies": [*movies, make_row(21, 2020, 1), make_row(22, 2020, 1)],
        "stored_movie_genre": genre_rows,
    }
    with_feature, without_feature = sorted(
        job(spark, write_dataset(tmp_path, **tables)).collect()
    )
    assert with_feature[2] > without_feature[2] + 0.01
