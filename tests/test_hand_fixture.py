"""Known results on the hand-made catalog of eight movies and four users.

Parameters are scaled down to the fixture: five ratings make a user active,
one rating makes a profile genre, two favourite genres, two votes make a
movie eligible.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratingscope.operators import cleaning, describe, evaluate, features, genres, predict, recommend

MIN_RATINGS, MIN_COUNT, TOP_N, MIN_VOTES, TOP_K = 5, 1, 2, 2, 10


@pytest.fixture(scope="module")
def active(hand_ratings, hand_movies):
    return cleaning.active_user_ratings(cleaning.current_ratings(hand_ratings), hand_movies, MIN_RATINGS).cache()


@pytest.fixture(scope="module")
def weights(hand_movies):
    tokens = features.genre_tokens(hand_movies)
    return features.genre_tfidf(tokens, features.genre_idf(hand_movies, tokens)).cache()


def _row(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def _check(row, expected):
    for key, value in expected.items():
        assert row[key] == pytest.approx(value, abs=1e-6), key


def test_describe(active):
    _check(_row(describe.describe_ratings(active)),
           dict(count=15, mean=3.233333, std=1.361022, min=0.5, p25=2.5, p50=3.5, p75=4.0, max=5.0))
    _check(_row(describe.describe_ratings_per_movie(active)),
           dict(count=9, mean=1.666667, std=0.707107, min=1, p25=1, p50=2, p75=2, max=3))
    _check(_row(describe.describe_ratings_per_user(active)),
           dict(count=3, mean=5.0, std=0.0, min=5, p25=5, p50=5, p75=5, max=5))


def test_idf_and_weights(hand_movies, weights):
    tokens = features.genre_tokens(hand_movies)
    idf = {r["token"]: r["idf"] for r in features.genre_idf(hand_movies, tokens).collect()}
    expected = {"action": 1.810930, "drama": 1.810930, "comedy": 2.098612,
                "sci": 2.504077, "fi": 2.504077, "no": 2.504077, "genres": 2.504077, "listed": 2.504077}
    assert idf == pytest.approx(expected, abs=1e-6)
    w = {(r["movie_id"], r["token"]): r["weight"] for r in weights.collect()}
    assert w[(1, "action")] == pytest.approx(0.455297, abs=1e-6)
    assert w[(1, "sci")] == pytest.approx(0.629565, abs=1e-6)
    assert w[(1, "fi")] == pytest.approx(0.629565, abs=1e-6)
    assert w[(3, "comedy")] == pytest.approx(0.757092, abs=1e-6)
    assert w[(3, "drama")] == pytest.approx(0.653308, abs=1e-6)
    assert not any(movie == 8 for movie, _ in w)


def _predict(spark, active, weights, hidden_pairs):
    hidden = active.join(spark.createDataFrame(hidden_pairs, "user_id long, movie_id long"),
                         ["user_id", "movie_id"]).select("user_id", "movie_id", "rating")
    train = active.join(hidden.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
    return predict.predict_ratings(train, hidden, weights)


def test_predictions_and_metrics(spark, active, weights, hand_movies):
    predictions = _predict(spark, active, weights, [(1, 2), (2, 5), (3, 4)]).cache()
    got = {r["user_id"]: r["prediction"] for r in predictions.collect()}
    assert got == pytest.approx({1: 5.0, 2: 3.796359, 3: 3.519773}, abs=1e-6)
    _check(_row(evaluate.mean_absolute_error(predictions)), dict(mae=0.907805))
    errors = evaluate.prediction_errors(predictions, hand_movies)
    _check(_row(evaluate.bootstrap_mean_ci(errors, "abs_error", "user_id")),
           dict(boot_mean=0.911069, ci_low=0.519773, ci_high=1.203641))
    test = _row(evaluate.random_guess_test(predictions))
    assert test["p_value"] == pytest.approx(0.114, abs=1e-9)
    assert test["significant"] is False


def test_predictions_without_evidence_are_null(spark, active, weights):
    # Uncatalogued movie, a movie sharing no token with the user's others, a movie without genres.
    predictions = _predict(spark, active, weights, [(1, 99), (2, 7), (3, 8)])
    rows = predictions.collect()
    assert len(rows) == 3
    assert all(r["prediction"] is None for r in rows)


def test_genre_profile_and_favourites(active):
    profile = genres.genre_profile(genres.genre_ratings(active), MIN_COUNT).cache()
    user3 = {r["genre"]: (r["avg_rating"], r["num_ratings"]) for r in profile.filter("user_id = 3").collect()}
    assert user3.keys() == {"Action", "Drama", "Comedy", ""}
    assert user3["Action"] == (pytest.approx(4.25), 2)
    assert user3["Drama"] == (pytest.approx(3.333333, abs=1e-6), 3)
    assert user3["Comedy"] == (pytest.approx(3.0), 1)
    assert user3[""] == (pytest.approx(0.5), 1)
    top = genres.top_genres(profile, TOP_N).orderBy("user_id", "rank").collect()
    by_user = {}
    for r in top:
        by_user.setdefault(r["user_id"], []).append(r["genre"])
    assert by_user == {1: ["Sci-Fi", "Action"], 2: ["Drama", "Action"], 3: ["Action", "Drama"]}


def _lists(df, column="movie_id"):
    out = {}
    for r in df.orderBy("user_id", "rank").collect():
        out.setdefault(r["user_id"], []).append(r[column])
    return out


def test_recommendations(active, hand_movies):
    recs = recommend.recommend_from_favourites(active, hand_movies, top_n_genres=TOP_N, min_votes=MIN_VOTES,
                                               top_k=TOP_K, min_count=MIN_COUNT)
    assert _lists(recs) == {1: [5], 3: [1]}


def test_holdout_recommendations_use_each_users_own_training_rows(spark, active, hand_movies):
    tests = spark.createDataFrame([(1, 6), (2, 2), (3, 2)], "user_id long, movie_id long").withColumn(
        "is_test", F.lit(True))
    split = active.select("user_id", "movie_id", "rating").join(tests, ["user_id", "movie_id"], "left").select(
        "user_id", "movie_id", "rating", F.coalesce("is_test", F.lit(False)).alias("is_test"))
    recs = recommend.holdout_recommendations(split, active, hand_movies, top_n_genres=TOP_N,
                                             min_votes=MIN_VOTES, top_k=TOP_K, min_count=MIN_COUNT).cache()
    assert _lists(recs) == {1: [5], 2: [2], 3: [1, 2]}
    avg = {(r["user_id"], r["movie_id"]): r["avg_rating"] for r in recs.collect()}
    assert avg[(2, 2)] == pytest.approx(4.25)
    assert avg[(3, 2)] == pytest.approx(3.75)
    rates = evaluate.holdout_hit_rates(active, split, recs, hand_movies, TOP_K).collect()
    by_title = {r["user_id"]: r["hit_rate"] for r in rates}
    by_id = {r["user_id"]: r["hit_rate_id"] for r in rates}
    assert by_title == {1: 1.0, 2: 1.0, 3: 1.0}
    assert by_id == {1: 0.0, 2: 1.0, 3: 1.0}


def test_hit_rates_read_the_recommendations_once(spark, active, hand_movies, tmp_path):
    split = active.select("user_id", "movie_id", "rating", (F.col("movie_id") == 6).alias("is_test"))
    lists = spark.createDataFrame([(1, 1, 5, "Twin (2000)")], "user_id long, rank int, movie_id long, title string")
    lists.write.parquet(str(tmp_path / "lists"))
    rates = evaluate.holdout_hit_rates(active, split, spark.read.parquet(str(tmp_path / "lists")), hand_movies, TOP_K)
    assert rates._jdf.queryExecution().optimizedPlan().toString().count("] parquet") == 1
    found = {r["user_id"]: (r["n_test"], r["hit_rate"], r["hit_rate_id"]) for r in rates.collect()}
    assert found == {1: (1, 1.0, 0.0), 2: (None, None, None), 3: (None, None, None)}


def test_positions_within_a_genre_run_on_from_block_to_block(spark, monkeypatch):
    monkeypatch.setattr(recommend, "PLACES_PER_BLOCK", 2)
    eligible = spark.createDataFrame(
        [(i, f"Film {i}", "Drama|Action" if i % 3 else "Drama", 5.0 - i // 2 / 10, 20) for i in range(9)],
        "movie_id long, title string, genres string, avg_rating double, num_ratings long")
    ordered = recommend.best_first(eligible)
    rows = recommend.genre_positions(ordered).orderBy("genre", "pos").collect()
    assert [(r["genre"], r["pos"], r["movie_id"]) for r in rows] == [
        *(("Action", n, i) for n, i in enumerate((1, 2, 4, 5, 7, 8), 1)), *(("Drama", i + 1, i) for i in range(9))]
    assert [r["movie_id"] for r in recommend.overall_positions(ordered).orderBy("pos").collect()] == list(range(9))


def test_genre_popularity_sums_per_user_before_it_counts_raters(hand_ratings, hand_movies):
    found = genres.genre_popularity(cleaning.current_ratings(hand_ratings), hand_movies)
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
    comedy = found.filter("genre = 'Comedy'").first()
    assert comedy.asDict() == {"genre": "Comedy", "n_ratings": 3, "avg_rating": pytest.approx(8 / 3), "n_users": 2, "n_movies": 2}
