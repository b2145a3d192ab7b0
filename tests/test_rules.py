"""Edge cases of cleaning, the change-feed merge, splits and thresholds on small made-up rows."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from frames import make_ratings, make_updates
from ratingscope.operators import cleaning, describe, evaluate, predict, recommend, sampling, updates
from ratingscope.plans import study

T = dt.datetime(2021, 3, 1, 12, 0, 0)


def _d(days=0, seconds=0):
    return T + dt.timedelta(days=days, seconds=seconds)


def test_current_ratings_keeps_latest_valid_row(spark):
    rows = [
        (1, 10, 3.0, _d(0)), (1, 10, 4.0, _d(1)),          # re-rating: later wins
        (1, 11, 2.0, _d(0)), (1, 11, 2.0, _d(0)),          # exact repeat counts once
        (1, 12, 2.0, _d(2)), (1, 12, 4.5, _d(2)),          # same time: higher rating wins
        (1, 13, 3.3, _d(5)), (1, 13, 1.0, _d(0)),          # off-scale later row is ignored
        (1, None, 4.0, _d(0)),                             # no movie
        (2, 10, None, _d(0)),                              # no rating
        (2, 11, 5.0, None), (2, 11, 1.5, _d(0)),           # a missing time sorts first
        (3, 10, 0.0, _d(0)), (3, 10, 5.5, _d(0)),          # off the half-star scale
    ]
    got = {(r["user_id"], r["movie_id"]): (r["rating"], r["rated_at"])
           for r in cleaning.current_ratings(make_ratings(spark, rows)).collect()}
    assert got == {
        (1, 10): (4.0, _d(1)), (1, 11): (2.0, _d(0)), (1, 12): (4.5, _d(2)), (1, 13): (1.0, _d(0)),
        (2, 11): (1.5, _d(0)),
    }
    reasons = sorted(r["reason"] for r in cleaning.rating_quality_check(make_ratings(spark, rows)).collect())
    assert reasons == ["bad_rating", "bad_rating", "bad_rating", "null_movie", "null_rating"]


def test_active_threshold_is_inclusive(spark, hand_movies):
    rows = [(1, m, 4.0, _d(m)) for m in range(100)] + [(2, m, 4.0, _d(m)) for m in range(99)]
    current = cleaning.current_ratings(make_ratings(spark, rows))
    counts = {r["user_id"]: r["active"] for r in cleaning.user_rating_counts(current).collect()}
    assert counts == {1: True, 2: False}
    active = cleaning.active_user_ratings(current, hand_movies)
    assert active.select("user_id").distinct().collect() == [(1,)]
    # Movies outside the catalog stay, with null title and genres.
    assert active.filter(F.col("title").isNull()).count() == 92


def test_change_feed_rules(spark):
    base = make_ratings(spark, [(1, 10, 3.0, _d(0)), (1, 11, 4.0, _d(0)), (1, 12, 2.0, _d(5)),
                                (1, 13, 1.0, _d(0))])
    feed = make_updates(spark, [
        (1, 1, 10, 4.5, _d(1)),                      # correction replaces
        (2, 1, 11, None, _d(1)),                     # withdrawal deletes
        (3, 1, 12, 5.0, _d(1)),                      # stale: older than the rating it would replace
        (4, 1, 20, 3.5, _d(2)),                      # new pair inserts
        (4, 1, 20, 3.5, _d(2)),                      # redelivery changes nothing
        (5, 1, 13, 4.0, _d(3)), (6, 1, 13, 2.5, _d(3)),  # same time: higher change_id wins
        (7, 1, 21, 6.0, _d(1)),                      # off-scale value is ignored
    ])
    merged = {(r["user_id"], r["movie_id"]): r["rating"] for r in updates.apply_rating_updates(base, feed).collect()}
    assert merged == {(1, 10): 4.5, (1, 12): 2.0, (1, 13): 2.5, (1, 20): 3.5}
    # Applying the feed twice, or in another order, gives the same table.
    twice = updates.apply_rating_updates(base, feed.unionByName(feed).orderBy(F.desc("change_id")))
    assert {(r["user_id"], r["movie_id"]): r["rating"] for r in twice.collect()} == merged
    quality = updates.change_feed_quality(base, feed).collect()[0].asDict()
    assert quality == dict(n_messages=8, n_redelivered=1, n_invalid=1, n_withdrawals=1, n_stale=1, n_new_pairs=1)


@pytest.mark.parametrize("n,expected", [(14, 0), (15, 3), (19, 3), (20, 4), (24, 4), (25, 5)])
def test_holdout_split_sizes(spark, n, expected):
    rows = spark.createDataFrame([(7, m, 3.0) for m in range(n)], "user_id long, movie_id long, rating double")
    split = sampling.holdout_split(rows)
    assert split.filter("is_test").count() == expected
    assert split.count() == (n if expected else 0)
    # Reproducible: the same rows are drawn again, whatever the partitioning.
    again = sampling.holdout_split(rows.repartition(5))
    assert sorted(split.filter("is_test").collect()) == sorted(again.filter("is_test").collect())


def test_eligibility_boundaries(spark, hand_movies):
    stats = spark.createDataFrame(
        [(1, 3.5, 20), (2, 3.49, 20), (3, 4.0, 19), (4, 5.0, 100), (99, 5.0, 100)],
        "movie_id long, avg_rating double, num_ratings long")
    eligible = {r["movie_id"] for r in recommend.eligible_movies(stats, hand_movies).collect()}
    assert eligible == {1, 4}


def test_describe_of_empty_input(spark):
    empty = make_ratings(spark, [])
    row = describe.describe_ratings(empty.withColumn("title", F.lit(None))).collect()[0]
    assert row["count"] == 0 and row["mean"] is None


def test_bootstrap_draws_are_never_broadcast(spark, capsys):
    values = spark.range(300).select("id", (F.col("id") % 7).cast("double").alias("v"))
    result = evaluate.bootstrap_mean_ci(values, "v", "id", rounds=50)
    result.explain()
    assert "BuildLeft" not in capsys.readouterr().out
    assert result.first()["n"] == 300


def test_best_places_reach_beyond_rated_movies_and_parts_of_a_list(spark):
    # Movie m is the m-th best; user 1 has rated the first 150, and holds movie 7 back at a mean of its own.
    movies = [(m, f"Movie {m}", "Drama" if m % 2 else "Drama|War", 5 - m / 1000, 20) for m in range(400)]
    fields = "movie_id long, title string, genres string, avg_rating double, num_ratings long"
    held = spark.createDataFrame([(1, 7, "Movie 7", "Drama", 4.8, 20)], "user_id long, " + fields)
    lists = spark.createDataFrame([(1, "Drama", 330), (1, "War", 330), (2, "War", 180)], "user_id long, genre string, depth int")
    rated = spark.createDataFrame([(1, m) for m in range(150)] + [(2, 0)], "user_id long, movie_id long")
    rows = recommend.best_places(lists, rated, spark.createDataFrame(movies, fields), held, 180).collect()
    got = {u: [r["movie_id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["user_id"] == u] for u in (1, 2)}
    assert got == {1: [*range(150, 200), 7, *range(200, 329)], 2: list(range(2, 362, 2))}


def test_namesakes_are_found_without_carrying_titles(spark, hand_movies, capsys):
    recs = spark.createDataFrame([(1, 5), (1, 6), (2, 6), (2, 1)], "user_id long, movie_id long")
    found = evaluate.expand_by_title(recs, hand_movies)
    assert sorted(map(tuple, found.collect())) == [(1, 5), (1, 6), (2, 1), (2, 5), (2, 6)]
    found.explain()
    assert not re.search(r"user_id#\d+L, title#", capsys.readouterr().out)


def test_every_rating_is_predicted_in_as_many_tasks_as_asked_for(spark, capsys):
    active = spark.createDataFrame([(1, 1, 4.0), (1, 2, 2.0), (2, 1, 5.0)], "user_id long, movie_id long, rating double")
    weights = spark.createDataFrame([(1, "drama", 1.0), (2, "drama", 1.0)], "movie_id long, token string, weight double")
    predicted = predict.predict_every_rating(active, weights, partitions=37)
    predicted.explain()
    assert "hashpartitioning(user_id" in (plan := capsys.readouterr().out) and ", 37)" in plan
    assert {tuple(r)[:4] for r in predicted.collect()} == {(1, 1, 4.0, 2.0), (1, 2, 2.0, 4.0), (2, 1, 5.0, None)}


def test_holdout_lists_take_genres_from_the_catalog_alone(spark, data_root):
    s = study.RatingsStudy(spark, f"{data_root}/sf0.001")
    plain = recommend.holdout_recommendations(s.split, s.active_plain, s.movies).select("user_id", "rank", "movie_id")
    assert sorted(map(tuple, plain.collect())) == sorted(
        map(tuple, s.holdout_recs.select("user_id", "rank", "movie_id").collect()))


def test_ranks_in_arrays_of_places_equal_those_of_opened_lists(spark, data_root, capsys):
    s = study.RatingsStudy(spark, f"{data_root}/sf0.001", materialize=True)
    lists = recommend.holdout_lists(s.split, s.active_plain, s.movies, min_votes=2, min_count=2)
    found = evaluate.held_out_ranks(s.split, lists, s.movies)
    opened = evaluate.held_out_ranks(s.split, lists.rows(), s.movies)
    found.explain()
    assert "posexplode" not in capsys.readouterr().out
    rows = sorted(map(tuple, found.collect()), key=str)
    assert rows == sorted(map(tuple, opened.collect()), key=str) and any(r[2] for r in rows)


def test_active_users_are_counted_where_their_ratings_are_read(spark, data_root):
    ratings = spark.read.parquet(f"{data_root}/sf0.001/ratings.parquet")
    active = cleaning.ratings_of_active_users(cleaning.current_ratings(ratings))
    assert active._jdf.queryExecution().optimizedPlan().toString().count("] parquet") == 1
