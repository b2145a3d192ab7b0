"""Per-user report tables: sampled users' predictions, recommendations and genre charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.functions.genres import distinct_genre_labels
from ratingscope.operators.cleaning import ACTIVE_USER_RATINGS_SQL
from ratingscope.operators.evaluate import HOLDOUT_HIT_RATES_SQL
from ratingscope.operators.genres import GENRE_PROFILE_SQL, MIN_COUNT, TOP_GENRES_SQL, genre_profile, genre_ratings, top_genres
from ratingscope.operators.predict import PREDICT_HIDDEN_RATINGS_SQL
from ratingscope.operators.recommend import FAVORITE_GENRE_RECOMMENDATIONS_SQL
from ratingscope.operators.sampling import SAMPLE_USERS_SQL

CHART_GENRES = 5


def _sampled(sample: DataFrame) -> DataFrame:
    # The sample holds at most its requested size of rows, so broadcasting it is bounded.
    return F.broadcast(sample.select("user_id", "draw"))


def genre_chart_data(sample: DataFrame, active: DataFrame, n: int = CHART_GENRES,
                     min_count: int = MIN_COUNT) -> DataFrame:
    """Top ``n`` genre means of each sampled user; users without a profile get one empty row."""
    rows = active.join(_sampled(sample).select("user_id"), "user_id", "left_semi")
    top = top_genres(genre_profile(genre_ratings(rows), min_count), n)
    return _sampled(sample).join(top, "user_id", "left").select(
        "user_id", "rank", "genre", "avg_rating", "num_ratings")


def hidden_genre_report(active: DataFrame, predictions: DataFrame, n: int = CHART_GENRES,
                        min_count: int = MIN_COUNT) -> DataFrame:
    """Top ``n`` genres of each successfully predicted user, computed without the hidden movie."""
    predicted = predictions.filter(F.col("prediction").isNotNull()).select("user_id", "movie_id")
    rows = (
        active.join(predicted.select("user_id"), "user_id", "left_semi")
        .join(predicted, ["user_id", "movie_id"], "left_anti")
    )
    return top_genres(genre_profile(genre_ratings(rows), min_count), n)


def sampled_user_predictions(sample: DataFrame, predictions: DataFrame, movies: DataFrame) -> DataFrame:
    """Hidden movie, title, true and predicted rating and error for each sampled user."""
    rows = _sampled(sample).join(predictions, "user_id", "left").join(
        movies.select("movie_id", "title"), "movie_id", "left")
    return rows.select(
        F.col("draw").cast("int").alias("draw"), "user_id", "movie_id", "title", "rating", "prediction",
        F.abs(F.col("rating") - F.col("prediction")).alias("abs_error"))


def sampled_user_recommendations(sample: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Each sampled user's recommendation list; users without one get a single empty row."""
    recs = recommendations.join(_sampled(sample).select("user_id"), "user_id", "left_semi")
    return _sampled(sample).join(recs, "user_id", "left").select(
        F.col("draw").cast("int").alias("draw"), "user_id", "rank", "movie_id", "title", "genres",
        "avg_rating", "num_ratings")


def user_study_report(users: DataFrame, favourites: DataFrame, predictions: DataFrame, recommendations: DataFrame,
                      hit_rates: DataFrame) -> DataFrame:
    """What the study found for each of ``users`` (user_id, num_ratings), in one row each."""
    best = favourites.filter(F.col("rank") == 1).select("user_id", F.col("genre").alias("top_genre"))
    hidden = predictions.select("user_id", F.col("movie_id").alias("hidden_movie_id"), "rating", "prediction",
                                F.abs(F.col("rating") - F.col("prediction")).alias("abs_error"))
    listed = recommendations.groupBy("user_id").agg(F.count("*").alias("n"))
    rows = users
    for part in (best, hidden, listed, hit_rates.select("user_id", "hit_rate")):
        rows = rows.join(part, "user_id", "left")
    return rows.select("user_id", "num_ratings", "top_genre", "hidden_movie_id", "rating", "prediction", "abs_error",
                       F.coalesce("n", F.lit(0)).cast("long").alias("n_recommendations"), "hit_rate")


def recommendation_genre_spread(users: DataFrame, recommendations: DataFrame, favourites: DataFrame) -> DataFrame:
    """Per user, how many genre labels the recommendations cover and which favourite supplied each one."""
    labelled = recommendations.select("user_id", "rank", F.explode(distinct_genre_labels(F.col("genres"))).alias("genre"))
    liked = favourites.select("user_id", "genre", F.col("rank").alias("_liked"))
    per_movie = labelled.join(liked, ["user_id", "genre"], "left").groupBy("user_id", "rank").agg(
        F.collect_set("genre").alias("_labels"), F.min_by("genre", "_liked").alias("_by"))
    per_user = per_movie.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.size(F.array_distinct(F.flatten(F.collect_list("_labels")))).alias("g"),
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "_by"))), lambda x: x["_by"]).alias("by"))
    return users.select("user_id").distinct().join(per_user, "user_id", "left").select(
        "user_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_recommendations"),
        F.coalesce("g", F.lit(0)).cast("long").alias("n_genres"),
        F.coalesce("by", F.array().cast("array<string>")).alias("supplied_by"))


# DuckDB statements stating the same results; used to test the reports above.
GENRE_CHART_DATA_SQL = f"""
WITH p AS ({GENRE_PROFILE_SQL}),
t AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY avg_rating DESC, genre) AS rank FROM p)
SELECT s.user_id, CAST(t.rank AS INTEGER) AS rank, t.genre, t.avg_rating, t.num_ratings
FROM ({SAMPLE_USERS_SQL}) s LEFT JOIN t ON t.user_id = s.user_id AND t.rank <= 5
"""

HIDDEN_GENRE_REPORT_SQL = f"""
WITH a AS ({ACTIVE_USER_RATINGS_SQL}), h AS ({PREDICT_HIDDEN_RATINGS_SQL}),
g AS (SELECT a.user_id, a.rating, unnest(string_split(coalesce(a.genres, ''), '|')) AS genre
      FROM a JOIN h USING (user_id) WHERE h.prediction IS NOT NULL AND a.movie_id <> h.movie_id AND a.title IS NOT NULL),
p AS (SELECT user_id, genre, count(*) AS num_ratings, avg(rating) AS avg_rating FROM g GROUP BY user_id, genre HAVING count(*) >= 10)
SELECT user_id, CAST(rank AS INTEGER) AS rank, genre, avg_rating, num_ratings FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY avg_rating DESC, genre) AS rank FROM p) WHERE rank <= 5
"""

USER_STUDY_REPORT_SQL = f"""
WITH a AS ({ACTIVE_USER_RATINGS_SQL}), t AS ({TOP_GENRES_SQL}), h AS ({PREDICT_HIDDEN_RATINGS_SQL}),
r AS ({FAVORITE_GENRE_RECOMMENDATIONS_SQL}), e AS ({HOLDOUT_HIT_RATES_SQL})
SELECT u.user_id, u.num_ratings, t.genre AS top_genre, h.movie_id AS hidden_movie_id, h.rating, h.prediction,
       abs(h.rating - h.prediction) AS abs_error,
       (SELECT count(*) FROM r WHERE r.user_id = u.user_id) AS n_recommendations, e.hit_rate
FROM (SELECT user_id, count(*) AS num_ratings FROM a GROUP BY user_id) u
LEFT JOIN t ON t.user_id = u.user_id AND t.rank = 1
LEFT JOIN h ON h.user_id = u.user_id
LEFT JOIN e ON e.user_id = u.user_id
"""
