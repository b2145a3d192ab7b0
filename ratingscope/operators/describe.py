"""Descriptive statistics of the ratings: overall, per movie, per user and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.functions.stats import describe
from ratingscope.operators.cleaning import ACTIVE_USER_RATINGS_SQL, CURRENT_RATINGS_SQL


def describe_ratings(active: DataFrame) -> DataFrame:
    """count, mean, std, min, quartiles and max of every active-user rating."""
    return describe(active, "rating")


def describe_ratings_per_movie(active: DataFrame) -> DataFrame:
    """The same statistics over the number of active-user ratings each movie received."""
    per_movie = active.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    return describe(per_movie, "n")


def describe_ratings_per_user(active: DataFrame) -> DataFrame:
    """The same statistics over the number of ratings each active user gave."""
    per_user = active.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return describe(per_user, "n")


def dataset_overview(active: DataFrame) -> DataFrame:
    """Distinct users, distinct movies and rows of the working table."""
    return active.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count(F.lit(1)).alias("n_ratings"),
    )


def movie_stats(active: DataFrame) -> DataFrame:
    """Mean rating and vote count per movie over active users' ratings.

    Partial aggregation before the shuffle keeps the hot movie cheap: each map
    task sends one (sum, count) per movie.
    """
    return active.groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("num_ratings"),
    )


def user_rating_summary(current: DataFrame) -> DataFrame:
    """Per-user volume, mean, spread, range and first and last rating time."""
    return current.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.stddev_samp("rating").alias("std_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def movie_rating_histogram(current: DataFrame) -> DataFrame:
    """How often each movie received each star value, and that value's share of its ratings.

    The per-movie total is a second small aggregate joined back on movie_id
    rather than a window, so a hot movie is never one task's whole partition.
    """
    counts = current.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("movie_id").agg(F.sum("n").alias("_total"))
    return (
        counts.join(totals, "movie_id")
        .select("movie_id", "rating", "n", (F.col("n") / F.col("_total")).alias("share"))
    )


def monthly_rating_activity(current: DataFrame) -> DataFrame:
    """Monthly rating volume, distinct raters, mean rating and newly arriving users (UTC months)."""
    timed = current.filter(F.col("rated_at").isNotNull()).withColumn(
        "month", F.trunc(F.to_date("rated_at"), "month"))
    per_month = timed.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
    )
    firsts = (
        timed.groupBy("user_id").agg(F.min("rated_at").alias("_first"))
        .groupBy(F.trunc(F.to_date("_first"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    return (
        per_month.join(firsts, "month", "left")
        .select("month", "n_ratings", "n_users", "avg_rating",
                F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"))
    )


def uncatalogued_movie_ratings(current: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movies missing from the catalog, with rating count, mean and first/last time."""
    missing = current.join(movies.select("movie_id"), "movie_id", "left_anti")
    return missing.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


# DuckDB statements stating the same results; used to test the plans above.
_DESCRIBE_SQL = """
SELECT count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v)::DOUBLE AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v)::DOUBLE AS max
FROM ({source}) AS s
"""

DESCRIBE_RATINGS_SQL = f"WITH a AS ({ACTIVE_USER_RATINGS_SQL})" + _DESCRIBE_SQL.format(
    source="SELECT rating AS v FROM a")

DESCRIBE_RATINGS_PER_MOVIE_SQL = f"WITH a AS ({ACTIVE_USER_RATINGS_SQL})" + _DESCRIBE_SQL.format(
    source="SELECT count(*) AS v FROM a GROUP BY movie_id")

DESCRIBE_RATINGS_PER_USER_SQL = f"WITH a AS ({ACTIVE_USER_RATINGS_SQL})" + _DESCRIBE_SQL.format(
    source="SELECT count(*) AS v FROM a GROUP BY user_id")

DATASET_OVERVIEW_SQL = f"""
WITH a AS ({ACTIVE_USER_RATINGS_SQL})
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, count(*) AS n_ratings FROM a
"""

MOVIE_STATS_SQL = f"""
WITH a AS ({ACTIVE_USER_RATINGS_SQL})
SELECT movie_id, avg(rating) AS avg_rating, count(*) AS num_ratings FROM a GROUP BY movie_id
"""

USER_RATING_SUMMARY_SQL = f"""
WITH r AS ({CURRENT_RATINGS_SQL})
SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating, stddev_samp(rating) AS std_rating,
       min(rating) AS min_rating, max(rating) AS max_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM r GROUP BY user_id
"""

MOVIE_RATING_HISTOGRAM_SQL = f"""
WITH r AS ({CURRENT_RATINGS_SQL})
SELECT movie_id, rating, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY movie_id) AS share
FROM r GROUP BY movie_id, rating
"""

MONTHLY_RATING_ACTIVITY_SQL = f"""
WITH r AS ({CURRENT_RATINGS_SQL}),
     t AS (SELECT user_id, rating, date_trunc('month', timezone('UTC', rated_at))::DATE AS month
           FROM r WHERE rated_at IS NOT NULL),
     f AS (SELECT user_id, min(month) AS month FROM t GROUP BY user_id)
SELECT t.month, count(*) AS n_ratings, count(DISTINCT t.user_id) AS n_users, avg(rating) AS avg_rating,
       (SELECT count(*) FROM f WHERE f.month = t.month) AS new_users
FROM t GROUP BY t.month
"""

UNCATALOGUED_MOVIE_RATINGS_SQL = f"""
WITH r AS ({CURRENT_RATINGS_SQL})
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM r WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
"""
