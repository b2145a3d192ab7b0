"""From the raw ratings log to the working table of every analysis.

``current_ratings`` keeps one valid rating per (user, movie): the latest one,
so exact repeats count once and re-ratings replace earlier values.
``active_user_ratings`` keeps users with at least ``min_ratings`` current
ratings and attaches each movie's title and genres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions.indexing import by_user
from ratingscope.functions.validation import is_valid_rating_row, rating_rejection_reason

MIN_RATINGS = 100

# A rating's recency packed into one long: microseconds since the epoch times
# 16 plus twice the rating (1..10).  The maximum of this key is the latest row,
# ties on time broken by the higher rating, and a missing time sorts first.
# One long keeps the aggregation a hash aggregate with map-side combining.
_NO_TIME = -(2 ** 59)


def recency_key(rated_at, rating):
    """Packed (time, rating) key whose maximum is the current rating of a pair."""
    micros = F.coalesce(F.unix_micros(rated_at), F.lit(_NO_TIME))
    return micros * F.lit(16) + (rating * F.lit(2)).cast("long")


def decode_rating(key):
    return key.bitwiseAND(F.lit(15)).cast("double") / F.lit(2.0)


def decode_time(key):
    micros = F.shiftright(key, 4)
    return F.when(micros != F.lit(_NO_TIME), F.timestamp_micros(micros))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows naming a movie with a rating on the half-star scale."""
    return ratings.filter(is_valid_rating_row(F.col("movie_id"), F.col("rating")))


def current_ratings(ratings: DataFrame, partitions: int | None = None) -> DataFrame:
    """One current rating per (user_id, movie_id): latest rated_at, then higher rating.

    One shuffle by user, which also serves later counts per user.  A large log
    is dealt to as many tasks as ``partitions`` says.
    """
    latest = (
        by_user(valid_ratings(ratings), partitions)
        .groupBy("user_id", "movie_id")
        .agg(F.max(recency_key(F.col("rated_at"), F.col("rating"))).alias("_key"))
    )
    return latest.select(
        "user_id", "movie_id",
        decode_rating(F.col("_key")).alias("rating"),
        decode_time(F.col("_key")).alias("rated_at"),
    )


def rating_quality_check(ratings: DataFrame) -> DataFrame:
    """Every invalid ratings row with the first reason it fails: the quarantine table."""
    reason = rating_rejection_reason(F.col("movie_id"), F.col("rating"))
    return (
        ratings.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("user_id", "movie_id", "rating", "rated_at", "reason")
    )


def user_rating_counts(current: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Current ratings per user and whether the user is active (inclusive threshold)."""
    return (
        current.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
        .withColumn("active", F.col("n_ratings") >= F.lit(min_ratings))
    )


def active_users(current: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Ids of users with at least ``min_ratings`` current ratings (uncatalogued movies count)."""
    return (
        current.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
        .filter(F.col("n_ratings") >= F.lit(min_ratings))
        .select("user_id", "n_ratings")
    )


def ratings_of_active_users(current: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Current ratings of active users, without the catalog.

    A user's ratings are counted beside the rows themselves, so the log is read and dealt by user once.
    """
    counted = current.filter(F.col("user_id").isNotNull()).select(
        "user_id", "movie_id", "rating", F.count(F.lit(1)).over(Window.partitionBy("user_id")).alias("_n"))
    return counted.filter(F.col("_n") >= F.lit(min_ratings)).drop("_n")


def active_user_ratings(current: DataFrame, movies: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Current ratings of active users with the movie's title and genres (null if uncatalogued).

    The catalog lookup is left to the planner, which broadcasts the catalog
    when its measured size is under the broadcast threshold and otherwise
    sort-merge joins with skewed partitions (the hot movie) split by AQE.
    """
    return (
        ratings_of_active_users(current, min_ratings).join(movies.select("movie_id", "title", "genres"), "movie_id", "left")
        .select("user_id", "movie_id", "rating", "title", "genres")
    )


# DuckDB statements that state the same results over tables named movies,
# ratings and rating_updates; used to test the Spark plans above.
CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT user_id, movie_id, rating, rated_at,
         row_number() OVER (PARTITION BY user_id, movie_id
                            ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
  FROM ratings
  WHERE movie_id IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
) WHERE rn = 1
"""

RATING_QUALITY_CHECK_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN movie_id IS NULL THEN 'null_movie'
            WHEN rating IS NULL THEN 'null_rating'
            ELSE 'bad_rating' END AS reason
FROM ratings
WHERE movie_id IS NULL OR rating IS NULL
   OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
"""

USER_RATING_COUNTS_SQL = f"""
WITH r AS ({CURRENT_RATINGS_SQL})
SELECT user_id, count(*) AS n_ratings, count(*) >= 100 AS active FROM r GROUP BY user_id
"""

ACTIVE_USER_RATINGS_SQL = f"""
WITH r AS ({CURRENT_RATINGS_SQL}),
     a AS (SELECT user_id FROM r GROUP BY user_id HAVING count(*) >= 100)
SELECT r.user_id, r.movie_id, r.rating, m.title, m.genres
FROM r JOIN a USING (user_id) LEFT JOIN movies m ON m.movie_id = r.movie_id
"""
