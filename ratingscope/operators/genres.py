"""Genre labels, per-user genre profiles and favourite genres, and catalog quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions.genres import genre_labels, genre_text
from ratingscope.operators.cleaning import ACTIVE_USER_RATINGS_SQL, CURRENT_RATINGS_SQL

MIN_COUNT = 10
TOP_N_GENRES = 3


def normalize_genres(movies: DataFrame) -> DataFrame:
    """Null genres become '' and a space-separated ``genres_text`` is added; nothing is trimmed."""
    return movies.select(
        "movie_id", "title",
        F.coalesce(F.col("genres"), F.lit("")).alias("genres"),
        genre_text(F.col("genres")).alias("genres_text"),
    )


def genre_ratings(active: DataFrame) -> DataFrame:
    """One row per active rating of a catalogued movie and label occurrence, with the full rating."""
    catalogued = active.filter(F.col("title").isNotNull())
    return catalogued.select(
        "user_id", "movie_id", "rating",
        F.explode(genre_labels(F.col("genres"))).alias("genre"),
    )


def genre_profile(genre_rows: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Rating count and mean per (user, genre), kept when the count reaches ``min_count``."""
    return (
        genre_rows.groupBy("user_id", "genre")
        .agg(F.count(F.lit(1)).alias("num_ratings"), F.avg("rating").alias("avg_rating"))
        .filter(F.col("num_ratings") >= F.lit(min_count))
        .select("user_id", "genre", "num_ratings", "avg_rating")
    )


def top_genres(profile: DataFrame, n: int = TOP_N_GENRES) -> DataFrame:
    """Each user's first ``n`` profile genres by mean rating (ties by genre), with rank 1..n.

    A user has at most one profile row per label, so each window group is
    small, and the ``rank <= n`` filter lets Spark limit rows per group before
    the shuffle.
    """
    order = Window.partitionBy("user_id").orderBy(F.col("avg_rating").desc(), F.col("genre").asc())
    return (
        profile.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= F.lit(n))
        .select("user_id", "rank", "genre", "avg_rating", "num_ratings")
    )


def genre_popularity(current: DataFrame, movies: DataFrame) -> DataFrame:
    """Per label over all users' current ratings: volume, mean, distinct raters and movies.

    Ratings are first summed per user and label, and movies counted apart, so
    that no task keeps every rater and movie of a label.
    """
    labels = movies.select("movie_id", "genres")
    per_user = current.join(labels, "movie_id").select(
        "user_id", "rating", F.explode(genre_labels(F.col("genres"))).alias("genre")).groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"))
    volume = per_user.groupBy("genre").agg(
        F.sum("_n").alias("n_ratings"), (F.sum("_sum") / F.sum("_n")).alias("avg_rating"), F.count("user_id").alias("n_users"))
    rated = current.select("movie_id").distinct().join(labels, "movie_id").select(
        "movie_id", F.explode(genre_labels(F.col("genres"))).alias("genre")).distinct()
    return volume.join(rated.groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies")), "genre")


def genre_label_variants(movies: DataFrame) -> DataFrame:
    """Labels written several ways (case, surrounding spaces), grouped by canonical form."""
    labels = movies.filter(F.col("genres").isNotNull()).select(
        "movie_id", F.explode(F.split(F.col("genres"), r"\|", -1)).alias("label"))
    labels = labels.withColumn("canonical", F.lower(F.trim(F.col("label"))))
    variants = labels.groupBy("canonical").agg(
        F.array_sort(F.collect_set("label")).alias("variants"),
        F.count_distinct("movie_id").alias("n_movies"),
    )
    return variants.filter(F.size("variants") >= 2).select("canonical", "variants", "n_movies")


def duplicate_title_groups(movies: DataFrame) -> DataFrame:
    """Titles carried by two or more catalog movies, compared exactly as stored."""
    return (
        movies.groupBy("title")
        .agg(F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
        .withColumn("n_movies", F.size("movie_ids").cast("bigint"))
        .filter(F.col("n_movies") >= 2)
    )


def genre_affinity_lift(genre_rows: DataFrame, profile: DataFrame) -> DataFrame:
    """A user's mean for a profile genre against all active users' mean for that genre."""
    overall = genre_rows.groupBy("genre").agg(F.avg("rating").alias("global_avg"))
    return profile.join(overall, "genre").select(
        "user_id", "genre", "avg_rating", "global_avg",
        (F.col("avg_rating") - F.col("global_avg")).alias("lift"),
    )


# DuckDB statements stating the same results; used to test the plans above.
NORMALIZE_GENRES_SQL = """
SELECT movie_id, title, coalesce(genres, '') AS genres, replace(coalesce(genres, ''), '|', ' ') AS genres_text
FROM movies
"""

GENRE_RATINGS_SQL = f"""
WITH a AS ({ACTIVE_USER_RATINGS_SQL})
SELECT user_id, movie_id, rating, unnest(string_split(coalesce(genres, ''), '|')) AS genre
FROM a WHERE title IS NOT NULL
"""

GENRE_PROFILE_SQL = f"""
WITH g AS ({GENRE_RATINGS_SQL})
SELECT user_id, genre, count(*) AS num_ratings, avg(rating) AS avg_rating
FROM g GROUP BY user_id, genre HAVING count(*) >= 10
"""

TOP_GENRES_SQL = f"""
WITH p AS ({GENRE_PROFILE_SQL})
SELECT user_id, rank, genre, avg_rating, num_ratings FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY avg_rating DESC, genre ASC) AS rank FROM p
) WHERE rank <= 3
"""

GENRE_POPULARITY_SQL = f"""
WITH r AS ({CURRENT_RATINGS_SQL}),
     g AS (SELECT r.user_id, r.movie_id, r.rating, unnest(string_split(coalesce(m.genres, ''), '|')) AS genre
           FROM r JOIN movies m ON m.movie_id = r.movie_id)
SELECT genre, count(*) AS n_ratings, avg(rating) AS avg_rating,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM g GROUP BY genre
"""

GENRE_LABEL_VARIANTS_SQL = """
WITH l AS (SELECT movie_id, unnest(string_split(genres, '|')) AS label FROM movies WHERE genres IS NOT NULL),
     c AS (SELECT movie_id, label, lower(trim(label, ' ')) AS canonical FROM l)
SELECT canonical, list_sort(list(DISTINCT label)) AS variants, count(DISTINCT movie_id) AS n_movies
FROM c GROUP BY canonical HAVING count(DISTINCT label) >= 2
"""

DUPLICATE_TITLE_GROUPS_SQL = """
SELECT title, list_sort(list(movie_id)) AS movie_ids, count(*) AS n_movies
FROM movies GROUP BY title HAVING count(*) >= 2
"""

GENRE_AFFINITY_LIFT_SQL = f"""
WITH g AS ({GENRE_RATINGS_SQL}),
     p AS (SELECT user_id, genre, avg(rating) AS avg_rating FROM g GROUP BY user_id, genre HAVING count(*) >= 10),
     o AS (SELECT genre, avg(rating) AS global_avg FROM g GROUP BY genre)
SELECT p.user_id, p.genre, p.avg_rating, o.global_avg, p.avg_rating - o.global_avg AS lift
FROM p JOIN o USING (genre)
"""
