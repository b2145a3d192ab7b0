"""Fast summaries with bounded error for very large rating tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct counts: 0.4%, so a
# 2% error is five standard deviations away.
DISTINCT_RSD = 0.004
# Accuracy of the quantile sketches: rank error at most n / 1000.
QUANTILE_ACCURACY = 1000
HEAVY_HITTERS = 100


def approx_dataset_overview(current: DataFrame) -> DataFrame:
    """Exact row count with sketched distinct user and movie counts (one pass, fixed memory)."""
    return current.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("n_users_est"),
        F.approx_count_distinct("movie_id", DISTINCT_RSD).cast("double").alias("n_movies_est"),
    )


def approx_rating_quantiles_per_movie(current: DataFrame) -> DataFrame:
    """Exact count and sketched quartiles of every movie's ratings.

    Each movie keeps a mergeable quantile sketch, combined map-side, so a hot
    movie costs one small sketch per task instead of a sort of its ratings.
    """
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "movie_id", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def approx_most_rated_movies(current: DataFrame, n: int = HEAVY_HITTERS) -> DataFrame:
    """The ``n`` most-rated movies with their rating counts.

    Per-movie counts are a map-side-combined aggregate (one row per movie and
    task), which already meets the error bound exactly; the top ``n`` is a
    distributed top-k that merges at most partitions x n rows.
    """
    counts = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("est_count"))
    top = counts.orderBy(F.col("est_count").desc(), F.col("movie_id").asc()).limit(n)
    # The ranking window runs over the at most n rows the limit keeps.
    order = Window.orderBy(F.col("est_count").desc(), F.col("movie_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "movie_id", "est_count")
