"""Reproducible sampling and splitting by hashed keys.

Every draw ranks rows by H('<seed>:<purpose>:<ids>') (see
``ratingscope.functions.hashing``), so the same rows are chosen whatever the
partitioning, the cluster size or the engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions.hashing import key_hash
from ratingscope.operators.cleaning import ACTIVE_USER_RATINGS_SQL, CURRENT_RATINGS_SQL

SEED = 42
SAMPLE_SIZE = 10
TEST_FRACTION = 0.2
MIN_RATED = 15


def sample_users(active: DataFrame, n: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """The ``n`` active users with the smallest H('<seed>:user:<user_id>'), numbered by draw.

    A distributed top-n: each partition keeps its n best, the driver merges
    at most partitions x n rows.
    """
    users = active.select("user_id").distinct().withColumn("_h", key_hash(seed, "user", F.col("user_id")))
    chosen = users.orderBy("_h", "user_id").limit(n)
    order = Window.orderBy("_h", "user_id")
    # The window runs over at most n rows, the output of the limit above.
    return chosen.select("user_id", F.row_number().over(order).cast("int").alias("draw"))


def leave_one_out_split(active: DataFrame, seed: int = SEED) -> DataFrame:
    """Per active user with at least two rows, the row with the smallest H('<seed>:hide:<u>:<m>').

    A grouped minimum of (hash, movie_id) packed into a struct, so each user
    costs one aggregate row however many ratings it has.
    """
    keyed = active.select(
        "user_id", F.struct(key_hash(seed, "hide", F.col("user_id"), F.col("movie_id")).alias("h"),
                            F.col("movie_id").alias("movie_id"), F.col("rating").alias("rating")).alias("_k"))
    picked = keyed.groupBy("user_id").agg(F.min("_k").alias("_k"), F.count(F.lit(1)).alias("_n"))
    return picked.filter(F.col("_n") >= 2).select(
        "user_id", F.col("_k.movie_id").alias("movie_id"), F.col("_k.rating").alias("rating"))


def holdout_split(active: DataFrame, test_fraction: float = TEST_FRACTION, min_rated: int = MIN_RATED,
                  seed: int = SEED) -> DataFrame:
    """Flag exactly max(1, floor(n * test_fraction)) test rows per user with n >= min_rated rows.

    Test rows are those with the smallest H('<seed>:split:<u>:<m>'), ties by
    movie_id.
    """
    return with_test_flags(active, test_fraction, min_rated, seed).filter(F.col("is_test").isNotNull())


def with_test_flags(active: DataFrame, test_fraction: float = TEST_FRACTION, min_rated: int = MIN_RATED,
                    seed: int = SEED) -> DataFrame:
    """All rows of ``active`` with ``is_test`` as in ``holdout_split``; null for users with too few rows.

    Count and rank are windows over the user's own rows, so rows that are dealt by user stay where they are.
    """
    rows = active.select("user_id", "movie_id", "rating", F.count(F.lit(1)).over(Window.partitionBy("user_id")).alias("_n"),
                         key_hash(seed, "split", F.col("user_id"), F.col("movie_id")).alias("_h"))
    order = Window.partitionBy("user_id").orderBy("_h", "movie_id")
    n_test = F.greatest(F.lit(1), F.floor(F.col("_n") * F.lit(test_fraction)))
    return rows.withColumn("_rank", F.row_number().over(order)).select(
        "user_id", "movie_id", "rating",
        F.when(F.col("_n") >= F.lit(min_rated), F.col("_rank") <= n_test).alias("is_test"))


_HASH_SQL = "('0x' || substr(md5({key}), 1, 13))::BIGINT"

_SAMPLE_USERS = """
WITH r AS ({current}),
     a AS (SELECT user_id FROM r GROUP BY user_id HAVING count(*) >= 100),
     h AS (SELECT user_id, {h} AS h FROM a)
SELECT user_id, CAST(row_number() OVER (ORDER BY h, user_id) AS INTEGER) AS draw
FROM h ORDER BY h, user_id LIMIT 10
"""

_LEAVE_ONE_OUT_SPLIT = """
WITH a AS ({active}),
     h AS (SELECT user_id, movie_id, rating, {h} AS h,
                  count(*) OVER (PARTITION BY user_id) AS n FROM a)
SELECT user_id, movie_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY h, movie_id) AS rn FROM h WHERE n >= 2
) WHERE rn = 1
"""

_HOLDOUT_SPLIT = """
WITH a AS ({active}),
     h AS (SELECT user_id, movie_id, rating, {h} AS h,
                  count(*) OVER (PARTITION BY user_id) AS n FROM a)
SELECT user_id, movie_id, rating,
       row_number() OVER (PARTITION BY user_id ORDER BY h, movie_id) <= greatest(1, floor(n * 0.2)) AS is_test
FROM h WHERE n >= 15
"""

# DuckDB statements stating the same results; used to test the plans above.
SAMPLE_USERS_SQL = _SAMPLE_USERS.format(
    current=CURRENT_RATINGS_SQL, h=_HASH_SQL.format(key="'42:user:' || user_id"))
LEAVE_ONE_OUT_SPLIT_SQL = _LEAVE_ONE_OUT_SPLIT.format(
    active=ACTIVE_USER_RATINGS_SQL, h=_HASH_SQL.format(key="'42:hide:' || user_id || ':' || movie_id"))
HOLDOUT_SPLIT_SQL = _HOLDOUT_SPLIT.format(
    active=ACTIVE_USER_RATINGS_SQL, h=_HASH_SQL.format(key="'42:split:' || user_id || ':' || movie_id"))
