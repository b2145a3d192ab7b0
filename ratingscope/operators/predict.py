"""Content-based rating prediction from genre similarity.

A user's predicted rating of movie i is the similarity-weighted mean of the
user's training ratings: ``sum_j r_j s(i, j) / sum_j s(i, j)`` over all
training movies j with a vector, ``s`` the cosine of tf-idf genre vectors.
There is no neighbour limit, centring or fallback; the prediction is null when
no training movie shares a token with i.

Because the vectors have unit length, ``s(i, j) = sum_t w_it w_jt`` and the
sums can be swapped:

    A[u, t] = sum_j r_j w_jt        B[u, t] = sum_j w_jt
    prediction(u, i) = sum_t w_it A[u, t] / sum_t w_it B[u, t]

so a user costs one row per (user, token) instead of one per pair of movies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions.indexing import by_user
from ratingscope.operators.cleaning import ACTIVE_USER_RATINGS_SQL, CURRENT_RATINGS_SQL
from ratingscope.operators.features import GENRE_TFIDF_SQL, tie_key
from ratingscope.operators.recommend import FAVORITE_GENRE_RECOMMENDATIONS_SQL
from ratingscope.operators.sampling import LEAVE_ONE_OUT_SPLIT_SQL
from ratingscope.operators.updates import APPLY_RATING_UPDATES_SQL

EXPLAIN_TOP = 5


def user_token_profile(train: DataFrame, weights: DataFrame) -> DataFrame:
    """A[u, t] and B[u, t] over each user's training rows; movies without vectors add nothing."""
    return (
        train.select("user_id", "movie_id", "rating").join(weights, "movie_id")
        .groupBy("user_id", "token")
        .agg(F.sum(F.col("rating") * F.col("weight")).alias("_a"), F.sum("weight").alias("_b"))
    )


def predict_ratings(train: DataFrame, targets: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``prediction`` to each (user_id, movie_id) target from the user's training rows.

    The training rows are shared by all of a user's targets; to leave a rated
    movie out, remove it from ``train`` before calling (subtracting it later
    would leave rounding residue where an exact zero decides a null).
    """
    profile = user_token_profile(train, weights)
    target_tokens = targets.select("user_id", "movie_id").distinct().join(weights, "movie_id")
    scored = (
        target_tokens.join(profile, ["user_id", "token"])
        .groupBy("user_id", "movie_id")
        .agg(F.sum(F.col("weight") * F.col("_a")).alias("_num"),
             F.sum(F.col("weight") * F.col("_b")).alias("_den"))
    )
    return targets.join(scored, ["user_id", "movie_id"], "left").select(
        *targets.columns,
        F.when(F.col("_den") > 0, F.col("_num") / F.col("_den")).alias("prediction"),
    )


def predict_every_rating(active: DataFrame, weights: DataFrame, partitions: int | None = None) -> DataFrame:
    """Predict each rating of each user from all of the user's other ratings.

    A rating is taken out of its user's sums per token by subtraction.  Whether
    another movie shares a token is counted in whole numbers, so that rounding
    residue never stands in for a prediction that does not exist.  One shuffle
    by user serves both the sums per token and the sums per movie; ``partitions``
    is the number of tasks it deals a large table to.
    """
    rows = by_user(active.select("user_id", "movie_id", "rating").join(weights, "movie_id", "left"), partitions)
    alike = Window.partitionBy("user_id", "token")
    weight, weighted = F.col("weight"), F.col("rating") * F.col("weight")
    rows = rows.select("user_id", "movie_id", "rating", "weight", (F.count("weight").over(alike) > 1).alias("_shared"),
                       (F.sum(weighted).over(alike) - weighted).alias("_a"), (F.sum(weight).over(alike) - weight).alias("_b"))
    scored = rows.groupBy("user_id", "movie_id", "rating").agg(
        F.sum(F.when(F.col("_shared"), weight * F.col("_a"))).alias("_num"),
        F.sum(F.when(F.col("_shared"), weight * F.col("_b"))).alias("_den"))
    scored = scored.withColumn("prediction", F.col("_num") / F.col("_den"))
    return scored.select("user_id", "movie_id", "rating", "prediction",
                         F.abs(F.col("rating") - F.col("prediction")).alias("abs_error"))


def pair_similarities(train: DataFrame, targets: DataFrame, weights: DataFrame) -> DataFrame:
    """Cosine of each target movie with each of the same user's training movies, where positive.

    One target per user is expected (the hidden movie); the pairs are then
    linear in the user's ratings.
    """
    t = targets.select("user_id", F.col("movie_id").alias("target_id")).join(
        weights.select(F.col("movie_id").alias("target_id"), "token", F.col("weight").alias("_wt")), "target_id")
    j = train.select("user_id", "movie_id", "rating").join(weights, "movie_id")
    return (
        t.join(j, ["user_id", "token"])
        .groupBy("user_id", "target_id", "movie_id", "rating")
        .agg(F.least(F.sum(F.col("_wt") * F.col("weight")), F.lit(1.0)).alias("similarity"))
    )


def prediction_explanations(train: DataFrame, predicted: DataFrame, weights: DataFrame, movies: DataFrame,
                            top: int = EXPLAIN_TOP) -> DataFrame:
    """For each non-null prediction, the ``top`` training movies that weigh most in it."""
    targets = predicted.filter(F.col("prediction").isNotNull()).select("user_id", "movie_id")
    sims = pair_similarities(train, targets, weights).filter(F.col("similarity") > 0)
    order = Window.partitionBy("user_id").orderBy(tie_key(F.col("similarity")).desc(), F.col("movie_id").asc())
    ranked = sims.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= F.lit(top))
    return ranked.join(movies.select("movie_id", "title"), "movie_id").select(
        "user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "rating", "similarity")


def prediction_evidence(train: DataFrame, predicted: DataFrame, weights: DataFrame, movies: DataFrame) -> DataFrame:
    """How many of the user's other ratings stand behind each prediction, and their summed similarity."""
    sims = pair_similarities(train, predicted.select("user_id", "movie_id"), weights).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("similarity").alias("_sum"))
    catalog = movies.select("movie_id", F.lit(True).alias("_in"))
    return predicted.join(sims, "user_id", "left").join(catalog, "movie_id", "left").select(
        "user_id", "movie_id", F.coalesce("_in", F.lit(False)).alias("in_catalog"),
        F.coalesce("_n", F.lit(0)).alias("n_similar"), F.coalesce("_sum", F.lit(0.0)).alias("similarity_sum"), "prediction")


# DuckDB statements stating the same results in the plain pairwise form
# (cosine of every training movie with the hidden one); used to test the
# token-profile plan above.
_PAIRWISE_CTES = f"""
a AS ({ACTIVE_USER_RATINGS_SQL}),
h AS ({LEAVE_ONE_OUT_SPLIT_SQL}),
w AS ({GENRE_TFIDF_SQL}),
train AS (SELECT a.user_id, a.movie_id, a.rating FROM a JOIN h USING (user_id) WHERE a.movie_id <> h.movie_id),
sim AS (SELECT h.user_id, tr.movie_id, tr.rating, sum(wi.weight * wj.weight) AS s
        FROM h JOIN w wi ON wi.movie_id = h.movie_id
        JOIN train tr ON tr.user_id = h.user_id
        JOIN w wj ON wj.movie_id = tr.movie_id AND wj.token = wi.token
        GROUP BY h.user_id, tr.movie_id, tr.rating),
pred AS (SELECT user_id, sum(rating * s) / sum(s) AS prediction FROM sim GROUP BY user_id HAVING sum(s) > 0),
hp AS (SELECT h.user_id, h.movie_id, h.rating, pred.prediction FROM h LEFT JOIN pred USING (user_id))
"""

PREDICT_HIDDEN_RATINGS_SQL = f"WITH {_PAIRWISE_CTES} SELECT * FROM hp"

PREDICT_EVERY_RATING_SQL = f"""
WITH a AS ({ACTIVE_USER_RATINGS_SQL}),
w AS ({GENRE_TFIDF_SQL}),
sim AS (SELECT a.user_id, a.movie_id, b.rating, sum(wi.weight * wj.weight) AS s
        FROM a JOIN w wi ON wi.movie_id = a.movie_id
        JOIN a b ON b.user_id = a.user_id AND b.movie_id <> a.movie_id
        JOIN w wj ON wj.movie_id = b.movie_id AND wj.token = wi.token
        GROUP BY a.user_id, a.movie_id, b.movie_id, b.rating),
pred AS (SELECT user_id, movie_id, sum(rating * s) / sum(s) AS prediction FROM sim GROUP BY user_id, movie_id)
SELECT a.user_id, a.movie_id, a.rating, pred.prediction, abs(a.rating - pred.prediction) AS abs_error
FROM a LEFT JOIN pred USING (user_id, movie_id)
"""

PREDICTION_EXPLANATIONS_SQL = f"""
WITH {_PAIRWISE_CTES}
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, title, rating, similarity FROM (
  SELECT sim.user_id, sim.movie_id, m.title, sim.rating, sim.s AS similarity,
         row_number() OVER (PARTITION BY sim.user_id ORDER BY round(sim.s, 11) DESC, sim.movie_id) AS rank
  FROM sim JOIN movies m USING (movie_id) JOIN pred USING (user_id)
  WHERE sim.s > 0
) WHERE rank <= 5
"""

PREDICTED_SCORES_FOR_RECOMMENDATIONS_SQL = f"""
WITH a AS ({ACTIVE_USER_RATINGS_SQL}),
w AS ({GENRE_TFIDF_SQL}),
r AS ({FAVORITE_GENRE_RECOMMENDATIONS_SQL}),
sim AS (SELECT r.user_id, r.movie_id AS target, a.rating, sum(wi.weight * wj.weight) AS s
        FROM r JOIN w wi ON wi.movie_id = r.movie_id
        JOIN a ON a.user_id = r.user_id
        JOIN w wj ON wj.movie_id = a.movie_id AND wj.token = wi.token
        GROUP BY r.user_id, r.movie_id, a.movie_id, a.rating),
pred AS (SELECT user_id, target, sum(rating * s) / sum(s) AS predicted FROM sim GROUP BY user_id, target
         HAVING sum(s) > 0)
SELECT r.user_id, r.rank, r.movie_id, r.avg_rating, pred.predicted
FROM r LEFT JOIN pred ON pred.user_id = r.user_id AND pred.target = r.movie_id
"""

FORWARD_PREDICTION_EVALUATION_SQL = f"""
WITH r AS ({CURRENT_RATINGS_SQL}), a AS ({ACTIVE_USER_RATINGS_SQL}), u AS ({APPLY_RATING_UPDATES_SQL}), w AS ({GENRE_TFIDF_SQL}),
t AS (SELECT user_id, movie_id, rating FROM u
      WHERE user_id IN (SELECT user_id FROM a) AND movie_id IN (SELECT movie_id FROM movies)
        AND NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = u.user_id AND r.movie_id = u.movie_id)),
sim AS (SELECT t.user_id, t.movie_id, a.movie_id AS other_id, a.rating, sum(wi.weight * wj.weight) AS s
        FROM t JOIN w wi ON wi.movie_id = t.movie_id JOIN a ON a.user_id = t.user_id
        JOIN w wj ON wj.movie_id = a.movie_id AND wj.token = wi.token
        GROUP BY t.user_id, t.movie_id, a.movie_id, a.rating),
pred AS (SELECT user_id, movie_id, sum(rating * s) / sum(s) AS prediction FROM sim GROUP BY user_id, movie_id)
SELECT t.user_id, t.movie_id, t.rating, pred.prediction FROM t LEFT JOIN pred USING (user_id, movie_id)
"""
