"""Evaluation of predictions and recommendations.

All metrics are one-row (or one-row-per-group) DataFrames.  Resampling and
random guessing draw from hashed keys, so they are reproducible and
partition-independent; the replicates are generated and aggregated on the
cluster, never in a driver loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions.genres import distinct_genre_labels
from ratingscope.functions.hashing import key_hash, unit_uniform
from ratingscope.functions.indexing import spread, with_row_index
from ratingscope.operators.cleaning import ACTIVE_USER_RATINGS_SQL
from ratingscope.operators.predict import PREDICT_HIDDEN_RATINGS_SQL
from ratingscope.operators.recommend import HOLDOUT_RECOMMENDATIONS_SQL, PlaceLists, title_name
from ratingscope.operators.sampling import HOLDOUT_SPLIT_SQL, SEED
from ratingscope.session import checkpoint_dir, fresh_subdir
from ratingscope.sources.sinks import write_table

BOOTSTRAP_ROUNDS = 1000
CONFIDENCE = 0.95
GUESS_ROUNDS = 1000
GUESS_LOW = 0.5
GUESS_HIGH = 5.0
ALPHA = 0.05
HIT_RATE_KS = [10, 50, 100, 500]
# Activity bands by a user's number of active ratings.
ACTIVITY_BANDS = [("100-199", 100, 199), ("200-499", 200, 499), ("500+", 500, None)]


def prediction_errors(predictions: DataFrame, movies: DataFrame) -> DataFrame:
    """Non-null predictions with the movie's title and the absolute error."""
    return (
        predictions.filter(F.col("prediction").isNotNull())
        .join(movies.select("movie_id", "title"), "movie_id", "left")
        .select("user_id", "movie_id", "title", "rating", "prediction",
                F.abs(F.col("rating") - F.col("prediction")).alias("abs_error"))
    )


def mean_absolute_error(predictions: DataFrame) -> DataFrame:
    """n non-null predictions and their MAE (null when n = 0)."""
    return predictions.agg(
        F.count("prediction").alias("n"),
        F.avg(F.when(F.col("prediction").isNotNull(), F.abs(F.col("rating") - F.col("prediction")))).alias("mae"),
    )


def bootstrap_mean_ci(values: DataFrame, value_col: str, order_col: str, rounds: int = BOOTSTRAP_ROUNDS,
                      ci: float = CONFIDENCE, seed: int = SEED) -> DataFrame:
    """Percentile bootstrap of the mean of ``value_col``.

    Values are indexed 0..n-1 by ``order_col``; replicate b's draw d picks
    index H('<seed>:boot:<b>:<d>') mod n.  The n x rounds draws are generated
    from the indexed rows themselves (row d emits draw d of every replicate),
    joined to the value they pick and averaged per replicate.  Spark takes the
    draws to be as few as the rows they come from and would broadcast them, so
    the join is told to look values up in a hash table of each partition.  The result is
    n, the mean of the replicate means and their (1 -+ ci) / 2 quantiles,
    linearly interpolated.
    """
    base = values.filter(F.col(value_col).isNotNull()).select(order_col, F.col(value_col).alias("_v"))
    # Numbering reads its rows twice, and what they come from may be a long plan.
    base = write_table(base, fresh_subdir(checkpoint_dir(values.sparkSession), "bootstrap"), "values")
    indexed = with_row_index(base, order_col, "_idx", "_n")
    draws = spread(indexed, "_idx").select(
        F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("_b"), F.col("_idx").alias("_d"), "_n")
    draws = draws.withColumn("_pick", F.pmod(key_hash(seed, "boot", F.col("_b"), F.col("_d")), F.col("_n")))
    picked = draws.join(indexed.select(F.col("_idx").alias("_pick"), "_v").hint("shuffle_hash"), "_pick")
    replicate = picked.groupBy("_b").agg(F.avg("_v").alias("_m"), F.count(F.lit(1)).alias("_draws"))
    low, high = (1 - ci) / 2, (1 + ci) / 2
    bounds = F.percentile(F.col("_m"), [low, high])
    summary = replicate.agg(F.max("_draws").alias("_n"), F.avg("_m").alias("boot_mean"), bounds.alias("_q"))
    return summary.select(F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n"), "boot_mean",
                          F.col("_q")[0].alias("ci_low"), F.col("_q")[1].alias("ci_high"))


def random_guess_test(predictions: DataFrame, rounds: int = GUESS_ROUNDS, low: float = GUESS_LOW,
                      high: float = GUESS_HIGH, alpha: float = ALPHA, seed: int = SEED) -> DataFrame:
    """Share of uniform random-guess rounds whose MAE is at most the model's.

    Round b guesses ``low + (high - low) * H('<seed>:null:<b>:<user_id>') / 2**52``
    for each predicted row.  Rows x rounds are generated per row and reduced
    by round (map-side combined to one row per round and task); each round
    also recomputes the model MAE over the same rows, so the comparison needs
    no join.
    """
    rows = predictions.filter(F.col("prediction").isNotNull()).select("user_id", "rating", "prediction")
    draws = spread(rows, "user_id").select("user_id", "rating", "prediction",
                        F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("_b"))
    guess = F.lit(low) + F.lit(high - low) * unit_uniform(seed, "null", F.col("_b"), F.col("user_id"))
    per_round = draws.groupBy("_b").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.avg(F.abs(F.col("rating") - guess)).alias("_err"),
        F.avg(F.abs(F.col("rating") - F.col("prediction"))).alias("_model"),
    )
    summary = per_round.agg(
        F.max("_rows").alias("_n"),
        F.max("_model").alias("model_mae"),
        F.avg((F.col("_err") <= F.col("_model")).cast("double")).alias("p_value"),
    )
    return summary.select(
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n"), "model_mae", "p_value",
        (F.col("p_value") < F.lit(alpha)).alias("significant"),
    )


def activity_band(n_col: F.Column) -> F.Column:
    """The activity band label of a user's rating count."""
    expr = None
    for label, lo, hi in ACTIVITY_BANDS:
        cond = n_col >= lo if hi is None else n_col.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def user_activity(active: DataFrame) -> DataFrame:
    """Each active user's number of active ratings."""
    return active.groupBy("user_id").agg(F.count(F.lit(1)).alias("_activity"))


def mae_by_activity_band(predictions: DataFrame, active: DataFrame) -> DataFrame:
    """Prediction MAE per activity band of the user."""
    rows = predictions.filter(F.col("prediction").isNotNull()).join(user_activity(active), "user_id")
    return (
        rows.withColumn("band", activity_band(F.col("_activity")))
        .filter(F.col("band").isNotNull())
        .groupBy("band").agg(F.count(F.lit(1)).alias("n_users"),
                             F.avg(F.abs(F.col("rating") - F.col("prediction"))).alias("mae"))
    )


def mae_by_genre(errors: DataFrame, movies: DataFrame) -> DataFrame:
    """Prediction MAE per distinct label of the hidden movie."""
    labelled = errors.join(movies.select("movie_id", "genres"), "movie_id").select(
        "user_id", "abs_error", F.explode(distinct_genre_labels(F.col("genres"))).alias("genre"))
    return labelled.groupBy("genre").agg(F.count(F.lit(1)).alias("n_users"), F.avg("abs_error").alias("mae"))


def expand_by_title(recommendations: DataFrame, movies: DataFrame) -> DataFrame:
    """Every catalog id sharing a title with one of the user's recommended movies.

    A title is named by the smallest id that bears it, so that no text travels
    with the recommendations.
    """
    named = movies.filter(F.col("title").isNotNull()).select(
        "movie_id", F.min("movie_id").over(Window.partitionBy("title")).alias("_title")).distinct()
    titles = recommendations.select("user_id", "movie_id").join(named, "movie_id").select("user_id", "_title").distinct()
    return titles.join(named, "_title").select("user_id", "movie_id")


def listed_titles(recommendations: DataFrame, movies: DataFrame) -> DataFrame:
    """``recommendations`` with titles, which are looked up only for lists that lack them."""
    if "title" in recommendations.columns:
        return recommendations
    return recommendations.join(movies.select("movie_id", "title"), "movie_id")


def held_out_ranks(split: DataFrame, recommendations: DataFrame | PlaceLists, movies: DataFrame) -> DataFrame:
    """Per held-out (user, movie) row the best rank in the user's list of its title (``by_title``) and of the movie itself (``by_id``).

    Ranks are null where the list has no such movie.  In ``PlaceLists`` they
    are looked up in the user's array, so that no list is opened or shuffled.
    """
    tests = split.filter(F.col("is_test")).select("user_id", "movie_id")
    if isinstance(recommendations, PlaceLists):
        return _ranks_in_places(tests, recommendations, movies)
    tests = tests.distinct().join(movies.select("movie_id", "title"), "movie_id", "left")
    listed = listed_titles(recommendations, movies).select(
        F.col("user_id").alias("_user"), F.col("movie_id").alias("_listed"), F.col("title").alias("_title"), "rank")
    # Missing titles meet each other here, so that one pass over the lists finds hits by id as well.
    same = (F.col("user_id") == F.col("_user")) & F.col("title").eqNullSafe(F.col("_title"))
    return tests.join(listed, same, "left").groupBy("user_id", "movie_id").agg(
        F.min(F.when(F.col("title").isNotNull(), F.col("rank"))).alias("by_title"),
        F.min(F.when(F.col("_listed") == F.col("movie_id"), F.col("rank"))).alias("by_id"))


def _ranks_in_places(tests: DataFrame, lists: PlaceLists, movies: DataFrame) -> DataFrame:
    names = lists.placed.filter(F.col("title").isNotNull()).groupBy("title").agg(F.first(title_name(F.col("place"))).alias("_name"))
    names = movies.select("movie_id", "title").join(names, "title").select("movie_id", "_name")
    own = lists.placed.filter(F.col("user_id").isNotNull()).select("user_id", "movie_id", F.col("place").alias("_own"))
    tests = tests.join(names, "movie_id", "left").join(own, ["user_id", "movie_id"], "left")
    per_user = tests.groupBy("user_id").agg(F.collect_set(F.struct("movie_id", "_name", "_own")).alias("_tests"))
    listed = lists.per_user.withColumn("_names", F.transform("places", title_name))
    rows = per_user.join(listed, "user_id", "left").select("user_id", "places", "_names", F.explode("_tests").alias("_test"))
    rank = lambda places, place: F.nullif(F.array_position(F.col(places), F.col(place)), F.lit(0))
    return rows.select("user_id", "_test.movie_id", rank("_names", "_test._name").alias("by_title"),
                       rank("places", "_test._own").alias("by_id"))


def recommendation_hits(split: DataFrame, recommendations: DataFrame | PlaceLists, movies: DataFrame) -> DataFrame:
    """Held-out (user, movie) rows whose title is among the user's recommended titles."""
    return held_out_ranks(split, recommendations, movies).filter(F.col("by_title").isNotNull()).select("user_id", "movie_id")


def hit_rate_by_genre(split: DataFrame, hits: DataFrame, movies: DataFrame) -> DataFrame:
    """Share of held-out ratings that were recommended, per genre label of the held-out movie."""
    tests = split.filter(F.col("is_test")).select("user_id", "movie_id").distinct()
    tests = tests.join(hits.withColumn("_hit", F.lit(1)), ["user_id", "movie_id"], "left")
    labels = movies.select("movie_id", F.explode(distinct_genre_labels(F.col("genres"))).alias("genre"))
    return tests.join(labels, "movie_id").groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_test"), F.count("_hit").alias("n_hits"),
        (F.count("_hit") / F.count(F.lit(1))).alias("hit_rate"))


def holdout_hit_rates(active: DataFrame, split: DataFrame, recommendations: DataFrame | PlaceLists, movies: DataFrame,
                      k: int) -> DataFrame:
    """Per active user: held-out movies recommended by title and by id, over distinct held-out movies.

    Users outside the split (too few ratings) get nulls; users in it without
    any recommendation score 0.0.
    """
    hits = held_out_ranks(split, recommendations, movies).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_test"), F.count("by_title").alias("_hits"), F.count("by_id").alias("_hits_id"))
    joined = active.select("user_id").distinct().join(hits, "user_id", "left")

    def rate(hits: str) -> F.Column:
        return F.when(F.col("n_test").isNotNull(),
                      F.coalesce(F.col(hits), F.lit(0)).cast("double") / F.col("n_test"))

    return joined.select("user_id", F.lit(k).cast("int").alias("k"), "n_test",
                         rate("_hits").alias("hit_rate"), rate("_hits_id").alias("hit_rate_id"))


def mean_hit_rate(hit_rates: DataFrame, k: int) -> DataFrame:
    """Unweighted mean hit rates over users with a non-null hit rate."""
    return hit_rates.agg(
        F.lit(k).cast("int").alias("k"),
        F.count("hit_rate").alias("n_users"),
        F.avg("hit_rate").alias("mean_hit_rate"),
        F.avg("hit_rate_id").alias("mean_hit_rate_id"),
    )


def hit_rate_by_activity_band(hit_rates: DataFrame, active: DataFrame) -> DataFrame:
    """Mean hit rates per activity band of the user."""
    rows = hit_rates.filter(F.col("hit_rate").isNotNull()).join(user_activity(active), "user_id")
    return (
        rows.withColumn("band", activity_band(F.col("_activity")))
        .filter(F.col("band").isNotNull())
        .groupBy("band").agg(F.count(F.lit(1)).alias("n_users"),
                             F.avg("hit_rate").alias("mean_hit_rate"),
                             F.avg("hit_rate_id").alias("mean_hit_rate_id"))
    )


def hit_rate_by_k(active: DataFrame, split: DataFrame, recommendations: DataFrame | PlaceLists, movies: DataFrame,
                  ks: list[int] = HIT_RATE_KS) -> DataFrame:
    """Mean hold-out hit rates with the lists cut at each k (the lists must reach max(ks)).

    The best rank at which a held-out movie was recommended decides for every k
    whether it is a hit.
    """
    share = lambda rank, k: F.avg(F.coalesce(F.col(rank) <= k, F.lit(False)).cast("double"))
    rates = held_out_ranks(split, recommendations, movies).groupBy("user_id").agg(F.array(*[
        F.struct(F.lit(k).alias("k"), share("by_title", k).alias("hit_rate"), share("by_id", k).alias("hit_rate_id"))
        for k in ks]).alias("_rates")).select(F.inline("_rates"))
    every_k = active.sparkSession.createDataFrame([(k,) for k in ks], "k int")
    return every_k.join(rates, "k", "left").groupBy("k").agg(
        F.count("hit_rate").alias("n_users"),
        F.avg("hit_rate").alias("mean_hit_rate"),
        F.avg("hit_rate_id").alias("mean_hit_rate_id"),
    )


# DuckDB statements stating the same results; used to test the plans above.
_H = "('0x' || substr(md5({key}), 1, 13))::BIGINT"

_ERRORS_CTE = f"""
e AS (SELECT hp.user_id, hp.movie_id, m.title, hp.rating, hp.prediction, abs(hp.rating - hp.prediction) AS abs_error
      FROM ({PREDICT_HIDDEN_RATINGS_SQL}) hp LEFT JOIN movies m USING (movie_id) WHERE hp.prediction IS NOT NULL)
"""

PREDICTION_ERRORS_SQL = f"WITH {_ERRORS_CTE} SELECT * FROM e"

MEAN_ABSOLUTE_ERROR_SQL = f"WITH {_ERRORS_CTE} SELECT count(*) AS n, avg(abs_error) AS mae FROM e"

_BOOTSTRAP = """
v AS (SELECT row_number() OVER (ORDER BY user_id) - 1 AS idx, {value} AS v FROM {source} WHERE {value} IS NOT NULL),
n AS (SELECT count(*) AS n FROM v),
d AS (SELECT b.range AS b, x.range AS d FROM range(1000) b, range((SELECT n FROM n)) x),
rep AS (SELECT d.b, avg(v.v) AS m FROM d JOIN v ON v.idx = {h} % (SELECT n FROM n) GROUP BY d.b)
SELECT (SELECT n FROM n) AS n, avg(m) AS boot_mean,
       quantile_cont(m, 0.025) AS ci_low, quantile_cont(m, 0.975) AS ci_high FROM rep
"""

BOOTSTRAP_MAE_INTERVAL_SQL = f"WITH {_ERRORS_CTE}," + _BOOTSTRAP.format(
    value="abs_error", source="e", h=_H.format(key="'42:boot:' || d.b || ':' || d.d"))

RANDOM_GUESS_TEST_SQL = f"""
WITH {_ERRORS_CTE},
r AS (SELECT b.range AS b,
             avg(abs(e.rating - (0.5 + 4.5 * {_H.format(key="'42:null:' || b.range || ':' || e.user_id")}
                                 / 4503599627370496.0))) AS err
      FROM range(1000) b, e GROUP BY b.range),
m AS (SELECT count(*) AS n, avg(abs_error) AS model_mae FROM e)
SELECT m.n, m.model_mae,
       CASE WHEN m.n > 0 THEN (SELECT avg((err <= m.model_mae)::DOUBLE) FROM r) END AS p_value,
       CASE WHEN m.n > 0 THEN (SELECT avg((err <= m.model_mae)::DOUBLE) FROM r) < 0.05 END AS significant
FROM m
"""

_BANDS = """CASE WHEN c.n >= 500 THEN '500+' WHEN c.n >= 200 THEN '200-499' WHEN c.n >= 100 THEN '100-199' END"""

MAE_BY_ACTIVITY_BAND_SQL = f"""
WITH {_ERRORS_CTE}, a AS ({ACTIVE_USER_RATINGS_SQL}),
c AS (SELECT user_id, count(*) AS n FROM a GROUP BY user_id)
SELECT {_BANDS} AS band, count(*) AS n_users, avg(e.abs_error) AS mae
FROM e JOIN c USING (user_id) GROUP BY band HAVING band IS NOT NULL
"""

MAE_BY_GENRE_SQL = f"""
WITH {_ERRORS_CTE},
l AS (SELECT DISTINCT e.user_id, e.abs_error, x.genre FROM e JOIN movies m USING (movie_id),
      unnest(string_split(coalesce(m.genres, ''), '|')) AS x(genre))
SELECT genre, count(*) AS n_users, avg(abs_error) AS mae FROM l GROUP BY genre
"""

_HIT_RATE_CTES = f"""
a AS ({ACTIVE_USER_RATINGS_SQL}),
s AS ({HOLDOUT_SPLIT_SQL}),
r AS ({HOLDOUT_RECOMMENDATIONS_SQL}),
tests AS (SELECT DISTINCT user_id, movie_id FROM s WHERE is_test),
x AS (SELECT DISTINCT r.user_id, m2.movie_id FROM r JOIN movies m1 ON m1.movie_id = r.movie_id
      JOIN movies m2 ON m2.title = m1.title),
hits AS (SELECT t.user_id, t.movie_id FROM tests t WHERE EXISTS
         (SELECT 1 FROM x WHERE x.user_id = t.user_id AND x.movie_id = t.movie_id)),
rates AS (
  SELECT u.user_id, 500 AS k, nt.n_test,
         CASE WHEN nt.n_test IS NOT NULL THEN
           coalesce((SELECT count(*) FROM hits WHERE hits.user_id = u.user_id), 0)::DOUBLE / nt.n_test END AS hit_rate,
         CASE WHEN nt.n_test IS NOT NULL THEN
           coalesce((SELECT count(*) FROM tests t JOIN r ON r.user_id = t.user_id AND r.movie_id = t.movie_id
                     WHERE t.user_id = u.user_id), 0)::DOUBLE / nt.n_test END AS hit_rate_id
  FROM (SELECT DISTINCT user_id FROM a) u
  LEFT JOIN (SELECT user_id, count(*) AS n_test FROM tests GROUP BY user_id) nt USING (user_id))
"""

EXPAND_BY_TITLE_SQL = f"WITH {_HIT_RATE_CTES} SELECT * FROM x"

RECOMMENDATION_HITS_SQL = f"WITH {_HIT_RATE_CTES} SELECT * FROM hits"

HOLDOUT_HIT_RATES_SQL = f"WITH {_HIT_RATE_CTES} SELECT user_id, CAST(k AS INTEGER) AS k, n_test, hit_rate, hit_rate_id FROM rates"

HOLDOUT_HIT_RATE_EVALUATION_SQL = f"""
WITH {_HIT_RATE_CTES}
SELECT CAST(500 AS INTEGER) AS k, count(hit_rate) AS n_users, avg(hit_rate) AS mean_hit_rate,
       avg(hit_rate_id) AS mean_hit_rate_id FROM rates
"""

HIT_RATE_BY_ACTIVITY_BAND_SQL = f"""
WITH {_HIT_RATE_CTES}, c AS (SELECT user_id, count(*) AS n FROM a GROUP BY user_id)
SELECT {_BANDS} AS band, count(*) AS n_users, avg(hit_rate) AS mean_hit_rate, avg(hit_rate_id) AS mean_hit_rate_id
FROM rates JOIN c USING (user_id) WHERE hit_rate IS NOT NULL GROUP BY band HAVING band IS NOT NULL
"""

BOOTSTRAP_HIT_RATE_INTERVAL_SQL = f"WITH {_HIT_RATE_CTES}," + _BOOTSTRAP.format(
    value="hit_rate", source="rates", h=_H.format(key="'42:boot:' || d.b || ':' || d.d"))

HIT_RATE_BY_K_SQL = f"""
WITH {_HIT_RATE_CTES},
ks AS (SELECT unnest([10, 50, 100, 500]) AS k),
nt AS (SELECT user_id, count(*) AS n_test FROM tests GROUP BY user_id),
per AS (
  SELECT ks.k, nt.user_id, nt.n_test,
    (SELECT count(*) FROM tests t WHERE t.user_id = nt.user_id AND EXISTS (
       SELECT 1 FROM r JOIN movies m1 ON m1.movie_id = r.movie_id JOIN movies m2 ON m2.title = m1.title
       WHERE r.user_id = t.user_id AND r.rank <= ks.k AND m2.movie_id = t.movie_id)) AS hits,
    (SELECT count(*) FROM tests t JOIN r ON r.user_id = t.user_id AND r.movie_id = t.movie_id
     WHERE t.user_id = nt.user_id AND r.rank <= ks.k) AS hits_id
  FROM ks, nt)
SELECT CAST(k AS INTEGER) AS k, count(*) AS n_users, avg(hits::DOUBLE / n_test) AS mean_hit_rate,
       avg(hits_id::DOUBLE / n_test) AS mean_hit_rate_id
FROM per GROUP BY k
"""

HIT_RATE_BY_GENRE_SQL = f"""
WITH {_HIT_RATE_CTES},
t AS (SELECT DISTINCT user_id, movie_id FROM ({HOLDOUT_SPLIT_SQL}) WHERE is_test),
g AS (SELECT DISTINCT movie_id, unnest(string_split(coalesce(genres, ''), '|')) AS genre FROM movies)
SELECT genre, count(*) AS n_test, count(h.movie_id) AS n_hits, count(h.movie_id) / count(*) AS hit_rate
FROM t JOIN g USING (movie_id) LEFT JOIN (SELECT DISTINCT user_id, movie_id FROM hits) h
  ON h.user_id = t.user_id AND h.movie_id = t.movie_id
GROUP BY genre
"""

HIDDEN_RATING_EVALUATION_SQL = f"""
WITH p AS ({PREDICT_HIDDEN_RATINGS_SQL}), m AS ({MEAN_ABSOLUTE_ERROR_SQL}), b AS ({BOOTSTRAP_MAE_INTERVAL_SQL}),
t AS ({RANDOM_GUESS_TEST_SQL})
SELECT m.n, (SELECT count(*) FROM p WHERE prediction IS NULL) AS n_null, m.mae, b.boot_mean, b.ci_low, b.ci_high,
       t.p_value, t.significant
FROM m, b, t
"""
