"""Rating prediction with a model learned from all users' ratings.

A rating is explained as the overall mean plus what is particular to its user
and what is particular to its movie.  Both are learned in turns by damped least
squares: the movies' effects from what the users leave unexplained, then the
users' effects from what the movies leave.  Damping draws effects that rest on
few ratings towards zero, and a movie without any rating has none.

Latent factors on top of these effects did not improve the predictions of
hidden ratings, so there are none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.session import checkpoint_dir, fresh_subdir
from ratingscope.sources.sinks import write_table

ROUNDS = 3
# An effect is divided by its number of ratings plus this.
DAMPING = 2.0
LOWEST, HIGHEST = 0.5, 5.0


def learn_effects(train: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> tuple[float | None, DataFrame, DataFrame]:
    """The mean rating, and ``effect`` per ``user_id`` and per ``movie_id``.

    Each turn is one join with the other side's effects and one aggregation with
    partial sums, so neither a heavy user nor the most-rated movie meets in one task.
    """
    folder = fresh_subdir(checkpoint_dir(train.sparkSession), "effects")
    rows = write_table(train.select("user_id", "movie_id", "rating"), folder, "train")
    mean = rows.agg(F.avg("rating")).first()[0]
    effects = {}
    for turn in range(rounds):
        for key, other in (("movie_id", "user_id"), ("user_id", "movie_id")):
            left = rows.withColumn("_left", F.col("rating") - F.lit(mean))
            if other in effects:
                left = left.join(effects[other], other).withColumn("_left", F.col("_left") - F.col("effect"))
            learned = left.groupBy(key).agg((F.sum("_left") / (F.count("*") + damping)).alias("effect"))
            effects[key] = write_table(learned, folder, f"{key}-{turn}")
    return mean, effects["user_id"], effects["movie_id"]


def predict_from_effects(train: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with a ``prediction`` learned from ``train``, always within the rating scale."""
    mean, users, movies = learn_effects(train)
    rows = targets.join(users.withColumnRenamed("effect", "_user"), "user_id", "left").join(
        movies.withColumnRenamed("effect", "_movie"), "movie_id", "left")
    middle = (LOWEST + HIGHEST) / 2 if mean is None else mean
    found = F.lit(middle) + F.coalesce("_user", F.lit(0.0)) + F.coalesce("_movie", F.lit(0.0))
    return rows.select(*targets.columns, F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), found)).alias("prediction"))
