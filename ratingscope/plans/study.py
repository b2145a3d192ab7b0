"""The shared plan of the study: every derived table, defined once over a data folder.

``RatingsStudy`` wires the operators into one lazy plan per derived table
(current ratings, active ratings, tf-idf vectors, predictions, hold-out
recommendations ...).  Nothing runs until a result is written or collected,
so each query pulls in only the part of the plan it needs and Catalyst
prunes columns and pushes filters down to the Parquet scans.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.operators import (
    cleaning, describe, evaluate, features, genres, predict, recommend, reports, sampling, updates,
)
from ratingscope.session import checkpoint_dir, fresh_subdir
from ratingscope.sources.sinks import write_table
from ratingscope.sources.tables import read_movies, read_rating_updates, read_ratings, stored_bytes, table_path

# Parquet bytes of the ratings log per task: about 400,000 ratings, which take some 60 MB while they are aggregated.
RATINGS_BYTES_PER_TASK = 4 * 2 ** 20


def user_partitions(spark: SparkSession, ratings_location: str) -> int | None:
    """As many partitions as keep the ratings of one task small; None where the session's number does."""
    wanted = -(-stored_bytes(spark, ratings_location) // RATINGS_BYTES_PER_TASK)
    return wanted if wanted > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


class RatingsStudy:
    """Lazy DataFrames of every stage of the ratings study over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, min_ratings: int = cleaning.MIN_RATINGS,
                 seed: int = sampling.SEED, materialize: bool = False, users: Iterable[int] | None = None):
        """``materialize`` writes the active users' ratings with the flags of the
        hold-out split once (as Parquet under ``spark.checkpoint.dir``) and reads
        them back, for jobs whose plans use them in many branches; otherwise
        every branch recomputes the cleaning shuffle from the raw log.

        ``users`` narrows every result per user (profiles, predictions,
        recommendations, hit rates) to these users.  The statistics behind them
        still cover all active users; unknown and repeated ids change nothing.
        """
        self.spark = spark
        self.data_dir = data_dir
        self.min_ratings = min_ratings
        self.seed = seed
        self.materialize = materialize
        self.users = None if users is None else sorted(set(users))

    # Inputs -------------------------------------------------------------
    @cached_property
    def movies(self) -> DataFrame:
        return read_movies(self.spark, self.data_dir)

    @cached_property
    def ratings(self) -> DataFrame:
        return read_ratings(self.spark, self.data_dir)

    @cached_property
    def rating_updates(self) -> DataFrame:
        return read_rating_updates(self.spark, self.data_dir)

    # Cleaning -----------------------------------------------------------
    @cached_property
    def current(self) -> DataFrame:
        return cleaning.current_ratings(self.ratings, self.partitions)

    @cached_property
    def partitions(self) -> int | None:
        """The number of tasks that a large log's users are dealt to."""
        return user_partitions(self.spark, table_path(self.spark, self.data_dir, "ratings"))

    @cached_property
    def active(self) -> DataFrame:
        if self.materialize:
            return self.active_plain.join(self.movies.select("movie_id", "title", "genres"), "movie_id", "left").select(
                "user_id", "movie_id", "rating", "title", "genres")
        return cleaning.active_user_ratings(self.current, self.movies, self.min_ratings)

    @cached_property
    def working(self) -> DataFrame:
        """Active users' ratings with ``is_test``, written and read back; no catalog text is kept with them."""
        rows = sampling.with_test_flags(cleaning.ratings_of_active_users(self.current, self.min_ratings), seed=self.seed)
        return write_table(rows, fresh_subdir(checkpoint_dir(self.spark), "study"), "active_user_ratings")

    @cached_property
    def active_plain(self) -> DataFrame:
        """Active users' ratings for work that needs no catalog column, and so no join with it."""
        if self.materialize:
            return self.working.select("user_id", "movie_id", "rating")
        if "active" in self.__dict__:
            return self.active.select("user_id", "movie_id", "rating")
        return cleaning.ratings_of_active_users(self.current, self.min_ratings)

    def of_users(self, rows: DataFrame) -> DataFrame:
        """The rows of the chosen users, or all when none were chosen."""
        if self.users is None:
            return rows
        chosen = self.spark.createDataFrame([(u,) for u in self.users], "user_id long")
        return rows.join(chosen, "user_id", "left_semi")

    @cached_property
    def merged(self) -> DataFrame:
        return updates.apply_rating_updates(self.current, self.rating_updates)

    @cached_property
    def merged_active(self) -> DataFrame:
        merged = self.merged.select("user_id", "movie_id", "rating", F.col("updated_at").alias("rated_at"))
        return cleaning.active_user_ratings(merged, self.movies, self.min_ratings)

    # Statistics and genres ----------------------------------------------
    @cached_property
    def movie_stats(self) -> DataFrame:
        return describe.movie_stats(self.active_plain)

    @cached_property
    def eligible(self) -> DataFrame:
        return recommend.eligible_movies(self.movie_stats, self.movies)

    @cached_property
    def genre_rows(self) -> DataFrame:
        return genres.genre_ratings(self.active)

    @cached_property
    def profile(self) -> DataFrame:
        return genres.genre_profile(self.of_users(self.genre_rows))

    @cached_property
    def favourites(self) -> DataFrame:
        return genres.top_genres(self.profile)

    @cached_property
    def recommendations(self) -> DataFrame:
        return recommend.best_unseen(self.favourites, self.of_users(self.active_plain), self.eligible, partitions=self.partitions)

    # Features -----------------------------------------------------------
    @cached_property
    def tokens(self) -> DataFrame:
        return features.genre_tokens(self.movies)

    @cached_property
    def idf(self) -> DataFrame:
        return features.genre_idf(self.movies, self.tokens)

    @cached_property
    def weights(self) -> DataFrame:
        return features.genre_tfidf(self.tokens, self.idf)

    # Prediction study ---------------------------------------------------
    @cached_property
    def hidden(self) -> DataFrame:
        return sampling.leave_one_out_split(self.of_users(self.active_plain), self.seed)

    @cached_property
    def hidden_train(self) -> DataFrame:
        hidden = self.hidden.select("user_id", "movie_id")
        return self.of_users(self.active_plain).join(hidden, ["user_id", "movie_id"], "left_anti")

    @cached_property
    def predictions(self) -> DataFrame:
        return predict.predict_ratings(self.hidden_train, self.hidden, self.weights)

    @cached_property
    def errors(self) -> DataFrame:
        return evaluate.prediction_errors(self.predictions, self.movies)

    @cached_property
    def sample(self) -> DataFrame:
        return sampling.sample_users(self.active_plain, seed=self.seed)

    # Recommendation study -----------------------------------------------
    @cached_property
    def split(self) -> DataFrame:
        if self.materialize:
            return self.of_users(self.working).filter(F.col("is_test").isNotNull())
        return sampling.holdout_split(self.of_users(self.active_plain), seed=self.seed)

    @cached_property
    def holdout_lists(self) -> recommend.PlaceLists:
        return recommend.holdout_lists(self.split, self.active_plain, self.movies, partitions=self.partitions)

    @cached_property
    def holdout_recs(self) -> DataFrame:
        return self.holdout_lists.rows()

    @cached_property
    def hit_rates(self) -> DataFrame:
        return evaluate.holdout_hit_rates(self.of_users(self.active_plain), self.split, self.holdout_lists, self.movies,
                                          recommend.HOLDOUT_TOP_K)

    # Reports ------------------------------------------------------------
    def user_report(self) -> DataFrame:
        """One row per user: favourite genre, hidden-rating prediction, recommendations and hit rate."""
        users = self.of_users(self.active_plain).groupBy("user_id").agg(F.count("*").alias("num_ratings"))
        return reports.user_study_report(users, self.favourites, self.predictions, self.recommendations, self.hit_rates)

    def genre_chart(self) -> DataFrame:
        return reports.genre_chart_data(self.sample, self.active)
