"""One job per result table, each a function of (spark, data_dir) returning a DataFrame.

``data_dir`` holds the ``movies``, ``ratings`` and ``rating_updates`` Parquet
tables.  Jobs whose result is a maintained table (recommendations,
quarantine, merged ratings, metrics) publish it under its name below the output
root (``ratingscope.session.output_root``), where ``sources.sinks.current_table``
finds the newest version; earlier versions stay.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.operators import (
    approx, cleaning, comparison, describe, evaluate, features, genres, learned, predict, recommend, reports, updates,
)
from ratingscope.plans.serving import ServingTables
from ratingscope.plans.study import RatingsStudy, user_partitions
from ratingscope.session import checkpoint_dir, fresh_subdir, output_root
from ratingscope.sources.tables import table_path
from ratingscope.streaming import jobs as streaming
from ratingscope.sources.sinks import publish_table, write_table


def _study(spark: SparkSession, data_dir: str) -> RatingsStudy:
    return RatingsStudy(spark, data_dir)


def _evaluation_study(spark: SparkSession, data_dir: str) -> RatingsStudy:
    """A study whose table of active users' ratings is written once: evaluation plans read it in many branches."""
    return RatingsStudy(spark, data_dir, materialize=True)


def _sample_study(spark: SparkSession, data_dir: str) -> RatingsStudy:
    """A study of the sampled users only; their ids are as few as the sample is large."""
    users = [row["user_id"] for row in _study(spark, data_dir).sample.collect()]
    return RatingsStudy(spark, data_dir, users=users)


def _run_root(spark: SparkSession, data_dir: str) -> str:
    """A new folder for the tables one job run writes; earlier runs' tables are left untouched."""
    return fresh_subdir(output_root(spark, data_dir), "run")


# Cleaning and the working table ------------------------------------------

def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid, latest rating per (user, movie) from the raw log."""
    return _study(spark, data_dir).current


def rating_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid ratings rows with the first reason they fail, written as the quarantine table."""
    s = _study(spark, data_dir)
    return publish_table(cleaning.rating_quality_check(s.ratings), output_root(spark, data_dir), "ratings_quarantine")


def user_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings per user and the active flag."""
    return cleaning.user_rating_counts(_study(spark, data_dir).current)


def active_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users' current ratings with title and genres."""
    return _study(spark, data_dir).active


def uncatalogued_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movies missing from the catalog."""
    s = _study(spark, data_dir)
    return describe.uncatalogued_movie_ratings(s.current, s.movies)


def duplicate_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles shared by several catalog movies."""
    return genres.duplicate_title_groups(_study(spark, data_dir).movies)


def genre_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre labels written several ways."""
    return genres.genre_label_variants(_study(spark, data_dir).movies)


# Descriptive statistics ----------------------------------------------------

def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of active users' ratings."""
    return describe.describe_ratings(_study(spark, data_dir).active_plain)


def describe_ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of ratings per movie."""
    return describe.describe_ratings_per_movie(_study(spark, data_dir).active_plain)


def describe_ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of ratings per active user."""
    return describe.describe_ratings_per_user(_study(spark, data_dir).active_plain)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, movies and rows of the working table."""
    return describe.dataset_overview(_study(spark, data_dir).active_plain)


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and vote count per movie over active users."""
    return _study(spark, data_dir).movie_stats


def user_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user rating behaviour."""
    return describe.user_rating_summary(_study(spark, data_dir).current)


def movie_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-value counts and shares per movie."""
    return describe.movie_rating_histogram(_study(spark, data_dir).current)


def monthly_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rating volume, raters, mean and new users."""
    return describe.monthly_rating_activity(_study(spark, data_dir).current)


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label volume and mean over all users."""
    s = _study(spark, data_dir)
    return genres.genre_popularity(s.current, s.movies)


def approx_dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched distinct users and movies with the exact row count."""
    return approx.approx_dataset_overview(_study(spark, data_dir).current)


def approx_rating_quantiles_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched rating quartiles per movie."""
    return approx.approx_rating_quantiles_per_movie(_study(spark, data_dir).current)


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most-rated movies."""
    return approx.approx_most_rated_movies(_study(spark, data_dir).current)


# Genres and recommendations -------------------------------------------------

def normalize_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog with null genres emptied and a text form added."""
    return genres.normalize_genres(_study(spark, data_dir).movies)


def genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active ratings spread over genre labels."""
    return _study(spark, data_dir).genre_rows


def genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user genre counts and means."""
    return _study(spark, data_dir).profile


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active user's three favourite genres."""
    return _study(spark, data_dir).favourites


def genre_affinity_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """User genre means against all active users' genre means."""
    s = _study(spark, data_dir)
    return genres.genre_affinity_lift(s.genre_rows, s.profile)


def eligible_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies good and popular enough to recommend."""
    return _study(spark, data_dir).eligible


def favorite_genre_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten recommendations per active user, written as the recommendations table."""
    s = _study(spark, data_dir)
    return publish_table(s.recommendations, output_root(spark, data_dir), "recommendations")


def recommendations_for_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten recommendations for every user, active or not, written as a table."""
    s = _study(spark, data_dir)
    eligible = write_table(s.eligible, fresh_subdir(checkpoint_dir(spark), "eligible"), "movies")
    recs = recommend.recommend_to_everyone(s.current, s.movies, eligible)
    return publish_table(recs, output_root(spark, data_dir), "recommendations_for_all_users")


def user_study_report(spark: SparkSession, data_dir: str, users: Iterable[int] | None = None) -> DataFrame:
    """The study's results per user, for chosen users or all active ones."""
    return RatingsStudy(spark, data_dir, materialize=True, users=users).user_report()


def genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best eligible movies per genre label."""
    return recommend.genre_top_movies(_study(spark, data_dir).eligible)


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach of the genre recommender."""
    s = _study(spark, data_dir)
    return recommend.recommendation_coverage(s.active, s.recommendations, s.eligible)


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten reproducibly sampled active users."""
    return _study(spark, data_dir).sample


def genre_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data behind the sampled users' genre charts."""
    return _study(spark, data_dir).genre_chart()


def sampled_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation report of the sampled users."""
    s = _sample_study(spark, data_dir)
    return reports.sampled_user_recommendations(s.sample, s.recommendations)


# Features ---------------------------------------------------------------------

def genre_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre tokens and counts per movie."""
    return _study(spark, data_dir).tokens


def genre_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre vocabulary with idf."""
    return _study(spark, data_dir).idf


def genre_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length tf-idf genre vectors."""
    return _study(spark, data_dir).weights


def similar_movies_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty most genre-similar movies per movie."""
    return features.similar_movies(_study(spark, data_dir).movies)


def similar_movies_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty most genre-similar recommendable movies per movie, the better rated first among equally similar ones."""
    s = _study(spark, data_dir)
    eligible = s.eligible.select("movie_id", "title", "avg_rating")
    listed = eligible.withColumnRenamed("movie_id", "other_id")
    return features.similar_movies(s.movies, others=eligible).join(listed, "other_id").select(
        "movie_id", "rank", "other_id", "title", "similarity", "avg_rating")


# Prediction study ---------------------------------------------------------------

def leave_one_out_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hidden rating per active user."""
    return _study(spark, data_dir).hidden


def predict_hidden_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity-weighted prediction of each hidden rating."""
    return _study(spark, data_dir).predictions


def predict_every_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active user's every rating predicted from the others, written as a table."""
    s = _study(spark, data_dir)
    partitions = user_partitions(spark, table_path(spark, data_dir, "ratings"))
    return publish_table(predict.predict_every_rating(s.active_plain, s.weights, partitions), output_root(spark, data_dir),
                         "rating_predictions")


def learned_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hidden rating predicted by a model learned from all other ratings of active users."""
    s = _study(spark, data_dir)
    hidden = write_table(s.hidden, fresh_subdir(checkpoint_dir(spark), "hidden"), "ratings")
    train = s.active_plain.join(hidden.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
    return learned.predict_from_effects(train, hidden).select("user_id", "movie_id", "rating", "prediction")


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user prediction error table."""
    return _study(spark, data_dir).errors


def mean_absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE of the hidden-rating predictions."""
    return evaluate.mean_absolute_error(_study(spark, data_dir).predictions)


def bootstrap_mae_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap interval of the MAE."""
    return evaluate.bootstrap_mean_ci(_evaluation_study(spark, data_dir).errors, "abs_error", "user_id")


def random_guess_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictor against uniform random guessing."""
    return evaluate.random_guess_test(_study(spark, data_dir).predictions)


def hidden_rating_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction study end to end; writes the per-user predictions and the metrics row."""
    s = _evaluation_study(spark, data_dir)
    root = _run_root(spark, data_dir)
    predictions = write_table(s.predictions, root, "hidden_rating_predictions")
    errors = evaluate.prediction_errors(predictions, s.movies)
    mae = evaluate.mean_absolute_error(predictions).select(
        "n", "mae", F.lit(1).alias("_one"))
    n_null = predictions.agg(F.count_if(F.col("prediction").isNull()).alias("n_null"), F.lit(1).alias("_one"))
    boot = evaluate.bootstrap_mean_ci(errors, "abs_error", "user_id").select(
        "boot_mean", "ci_low", "ci_high", F.lit(1).alias("_one"))
    test = evaluate.random_guess_test(predictions).select("p_value", "significant", F.lit(1).alias("_one"))
    metrics = mae.join(n_null, "_one").join(boot, "_one").join(test, "_one").select(
        "n", "n_null", "mae", "boot_mean", "ci_low", "ci_high", "p_value", "significant")
    return write_table(metrics, root, "hidden_rating_metrics")


def mae_by_activity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE per user activity band."""
    s = _study(spark, data_dir)
    return evaluate.mae_by_activity_band(s.predictions, s.active)


def mae_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE per genre label of the hidden movie."""
    s = _study(spark, data_dir)
    return evaluate.mae_by_genre(s.errors, s.movies)


def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rated movies that weigh most in each prediction."""
    s = _study(spark, data_dir)
    return predict.prediction_explanations(s.hidden_train, s.predictions, s.weights, s.movies)


def predicted_scores_for_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content-based predicted rating of each recommendation."""
    s = _study(spark, data_dir)
    recs = s.recommendations.select("user_id", "rank", "movie_id", "avg_rating")
    scored = predict.predict_ratings(s.active, recs, s.weights)
    return scored.select("user_id", "rank", "movie_id", "avg_rating", F.col("prediction").alias("predicted"))


def hidden_genre_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five genres without the hidden movie, per predicted user."""
    s = _study(spark, data_dir)
    return reports.hidden_genre_report(s.active, s.predictions)


def sampled_user_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction report of the sampled users."""
    s = _sample_study(spark, data_dir)
    return reports.sampled_user_predictions(s.sample, s.predictions, s.movies)


# Recommendation study --------------------------------------------------------------

def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly sized 20% test rows per active user."""
    return _study(spark, data_dir).split


def holdout_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-500 recommendations per user with only that user's test rows unknown."""
    return _evaluation_study(spark, data_dir).holdout_recs


def expand_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended titles mapped back to every catalog id bearing them."""
    s = _evaluation_study(spark, data_dir)
    return evaluate.expand_by_title(s.holdout_recs, s.movies)


def recommendation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out movies caught by title."""
    s = _evaluation_study(spark, data_dir)
    return evaluate.recommendation_hits(s.split, s.holdout_lists, s.movies)


def hit_rate_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out recall per genre label of the held-out movies."""
    s = _evaluation_study(spark, data_dir)
    return evaluate.hit_rate_by_genre(s.split, evaluate.recommendation_hits(s.split, s.holdout_lists, s.movies), s.movies)


def recommendation_genre_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How narrow each active user's recommendations are."""
    s = _study(spark, data_dir)
    return reports.recommendation_genre_spread(s.active_plain, s.recommendations, s.favourites)


def prediction_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings that stand behind each hidden-rating prediction."""
    s = _evaluation_study(spark, data_dir)
    return predict.prediction_evidence(s.hidden_train, s.predictions, s.weights, s.movies)


def holdout_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user hold-out hit rates at 500."""
    return _evaluation_study(spark, data_dir).hit_rates


def holdout_hit_rate_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommendation study end to end; writes per-user hit rates and the summary row."""
    s = _evaluation_study(spark, data_dir)
    root = _run_root(spark, data_dir)
    rates = write_table(s.hit_rates, root, "holdout_hit_rates")
    return write_table(evaluate.mean_hit_rate(rates, recommend.HOLDOUT_TOP_K), root, "holdout_hit_rate_summary")


def hit_rate_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hit rates at K = 10, 50, 100, 500."""
    s = _evaluation_study(spark, data_dir)
    return evaluate.hit_rate_by_k(s.active_plain, s.split, s.holdout_lists, s.movies)


def recommender_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rates of the favourite-genre lists beside lists by mean rating alone and by predicted rating."""
    s = _evaluation_study(spark, data_dir)
    stats = s.active_plain.groupBy("movie_id").agg(F.sum("rating").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    held_out = recommend.held_out_candidates(s.split, stats, s.movies)
    return comparison.compare_recommenders({
        "favourite_genres": s.holdout_lists,
        "best_rated": comparison.best_rated_lists(s.split, s.eligible, held_out),
        "predicted": comparison.predicted_lists(s.split, s.eligible, held_out, s.tokens, s.weights),
    }, s.active_plain, s.split, s.movies)


def hit_rate_by_activity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rates per user activity band."""
    s = _evaluation_study(spark, data_dir)
    return evaluate.hit_rate_by_activity_band(s.hit_rates, s.active_plain)


def bootstrap_hit_rate_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap interval of the mean hit rate."""
    return evaluate.bootstrap_mean_ci(_evaluation_study(spark, data_dir).hit_rates, "hit_rate", "user_id")


# Change feed ---------------------------------------------------------------------

def apply_rating_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings with the change feed merged in, written as the merged ratings table."""
    s = _study(spark, data_dir)
    return publish_table(s.merged, output_root(spark, data_dir), "ratings_merged")


def change_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the change feed holds."""
    s = _study(spark, data_dir)
    return updates.change_feed_quality(s.current, s.rating_updates)


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of every rating, written as the history table."""
    s = _study(spark, data_dir)
    return publish_table(updates.rating_history(s.ratings, s.rating_updates), output_root(spark, data_dir),
                       "rating_history")


def movie_stats_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie statistics over all users after the feed is merged, written as the statistics table."""
    s = _study(spark, data_dir)
    stats = s.merged.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"),
                                             F.count(F.lit(1)).alias("num_ratings"))
    catalog = s.movies.select("movie_id", F.lit(True).alias("_in"))
    out = stats.join(catalog, "movie_id", "left").select(
        "movie_id", "avg_rating", "num_ratings", F.coalesce(F.col("_in"), F.lit(False)).alias("in_catalog"))
    return publish_table(out, output_root(spark, data_dir), "movie_stats")


def recommendations_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations recomputed on the merged ratings, written as a table."""
    s = _study(spark, data_dir)
    recs = recommend.recommend_from_favourites(s.merged_active, s.movies)
    return publish_table(recs, output_root(spark, data_dir), "recommendations")


def _serving_tables(spark: SparkSession, data_dir: str) -> ServingTables:
    """The published tables of a data folder, with all of its change feed taken in.

    The first release holds the tables without any change; later runs go on
    from the position that the last one saved.
    """
    s = _study(spark, data_dir)
    tables = ServingTables(spark, os.path.join(output_root(spark, data_dir), "serving"), s.movies, partitions=s.partitions)
    tables.start(s.current)
    tables.take_in(tables.new_messages(s.rating_updates))
    return tables


def publish_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ratings, movie statistics and recommendations together; what the change feed did to each."""
    tables = _serving_tables(spark, data_dir)
    releases = tables.tables.numbers()
    return tables.summary(releases[0], releases[-1])


def movie_stats_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each movie's published statistics differ between the first release and the current one."""
    tables = _serving_tables(spark, data_dir)
    releases = tables.tables.numbers()
    rows = tables.differences("movie_stats", releases[0], releases[-1])
    return rows.select("movie_id", "change", F.col("before.avg_rating").alias("avg_before"),
                       F.col("before.num_ratings").alias("num_before"), F.col("after.avg_rating").alias("avg_after"),
                       F.col("after.num_ratings").alias("num_after"))


def forward_prediction_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of ratings active users added later through the feed, against the actual values."""
    s = _study(spark, data_dir)
    new_pairs = s.merged.join(s.current.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
    targets = (
        new_pairs.join(s.active.select("user_id").distinct(), "user_id", "left_semi")
        .join(s.movies.select("movie_id"), "movie_id", "left_semi")
        .select("user_id", "movie_id", "rating")
    )
    return predict.predict_ratings(s.active, targets, s.weights).select("user_id", "movie_id", "rating", "prediction")


# Streaming jobs, each run over the whole table until it is consumed -----------------

def _stream_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """The lasting folder of a stream's progress and tables, from which a later run goes on."""
    return os.path.join(output_root(spark, data_dir), "streams", name)


def streaming_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie statistics kept by the ratings stream."""
    return streaming.streaming_movie_stats(spark, table_path(spark, data_dir, "ratings"), _stream_dir(spark, data_dir, "movie_stats"))


def streaming_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user genre profile kept by the ratings stream."""
    s = _study(spark, data_dir)
    return streaming.streaming_genre_profile(spark, table_path(spark, data_dir, "ratings"), s.movies,
                                             _stream_dir(spark, data_dir, "genre_profile"))


def streaming_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users reaching 100 distinct rated movies, detected by the ratings stream."""
    return streaming.streaming_active_users(spark, table_path(spark, data_dir, "ratings"), _stream_dir(spark, data_dir, "active"))


def streaming_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume and mean from the ratings stream."""
    return streaming.streaming_daily_ratings(spark, table_path(spark, data_dir, "ratings"), _stream_dir(spark, data_dir, "daily"))


def streaming_rating_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed applied as a stream to the current ratings."""
    s = _study(spark, data_dir)
    return streaming.streaming_rating_upserts(spark, s.current, table_path(spark, data_dir, "rating_updates"),
                                              _stream_dir(spark, data_dir, "upserts"), partitions=s.partitions)


def streaming_recommendation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations refreshed as the change feed streams in."""
    s = _study(spark, data_dir)
    return streaming.streaming_recommendation_refresh(spark, s.current, s.movies,
                                                      table_path(spark, data_dir, "rating_updates"),
                                                      _stream_dir(spark, data_dir, "refresh"), partitions=s.partitions)
