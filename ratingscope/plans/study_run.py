"""The whole study as one job: ingest the exports, then write every result table.

Each stage is written as a table below the output root before the next
stage reads it (current ratings, the active working table, predictions,
hold-out recommendations ...).  Writing cuts the lineage: a lost executor
recomputes from the last written table instead of from the raw exports, and
the later stages scan compact Parquet instead of re-running the cleaning
shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ratingscope.operators import describe, evaluate, recommend
from ratingscope.plans.study import RatingsStudy
from ratingscope.sources import csv_files
from ratingscope.sources.sinks import write_table

MANIFEST_SCHEMA = StructType([
    StructField("table", StringType()), StructField("n_rows", LongType())])


def _one_row_metrics(predictions: DataFrame, errors: DataFrame) -> DataFrame:
    mae = evaluate.mean_absolute_error(predictions).select("n", "mae", F.lit(1).alias("_one"))
    boot = evaluate.bootstrap_mean_ci(errors, "abs_error", "user_id").select(
        "boot_mean", "ci_low", "ci_high", F.lit(1).alias("_one"))
    test = evaluate.random_guess_test(predictions).select("p_value", "significant", F.lit(1).alias("_one"))
    return mae.join(boot, "_one").join(test, "_one").drop("_one")


def run_study(spark: SparkSession, movies_csv: str, ratings_csv: str, out_root: str) -> DataFrame:
    """Ingest both exports under ``out_root`` and write every table of the study there.

    Returns a manifest with one row per written table and its row count.
    """
    written: list[tuple[str, DataFrame]] = []

    def keep(name: str, df: DataFrame) -> DataFrame:
        table = write_table(df, out_root, name)
        written.append((name, table))
        return table

    movies = csv_files.ingest_movies_csv(spark, movies_csv, out_root)
    ratings = csv_files.ingest_ratings_csv(spark, ratings_csv, out_root)
    for name in ("movies", "movies_quarantine", "ratings", "ratings_quarantine"):
        written.append((name, spark.read.parquet(f"{out_root}/{name}")))

    study = RatingsStudy(spark, out_root)
    study.movies = movies
    study.ratings = ratings
    study.current = keep("current_ratings", study.current)
    study.active = keep("active_user_ratings", study.active)

    keep("describe_ratings", describe.describe_ratings(study.active))
    keep("describe_ratings_per_movie", describe.describe_ratings_per_movie(study.active))
    keep("describe_ratings_per_user", describe.describe_ratings_per_user(study.active))
    keep("dataset_overview", describe.dataset_overview(study.active))
    study.movie_stats = keep("movie_stats", study.movie_stats)

    study.predictions = keep("hidden_rating_predictions", study.predictions)
    errors = keep("prediction_errors", study.errors)
    study.errors = errors
    keep("hidden_rating_metrics", _one_row_metrics(study.predictions, errors))

    keep("recommendations", study.recommendations)
    keep("genre_chart_data", study.genre_chart())

    study.split = keep("holdout_split", study.split)
    study.holdout_recs = keep("holdout_recommendations", study.holdout_recs)
    rates = keep("holdout_hit_rates", study.hit_rates)
    keep("holdout_hit_rate_summary", evaluate.mean_hit_rate(rates, recommend.HOLDOUT_TOP_K))

    counts = [(name, table.count()) for name, table in written]
    return spark.createDataFrame(counts, MANIFEST_SCHEMA)
