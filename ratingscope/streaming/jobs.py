"""Restartable Structured Streaming jobs over the ratings log and the change feed.

Every job keeps its progress in a checkpoint folder (source offsets) and writes
each micro-batch's output into a partition named by the batch id, replacing an
earlier attempt of the same batch; so stopping and restarting at any point
neither loses nor repeats input.

What earlier batches have brought is looked up in their written output, so no
batch keeps all ratings in the memory of the executors:

* per (user, movie) the largest recency key (latest time, then higher
  rating) is logged whenever it grows, in whatever order re-ratings and
  repeats arrive;
* distinct rating rows are logged for daily volumes, where exact repeats
  count once and late rows count in their own day.

The change feed needs no such log: its pieces are merged into published
tables (``ratingscope.plans.serving``), where repeats change nothing.

The written logs are the tables; readers fold them with ordinary
map-side-combined aggregations (latest key per pair, then per movie, per
user or per genre).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from ratingscope.functions.genres import genre_labels
from ratingscope.functions.indexing import by_user
from ratingscope.functions.validation import is_valid_rating_row
from ratingscope.operators import cleaning, updates
from ratingscope.plans.serving import ServingTables
from ratingscope.plans.study import user_partitions
from ratingscope.sources import csv_files
from ratingscope.sources.tables import RATING_UPDATES_SCHEMA, RATINGS_SCHEMA, exists
from ratingscope.streaming.sources import batch_partition, read_batches, table_stream, write_batch

PAIR_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("movie_id", LongType()), StructField("key", LongType())])
DAY_ROW_SCHEMA = StructType([StructField("day", DateType()), *RATINGS_SCHEMA.fields])
ACTIVATION_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("n_ratings", LongType()), StructField("batch", LongType())])


def _path(work_dir: str, name: str) -> str:
    return os.path.join(work_dir, name)


def _run(writer, work_dir: str, name: str, until_done: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", _path(work_dir, f"_checkpoint_{name}"))
    if until_done:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query


# Current ratings from the ratings stream -----------------------------------------

def changed_pairs(ratings: DataFrame, log: DataFrame | None, partitions: int | None = None) -> DataFrame:
    """The largest recency key per (user, movie) of a batch, where the ``log`` of earlier batches has none as large."""
    none = F.lit(None).cast("bigint")
    rows = ratings.filter(is_valid_rating_row(F.col("movie_id"), F.col("rating"))).select(
        "user_id", "movie_id", cleaning.recency_key(F.col("rated_at"), F.col("rating")).alias("key"), none.alias("_known"))
    if log is not None:
        rows = rows.unionByName(log.select("user_id", "movie_id", none.alias("key"), F.col("key").alias("_known")))
    latest = by_user(rows, partitions).groupBy("user_id", "movie_id").agg(
        F.max("key").alias("key"), F.max("_known").alias("_known"))
    return latest.filter(F.col("key").isNotNull() & (F.col("_known").isNull() | (F.col("key") > F.col("_known")))).drop("_known")


def stream_current_pairs(spark: SparkSession, source: str, work_dir: str,
                         on_batch: Callable[[DataFrame, int], None] | None = None,
                         files_per_trigger: int | None = None, until_done: bool = True) -> StreamingQuery:
    """Log every change of a pair's current rating; ``on_batch`` gets the batch's changed pairs."""
    log = _path(work_dir, "pair_log")

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changed = changed_pairs(batch, _earlier(session, log, PAIR_SCHEMA, batch_id), user_partitions(session, source))
        write_batch(changed, log, batch_id)
        if on_batch is not None:
            on_batch(session.read.schema(PAIR_SCHEMA).parquet(batch_partition(log, batch_id)), batch_id)

    stream = table_stream(spark, source, RATINGS_SCHEMA, files_per_trigger)
    return _run(stream.writeStream.foreachBatch(sink), work_dir, "pairs", until_done)


def _earlier(spark: SparkSession, log: str, schema: StructType, batch_id: int) -> DataFrame | None:
    """What the batches before ``batch_id`` have logged; None for the first batch."""
    if batch_id == 0:
        return None
    return read_batches(spark, log, schema, with_batch_id=True).filter(F.col("batch_id") < batch_id).drop("batch_id")


def current_pairs(spark: SparkSession, work_dir: str, before_batch: int | None = None) -> DataFrame:
    """Current ratings from the pair log: the largest logged key of each pair (keys only grow)."""
    location = _path(work_dir, "pair_log")
    log = read_batches(spark, location, PAIR_SCHEMA, with_batch_id=True)
    if before_batch is not None:
        log = log.filter(F.col("batch_id") < before_batch)
    partitions = user_partitions(spark, location) if exists(spark, location) else None
    latest = by_user(log.select("user_id", "movie_id", "key"), partitions).groupBy("user_id", "movie_id").agg(F.max("key").alias("key"))
    return latest.select("user_id", "movie_id", cleaning.decode_rating(F.col("key")).alias("rating"),
                         cleaning.decode_time(F.col("key")).alias("rated_at"))


MOVIE_CHANGE_SCHEMA = StructType([
    StructField("movie_id", LongType()), StructField("n", LongType()), StructField("half_stars", LongType())])
GENRE_CHANGE_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("genre", StringType()), StructField("n", LongType()),
    StructField("half_stars", LongType())])


def rating_changes(changed: DataFrame, work_dir: str, batch_id: int) -> DataFrame:
    """What a batch's changed pairs add to counts (``n``) and sums (``half_stars``, whole numbers).

    A pair's earlier rating is looked up in the log of earlier batches, of
    which only the batch's own pairs are kept.
    """
    half = lambda key: (cleaning.decode_rating(F.col(key)) * 2).cast("long")
    log = _earlier(changed.sparkSession, _path(work_dir, "pair_log"), PAIR_SCHEMA, batch_id)
    if log is None:
        return changed.select("user_id", "movie_id", F.lit(1).cast("long").alias("n"), half("key").alias("half_stars"))
    before = (log.join(changed.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_semi")
              .groupBy("user_id", "movie_id").agg(F.max("key").alias("_old")))
    return changed.join(before, ["user_id", "movie_id"], "left").select(
        "user_id", "movie_id", F.when(F.col("_old").isNull(), 1).otherwise(0).cast("long").alias("n"),
        (half("key") - F.coalesce(half("_old"), F.lit(0))).alias("half_stars"))


def streaming_movie_stats(spark: SparkSession, source: str, work_dir: str, files_per_trigger: int | None = None,
                          until_done: bool = True) -> DataFrame:
    """Keep per-movie mean and count of current ratings while ratings stream in.

    Every batch adds its changes per movie to the statistics table, so the
    table is up to date after each batch and reading it never touches ratings.
    """
    def on_batch(changed: DataFrame, batch_id: int) -> None:
        changes = rating_changes(changed, work_dir, batch_id).groupBy("movie_id").agg(
            F.sum("n").alias("n"), F.sum("half_stars").alias("half_stars"))
        write_batch(changes, _path(work_dir, "movie_stats"), batch_id)

    stream_current_pairs(spark, source, work_dir, on_batch, files_per_trigger, until_done)
    return movie_stats_table(spark, work_dir)


def movie_stats_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """The movie statistics over all users' current ratings, as of the last batch."""
    changes = read_batches(spark, _path(work_dir, "movie_stats"), MOVIE_CHANGE_SCHEMA)
    totals = changes.groupBy("movie_id").agg(F.sum("n").alias("num_ratings"), F.sum("half_stars").alias("_half"))
    return totals.select("movie_id", (F.col("_half") / 2 / F.col("num_ratings")).alias("avg_rating"), "num_ratings")


def streaming_genre_profile(spark: SparkSession, source: str, movies: DataFrame, work_dir: str,
                            min_count: int = 10, files_per_trigger: int | None = None,
                            until_done: bool = True) -> DataFrame:
    """Keep every user's per-genre count and mean of current ratings while ratings stream in."""
    def on_batch(changed: DataFrame, batch_id: int) -> None:
        changes = rating_changes(changed, work_dir, batch_id).join(movies.select("movie_id", "genres"), "movie_id")
        changes = by_user(changes, user_partitions(changed.sparkSession, source)).select("user_id", "n", "half_stars", F.explode(genre_labels(F.col("genres"))).alias("genre"))
        write_batch(changes.groupBy("user_id", "genre").agg(F.sum("n").alias("n"), F.sum("half_stars").alias("half_stars")),
                    _path(work_dir, "genre_profile"), batch_id)

    stream_current_pairs(spark, source, work_dir, on_batch, files_per_trigger, until_done)
    return genre_profile_table(spark, work_dir, min_count)


def genre_profile_table(spark: SparkSession, work_dir: str, min_count: int = 10) -> DataFrame:
    """The genre profile of every user, as of the last batch."""
    location = _path(work_dir, "genre_profile")
    changes = read_batches(spark, location, GENRE_CHANGE_SCHEMA)
    partitions = user_partitions(spark, location) if exists(spark, location) else None
    totals = by_user(changes, partitions).groupBy("user_id", "genre").agg(F.sum("n").alias("num_ratings"), F.sum("half_stars").alias("_half"))
    return totals.filter(F.col("num_ratings") >= min_count).select(
        "user_id", "genre", "num_ratings", (F.col("_half") / 2 / F.col("num_ratings")).alias("avg_rating"))


def streaming_active_users(spark: SparkSession, source: str, work_dir: str, min_ratings: int = 100,
                           files_per_trigger: int | None = None, until_done: bool = True) -> DataFrame:
    """Emit users as their number of distinct rated movies reaches ``min_ratings``.

    Each batch appends to the activations table the touched users whose
    count crossed the threshold in that batch.  The final table gives each
    active user's count and the time of their ``min_ratings``-th current
    rating in time order.
    """
    activations = _path(work_dir, "activations")

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        session, location = changed.sparkSession, _path(work_dir, "pair_log")
        log = read_batches(session, location, PAIR_SCHEMA, with_batch_id=True).filter(F.col("batch_id") <= batch_id)
        if batch_id > 0:
            log = log.join(changed.select("user_id").distinct(), "user_id", "left_semi")
        first = by_user(log.select("user_id", "movie_id", "batch_id"), user_partitions(session, location)).groupBy("user_id", "movie_id").agg(F.min("batch_id").alias("_first"))
        counts = first.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("n_ratings"), F.count_if(F.col("_first") < batch_id).alias("_before"))
        crossed = counts.filter((F.col("_before") < min_ratings) & (F.col("n_ratings") >= min_ratings))
        write_batch(crossed.select("user_id", "n_ratings", F.lit(batch_id).cast("long").alias("batch")),
                    activations, batch_id)

    stream_current_pairs(spark, source, work_dir, on_batch, files_per_trigger, until_done)
    return active_users_table(spark, work_dir, min_ratings)


def active_users_table(spark: SparkSession, work_dir: str, min_ratings: int = 100) -> DataFrame:
    """Active users with their count and the time of their ``min_ratings``-th rating, from one pass over the pairs."""
    user = Window.partitionBy("user_id")
    order = user.orderBy(F.col("rated_at").asc_nulls_first(), F.col("movie_id"))
    rows = current_pairs(spark, work_dir).select(
        "user_id", F.count(F.lit(1)).over(user).alias("n_ratings"), F.row_number().over(order).alias("_pos"),
        F.col("rated_at").alias("reached_at"))
    return rows.filter(F.col("_pos") == min_ratings).drop("_pos")


# Daily volume -------------------------------------------------------------------------

def streaming_daily_ratings(spark: SparkSession, source: str, work_dir: str, files_per_trigger: int | None = None,
                            until_done: bool = True) -> DataFrame:
    """Daily rating volume, distinct raters and mean over the ratings stream.

    Every valid row is logged once with its UTC day, so a late row lands in its
    own day whenever it arrives; repeats of rows in the log are left out.
    """
    log = _path(work_dir, "day_rows")
    event = ["user_id", "movie_id", "rating", "rated_at"]
    rows = table_stream(spark, source, RATINGS_SCHEMA, files_per_trigger).filter(
        is_valid_rating_row(F.col("movie_id"), F.col("rating")) & F.col("rated_at").isNotNull())

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*event, F.lit(False).alias("_logged"))
        logged = _earlier(batch.sparkSession, log, DAY_ROW_SCHEMA, batch_id)
        if logged is not None:
            rows = rows.unionByName(logged.select(*event, F.lit(True).alias("_logged")))
        distinct = by_user(rows, user_partitions(batch.sparkSession, source)).groupBy(event).agg(F.max("_logged").alias("_logged"))
        new = distinct.filter(~F.col("_logged")).drop("_logged")
        write_batch(new.withColumn("day", F.to_date("rated_at")), log, batch_id)

    _run(rows.writeStream.foreachBatch(sink), work_dir, "days", until_done)
    return daily_ratings_table(spark, work_dir)


def daily_ratings_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """Volume, raters and mean per day; a day's rows are first summed per user, so no task keeps all raters of a day."""
    location = _path(work_dir, "day_rows")
    rows = read_batches(spark, location, DAY_ROW_SCHEMA).select("user_id", "day", "rating")
    partitions = user_partitions(spark, location) if exists(spark, location) else None
    per_user = by_user(rows, partitions).groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"))
    return per_user.groupBy("day").agg(F.sum("_n").alias("n_ratings"), F.count("user_id").alias("n_users"),
                                       (F.sum("_sum") / F.sum("_n")).alias("avg_rating"))


# The change feed -------------------------------------------------------------------------

def _take_in_feed(spark: SparkSession, tables: ServingTables, base: DataFrame, source: str, work_dir: str,
                  files_per_trigger: int | None, until_done: bool) -> None:
    """Merge every piece of the change feed into the published tables.

    A piece that is run again after a stop, or a message delivered again in a
    later piece, changes nothing: which change wins is decided by its time and id.
    """
    tables.start(base)
    feed = table_stream(spark, source, RATING_UPDATES_SCHEMA, files_per_trigger)
    _run(feed.writeStream.foreachBatch(lambda batch, _: tables.take_in(batch)), work_dir, "changes", until_done)


def streaming_rating_upserts(spark: SparkSession, base: DataFrame, source: str, work_dir: str,
                             files_per_trigger: int | None = None, until_done: bool = True,
                             partitions: int | None = None) -> DataFrame:
    """Upsert the change feed into a ratings table that starts as ``base``; returns the table."""
    tables = ServingTables(spark, _path(work_dir, "tables"), base, with_recommendations=False, partitions=partitions)
    _take_in_feed(spark, tables, base, source, work_dir, files_per_trigger, until_done)
    return tables.table("ratings")


def streaming_recommendation_refresh(spark: SparkSession, base: DataFrame, movies: DataFrame, source: str,
                                     work_dir: str, files_per_trigger: int | None = None,
                                     until_done: bool = True, partitions: int | None = None) -> DataFrame:
    """Keep ratings and recommendations current while the change feed streams in; returns the recommendations."""
    tables = ServingTables(spark, _path(work_dir, "tables"), movies, partitions=partitions)
    _take_in_feed(spark, tables, base, source, work_dir, files_per_trigger, until_done)
    return tables.table("recommendations")


# Landing CSV exports ----------------------------------------------------------------------

def streaming_ratings_ingest(spark: SparkSession, landing_dir: str, work_dir: str, files_per_trigger: int = 100,
                             until_done: bool = True) -> DataFrame:
    """Ingest rating CSV exports as they land: valid rows to the ratings table, the rest to quarantine.

    Columns are taken by the name in the header of the files that have landed;
    a later file with another header stops the stream instead of loading values
    into the wrong columns.  A line with too few or too many fields is rejected;
    each micro-batch's rows go to its own partition of both tables, so a
    batch re-run after a stop replaces its first attempt.
    """
    ratings_table = _path(work_dir, "ratings")
    quarantine_table = _path(work_dir, "ratings_quarantine")
    schema = csv_files.declared_text_schema(
        csv_files.header_columns(spark, landing_dir) or csv_files.RATINGS_CSV_COLUMNS, csv_files.RATINGS_CSV_COLUMNS)
    raw = (spark.readStream.schema(schema).options(**csv_files.CSV_OPTIONS)
           .option("maxFilesPerTrigger", files_per_trigger).csv(landing_dir))
    parsed = csv_files.parse_ratings(raw)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(csv_files.valid_ratings_rows(batch), ratings_table, batch_id)
            write_batch(csv_files.rejected_ratings(batch), quarantine_table, batch_id)
        finally:
            batch.unpersist()

    _run(parsed.writeStream.foreachBatch(sink), work_dir, "ingest", until_done)
    return read_batches(spark, ratings_table, RATINGS_SCHEMA)


# DuckDB statements stating the final results of the ratings-stream jobs over
# the whole table; used to test the streaming plans above.
STREAMING_MOVIE_STATS_SQL = f"""
WITH r AS ({cleaning.CURRENT_RATINGS_SQL})
SELECT movie_id, avg(rating) AS avg_rating, count(*) AS num_ratings FROM r GROUP BY movie_id
"""

STREAMING_GENRE_PROFILE_SQL = f"""
WITH r AS ({cleaning.CURRENT_RATINGS_SQL}),
g AS (SELECT r.user_id, r.rating, unnest(string_split(coalesce(m.genres, ''), '|')) AS genre
      FROM r JOIN movies m USING (movie_id))
SELECT user_id, genre, count(*) AS num_ratings, avg(rating) AS avg_rating
FROM g GROUP BY user_id, genre HAVING count(*) >= 10
"""

STREAMING_ACTIVE_USERS_SQL = f"""
WITH r AS ({cleaning.CURRENT_RATINGS_SQL}),
o AS (SELECT user_id, rated_at, count(*) OVER (PARTITION BY user_id) AS n,
             row_number() OVER (PARTITION BY user_id ORDER BY rated_at NULLS FIRST, movie_id) AS pos FROM r)
SELECT user_id, n AS n_ratings, rated_at AS reached_at FROM o WHERE n >= 100 AND pos = 100
"""

STREAMING_DAILY_RATINGS_SQL = """
WITH d AS (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings
           WHERE movie_id IS NOT NULL AND rated_at IS NOT NULL
             AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))
SELECT timezone('UTC', rated_at)::DATE AS day, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS avg_rating
FROM d GROUP BY day
"""

STREAMING_RATING_UPSERTS_SQL = updates.APPLY_RATING_UPDATES_SQL
