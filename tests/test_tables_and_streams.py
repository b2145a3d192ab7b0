"""Row numbering, maintained tables, streams by path and URI, restarts, and broken export lines."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from frames import make_ratings, make_updates
from ratingscope.functions.indexing import with_row_index
from ratingscope.operators import describe, cleaning, reports
from ratingscope.plans import jobs, study
from ratingscope.sources.sinks import current_table, publish_table
from ratingscope.sources.tables import MOVIES_SCHEMA, stored_bytes
from ratingscope.streaming import jobs as streaming

T = dt.datetime(2021, 3, 1)


@pytest.fixture
def folder(scratch):
    path = os.path.join(scratch, "tables", uuid.uuid4().hex[:12])
    os.makedirs(path)
    return path


def test_row_index_is_dense_when_ranges_are_sampled_coarsely(spark):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.execution.rangeExchange.sampleSizePerPartition": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = with_row_index(spark.range(5_000).withColumn("key", F.col("id") * 3), "key", "i", "n")
        got = rows.agg(F.count("*"), F.countDistinct("i"), F.min("i"), F.max("i"), F.min("n"), F.max("n")).first()
        assert tuple(got) == (5_000, 5_000, 0, 4_999, 5_000, 5_000)
        assert rows.filter("key <> 3 * i").count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_the_last_published_version_is_current(spark, folder):
    publish_table(spark.range(3), folder, "numbers")
    publish_table(spark.range(5), folder, "numbers")
    assert current_table(spark, folder, "numbers").count() == 5
    with pytest.raises(ValueError):
        current_table(spark, folder, "unknown")


def _ratings(spark, user, movies, value=4.0):
    return make_ratings(spark, [(user, m, value, T + dt.timedelta(days=m)) for m in movies])


@pytest.mark.parametrize("prefix", ["", "file://"])
def test_streamed_statistics_follow_rows_that_land_between_runs(spark, folder, prefix):
    source = f"{folder}/ratings.parquet"
    _ratings(spark, 1, range(5)).write.parquet(source)
    first = streaming.streaming_movie_stats(spark, prefix + source, f"{folder}/state")
    assert first.count() == 5
    # A restarted run takes up a new user and a corrected rating.
    later = make_ratings(spark, [(1, 0, 1.0, T + dt.timedelta(days=99)), (2, 0, 2.0, T), (2, 7, 3.0, T)])
    later.write.mode("append").parquet(source)
    again = streaming.streaming_movie_stats(spark, prefix + source, f"{folder}/state")
    batch = describe.movie_stats(cleaning.current_ratings(spark.read.parquet(source)))
    columns = ["movie_id", "avg_rating", "num_ratings"]
    assert sorted(map(tuple, again.select(columns).collect())) == sorted(map(tuple, batch.select(columns).collect()))
    assert not os.path.exists(f"{folder}/state/_checkpoint_pairs/state")


def test_streamed_days_count_repeats_once_and_keep_late_rows(spark, folder):
    source = f"{folder}/ratings.parquet"
    make_ratings(spark, [(1, 1, 4.0, T), (1, 1, 4.0, T), (2, 1, 2.0, T + dt.timedelta(days=5))]).write.parquet(source)
    streaming.streaming_daily_ratings(spark, source, f"{folder}/state")
    make_ratings(spark, [(1, 1, 4.0, T), (1, 1, 5.0, T), (3, 2, 3.0, T)]).write.mode("append").parquet(source)
    days = streaming.streaming_daily_ratings(spark, source, f"{folder}/state").collect()
    assert {r["day"].day: tuple(r)[1:] for r in days} == {1: (3, 2, 4.0), 6: (1, 1, 2.0)}
    assert not os.path.exists(f"{folder}/state/_checkpoint_days/state")


def test_streamed_activations_name_each_user_once(spark, folder):
    source = f"{folder}/ratings.parquet"
    _ratings(spark, 1, range(3)).union(_ratings(spark, 2, range(2))).write.parquet(source)
    streaming.streaming_active_users(spark, source, f"{folder}/state", min_ratings=3)
    _ratings(spark, 1, range(5), 2.0).union(_ratings(spark, 2, [7])).write.mode("append").parquet(source)
    active = streaming.streaming_active_users(spark, source, f"{folder}/state", min_ratings=3)
    assert {(r["user_id"], r["n_ratings"]) for r in active.collect()} == {(1, 5), (2, 3)}
    crossed = spark.read.parquet(f"{folder}/state/activations").select("user_id", "n_ratings", "batch").collect()
    assert sorted(map(tuple, crossed)) == [(1, 3, 0), (2, 3, 1)]
    assert not os.path.exists(f"{folder}/state/_checkpoint_pairs/state")


def test_refresh_is_empty_once_no_user_is_active(spark, folder):
    # Twenty made-up users rate the same hundred movies, one leaves a movie out and is recommended it.
    movies = spark.createDataFrame([(m, f"Movie {m}", "Drama") for m in range(101)], MOVIES_SCHEMA)
    rows = [(u, m, 4.0, T) for u in range(21) for m in range(101) if not (u == 0 and m == 7)]
    base = cleaning.current_ratings(make_ratings(spark, rows))
    source = f"{folder}/updates"
    make_updates(spark, [(1, 5, 5, 5.0, T + dt.timedelta(days=1))]).write.parquet(source)
    first = streaming.streaming_recommendation_refresh(spark, base, movies, source, f"{folder}/state")
    assert [(r["user_id"], r["movie_id"]) for r in first.collect()] == [(0, 7)]
    gone = [(10 + 2 * u + m, u, m, None, T + dt.timedelta(days=2)) for u in range(21) for m in (0, 1)]
    gone = [(i, *row[1:]) for i, row in enumerate(gone, 10)]
    make_updates(spark, gone).write.mode("append").parquet(source)
    assert streaming.streaming_recommendation_refresh(spark, base, movies, source, f"{folder}/state").count() == 0


def test_streamed_exports_are_read_by_column_name(spark, folder):
    os.makedirs(f"{folder}/landing")
    with open(f"{folder}/landing/a.csv", "w") as f:
        f.write("movieId,userId,rating,timestamp\n20,1,3.5,10\n")
    row = streaming.streaming_ratings_ingest(spark, f"{folder}/landing", f"{folder}/state").first()
    assert (row["user_id"], row["movie_id"]) == (1, 20)


def test_genre_spread_names_the_favourite_that_supplied_each_movie(spark):
    recs = spark.createDataFrame([(1, 1, "A|B"), (1, 2, "C|A|A")], "user_id long, rank int, genres string")
    liked = spark.createDataFrame([(1, "B", 1), (1, "A", 2)], "user_id long, genre string, rank int")
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    got = {tuple(r[:3]): list(r[3]) for r in reports.recommendation_genre_spread(users, recs, liked).collect()}
    assert got == {(1, 2, 3): ["B", "A"], (2, 0, 0): []}


def test_evidence_is_missing_exactly_where_the_prediction_is(spark, data_root):
    rows = jobs.prediction_evidence(spark, os.path.join(data_root, "sf0.001"))
    assert rows.count() == jobs.predict_hidden_ratings(spark, os.path.join(data_root, "sf0.001")).count() > 0
    assert rows.filter((F.col("n_similar") == 0) != F.col("prediction").isNull()).count() == 0
    assert rows.filter("similarity_sum < 0 or similarity_sum > n_similar + 1e-9").count() == 0


def test_a_large_ratings_log_is_dealt_to_more_tasks(spark, folder, monkeypatch, capsys):
    _ratings(spark, 1, range(50)).union(_ratings(spark, 2, range(40))).write.parquet(f"{folder}/ratings.parquet")
    monkeypatch.setattr(study, "RATINGS_BYTES_PER_TASK", 100)
    counts = jobs.user_rating_counts(spark, folder)
    counts.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sorted(map(tuple, counts.collect())) == [(1, 50, False), (2, 40, False)]


def test_streamed_ratings_are_dealt_to_more_tasks_where_the_log_is_large(spark, folder, monkeypatch):
    monkeypatch.setattr(study, "RATINGS_BYTES_PER_TASK", 100)
    source = f"{folder}/ratings.parquet"
    _ratings(spark, 1, range(4)).union(_ratings(spark, 2, range(3))).repartition(1).write.parquet(source)
    wanted = -(-stored_bytes(spark, source) // 100)
    days = streaming.streaming_daily_ratings(spark, source, f"{folder}/days")
    active = streaming.streaming_active_users(spark, source, f"{folder}/active", min_ratings=4)
    profile = streaming.streaming_genre_profile(
        spark, source, spark.createDataFrame([(m, f"Movie {m}", "Drama|Comedy") for m in range(4)], MOVIES_SCHEMA),
        f"{folder}/genres", min_count=4)
    assert wanted > int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Tasks name their files by number, so the two users' files show how many tasks there were.
    files = os.listdir(f"{folder}/days/day_rows/batch_id=0")
    assert max(int(f.split("-")[1]) for f in files if f.startswith("part-")) >= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(r["n_ratings"] for r in days.collect()) == [1, 2, 2, 2]
    assert [tuple(r) for r in active.collect()] == [(1, 4, T + dt.timedelta(days=3))]
    assert {tuple(r) for r in profile.collect()} == {(1, "Drama", 4, 4.0), (1, "Comedy", 4, 4.0)}
