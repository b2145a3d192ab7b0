"""Published tables that take in the change feed piece by piece, against one merge of the whole feed."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, make_ratings, make_updates
from ratingscope.operators import cleaning, recommend, updates
from ratingscope.operators.describe import movie_stats
from ratingscope.plans import jobs, serving
from ratingscope.plans.serving import ServingTables
from ratingscope.session import output_root
from ratingscope.sources.releases import table_changes
from ratingscope.sources.tables import MOVIES_SCHEMA, read_movies, read_rating_updates, read_ratings

T = dt.datetime(2021, 3, 1)


@pytest.fixture
def folder(scratch):
    return os.path.join(scratch, "serving", uuid.uuid4().hex[:12])


def test_tables_are_right_after_every_piece(spark, data_root, folder):
    data_dir = os.path.join(data_root, "sf0.01")
    movies, feed = read_movies(spark, data_dir), read_rating_updates(spark, data_dir)
    current = cleaning.current_ratings(read_ratings(spark, data_dir))
    last = feed.agg(F.max("change_id")).first()[0]
    # A few messages touch few users; the last piece brings back all earlier ones as well.
    pieces = [(0, 30), (31, last // 2), (0, last)]
    seen = feed.limit(0)
    for first, until in pieces:
        piece = feed.filter(F.col("change_id").between(first, until))
        tables = ServingTables(spark, folder, movies)  # every run opens the tables anew
        tables.start(current)
        tables.take_in(piece)
        seen = seen.union(piece)
        merged = updates.apply_rating_updates(current, seen)
        assert_same_rows(tables.table("ratings"), merged.toPandas())
        assert_same_rows(tables.table("movie_stats").drop("in_catalog"), movie_stats(merged).toPandas())
        active = cleaning.active_user_ratings(merged, movies)
        expected = recommend.recommend_from_favourites(active, movies).toPandas()
        assert len(expected) > 100
        assert_same_rows(tables.table("recommendations"), expected)
    assert len(tables.tables.numbers()) == 4
    first = recommend.recommend_from_favourites(cleaning.active_user_ratings(current, movies), movies)
    assert_same_rows(tables.table("recommendations", 1), first.toPandas())


def _small(spark, folder, **settings):
    movies = spark.createDataFrame([(m, f"Movie {m}", "Drama") for m in range(5)], MOVIES_SCHEMA)
    tables = ServingTables(spark, folder, movies, min_ratings=2, **settings)
    rows = make_ratings(spark, [(u, m, 4.0, T) for u in range(40) for m in range(3)])
    tables.start(cleaning.current_ratings(rows))
    return tables


def test_a_batch_rewrites_only_the_buckets_of_its_users(spark, folder):
    tables = _small(spark, folder, with_recommendations=False)
    before = tables.tables.release().parts["ratings"]
    tables.take_in(make_updates(spark, [(1, 7, 0, 1.0, T + dt.timedelta(days=1)), (2, 7, 9, None, T)]))
    after = tables.tables.release().parts["ratings"]
    assert len([b for b in after if after[b] != before.get(b)]) == 1
    # An older change that arrives later loses, also against a withdrawal.
    tables.take_in(make_updates(spark, [(3, 7, 0, 5.0, T), (4, 7, 9, 5.0, T - dt.timedelta(days=1))]))
    got = {r["movie_id"]: r["rating"] for r in tables.table("ratings").filter("user_id = 7").collect()}
    assert got == {0: 1.0, 1: 4.0, 2: 4.0}


def test_a_run_that_stops_before_it_publishes_changes_nothing(spark, folder, monkeypatch):
    tables = _small(spark, folder)
    feed = make_updates(spark, [(5, 1, 0, None, T + dt.timedelta(days=1)), (6, 50, 0, 3.0, T)])

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(tables.tables, "publish", stop)
    with pytest.raises(RuntimeError):
        tables.take_in(tables.new_messages(feed))
    again = _small(spark, folder)
    assert again.table("ratings").count() == 120
    again.take_in(again.new_messages(feed))
    assert again.table("ratings").count() == 120 and again.new_messages(feed).count() == 0
    got = {r["table_name"]: tuple(r)[1:] for r in again.summary(1, 2).collect()}
    assert got["ratings"] == (120, 120, 1, 1, 0)
    assert got["movie_stats"] == (3, 3, 0, 0, 1) and got["recommendations"] == (0, 0, 0, 0, 0)


def test_changes_between_two_states_of_a_table(spark):
    older = spark.createDataFrame([(1, 0.1, None), (2, 2.0, "a"), (3, 3.0, "a")], "id long, x double, y string")
    newer = spark.createDataFrame([(1, 0.1 + 1e-17, None), (3, 3.0, None), (4, 4.0, "a")], "id long, x double, y string")
    assert {r["id"]: r["change"] for r in table_changes(older, newer, ["id"]).collect()} == {
        2: "removed", 3: "changed", 4: "added"}
    assert {r["id"]: r["change"] for r in table_changes(newer, older, ["id"]).collect()} == {
        2: "added", 3: "changed", 4: "removed"}
    assert table_changes(older, older, ["id"]).count() == 0


def test_published_jobs_agree_and_can_run_again(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    first = {r["table_name"]: r for r in jobs.publish_serving_tables(spark, data_dir).collect()}
    assert {r["table_name"]: r for r in jobs.publish_serving_tables(spark, data_dir).collect()} == first
    assert all(r["n_after"] == r["n_before"] + r["n_added"] - r["n_removed"] for r in first.values())
    assert first["ratings"]["n_after"] == jobs.apply_rating_updates(spark, data_dir).count()
    versions = {r["change"]: r["count"] for r in jobs.movie_stats_versions(spark, data_dir).groupBy("change").count().collect()}
    stats = first["movie_stats"]
    assert versions == {k: stats[f"n_{k}"] for k in ("added", "removed", "changed") if stats[f"n_{k}"]}


def test_results_of_folders_with_the_same_name_are_kept_apart(spark):
    roots = {output_root(spark, path) for path in ("/eu/latest", "/us/latest", "s3a://eu/latest", "/eu/latest/")}
    assert len(roots) == 3


def test_versions_that_are_dealt_by_bucket_are_merged_where_they_are(spark, capsys):
    fields = "user_id long, movie_id long, rating double, updated_at timestamp, change_id long, bucket int"
    versions = spark.createDataFrame([(1, 1, 2.0, T, None, 3), (1, 1, 4.0, T, 5, 3), (2, 1, 3.0, T, None, 0)], fields)
    merged = updates.latest_version(versions.repartition("bucket"), "bucket")
    merged.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert {(r["user_id"], r["rating"], r["bucket"]) for r in merged.collect()} == {(1, 4.0, 3), (2, 3.0, 0)}


def test_differences_of_all_and_active_users_come_from_one_pass(spark):
    fields = "user_id long, movie_id long, rating double"
    before = spark.createDataFrame([(1, 1, 4.0), (2, 1, 3.0), (2, 2, 5.0)], fields)
    after = spark.createDataFrame([(1, 1, 4.5), (1, 2, 1.0), (2, 2, 5.0)], fields)
    rows = serving._differences(before, after, 2).collect()
    assert {tuple(r) for r in rows} == {(1, -1, -5, 0, 3), (2, 1, 2, 0, -8)}


@pytest.mark.parametrize("partitions", [None, 7])
def test_a_task_writes_one_bucket_and_large_buckets_are_shared(spark, folder, partitions, capsys):
    tables = _small(spark, folder, with_recommendations=False, buckets=3, partitions=partitions)
    # An odd row: nobody's rating of no movie.  It comes twice and stays one row.
    odd = (2, None, None, 3.0, None)
    tables.take_in(make_updates(spark, [(1, 7, 0, 1.0, T + dt.timedelta(days=1)), (3, 8, 1, None, T), odd, odd]))
    dealt = tables._by_bucket(tables.table("ratings")).select("bucket", "task", F.spark_partition_id().alias("at")).distinct()
    places = [tuple(r) for r in dealt.collect()]
    assert len({at for _, _, at in places}) == len(places) == (9 if partitions else 3)
    assert all(at == task and task % 3 == bucket for bucket, task, at in places)
    for release in tables.tables.numbers():
        parts = tables.tables.release(release).parts["ratings"].values()
        files = [f for part in parts for f in os.listdir(os.path.join(folder, part)) if f.startswith("part-")]
        assert len(parts) == 3 and len(files) == len(places)
    changes = tables.differences("ratings", 1, 2)
    changes.explain()
    assert ("REPARTITION_BY_NUM" in capsys.readouterr().out) == bool(partitions)
    assert {(r["user_id"], r["movie_id"], r["change"]) for r in changes.collect()} == {
        (7, 0, "changed"), (8, 1, "removed"), (None, None, "added")}


@pytest.mark.parametrize("partitions", [None, 11])
def test_ratings_of_changed_users_are_counted_before_both_states_meet(spark, capsys, partitions):
    fields = "user_id long, movie_id long, rating double"
    before = spark.createDataFrame([(None, 1, 4.0), (3, 1, 2.0), (3, 1, 2.0)], fields)
    after = spark.createDataFrame([(None, 1, 4.0), (None, 2, None), (3, 1, 2.0)], fields)
    found = serving._differences(before, after, 2, partitions)
    found.explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("Union") < plan.index("Window")  # a plan is printed from its result down
    assert plan.count("Exchange hashpartitioning(user_id") == 2  # each state is dealt once
    assert {tuple(r) for r in found.collect()} == {(1, -1, -4, -1, 0), (2, 1, None, 1, 0)}
    assert serving._differences(before.limit(0), after.limit(0), 2).count() == 0


def test_users_of_a_large_log_are_dealt_to_more_tasks_in_every_step(spark, folder, monkeypatch):
    dealt = []
    real = serving.by_user
    monkeypatch.setattr(serving, "by_user", lambda rows, partitions=None: dealt.append(partitions) or real(rows, partitions))
    tables = _small(spark, folder, partitions=11)
    assert dealt == [11, 11]  # statistics of active users, and recommendations
    tables.take_in(make_updates(spark, [(1, 7, 0, 1.0, T + dt.timedelta(days=1)), (2, None, 0, 5.0, T), (3, 50, 4, 5.0, T)]))
    assert len(dealt) > 2 and set(dealt) == {11}
    stats = {r["movie_id"]: (r["avg_rating"], r["num_ratings"]) for r in tables.table("movie_stats").collect()}
    assert stats == {0: (157 / 40, 40), 1: (4.0, 40), 2: (4.0, 40), 4: (5.0, 1)}


def test_merged_versions_are_sorted_once_to_be_written_by_bucket(spark, capsys):
    fields = "user_id long, movie_id long, rating double, updated_at timestamp, change_id long, bucket int"
    versions = spark.createDataFrame([
        (1, None, 2.0, None, None, 3), (1, None, None, T, 5, 3), (2, 1, 3.0, T, None, 0), (2, 1, 3.0, T, None, 0)], fields)
    merged = updates.latest_version(versions.repartition("bucket"), "bucket").sortWithinPartitions("bucket")
    merged.explain()
    assert capsys.readouterr().out.count("Sort [") == 1
    assert {tuple(r) for r in merged.collect()} == {(1, None, None, T, 5, 3), (2, 1, 3.0, T, None, 0)}
