"""Jobs without a plain SQL statement, each checked against a brute-force version or a sibling job.

* the twenty most similar movies, against an all-pairs cosine in NumPy;
* the heavy-hitter list, against exact counts in pandas;
* the sketched counts and quartiles, against exact values within their error bounds;
* the streamed recommendation refresh, against the batch refresh on the same merged ratings;
* the sampled-user reports, against the full tables restricted to the sample.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F

from frames import assert_same_rows
from ratingscope.operators import learned
from ratingscope.plans import jobs

FOLDERS = ["sf0.001", "odd"]
# Word tokens of at least two letters, digits or underscores.
TOKEN = regex.compile(r"[\p{L}\p{N}_]{2,}")


def _data_dir(data_root: str, folder: str) -> str:
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    return path


def _round_significant(x: float, digits: int = 12) -> float:
    if x <= 0:
        return x
    scale = 10.0 ** (digits - 1 - math.floor(math.log10(x)))
    return round(x * scale) / scale


def _brute_force_similar(movies: pd.DataFrame, top_k: int = 20) -> pd.DataFrame:
    texts = movies["genres"].fillna("").str.replace("|", " ", regex=False).str.lower()
    docs = [pd.Series(TOKEN.findall(t), dtype=object).value_counts() for t in texts]
    vocab = sorted({tok for d in docs for tok in d.index})
    col = {tok: j for j, tok in enumerate(vocab)}
    tf = np.zeros((len(movies), len(vocab)))
    for i, d in enumerate(docs):
        for tok, n in d.items():
            tf[i, col[tok]] = n
    n_docs = len(movies)
    idf = np.log((1.0 + n_docs) / (1.0 + (tf > 0).sum(axis=0))) + 1.0
    x = tf * idf
    norms = np.linalg.norm(x, axis=1)
    unit = np.divide(x, norms[:, None], out=np.zeros_like(x), where=norms[:, None] > 0)
    sims = unit @ unit.T
    ids = movies["movie_id"].to_numpy()
    rows = []
    for i, movie in enumerate(ids):
        if norms[i] == 0:
            continue
        cand = [(-_round_significant(sims[i, j]), ids[j], sims[i, j])
                for j in range(len(ids)) if j != i and sims[i, j] > 1e-12]
        cand.sort()
        for rank, (_, other, s) in enumerate(cand[:top_k], start=1):
            rows.append((movie, rank, other, s))
    return pd.DataFrame(rows, columns=["movie_id", "rank", "other_id", "similarity"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_similar_movies_match_all_pairs_cosine(spark, data_root, folder):
    data_dir = _data_dir(data_root, folder)
    movies = pd.read_parquet(os.path.join(data_dir, "movies.parquet"))
    expected = _brute_force_similar(movies)
    assert_same_rows(jobs.similar_movies_top20(spark, data_dir), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_most_rated_movies_are_exact(spark, data_root, folder):
    data_dir = _data_dir(data_root, folder)
    counts = (jobs.current_ratings(spark, data_dir).groupBy("movie_id").count().toPandas()
              .sort_values(["count", "movie_id"], ascending=[False, True]).head(100).reset_index(drop=True))
    expected = pd.DataFrame({"rank": np.arange(1, len(counts) + 1, dtype="int32"),
                             "movie_id": counts["movie_id"], "est_count": counts["count"]})
    assert_same_rows(jobs.approx_most_rated_movies(spark, data_dir), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sketched_counts_are_within_bounds(spark, data_root, folder):
    data_dir = _data_dir(data_root, folder)
    current = jobs.current_ratings(spark, data_dir).toPandas()
    got = jobs.approx_dataset_overview(spark, data_dir).toPandas().iloc[0]
    assert got["n_ratings"] == len(current)
    for est, exact in ((got["n_users_est"], current["user_id"].nunique()),
                       (got["n_movies_est"], current["movie_id"].nunique())):
        assert abs(est - exact) <= 0.02 * exact + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_sketched_quartiles_are_within_rank_bounds(spark, data_root, folder):
    data_dir = _data_dir(data_root, folder)
    current = jobs.current_ratings(spark, data_dir).toPandas()
    got = jobs.approx_rating_quantiles_per_movie(spark, data_dir).toPandas().set_index("movie_id")
    by_movie = current.groupby("movie_id")["rating"]
    assert set(got.index) == set(by_movie.groups)
    for movie, ratings in by_movie:
        values = np.sort(ratings.to_numpy())
        n = len(values)
        assert got.loc[movie, "n"] == n
        slack = n / 1000 + 1
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got.loc[movie, name]
            assert v in set(values)
            below, at_or_below = (values < v).sum(), (values <= v).sum()
            assert below <= p * n + slack and at_or_below >= p * n - slack


def test_streamed_refresh_equals_batch_refresh(spark, data_root):
    data_dir = _data_dir(data_root, "odd")
    batch = jobs.recommendations_after_updates(spark, data_dir)
    assert batch.count() > 0
    streamed = jobs.streaming_recommendation_refresh(spark, data_dir)
    assert streamed.columns == batch.columns
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_sampled_user_reports_are_the_full_tables_restricted_to_the_sample(spark, data_root, folder):
    data_dir = _data_dir(data_root, folder)
    sample = jobs.sample_users(spark, data_dir).select("user_id")
    recs = jobs.sampled_user_recommendations(spark, data_dir)
    full = jobs.favorite_genre_recommendations(spark, data_dir).join(sample, "user_id", "left_semi")
    listed = recs.filter(F.col("movie_id").isNotNull()).select("user_id", "movie_id")
    assert listed.exceptAll(full.select("user_id", "movie_id")).count() == 0
    assert full.select("user_id", "movie_id").exceptAll(listed).count() == 0
    # A sampled user without recommendations has exactly one empty row.
    empty = recs.filter(F.col("movie_id").isNull()).select("user_id")
    assert empty.count() == empty.distinct().count()
    assert empty.join(full, "user_id", "left_semi").count() == 0
    assert recs.select("user_id").distinct().count() == sample.count()

    columns = ["user_id", "movie_id", "rating", "prediction"]
    expected = jobs.predict_hidden_ratings(spark, data_dir).join(sample, "user_id", "left_semi").select(columns)
    assert_same_rows(jobs.sampled_user_predictions(spark, data_dir).select(columns), expected.toPandas())


def test_report_of_chosen_users_is_the_full_report_restricted_to_them(spark, data_root):
    data_dir = _data_dir(data_root, "odd")
    full = jobs.user_study_report(spark, data_dir).toPandas()
    users = sorted(full["user_id"])[::3]
    some = jobs.user_study_report(spark, data_dir, [*users, users[0], -1])
    assert_same_rows(some, full[full["user_id"].isin(users)])


def test_learned_predictions_beat_each_users_own_mean(spark, data_root):
    data_dir = _data_dir(data_root, "sf0.01")
    got = jobs.learned_rating_predictions(spark, data_dir).toPandas()
    rated = jobs.active_user_ratings(spark, data_dir).toPandas()[["user_id", "movie_id", "rating"]]
    others = rated.merge(got[["user_id", "movie_id"]], how="left", indicator=True).query("_merge == 'left_only'")
    own_mean = got["user_id"].map(others.groupby("user_id")["rating"].mean())
    assert len(got) >= 200 and got["prediction"].between(0.5, 5.0).all()
    assert (got["rating"] - got["prediction"]).abs().mean() < 0.95 * (got["rating"] - own_mean).abs().mean()


def test_learned_effects_of_a_small_log(spark):
    # Made-up ratings: one generous user, one strict one, and a movie that nobody has rated.
    rows = [("generous", m, 4.0 + m / 2) for m in range(3)] + [("strict", m, 2.0 + m / 2) for m in range(3)]
    train = spark.createDataFrame(rows, "user_id string, movie_id long, rating double")
    targets = spark.createDataFrame([("generous", 9), ("strict", 9), ("strict", 2), ("unknown", 9)], "user_id string, movie_id long")
    got = {(r["user_id"], r["movie_id"]): r["prediction"] for r in learned.predict_from_effects(train, targets).collect()}
    assert got["strict", 9] < got["unknown", 9] == 3.5 < got["generous", 9] <= 5.0
    assert got["strict", 9] < got["strict", 2]
    assert {r["prediction"] for r in learned.predict_from_effects(train.limit(0), targets).collect()} == {2.75}
