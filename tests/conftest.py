"""Shared fixtures: one local Spark session, the test-data folder and the hand-made catalog."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ratingscope.session import build_session
from ratingscope.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch: str) -> SparkSession:
    session = build_session("local[*]", shuffle_partitions=8, extra={
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "ratingscope.output.dir": os.path.join(scratch, "out"),
        "spark.driver.memory": "6g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the small ``odd`` copy)."""
    return os.environ["TEST_DATA_DIR"]


# A small made-up catalog and ratings log with known results.
HAND_MOVIES = [
    (1, "Alpha (1995)", "Action|Sci-Fi"),
    (2, "Beta (1996)", "Action"),
    (3, "Gamma, The (1997)", "Comedy|Drama"),
    (4, "Delta (1998)", "Drama"),
    (5, "Twin (2000)", "Action|Drama"),
    (6, "Twin (2000)", "Comedy"),
    (7, "Eta (2001)", "(no genres listed)"),
    (8, "Theta (2002)", None),
]

HAND_RATINGS = {
    1: {1: 5.0, 2: 4.0, 3: 2.0, 6: 3.0, 99: 1.0},
    2: {1: 4.0, 2: 3.5, 4: 4.0, 5: 5.0, 7: 2.0},
    3: {2: 4.5, 3: 3.0, 4: 3.0, 5: 4.0, 8: 0.5},
    4: {1: 0.5},
}

T0 = dt.datetime(2020, 1, 1)


def hand_ratings_rows() -> list[tuple]:
    rows = []
    for user, items in HAND_RATINGS.items():
        for i, (movie, rating) in enumerate(items.items()):
            rows.append((user, movie, rating, T0 + dt.timedelta(days=user * 10 + i)))
    return rows


@pytest.fixture(scope="session")
def hand_movies(spark):
    return spark.createDataFrame(HAND_MOVIES, MOVIES_SCHEMA)


@pytest.fixture(scope="session")
def hand_ratings(spark):
    return spark.createDataFrame(hand_ratings_rows(), RATINGS_SCHEMA)
