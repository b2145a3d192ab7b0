"""Parquet tables of the ratings service, read with declared schemas.

Columns are selected by name and cast to the declared types, so extra
columns are ignored and the scans read only what a query uses (Catalyst
prunes the rest and pushes filters into the Parquet reader).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

MOVIES_SCHEMA = StructType([
    StructField("movie_id", LongType()),
    StructField("title", StringType()),
    StructField("genres", StringType()),
])

RATINGS_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("movie_id", LongType()),
    StructField("rating", DoubleType()),
    StructField("rated_at", TimestampType()),
])

RATING_UPDATES_SCHEMA = StructType([
    StructField("change_id", LongType()),
    StructField("user_id", LongType()),
    StructField("movie_id", LongType()),
    StructField("rating", DoubleType()),
    StructField("changed_at", TimestampType()),
])


def storage_path(spark: SparkSession, location: str):
    """The Hadoop file system and path of a location: a plain path or a URI of any storage Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    files, path = storage_path(spark, location)
    return files.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    files, path = storage_path(spark, location)
    return files.exists(path) and files.getFileStatus(path).isDirectory()


def stored_bytes(spark: SparkSession, location: str) -> int:
    """Size of a file, or of all files below a folder."""
    files, path = storage_path(spark, location)
    return files.getContentSummary(path).getLength()


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of a table in a data folder: ``<dir>/<name>.parquet`` or ``<dir>/<name>``."""
    single = os.path.join(data_dir, f"{name}.parquet")
    plain = os.path.join(data_dir, name)
    return plain if not exists(spark, single) and exists(spark, plain) else single


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog: movie_id, title, genres."""
    return _read(spark, table_path(spark, data_dir, "movies"), MOVIES_SCHEMA)


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ratings log as exported: user_id, movie_id, rating, rated_at."""
    return _read(spark, table_path(spark, data_dir, "ratings"), RATINGS_SCHEMA)


def read_rating_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating change feed: change_id, user_id, movie_id, rating, changed_at."""
    return _read(spark, table_path(spark, data_dir, "rating_updates"), RATING_UPDATES_SCHEMA)
