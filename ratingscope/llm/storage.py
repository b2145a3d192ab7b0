"""Working tables and binary files in the shared folder of the session."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.session import checkpoint_dir, fresh_subdir
from ratingscope.sources.sinks import write_table


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder name for one run, below the shared checkpoint folder."""
    return fresh_subdir(checkpoint_dir(spark), name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back.

    Cuts the plan where several later steps read the same rows, and lets them
    go on from the files when an executor is lost.
    """
    return write_table(df, work_folder(df.sparkSession, name), "table")


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` (binary) as one file of the new folder, a line feed after it.

    Spark's text writer copies the bytes as they are, reaches any storage that
    Spark reaches, and commits a task's files only when the task succeeds.
    """
    (files.select(F.col("content").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).mode("errorifexists").text(folder))


def read_files(spark: SparkSession, folder: str, names: str = "part-*") -> DataFrame:
    """``path`` and ``content`` of the files that ``write_files`` wrote, without the line feed."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", names).load(folder)
    return files.select("path", F.expr("substring(content, 1, length(content) - 1)").alias("content")) \
        .filter(F.length("content") > 0)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
