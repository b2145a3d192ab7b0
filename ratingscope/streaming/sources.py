"""Streaming sources and the exactly-once table sink used by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from ratingscope.sources.tables import exists, is_folder


def table_stream(spark: SparkSession, location: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of its files, in arrival order.

    ``location`` is a folder of Parquet files, or one ``.parquet`` file in a
    folder (then only files of that name are picked up).
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if location.endswith(".parquet") and not is_folder(spark, location):
        folder, name = os.path.split(location)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)


def batch_partition(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output below a table root."""
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own partition, replacing an earlier attempt.

    A micro-batch that is re-run after a failure has the same id and the same
    input, so overwriting its partition makes the sink exactly-once.
    """
    df.write.mode("overwrite").parquet(batch_partition(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: StructType, with_batch_id: bool = False) -> DataFrame:
    """All micro-batch partitions of a table written with ``write_batch`` (empty if none yet)."""
    columns = schema.fieldNames() + (["batch_id"] if with_batch_id else [])
    full = StructType(schema.fields + ([StructField("batch_id", LongType())] if with_batch_id else []))
    if not exists(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(root).select(*columns)

