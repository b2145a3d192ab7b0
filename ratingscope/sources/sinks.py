"""Writing result tables.

Jobs write Parquet tables below an output root and hand back a DataFrame that
reads the written files, which also cuts the lineage of long plans: a lost
executor then recomputes from the table, not from the raw inputs.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ratingscope.sources.tables import storage_path


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new table ``name`` under ``root`` and return it read back.

    The table must not exist yet: nothing already stored is replaced or removed.
    """
    path = os.path.join(root, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as the new current version of the lasting table ``name`` and return it read back.

    Every version has a folder of its own below ``<root>/<name>``.  It becomes
    current when its write commits, so readers see the whole old or the whole
    new table, and earlier versions stay readable.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return write_table(df, os.path.join(root, name), f"version={stamp}-{uuid.uuid4().hex[:8]}")


def committed_folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names (behind ``prefix``) of the folders below ``root`` whose write has committed."""
    files, path = storage_path(spark, root)
    if not files.exists(path):
        return []
    names = [status.getPath().getName() for status in files.listStatus(path) if status.isDirectory()]
    return [n[len(prefix):] for n in names
            if n.startswith(prefix) and files.exists(storage_path(spark, os.path.join(root, n, "_SUCCESS"))[1])]


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a table written by ``publish_table``."""
    versions = committed_folders(spark, os.path.join(root, name), "version=")
    if not versions:
        raise ValueError(f"no version of {name} has been published in {root}")
    return spark.read.parquet(os.path.join(root, name, f"version={max(versions)}"))
