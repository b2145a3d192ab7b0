"""Session settings and the locations where jobs write their tables."""

from __future__ import annotations

import os
import uuid
from hashlib import sha256

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar arithmetic and adaptive execution,
# which re-plans joins from runtime sizes and splits skewed join partitions
# (the most-rated movie holds about a tenth of all ratings).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "ratingscope",
                  shuffle_partitions: int = 200, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Adaptive execution merges small shuffle partitions but never adds any, so
    the default is high; large clusters should raise it.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is set by the deployment and points at shared storage.
    Only where it is unset (local runs and tests) a folder under the warehouse
    location is chosen and registered with the SparkContext.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = os.path.join(_warehouse(spark), "_checkpoints")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def output_root(spark: SparkSession, data_dir: str | None = None) -> str:
    """Folder under which jobs write their result tables.

    ``ratingscope.output.dir`` wins when set; otherwise the session's warehouse
    location is used, which must be shared storage on a cluster.  Results of
    different input folders are kept apart, also of folders with the same name.
    """
    root = spark.conf.get("ratingscope.output.dir", None) or os.path.join(_warehouse(spark), "ratingscope")
    if data_dir:
        place = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
        root = os.path.join(root, f"{os.path.basename(place) or 'data'}-{sha256(place.encode()).hexdigest()[:12]}")
    return root


def fresh_subdir(root: str, name: str) -> str:
    """A new, unique folder name below ``root`` for one run's scratch state."""
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def _warehouse(spark: SparkSession) -> str:
    location = spark.conf.get("spark.sql.warehouse.dir", None) or "spark-warehouse"
    if location.startswith("file:"):
        location = location[len("file:"):]
    return location
