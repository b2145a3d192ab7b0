"""Dense row numbers without a single-task window, and an even deal of rows to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.session import checkpoint_dir, fresh_subdir
from ratingscope.sources.sinks import write_table


def with_row_index(df: DataFrame, order_col: str, index_col: str = "idx", total_col: str | None = None) -> DataFrame:
    """Number the rows 0..n-1 by ``order_col`` ascending (values must be unique).

    The rows are range-partitioned on the order column, numbered within each
    range, and shifted by the row counts of the ranges before it.  The offset
    table has one row per range, so it is broadcast safely; no task ever holds
    more than one range.  Where one range ends and the next begins is sampled
    anew each time Spark runs the partitioning, so the ranged rows are written
    once and every use reads the same ranges.  With ``total_col`` the row count n is attached too.
    """
    ranged = df.repartitionByRange(F.col(order_col)).withColumn("_range", F.spark_partition_id())
    ranged = write_table(ranged, fresh_subdir(checkpoint_dir(df.sparkSession), "row-index"), "ranges")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(order_col)) - 1)
    counts = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_c"))
    # One row per range: the running total runs over a table as small as the partition count.
    offsets = counts.select(
        "_range",
        (F.sum("_c").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_c").over(Window.partitionBy()).alias("_total"),
    )
    out = local.join(F.broadcast(offsets), "_range").withColumn(
        index_col, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("bigint"))
    cols = [c for c in df.columns] + [index_col]
    if total_col:
        out = out.withColumn(total_col, F.col("_total").cast("bigint"))
        cols.append(total_col)
    return out.select(*cols)


def spread(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` dealt to all shuffle partitions, for work that multiplies each row.

    The number is given, so that adaptive execution does not merge the small
    partitions again before the rows are multiplied.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def by_user(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """``rows`` with all of a user's in one task, so that grouping them by user and more needs no other shuffle.

    No task combines rows before they are dealt, since hardly any two of them
    are alike and its memory would grow with the files it reads.
    """
    return rows.repartition(partitions, "user_id") if partitions else rows.repartition("user_id")
