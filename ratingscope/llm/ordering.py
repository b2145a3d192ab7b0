"""Running totals and ranks over a whole table without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals_before(df: DataFrame, group: str, order: list[str], values: list[str]) -> DataFrame:
    """Add ``<value>_before``: the sum of ``value`` over all rows that come earlier.

    Rows are ordered by ``group``, then ``order``.  Each group is summed in a
    task of its own; only one total per group meets in a single task, so the
    number of groups must stay small (files, partitions, blocks of blocks).
    """
    inside = Window.partitionBy(group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    groups = df.groupBy(F.col(group).alias("_group")).agg(*[F.sum(v).alias(f"_{v}") for v in values])
    groups = groups.select("_group", *[F.coalesce(F.sum(f"_{v}").over(across), zero).alias(f"_{v}") for v in values])
    rows = df.select("*", *[F.coalesce(F.sum(v).over(inside), zero).alias(f"{v}_before") for v in values])
    rows = rows.join(groups, F.col(group).eqNullSafe(F.col("_group")))
    return rows.withColumns({f"{v}_before": F.col(f"{v}_before") + F.col(f"_{v}") for v in values}) \
        .drop("_group", *[f"_{v}" for v in values])


def range_bucket(df: DataFrame, key: str, buckets: int) -> tuple[Column, list[int]]:
    """A column that deals the whole-number ``key`` to about even, ascending buckets, and its bounds.

    The bounds are fixed numbers, so every evaluation deals the rows alike.
    """
    steps = [i / buckets for i in range(1, buckets)]
    bounds = sorted({int(b) for b in df.approxQuantile(key, steps, 0.2 / buckets)}) if steps else []
    if not bounds:
        return F.lit(0), []
    return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col(key))), bounds
