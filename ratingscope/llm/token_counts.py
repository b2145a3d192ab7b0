"""Lengths of documents in flat token files that have no index.

The files hold token ids one after the other, each document closed by an
end-of-document id, and a document may run on over the end of a file.  Every
file is searched for that id by itself.  Running totals over the files then say
how many ids and documents came before each one and where the last document
ended, which gives the length of the document that a file's first end closes.

Ids behind the last end form an open document of their own (``ended`` false).
Two ends in a row are a document without tokens.  Files without any end, and
empty folders, are no error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingscope.llm.ordering import totals_before
from ratingscope.llm.storage import read_files, stored

STEP = 1 << 20


def find_ends(ids: np.ndarray, end_id: int) -> Iterator[np.ndarray]:
    """Positions of ``end_id``, searched in steps of bounded size."""
    for at in range(0, len(ids), STEP):
        yield np.flatnonzero(ids[at:at + STEP] == end_id) + at


def file_place() -> list[Column]:
    """Numbers of the writing ``task`` and of its file, ``shard``, from the name in ``path``."""
    number = lambda pattern: F.regexp_extract("path", pattern, 1).try_cast("long")
    return [number(r"part-(\d+)[^/]*$").alias("task"), number(r"-c(\d+)[^/-]*$").alias("shard")]


def document_lengths(spark: SparkSession, folder: str, end_id: int, id_bytes: int, names: str = "part-*") -> DataFrame:
    """``ordinal`` (from 0), ``start``, ``n_tokens`` (without the end id) and ``ended`` of every document.

    Files follow one another by the numbers of the task and file in their names;
    ``names`` is the pattern of the token files where the folder holds others too.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task, shard, content in zip(*(batch.column(i) for i in range(3))):
                ids = np.frombuffer(content.as_buffer(), f"<u{id_bytes}")
                n, last = 0, -1
                for ends in find_ends(ids, end_id):
                    yield rows(task, shard, np.arange(n, n + len(ends)), np.append(last, ends)[:-1], ends)
                    n, last = n + len(ends), int(ends[-1]) if len(ends) else last
                # The last row of a file tells its length.
                yield rows(task, shard, np.array([-1]), np.array([last]), np.array([len(ids)]))

    def rows(task, shard, nth: np.ndarray, previous: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        columns = [np.full(len(nth), task.as_py()), np.full(len(nth), shard.as_py()), nth, previous, end]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          ["task", "shard", "nth", "previous", "end"])

    files = read_files(spark, folder, names).select(*file_place(), "content")
    found = stored(files.mapInArrow(scan, "task long, shard long, nth long, previous long, end long"), "ends")

    ends = found.filter("nth >= 0").groupBy("task", "shard").agg(F.count("*").alias("docs"))
    sizes = found.filter("nth < 0").select("task", "shard", F.col("end").alias("ids"), F.col("previous").alias("last"))
    sizes = sizes.join(ends, ["task", "shard"], "left").fillna(0, ["docs"])
    sizes = totals_before(sizes, "task", ["shard"], ["ids", "docs"])
    # Position behind the last end of each file, carried on over files and tasks that have none.
    behind = F.when(F.col("last") >= 0, F.col("ids_before") + F.col("last") + 1)
    sizes = sizes.withColumn("behind", behind)
    of_tasks = sizes.groupBy("task").agg(F.max("behind").alias("b")).select("task", F.coalesce(F.max("b").over(
        Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("carried"))
    inside = Window.partitionBy("task").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("own", F.max("behind").over(inside)).join(of_tasks, "task")
    sizes = sizes.withColumn("carried", F.coalesce("own", "carried"))

    place = sizes.select("task", "shard", "ids_before", "docs_before", "carried")
    closed = found.filter("nth >= 0").join(place, ["task", "shard"])
    start = F.when(F.col("previous") < 0, F.col("carried")).otherwise(F.col("ids_before") + F.col("previous") + 1)
    closed = closed.select((F.col("docs_before") + F.col("nth")).alias("ordinal"), start.alias("start"),
                           (F.col("ids_before") + F.col("end") - start).alias("n_tokens"), F.lit(True).alias("ended"))
    rest = sizes.agg(F.sum("docs").alias("ordinal"), F.coalesce(F.max("behind"), F.lit(0)).alias("start"),
                     F.sum("ids").alias("all"))
    rest = rest.filter(F.col("all") > F.col("start")).select(
        "ordinal", "start", (F.col("all") - F.col("start")).alias("n_tokens"), F.lit(False).alias("ended"))
    return closed.union(rest)
