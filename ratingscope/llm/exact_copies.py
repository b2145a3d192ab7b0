"""Exact duplicates, found by sorting documents by their content.

Texts count as equal when they agree after every run of ASCII white space is
replaced by one space.  Sampled splitters deal the normalised texts out by
range, each range is sorted (on disk where memory is short), and equal texts
then stand next to each other.  Neighbours are compared in full, and of equal
texts the row with the smallest key stays.

The sort looks at the first bytes of a text, then at its digest, then at the
key, so that what Spark samples and compares stays short however long a text
is, and a text with very many copies spans several ranges instead of filling
one.  The last text of each range is compared with the first of the next one,
and groups that go on are joined there.

Null texts count as empty ones.  A null key is larger than any other.  Of fully
repeated rows one stays.  Empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingscope.llm.storage import stored, table

HEAD = 64    # characters by which texts are ordered before their digest decides
ADDED = ("keep_id", "group_size", "kept", "text_sha256")


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbours in one sorted range (columns row, digest, content).

    ``edge`` holds the content of the range's first row, and of its last one in
    a closing row without a digest.
    """
    part, run, last = TaskContext.get().partitionId(), -1, None

    def batch(rows: pa.Array, digests: pa.Array, runs: list[int], opens: list[bool], edges: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [rows, digests, pa.array([part] * len(runs), pa.int32()), pa.array(runs, pa.int64()), pa.array(opens),
             pa.array(edges, pa.binary())], ["row", "text_sha256", "part", "run", "opens", "edge"])

    for found in batches:
        if not found.num_rows:
            continue
        rows, digests, contents = found.columns
        alike = [False] + pc.equal(digests[1:], digests[:-1]).to_pylist()
        runs, opens, edges = [], [], [None] * len(rows)
        if last is None:
            edges[0] = contents[0].as_py()
        else:
            alike[0] = contents[0].as_py() == last
        for i, same in enumerate(alike):
            if same and i:
                same = contents[i].as_buffer() == contents[i - 1].as_buffer()
            run += not same
            runs.append(run)
            opens.append(not same)
        last = contents[-1].as_py()
        kind = rows.type
        yield batch(rows, digests, runs, opens, edges)
    if last is not None:
        yield batch(pa.nulls(1, kind), pa.nulls(1, pa.string()), [run], [False], [last])


def _continued(marks: DataFrame) -> DataFrame:
    """``part``, ``run`` (0) and ``head``, the run with which it is one, for ranges that start within a run.

    ``marks`` are the edges of the ranges.  Texts meet only in pairs; one short
    row per range meets the others in a single task.
    """
    in_order = Window.orderBy("part")
    closing = marks.filter("text_sha256 is null").select("part", F.col("run").alias("last_run"), F.col("edge").alias("end"))
    before = closing.select("part", F.lag("part").over(in_order).alias("before"))
    starts = marks.filter("text_sha256 is not null").select("part", F.col("edge").alias("start"))
    meets = (starts.join(before.filter("before is not null"), "part")
             .join(closing.select(F.col("part").alias("before"), "end"), "before")
             .select("part", (F.col("start") == F.col("end")).alias("goes_on")))
    ranges = closing.select("part", "last_run").join(meets, "part", "left").fillna(False, ["goes_on"])
    opened = F.when((F.col("last_run") > 0) | ~F.col("goes_on"), F.struct("part", F.col("last_run").alias("run")))
    ranges = ranges.withColumn("open", F.last(opened, ignorenulls=True).over(in_order))
    return ranges.withColumn("head", F.lag("open").over(in_order)).filter("goes_on").select(
        "part", F.lit(0).cast("long").alias("run"), "head")


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without its text, and for each row what became of it.

    ``keep_id`` is the key of the row that stays of its group, ``group_size``
    the number of rows with an equal text, ``kept`` true for one row of each
    group, and ``text_sha256`` the digest of the normalised text.  Input columns
    of these names are replaced.
    """
    others = [F.col(c) for c in docs.columns if c != text and c not in ADDED]
    rows = docs.select(F.struct(F.col(key).alias("key"), F.struct(*others).alias("rest")).alias("row"),
                       normalised(F.col(text)).alias("content"))
    rows = rows.select("row", F.sha2("content", 256).alias("digest"), "content")
    order = [F.substring("content", 1, HEAD), F.col("digest"), F.col("row.key").asc_nulls_last()]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.select("row", "digest", F.col("content").cast("binary").alias("content"))
    schema = StructType().add("row", rows.schema["row"].dataType).add("text_sha256", "string") \
        .add("part", "integer").add("run", "long").add("opens", "boolean").add("edge", "binary")
    marked = stored(rows.mapInArrow(_mark_runs, schema), "content-runs")

    found = marked.filter("text_sha256 is not null").drop("edge")
    runs = found.groupBy("part", "run").agg(F.min("row.key").alias("first"), F.count("*").alias("n"))
    runs = runs.join(_continued(marked.filter("edge is not null")), ["part", "run"], "left")
    own = F.struct("part", "run")
    whole = Window.partitionBy(F.coalesce("head", own))
    runs = runs.select("part", "run", F.col("head").isNull().alias("leads"), F.min("first").over(whole).alias("keep_id"),
                       F.sum("n").over(whole).alias("group_size"))
    return found.join(runs, ["part", "run"]).select(
        "row.rest.*", "keep_id", "group_size", (F.col("opens") & F.col("leads")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return find_copies(docs).select("doc_id", *ADDED)
