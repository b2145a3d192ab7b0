"""Mixing sources to target weights by systematic sampling.

Every source gets a share of the mix by its weight, but never more than a set
number of passes over itself; what it cannot fill goes to the others, again by
weight.  A document's expected number of copies is its source's target over its
source's size.  With the documents of a source in a row, the expected copies
are summed up to each document, one random offset is added, and a document is
taken once for every whole number that its own step crosses.

The row is ordered by document size.  Neighbours are then about equally long,
so what the sampling takes too much at one document it takes less at the next,
and a source misses its target by no more than its longest document.

Only built-in functions are used.  Positions in the row are counted per size
and slice of ids and then added up, so that a source that holds a large part of
the corpus is not sorted in one task.

A null text has size 0 and takes no room.  Null sources are a source of their
own.  Rows that are equal in all columns count as separate documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingscope.llm.storage import table

WEIGHTS = (3, 1, 2)      # by source in ascending order, repeating
TOTAL = 1.5              # size of the mix, of all sizes together
MOST_PASSES = 2
SLICES = 256


def n_words(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total: float, most_passes: float) -> DataFrame:
    """Add ``target`` and ``rate`` (expected copies) to one row per source (``source``, ``source_size``)."""
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                   (F.row_number().over(by_name) - 1) % len(weights) + 1))
    rows = rows.withColumn("room", F.col("source_size") * float(most_passes))
    # From the least room for its weight on: a source is full when an even share
    # of what is left would exceed its room.  All sources behind the last full
    # one share the rest by weight.
    order = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), "source")
    earlier, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = total * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))
    rows = rows.withColumn("full", left / F.sum("weight").over(onward) >= F.col("room") / F.col("weight"))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    filled = F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(everything), F.lit(0.0))
    shared = (total * F.sum("source_size").over(everything) - filled) * F.col("weight") / open_weight
    target = F.when(F.col("full"), F.col("room")).otherwise(shared)
    rate = F.when(F.col("source_size") == 0, 0.0).when(F.col("full"), float(most_passes)) \
        .otherwise(F.col("target") / F.col("source_size"))
    return rows.withColumn("target", target).withColumn("rate", rate).select("source", "source_size", "target", "rate")


def plan_mix(docs: DataFrame, key: str = "doc_id", weights: Sequence[float] = WEIGHTS, total: float = TOTAL,
             most_passes: float = MOST_PASSES, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to documents with ``source`` and ``size``."""
    name = F.concat(F.when(F.col("source").isNull(), "-").otherwise("+"), F.coalesce("source", F.lit("")))
    docs = docs.withColumns({"_source": name, "_slice": F.pmod(F.xxhash64(key), F.lit(SLICES))})
    counts = docs.groupBy("_source", "source", "size", "_slice").agg(F.count("*").alias("n"))
    per_size = counts.groupBy("_source", "source", "size").agg(F.sum("n").alias("n_size"))
    sources = per_size.groupBy("_source", "source").agg(F.sum(F.col("n_size") * F.col("size")).alias("source_size"))
    targets = source_targets(sources, weights, total, most_passes)
    targets = targets.withColumn("_source", name).drop("source")

    def before(value: str, *partition: str, order: str) -> Column:
        window = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    per_size = per_size.select("_source", "size", before("n_size", "_source", order="size").alias("shorter"))
    places = counts.select("_source", "size", "_slice",
                           before("n", "_source", "size", order="_slice").alias("earlier"))
    places = places.join(per_size, ["_source", "size"]).join(targets, "_source")
    places = places.withColumn("first", F.col("shorter") + F.col("earlier")).drop("shorter", "earlier")

    columns = [c for c in docs.columns if c not in ("_source", "_slice")]
    inside = Window.partitionBy("_source", "size", "_slice").orderBy(key, F.xxhash64(*columns))
    rows = docs.withColumn("_row", F.row_number().over(inside)).join(places, ["_source", "size", "_slice"])
    offset = (F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(1 << 30)) + 0.5) / float(1 << 30)
    upto = lambda position: F.floor(F.col("rate") * position + offset)
    position = F.col("first") + F.col("_row")
    copies = F.least(upto(position) - upto(position - 1), F.ceil("rate")).cast("int")
    return rows.select(*columns, "source_size", "target", copies.alias("copies"))


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``."""
    inner = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("key"), "source", n_words().alias("size"))
    taken = plan_mix(inner, "key", **settings).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", n_words().alias("size"))
    rows = plan_mix(docs)
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
