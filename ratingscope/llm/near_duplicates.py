"""Near-duplicate documents by consistent weighted sampling.

A document is the weighted set of its five-word shingles (lower case, letters
and digits only).  A shingle weighs 1 plus the logarithm of its number of
occurrences, so that one line repeated often does not outweigh the rest, times
the mean inverse document frequency of its words, counted over all documents.
That frequency is scaled to 1 (in every document) to 2 (in one): a changed word
is mostly a rare one, and at full weight a few of them would part documents
that are equal otherwise.  Two documents are near duplicates when the weighted Jaccard similarity of their
sets is at least 0.8, and classes are the connected groups.

Improved consistent weighted sampling draws 36 shingles per document, such that
two documents draw the same one with a probability equal to their similarity.
Documents that agree in all three samples of one of twelve bands are compared:
a pair at the threshold meets with probability 0.9998.

In a band's bucket every text is first compared with one centre, not with all
others, so the work grows with the bucket and not with its square.  In buckets
whose texts are then still in several classes, each text meets eight more
centres of other classes, others in every band.  This joins most of a large
group cheaply, but not a text that is similar to few of its members.

The texts of buckets that even then hold several classes go through an exact
search.  Their shingles are ordered, the rarest first.  The first shingle that
two texts share bounds what they can have in common: only the weight from there
on.  So two similar texts always share a shingle near the start of both, and
only texts of different classes that do, and whose bound allows a similarity of
0.8, are compared.  Texts with a long passage in common and 12 % or more of
their own never get that far, however many they are.

Equal texts are one node of the search and are never compared.  Texts of fewer
than five words are one shingle.  Null and empty texts are in classes of their
own.  Rows with equal ids are one document; null ids never name a class unless
all its documents lack one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingscope.llm.components import connected_components
from ratingscope.llm.storage import stored, table

SHINGLE, THRESHOLD = 5, 0.8
BANDS, ROWS = 12, 3
# Words are counted in this many slots, which bounds what the executors are sent (1 MB).
SLOT_BITS = 18
BLOCK = 2_048
# Centres per bucket in the second round.
CENTRES = 8
# Shingles are counted in this many slots, to order them (4 MB).
SHINGLE_SLOT_BITS = 20
CLASS_PARTS = 16
# Slots of fewer texts count as equally rare, which spares the driver most of them; any order finds the same pairs.
OFTEN = 8
# Share of the summed weights of two texts that they have in common at the threshold, less rounding.
LEAST_COMMON = THRESHOLD / (1 + THRESHOLD) * (1 - 1e-5)

_rng = np.random.default_rng(20)
_odd = lambda n: _rng.integers(1, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE, _PLACE, _STEP, _PICK = _odd(256), _odd(1_024), _odd(SHINGLE), _odd(BANDS * ROWS)
_ORDER = _odd(ROWS)
_IS_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
# Random numbers of the sampling, looked up by the top 16 bits of a shingle's hash.
_R = _rng.gamma(2, 1, 1 << 16).astype(np.float32)
_PER_R = (1 / _R).astype(np.float32)
_LOG_C = np.log(_rng.gamma(2, 1, 1 << 16)).astype(np.float32)
_BETA = _rng.random(1 << 16, np.float32)


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word of a lower-case UTF-8 text."""
    inside = np.concatenate([[False], _IS_WORD[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    letters = np.flatnonzero(inside[1:-1])
    sizes = ends - starts
    before = np.cumsum(sizes) - sizes
    places = (np.arange(len(letters)) - np.repeat(before, sizes)) & 1_023
    return _mixed(np.add.reduceat(_BYTE[data[letters]] * _PLACE[places], before))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def weighted_shingles(data: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes in ascending order, and their weights."""
    words = word_hashes(data)
    if not len(words):
        return words, np.empty(0, np.float32)
    value = idf[(words >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
    width = min(SHINGLE, len(words))
    n = len(words) - width + 1
    hashes, weights = np.zeros(n, np.uint64), np.zeros(n, np.float32)
    for i in range(width):
        hashes += words[i:i + n] * _STEP[i]
        weights += value[i:i + n]
    distinct, example, times = np.unique(_mixed(hashes), return_index=True, return_counts=True)
    return distinct, weights[example] / width * (1 + np.log(times.astype(np.float32)))


def band_keys(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One key per band; equal keys mean equal samples in all rows of the band."""
    best = np.full(BANDS * ROWS, np.inf, np.float32)
    sample = np.zeros(BANDS * ROWS, np.uint64)
    each = np.arange(BANDS * ROWS)
    logs = np.log(weights)
    for at in range(0, len(shingles), BLOCK):
        part = shingles[at:at + BLOCK]
        pick = ((part[None, :] * _PICK[:, None]) >> np.uint64(48)).astype(np.int64)
        r, beta = _R[pick], _BETA[pick]
        t = np.floor(logs[None, at:at + BLOCK] * _PER_R[pick] + beta)
        score = _LOG_C[pick] - r * (t - beta + 1)
        first = score.argmin(1)
        lower = score[each, first] < best
        best[lower] = score[each, first][lower]
        drawn = _mixed(part[first] + t[each, first].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        sample[lower] = drawn[lower]
    bands = (sample.reshape(BANDS, ROWS) * _ORDER).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    return _mixed(bands).view(np.int64)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = float(np.minimum(a[1][in_a], b[1][in_b]).sum())
    total = float(a[1].sum()) + float(b[1].sum()) - common
    return common / total if total else 0.0


def _lower(texts: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text in lower case."""
    for text in pc.utf8_lower(texts.cast(pa.large_string())):
        buffer = text.as_buffer()
        yield np.frombuffer(buffer, np.uint8) if buffer is not None else np.empty(0, np.uint8)


def texts_by_slot(texts: DataFrame, hashes: Callable[[np.ndarray], np.ndarray], bits: int,
                  least: int = 1) -> tuple[np.ndarray, int]:
    """In how many ``texts`` (one text column) each slot of their hashes occurs, and the number of texts.

    Slots of fewer than ``least`` texts are left at 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(1 << bits, np.int64), 0
        for batch in batches:
            for data in _lower(batch.column(0)):
                seen[np.unique(hashes(data) >> np.uint64(64 - bits)).astype(np.int64)] += 1
                n += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"slot": np.append(used, -1).astype(np.int32), "n": np.append(seen[used], n)})

    found = texts.mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = found.filter((F.col("n") >= least) | (F.col("slot") < 0)).toPandas()
    slots, times = found["slot"].to_numpy(), found["n"].to_numpy()
    seen = np.zeros(1 << bits, np.int32)
    seen[slots[slots >= 0]] = times[slots >= 0]
    return seen, int(times[slots < 0].sum())


def word_idf(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency by word slot, over all rows of ``texts`` (one text column)."""
    seen, n = texts_by_slot(texts, word_hashes, SLOT_BITS)
    return (1 + np.log((n + 1) / (seen + 1)) / np.log(n + 2)).astype(np.float32)


def _bands(idf) -> Column:
    @F.pandas_udf("array<long>")
    def bands(texts: pd.Series) -> pd.Series:
        found = (weighted_shingles(data, idf.value) for data in _lower(pa.array(texts, pa.large_string())))
        return pd.Series([band_keys(*x) if len(x[0]) else np.empty(0, np.int64) for x in found], dtype="object")

    return bands(F.col("text"))


def _similarity(idf) -> Column:
    @F.pandas_udf("double")
    def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
        @lru_cache(maxsize=64)
        def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
            return weighted_shingles(next(_lower(pa.array([text]))), idf.value)

        return pd.Series([weighted_jaccard(shingles(x), shingles(y)) for x, y in zip(a, b)], dtype="float64")

    return similarity(F.col("text_a"), F.col("text_b"))


def _similar_links(pairs: DataFrame, texts: DataFrame, idf) -> DataFrame:
    """Those of the ``pairs`` (node, centre) whose texts reach the threshold, as links ``a``, ``b``."""
    beside = (pairs.join(texts.withColumnRenamed("text", "text_a"), "node")
              .join(texts.select(F.col("node").alias("centre"), F.col("text").alias("text_b")), "centre"))
    return beside.filter(_similarity(idf) >= THRESHOLD).select(F.col("node").alias("a"), F.col("centre").alias("b"))


def _first_shingles(texts: DataFrame, idf) -> DataFrame:
    """The rarest shingles of ``texts`` (node, label, text), as far as the first one shared with a similar text can be.

    ``total`` is the weight of the text and ``rest`` its weight from the shingle on.
    """
    seen, _ = texts_by_slot(texts.select("text"), lambda data: weighted_shingles(data, idf.value)[0],
                            SHINGLE_SLOT_BITS, OFTEN)
    often = texts.sparkSession.sparkContext.broadcast(seen)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, label, data in zip(batch.column(0), batch.column(1), _lower(batch.column(2))):
                shingles, weights = weighted_shingles(data, idf.value)
                slots = (shingles >> np.uint64(64 - SHINGLE_SLOT_BITS)).astype(np.int64)
                order = np.lexsort((shingles, often.value[slots]))
                rest = weights[order][::-1].cumsum(dtype=np.float64)[::-1]
                n = int((rest >= THRESHOLD * (1 - 1e-5) * rest[:1]).sum())
                yield pa.RecordBatch.from_pydict({
                    "shingle": shingles[order[:n]].view(np.int64), "node": pa.repeat(node, n), "label": pa.repeat(label, n),
                    "rest": rest[:n], "total": np.repeat(rest[:1], n)})

    return texts.select("node", "label", "text").mapInArrow(
        first, "shingle long, node string, label string, rest double, total double")


def _possible_pairs(texts: DataFrame, idf) -> DataFrame:
    """All pairs (node, centre) of ``texts`` (node, label, text) with different labels that can reach the threshold."""
    rows = stored(_first_shingles(texts, idf), "shingles")
    # Of two similar texts, the lighter one has most of its weight in common.
    lighter = F.col("rest") >= 2 * LEAST_COMMON * F.col("total")
    useful = rows.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.max(lighter).alias("any"))
    rows = rows.join(useful.filter("low <> high and any").select("shingle"), "shingle")
    a, b = rows.filter(lighter).alias("a"), rows.alias("b")
    able = F.least("a.rest", "b.rest") >= LEAST_COMMON * (F.col("a.total") + F.col("b.total"))
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.label") != F.col("b.label"))
                  & (F.col("a.total") <= F.col("b.total")) & able).select(
        F.greatest("a.node", "b.node").alias("node"), F.least("a.node", "b.node").alias("centre")).distinct()


def _mixed_buckets(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """``band``, ``node`` and ``label`` of the buckets whose texts are in several classes."""
    placed = shared.select("band", "node").join(labels, "node", "left")
    placed = stored(placed.select("band", "node", F.coalesce("label", "node").alias("label")), "placed")
    mixed = placed.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low <> high")
    return placed.join(mixed.select("band"), "band")


def _text_node(text: str) -> Column:
    """The name of a text in the graph of similar texts; null for a null or empty one."""
    return F.when(F.col(text) != "", F.md5(text))


def _placed_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``node`` and ``root`` (the same for all texts of a class) of every row of ``docs`` (doc_id, text)."""
    node = _text_node("text")
    texts = docs.select(node.alias("node"), "text").filter("node is not null")
    idf = docs.sparkSession.sparkContext.broadcast(word_idf(docs.select("text")))
    rows = stored(docs.select("doc_id", node.alias("node"), F.when(node.isNotNull(), _bands(idf)).alias("bands")), "bands")

    members = rows.filter("node is not null").groupBy("node").agg(F.first("bands").alias("bands"))
    members = members.select("node", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    buckets = buckets.filter("low <> high")
    shared = stored(members.join(buckets, "band").select("band", "node", "low"), "buckets")
    # Only texts that share a bucket are compared, so only those are moved, and once.
    texts = texts.join(shared.select("node").distinct(), "node", "left_semi")
    texts = stored(texts.groupBy("node").agg(F.first("text").alias("text")), "texts")

    pairs = stored(shared.filter("node <> low").select("node", F.col("low").alias("centre")).distinct(), "pairs")
    links = stored(_similar_links(pairs, texts, idf), "links")
    labels = connected_components(links)

    mixed = _mixed_buckets(shared, labels)
    order = Window.partitionBy("band").orderBy(F.xxhash64("node", "band"))
    centres = mixed.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= CENTRES)
    centres = centres.select("band", F.col("node").alias("centre"), F.col("label").alias("of_centre"))
    apart = mixed.join(centres, "band").filter("label <> of_centre").select(
        F.greatest("node", "centre").alias("node"), F.least("node", "centre").alias("centre")).distinct()
    apart = apart.join(pairs, ["node", "centre"], "left_anti")
    apart = stored(apart, "pairs")
    more = stored(_similar_links(apart, texts, idf), "links")
    if not more.isEmpty():
        links = links.union(more)
        labels = connected_components(links)

    left = _mixed_buckets(shared, labels).select("node", "label").distinct()
    left = _possible_pairs(stored(left.join(texts, "node"), "left"), idf)
    left = left.join(pairs.union(apart), ["node", "centre"], "left_anti")
    more = stored(_similar_links(stored(left, "pairs"), texts, idf), "links")
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    return rows.select("doc_id", "node").join(labels, "node", "left").select(
        "doc_id", "node", F.coalesce("label", "node").alias("root"))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``class_id`` (the smallest id of the class) of every row of ``docs``."""
    placed = stored(_placed_rows(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))), "classes")
    smallest = placed.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n"))
    # One class may hold a large part of all rows, so its rows are dealt to several tasks.
    parts = F.explode(F.sequence(F.lit(0), F.lit(CLASS_PARTS - 1))).alias("part")
    smallest = smallest.filter("n > 1").select("root", "class_id", parts)
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "node"), F.lit(CLASS_PARTS)).cast("int"))
    found = placed.join(smallest.withColumn("found", F.lit(True)), ["root", "part"], "left")
    return found.select("doc_id", F.when(F.col("found"), F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class left: that with the smallest id, a null id being the largest.

    Null and empty texts are no duplicates of each other, but of rows that are
    equal in id and text only one is left.
    """
    placed = stored(_placed_rows(docs.select("doc_id", "text")), "classes")
    rows = placed.groupBy("root", "doc_id", "node").agg(F.count("*").alias("n"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "node", "n")
    first = rows.filter("root is not null").groupBy("root").agg(F.min(order).alias("row")).select("row.doc_id", "row.node", "row.n")
    first = stored(first.union(rows.filter("root is null").select("doc_id", "node", "n")), "kept")
    found = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("key"), _text_node("text").alias("text_node"))
    found = found.join(first, F.col("key").eqNullSafe(F.col("doc_id")) & F.col("text_node").eqNullSafe(F.col("node")), "left_semi")
    if not first.filter("n > 1").isEmpty():
        repeats = Window.partitionBy("key", "text_node").orderBy(F.lit(0))
        found = found.withColumn("repeat", F.row_number().over(repeats)).filter("repeat = 1")
    return found.select("row.*")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(table(spark, data_dir, "documents"))
