"""Approximate nearest neighbours by inner product, with a small-world graph per shard.

Vectors are dealt to shards of bounded size.  Each shard builds a hierarchical
navigable small-world graph: all vectors are on the lowest level, one in
sixteen also on the next, and so on.  On every level a vector is linked to near
vectors in different directions, so that a search which starts among the few of
the top level and always goes on from the best found so far ends near its
query.  A shard's graph is stored as flat arrays of neighbour numbers.  Queries
run through all shards, and the best of all shards are the result.  A shard and
a block of queries are about equally large, so that neither is sent around much
more often than the other.

Equal vectors are one point of the graph with a list of ids; a vector that is
repeated very often therefore does not crowd out its neighbours.  Scores are
computed from the original vectors in double precision, ties go to the smaller
id, and a query's own id is never among its results.

Vectors that are null, zero, empty, or hold a null or non-finite component take
no part.  Vectors of different lengths are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingscope.llm.storage import stored, table

SHARD_ROWS = 16_384
QUERY_BLOCK = 16_384   # queries that meet a shard in one task
AT_ONCE = 512          # queries of a block that are searched together
FANOUT = 16            # one in so many vectors rises to the next level
LINKS = 32             # neighbours of a vector on each level
NEAREST = 48           # from which they are chosen
BEAM = 96
TOP = 64               # largest size of the top level, which is searched whole
STEP = 4               # vectors that a search follows at once
INDEX_SCHEMA = ("shard int, dim int, ids binary, id_starts binary, vectors binary, nodes array<binary>, "
                "neighbours array<binary>")


def _nearest(x: np.ndarray, k: int) -> np.ndarray:
    """For each row of ``x`` the ``k`` others with the smallest distance, nearest first."""
    half, found = (x * x).sum(1) / 2, []
    for at in range(0, len(x), 512):
        near = half[None, :] - x[at:at + 512] @ x.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = np.inf
        part = np.argpartition(near, k - 1, 1)[:, :k]
        order = np.take_along_axis(near, part, 1).argsort(1)
        found.append(np.take_along_axis(part, order, 1))
    return np.concatenate(found)


def _diverse(x: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Of each row's nearest, whether it is nearer to the row than to all that were chosen before it."""
    chosen = np.zeros(near.shape, bool)
    for at in range(0, len(x), 512):
        some = x[near[at:at + 512]]
        size = (some * some).sum(2)
        apart = size[:, :, None] + size[:, None, :] - 2 * some @ some.transpose(0, 2, 1)
        own = ((some - x[at:at + 512, None]) ** 2).sum(2)
        part = chosen[at:at + 512]
        for j in range(near.shape[1]):
            blocked = (part[:, :j] & (apart[:, j, :j] < own[:, j, None])).any(1)
            part[:, j] = ~blocked & (part[:, :j].sum(1) < LINKS // 2)
    return chosen


def link(x: np.ndarray) -> np.ndarray:
    """Neighbours of every row of ``x``, -1 where there are fewer.

    Half the places go to near rows in different directions, and what is left
    to rows that chose this one, then to the next nearest.
    """
    n = len(x)
    near = _nearest(x, min(NEAREST, n - 1)) if n > 1 else np.empty((n, 0), np.int64)
    chosen = _diverse(x, near)
    one, rank = np.nonzero(chosen)
    other = near[one, rank]
    rest, place = np.nonzero(~chosen)
    source = np.concatenate([one, other, rest])
    target = np.concatenate([other, one, near[rest, place]])
    order = np.concatenate([rank, LINKS + rank, 1_000 + place])
    by = np.lexsort([order, source])
    source, target = source[by], target[by]
    _, first = np.unique(source * n + target, return_index=True)  # the first of equal links, by order
    first.sort()
    source, target = source[first], target[first]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    links = np.full((n, LINKS), -1, np.int32)
    fits = place < LINKS
    links[source[fits], place[fits]] = target[fits]
    return links


def build_graph(vectors: np.ndarray, seed: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Per level, the vectors on it and their neighbours; the lowest level first."""
    # One more component makes all vectors equally long; the nearest by distance
    # are then the largest inner products with a query that has 0 there.
    size = (vectors * vectors).sum(1)
    x = np.column_stack([vectors, np.sqrt(np.maximum(size.max(initial=0) - size, 0))]).astype(np.float32)
    order = np.random.default_rng(seed).permutation(len(x)).astype(np.int32)
    nodes, neighbours = [], []
    n = len(x)
    while True:
        level = np.sort(order[:n])
        found = link(x[level])
        nodes.append(level)
        neighbours.append(np.where(found >= 0, level[found], -1).astype(np.int32))
        if n <= TOP:
            return nodes, neighbours
        n = max(TOP, n // FANOUT)


def search_graph(vectors: np.ndarray, nodes: list[np.ndarray], neighbours: list[np.ndarray], queries: np.ndarray,
                 beam: int = BEAM) -> np.ndarray:
    """For each query the numbers of up to ``beam`` vectors, -1 where there are fewer."""
    n, q = len(vectors), len(queries)
    row = np.arange(q)[:, None]
    best = np.tile(nodes[-1], (q, 1)).astype(np.int64)
    score = queries @ vectors[nodes[-1]].T
    for level in range(len(nodes) - 1, -1, -1):
        place = np.zeros(n + 1, np.int64)
        place[nodes[level]] = np.arange(len(nodes[level]))
        seen = np.zeros((q, n + 1), bool)
        seen[:, n] = True
        seen[row, best] = True
        todo = best < n
        while todo.any():
            ahead = np.where(todo, score, -np.inf)
            lead = np.argpartition(-ahead, STEP - 1, 1)[:, :STEP] if ahead.shape[1] > STEP else np.tile(
                np.arange(ahead.shape[1]), (q, 1))
            going = np.take_along_axis(todo, lead, 1)
            np.put_along_axis(todo, lead, False, 1)
            at = np.where(going, np.take_along_axis(best, lead, 1), n)
            new = np.where((at < n)[:, :, None], neighbours[level][place[at]], -1).reshape(q, -1)
            new = np.sort(np.where(new < 0, n, new), 1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = n
            new[seen[row, new]] = n
            seen[row, new] = True
            gained = np.full(new.shape, -np.inf, np.float32)
            who, which = np.nonzero(new < n)
            gained[who, which] = np.einsum("ij,ij->i", vectors[new[who, which]], queries[who])
            best, score = np.concatenate([best, new], 1), np.concatenate([score, gained], 1)
            todo = np.concatenate([todo, new < n], 1)
            if best.shape[1] > beam:
                top = np.argpartition(-score, beam - 1, 1)[:, :beam]
                best, score, todo = (np.take_along_axis(x, top, 1) for x in (best, score, todo))
    return np.where(np.isfinite(score), best, -1)


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard of ``vectors`` (id, vector as array<double>)."""
    shards = max(1, -(-vectors.count() // shard_rows))

    def build(rows: pa.Table) -> pa.Table:
        shard, dim = rows.column("shard")[0].as_py(), rows.column("dim")[0].as_py()
        values = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, dim) + 0.0  # no negative zero
        ids = rows.column("id").to_numpy()
        _, first, which = np.unique(values.view(f"V{8 * dim}").ravel(), return_index=True, return_inverse=True)
        order = np.lexsort([ids, which])
        starts = np.searchsorted(which[order], np.arange(len(first) + 1))
        nodes, neighbours = build_graph(values[first], shard)
        return pa.Table.from_pylist([{
            "shard": shard, "dim": dim, "ids": ids[order].astype(np.int64).tobytes(),
            "id_starts": starts.astype(np.int64).tobytes(), "vectors": values[first].tobytes(),
            "nodes": [x.tobytes() for x in nodes], "neighbours": [x.tobytes() for x in neighbours]}], schema=schema)

    schema = pa.schema([("shard", pa.int32()), ("dim", pa.int32()), *[(c, pa.binary()) for c in ("ids", "id_starts", "vectors")],
                        *[(c, pa.list_(pa.binary())) for c in ("nodes", "neighbours")]])
    dealt = vectors.select("id", "vector", F.size("vector").alias("dim"),
                           F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    return stored(dealt.groupBy("shard", "dim").applyInArrow(build, INDEX_SCHEMA), "vector-index")


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of the ``k`` nearest found for ``queries`` (id, vector)."""
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    shards = index.agg(F.coalesce(F.max("shard") + 1, F.lit(1))).first()[0]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    packed = (queries.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int"))
              .withColumn("shard", every(shards)).groupBy("shard", "block", F.size("vector").alias("dim"))
              .agg(F.collect_list(F.struct("id", "vector")).alias("queries")))
    work = index.withColumn("block", every(blocks)).join(packed.hint("merge"), ["shard", "block", "dim"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from one({name: batch.column(name)[i] for name in batch.schema.names})

    def one(row: dict) -> Iterator[pa.RecordBatch]:
        read = lambda x, kind: np.frombuffer(x.as_buffer(), kind)
        ids, starts = read(row["ids"], np.int64), read(row["id_starts"], np.int64)
        vectors = read(row["vectors"], np.float64).reshape(-1, row["dim"].as_py())
        nodes = [read(x, np.int32) for x in row["nodes"]]
        neighbours = [read(x, np.int32).reshape(-1, LINKS) for x in row["neighbours"]]
        asked = row["queries"].values
        query_ids = asked.field("id").to_numpy()
        points = asked.field("vector").flatten().to_numpy().reshape(len(query_ids), -1)
        short = vectors.astype(np.float32)
        for at in range(0, len(points), AT_ONCE):
            some = points[at:at + AT_ONCE]
            found = search_graph(short, nodes, neighbours, some.astype(np.float32), max(BEAM, 2 * k))
            yield nearest(query_ids[at:at + AT_ONCE], some, found, vectors, ids, starts)

    def nearest(query_ids, points, found, vectors, ids, starts) -> pa.RecordBatch:
        out = []
        for query_id, point, near in zip(query_ids, points, found):
            near = near[near >= 0]
            exact = np.einsum("ij,j->i", vectors[near], point)
            # The k + 1 smallest ids of an equal group are enough, one being perhaps the query's own.
            sizes = np.minimum(np.diff(starts)[near], k + 1)
            which = np.repeat(np.arange(len(near)), sizes)
            places = starts[near][which] + np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            others, scores = ids[places], exact[which]
            other = others != query_id
            others, scores = others[other], scores[other]
            top = np.lexsort([others, -scores])[:k]
            out.append((np.full(len(top), query_id), others[top], scores[top]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "id", "score"])

    columns = ["dim", "ids", "id_starts", "vectors", "nodes", "neighbours", "queries"]
    found = work.select(*columns).mapInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (array<double>) of the rows that can be searched."""
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return rows.filter(F.col("vector").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` nearest of every embedding whose id is divisible by 20, among all embeddings."""
    vectors = usable_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    found = search_index(build_index(vectors), vectors.filter("id % 20 = 0"), k)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")
