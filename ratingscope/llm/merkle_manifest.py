"""A Merkle tree over a dataset, and for each row the witness that proves its place in it.

Rows are leaves.  The leaves of a group (a source) are appended in order; every
16 consecutive nodes become one parent, and so on until one node is left.  The
groups' nodes are appended to a tree of their own in the same way, whose top is
the root of the dataset.

Witnesses are built while appending.  A node that joins an open subtree takes
the siblings before it as its partial witness, and each later sibling extends
the witnesses of those that wait there.  A leaf's witness is what its own node
and the nodes above it have gathered, level by level.

Appending is spread out: each block of 4,096 consecutive leaves is aligned with
the tree, so it is appended by itself, and the roots of the blocks are further
appends to the next tree.  No task sees more than one block at a time.  Leaves
are small, so texts are read once and never moved.

Null values and empty tables are allowed: a null has a mark of its own in a
leaf, null groups are one group and come first, and so do null keys within a
group.  Repeated rows are separate leaves.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ratingscope.llm.ordering import range_bucket
from ratingscope.llm.storage import stored

ARITY = 16
LEVELS = 3                # levels of the tree in one block
BLOCK = ARITY ** LEVELS
WITNESS = ArrayType(StructType().add("before", "string").add("after", "string"))
ADDED = ("subroot", "root", "witness")


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class _Node:
    """A completed subtree with the siblings that its open parent has shown it so far."""

    __slots__ = ("digest", "before", "after", "parent")

    def __init__(self, digest: str):
        self.digest, self.before, self.after, self.parent = digest, "", "", None


class Accumulator:
    """An append-only tree that keeps the witnesses of its leaves up to date."""

    def __init__(self) -> None:
        self.leaves: list[_Node] = []
        self.open: list[list[_Node]] = []     # per level, the completed nodes that wait for siblings
        self.seen: list[str] = []             # per level, their digests in a row

    def append(self, digest: str) -> None:
        self.leaves.append(_Node(digest))
        self._join(0, self.leaves[-1])

    def _join(self, level: int, node: _Node) -> None:
        if level == len(self.open):
            self.open.append([])
            self.seen.append("")
        waiting = self.open[level]
        node.before = self.seen[level]
        for sibling in waiting:
            sibling.after += node.digest
        waiting.append(node)
        self.seen[level] += node.digest
        if len(waiting) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        waiting, parent = self.open[level], _Node(_digest(self.seen[level]))
        for node in waiting:
            node.parent = parent
        self.open[level], self.seen[level] = [], ""
        self._join(level + 1, parent)

    def root(self, levels: int) -> str:
        """Complete what is still open, up to one node above ``levels`` levels."""
        for level in range(levels):
            if level < len(self.open) and self.open[level]:
                self._complete(level)
        return self.open[levels][0].digest

    def witness(self, leaf: int) -> list[dict[str, str]]:
        """Per level from the leaf on, the digests of the siblings before and after."""
        node, found = self.leaves[leaf], []
        while node.parent is not None:
            found.append({"before": node.before, "after": node.after})
            node = node.parent
        return found


def levels_above(n: int) -> int:
    """Levels of a tree over ``n`` leaves, up to one block's."""
    levels = 0
    while n > 1 and levels < LEVELS:
        n, levels = -(-n // ARITY), levels + 1
    return levels


def _appended(rows: pa.Table) -> tuple[Accumulator, str, list[int]]:
    tree, order = Accumulator(), rows["place"].to_numpy().argsort(kind="stable").tolist()
    digests = rows["digest"].to_pylist()
    for i in order:
        tree.append(digests[i])
    return tree, tree.root(levels_above(rows["n"][0].as_py())), order


def _block_root(rows: pa.Table) -> pa.Table:
    """One row for a block: its root, as a leaf of the tree above."""
    block, n = rows["block"][0].as_py(), rows["n"][0].as_py()
    return pa.table({"tree": rows["tree"][:1].combine_chunks(), "place": pa.array([block], pa.int64()),
                     "n": pa.array([-(-n // BLOCK)], pa.int64()), "digest": [_appended(rows)[1]]})


def _block_witnesses(rows: pa.Table) -> pa.Table:
    """The block's rows, each with its witness within the block followed by the block's own."""
    tree, _, order = _appended(rows)
    above, witnesses = rows["above"][0].as_py(), [None] * len(order)
    for leaf, i in enumerate(order):
        witnesses[i] = tree.witness(leaf) + above
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return rows.select(["tree", "place", "digest", "rest", "top"]).append_column("witness", pa.array(witnesses, kind))


def _with_witnesses(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leaves of many trees (tree, place from 0, n in the tree, digest, rest) with ``top`` and ``witness``.

    Also each tree's ``top`` by itself, which needs no witness of its leaves.
    """
    alone = nodes.filter("n = 1").select("tree", "place", "digest", "rest", F.col("digest").alias("top"),
                                         F.array().cast(WITNESS).alias("witness"))
    larger = nodes.filter("n > 1").withColumn("block", F.floor(F.col("place") / BLOCK))
    tops = alone.select("tree", "top")
    if larger.isEmpty():
        return alone, tops
    kind = StructType().add(nodes.schema["tree"]).add("place", "long").add("n", "long").add("digest", "string")
    roots = larger.drop("rest").groupBy("tree", "block").applyInArrow(_block_root, kind)
    roots = stored(roots.withColumn("rest", F.lit(0)), "block-roots")
    above, higher = _with_witnesses(roots)
    above = above.select("tree", F.col("place").alias("block"), "top", F.col("witness").alias("above"))
    kind = StructType([nodes.schema[c] for c in ("tree", "place", "digest", "rest")]).add("top", "string").add("witness", WITNESS)
    found = larger.join(above, ["tree", "block"]).groupBy("tree", "block").applyInArrow(_block_witnesses, kind)
    return alone.unionByName(found), tops.unionByName(higher)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values: each as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def witnessed(leaves: DataFrame, group: str = "source", key: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``leaves`` with the columns ``subroot``, ``root`` and ``witness``.

    Leaves are ordered by the whole-number ``key`` within their ``group``, equal
    keys by digest.  Input columns of the added names are replaced.  The input
    is read several times, so pass a stored table.
    """
    spark = leaves.sparkSession
    name = F.concat(F.when(F.col(group).isNull(), "-").otherwise("+"), F.coalesce(F.col(group).cast("string"), F.lit("")))
    rest = F.struct(*[F.col(c) for c in leaves.columns if c not in ADDED])
    bucket, _ = range_bucket(leaves, key, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = leaves.select(name.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"), rest.alias("rest"),
                         bucket.alias("bucket"))
    counts = rows.groupBy("tree", "bucket").agg(F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("tree", "bucket", F.coalesce(before, F.lit(0)).alias("before"), F.sum("rows").over(tree).alias("n"))
    within = F.row_number().over(Window.partitionBy("tree", "bucket").orderBy("key", "digest"))
    rows = rows.withColumn("row", within).join(counts, ["tree", "bucket"])
    nodes = stored(rows.select("tree", (F.col("before") + F.col("row") - 1).alias("place"), "n", "digest", "rest"), "leaves")
    found, tops = _with_witnesses(nodes)

    # The groups' roots are the leaves of the last tree; only one row per group meets in a task.
    everything = Window.partitionBy()
    tops = tops.select(F.lit("").alias("tree"), (F.row_number().over(Window.orderBy(F.col("tree") != "-", "tree")) - 1)
                       .cast("long").alias("place"), F.count("*").over(everything).alias("n"), F.col("top").alias("digest"),
                       F.col("tree").alias("rest"))
    tops = _with_witnesses(stored(tops, "group-roots"))[0].select(F.col("rest").alias("tree"), F.col("top").alias("root"),
                                                          F.col("witness").alias("above"))
    return found.join(tops, "tree").select("rest.*", F.col("top").alias("subroot"), "root",
                                           F.concat("witness", "above").alias("witness"))


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and a witness lead to; equal to the dataset's root only if the leaf is unchanged."""
    return F.aggregate(witness, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def witness_digest(witness: Column) -> Column:
    """Digest of all siblings of a witness, from the leaf's level to the root."""
    return F.sha2(F.array_join(F.transform(witness, lambda level: F.concat(level["before"], level["after"])), ""), 256)
