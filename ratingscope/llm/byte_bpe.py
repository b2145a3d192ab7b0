"""Byte-level BPE of whole texts, and back.

A text up to ``chunk`` characters is encoded where it is read.  A longer one is
cut into chunks that overlap and are split into pre-tokens in parallel, each
from its own start.  A chunk that starts inside a word begins with wrong
boundaries but soon agrees with the chunk before it: where both have a boundary
in the overlap, everything behind it is split alike, because a pre-token
depends only on the text from its start on.  The text is cut at the first such
place, the pieces are encoded in parallel, and their ids joined in order.
Chunks that do not agree within the overlap (one word or one run of white space
fills it) are joined again and encoded as one piece, so the ids are always
those of the whole text.

Decoding joins the bytes of the ids; a token may hold part of a character.

A null text counts as empty and has no ids.  Repeated rows stay repeated rows;
equal long texts are encoded once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from ratingscope.llm.storage import stored, table

# The published split pattern of the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
CHUNK, OVERLAP = 32_768, 512
# A pre-token that ends this close to the end of a cut text might have gone on.
MARGIN = 3
SLICE_ROWS = 64
# Column types in Spark and in Arrow.
IDS = ArrayType(IntegerType()), pa.list_(pa.int32())
BYTES = BinaryType(), pa.binary()


def rank_file(folder: str | None = None, name: str = RANKS) -> str:
    """Path of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _add_columns(docs: DataFrame, source: str, kinds: dict[str, tuple],
                 make: Callable[[list], list[list]]) -> DataFrame:
    """``docs`` with new columns that ``make`` returns for the values of ``source``.

    Only ``SLICE_ROWS`` rows are worked on and handed back at a time, because
    ids take several times the memory of their text.
    """
    docs = docs.drop(*kinds)
    place = docs.columns.index(source)
    schema = StructType([*docs.schema.fields, *(StructField(name, kind) for name, (kind, _) in kinds.items())])
    types = [kind for _, kind in kinds.values()]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                made = make(part.column(place).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, made, types)], schema.names)

    return docs.mapInArrow(add, schema)


def _ids_of(ranks_path: str, texts: list[str | None]) -> list[np.ndarray]:
    encode = encoding(ranks_path).encode_ordinary
    return [np.array(encode(t or ""), np.int32) for t in texts]


def _bytes_of(ranks_path: str, rows: list) -> list[bytes]:
    decode = encoding(ranks_path).decode_bytes
    return [b"" if row is None else decode(list(row)) for row in rows]


def _encode_whole(docs: DataFrame, ranks_path: str, text: str, ids: str) -> DataFrame:
    """``docs`` with the ids of each whole text, encoded in one go."""
    return _add_columns(docs, text, {ids: IDS}, lambda texts: [_ids_of(ranks_path, texts)])


def boundaries(text: str, last: bool) -> np.ndarray:
    """Where pre-tokens start in a text, as far as the text beyond its end cannot change them."""
    found = np.array([m.start() for m in regex.finditer(SPLIT, text)] or [0], np.int32)
    return found if last else found[found <= len(text) - MARGIN]


def _overlap_edges(chunk: int, overlap: int):
    """Boundaries in the first and in the last overlap of a chunk, counted from where each overlap starts."""

    @F.pandas_udf("head array<int>, tail array<int>")
    def edges(texts: pd.Series, last: pd.Series) -> pd.DataFrame:
        rows = []
        for text, is_last in zip(texts, last):
            found = boundaries(text, is_last)
            rows.append((found[found < overlap], found[found >= chunk] - chunk))
        return pd.DataFrame(rows, columns=["head", "tail"])

    return edges


def encode_long(texts: DataFrame, ranks_path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``key`` and ``ids`` for ``texts`` (key, text), every text in chunks."""
    starts = F.sequence(F.lit(0), F.greatest(F.floor((F.length("text") - 1) / chunk).cast("int"), F.lit(0)))
    parts = texts.select("key", F.explode(F.transform(starts, lambda i: F.struct(
        i.alias("i"), (i * chunk + chunk >= F.length("text")).alias("last"),
        F.substring("text", i * chunk + 1, F.lit(chunk + overlap)).alias("part")))).alias("c"))
    # Dealing the chunks out by their place also drops repeated texts.
    parts = parts.groupBy("key", "c.i").agg(F.first("c.last").alias("last"), F.first("c.part").alias("part"))
    parts = stored(parts.withColumn("edges", _overlap_edges(chunk, overlap)("part", "last")), "bpe-chunks")

    order = Window.partitionBy("key").orderBy("i")
    meet = F.array_min(F.array_intersect("edges.tail", F.lead("edges.head").over(order)))
    cuts = parts.select("key", "i", "edges").select("key", "i", meet.alias("cut"))
    cuts = cuts.select("key", "i", "cut", F.coalesce(F.lag("cut").over(order), F.lit(0)).alias("start"),
                       F.count("cut").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("piece"))
    until = F.when(F.col("last"), F.length("part")).otherwise(chunk + F.coalesce("cut", F.lit(0)))
    pieces = parts.join(cuts, ["key", "i"]).select("key", "piece", "i", F.substring(
        "part", F.col("start") + 1, until - F.col("start")).alias("part"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "part"))), lambda x: x["part"]), "")
    pieces = pieces.groupBy("key", "piece").agg(joined.alias("part"))
    pieces = _encode_whole(pieces, ranks_path, "part", "ids").drop("part")
    ids = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("piece", "ids"))), lambda x: x["ids"]))
    return pieces.groupBy("key").agg(ids.alias("ids"))


def _by_length(docs: DataFrame, text: str, chunk: int) -> tuple[DataFrame, DataFrame]:
    """The documents of at most one chunk, and the others."""
    is_long = F.coalesce(F.length(text) > chunk, F.lit(False))
    return docs.filter(~is_long), docs.filter(is_long)


def _encode_chunked(docs: DataFrame, ranks_path: str, text: str, ids: str, chunk: int, overlap: int) -> DataFrame:
    docs = docs.select(F.struct(*[c for c in docs.columns if c != ids]).alias("row"), F.sha2(text, 256).alias("key"), F.col(text).alias("text"))
    found = encode_long(docs.select("key", "text"), ranks_path, chunk, overlap)
    return docs.join(found, "key").select("row.*", F.col("ids").alias(ids))


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids",
           chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with the added column ``ids``."""
    short, long = _by_length(docs, text, chunk)
    short = _encode_whole(short, ranks_path, text, ids)
    return short.unionByName(_encode_chunked(long, ranks_path, text, ids, chunk, overlap))


def decode(encoded: DataFrame, ranks_path: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``encoded`` with the added binary column ``out``."""
    return _add_columns(encoded, ids, {out: BYTES}, lambda rows: [_bytes_of(ranks_path, rows)])


def round_trip(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids", out: str = "decoded",
               chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with the columns that ``encode`` and ``decode`` add.

    Texts of one chunk go both ways in one function, which needs half as many
    Python processes, each with its copy of the vocabulary, as two in a row.
    """

    def both(texts: list[str | None]) -> list[list]:
        found = _ids_of(ranks_path, texts)
        return [found, _bytes_of(ranks_path, [x.tolist() for x in found])]

    short, long = _by_length(docs, text, chunk)
    short = _add_columns(short, text, {ids: IDS, out: BYTES}, both)
    return short.unionByName(decode(_encode_chunked(long, ranks_path, text, ids, chunk, overlap), ranks_path, ids, out))


def encode_checked(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, source, ids, and ``exact``: whether the ids decode to the text again."""
    docs = round_trip(docs.select("doc_id", "source", "text"), ranks_path)
    exact = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return docs.select("doc_id", "source", "ids", exact.alias("exact"))


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode its ids, and return counts and hashes of both."""
    path = rank_file()
    docs = round_trip(table(spark, data_dir, "documents").select("doc_id", "text"), path)
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
