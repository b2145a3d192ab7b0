"""Token ids of documents in compressed files with access to single documents.

All documents are compressed one by one with a shared zstandard dictionary, so
that short documents compress nearly as well as long ones and each can be read
without its neighbours.  The dictionary is trained on the serialized ids of at
most ``SAMPLE_DOCS`` documents, picked by a hash of their id, of each the first
``SAMPLE_BYTES``.

A file holds one zstandard frame per document in ascending order of ids, then
an index (Arrow record batch: doc_id, offset, n_ids), then a footer: position
of the index, number and shard of the writing task, bytes per id, and the
SHA-256 of the dictionary, without which the frames cannot be read.  The
dictionary lies beside the files.

A null text counts as empty.  Documents without an id come first; documents
with equal ids follow one another, each with its own row.
"""

from __future__ import annotations

import hashlib
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratingscope.llm.ordering import totals_before
from ratingscope.llm.storage import read_files, stored, table, work_folder, write_files
from ratingscope.llm.word_encoder import WordEncoder

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
SAMPLE_DOCS, SAMPLE_BYTES, DICTIONARY_BYTES = 1_000, 4_096, 65_536
FILE_BYTES = 8 << 20
SLICE_BYTES = 4 << 20
FOOTER = "<QIIB32s8s"
MARK = b"idstore1"
INDEX = pa.schema([("doc_id", pa.int64()), ("offset", pa.int64()), ("n_ids", pa.int64())])


@lru_cache(maxsize=2)
def word_encoder(vocabulary_path: str) -> WordEncoder:
    # Spark's tasks already use every core; more threads in each would only cost memory and time.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(vocabulary_path)
    tokenizer.encode_special_tokens = True  # a text that spells a special token holds ordinary characters
    return WordEncoder(lambda pieces: [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)])


def encode_batch(texts: pa.Array, vocabulary_path: str) -> Iterator[np.ndarray]:
    """Ids (unsigned 32-bit) of each text, encoded in slices of bounded size."""
    encoder = word_encoder(vocabulary_path)
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        ids, counts = encoder.encode(data, offsets[at:to + 1])
        yield from np.split(ids, np.cumsum(counts)[:-1])
        at = to


def train_dictionary(docs: DataFrame, vocabulary_path: str, id_bytes: int) -> bytes:
    """A dictionary from the sampled documents; empty when there are too few to train one."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            samples = [ids.astype(f"<u{id_bytes}").tobytes()[:SAMPLE_BYTES]
                       for ids in encode_batch(batch.column(0), vocabulary_path)]
            yield pa.RecordBatch.from_pydict({"sample": samples})

    # Only the start of a text can reach the sample's bytes; a token has at most a few dozen characters.
    start = F.substring("text", 1, 16 * SAMPLE_BYTES)
    picked = (docs.select(F.xxhash64("doc_id").alias("place"), start.alias("text")).filter("text != ''")
              .orderBy("place", "text").limit(SAMPLE_DOCS))
    samples = [bytes(r["sample"]) for r in picked.select("text").mapInArrow(serialize, "sample binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def write_tokens(docs: DataFrame, folder: str, vocabulary_path: str, end_id: int = END_ID, id_bytes: int = 2) -> None:
    """Encode ``docs`` (doc_id, text), end each document with ``end_id``, and write the new folder."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dictionary = train_dictionary(docs, vocabulary_path, id_bytes)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(dictionary))
        task, shard = TaskContext.get().partitionId(), 0
        frames, index, size = [], [], 0

        def finished() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_pylist([dict(zip(INDEX.names, x)) for x in index], INDEX)
            footer = struct.pack(FOOTER, size, task, shard, id_bytes, hashlib.sha256(dictionary).digest(), MARK)
            return pa.RecordBatch.from_pydict({"content": [b"".join([*frames, rows.serialize().to_pybytes(), footer])]})

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode_batch(batch.column(1), vocabulary_path)):
                frame = compressor.compress(np.append(ids, end_id).astype(f"<u{id_bytes}").tobytes())
                frames.append(frame)
                index.append((doc_id, size, len(ids) + 1))
                size += len(frame)
                if size >= FILE_BYTES:
                    yield finished()
                    frames, index, size, shard = [], [], 0, shard + 1
        if frames:
            yield finished()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    write_files(ordered.mapInArrow(pack, "content binary"), os.path.join(folder, "documents"))
    one = docs.sparkSession.createDataFrame([(dictionary,)], "content binary")
    write_files(one, os.path.join(folder, "dictionary"))


class TokenFile:
    """One file's documents, by position or by id."""

    def __init__(self, content: bytes, dictionary: bytes):
        self.content = content
        foot = len(content) - struct.calcsize(FOOTER)
        end, self.task, self.shard, self.id_bytes, digest, mark = struct.unpack_from(FOOTER, content, foot)
        if mark != MARK or digest != hashlib.sha256(dictionary).digest():
            raise ValueError("not a token file, or its dictionary is another one")
        index = pa.ipc.read_record_batch(pa.py_buffer(content[end:foot]), INDEX)
        self.doc_ids, self.n_ids = index.column("doc_id").to_pylist(), index.column("n_ids").to_numpy()
        self.offsets = np.append(index.column("offset").to_numpy(), end)
        self.decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def ids(self, position: int) -> np.ndarray:
        frame = self.content[self.offsets[position]:self.offsets[position + 1]]
        return np.frombuffer(self.decompressor.decompress(frame), f"<u{self.id_bytes}").astype(np.uint32)

    def find(self, doc_id: int) -> list[np.ndarray]:
        """The ids of one document, without decompressing any other (several where ids repeat)."""
        return [self.ids(i) for i, known in enumerate(self.doc_ids) if known == doc_id]


def _shared_dictionary(spark: SparkSession, folder: str) -> bytes:
    rows = read_files(spark, os.path.join(folder, "dictionary")).collect()
    return bytes(rows[0]["content"]) if rows else b""


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id and ids of every document."""
    return _scan(spark, folder, lambda ids: ids.astype(np.int32), "ids array<int>", pa.list_(pa.int32()))


def document_index(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before), n_tokens and the crc32 of the ids of every document."""
    rows = stored(_scan(spark, folder, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "ids_crc32 long",
                        pa.int64()), "token-index")
    files = rows.groupBy("task", "shard").agg(F.sum("n_tokens").alias("n"))
    files = totals_before(files, "task", ["shard"], ["n"]).drop("n")
    rows = rows.join(files, ["task", "shard"])
    return rows.select("doc_id", (F.col("start") + F.col("n_before")).alias("start"), "n_tokens", "ids_crc32")


def _scan(spark: SparkSession, folder: str, of_ids, column: str, kind: pa.DataType) -> DataFrame:
    dictionary = _shared_dictionary(spark, folder)
    name = column.split()[0]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = TokenFile(content.as_py(), dictionary)
                starts = np.cumsum(file.n_ids) - file.n_ids
                for at in range(0, len(file.doc_ids), 1_000):
                    part = slice(at, at + 1_000)
                    values = [of_ids(file.ids(i)) for i in range(at, min(at + 1_000, len(file.doc_ids)))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids[part], pa.int64()), pa.array(starts[part]), pa.array(file.n_ids[part]),
                         pa.array([file.task] * len(values)), pa.array([file.shard] * len(values)),
                         pa.array(values, kind)], ["doc_id", "start", "n_tokens", "task", "shard", name])

    files = read_files(spark, os.path.join(folder, "documents")).select("content")
    return files.mapInArrow(unpack, f"doc_id long, start long, n_tokens long, task long, shard long, {column}")


def archived_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents and describe each document from the files."""
    folder = work_folder(spark, "tokens")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    write_tokens(table(spark, data_dir, "documents"), folder, vocabulary)
    return document_index(spark, folder)
