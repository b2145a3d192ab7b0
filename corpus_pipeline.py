"""From raw documents to token ids: the stages of a training corpus, in order.

Every stage takes the session, the documents its predecessor kept and the data
folder, and returns documents with the same columns; the last returns their
token ids.  Between stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingscope.llm import byte_bpe, language_id, mixing, near_duplicates
from ratingscope.llm.storage import stored, table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages: empty ones, signs and letter junk."""
    return language_id.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target shares."""
    return mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, checked by decoding them."""
    path = byte_bpe.rank_file()
    return byte_bpe.encode_checked(docs, path)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
