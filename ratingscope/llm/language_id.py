"""Language identification by error-correcting output codes.

Every language gets a codeword of bits.  For each bit a binary classifier over
hashed three-byte sequences of the text tells the languages that have a 1 from
those that have a 0.  A text's language is the codeword nearest to the
classifiers' answers, each answer weighed by its confidence and by how well its
classifier separates the languages; one weak classifier is outvoted by the
rest.  When the second codeword is almost as near, the text is ambiguous.  When
even the nearest one is far, the text is in none of the languages, or in no
language at all.

Training counts sequences per language on the cluster, over all labelled rows;
only one number per language and sequence slot reaches the driver.

Texts that are null or hold no letter get the language ``und`` and score 0, as
do all texts when nothing was learned.  A text with a letter but without a
sequence of three bytes gets the first of the languages, as nothing speaks for
any.  Rows without a label teach nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ratingscope.llm.storage import table

SLOTS = 1 << 15
UNDETERMINED = "und"
# Lead of the nearest codeword over the second, as a share of certainty, below which a text is ambiguous.
LEAST_LEAD = 0.1
STEP = 1 << 18
# Sequences that count in favour of the nearest codeword, so that a few odd ones do not condemn a short text.
BENEFIT = 16
# A text is in no known language when it lies further from all codewords than this share of the labelled
# texts by this factor, and than half as far as a text that speaks for no language at all.
KNOWN_SHARE, MARGIN, LEAST_LIMIT = 0.999, 2.5, np.log(2) / 2
LETTER = re.compile(r"[^\W\d_]")
# Letters and bytes of letters beyond ASCII stay, anything else separates words.
_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def _sequences(text: str) -> Iterator[np.ndarray]:
    """Slots of all three-byte sequences of a text, in steps of bounded size."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace").translate(_BYTES), np.uint8)
    for at in range(0, max(0, len(data) - 2), STEP):
        part = data[at:at + STEP + 2].astype(np.uint32)
        mixed = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
        yield (mixed >> np.uint32(17)).astype(np.int64)


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of +1 and -1, one per row.

    Up to six languages use every way to part them in two; more use random
    words, ten bits per doubling, of which the set with the largest least
    distance between any two is taken.
    """
    if n <= 6:
        columns = [[1 if part >> i & 1 else -1 for i in range(n)] for part in range(1, 1 << (n - 1))]
        return np.array(columns, np.float32).T.reshape(n, -1)
    rng, best, least = np.random.default_rng(n), None, 0.0
    for _ in range(50):
        words = rng.choice(np.array([-1, 1], np.float32), (n, int(np.ceil(10 * np.log2(n)))))
        alike = words @ words.T - 2 * words.shape[1] * np.eye(n)
        if best is None or -alike.max() > least:
            best, least = words, -alike.max()
    return best


def has_letter(text: str | None) -> bool:
    """Whether a text has a letter; number signs such as ½ are none."""
    return text is not None and any(found[0].isalpha() for found in LETTER.finditer(text))


@dataclass
class LanguageModel:
    languages: list[str]
    words: np.ndarray     # languages x bits
    weights: np.ndarray   # slots x bits
    trust: np.ndarray     # per bit

    def predict(self, text: str | None) -> tuple[str, float, bool, float | None]:
        """Language, score from 0 to 1, whether the text is ambiguous, and its distance from the nearest codeword."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0, False, None
        total, n = np.zeros(self.weights.shape[1]), 0
        for slots in _sequences(text):
            total += self.weights[slots].sum(0, dtype=np.float64)
            n += len(slots)
        loss = self._losses(self.words * total / max(n, 1))
        near = np.exp(loss.min() - loss)
        near /= near.sum()
        best = int(near.argmax())
        second = float(np.delete(near, best).max()) if len(near) > 1 else 0.0
        distance = self._losses((self.words[best] * total + BENEFIT) / (n + BENEFIT)) / max(self.trust.sum(), 1e-9)
        return self.languages[best], float(near[best]), bool(near[best] - second < LEAST_LEAD), float(distance)

    def _losses(self, agreement: np.ndarray) -> np.ndarray:
        """Loss of answers that agree this much with a codeword's bits."""
        return (np.logaddexp(0, -4 * agreement) * self.trust).sum(-1)


def fit(languages: list[str], counts: np.ndarray) -> LanguageModel:
    """The bit classifiers from the sequence counts of each language (languages x slots)."""
    if not languages:
        return LanguageModel([], np.empty((0, 0)), np.empty((counts.shape[1], 0)), np.empty(0))
    words = codewords(len(languages))
    share = (counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * counts.shape[1])
    sides = [np.log(np.stack([share[words[:, k] == s].mean(0) for s in (1, -1)])) for k in range(words.shape[1])]
    weights = np.array([a - b for a, b in sides]).T.reshape(counts.shape[1], -1)
    expected = share @ weights                   # a typical text's answer, by language and bit
    apart = np.abs(expected).mean(0)
    weights = weights / np.maximum(apart, 1e-9)  # typical answers are about +1 and -1
    trust = (expected * words).min(0).clip(1e-3)
    return LanguageModel(languages, words, weights.astype(np.float32), trust / trust.sum() * max(1, len(trust)))


def train(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from the rows of ``labelled`` that have both a text and a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, name in zip(batch.column(0), batch.column(1).to_pylist()):
                slots = seen.setdefault(name, np.zeros(SLOTS, np.int64))
                for found in _sequences(value.as_py()):
                    slots += np.bincount(found, minlength=SLOTS)
        for name, slots in seen.items():
            used = np.flatnonzero(slots)
            yield pa.RecordBatch.from_pydict({"language": [name] * len(used), "slot": used.astype(np.int32),
                                              "n": slots[used]})

    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    counts = (rows.mapInArrow(count, "language string, slot int, n long")
              .groupBy("language", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["language"].unique())
    totals = np.zeros((len(languages), SLOTS))
    totals[np.searchsorted(languages, counts["language"]) if languages else [], counts["slot"]] = counts["n"]
    return fit(languages, totals)


def identify(model: LanguageModel, text: str = "text") -> Column:
    """Column of ``lang_pred``, ``score``, ``ambiguous`` and ``distance`` for a text column."""

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean, distance double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(model.predict, texts), columns=["lang_pred", "score", "ambiguous", "distance"])

    return predicted(F.col(text))


@F.pandas_udf(BooleanType())
def _has_letter(texts: pd.Series) -> pd.Series:
    return pd.Series([has_letter(t) for t in texts], dtype="bool")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are in none of the labelled languages.

    Those are null, empty, without a letter, or further from every codeword than
    nearly all labelled documents are.  Ambiguous texts stay: most mix two
    languages that are both wanted.  The model and the limit are learned from
    the documents' own labels; without any, every text with a letter stays.
    """
    model = train(docs)
    if not model.languages:
        return docs.filter(_has_letter("text"))
    labelled = docs.filter("lang is not null").select(identify(model)["distance"].alias("distance"))
    limit = labelled.agg(F.percentile_approx("distance", KNOWN_SHARE, 100_000)).first()[0]
    return docs.filter(identify(model)["distance"] <= max(MARGIN * (limit or 0.0), LEAST_LIMIT))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of them.

    Documents whose crc32 of the id leaves 2 when divided by 4 are held out.
    """
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2
    model = train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(model).alias("p"))
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score", "p.ambiguous")
