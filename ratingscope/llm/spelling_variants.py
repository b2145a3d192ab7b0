"""Spelling variants: words that differ by one letter, grouped under their commonest form.

Candidate pairs come from asymmetric chunks.  Of two words, the longer one (of
equally long ones the earlier) gives two disjoint chunks of half its length; the
other one gives its grams of that length with their positions, as far as a chunk
can meet them.  One inserted, deleted or replaced letter leaves one of the chunks
as it was and moves it by at most one position, so joining chunks with grams
within that shift finds every pair.  The pairs are then compared letter by letter.

Many words share a common beginning or ending.  The join therefore also takes in
the letters beside the chunk: they hold the one difference, so either their first
or their last half is unchanged too.

Two words of a single letter are not compared.  Null texts and texts without
letters have no words.  Repeated words in the counts are added up.  Empty tables
give empty results.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.storage import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 6
LEAST_COUNT = 5
# A word is a variant of a near word that is at least this many times as common.
LEAST_RATIO = 5


def words_in(text: Column) -> Column:
    """All runs of Latin letters of a text in order, with A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), F.lit(LETTERS), F.lit(0))


def frequent_words(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and its number of rows ``n``, for words of enough letters and rows."""
    counts = words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") >= least_count)


def _beside(word: str, first: Column, at: Column, q: Column, n: Column) -> Column:
    """The ``n`` letters at either end of what stands behind (``first``) or before the chunk at ``at``."""
    start, end = F.when(first, at + q).otherwise(0), F.when(first, F.length(word)).otherwise(at)
    return F.explode(F.array(F.struct(F.lit("<").alias("end"), F.substring(word, start + 1, n).alias("beside")),
                             F.struct(F.lit(">").alias("end"), F.substring(word, end - n + 1, n).alias("beside"))))


def near_words(words: DataFrame) -> DataFrame:
    """Each pair ``a``, ``b`` of distinct words of two letters or more that differ by exactly one, once."""
    def keyed(word: str, start: str) -> list[Column]:
        # Letters left over beside the chunk in the shorter word; either half of them is unchanged.
        left = F.when(F.col("first"), F.col("size") - F.col("q")).otherwise(F.col("at"))
        return [F.col(word), F.substring(word, F.col(start) + 1, F.col("q")).alias("gram"), F.col("first"), F.col("at"), F.col("size"),
                _beside(word, F.col("first"), F.col(start), F.col("q"), F.floor(left / 2).cast("int")).alias("rest")]

    def spots(*found: tuple) -> Column:
        return F.explode(F.array(*[F.struct(F.lit(first).alias("first"), F.lit(start).cast("int").alias("start"),
                                            F.lit(at).cast("int").alias("at"), F.lit(size).cast("int").alias("size"))
                                   for first, start, at, size in found]))

    size, q = F.length("word"), F.col("q")
    longer = words.select(F.col("word").alias("a"), size.alias("m"), F.floor(size / 2).cast("int").alias("q"))
    longer = longer.select("a", "q", spots((True, 0, 0, F.col("m")), (True, 0, 0, F.col("m") - 1),
                                           (False, q, q, F.col("m")), (False, q, q - 1, F.col("m") - 1)).alias("s"))
    chunks = longer.select("a", "q", "s.*").select(*keyed("a", "start"))
    lengths = F.array_distinct(F.array(F.floor(size / 2).cast("int"), F.floor((size + 1) / 2).cast("int")))
    other = words.select(F.col("word").alias("b"), size.alias("k"), F.explode(lengths).alias("q"))
    other = other.select("b", "q", spots((True, 0, 0, F.col("k")), (False, q, q, F.col("k")),
                                         (False, q - 1, q - 1, F.col("k"))).alias("s")).select("b", "q", "s.*")
    grams = other.filter((q > 0) & (F.col("at") >= 0) & (F.col("at") + q <= F.col("size"))).select(*keyed("b", "at"))
    pairs = chunks.select("*", "rest.*").join(grams.select("*", "rest.*"), ["gram", "first", "at", "size", "end", "beside"])
    longer_first = (F.length("a") > F.length("b")) | (F.col("a") < F.col("b"))
    return pairs.filter(longer_first & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain that starts with its ``form``.

    Each round doubles the steps taken; counts rise along a chain, so it ends.
    """
    found = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = stored(found.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), "word-roots")
        if found.filter("moved").isEmpty():
            return found.select("word", "root")
        found = found.drop("moved")


def spelling_variants(counts: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """For every word of ``counts`` (word, n) its commoner form, and how many words are near it.

    ``form`` is the near word with the largest count (of equal ones the first in
    code-point order), if that is at least ``least_ratio`` times the word's own;
    ``root`` is the last of the forms that follow from it, or the word itself.
    """
    counts = stored(counts.groupBy("word").agg(F.sum("n").alias("n")).filter("word is not null"), "word-counts")
    pairs = stored(near_words(counts.select("word")), "near-words")
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    both = both.join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n"))
    enough = F.col("near_n") >= F.col("n") * least_ratio
    rows = stored(counts.join(best, "word", "left").select(
        "word", F.when(enough, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, F.col("near_n")).alias("form_n")), "word-forms")
    roots = last_forms(rows.filter("form is not null"))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
