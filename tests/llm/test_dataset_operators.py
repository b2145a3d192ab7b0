"""Exact copies, spelling variants and the Merkle manifest against brute-force versions on made-up rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ratingscope.llm import exact_copies, merkle_manifest, spelling_variants


# Exact copies ------------------------------------------------------------------------

def _brute_copies(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(key)
    found = []
    for text, keys in groups.items():
        keys.sort(key=lambda k: (k is None, k or 0))
        digest = sha256(text.encode()).hexdigest()
        found += [(k, keys[0], len(keys), i == 0, digest) for i, k in enumerate(keys)]
    return sorted(found, key=str)


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_copies_are_those_of_a_plain_grouping(spark, partitions):
    rng = random.Random(partitions)
    long = "passage " * 20_000
    texts = [None, "", " ", "\t\n", " ", "a b", "a  b", "a\r\nb", "a b ", "A b", long, long + "x", long.replace(" ", "\n"), "é"]
    rows = [(i, rng.choice(texts)) for i in range(400)]
    rows += [(1_000 + i, "the same text in a large group") for i in range(600)]
    rows += [(5, "a b"), (5, "a b"), (None, "a b"), (None, "only without a key"), (None, "only without a key")]
    rng.shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = exact_copies.find_copies(spark.createDataFrame(rows, "doc_id long, text string"))
        assert got.columns == ["doc_id", *exact_copies.ADDED]
        assert sorted(map(tuple, got.collect()), key=str) == _brute_copies(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_copies_of_an_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(2, "x", "mine", 1), (1, "x", "yours", 2)], "doc_id long, text string, run string, kept int")
    got = {r["doc_id"]: (r["run"], r["kept"], r["keep_id"]) for r in exact_copies.find_copies(docs).collect()}
    assert got == {1: ("yours", True, 1), 2: ("mine", False, 1)}
    assert exact_copies.find_copies(docs.limit(0)).count() == 0


# Spelling variants -------------------------------------------------------------------

def _one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _brute_variants(counts, ratio=5):
    near = {w: [x for x in counts if _one_apart(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best is not None and counts[best] >= ratio * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("alphabet, lengths", [("ab", (2, 9)), ("abé", (2, 7)), ("abcdef", (6, 7))])
def test_variants_are_those_of_comparing_all_words(spark, alphabet, lengths):
    rng = random.Random(len(alphabet))
    words = {"".join(rng.choices(alphabet, k=rng.randint(*lengths))) for _ in range(220)}
    counts = {w: 5 ** rng.randrange(6) for w in words}
    got = spelling_variants.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {r["word"]: tuple(r)[1:] for r in got.collect()} == _brute_variants(counts)


def test_chains_of_forms_lead_to_the_last_one(spark):
    # Made-up misspellings, each of the one before.
    words = ["letter", "lettera", "letterab", "letterabc", "letterabcd", "letterabcde"]
    rows = [(w, 5 ** (8 - i)) for i, w in enumerate(words)] + [("letter", 1), (None, 7)]
    got = spelling_variants.spelling_variants(spark.createDataFrame(rows, "word string, n long"))
    assert {r["word"]: r["root"] for r in got.collect()} == dict.fromkeys(words, "letter")


def test_words_are_runs_of_latin_letters(spark):
    texts = [("Ünder-Stated naïve  ÉTÉ_x2y",), (None,), ("",), ("123 …",)]
    docs = spark.createDataFrame(texts, "text string")
    rows = docs.select(F.explode(spelling_variants.words_in(F.col("text"))).alias("word"))
    assert sorted(r["word"] for r in rows.collect()) == sorted(["Ünder", "stated", "naïve", "ÉtÉ", "x", "y"])
    many = rows.unionByName(spark.createDataFrame([("stated",)] * 4, "word string"))
    assert [tuple(r) for r in spelling_variants.frequent_words(many).collect()] == [("stated", 5)]
    assert spelling_variants.spelling_variants(spelling_variants.frequent_words(rows)).count() == 0


# Merkle manifest ---------------------------------------------------------------------

def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _brute_tree(nodes):
    """The top of a tree of 16 branches, and each leaf's siblings per level."""
    siblings, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 16, len(nodes))) for at in range(0, len(nodes), 16)]
        for run in runs:
            for node in run:
                for leaf in below[node]:
                    siblings[leaf].append(("".join(nodes[i] for i in run if i < node), "".join(nodes[i] for i in run if i > node)))
        below = [[leaf for node in run for leaf in below[node]] for run in runs]
        nodes = [_digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], siblings


def test_witnesses_are_those_of_a_tree_built_at_once(spark):
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "c": 4096, "d": 4097 + 300, "é": 2}
    rows = [(1 + 3 * i, group, _digest(str(group), str(i))) for group, n in sizes.items() for i in range(n)]
    random.Random(3).shuffle(rows)
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string").repartition(5)
    found = merkle_manifest.witnessed(leaves)
    found = found.withColumn("folded", merkle_manifest.folded_root(F.col("leaf"), F.col("witness")))
    got = {(r["source"], r["doc_id"]): r for r in found.collect()}
    assert len(got) == len(rows)
    tops, expected = [], {}
    for group, n in sizes.items():
        top, siblings = _brute_tree([_digest(str(group), str(i)) for i in range(n)])
        tops.append(top)
        expected.update({(group, 1 + 3 * i): (len(tops) - 1, top, s) for i, s in enumerate(siblings)})
    root, above = _brute_tree(tops)
    for key, (place, top, siblings) in expected.items():
        row = got[key]
        assert (row["subroot"], row["root"], row["folded"]) == (top, root, root)
        assert [tuple(level) for level in row["witness"]] == siblings + above[place]


def test_changed_leaves_do_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, "s", f"text {i}") for i in range(40)], "doc_id long, source string, text string")
    docs = docs.withColumn("leaf", merkle_manifest.leaf_digest(F.col("doc_id"), F.col("text")))
    other = merkle_manifest.leaf_digest(F.col("doc_id"), F.when(F.col("doc_id") != 7, F.col("text")))
    rows = merkle_manifest.witnessed(docs).withColumn("folded", merkle_manifest.folded_root(other, F.col("witness")))
    assert [r["doc_id"] for r in rows.filter("folded <> root").collect()] == [7]


def test_leaves_tell_nulls_from_texts_and_measure_bytes(spark):
    rows = spark.createDataFrame([(1, None), (None, "-"), (12, "é")], "a long, b string")
    got = [r[0] for r in rows.select(merkle_manifest.leaf_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [_digest("1:1-"), _digest("-1:-"), _digest("2:122:é")]


def test_manifest_with_repeated_and_null_keys_and_an_empty_table(spark):
    rows = [(None, None, "a"), (None, None, "b"), (1, None, "c"), (1, None, "c"), (2, "x", "d")]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, root string").withColumn("leaf", F.sha2("root", 256))
    found = merkle_manifest.witnessed(leaves)
    assert found.columns == ["doc_id", "source", "leaf", "subroot", "root", "witness"]
    top, _ = _brute_tree(sorted(map(_digest, "ab")) + [_digest("c")] * 2)
    assert {r["root"] for r in found.collect()} == {_digest(top, _digest("d"))}
    assert found.count() == 5
    assert merkle_manifest.witnessed(leaves.limit(0)).count() == 0
