"""Near duplicates, source mixes, vector search and the pipeline on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from ratingscope.llm import mixing, near_duplicates, vector_search
from ratingscope.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _words(rng, n):
    return [f"w{rng.randrange(5_000)}" for _ in range(n)]


def _copies(rng, words, n, edits):
    for _ in range(n):
        copy = list(words)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = f"edit{rng.randrange(10**6)}"
        yield " ".join(copy)


def test_near_copies_share_a_class_and_others_do_not(spark):
    rng = random.Random(1)
    groups = [[" ".join(words), *_copies(rng, words, 25, 1)] for words in (_words(rng, 200) for _ in range(8))]
    passage = _words(rng, 60)  # shared by documents that are otherwise different
    single = [" ".join(passage + _words(rng, 200)) for _ in range(60)] + ["three words only", "", "", None, "!!"]
    texts = [(t, g) for g, group in enumerate(groups) for t in group] + [(t, -1 - i) for i, t in enumerate(single)]
    texts += [("Three words, only!", -61), (groups[0][0], 0)]
    rng.shuffle(texts)
    rows = [(i, t) for i, (t, _) in enumerate(texts)]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r["doc_id"]: r["class_id"] for r in got.collect()}
    expected, first = {}, {}
    for i, (_, g) in enumerate(texts):
        expected[i] = first.setdefault(g, i)
    assert found == expected


def test_classes_are_those_of_comparing_all_pairs(spark):
    rng = random.Random(11)
    texts = []
    for _ in range(60):  # made-up texts with copies from slightly to heavily edited
        words = _words(rng, rng.choice([8, 40, 150]))
        texts += [" ".join(words), *_copies(rng, words, 3, rng.choice([0, 1, 2, len(words) // 8]))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    idf = near_duplicates.word_idf(docs.select("text"))
    shingles = [near_duplicates.weighted_shingles(np.frombuffer(t.encode(), np.uint8), idf) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if label[i] != label[j] and near_duplicates.weighted_jaccard(shingles[i], shingles[j]) >= near_duplicates.THRESHOLD:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == dict(enumerate(label))


def test_one_row_of_each_class_is_left(spark):
    long = " ".join(f"word{i}" for i in range(50))
    rows = [(1, long, "a"), (1, long, "a"), (1, long, "a"), (2, long + " more", "b"), (None, long, "c"), (None, "alone without an id", "d"),
            (None, "another one of no id at all", "e"), (3, "", "f"), (4, None, "g"), (4, None, "g"), (5, "", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _kept string").selectExpr("*", "1 as node", "2 as key")
    found = near_duplicates.drop_near_duplicates(docs)
    assert found.columns == docs.columns
    assert sorted(r["_kept"] for r in found.collect()) == list("adefgh")
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_similar_texts_are_found_among_many_on_one_template(spark):
    rng = random.Random(7)
    template = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    texts = []
    for _ in range(150):  # each two texts have eight more words in common, and are similar to no others
        common = template + [f"w{rng.randrange(10**6)}" for _ in range(8)]
        texts += [" ".join(common + [f"w{rng.randrange(10**6)}" for _ in range(22)]) for _ in range(2)]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["class_id"] for r in got.collect()} == {i: i // 2 * 2 for i in range(300)}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sampling_agrees_as_often_as_sets_are_similar():
    rng = np.random.default_rng(5)
    shared, n = rng.integers(0, 1 << 63, 300, np.uint64), 400
    agree = total = 0
    for _ in range(n):
        own = [np.sort(np.concatenate([shared[:200], rng.integers(0, 1 << 63, 40, np.uint64)])) for _ in range(2)]
        keys = [near_duplicates.band_keys(x, np.ones(len(x), np.float32)) for x in own]
        agree, total = agree + int((keys[0] == keys[1]).sum()), total + near_duplicates.BANDS
        shared = rng.integers(0, 1 << 63, 300, np.uint64)
    assert abs(agree / total - (200 / 280) ** near_duplicates.ROWS) < 0.03


def test_components_of_long_chains(spark):
    links = [(f"{i:03}", f"{i + 1:03}") for i in range(60) if i != 30] + [("005", "005")]
    got = {r["node"]: r["label"] for r in connected_components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {f"{i:03}": "000" if i <= 30 else "031" for i in range(61)}


def _sized(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    sizes = {"a": 400, "b": 3_000, "c": 50, None: 300, "ä": 1}
    rows = [(i, s, rng.randrange(1, 200)) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(len(rows), "b", 0), (len(rows) + 1, "zero", 0)]
    got = mixing.plan_mix(_sized(spark, rows)).collect()
    assert len(got) == len(rows)
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        assert 0 <= r["copies"] <= 2
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    # The same shares by repeated cutting and sharing out again.
    names = sorted((s for s in size if s is not None)) + [None]
    weight, full = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, set()
    while True:
        rest = 1.5 * sum(size.values()) - sum(2 * size[s] for s in full)
        share = {s: 2 * size[s] if s in full else rest * weight[s] / sum(weight[x] for x in names if x not in full)
                 for s in names}
        over = {s for s in names if share[s] > 2 * size[s]} - full
        if not over:
            break
        full |= over
    for s in names:
        assert target[s] == pytest.approx(share[s])
        assert abs(taken[s] - target[s]) <= 200
    again = mixing.plan_mix(_sized(spark, rows).repartition(7)).collect()
    assert {tuple(r) for r in got} == {tuple(r) for r in again}


def test_mix_repeats_whole_rows_and_keeps_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "s", "x"), (1, "a b", "s", "x"), (2, None, None, "y")],
                                 "doc_id long, text string, source string, copies string")
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.filter("doc_id = 1").count() == 3
    assert mixing.mix(docs.limit(0)).count() == 0


def test_vector_search_finds_the_nearest(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3_000, 16)) * rng.uniform(0.5, 2, (3_000, 1))
    points[1_000:1_900] = points[7]  # one vector that is very common
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(3_000, None), (3_001, [0.0] * 16), (3_002, [float("nan")] * 16), (3_003, []), (3_004, [1.0, None])]
    vectors = vector_search.usable_vectors(spark.createDataFrame(rows, "k long, v array<double>"), "k", "v")
    assert vectors.count() == 3_000
    index = vector_search.build_index(vectors, shard_rows=1_000)
    got: dict[int, list] = {}
    for r in vector_search.search_index(index, vectors.filter("id % 50 = 0"), 20).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["id"])
    assert len(got) == 60
    hits = 0
    for i, found in got.items():
        scores = points @ points[i]
        order = [j for j in np.lexsort([np.arange(3_000), -scores]) if j != i][:20]
        assert i not in found and len(found) == 20
        hits += len(set(order) & set(found))
    assert hits >= 0.9 * 20 * len(got)


def test_few_vectors_give_all_others(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 2.0])]
    vectors = vector_search.usable_vectors(spark.createDataFrame(rows, "k long, v array<double>"), "k", "v")
    got = vector_search.search_index(vector_search.build_index(vectors), vectors, 20)
    assert sorted((r["query_id"], r["rank"], r["id"]) for r in got.collect()) == [
        (1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)]
    assert vector_search.search_index(vector_search.build_index(vectors.limit(0)), vectors.limit(0), 5).count() == 0


def test_pipeline_stages_pass_documents_on(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        docs = kept
    result = corpus_pipeline.run(spark, os.path.join(data_root, "odd"))
    assert result.filter("not exact").count() == 0 < result.count()


def test_pipeline_on_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
