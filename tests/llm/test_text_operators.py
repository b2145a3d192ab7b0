"""Fingerprints, main text, archives, language identification, token files and BPE on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratingscope.llm import byte_bpe, fingerprints, language_id, main_text, token_archive, token_counts, warc
from ratingscope.llm.storage import work_folder, write_files

# Made-up texts: ordinary, repeated, empty, missing, white space only, unusual characters, one long word.
TEXTS = ["The cat sat.\nIt was warm.", "The cat sat.\nIt was warm.", "", None, "  \n ", "naïve café — 日本語 🙂 it's",
         "x" * 3_000, "one  two\t three\n\n\nfour <|endoftext|> five", "0123456789 " * 50]


def _docs(spark, texts=TEXTS):
    rows = [(i, t, "src", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def test_fingerprints_are_equal_for_equal_texts_only(spark):
    rows = _docs(spark).withColumn("print", fingerprints.fingerprint("text")).collect()
    by_text = {}
    for r in rows:
        by_text.setdefault(r["text"] or "", set()).add(r["print"])
    assert all(len(v) == 1 for v in by_text.values())
    assert len({p for v in by_text.values() for p in v}) == len(by_text)


def test_differing_branches_locate_an_edit():
    lines = [f"Paragraph {i} has a few words, and some more." for i in range(40)]
    edited = [*lines[:20], "Something else entirely.", *lines[21:]]
    a, b = (fingerprints.merkle_fingerprint("\n".join(x)) for x in (lines, edited))
    assert fingerprints.edited_paragraphs(a, b) == [20]
    assert 0.9 < fingerprints.tree_likeness(a, b) < 1
    assert fingerprints.tree_likeness(a, fingerprints.merkle_fingerprint("Nothing in common!")) == 0
    assert fingerprints.tree_likeness(a, a) == 1


PAGE = """<html><head><title>T</title></head><body class="page-1"><div id="top-menu">Home</div><header>Site</header>
<div class="post p{n}"><h2>Title {n}</h2><p>Some <b>bold</b>er text &amp; more &lt;b&gt;<p>Second
   paragraph<br>here {n}.<div class="share-box">Share</div><form>Name <input></form><script>var a = "</p>";</script></div>
<aside>Side</aside><section class="comments">I disagree with all of this at great length, again and again.</section>
<div class="cookie-notice">Cookies</div><footer>&copy; Foot</footer>"""


def test_main_text_leaves_out_everything_around_the_article(spark):
    rows = [(i, f"https://a.example/{i}", PAGE.replace("{n}", str(i)), "kept") for i in range(6)]
    rows += [(6, None, "", "kept"), (7, None, None, "kept"), (8, "https://b.example/", "plain words", "kept"),
             (9, "https://a.example/odd", "<nav>Menu</nav>", "kept")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r["page_id"]: r["main_text"] for r in main_text.extract_main_text(pages).collect()}
    for i in range(6):
        assert got[i] == f"Title {i} Some bolder text & more <b> Second paragraph here {i}."
    assert (got[6], got[7], got[8], got[9]) == ("", "", "plain words", "")


def test_no_part_of_an_article_is_lost_to_its_largest_container():
    body = "Body text of the article. " * 20
    nested = f'<article><h1>Title</h1><p>Intro</p><div class="body">{body}</div></article>'
    assert main_text.text_at(nested, [main_text.best_path(nested)]) == f"Title Intro {body}".strip()
    parts = f'<div>Crumbs</div><article><section class="a">{body}</section><section class="b">Second part.</section></article>'
    assert main_text.text_at(parts, [main_text.best_path(parts)]) == f"{body}Second part."
    teaser = f'<div class="post">Teaser</div><div class="story">{body}</div>'
    assert main_text.text_at(teaser, ["div.post"]) == f"Teaser {body}".strip()


def test_frames_around_the_text_are_not_taken_for_forms_or_sidebars():
    body = "Body text of the page. " * 20
    for page in (f'<div class="content no-sidebar">{body}</div>', f'<article><div class="has-sidebar">{body}</div></article>',
                 f'<form id="aspnetForm"><article>{body}</article></form>', f"<form><div>{body}</div><input></form>",
                 f'<div class="sidebar-layout"><p>{body}</p><div class="sidebar">Side</div></div>'):
        assert main_text.text_at(page, []) == body.strip(), page
    comments = f'<div class="post">Short.</div><div class="comments">{body}</div><form><label>Your name</label><input></form>'
    assert main_text.text_at(comments, []) == "Short."


def test_the_vote_of_a_host_takes_out_an_unmarked_advert(spark):
    # Made-up pages of one host; the last one carries an advert that nothing marks as one.
    page = '<body>{}<div class="wrap"><div class="story"><h1>Title {}</h1><p>' + "Many words of running text. " * 9 + "</p></div></div></body>"
    rows = [(i, f"https://a.example/{i}", page.format("", i)) for i in range(9)]
    rows.append((9, "https://a.example/9", page.format("<div>Buy our lamps now</div>", 9)))
    rows.append((10, "https://b.example/1", page.format("<div>Part of the text</div>", 10)))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr(
        "*", "1 as host", "2 as part", "3 as winners", "4 as main_text")
    found = main_text.extract_main_text(pages)
    assert found.columns == ["page_id", "url", "html", "host", "part", "winners", "main_text"]
    got = {r["page_id"]: r["main_text"] for r in found.collect()}
    body = " ".join(["Many words of running text."] * 9)
    assert {i: got[i] for i in range(10)} == {i: f"Title {i} {body}" for i in range(10)}
    assert got[10] == f"Part of the text Title 10 {body}"
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_parts_of_an_article_stay():
    text = "Some running text of the article. " * 5
    page = (f'<header>Site</header><article><header><h1>Title</h1></header><p>{text}</p><section class="related-work">Earlier work.'
            '</section><p class="legal">The law says so.</p><div class="related"><a href="/x">Other story</a></div>'
            '<div class="comment-list">Nice!</div><p class="share"><a href="/s">Share</a></p><nav>Next</nav></article>')
    assert main_text.text_at(page, []) == f"Title {text}Earlier work. The law says so."
    # The host's usual place of the text does not cut an article.
    assert main_text.text_at(f'<article><div class="a">{text}</div><p>End.</p></article>', ["article>div.a"]) == f"{text}End."


def test_deeply_nested_pages_take_little_memory_and_time():
    n = 100_000
    html = "<div>" * n + "deep" + "</div></p>" * n + "<li>" * 1_000 + "</span>" * n
    tracemalloc.start()
    try:
        assert main_text.text_at(html, [main_text.best_path(html)]) == "deep"
        assert tracemalloc.get_traced_memory()[1] < 300 << 20
    finally:
        tracemalloc.stop()


def test_archive_round_trip_joins_the_records_of_a_capture(spark):
    big = b"WARC/1.1\r\n\r\n" * 200
    payloads = [(1, big), (2, b"small"), (3, big), (4, b"small"), (5, None), (6, b"\x00\xff\r\n\r\n")]
    marked = warc.mark_revisits(spark.createDataFrame(payloads, "id long, payload binary"), "id", "payload", 1_000)
    marked.createOrReplaceTempView("marked")
    records = spark.sql("""
        SELECT concat('urn:', id) record_id, if(refers_to IS NULL, 'response', 'revisit') record_type, 'http://x/\n' target_uri,
               '2025-01-01T00:00:00Z' date, CAST(NULL AS string) concurrent_to, concat('urn:', refers_to) refers_to,
               payload_digest, concat('HTTP/1.1 200 OK\r\nContent-Length: ', coalesce(length(payload), 0), '\r\n') http_head, payload
        FROM marked UNION ALL
        SELECT concat('urn:q', id), 'request', 'http://x/', NULL, concat('urn:', id), NULL, NULL, 'GET / HTTP/1.1\r\n', NULL
        FROM marked WHERE id <> 6""")
    folder = work_folder(spark, "warc-test")
    warc.write_archive(records, folder)
    got = {r["capture"]["record_id"]: r for r in warc.assemble_captures(warc.read_archive(spark, folder)).collect()}
    assert len(got) == 6
    for key, payload in payloads:
        capture = got[f"urn:{key}"]["capture"]
        assert capture["payload_bytes"] == len(payload or b"")
        assert capture["payload_digest"] == hashlib.sha1(payload or b"").hexdigest()
        assert capture["refers_to"] == ("urn:3" if key == 1 else None)
        assert bytes(capture["payload"]) == (b"" if key == 1 else payload or b"")
        assert (got[f"urn:{key}"]["requests"] or []) != [] or key == 6


def test_languages_are_told_apart_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    got = language_id.document_languages(spark, os.path.join(data_root, "sf0.01")).filter("held_out").join(docs, "doc_id")
    right = got.filter("lang_pred = lang").count()
    assert right >= 0.97 * got.filter("lang is not null and lang_pred <> 'und'").count() > 100


def test_texts_without_letters_have_no_language(spark):
    rows = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("12 34", "de"), (None, "en"), ("only", None)]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.train(labelled)
    assert model.languages == ["de", "en"]
    assert [model.predict(t)[0] for t in ("the dog", "und die", "123 !?", "", None)] == ["en", "de", "und", "und", "und"]
    assert language_id.train(labelled.limit(0)).predict("word") == ("und", 0.0, False, None)
    assert [model.predict(t)[0] for t in ("½ ²", "Ⅷ", "é")] == ["und", "und", "de"]
    words = language_id.codewords(40)
    assert min((a != b).sum() for i, a in enumerate(words) for b in words[:i]) >= 10


def test_texts_in_no_known_language_are_dropped(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("text", "lang").cache()
    rng = random.Random(5)
    # Letter junk made up for the test, beside a mix of two languages and a very short text.
    junk = ["".join(rng.choices(letters, k=600)) for letters in ("bcdfghjklmnpqrstvwxz ", "abcdefghijklmnopqrstuvwxyz ", "жщюцъ ")]
    mixed = " ".join(docs.filter(F.col("lang") == lang).first()["text"][:500] for lang in ("en", "de"))
    odd = [(t, None) for t in (*junk, mixed, "Ok.", "½ ² 12", None)]
    kept = language_id.keep_identified(docs.union(spark.createDataFrame(odd, docs.schema)))
    assert {r["text"] for r in kept.filter("lang is null").collect()} >= {mixed, "Ok."}
    assert kept.filter(F.col("text").isin([*junk, "½ ² 12"]) | F.col("text").isNull()).count() == 0
    clean = docs.filter("lang is not null and length(text) > 0")
    assert kept.filter("lang is not null").count() >= 0.998 * clean.filter("text rlike '\\\\p{L}'").count()


def test_documents_without_any_label_are_kept(spark):
    docs = spark.createDataFrame([(t, None) for t in ("the cat", "12 34", "", None, "日本語")], "text string, lang string")
    assert {r["text"] for r in language_id.keep_identified(docs).collect()} == {"the cat", "日本語"}


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_archive.VOCABULARY)


def test_token_archive_returns_the_library_ids(spark, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    folder = work_folder(spark, "token-test")
    token_archive.write_tokens(_docs(spark), folder, vocabulary)
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [token_archive.END_ID] for t in TEXTS]
    got = {r["doc_id"]: list(r["ids"]) for r in token_archive.read_tokens(spark, folder).collect()}
    assert [got[i] for i in range(len(TEXTS))] == expected
    start = 0
    for row, ids in zip(token_archive.document_index(spark, folder).orderBy("doc_id").collect(), expected):
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_archive_of_no_documents(spark, vocabulary):
    folder = work_folder(spark, "token-test")
    token_archive.write_tokens(_docs(spark).limit(0), folder, vocabulary)
    assert token_archive.document_index(spark, folder).count() == 0


def test_documents_are_counted_over_the_ends_of_files(spark):
    # Files of made-up ids with end id 9: documents that span files, an empty one, a file without any end.
    files = [[1, 2, 9, 3], [4], [5, 9, 9, 6, 9], [7, 8]]
    rows = [(np.array(ids, "<u2").tobytes(),) for ids in files]
    folder = work_folder(spark, "flat-test")
    write_files(spark.createDataFrame(rows, "content binary").coalesce(1), folder)
    got = token_counts.document_lengths(spark, folder, 9, 2).orderBy("ordinal").collect()
    assert [(r["start"], r["n_tokens"], r["ended"]) for r in got] == [
        (0, 2, True), (3, 3, True), (7, 0, True), (8, 1, True), (10, 2, False)]


def test_numbers_of_files_are_not_taken_from_their_random_part(spark):
    name = "file:/t/part-00007-c12a4e10-c345-4b1c-8c11-c98765432100-c012.txt"
    got = spark.createDataFrame([(name,)], "path string").select(*token_counts.file_place()).first()
    assert tuple(got) == (7, 12)


def test_chunked_encoding_equals_encoding_whole_texts(spark):
    rng = random.Random(3)
    parts = ["word", " ", "'s", "'ll", "  ", "\n", "é", "12", "...", "日本", "\t", "''", "a" * 40, " " * 40]
    texts = [*TEXTS, *("".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(60))]
    texts += [texts[-1], "a" * 500 + "'s " + " " * 300 + "b"]
    path = byte_bpe.rank_file()
    encoded = byte_bpe.decode(byte_bpe.encode(_docs(spark, texts), path, chunk=64, overlap=24), path)
    rows = {r["doc_id"]: r for r in encoded.collect()}
    assert len(rows) == len(texts)
    plain: tiktoken.Encoding = byte_bpe.encoding(path)
    for i, text in enumerate(texts):
        assert list(rows[i]["ids"]) == plain.encode_ordinary(text or ""), repr(text)
        assert bytes(rows[i]["decoded"]) == (text or "").encode()
    both = byte_bpe.round_trip(_docs(spark, texts), path, chunk=64, overlap=24)
    assert {r["doc_id"]: r for r in both.select(encoded.columns).collect()} == rows


def test_long_texts_keep_columns_named_like_working_ones(spark):
    ranks = byte_bpe.rank_file()
    docs = spark.createDataFrame([("some words " * 40, 1, 2), ("short", 3, 4), (None, 5, 6)], "text string, _key long, key long")
    found = byte_bpe.decode(byte_bpe.encode(docs, ranks, chunk=100, overlap=60), ranks)
    assert found.columns == ["text", "_key", "key", "ids", "decoded"]
    assert {(r["_key"], r["key"], bytes(r["decoded"]).decode()) for r in found.collect()} == {
        (1, 2, "some words " * 40), (3, 4, "short"), (5, 6, "")}
    assert byte_bpe.encode(docs.limit(0), ranks).count() == 0
