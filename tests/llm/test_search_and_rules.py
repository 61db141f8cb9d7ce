"""Sharding, URL rules, vector search and benchmark leaks against plain versions."""

import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlytics.llm import jobs
from cartlytics.llm.benchmark_leaks import find_leaks, leak_summary, remove_leaks
from cartlytics.llm.sharding import shard_documents
from cartlytics.llm.url_rules import judge_urls
from cartlytics.llm.vector_search import search_vectors

from .conftest import words


def test_shards_are_gapless_and_only_the_added_shard_gains(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = jobs.sharded_documents(spark, sf001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    slots = {}
    for r in rows:
        raw = (docs[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(raw) + 8, zlib.crc32(raw), "key")
        assert r.grown_shard in (r.shard, jobs.SHARDS)
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(jobs.SHARDS))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_of_repeated_and_null_rows(texts):
    rows = shard_documents(texts([(1, "a")] * 40 + [(None, None)] * 5 + [(2, "")]), [1.0, 3.0]).collect()
    assert len(rows) == 46 and len({r.shard for r in rows if r.doc_id == 1}) == 1
    for shard in (0, 1):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert shard_documents(texts([]), [1.0]).count() == 0


def test_shards_follow_their_weights(spark):
    rows = shard_documents(spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text")), [1.0, 3.0])
    assert 0.23 < rows.where("shard = 0").count() / 20_000 < 0.27


def plain_verdict(url):
    host, path = "", ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest).group()
        path = re.match(r"[^?#]*", rest[len(host):]).group()
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in jobs.URL_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


ODD_URLS = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/a?x=http://b", "http://example.com", "a://b.net/es/://c",
            "http://xexample.com/en/", "http://example.com:80/en/", "http://net/fr/", "http://É.Net/fr/x#y", "http://a.com#/en/",
            "http://..com/", "://example.com/en/\nx", "http://example.com/en/" + "p/" * 5000]


def test_url_rules_match_a_plain_version(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url")
    odd = spark.createDataFrame([(-i, u) for i, u in enumerate(ODD_URLS, 1)] * 2, "page_id long, url string")
    rules = spark.createDataFrame(jobs.URL_RULES + [(None, "/", "block")], "host string, path string, verdict string")
    table = pages.union(odd).withColumn("host", F.lit(1)).withColumn("rule", F.lit(2))
    got = sorted((tuple(r) for r in judge_urls(table, rules).collect()), key=str)
    assert got == sorted(((r.page_id, *plain_verdict(r.url)) for r in table.collect()), key=str)
    assert judge_urls(table.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(table, rules.limit(0)).collect()} == {"allow"}


def test_nearest_vectors_match_brute_force(spark, sf001):
    rows = [(r.vec_id, list(r.embedding)) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    rows += [(10_000 + i, rows[0][1]) for i in range(30)]  # ties across ids
    rows += [(20_000, None), (20_100, [float("nan")] * 64), (20_200, [None] * 64), (20_300, [0.0] * 64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in search_vectors(table, F.col("vec_id") % 100 == 0).collect()}
    fit = [(i, np.floor(np.array(v, np.float64) * 1024).astype(np.int64)) for i, v in rows
           if v is not None and None not in v and np.isfinite(v).all()]
    ids, data = np.array([i for i, _ in fit]), np.stack([v for _, v in fit])
    want = {}
    for i, v in fit:
        if i % 100 == 0:
            scores = data @ v
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:10]
            want |= {(i, n): (ids[j], scores[j]) for n, j in enumerate(order, 1)}
    assert got == want
    assert search_vectors(table.limit(0), F.lit(True)).count() == 0
    assert search_vectors(table.limit(3), F.lit(True)).count() == 6


def plain_leaks(text, items):
    def split(t):
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    doc, hit, found = split(text), set(), set()
    for item, t in items:
        w = split(t)
        n = min(10, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1 if n else 0):
            if tuple(doc[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(doc), len(hit), len(found), digest, bool(hit)


def same_leaks(docs, items):
    known = [(r.item_id, r.text) for r in items.collect()]
    got = sorted((tuple(r) for r in leak_summary(find_leaks(docs, items)).collect()), key=str)
    assert got == sorted(((r.doc_id, *plain_leaks(r.text, known)) for r in docs.select("doc_id", "text").collect()), key=str)
    return got


def test_leaks_match_a_plain_version(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert any(r[-1] for r in same_leaks(docs, spark.read.parquet(f"{odd}/benchmark.parquet")))


@pytest.mark.parametrize("block", [500_000, 12])
def test_leaks_of_short_repeated_and_missing_items(spark, texts, monkeypatch, block):
    monkeypatch.setattr("cartlytics.llm.benchmark_leaks.AUTOMATON_WORDS", block)
    items = [(1, words(0, 12)), (2, words(2, 12)), (3, "solo"), (4, "x Y"), (5, None), (6, "!?"), (7, words(0, 12)),
             (8, "a b a b a b a b a b a b"), (9, "b a b a b a b a b a c")]
    docs = texts([(1, words(0, 20)), (2, words(1, 10)), (3, "solo, X-y! solo"), (4, None), (5, ""), (6, words(3, 9)),
                  (7, "a b " * 30), (8, "b a " * 5 + "c"), (9, "x\u00e9 y x"), (10, words(0, 5000) + " " + words(0, 12))])
    same_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    same_leaks(docs, spark.createDataFrame([], "item_id long, text string"))
    same_leaks(texts([]), spark.createDataFrame(items, "item_id long, text string"))


@pytest.mark.parametrize("block", [500_000, 12])
def test_cuts_do_not_depend_on_the_benchmarks_size(spark, texts, monkeypatch, block):
    monkeypatch.setattr("cartlytics.llm.benchmark_leaks.AUTOMATON_WORDS", block)
    items = spark.createDataFrame([(1, words(0, 40)), (2, words(100, 20)), (3, words(30, 15)), (4, words(200, 12)),
                                   (5, words(212, 12))], "item_id long, text string")
    own = words(1000, 40)
    docs = texts([(1, f"{words(0, 40)} {own} {words(100, 20)}"),  # 60 of 100 words are hit
                  (2, f"{own} {words(25, 20)}, {words(2000, 9)}"),  # passages of two items overlap
                  (3, f"\u00e9 {own} {words(200, 24)}!"),  # passages of two items touch
                  (4, None), (None, ""), (5, own), (5, own)])
    got = remove_leaks(docs, items)
    assert got.schema == docs.schema
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted(
        [(2, f"{own} , {words(2000, 9)}"), (3, f"\u00e9 {own} !"), (4, None), (None, ""), (5, own), (5, own)], key=str)


@pytest.mark.parametrize("block", [500_000, 12])
def test_leaks_keep_rows_of_repeated_and_null_ids(spark, texts, monkeypatch, block):
    monkeypatch.setattr("cartlytics.llm.benchmark_leaks.AUTOMATON_WORDS", block)
    items = spark.createDataFrame([(1, words(0, 12)), (2, words(12, 12))], "item_id long, text string")
    docs = texts([(1, words(0, 24)), (1, words(0, 11)), (1, "a"), (None, words(12, 12)), (None, "b c")])
    same_leaks(docs, items)
    assert sorted(r.spans for r in find_leaks(docs, items).collect()) == [[], [], [[0, 11]], [[0, 12]], [[0, 24]]]
