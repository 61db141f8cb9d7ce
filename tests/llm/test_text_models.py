"""Near copies, languages, toxicity and the pipeline on small tables."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartlytics.llm import jobs
from cartlytics.llm.languages import identify_languages
from cartlytics.llm.near_duplicates import bands_for, link_near_duplicates
from cartlytics.llm.toxicity import score_toxicity

from .conftest import words


def plain_groups(docs, percent):
    sets = {}
    for i, text in docs:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(i for i in sets if sets[i])
    for i in ids:
        for j in ids:
            small, large = sorted((len(sets[i]), len(sets[j])))
            if i < j and 100 * small >= percent * large and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), top(i), top(i) == i) for i in sets}


def same_groups(table, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in link_near_duplicates(table, percent=percent).collect()}
    assert got == plain_groups([(r.doc_id, r.text) for r in table.select("doc_id", "text").collect()], percent)


@pytest.mark.parametrize("percent", [80, 85])
def test_near_copies_match_all_pairs(spark, odd, percent):
    same_groups(spark.read.parquet(f"{odd}/documents.parquet"), percent)


def test_near_copies_link_from_four_fifths(spark, texts):
    # Of 200 shingles each, neighbours share 180 (82 %) and 176 (79 %).
    docs = texts([(1, words(0, 204)), (2, words(20, 204)), (3, words(1000, 204)), (4, words(1024, 204))])
    assert {r.doc_id: r.component_id for r in link_near_duplicates(docs).collect()} == {1: 1, 2: 1, 3: 3, 4: 4}
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


@pytest.mark.parametrize("percent", [50, 80, 85, 95, 100])
def test_bands_miss_few_pairs_at_the_threshold(percent):
    bands, size = bands_for(percent)
    assert (1 - (percent / 100) ** size) ** bands < 1 / 140_000


def test_near_copies_of_odd_texts_and_chains(texts, monkeypatch):
    monkeypatch.setattr("cartlytics.llm.near_duplicates.FAMILY_DOCS", 4)  # compares families in blocks
    chain = [(100 + i, words(i * 8, 200)) for i in range(12)]  # neighbours are near copies, ends aren't
    same_groups(texts([(1, None), (2, ""), (3, " \t"), (4, "a b"), (5, "A  b"), (6, "a b c"), (7, words(0, 20_000)),
                       (8, words(1, 20_000))] + chain + [(200 + i, "same text of six small words") for i in range(30)]), 85)
    assert link_near_duplicates(texts([])).count() == 0


def test_languages_of_held_out_documents(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    held_out = [r for r in jobs.document_languages(spark, sf001).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held_out) >= 0.98 * len(held_out) > 100


def test_languages_of_odd_texts(texts):
    docs = texts([(1, None), (2, ""), (3, "12 — 3"), (4, "the " * 9), (5, "x"), (6, "梦 é"), (7, "the and " * 50_000)])
    named = docs.withColumn("lang", F.when(F.col("doc_id") == 7, "en"))
    got = {r.doc_id: r for r in identify_languages(named, F.lit(False)).collect()}
    assert [got[i].lang_pred for i in range(1, 8)] == ["und"] * 3 + ["en"] * 4
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in identify_languages(docs, F.lit(True)).collect()} == {"und"}
    assert identify_languages(texts([]), F.lit(False)).count() == 0


def test_toxicity_of_held_out_texts(texts, spark):
    # Made-up words: "zlorpy" and words that begin with "vrank" mark toxic texts.
    docs = [(i, words(i % 47, 30) + (f" zlorpy vrank{i}" if i % 5 == 0 else "")) for i in range(400)]
    odd = [(1000, None), (1001, ""), (1002, "vrankxyz"), (1003, words(0, 5000)), (1004, "ZLORPY")]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(301, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(texts(docs + odd), labels).collect()}
    assert all(got[i].predicted == (i % 5 == 0) for i in range(400))
    assert [got[i].predicted for i in range(1000, 1005)] == [0, 0, 1, 0, 1]
    assert all(int(x) % 5 == 0 for x in got[1002].examples) and got[1002].examples
    assert {r.score for r in score_toxicity(texts(odd), labels.limit(0)).collect()} == {0.0}
    assert score_toxicity(texts([]), labels).count() == 0


def test_pipeline_drops_and_cuts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
    done = corpus_pipeline.encode(spark, docs, sf001)
    assert 600 < done.count() < 950 and done.where("not restored").count() == 0
