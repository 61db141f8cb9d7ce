"""Piece encoding against a search of all cuts, and round trips."""

import os

from cartlytics.llm.pieces import PieceTrie, decode_texts, encode_and_restore, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts with odd white space, rare characters and long words.
ODD = [None, "", " ", "   a  b ", "\n\ttab", "▁mark", "é ① 梦 \U0001F600x", "a" * 3000, "the cat " * 2000, "\u0000", "x▁▁y"]


def best_score(trie, text):
    """Highest total score of any cut of one word, by trying all."""
    raw = b" " + text.encode()
    best = [0.0] + [float("-inf")] * len(raw)
    known = {p: s for p, s in zip(trie.pieces, trie.scores) if p}
    for a in range(len(raw)):
        for b in range(a + 1, min(len(raw), a + 48) + 1):
            if raw[a:b] in known:
                best[b] = max(best[b], best[a] + known[raw[a:b]])
    return best[-1]


def test_words_are_cut_into_the_best_pieces(spark, sf001):
    trie = PieceTrie.load(MODEL)
    found = {w for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(40).collect() for w in r.text.split()}
    given = {i: w for i, w in enumerate(sorted(found)) if w.isascii() and i < 2000}
    docs = spark.createDataFrame(list(given.items()), "doc_id long, text string")
    got = {r.doc_id: r.ids for r in encode_texts(docs, MODEL).collect()}
    for i, text in list(given.items())[::10]:
        assert sum(trie.scores[x] for x in got[i]) == best_score(trie, text)


def test_round_trip_of_odd_texts(texts):
    docs = texts(list(enumerate(ODD)))
    rows = {r.doc_id: r for r in encode_and_restore(docs, MODEL).collect()}
    assert len(rows) == len(ODD)
    for i, text in enumerate(ODD):
        assert rows[i].text == (text or "").replace("▁", " ")
        assert rows[i].restored == ("▁" not in (text or "")) and rows[i].n_ids == len(rows[i].ids)
    again = {r.doc_id: r.text for r in decode_texts(encode_texts(docs, MODEL), MODEL).collect()}
    assert again == {i: r.text for i, r in rows.items()}
    assert encode_and_restore(texts([]), MODEL).count() == 0


def test_every_document_is_restored(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert encode_and_restore(docs, MODEL).where("not restored").count() == 0
