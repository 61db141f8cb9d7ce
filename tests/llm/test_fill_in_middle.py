"""Fill-in-middle examples against plain slicing, and back to the text."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cartlytics.llm import fill_in_middle as module
from cartlytics.llm.fill_in_middle import fill_in_middle, original_text


def expected(doc_id, text):
    """The example by its definition, with Python slices."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    a, b = sorted((one % (n + 1), two % (n + 1)))
    if not text or any(m in text for m in module.MARKERS) or three % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    if four % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_examples_follow_their_definition(texts):
    draw = random.Random(3)
    # Random text around line ends, wide characters and parts of markers, made up for the test.
    parts = ["a", "\n", "\r\n", "é", "漢", "🎉", "́", "<", "<P", "S>", "<S>", ">", " ", "\x00"]
    rows = [(i, "".join(draw.choices(parts, k=draw.randrange(12)))) for i in range(600)]
    rows += [(None, "no id"), (None, None), (601, ""), (602, "same"), (602, "same"), (603, "long \n" * 30_000)]
    made = fill_in_middle(texts(rows))
    assert made.columns == ["doc_id", "n_units", "form", "prefix_units", "middle_units", "output"]
    assert rows_of(made) == sorted((expected(*r) for r in rows), key=str)
    assert {r.form for r in made.select("form").distinct().collect()} == {"plain", "psm", "spm"}
    back = made.select("doc_id", original_text("output", "form"))
    assert rows_of(back) == sorted(((i, t or "") for i, t in rows), key=str)


def test_texts_beyond_one_match_give_the_same_examples(monkeypatch):
    whole = module.unit_cuts(".")
    monkeypatch.setattr(module, "RUN", 7)
    parts = module.unit_cuts(".")
    for n in (8, 13, 14, 15, 60):
        text = "".join(chr(97 + i % 26) for i in range(n))
        for one in range(0, 3 * n, 5):
            assert parts(text, one, 2 * one + 1) == whole(text, one, 2 * one + 1)


def test_other_units_keep_words_whole(texts):
    rows = [(i, "first line\nsecond line\n\nlast line") for i in range(40)]
    made = fill_in_middle(texts(rows), unit=r"[^\n]*\n|[^\n]+", plain_percent=0).collect()
    assert {r.n_units for r in made} == {4}
    for row in made:
        pieces = [p for m in module.MARKERS for p in row.output.split(m)[1:2]]
        assert all(p.split("<")[0] in "first line\nsecond line\n\nlast line" for p in pieces)
    with pytest.raises(Exception, match="consist of units"):
        fill_in_middle(texts([(1, "ab1")]), unit="[a-z]").collect()


def test_shares_of_forms_and_empty_table(texts):
    made = fill_in_middle(texts([(i, "some text") for i in range(4000)]), seed="other")
    share = {r.form: r["count"] / 4000 for r in made.groupBy("form").count().collect()}
    assert abs(share["plain"] - 0.1) < 0.02 and abs(share["spm"] - 0.18) < 0.02
    assert fill_in_middle(texts([(1, "x")]).where(F.lit(False))).collect() == []
