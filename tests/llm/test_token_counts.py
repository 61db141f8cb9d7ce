"""Token counts against the tokenizers library."""

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlytics.llm.jobs import document_token_counts, tokenizer_file
from cartlytics.llm.token_counts import count_tokens

FILE = tokenizer_file("byte_bpe_50k.json")
# Strings at which the tokenizer's splitting rules differ; random mixtures of them are made up for the test.
PARTS = [" ", "  ", "\n", "\t", "'", "'s", "'re", "'ll", "'l", "l", "e", "r", "v", "a", "B", "1", "23", "!", "--", "é", "漢字",
         " ", "　", "🎉", "́", "<|endoftext|>", "<|", "²", "\r\n", "don't", "\x00", "\x85", "ing", "tion"]


def library_counts(rows):
    """Id, bytes and tokens of every row, nulls first."""
    encoded = Tokenizer.from_file(FILE).encode_batch([t or "" for _, t in rows], add_special_tokens=False)
    return in_order((i, len((t or "").encode()), len(e.ids)) for (i, t), e in zip(rows, encoded))


def in_order(rows):
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row))


def found_counts(counted):
    return in_order((r.doc_id, r.n_bytes, r.n_tokens) for r in counted.collect())


def test_counts_equal_the_library_on_odd_texts(texts):
    draw = random.Random(5)
    rows = [(i, "".join(draw.choices(PARTS, k=draw.randrange(14)))) for i in range(4000)]
    rows += [(4000 + i, "".join(chr(draw.randrange(0xE000, 0x110000)) for _ in range(9))) for i in range(300)]
    rows += [(None, None), (7, ""), (7, "twice"), (7, "twice")]
    assert found_counts(count_tokens(texts(rows), FILE, 1024)) == library_counts(rows)


def test_very_long_texts_and_pieces(texts):
    rows = [(1, "ab" * 60_000), (2, "'" * 5_000), (3, " " * 70_000 + "x"), (4, "word after word " * 120_000), (5, "漢字" * 4_000)]
    assert found_counts(count_tokens(texts(rows), FILE, 1024)) == library_counts(rows)


def test_every_document_is_counted(spark, sf001):
    found = document_token_counts(spark, sf001)
    rows = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()
    assert found_counts(found) == library_counts([tuple(r) for r in rows])
    assert found.where(F.col("over_limit") != (F.col("n_tokens") > 1024)).count() == 0


def test_empty_table(texts):
    assert count_tokens(texts([(1, "x")]).where("doc_id > 1"), FILE, 1024).collect() == []
