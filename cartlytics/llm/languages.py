"""Language identification by rank-order n-gram profiles.

A profile lists a language's, or a text's, most frequent n-grams of one to
three bytes, within words and at their edges, by rank. A text belongs to the
language whose profile is nearest by out-of-place distance: how far each of
the text's n-grams lies from its place in the language's profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text_kernels import byte_class, lower_ascii, text_slices

PROFILE = 300
TEXTS = 256  # texts a slice, so that text number and n-gram share 32 bits
UNKNOWN = "und"

ASCII_LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A))
LETTERS = ASCII_LETTERS | byte_class((0x80, 0xFF))


def counted_ngrams(data: np.ndarray, offsets: np.ndarray, owner_of: np.ndarray) -> tuple[np.ndarray, ...]:
    """Owner, n-gram and count, ordered by owner. ``owner_of`` numbers the texts below 256."""
    letters = np.where(LETTERS[data], lower_ascii(data), np.uint8(32)).astype(np.uint32)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint16), np.diff(offsets))
    owner = owner_of.astype(np.uint32)[text] << np.uint32(24)
    space = letters == 32
    pair = (letters[:-1] << np.uint32(8)) | letters[1:]
    same = text[1:] == text[:-1]
    keys = [(owner | letters)[~space], (owner[1:] | pair)[same & ~(space[1:] & space[:-1])]]
    if len(letters) > 2:
        keys.append((owner[2:] | (pair[:-1] << np.uint32(8)) | letters[2:])[(text[2:] == text[:-2]) & ~space[1:-1]])
    keys = np.sort(np.concatenate(keys))
    edge = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    found = keys[edge]
    return found >> np.uint32(24), found & np.uint32(0xFFFFFF), np.diff(np.append(edge, len(keys)))


def language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, lang) to (lang, ngram, n), summed within each batch."""
    for batch in batches:
        sums: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for lo, hi, data, offsets in text_slices(batch.column(0), texts=TEXTS):
            names = batch.column(1).slice(lo, hi - lo).dictionary_encode()
            owner, ngram, n = counted_ngrams(data, offsets, names.indices.to_numpy())
            for i, name in enumerate(names.dictionary.to_pylist()):
                a, b = np.searchsorted(owner, [i, i + 1])
                sums.setdefault(name, []).append((ngram[a:b], n[a:b]))
        for name, parts in sums.items():
            ngram, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            n = np.bincount(place, np.concatenate([p[1] for p in parts]), len(ngram)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(ngram), pa.string()), pa.array(ngram.astype(np.int32)), pa.array(n)],
                ["lang", "ngram", "n"])


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Each language's n-grams by rank, from all rows that name a language."""
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = (known.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
              .mapInArrow(language_counts, "lang string, ngram int, n long")
              .groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= PROFILE).collect()
    profiles: dict[str, np.ndarray] = {}
    for row in sorted(top, key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["ngram"])
    return {lang: np.array(ngrams) for lang, ngrams in profiles.items()}


def has_letter(text: str | None) -> bool:
    return text is not None and any(c.isalpha() for c in text)


def nearest_profile(profiles: dict[str, np.ndarray]):
    """Worker function: adds lang_pred and score to (id, held_out, text)."""
    names = sorted(profiles)
    ngrams = np.unique(np.concatenate([profiles[x] for x in names])) if names else np.zeros(0, np.int64)
    ranks = np.full((len(names), len(ngrams) + 1), -1)
    for row, name in zip(ranks, names):
        row[np.searchsorted(ngrams, profiles[name])] = np.arange(len(profiles[name]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(2), texts=TEXTS):
                n = hi - lo
                owner, ngram, count = counted_ngrams(data, offsets, np.arange(n))
                most = np.uint64(count.max(initial=0))
                order = np.sort((owner.astype(np.uint64) << np.uint64(56)) | ((most - count.astype(np.uint64)) << np.uint64(24))
                                | ngram)
                owner = (order >> np.uint64(56)).astype(np.int64)
                ngram = (order & np.uint64(0xFFFFFF)).astype(np.int64)
                rank = np.arange(len(owner)) - np.searchsorted(owner, np.arange(n))[owner]
                top = rank < PROFILE
                owner, ngram, rank = owner[top], ngram[top], rank[top]
                place = np.searchsorted(ngrams, ngram)
                if len(ngrams):
                    place[ngrams[np.minimum(place, len(ngrams) - 1)] != ngram] = len(ngrams)
                size = np.maximum(np.bincount(owner, minlength=n), 1)
                far = np.ones((max(1, len(names)), n))
                for i, known in enumerate(ranks):
                    off = np.where(known[place] < 0, PROFILE, np.abs(known[place] - rank))
                    far[i] = np.bincount(owner, off, n) / (PROFILE * size)
                best = far.argmin(axis=0)
                plain = np.concatenate([[0], np.cumsum(ASCII_LETTERS[data])])[offsets]
                column = batch.column(2).slice(lo, n)
                sure = np.diff(plain) > 0
                known = [bool(names) and (bool(s) or has_letter(column[i].as_py())) for i, s in enumerate(sure)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, n), batch.column(1).slice(lo, n),
                     pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                     pa.array(np.where(known, 1 - far[best, np.arange(n)], 0.0))],
                    ["id", "held_out", "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """Predict every text's language from the rows that aren't ``held_out``.

    Returns one row per input row: the id, ``held_out``, ``lang_pred`` and
    ``score``, the closeness to the chosen profile (1: same order). Texts that
    are null or hold no letter, and all texts if no row names a language, get
    'und' and 0. Equally near languages go to the first by name.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    profiles = learn_profiles(docs.where(~held_out), text_col, lang_col)
    rows = docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    return rows.mapInArrow(nearest_profile(profiles), f"id {kind}, held_out boolean, lang_pred string, score double"
                           ).withColumnRenamed("id", id_col)
