"""Toxicity of texts from their nearest labelled examples.

Terms are words and word beginnings, each at up to four levels: found at all,
twice, four or eight times. Those whose share of toxic examples stands out
from chance form the vocabulary; texts become TF-IDF vectors over
it. A block-max inverted index of the labelled examples finds each text's
nearest ones by exact cosine, and their distance-weighted votes give the
score, with the examples as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import store
from .text_kernels import byte_class, find_words, lower_ascii, prefix_hashes, range_hashes, spread_ranges, text_slices

EXAMPLES = 4000  # labelled examples of each label, the most that are learned from
TERMS = 4096  # size of the vocabulary, the most telling terms first
BEGINNINGS = (4, 5, 6)  # bytes of a word that count as terms of their own
NEIGHBOURS = 15
BLOCK = 64  # examples in a block of the index
LEAST_TEXTS = 4
LIFT = 3.0  # how many times as common a term must be among toxic examples
LEVELS = 4
LEVEL_BITS = np.uint64(LEVELS - 1)  # a term's level lies in the lowest bits of its hash

WORD_BYTES = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def text_terms(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text numbers and term hashes: first all whole words, then all beginnings of each length."""
    data = lower_ascii(data)
    starts, stops, first = find_words(data, offsets, WORD_BYTES)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    prefix = prefix_hashes(data)
    yield owner, range_hashes(prefix, starts, stops)
    for size in BEGINNINGS:
        longer = stops - starts > size
        yield owner[longer], range_hashes(prefix, starts[longer], starts[longer] + size)


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(toxic, text) to (term, toxic texts, clean texts), summed within each slice."""
    for batch in batches:
        for lo, hi, data, offsets in text_slices(batch.column(1)):
            toxic = batch.column(0).slice(lo, hi - lo).to_numpy(zero_copy_only=False).astype(bool)
            parts = list(text_terms(data, offsets))
            term, place = np.unique(np.concatenate([t for _, t in parts]), return_inverse=True)
            once, times = np.unique(place * (hi - lo) + np.concatenate([o for o, _ in parts]), return_counts=True)
            place, bad = once // (hi - lo), toxic[once % (hi - lo)]
            for level in range(LEVELS):
                often = times >= 1 << level
                sums = [np.bincount(place[often & side], minlength=len(term)) for side in (bad, ~bad)]
                seen = np.flatnonzero(sums[0] + sums[1])
                keys = (term[seen] & ~LEVEL_BITS) | np.uint64(level)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(sums[0][seen]), pa.array(sums[1][seen])],
                    ["term", "toxic", "clean"])


def telling_terms(examples: DataFrame, n_toxic: int, n_clean: int) -> np.ndarray:
    """Hashes of terms that toxic examples hold far more often than chance explains.

    The bar for the likelihood ratio rises with the number of terms tried. The
    least lift keeps out everyday words, which longer texts merely hold more of.
    """
    counts = store(examples.select("toxic", "text").mapInArrow(term_counts, "term long, toxic long, clean long")
                   .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                   .where(F.col("toxic") >= LEAST_TEXTS), "toxicity-terms")
    total = n_toxic + n_clean
    a, b = F.col("toxic").cast("double"), F.col("clean").cast("double")

    def part(seen: Column, of: int) -> Column:
        expected = (a + b) * of / total
        missing, left = F.lit(float(of)) - seen, F.lit(float(of)) - expected
        return (F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
                + F.when(missing > 0, missing * F.log(missing / left)).otherwise(0.0))

    ratio = 2 * (part(a, n_toxic) + part(b, n_clean))
    tried = counts.count()
    chosen = (counts.where(a / n_toxic >= LIFT * b / max(1, n_clean)).select("term", ratio.alias("ratio"))
              .where(F.col("ratio") > 2 * float(np.log(max(2, tried)))).orderBy(F.desc("ratio"), "term").limit(TERMS))
    return np.sort(np.array([r["term"] for r in chosen.collect()], np.int64).view(np.uint64))


def term_vectors(vocabulary: np.ndarray):
    """Worker function: (id, text) to (id, terms, counts) over the vocabulary."""
    words = np.unique(vocabulary & ~LEVEL_BITS)
    levels = np.full((len(words), LEVELS), -1)  # place in the vocabulary of each word's levels
    levels[np.searchsorted(words, vocabulary & ~LEVEL_BITS), (vocabulary & LEVEL_BITS).astype(int)] = np.arange(len(vocabulary))
    likely = np.zeros(1 << 18, bool)
    likely[words >> np.uint64(46)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                hits = [np.zeros(0, np.int64)]
                for owner, term in text_terms(data, offsets) if len(words) else ():
                    maybe = np.flatnonzero(likely[term >> np.uint64(46)])
                    found = term[maybe] & ~LEVEL_BITS
                    place = np.minimum(np.searchsorted(words, found), len(words) - 1)
                    hit = words[place] == found
                    hits.append(owner[maybe[hit]] * TERMS + place[hit])
                found, times = np.unique(np.concatenate(hits), return_counts=True)
                keys, counts = [], []
                for level in range(LEVELS):
                    place = levels[found % TERMS, level]
                    fit = (place >= 0) & (times >= 1 << level)
                    keys.append(found[fit] // TERMS * TERMS + place[fit])
                    counts.append(times[fit])
                keys, counts = np.concatenate(keys), np.concatenate(counts)
                order = np.argsort(keys)
                keys, counts = keys[order], counts[order]
                ends = pa.array(np.searchsorted(keys, np.arange(hi - lo + 1) * TERMS).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo),
                     pa.ListArray.from_arrays(ends, pa.array((keys % TERMS).astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))], ["id", "terms", "counts"])
    return run


@dataclass
class ExampleIndex:
    """Inverted lists of the examples' unit vectors, with each block's largest weight per term."""
    rows: np.ndarray  # the examples that hold each term, term by term
    weights: np.ndarray
    edges: np.ndarray  # where each block begins in each term's list
    largest: np.ndarray  # per term and block

    @classmethod
    def build(cls, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int) -> ExampleIndex:
        term = np.concatenate([t for t, _ in vectors] or [np.zeros(0, int)])
        row = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        weight = np.concatenate([w for _, w in vectors] or [np.zeros(0)])
        order = np.lexsort((row, term))
        blocks = len(vectors) // BLOCK + 1
        largest = np.zeros((terms, blocks))
        np.maximum.at(largest, (term, row // BLOCK), weight)
        starts = np.arange(terms)[:, None] * (blocks * BLOCK) + np.arange(blocks + 1) * BLOCK
        return cls(row[order], weight[order], np.searchsorted((term * (blocks * BLOCK) + row)[order], starts), largest)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of highest positive cosine, exactly.

        Blocks are read from the highest possible score down until none left
        can beat the kth best.
        """
        bound = weights @ self.largest[terms]
        best, scores = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(best) == k and bound[block] <= scores[-1] + 1e-12:
                break
            starts = self.edges[terms, block]
            sizes = self.edges[terms, block + 1] - starts
            at = spread_ranges(starts, sizes)
            total = np.bincount(self.rows[at] - block * BLOCK, self.weights[at] * np.repeat(weights, sizes), BLOCK)
            hit = np.flatnonzero(total > 0)
            best, scores = np.concatenate([best, hit + block * BLOCK]), np.concatenate([scores, total[hit]])
            order = np.lexsort((best, -np.round(scores, 12)))[:k]
            best, scores = best[order], scores[order]
        return best, scores


def unit_vector(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[terms]
    return weights / np.sqrt((weights ** 2).sum())


def vote(index: ExampleIndex, idf: np.ndarray, labels: np.ndarray, names: list, weight: np.ndarray, silent: float, rate: float):
    """Worker function: (id, terms, counts) to a score with its nearest examples.

    ``weight`` makes up for labels being sampled at different rates; texts
    without any term get ``silent``, the toxic share among such examples.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, near, similar = [], [], []
            for terms, counts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if not terms:
                    scores.append(silent)
                    near.append([])
                    similar.append([])
                    continue
                at = np.array(terms)
                found, cosine = index.nearest(at, unit_vector(at, np.array(counts), idf), NEIGHBOURS)
                votes = weight[labels[found]] / (1.05 - np.minimum(cosine, 1))
                scores.append(float((votes @ labels[found] + rate) / (votes.sum() + 1)))
                near.append([names[i] for i in found])
                similar.append(cosine.tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(near, pa.list_(pa.string())),
                 pa.array(similar, pa.list_(pa.float64()))], ["id", "score", "examples", "similarities"])
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> DataFrame:
    """Score every text by the labelled texts most like it.

    ``labels`` has the ids and 0/1 labels to learn from; at most ``EXAMPLES``
    of each label, spread by a hash of the id, are used. Inverse document
    frequencies count all of ``docs``. Returns one row per input row: the id,
    ``score`` (0 to 1), ``predicted`` (1 from 0.5 up), and the ids and cosines
    of the nearest ``examples``. Null and empty texts score like examples
    without any telling term, and all texts score 0 if nothing is labelled.
    Ids are unique; null labels and ids are not learned from.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    known = labels.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic"))
    totals = known.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    sample = known.limit(0)
    for label in (0, 1):
        sample = sample.union(known.where(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(EXAMPLES))
    sample = store(sample, "toxicity-sample")  # at most 2 * EXAMPLES small rows
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    used = [min(n, EXAMPLES) for n in totals]
    vocabulary = telling_terms(texts.join(F.broadcast(sample), "id"), used[1], used[0]) if min(totals) else np.zeros(0, np.uint64)

    vectors = store(texts.mapInArrow(term_vectors(vocabulary), f"id {kind}, terms array<int>, counts array<int>"),
                    "toxicity-vectors")
    seen = {r["term"]: r["n"] for r in vectors.select(F.explode("terms").alias("term")).groupBy("term")
            .agg(F.count("*").alias("n")).collect()}
    rows = vectors.count()
    idf = np.array([np.log((1 + rows) / (1 + seen.get(i, 0))) + 1 for i in range(max(1, len(vocabulary)))])
    examples = sorted(vectors.join(F.broadcast(sample), "id").select(F.col("id").cast("string").alias("id"), "terms", "counts", "toxic")
                      .collect(), key=lambda r: r["id"])
    weight = np.array([n / max(1, u) for n, u in zip(totals, used)])
    quiet = weight * [sum(r["toxic"] == y and not r["terms"] for r in examples) for y in (0, 1)]
    held = [r for r in examples if r["terms"]]
    index = ExampleIndex.build([(np.array(r["terms"]), unit_vector(np.array(r["terms"]), np.array(r["counts"]), idf))
                                for r in held], len(idf))
    scores = vectors.mapInArrow(
        vote(index, idf, np.array([r["toxic"] for r in held], int), [r["id"] for r in held], weight,
             float(quiet[1] / max(1.0, quiet.sum())), totals[1] / max(1, sum(totals))),
        f"id {kind}, score double, examples array<string>, similarities array<double>")
    return scores.select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "examples", "similarities")
