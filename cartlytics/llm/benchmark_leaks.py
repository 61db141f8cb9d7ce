"""Benchmark passages in training text, found with a suffix automaton.

The benchmark's items become one generalised suffix automaton over word
numbers. Training words run through it and keep the length of the longest
benchmark passage that ends at each word; where that length reaches a window,
the window's words are hit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import store
from .text_kernels import byte_class, find_words, lower_ascii, prefix_hashes, range_hashes, text_slices

WINDOW_WORDS = 10
AUTOMATON_WORDS = 500_000  # item words in one automaton, which is sent to every task
COVERAGE_LIMIT = 0.5  # share of hit words above which a text goes as a whole
HITS = "n_words long, spans array<array<long>>, byte_spans array<array<long>>, items array<string>"
PAIRS = pa.list_(pa.list_(pa.int64()))

WORD_BYTES = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)) | byte_class((0x41, 0x5A))


@dataclass
class Automaton:
    """Generalised suffix automaton of word sequences, with the items of each window."""
    window: int
    steps: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    items: dict[int, set] = field(default_factory=dict)  # state and length of a window to its items
    vocabulary: np.ndarray | None = None
    pairs: np.ndarray | None = None
    shortest: int = 0

    def extend(self, last: int, word: int) -> int:
        """Append ``word`` after state ``last``; returns the state of the longer sequence."""
        known = self.steps[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        split = self._split(last, word, known) if known is not None else None
        if split is not None:
            return split
        new = self._state({}, self.length[last] + 1, 0)
        at = last
        while at != -1 and word not in self.steps[at]:
            self.steps[at][word] = new
            at = self.link[at]
        if at != -1:
            after = self.steps[at][word]
            self.link[new] = after if self.length[after] == self.length[at] + 1 else self._split(at, word, after)
        return new

    def _state(self, steps: dict[int, int], length: int, link: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.steps) - 1

    def _split(self, at: int, word: int, old: int) -> int:
        """Part the sequences of ``old`` that are no longer than those through ``at``."""
        new = self._state(dict(self.steps[old]), self.length[at] + 1, self.link[old])
        self.link[old] = new
        while at != -1 and self.steps[at].get(word) == old:
            self.steps[at][word] = new
            at = self.link[at]
        return new

    def lengths(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """State and length of the longest benchmark passage ending at each word."""
        at = size = 0
        for word in words:
            while at and word not in self.steps[at]:
                at = self.link[at]
                size = self.length[at]
            if word in self.steps[at]:
                at = self.steps[at][word]
                size += 1
            yield at, size

    def holding(self, at: int, size: int) -> int:
        """The state that holds the last ``size`` words of the passage at ``at``."""
        while self.length[self.link[at]] >= size:
            at = self.link[at]
        return at


def build_automaton(items: list[tuple[object, np.ndarray]], window: int) -> Automaton:
    """Automaton of the items' word hashes; items shorter than ``window`` are one window each."""
    built = Automaton(window)
    built.vocabulary = np.unique(np.concatenate([w for _, w in items]))
    numbered = [(item, np.searchsorted(built.vocabulary, w)) for item, w in items]
    pairs = [w[:-1] * len(built.vocabulary) + w[1:] for _, w in numbered]
    built.pairs = np.unique(np.concatenate(pairs))
    built.shortest = min(window, min(len(w) for _, w in numbered))
    for _, words in numbered:
        at = 0
        for word in words.tolist():
            at = built.extend(at, word)
    for item, words in numbered:
        size = min(window, len(words))
        for i, (at, length) in enumerate(built.lengths(words.tolist())):
            if i + 1 >= size:
                built.items.setdefault((built.holding(at, size), size), set()).add(item)
    return built


def passage_stretches(built: Automaton, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Word numbers, and the word ranges that can hold passages.

    ``words`` are the hashes of several texts, whose first words ``first``
    tells. Within a passage, neighbouring words are neighbours in some item.
    """
    few = np.zeros(1 << 16, bool)
    few[built.vocabulary >> np.uint64(48)] = True
    number = np.full(len(words), -1)
    likely = np.flatnonzero(few[words >> np.uint64(48)])
    place = np.minimum(np.searchsorted(built.vocabulary, words[likely]), len(built.vocabulary) - 1)
    number[likely] = np.where(built.vocabulary[place] == words[likely], place, -1)

    joined = np.zeros(len(words) + 1, bool)  # whether a word continues its predecessor's passage
    joined[1:-1] = (number[:-1] >= 0) & (number[1:] >= 0)
    joined[first] = False
    after = np.flatnonzero(joined)
    if len(after) and len(built.pairs):
        both = number[after - 1] * len(built.vocabulary) + number[after]
        place = np.minimum(np.searchsorted(built.pairs, both), len(built.pairs) - 1)
        joined[after] = built.pairs[place] == both
    else:
        joined[after] = False
    opens = np.flatnonzero((number >= 0) & ~joined[:-1])
    closes = np.flatnonzero((number >= 0) & ~joined[1:]) + 1
    long = closes - opens >= built.shortest
    return number, list(zip(opens[long].tolist(), closes[long].tolist()))


def leaked_words(built: Automaton, words: np.ndarray, first: np.ndarray) -> dict[int, tuple[list[tuple[int, int]], set]]:
    """For each text with hits, the hit word ranges and the items whose windows occur."""
    number, stretches = passage_stretches(built, words, first)
    sizes = sorted({size for _, size in built.items})
    hits: dict[int, tuple[list, set]] = {}
    for a, b in stretches:
        text = int(np.searchsorted(first, a, side="right")) - 1
        for i, (at, length) in enumerate(built.lengths(number[a:b].tolist()), a + 1 - int(first[text])):
            for size in sizes:
                if size > length:
                    break
                items = built.items.get((built.holding(at, size), size))
                if items:
                    spans, found = hits.setdefault(text, ([], set()))
                    found |= items
                    spans.append((i - size, i))
    return {text: (merged(spans), found) for text, (spans, found) in hits.items()}


def merged(spans: Iterable[Iterable[int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(tuple(s) for s in spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes of lower-cased words, their byte ranges and each text's first word."""
    data = lower_ascii(data)
    starts, stops, first = find_words(data, offsets, WORD_BYTES)
    return range_hashes(prefix_hashes(data), starts, stops), starts, stops, first


def scan_with(built: Automaton):
    """Worker function: (row, text) to n_words, hit word ranges, their bytes and item ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                hashes, starts, stops, first = word_hashes(data, offsets)
                spans, parts, items = ([[] for _ in range(hi - lo)] for _ in range(3))
                for i, (hit, found) in leaked_words(built, hashes, first).items():
                    a = first[i]
                    spans[i] = [list(s) for s in hit]
                    parts[i] = [[int(starts[a + s] - offsets[i]), int(stops[a + e - 1] - offsets[i])] for s, e in hit]
                    items[i] = sorted(found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(np.diff(first)), pa.array(spans, PAIRS),
                     pa.array(parts, PAIRS), pa.array(items, pa.list_(pa.string()))],
                    ["row", "n_words", "spans", "byte_spans", "items"])
    return run


def item_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str, np.ndarray]]]:
    """The items' word hashes, in blocks of about ``AUTOMATON_WORDS`` words."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                hashes, _, _, first = word_hashes(data, offsets)
                words = [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(words, pa.binary())],
                                                 ["item", "words"])

    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    block: list[tuple[str, np.ndarray]] = []
    total = 0
    for row in items.where("item is not null").mapInArrow(hashed, "item string, words binary").toLocalIterator():
        words = np.frombuffer(row["words"], np.uint64)
        if len(words):
            block.append((row["item"], words))
            total += len(words)
        if total >= AUTOMATON_WORDS:
            yield block
            block, total = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark windows of ``window`` words in every text.

    Items with fewer words, but not none, are one window. The benchmark is
    read in blocks of bounded size; each block's automaton goes to all tasks
    and texts are scanned once per block. Returns one row per input row: the
    id, ``n_words``, ``spans`` (hit word ranges), ``byte_spans`` and ``items``
    (ids as text, sorted). Null texts have no words; items without an id are
    skipped; repeated items count once.
    """
    texts = docs.select(F.col(id_col).alias("row"), F.col(text_col).alias("text"))
    blocks, several = peek(item_blocks(benchmark, item_col, item_text_col))
    if several:
        rows = numbered(texts.withColumnRenamed("row", "id"))
        found = rows.select("row", "doc.id").join(joined_scans(rows, "text", blocks, window), "row").drop("row")
    else:
        found = scan(texts, next(blocks, None), window).withColumnRenamed("row", "id")
    return found.withColumnRenamed("id", id_col)


def peek(blocks: Iterator) -> tuple[Iterator, bool]:
    """The same blocks, and whether there are several."""
    first = list(islice(blocks, 2))
    return chain(first, blocks), len(first) > 1


def numbered(docs: DataFrame) -> DataFrame:
    """Stored rows as ``doc``, each with a number of its own that every scan finds again."""
    return store(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "leak-rows")


def scan(texts: DataFrame, block: list[tuple[str, np.ndarray]] | None, window: int) -> DataFrame:
    """Hits of one block's items, or of none, in every ``text``; ``row`` stays as it is."""
    built = build_automaton(block or [("", np.zeros(1, np.uint64))], window)
    if not block:
        built.items.clear()
    return texts.mapInArrow(scan_with(built), f"row {texts.schema['row'].dataType.simpleString()}, {HITS}")


def joined_scans(rows: DataFrame, text_col: str, blocks: Iterator, window: int) -> DataFrame:
    """Hits of all blocks in the same texts of ``numbered`` rows, as if one automaton had found them."""
    texts = rows.select("row", F.col("doc")[text_col].alias("text"))
    found = store(reduce(DataFrame.union, (scan(texts, block, window) for block in blocks)), "leak-scans")
    together = found.groupBy("row").agg(
        F.first("n_words").alias("n_words"), F.flatten(F.collect_list(F.arrays_zip("spans", "byte_spans"))).alias("both"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return together.select("row", "n_words", "both.spans", "both.byte_spans", "items").mapInArrow(join_hits, f"row long, {HITS}")


def join_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge word ranges that overlap or touch, and their byte ranges with them."""
    for batch in batches:
        spans, parts = [], []
        for words, places in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            begins, ends = ({w[side]: p[side] for w, p in zip(words, places)} for side in (0, 1))
            spans.append([list(s) for s in merged(words)])
            parts.append([[begins[a], ends[b]] for a, b in spans[-1]])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(spans, PAIRS), pa.array(parts, PAIRS), batch.column(4)],
            ["row", "n_words", "spans", "byte_spans", "items"])


def leak_summary(leaks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts of hit words and items for each text, with a digest of the item ids."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = [sum(b - a for a, b in merged(s)) for s in batch.column(2).to_pylist()]
            items = batch.column(3).to_pylist()
            digests = [hashlib.sha256(",".join(x).encode()).hexdigest() for x in items]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(hit, pa.int64()),
                 pa.array([len(x) for x in items], pa.int64()), pa.array(digests, pa.string()),
                 pa.array([h > 0 for h in hit], pa.bool_())],
                ["id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    kind = leaks.schema[id_col].dataType.simpleString()
    return leaks.select(id_col, "n_words", "spans", "items").mapInArrow(
        counts, f"id {kind}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
    ).withColumnRenamed("id", id_col)


def cut_hits(column: int, limit: float):
    """Worker function: (row, n_words, spans, byte_spans) to the row's columns, with hits cut from the text.

    Texts hit beyond ``limit`` go.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0)
            columns, kept = docs.flatten(), np.ones(len(batch), bool)
            texts = columns[column].to_pylist()
            hit = pc.list_value_length(batch.column(3)).fill_null(0).to_numpy(zero_copy_only=False)
            for i in np.flatnonzero(hit).tolist():
                spans, raw = batch.column(2)[i].as_py(), texts[i].encode()
                kept[i] = sum(b - a for a, b in spans) <= limit * batch.column(1)[i].as_py()
                edges = [0, *(x for part in batch.column(3)[i].as_py() for x in part), len(raw)]
                texts[i] = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
            columns[column] = pa.array(texts, columns[column].type)
            names = [docs.type.field(i).name for i in range(docs.type.num_fields)]
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(kept))
    return run


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, limit: float = COVERAGE_LIMIT,
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Cut benchmark passages of at least ``window`` words out of every text.

    Texts with more than ``limit`` of their words in such passages are dropped.
    All passages are found in the text as it came, however many blocks the
    benchmark has. All columns stay as they are but for the text.
    """
    blocks, several = peek(item_blocks(benchmark, item_col, item_text_col))
    if several:
        rows = numbered(docs)
        found = rows.join(joined_scans(rows, text_col, blocks, window), "row").select("doc", "n_words", "spans", "byte_spans")
    else:
        found = scan(docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text")), next(blocks, None),
                     window).drop("items")
    return found.mapInArrow(cut_hits(docs.columns.index(text_col), limit), docs.schema)
