"""Encoding into and decoding from the pieces of a SentencePiece model.

Pieces lie in a double-array trie. A text's words, each with the white space
before it, are cut into the pieces of highest total log score (unigram
Viterbi); characters that no piece holds become byte pieces. Every slice's
distinct words are cut once, all of them in step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_kernels import prefix_hashes, range_hashes, spread_ranges, text_slices

MARKER = "▁"  # stands for a space inside pieces
SPACE = 32
WORDS = 8192  # words cut in step; their arrays fit the processor's cache
UNKNOWN_PENALTY = 10.0


@dataclass
class PieceTrie:
    """Pieces by id, and a double-array trie over their bytes (the marker as a space)."""
    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray  # the id of each byte's own piece
    base: np.ndarray
    check: np.ndarray
    piece_at: np.ndarray  # per trie node, the piece that ends there or -1

    @classmethod
    def load(cls, model_file: str) -> PieceTrie:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        pieces, byte_ids, words = [], np.zeros(256, np.int64), {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:-1], 16)] = i
                pieces.append(bytes([int(piece[3:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                pieces.append(b"")
            else:
                if MARKER in piece.lstrip(MARKER):
                    raise ValueError("pieces across words aren't supported")
                pieces.append(piece.replace(MARKER, " ").encode())
                words[pieces[-1]] = i
        scores = np.array([model.get_score(i) for i in range(len(pieces))])
        return cls(pieces, scores, byte_ids, *double_array(words))


def double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Child ``c`` of node ``s`` is node base[s] + c + 1 if its check is ``s``."""
    children: dict[bytes, list[int]] = {b"": []}
    for word in words:
        for i in range(len(word)):
            if word[:i + 1] not in children:
                children[word[:i + 1]] = []
                children[word[:i]].append(word[i])
    size = 3 * len(children) + 1024
    base, check, piece_at = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    free = np.ones(size, bool)
    free[0] = False
    node, first, crowded = {b"": 0}, 257, 0  # from 257 on, any byte can fill any free node
    for prefix in sorted(children, key=len):
        at = node[prefix]
        piece_at[at] = words.get(prefix, -1)
        codes = np.array(sorted(children[prefix]), np.int64) + 1
        if not len(codes):
            continue
        while not free[first]:
            first += 1
        # Only children fill the gaps that larger families leave behind.
        start = max(crowded, first - int(codes[0])) if len(codes) > 1 else first - int(codes[0])
        while True:  # the first offset at which all children find free nodes
            tries = np.arange(start, start + 16)
            fits = tries[free[tries[:, None] + codes].all(axis=1)]
            if len(fits):
                break
            start += 16
        if len(codes) > 1:
            crowded = int(fits[0])
        base[at] = fits[0]
        spots = fits[0] + codes
        free[spots], check[spots] = False, at
        for code, spot in zip(codes.tolist(), spots.tolist()):
            node[prefix + bytes([code - 1])] = spot
    return base, check, piece_at


def best_pieces(trie: PieceTrie, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each word [start, stop) of ``data`` into its best pieces.

    Returns the ids of all words in turn and each word's number of ids. Of
    equally good cuts the one whose last piece starts earliest is taken.
    """
    sizes = stops - starts
    text = data[spread_ranges(starts, sizes)]
    end = np.repeat(np.cumsum(sizes), sizes)  # one beyond the word, for each byte
    begin = end - np.repeat(sizes, sizes)
    at = np.flatnonzero((text & 0xC0) != 0x80)  # where characters begin
    width = np.diff(np.append(at, len(text)))
    node, now = np.zeros(len(at), np.int64), at
    found = []
    covered = np.zeros(len(text), bool)
    char_end = np.zeros(len(text), np.int64)
    char_end[at] = np.minimum(at + width, end[at])
    while len(at):  # all starts walk down the trie together
        spot = trie.base[node] + text[now] + 1
        on = trie.check[spot] == node
        at, node, now = at[on], spot[on], now[on] + 1
        piece = trie.piece_at[node]
        hit = piece >= 0
        found.append((at[hit], now[hit], piece[hit]))
        covered[at[hit][now[hit] == char_end[at[hit]]]] = True
        more = now < end[at]
        at, node, now = at[more], node[more], now[more]
    lone = np.flatnonzero(((text & 0xC0) != 0x80) & ~covered)
    found.append((lone, char_end[lone], np.full(len(lone), -1)))
    start, stop, piece = (np.concatenate(x) for x in zip(*found))
    unknown = trie.scores.min() - UNKNOWN_PENALTY
    score = np.where(piece >= 0, trie.scores[piece], unknown)

    # Pieces are tried in order of their place in the word, so every start's best is final.
    place = start - begin[start]
    order = np.sort((place << 32) | np.arange(len(place))) & 0xFFFFFFFF
    start, stop, piece, score = start[order], stop[order], piece[order], score[order]
    cuts = np.flatnonzero(np.diff(place[order], prepend=-1, append=-1))
    best = np.full(len(text) + 1, -np.inf)  # for the part of the word before each byte's end
    came = np.full(len(text) + 1, -1)
    first = begin[start] == start
    for a, b in zip(cuts[:-1], cuts[1:]):
        total = score[a:b] + np.where(first[a:b], 0.0, best[start[a:b]])
        better = total > best[stop[a:b]]
        best[stop[a:b][better]] = total[better]
        came[stop[a:b][better]] = np.arange(a, b)[better]

    ids = np.full(len(text), -1)
    back = np.cumsum(sizes)[sizes > 0]
    while len(back):  # all words walk back together
        used = came[back]
        ids[start[used]] = piece[used]
        raw = used[piece[used] < 0]
        spots = spread_ranges(start[raw], stop[raw] - start[raw])
        ids[spots] = trie.byte_ids[text[spots]]
        back = start[used][~first[used]]
    bounds = np.concatenate([[0], np.cumsum(ids >= 0)])[np.concatenate([[0], np.cumsum(sizes)])]
    return ids[ids >= 0], np.diff(bounds)


def encode_slice(trie: PieceTrie, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in turn and each text's number of ids; a space goes before every text."""
    filled = np.flatnonzero(np.diff(offsets))
    data = np.insert(data, offsets[filled], SPACE)
    offsets = offsets + np.searchsorted(filled, np.arange(len(offsets)))
    space = data == SPACE
    opens = space.copy()
    opens[1:] &= ~space[:-1]
    opens[offsets[filled]] = True
    starts = np.flatnonzero(opens)
    stops = np.append(starts[1:], len(data))
    _, chosen, word = np.unique(range_hashes(prefix_hashes(data), starts, stops), return_index=True, return_inverse=True)
    parts = [best_pieces(trie, data, starts[chosen[i:i + WORDS]], stops[chosen[i:i + WORDS]])
             for i in range(0, len(chosen), WORDS)] or [(np.zeros(0, int), np.zeros(0, int))]
    ids, counts = (np.concatenate(x) for x in zip(*parts))
    begins = np.cumsum(counts) - counts
    per_text = np.concatenate([[0], np.cumsum(counts[word])])[np.searchsorted(starts, offsets)]
    return ids[spread_ranges(begins[word], counts[word])], np.diff(per_text)


def encoder(trie: PieceTrie):
    """Worker function: (id, text) to (id, ids)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = pc.replace_substring(batch.column(1), MARKER, " ")
            for lo, hi, data, offsets in text_slices(plain):
                ids, counts = encode_slice(trie, data, offsets)
                ends = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.ListArray.from_arrays(ends, pa.array(ids.astype(np.int32)))],
                    ["id", "ids"])
    return run


def decoder(trie: PieceTrie):
    """Worker function: (id, ids) to (id, text)."""
    joined = np.frombuffer(b"".join(trie.pieces), np.uint8)
    sizes = np.array([len(p) for p in trie.pieces])
    begins = np.cumsum(sizes) - sizes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1).fill_null([]) if batch.column(1).null_count else batch.column(1)
            counts = ids.value_lengths().to_numpy()
            flat = ids.flatten().to_numpy()
            edges = np.concatenate([[0], np.cumsum(counts)])
            texts = []
            for lo in range(0, len(counts), 256):
                hi = min(len(counts), lo + 256)
                part = flat[edges[lo]:edges[hi]]
                data = joined[spread_ranges(begins[part], sizes[part])].tobytes()
                ends = np.concatenate([[0], np.cumsum(sizes[part])])[edges[lo:hi + 1] - edges[lo]]
                for a, b in zip(ends[:-1], ends[1:]):
                    texts.append(data[a + (data[a:a + 1] == b" "):b].decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])
    return run


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every text: one row per input row with the id column and ``ids``.

    Null and empty texts have no ids. ``model_file`` is read by the driver.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(encoder(PieceTrie.load(model_file)), f"id {kind}, ids array<int>")
            .withColumnRenamed("id", id_col))


def decode_texts(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The texts behind piece ids: the id column and ``text``; marker characters come back as spaces."""
    kind = encoded.schema[id_col].dataType.simpleString()
    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return (rows.mapInArrow(decoder(PieceTrie.load(model_file)), f"id {kind}, text string")
            .withColumnRenamed("id", id_col))


def encode_and_restore(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again in the same pass.

    Returns the id column, ``ids``, ``n_ids``, the decoded ``text`` and
    ``restored``, whether that equals the input (null as empty).
    """
    trie = PieceTrie.load(model_file)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, decode = encoder(trie), decoder(trie)
        for batch in batches:
            done = 0
            for ids in encode(iter([batch])):
                text = next(decode(iter([ids]))).column(1)
                given = batch.column(1).slice(done, len(text)).fill_null("")
                done += len(text)
                yield pa.RecordBatch.from_arrays(
                    [*ids.columns, pc.list_value_length(ids.column(1)), text, pc.equal(text, given)],
                    ["id", "ids", "n_ids", "text", "restored"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(run, f"id {kind}, ids array<int>, n_ids int, text string, restored boolean")
            .withColumnRenamed("id", id_col))
