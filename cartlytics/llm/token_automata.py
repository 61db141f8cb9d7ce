"""Finite-state counting of the tokens that a byte-level BPE tokenizer gives.

Two deterministic transducers do the tokenizer's work without making tokens.
The first reads characters and marks where the pieces begin that the tokenizer
encodes one by one. What a stretch of characters does to its states is a map
from states to states; there are few such maps, so each has a number, and one
table composes them. The second reads a piece's bytes. Each of its transitions
notes by how much the byte changes the number of tokens.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np

# What a character is to the splitter. Letters that can follow an apostrophe in 's, 't, 'm, 'd, 're, 've and 'll
# have kinds of their own. A text's first character has its kind plus KINDS.
OTHER, LETTER, STMD, RV, L, E, NUMBER, SPACE, WHITE, QUOTE = range(10)
KINDS = 10
LETTERS = (LETTER, STMD, RV, L, E)

# What the splitter remembers: the run it is in, or an ending that may still turn out to be one.
(IN_OTHERS, IN_LETTERS, IN_NUMBERS, ONE_SPACE, ONE_WHITE, LAST_SPACE, LAST_WHITE, AFTER_QUOTE, QUOTE_RV, QUOTE_L,
 ENDED) = range(11)
STATES = 11
HERE, BEFORE = 1, 2  # a piece begins at this character, at the one before it

CHUNK = 256  # characters whose map is found one after the other
IN_STEP = 512  # bytes of a piece that are read in step with those of other pieces
REMEMBERED = 1 << 18  # counting states that a worker keeps


def split_step(state: int, kind: int) -> tuple[int, int]:
    """The splitter's next state and where pieces begin.

    White space stays together up to its last character, which is a piece of
    its own or, if it is a space, opens the next piece.
    """
    opened = {OTHER: IN_OTHERS, NUMBER: IN_NUMBERS, SPACE: ONE_SPACE, WHITE: ONE_WHITE, QUOTE: AFTER_QUOTE}
    if kind >= KINDS:
        return opened.get(kind - KINDS, IN_LETTERS), HERE | (BEFORE if state in (QUOTE_RV, QUOTE_L) else 0)
    run = IN_LETTERS if kind in LETTERS else {NUMBER: IN_NUMBERS, QUOTE: IN_OTHERS, OTHER: IN_OTHERS}.get(kind)
    if state in (QUOTE_RV, QUOTE_L):
        if kind == (E if state == QUOTE_RV else L):
            return ENDED, 0
        after, marks = split_step(IN_LETTERS, kind)
        return after, marks | BEFORE
    if state == AFTER_QUOTE and kind in (STMD, RV, L):
        return {STMD: ENDED, RV: QUOTE_RV, L: QUOTE_L}[kind], 0
    if state in (ONE_SPACE, ONE_WHITE, LAST_SPACE, LAST_WHITE):
        if run is None:
            return (LAST_SPACE if kind == SPACE else LAST_WHITE), 0
        before = BEFORE if state in (LAST_SPACE, LAST_WHITE) else 0
        if state in (ONE_SPACE, LAST_SPACE):
            return run, before
        return opened.get(kind, run), HERE | before
    if run is not None and (state == run or (state, run) == (AFTER_QUOTE, IN_OTHERS)):
        return run, 0
    return opened.get(kind, run), HERE


class Splitter:
    """Marks where a text's pieces begin."""

    def __init__(self, kinds: np.ndarray):
        self.kinds = kinds  # of every code point
        steps = np.array([[split_step(s, k) for s in range(STATES)] for k in range(2 * KINDS)])
        self.marks = steps[:, :, 1].T.astype(np.uint8).copy()  # by state and kind
        single = [tuple(m) for m in steps[:, :, 0].tolist()]
        number = {tuple(range(STATES)): 0}
        maps = list(number)
        for m in maps:  # grows until no stretch of characters gives a new map
            for s in single:
                longer = tuple(s[x] for x in m)
                if longer not in number:
                    number[longer] = len(maps)
                    maps.append(longer)
        self.result = np.array(maps, np.uint8)  # by map and state
        self.after = np.array([[number[tuple(s[x] for x in m)] for s in single] for m in maps], np.int16)
        self.composed = np.array([[number[tuple(b[x] for x in a)] for b in maps] for a in maps], np.int16)

    def starts(self, characters: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Indexes of the characters at which pieces begin; ``firsts`` are those that begin texts."""
        n = len(characters)
        rows = n // CHUNK + 1
        kinds = np.full(rows * CHUNK, KINDS, np.uint8)  # what follows the last text settles its ending
        kinds[:n] = self.kinds[characters]
        kinds[firsts] += KINDS
        kinds = kinds.reshape(rows, CHUNK).T.copy()
        maps = np.zeros((CHUNK + 1, rows), np.int16)  # of each chunk's first i characters
        for i in range(CHUNK):
            maps[i + 1] = self.after[maps[i], kinds[i]]
        before, reach = np.concatenate([[0], maps[-1][:-1]]), 1
        while reach < rows:  # parallel prefix scan over the chunks
            before[reach:], reach = self.composed[before[:-reach], before[reach:]], 2 * reach
        states = self.result[self.composed[before[None, :], maps[:-1]], ENDED]
        marks = self.marks[states, kinds].T.ravel()
        here = (marks & HERE).astype(bool)
        here[:-1] |= (marks[1:] & BEFORE) > 0
        return np.flatnonzero(here[:n])


class PieceCounter:
    """Counts a piece's tokens byte by byte.

    A piece's first bytes are always encoded as they would be alone, so the
    last token before any byte is the one token that ends there and can stand
    next to its predecessor. Two tokens can't if a merge would join the end of
    the first to the start of the second before other merges part them. A
    state holds, for every place from which a longer token may still reach on,
    the merges that threaten it there and how many tokens fewer or more there
    were. States are made when a text first needs them.
    """

    def __init__(self, vocabulary: set[bytes], merges: list[tuple[bytes, bytes]]):
        self.vocabulary = vocabulary
        self.beginnings = {token[:i] for token in vocabulary for i in range(1, len(token))}
        self.made = {a + b: (a, b, rank) for rank, (a, b) in enumerate(merges)}
        self.partners: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}  # by left part and next byte
        for rank, (a, b) in enumerate(merges):
            self.partners.setdefault((a, b[0]), []).append((b, rank))
        self.starts: dict[bytes, dict[bytes, float]] = {}
        self.shared: dict[frozenset, frozenset] = {}
        self.forget()

    def forget(self) -> None:
        """Drop all states but the first."""
        self.states: dict[int, tuple] = {}  # by row of ``moves``
        self.row: dict[tuple, int] = {}
        self.moves = np.zeros((1 << 12, 16), np.int32)  # row 0 leads nowhere
        self.used = 1
        self.first = self.row_of((b"", (), b"", (0,)))

    def new_row(self) -> int:
        if self.used == len(self.moves):
            self.moves = np.concatenate([self.moves, np.zeros_like(self.moves)])
        self.used += 1
        return self.used - 1

    def row_of(self, state: tuple) -> int:
        """A state's row of moves: by a byte's upper half to another row, there by its lower half to a state."""
        if state not in self.row:
            self.row[state] = self.new_row()
            self.states[self.row[state]] = state
        return self.row[state]

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """What stands at one end of ``token`` while it is made, and the rank of the merge that ends it."""
        found, ended = [(token, float("inf"))], 0
        while token in self.made:
            ended = self.made[token][2]
            token = self.made[token][side]
            found.append((token, ended))
        return found

    def threats(self, last: bytes, byte: int) -> frozenset[tuple[bytes, int]]:
        """Starts of a next token with which a merge would join the end of ``last``."""
        return frozenset((start, rank) for end, ended in self.edge(last, 1)
                         for start, rank in self.partners.get((end, byte), ()) if rank < ended)

    def stands(self, token: bytes, threats: frozenset[tuple[bytes, int]]) -> bool:
        if threats and token not in self.starts:
            self.starts[token] = dict(self.edge(token, 0))
        return not threats or all(rank > self.starts[token].get(start, -1) for start, rank in threats)

    def connect(self, row: int, byte: int) -> int:
        """Find and note the move by ``byte``: the next state's row * 256 + 128 + the change of the number of tokens."""
        tail, places, last, counts = self.states[row]
        tail += bytes([byte])
        places += (self.threats(last, byte),)
        token, kept = b"", []
        for i, threats in enumerate(places):
            rest = tail[i:]
            if threats is None:  # no token reaches on from here
                kept.append((None, 0))
                continue
            if not token and rest in self.vocabulary and self.stands(rest, threats):
                token, change = rest, counts[i] + 1
            if rest in self.beginnings:
                near = frozenset(t for t in threats if t[0].startswith(rest) or rest.startswith(t[0]))
                kept.append((self.shared.setdefault(near, near), counts[i]))
            else:
                kept.append((None, 0))
        first = next((i for i, (threats, _) in enumerate(kept) if threats is not None), len(kept))
        target = self.row_of((tail[first:], tuple(t for t, _ in kept[first:]), token,
                              tuple(0 if t is None else n - change for t, n in kept[first:]) + (0,)))
        upper, lower = divmod(byte, 16)
        if not self.moves[row, upper]:
            self.moves[row, upper] = self.new_row()
        self.moves[self.moves[row, upper], lower] = target * 256 + 128 + change
        return target * 256 + 128 + change

    def step(self, rows: np.ndarray, read: np.ndarray) -> np.ndarray:
        """The moves from many states at once."""
        def look(rows: np.ndarray, read: np.ndarray) -> np.ndarray:
            flat = self.moves.ravel()
            return flat[flat[rows * 16 + (read >> 4)] * 16 + (read & 15)]

        moves = look(rows, read)
        new = np.flatnonzero(moves == 0)
        if len(new):
            for pair in np.unique(rows[new].astype(np.int64) * 256 + read[new]).tolist():
                self.connect(pair >> 8, pair & 255)
            moves[new] = look(rows[new], read[new])
        return moves

    def count(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Number of tokens of each piece [start, stop) of ``data``."""
        if len(self.states) > REMEMBERED:
            self.forget()
        sizes = stops - starts
        order = np.argsort(-np.minimum(sizes, IN_STEP + 1).astype(np.int16), kind="stable")  # pieces drop out from the end
        starts, sizes = starts[order], sizes[order]
        rows, total = np.full(len(starts), self.first, np.int32), np.zeros(len(starts), np.int64)
        ends = np.searchsorted(-np.minimum(sizes, IN_STEP + 1), -np.arange(IN_STEP))  # pieces of more than k bytes
        for k, n in enumerate(ends.tolist()):
            if not n:
                break
            moves = self.step(rows[:n], data[starts[:n] + k])
            rows[:n] = moves >> 8
            total[:n] += (moves & 255) - 128
        for i in range(np.searchsorted(-np.minimum(sizes, IN_STEP + 1), -IN_STEP)):
            row = int(rows[i])
            for byte in data[starts[i] + IN_STEP:starts[i] + sizes[i]].tolist():
                upper = self.moves[row, byte >> 4]
                move = int(self.moves[upper, byte & 15]) or self.connect(row, byte)
                row = move >> 8
                total[i] += (move & 255) - 128
        counts = np.zeros_like(total)
        counts[order] = total
        return counts


def byte_names() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes.

    Visible Latin-1 characters stand for themselves; the other bytes are
    written, in order, as the characters from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def character_kinds(pieces_of) -> np.ndarray:
    """The kind of every code point, from how the tokenizer's own splitter groups them.

    ``pieces_of`` splits a text into pieces. A run of characters that stay in
    one piece is of one kind, which shows next to a letter, a digit or a mark.
    """
    kinds = np.full(0x110000, OTHER, np.uint8)
    mates = (("x", LETTER), ("1", NUMBER), ("!", OTHER))
    for low in range(0, len(kinds), 1 << 14):
        points = [c for c in range(low, low + (1 << 14)) if not 0xD800 <= c < 0xE000 and c not in (32, 39)]
        for _, (start, stop) in pieces_of("".join(map(chr, points))):
            joined = (kind for mate, kind in mates if len(pieces_of(mate + chr(points[start]))) == 1)
            kinds[points[start:stop]] = next(joined, WHITE)
    for characters, kind in (("stmd", STMD), ("rv", RV), ("l", L), ("e", E), (" ", SPACE), ("'", QUOTE)):
        kinds[[ord(c) for c in characters]] = kind
    return kinds


@dataclass
class TokenizerTables:
    """What both transducers need to know of a tokenizer."""
    vocabulary: set[bytes]
    merges: list[tuple[bytes, bytes]]
    special: list[bytes]  # strings that are one token wherever they stand
    kinds: np.ndarray

    @classmethod
    def load(cls, description: str) -> TokenizerTables:
        """Read a tokenizer's JSON description; ValueError unless it is plain byte-level BPE."""
        from tokenizers import Tokenizer

        parts = json.loads(description)
        model, split, added = parts["model"], parts["pre_tokenizer"] or {}, parts["added_tokens"]
        if (model["type"] != "BPE" or model.get("ignore_merges") or parts["normalizer"]
                or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True)
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)):
            raise ValueError("only byte-level BPE tokenizers without normalisation are supported")
        names = byte_names()

        def raw(token: str) -> bytes:
            return bytes(names[c] for c in token)

        special = [t["content"] for t in added]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        return cls({raw(t) for t in model["vocab"] if t not in special}, [(raw(a), raw(b)) for a, b in merges],
                   [t.encode() for t in special],
                   character_kinds(Tokenizer.from_str(description).pre_tokenizer.pre_tokenize_str))
