"""Number of tokens of every text, without making the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_kernels import text_slices
from .token_automata import PieceCounter, Splitter, TokenizerTables

SLICE = 4 << 20


class TokenCounter:
    """Counts tokens of slices of texts; a worker keeps one for all its tasks."""

    def __init__(self, tables: TokenizerTables):
        self.splitter, self.special = Splitter(tables.kinds), tables.special
        self.pieces = PieceCounter(tables.vocabulary, tables.merges)

    @classmethod
    def of_worker(cls, name: str, tables: TokenizerTables) -> TokenCounter:
        if getattr(cls, "kept", (None,))[0] != name:
            cls.kept = name, cls(tables)
        return cls.kept[1]

    def special_spans(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where special strings lie; of two that start together the longer one counts."""
        raw, found = data.tobytes(), []
        for text in self.special:
            at = raw.find(text) if text else -1
            while at >= 0:
                found.append((at, -len(text)))
                at = raw.find(text, at + 1)
        starts, stops = [], []
        for at, size in sorted(found):
            if not stops or at >= stops[-1]:
                starts.append(at)
                stops.append(at - size)
        return np.array(starts, np.int64), np.array(stops, np.int64)

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of tokens of each text."""
        lead = (data & 0xC0) != 0x80
        places = np.flatnonzero(lead)  # of characters
        begins, ends = self.special_spans(data)
        # Special strings part their texts: what follows them is split as a text of its own.
        firsts = np.unique(np.concatenate([offsets[:-1][offsets[:-1] < offsets[1:]], begins, ends[ends < len(data)]]))
        characters = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        starts = places[self.splitter.starts(characters, np.searchsorted(places, firsts))]
        stops = np.append(starts[1:], len(data))
        counts = np.zeros(len(starts) + 1, np.int64)
        if len(begins):
            inside = np.searchsorted(begins, starts, side="right") - 1
            ordinary = (inside < 0) | (starts >= ends[inside])
            counts[1:][ordinary] = self.pieces.count(data, starts[ordinary], stops[ordinary])
            counts[1:][np.searchsorted(starts, begins)] = 1
        elif len(starts):
            counts[1:] = self.pieces.count(data, starts, stops)
        return np.diff(np.cumsum(counts)[np.searchsorted(starts, offsets)])


def counter(name: str, tables: TokenizerTables):
    """Worker function: (id, text) to (id, n_bytes, n_tokens)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenCounter.of_worker(name, tables)
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1), SLICE, SLICE):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(np.diff(offsets)), pa.array(tokens.count(data, offsets))],
                    ["id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Length of every text in bytes and tokens, and whether it has more than ``limit`` tokens.

    Gives one row per input row with the id column, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit``. Null texts count as empty, which have no
    tokens. Special strings inside texts count as one token, and nothing is
    added or cut. ``tokenizer_file`` is the JSON description of a byte-level
    BPE tokenizer and is read by the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tables = TokenizerTables.load(file.read())
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(counter(tokenizer_file, tables), f"id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit).withColumnRenamed("id", id_col))
