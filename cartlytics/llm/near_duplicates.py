"""Near-duplicate texts by SetSketch registers and exact confirmation.

A text's set holds its distinct shingles of five words. Each of its registers
keeps the smallest of the set's hash values on an exponential
scale, truncated to steps of ``BASE``. Registers of a union are the larger of
both, and two sets share a register value about as often as they share
elements, so groups of registers (bands) bring similar sets together. Inside
such a family the similarity of each pair is first estimated from both
register rows by maximum likelihood, then confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocked_bloom import blocks_for, build_filter, filter_array, in_filter
from .components import connected_components
from .storage import store
from .text_kernels import (SLICE_TEXTS, byte_class, find_words, lower_ascii, mixed, prefix_hashes, range_hashes,
                           text_slices)

SHINGLE_WORDS = 5
MISSED = 7e-6  # most pairs at the threshold, as a share, that may have no band in common
REGISTERS = 160  # most registers, unless even bands of one need more
BASE = 1.001
ESTIMATE_ERRORS = 5  # standard errors below the threshold at which a pair is still confirmed exactly
FAMILY_DOCS, FAMILY_SHINGLES = 1024, 2_000_000  # one side of a comparison block

HASH_SHIFT = np.uint64(SLICE_TEXTS.bit_length() - 1)
OWNER_SHIFT = np.uint64(64) - HASH_SHIFT

WORD_BYTES = ~byte_class((0x20, 0x20), (0x09, 0x0D))


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and each set's offsets.

    A text of fewer words than a shingle has one element, its whole word
    sequence; a text without words has none.
    """
    data = lower_ascii(data)
    starts, stops, first = find_words(data, offsets, WORD_BYTES)
    docs, words = len(offsets) - 1, np.diff(first)
    last = np.repeat(first[1:], words)  # end of the word's text
    word = range_hashes(prefix_hashes(data), starts, stops)
    padded = np.concatenate([word, np.zeros(SHINGLE_WORDS, np.uint64)])
    at = np.arange(len(word))
    total = np.zeros(len(word), np.uint64)
    for i in range(SHINGLE_WORDS):
        weight = np.uint64(pow(0xA0761D6478BD642F, i + 1, 1 << 64))
        total += np.where(at + i < last, padded[i:i + len(word)] * weight, np.uint64(0))
    begins = np.zeros(len(word), bool)
    begins[first[:-1][words > 0]] = True
    whole = begins | (at + SHINGLE_WORDS <= last)
    owner = np.repeat(np.arange(docs, dtype=np.uint64), words)[whole]
    # The text's number goes above the hash's 52 bits, so one sort orders every set.
    keys = np.sort((owner << OWNER_SHIFT) | (mixed(total[whole]) >> HASH_SHIFT))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    sizes = np.bincount((keys >> OWNER_SHIFT).astype(np.int64), minlength=docs)
    return keys << HASH_SHIFT, np.concatenate([[0], np.cumsum(sizes)])


def bands_for(percent: int) -> tuple[int, int]:
    """Count and size of the bands for a threshold: the largest size that misses few enough pairs with ``REGISTERS``."""
    def count(size: int) -> int:
        equal = (percent / 100) ** size
        return math.ceil(math.log(MISSED) / math.log1p(-equal)) if equal < 1 else 1

    size = max((n for n in range(1, REGISTERS + 1) if n * count(n) <= REGISTERS), default=1)
    return count(size), size


def registers(elements: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Rows of ``n`` registers of non-empty sets, as steps of ``BASE`` on the exponential scale."""
    rows = np.empty((len(offsets) - 1, n), np.uint16)
    low = mixed(elements >> np.uint64(24)).astype(np.uint32)
    for i in range(n):
        odd = np.uint32((0x85EBCA6B * (2 * i + 1) ^ (i << 13)) & 0xFFFFFFFF | 1)
        value = low * odd
        value ^= value >> np.uint32(15)
        value *= np.uint32(0x2C1B3C6D)
        least = np.minimum.reduceat(value, offsets[:-1])
        exponential = -np.log1p(-(least + 0.5) / 2.0**32)
        rows[:, i] = np.clip(40_000 - np.floor(np.log(exponential) / np.log(BASE)), 0, 65_535)
    return rows


def sketch_batches(n_bands: int, size: int):
    """Worker function: (id, text) to (id, n_shingles, digest, bands); both last are null for empty sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                elements, bounds = shingle_sets(data, offsets)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                digests: list[bytes | None] = [None] * len(sizes)
                for i in full:
                    digests[i] = hashlib.blake2b(elements[bounds[i]:bounds[i + 1]].tobytes(), digest_size=16).digest()
                bands = np.zeros((0, n_bands), np.int64)
                if len(full):
                    rows = registers(elements, np.append(bounds[full], bounds[-1]), n_bands * size).astype(np.uint64)
                    weights = np.array([pow(0xE7037ED1A0B428DB, i + 1, 1 << 64) for i in range(size)], np.uint64)
                    keys = (rows.reshape(-1, n_bands, size) * weights).sum(axis=2, dtype=np.uint64)
                    bands = mixed(keys + np.arange(n_bands, dtype=np.uint64)).view(np.int64)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(np.where(sizes > 0, n_bands, 0))]).astype(np.int32)),
                    pa.array(bands.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(sizes), pa.array(digests, pa.binary()), lists],
                    ["id", "n_shingles", "digest", "bands"])
    return run


def family_sets(wanted: np.ndarray):
    """Worker function: full sets of the texts whose id hash may be ``wanted``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_filter(wanted, batch.column(2).to_numpy().view(np.uint64))))
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                elements, bounds = shingle_sets(data, offsets)
                sets = [elements[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(sets, pa.binary())],
                                                 ["id", "elements"])
    return run


def estimated_similarity(rows: np.ndarray, sizes: np.ndarray, i: int) -> np.ndarray:
    """Maximum-likelihood similarity of set ``i`` to every set from both register rows.

    Known set sizes and the counts of larger, smaller and equal registers
    enter one likelihood, whose maximum has a closed form for a base near 1.
    """
    more, less = (rows[i] > rows).sum(axis=1), (rows[i] < rows).sum(axis=1)
    n = rows.shape[1]
    same = n - more - less
    u = sizes[i] / (sizes[i] + sizes)
    v = 1 - u
    a, b = u * u * (same + less), v * v * (same + more)
    return (a + b - np.sqrt((a - b) ** 2 + 4.0 * more * less * u * u * v * v)) / (2 * n * u * v)


def confirm_family(percent: int):
    """Worker function: link the sets of one comparison block whose similarity is at least ``percent``."""
    n = math.prod(bands_for(percent))
    margin = percent / 100 - ESTIMATE_ERRORS * (percent / 100 * (1 - percent / 100) / n) ** 0.5

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        sets = [np.frombuffer(x, np.uint64) for x in table["elements"].to_pylist()]
        sizes = np.array([len(x) for x in sets], np.int64)
        rows = registers(np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)]), n)
        near = np.stack([estimated_similarity(rows, sizes, i) >= margin for i in range(len(sets))])
        kept = np.flatnonzero((near | near.T).sum(axis=1) > 1)
        if not len(kept):
            return pa.table({"a": table["id"].slice(0, 0), "b": table["id"].slice(0, 0)})
        sizes = sizes[kept]
        shared = common_elements([sets[i] for i in kept])
        linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
        root = np.arange(len(kept))
        while True:
            least = np.where(linked, root, len(root)).min(axis=1)
            if (least == root).all():
                break
            root = least
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": table["id"].take(kept[moved]), "b": table["id"].take(kept[root[moved]])})
    return run


def common_elements(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """Exact size of every intersection, by products of slices of the incidence matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, element, copies = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    element = np.where(copies > 1, np.cumsum(copies > 1) - 1, -1)[element]  # others lie in one set only
    owner, element = owner[element >= 0], element[element >= 0]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    shared = np.diag([float(len(x)) for x in sets])
    total = np.zeros_like(shared)
    for lo in range(0, int(element[-1]) + 1 if len(element) else 0, columns):
        a, b = np.searchsorted(element, [lo, lo + columns])
        part = np.zeros((len(sets), columns), np.float32)
        part[owner[a:b], element[a:b] - lo] = 1
        total += part @ part.T
    np.fill_diagonal(total, np.diag(shared))
    return total.astype(np.int64)


def link_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = 80) -> DataFrame:
    """Group texts whose shingle sets overlap by at least ``percent`` of their union.

    Groups are transitive. Returns one row per input row: the id column,
    ``n_shingles``, ``component_id`` (the smallest id of the group) and
    ``kept`` (whether the row is that one). Ids are unique. Null, empty and
    wordless texts have no shingles and stand alone; a row without an id is
    never linked, has no component and is kept. Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = store(texts.mapInArrow(
        sketch_batches(*bands_for(percent)), f"id {kind}, n_shingles long, digest binary, bands array<long>"), "near-sketches")

    # Texts with equal sets form one class, which its smallest id stands for.
    classes = store(sketches.where("digest is not null and id is not null").groupBy("digest")
                    .agg(F.min("id").alias("id")), "near-classes")
    chosen = store(sketches.join(classes.select("id"), "id").select("id", "n_shingles", F.explode("bands").alias("band")),
                   "near-bands")
    shared = store(chosen.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("z")).where("b < z")
                   .select("band", "b"), "near-shared-bands")
    families = connected_components(chosen.join(shared, "band").select(F.col("id").alias("a"), "b"))
    links = confirmed_links(texts, chosen.select("id", "n_shingles").distinct(), families, kind, percent)
    joined = connected_components(links).withColumnRenamed("node", "id")
    groups = store(classes.join(joined, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id")),
                   "near-groups")
    alone = F.when(F.col("digest").isNull(), F.col("id"))
    return (sketches.drop("bands").join(groups, "digest", "left")
            .select("id", "n_shingles", F.coalesce("component_id", alone).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
            .withColumnRenamed("id", id_col))


def confirmed_links(texts: DataFrame, sizes: DataFrame, families: DataFrame, kind: str, percent: int) -> DataFrame:
    """Exact links within families; a large family is compared in blocks of bounded size."""
    members = store(families.withColumnRenamed("node", "id").join(sizes, "id"), "near-members")
    per_family = members.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / FAMILY_DOCS), F.ceil(F.sum("n_shingles") / FAMILY_SHINGLES))
        .cast("int").alias("blocks"))
    placed = (members.join(store(per_family, "near-families"), "component")
              .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")))
    count = members.count()
    blocks = blocks_for(count)
    wanted = filter_array(build_filter(members.select(F.xxhash64("id").alias("key")), "key", blocks), blocks)
    sets = texts.where("id is not null").select("id", "text", F.xxhash64("id")).mapInArrow(
        family_sets(wanted), f"id {kind}, elements binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = (placed.select("id", "component", "block", other.alias("other"))
             .select("id", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    return (pairs.join(sets, "id").groupBy("component", "low", "high")
            .applyInArrow(lambda table: confirm_family(percent)(table.select(["id", "elements"])), f"a {kind}, b {kind}"))
