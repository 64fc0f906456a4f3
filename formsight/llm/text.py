"""Words and word windows of Arrow text columns, hashed with numpy.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  A NULL text has no words.  Hashes have 64
bits and depend only on the bytes, so equal words have equal hashes in every
task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text bytes hashed at once; numpy needs some 60 bytes of memory for each.
SLICE_BYTES = 1 << 20

_random = np.random.Generator(np.random.PCG64(20_240_607))
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_PLACE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1`` modulo 2**64, kept for later calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class HashIndex:
    """Finds hashes among ascending ones by their leading bits, which so few share that a step or two settles it."""

    def __init__(self, keys: np.ndarray, spare_bits: int = 1):
        bits = len(keys).bit_length() + spare_bits
        self._shift = np.uint64(64 - bits)
        self._first = np.zeros((1 << bits) + 1, np.int32)
        np.cumsum(np.bincount((keys >> self._shift).astype(np.int64), minlength=1 << bits), out=self._first[1:])
        self._keys = np.append(keys, np.uint64(2**64 - 1))

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Where the first hash that is not smaller stands, as ``numpy.searchsorted`` says."""
        at = self._first[wanted >> self._shift]
        late = np.flatnonzero(self._keys[at] < wanted)
        while len(late):
            at[late] += 1
            late = late[self._keys[at[late]] < wanted[late]]
        return at


@dataclass
class Words:
    """The words of some documents: byte range and hash of each, in order."""

    data: np.ndarray  # the bytes of all texts
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray  # words per document

    @property
    def owner(self) -> np.ndarray:
        """For each word, the position of its document."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of ``size`` words within one document."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = self.hashes[:n] * _PLACE[0]
        for k in range(1, size):
            total += self.hashes[k : k + n] * _PLACE[k]
        owner = self.owner
        first = np.flatnonzero(owner[:n] == owner[size - 1 :])
        return mix(total[first]), first

    def spelled(self, which: np.ndarray, fold: bool = False) -> pa.Array:
        """The chosen words as strings, with A-Z turned into a-z if ``fold``."""
        sizes = self.ends[which] - self.starts[which]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        out = self.data[np.repeat(self.starts[which] - stops[:-1], sizes) + np.arange(stops[-1])]
        if fold:
            out = np.where((out >= 65) & (out <= 90), out + np.uint8(32), out)
        return pa.Array.from_buffers(pa.large_string(), len(which), [None, pa.py_buffer(stops.astype(np.int64)), pa.py_buffer(out)])

    def joined(self, keep: np.ndarray) -> list[bytes]:
        """Each document's kept words, joined by single spaces."""
        kept = np.flatnonzero(keep)
        sizes = self.ends[kept] - self.starts[kept] + 1
        stops = np.cumsum(sizes)
        at = np.repeat(self.starts[kept] - (stops - sizes), sizes) + np.arange(stops[-1] if len(stops) else 0)
        out = self.data[np.minimum(at, len(self.data) - 1)] if len(at) else np.zeros(0, np.uint8)
        out[stops - 1] = 32
        per_doc = np.bincount(self.owner[kept], minlength=len(self.counts))
        edges = np.concatenate([[0], stops])[np.concatenate([[0], np.cumsum(per_doc)])]
        return [out[a : max(a, b - 1)].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its texts in them; a NULL takes no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8, offsets[-1] - offsets[0], offsets[0]) if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def words_of(texts: pa.Array, fold: bool = False) -> Words:
    """Split and hash the words of a text column; ``fold`` hashes A-Z like a-z."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64))
    solid = ~_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = solid[inner]
    stops = solid.copy()
    stops[:-1] &= ~solid[1:] | begins[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _BYTE)[data] * powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts])
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(data, starts, ends, hashes, counts)


def slices(table: pa.Table | pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.Table | pa.RecordBatch]:
    """Consecutive rows holding about ``size`` bytes of text each; a longer text stands alone."""
    if not table.num_rows:
        return
    lengths = pc.binary_length(table.column(column)).fill_null(0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False) if isinstance(lengths, pa.Array) else lengths.to_numpy())
    at = 0
    while at < table.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield table.slice(at, to - at)
        at = to


def gathered(batches: Iterator[pa.RecordBatch], rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``rows``, but for the last."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.concat_batches(held)
            held, n = [], 0
    if n:
        yield pa.concat_batches(held)


def in_fold(folds: int, remainder: int) -> Column:
    """Whether the CRC-32 of the document's id, written as text, leaves ``remainder`` modulo ``folds``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == remainder


def in_chunks(docs: DataFrame, *columns: Column, chunk_bytes: int = 8 << 20, least: int = 96) -> DataFrame:
    """``doc_id``, ``text``, ``columns`` and a ``chunk`` number that groups documents into about ``chunk_bytes`` of text.

    Operators that look up values shared by many documents send each distinct
    value once per chunk.  A value found in every document is then only as
    many rows as there are chunks, so no key outgrows a task.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(least, size // chunk_bytes)
    return docs.select("doc_id", "text", *columns, F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int").alias("chunk"))
