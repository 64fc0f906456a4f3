"""Find benchmark items inside documents, however long the documents are.

Items are grouped by size, in powers of two.  For each size a document is cut
into overlapping windows about twice as long as an item, so that every passage
of that length lies whole in one of them and makes up a fair share of it.
MinHash values shared by an item and a window name the candidates; counting
the item's word shingles in the document then decides exactly.  An item too
short for a shingle is looked up whole.

Documents are read once per block of items and never shuffled.  A block has a
fixed size and its finds are stored before the next one is read, so neither
tasks nor Spark's driver hold more for a larger benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsight.llm.text import Words, mix, slices, words_of
from formsight.session import work_dir

SHINGLE_WORDS = 5
MIN_CONTAINED = 0.75
# At the threshold an item and its window share 18 % of their shingles or more:
# one of 64 hashes misses them all once in 300,000 cases.
HASHES = 64
ITEMS_PER_BLOCK = 10_000
_FOUND = "doc_id long, item_id long, contained double"

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


class _Index:
    """Shingle sets of a block of items, and which items have a given MinHash value, by size class.

    ``short`` has, by number of words, the sorted hashes of items without a shingle and their positions.
    """

    def __init__(self, ids: list, texts: pa.Array):
        words = words_of(texts, fold=True)
        hashes, first = words.windows(SHINGLE_WORDS)
        owner = words.owner[first]
        self.sets, entries = {}, {}
        for at in np.unique(owner):
            shingles = np.unique(hashes[owner == at])
            self.sets[int(at)] = shingles
            level = int(len(shingles) - 1).bit_length()
            minima = (shingles[:, None] * _FACTORS).min(axis=0)
            entries.setdefault(level, []).append((minima, int(at)))
        self.short = {}
        for size in range(1, SHINGLE_WORDS):
            whole, start = words.windows(size)
            at = words.owner[start]
            whole, at = whole[words.counts[at] == size], at[words.counts[at] == size]
            if len(at):
                order = np.argsort(whole)
                self.short[size] = whole[order], at[order]
        self.ids = ids
        self.levels = {}
        for level, found in sorted(entries.items()):
            keys = np.concatenate([minima for minima, _ in found])
            items = np.repeat([at for _, at in found], HASHES)
            order = np.argsort(keys)
            self.levels[level] = keys[order], items[order]

    def candidates(self, shingles: np.ndarray, edges: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of document and item that share a MinHash value; ``edges`` are the documents' bounds in ``shingles``."""
        found: set[tuple[int, int]] = set()
        if not len(shingles) or not self.levels:
            return found
        level = next(iter(self.levels))
        sizes = np.diff(edges)
        blocks = -(-sizes // (1 << level))
        starts = np.repeat(edges[:-1], blocks) + (_within(blocks) << level)
        minima = np.stack([np.minimum.reduceat(shingles * f, starts) for f in _FACTORS], axis=1)
        while True:
            owner = np.repeat(np.arange(len(blocks)), blocks)
            if level in self.levels:
                keys, items = self.levels[level]
                # Two neighbouring blocks make a window.
                both = minima.copy()
                same = np.flatnonzero(owner[1:] == owner[:-1])
                both[same] = np.minimum(minima[same], minima[same + 1])
                low, high = np.searchsorted(keys, both, "left"), np.searchsorted(keys, both, "right")
                for row, column in zip(*np.nonzero(low < high), strict=True):
                    found.update((int(owner[row]), int(i)) for i in items[low[row, column] : high[row, column]])
            if level >= max(self.levels):
                return found
            halves = np.flatnonzero(_within(blocks) % 2 == 0)
            minima = np.minimum.reduceat(minima, halves, axis=0)
            blocks = -(-blocks // 2)
            level += 1


    def short_items(self, words: Words) -> Iterator[tuple[int, int]]:
        """Each pair of document and short item that stands in it."""
        for size, (keys, items) in self.short.items():
            hashes, first = words.windows(size)
            hit = np.isin(hashes, keys)
            held = np.unique(np.stack([words.owner[first[hit]].astype(np.uint64), hashes[hit]], axis=1), axis=0)
            low, high = np.searchsorted(keys, held[:, 1], "left"), np.searchsorted(keys, held[:, 1], "right")
            for doc, a, b in zip(held[:, 0], low, high, strict=True):
                yield from ((int(doc), int(item)) for item in items[a:b])


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _search(index: _Index, least: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, items, shares = [], [], []
            for part in slices(batch):
                words = words_of(part.column("text"), fold=True)
                shingles, first = words.windows(SHINGLE_WORDS)
                edges = np.searchsorted(words.owner[first], np.arange(part.num_rows + 1))
                ids = part.column("doc_id")
                held: dict[int, np.ndarray] = {}
                for doc, item in sorted(index.candidates(shingles, edges)):
                    if doc not in held:
                        held = {doc: np.unique(shingles[edges[doc] : edges[doc + 1]])}
                    wanted = index.sets[item]
                    share = np.isin(wanted, held[doc], assume_unique=True).mean()
                    if share >= least:
                        docs.append(ids[doc].as_py())
                        items.append(index.ids[item])
                        shares.append(share)
                for doc, item in index.short_items(words):
                    docs.append(ids[doc].as_py())
                    items.append(index.ids[item])
                    shares.append(1.0)
            yield pa.record_batch({"doc_id": pa.array(docs, pa.int64()), "item_id": pa.array(items, pa.int64()), "contained": pa.array(shares, pa.float64())})

    return search


def contaminated(docs: DataFrame, items: DataFrame, least: float = MIN_CONTAINED) -> DataFrame:
    """``doc_id, item_id, contained``: documents that hold at least ``least`` of an item's word shingles.

    Upper and lower case A-Z are alike.  Items of fewer than five words have to
    stand there whole; NULL and empty ones are never found; NULL and empty
    documents hold nothing; repeated rows on either side are reported each.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    folder = work_dir(spark, "benchmark-passages")
    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null")
    blocks = -(-items.count() // ITEMS_PER_BLOCK)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        index = _Index(rows.column("item_id").to_pylist(), rows.column("text"))
        docs.mapInArrow(_search(index, least), _FOUND).write.mode("append").parquet(folder)
    return spark.read.schema(_FOUND).parquet(folder) if blocks else spark.createDataFrame([], _FOUND)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is there."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contaminated(docs, items)
