"""Rank documents for many query texts at once, exactly, by searching two trees together.

A document's score for a query is a sum over their common terms, so it cannot
exceed the sum taken with the largest weight that any query of a group has for
each term, and the largest that any document of a group has.  Queries and
documents are therefore kept in trees whose nodes hold these maxima.  A pair of
nodes whose bound is below the k-th best score that each of its queries has
already is left out with everything under it; what remains is scored exactly.

The text is read once per block of queries.  Only the terms that the block asks
for are kept of each document.  Tasks search their own documents and return at
most ``k`` for each query, so little is left to merge.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formsight.llm.text import gathered, slices, text_bytes
from formsight.session import work_dir

TOP = 20
# Queries searched together; their texts and terms are held by every task.
BLOCK_QUERIES = 1_000
BLOCK_BYTES = 8 << 20
# Documents put into one tree, and children of a node of either tree.
TREE_DOCUMENTS = 4_096
FAN_OUT = 8
# Documents searched first, for scores to beat from the start.
FIRST_DOCUMENTS = 20_000

_NO_ID = np.iinfo(np.int64).max
_TERM = np.zeros(256, dtype=bool)
_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of a text column in order, and how many each text has.

    A term is a run of ASCII letters, digits and characters beyond ASCII, with
    A-Z turned into a-z.
    """
    data, offsets = text_bytes(texts)
    inside = _TERM[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    letters = _FOLDED[data[inside]]
    stops = np.append(np.flatnonzero(begins[inside]), len(letters))
    terms = pa.Array.from_buffers(pa.large_string(), len(stops) - 1, [None, pa.py_buffer(stops), pa.py_buffer(letters)])
    return terms, np.diff(np.searchsorted(np.flatnonzero(begins), offsets))


@dataclass
class Vectors:
    """Sparse rows: row ``i`` has ``values`` at ``codes`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    codes: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the rows' entries, and where each row begins among them."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        return np.repeat(self.starts[rows] - stops[:-1], sizes) + np.arange(stops[-1]), stops

    def take(self, rows: np.ndarray) -> Vectors:
        at, stops = self.entries(rows)
        return Vectors(stops, self.codes[at], self.values[at])

    def alike_together(self, weights: np.ndarray) -> np.ndarray:
        """An order that puts similar rows side by side: halves nearer to either of two unlike rows, then theirs."""
        scaled = self.values * weights[self.codes].astype(float)
        scaled /= np.repeat(np.sqrt(np.add.reduceat(scaled * scaled, self.starts[:-1])), np.diff(self.starts)) + 1e-9
        rows = Vectors(self.starts, self.codes, scaled)
        near = np.zeros(len(weights))

        def halved(part: np.ndarray) -> list[np.ndarray]:
            if len(part) <= FAN_OUT:
                return [part]
            at, stops = rows.entries(part)
            codes, values = self.codes[at], scaled[at]

            def likeness(i: int) -> np.ndarray:
                own = slice(stops[i], stops[i + 1])
                near[codes[own]] = values[own]
                found = np.add.reduceat(near[codes] * values, stops[:-1])
                near[codes[own]] = 0
                return found

            one = likeness(int(np.argmin(likeness(0))))
            order = np.argsort(one - likeness(int(np.argmin(one))), kind="stable")
            middle = FAN_OUT * (len(part) // FAN_OUT // 2 or 1)
            return halved(part[order[:middle]]) + halved(part[order[middle:]])

        return np.concatenate(halved(np.arange(len(self))))

    def maxima(self, size: int) -> Vectors:
        """One row for every ``size`` rows, with the largest value of each code."""
        group = np.repeat(np.arange(len(self)) // size, np.diff(self.starts))
        order = np.lexsort((self.codes, group))
        group, codes = group[order], self.codes[order]
        first = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (codes[1:] != codes[:-1])]))
        starts = np.searchsorted(group[first], np.arange(group[-1] + 2))
        return Vectors(starts, codes[first], np.maximum.reduceat(self.values[order], first))


def tree_of(rows: Vectors) -> list[Vectors]:
    """The rows, their maxima by ``FAN_OUT``, the maxima of those, and so on up to one root."""
    levels = [rows]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].maxima(FAN_OUT))
    return levels


def _children(nodes: np.ndarray, n: int) -> np.ndarray:
    below = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
    return below[below < n]


@dataclass
class Search:
    """The best documents so far of each query of a block.

    ``queries`` holds one non-empty row per query.  ``floor`` has a score that
    the final k-th best of each query is known to reach.
    """

    queries: Vectors
    n_terms: int
    k: int
    floor: np.ndarray
    found: tuple[np.ndarray, np.ndarray, np.ndarray] = field(init=False)
    scored: int = 0

    def __post_init__(self) -> None:
        heaviest = np.zeros(self.n_terms, np.int64)
        np.maximum.at(heaviest, self.queries.codes, self.queries.values)
        self.heaviest = heaviest
        self.order = self.queries.alike_together(np.ones(self.n_terms, np.int64))
        self.tree = tree_of(self.queries.take(self.order))
        self.found = tuple(np.zeros(0, np.int64) for _ in range(3))

    def add(self, ids: np.ndarray, documents: Vectors) -> None:
        """Search documents with at least one entry each."""
        order = documents.alike_together(self.heaviest)
        self._ids, self._documents, self._hits = ids[order], tree_of(documents.take(order)), []
        floors = [self.floor[self.order]]
        for level in self.tree[1:]:
            floors.append(np.minimum.reduceat(floors[-1], np.arange(len(level)) * FAN_OUT))
        self._floors = floors
        self._descend(len(self.tree) - 1, 0, len(self._documents) - 1, np.zeros(1, np.int64))
        if self._hits:
            self._keep_best(*(np.concatenate(part) for part in zip(*self._hits, strict=True)))

    def _descend(self, level: int, node: int, depth: int, alive: np.ndarray) -> None:
        """Search the queries below one node among the documents below ``alive``."""
        side, documents = self.tree[level], self._documents[depth]
        weights = np.zeros(self.n_terms, np.int64)
        own = slice(side.starts[node], side.starts[node + 1])
        weights[side.codes[own]] = side.values[own]
        while True:
            at, stops = documents.entries(alive)
            bounds = np.add.reduceat(weights[documents.codes[at]] * documents.values[at], stops[:-1])
            passed = (bounds > 0) & (bounds >= self._floors[level][node])
            alive = alive[passed]
            if not len(alive):
                return
            if depth == 0 and level == 0:
                self.scored += len(stops) - 1
                self._hits.append((np.full(len(alive), self.order[node]), bounds[passed], self._ids[alive]))
                return
            if depth > 1 or (depth and not level):
                depth -= 1
                documents = self._documents[depth]
                alive = _children(alive, len(documents))
            else:
                for child in _children(np.array([node]), len(self.tree[level - 1])):
                    self._descend(level - 1, child, depth, alive)
                return

    def _keep_best(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(pair) for pair in zip(self.found, (query, score, ids), strict=True))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.k - 1
        self.floor[query[last]] = np.maximum(self.floor[query[last]], score[last])
        best = (place < self.k) & (score >= self.floor[query])
        self.found = query[best], score[best], ids[best]


def _term_counts(terms: pa.Array):
    """How often each document has each of ``terms``, and how many terms it has in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, sizes = terms_of(part.column("text"))
                codes = pc.index_in(words, value_set=terms)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                asked = codes.is_valid().to_numpy(zero_copy_only=False)
                keys, counts = np.unique(owner[asked] * len(terms) + codes.drop_null().to_numpy(), return_counts=True)
                stops = np.searchsorted(keys, np.arange(part.num_rows + 1) * len(terms)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(stops, pa.array(v.astype(np.int32))) for v in (keys % len(terms), counts)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), *lists], ["doc_id", "size", "codes", "counts"])

    return count


def _best_in_task(queries: Vectors, n_terms: int, k: int, floor: np.ndarray, n_docs: int, n_words: int):
    """The ``k`` best documents of one task for each query, none below the query's floor."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Search(queries, n_terms, k, floor.copy())
        for batch in gathered(batches, TREE_DOCUMENTS):
            for at in range(0, batch.num_rows, TREE_DOCUMENTS):
                part = batch.slice(at, TREE_DOCUMENTS)
                ids, size = part.column("doc_id").fill_null(_NO_ID).to_numpy(), part.column("size").to_numpy()
                codes, counts = part.column("codes"), part.column("counts").flatten().to_numpy().astype(np.int64)
                starts = np.concatenate([[0], np.cumsum(codes.value_lengths().to_numpy())])
                norm = 75 + 25 * size * n_docs // n_words
                gain = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(norm, np.diff(starts)))
                best.add(ids, Vectors(starts, codes.flatten().to_numpy(), gain))
        query, score, ids = best.found
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids, mask=ids == _NO_ID), pa.array(score)], ["query", "doc_id", "score"])

    return search


def _search_block(docs: DataFrame, queries: list, k: int) -> DataFrame:
    """``query, rank, doc_id, score`` for a bounded list of texts; ``query`` is the position in it."""
    spark = docs.sparkSession
    words, sizes = terms_of(pa.array(queries, pa.string()))
    found = words.dictionary_encode()
    terms, codes = found.dictionary, found.indices.to_numpy()
    if not len(terms):
        return spark.createDataFrame([], "query long, rank int, doc_id long, score long")
    folder = work_dir(spark, "term-counts")
    docs.select("doc_id", "text").mapInArrow(_term_counts(terms), "doc_id long, size long, codes array<int>, counts array<int>").write.parquet(folder)
    stored = spark.read.parquet(folder)
    n_docs, n_words = stored.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    stored = stored.where(F.size("codes") > 0)
    # No more rows than the block has terms.
    holders = dict(stored.select(F.explode("codes").alias("code")).groupBy("code").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(c, 0) + 1))) for c in range(len(terms))], np.int64)
    keys, repeats = np.unique(np.repeat(np.arange(len(sizes)), sizes) * len(terms) + codes, return_counts=True)
    query, code = np.divmod(keys, len(terms))
    asked, first = np.unique(query, return_index=True)
    rows = Vectors(np.append(first, len(keys)), code, repeats * weights[code])

    def best(part: DataFrame, floor: np.ndarray) -> DataFrame:
        task = _best_in_task(rows, len(terms), k, floor, n_docs, n_words)
        ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        hits = part.mapInArrow(task, "query long, doc_id long, score long")
        return hits.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)

    floor = np.zeros(len(asked), np.int64)
    if n_docs > 2 * FIRST_DOCUMENTS:
        for row in best(stored.sample(FIRST_DOCUMENTS / n_docs, seed=1), floor).where(F.col("rank") == k).collect():
            floor[row["query"]] = row["score"]
    places = spark.createDataFrame([(i, int(q)) for i, q in enumerate(asked)], "query long, place long")
    return best(stored, floor).join(F.broadcast(places), "query").select(F.col("place").alias("query"), "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each text of ``queries``.

    The score is BM25 in whole numbers.  Only scores above 0 are ranked, equal
    ones by ascending ``doc_id``, so a query without a term that occurs in
    ``docs`` (such as a NULL or empty one) has no rows.  Each distinct pair of
    ``item_id`` and text is ranked once.  Repeated documents are ranked each; a
    NULL ``doc_id`` comes last among equals.  Other columns are ignored.
    """
    spark = docs.sparkSession
    distinct = queries.select("item_id", "text").distinct()
    n, size = distinct.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = 1 + max(n // BLOCK_QUERIES, size // BLOCK_BYTES)
    placed = distinct.withColumn("block", F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)))
    folder = work_dir(spark, "ranked")
    for block in range(blocks):
        rows = placed.where(F.col("block") == block).collect()
        ids = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"query long, item_id {dict(queries.dtypes)['item_id']}")
        ranked = _search_block(docs, [r["text"] for r in rows], k)
        ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score").write.parquet(f"{folder}/block={block}")
    return spark.read.parquet(folder).drop("block")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
