"""Remove passages that an earlier document already holds, by level-wise doubling.

A passage counts as repeated when at least ``min_words`` consecutive words of
one document also stand in a document with a smaller id.  Looking up every run
of that length would shuffle one row per word, so the search climbs in levels.
It begins with runs of a few words.  Runs that occur in a second document are
extended to twice their length and looked up again, until none is left or the
full length is reached.  On the way, each long run is stood for by one of the
short runs inside it, the one with the smallest hash, so equal long runs choose
equal short ones and only some of the short runs are looked up at all.

Documents are grouped into chunks of bounded size.  A chunk sends each distinct
run once, so a run shared by a third of all documents is one row per chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formsight.llm.text import in_chunks, slices, words_of

MIN_WORDS = 13
# The search begins with runs of at most this many words.
FIRST_WORDS = 4


def levels(words: int, first: int = FIRST_WORDS) -> list[int]:
    """The lengths looked up on the way to ``words``, each at most twice the one before."""
    sizes = [words]
    while sizes[0] > first:
        sizes.insert(0, (sizes[0] + 1) // 2)
    return sizes


def _smallest_inside(hashes: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each ``size`` neighbouring values."""
    n = max(0, len(hashes) - size + 1)
    least = hashes[:n].copy()
    for k in range(1, size):
        np.minimum(least, hashes[k : k + n], out=least)
    return least


class _Runs:
    """Runs of ``size`` words in a chunk's documents: hash, document row, and the hash of the run of each ``inner`` length chosen in it."""

    def __init__(self, docs: pa.Table, size: int, *inner: int):
        hashes, rows, chosen, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [[np.zeros(0, np.uint64)] for _ in inner], 0
        for part in slices(docs):
            words = words_of(part.column("text"))
            found, first = words.windows(size)
            hashes.append(found)
            rows.append(words.owner[first] + at)
            for length, out in zip(inner, chosen, strict=True):
                short, start = words.windows(length)
                placed = np.zeros(len(words.hashes), np.uint64)
                placed[start] = short
                out.append(_smallest_inside(placed, size - length + 1)[first])
            at += part.num_rows
        self.hashes, self.rows = np.concatenate(hashes), np.concatenate(rows)
        self.chosen = [np.concatenate(c) for c in chosen]


def _first_holders(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the smallest and the largest document id that holds each."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    edge = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    last = np.concatenate([edge[1:], [len(keys)]]) - 1 if len(edge) else edge
    return keys[edge], ids[edge], ids[last]


def _ids(docs: pa.Table) -> np.ndarray:
    return docs.column("doc_id").fill_null(-(2**63)).to_numpy()


def _rows(chunk: int, keys: np.ndarray, **more: np.ndarray) -> pa.Table:
    return pa.table({"run": keys.view(np.int64), "chunk": np.full(len(keys), chunk, np.int32), **more})


def _chunk_of(*tables: pa.Table) -> int:
    return next(t.column("chunk")[0].as_py() for t in tables if t.num_rows)


def _emitted(docs: pa.Table, keys: np.ndarray, rows: np.ndarray, last: bool) -> pa.Table:
    """Each distinct run once: with its first holder at the last level, or else whether two documents of the chunk hold it."""
    keys, low, high = _first_holders(keys, _ids(docs)[rows])
    return _rows(_chunk_of(docs), keys, **({"first": low} if last else {"shared": low < high}))


def _first_level(size: int, length: int):
    def emit(docs: pa.Table) -> pa.Table:
        """The runs of ``length`` words chosen in the chunk."""
        runs = _Runs(docs, size, length)
        return _emitted(docs, runs.chosen[0], runs.rows, length == size)

    return emit


def _next_level(size: int, before: int, length: int):
    def emit(docs: pa.Table, repeated: pa.Table) -> pa.Table:
        """The same of twice the length, where the run chosen ``before`` is repeated."""
        if not docs.num_rows or not repeated.num_rows:
            return _rows(0, np.zeros(0, np.uint64), **({"first": np.zeros(0, np.int64)} if length == size else {"shared": np.zeros(0, bool)}))
        runs = _Runs(docs, size, before, length)
        extend = np.isin(runs.chosen[0], repeated.column("run").to_numpy().view(np.uint64))
        return _emitted(docs, runs.chosen[1][extend], runs.rows[extend], length == size)

    return emit


def _strip(size: int):
    def strip(docs: pa.Table, late: pa.Table) -> pa.Table:
        """Drop every word covered by a run that an earlier document holds, in this chunk or in another."""
        elsewhere = np.sort(late.column("run").to_numpy().view(np.uint64))
        ids, texts, total, removed, at = _ids(docs), [], [], [], 0
        runs = _Runs(docs, size)
        keys, low, _ = _first_holders(runs.hashes, ids[runs.rows])
        again = ids[runs.rows] > low[np.searchsorted(keys, runs.hashes)] if len(keys) else np.zeros(0, bool)
        again |= np.isin(runs.hashes, elsewhere)
        seen = 0
        for part in slices(docs):
            words = words_of(part.column("text"))
            _, first = words.windows(size)
            covered = np.zeros(len(words.hashes) + size + 1, np.int64)
            hit = first[again[seen : seen + len(first)]]
            np.add.at(covered, hit, 1)
            np.add.at(covered, hit + size, -1)
            keep = np.cumsum(covered)[: len(words.hashes)] == 0
            texts += words.joined(keep)
            total.append(words.counts)
            removed.append(np.bincount(words.owner[~keep], minlength=len(words.counts)))
            seen += len(first)
            at += part.num_rows
        none = [np.zeros(0, np.int64)]
        return pa.table({
            "doc_id": docs.column("doc_id"),
            "n_words": np.concatenate(total or none),
            "n_removed": np.concatenate(removed or none),
            "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
        })

    return strip


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text``: each text without the passages of earlier documents.

    A word goes when it lies in a run of ``min_words`` words that also starts in
    a document with a smaller ``doc_id``.  Runs are judged on the input, so what
    goes from one document does not save another.  ``kept_text`` holds the other
    words, joined by single spaces.  NULL and empty texts have no words and an
    empty ``kept_text``; texts shorter than ``min_words`` stay whole; repeated
    rows of one id leave each other alone; other columns are ignored.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    chunks = in_chunks(docs)
    by_run = Window.partitionBy("run")
    lengths = levels(min_words)

    def schema(length: int) -> str:
        return "run long, chunk int, " + ("first long" if length == min_words else "shared boolean")

    full = chunks.groupBy("chunk").applyInArrow(_first_level(min_words, lengths[0]), schema(lengths[0]))
    for before, length in zip(lengths, lengths[1:], strict=False):
        # Equal ids share a chunk, so a run in two chunks is in two documents.
        repeated = full.withColumn("chunks", F.count(F.lit(1)).over(by_run)).where("shared or chunks > 1").select("run", "chunk")
        full = chunks.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInArrow(_next_level(min_words, before, length), schema(length))
    late = full.withColumn("earliest", F.min("first").over(by_run)).where("earliest < first").select("run", "chunk")
    return (
        chunks.groupBy("chunk").cogroup(late.groupBy("chunk"))
        .applyInArrow(_strip(min_words), "doc_id long, n_words long, n_removed long, kept_text string")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document once passages of earlier documents are gone: word counts and a digest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    kept = remove_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
