"""Score the toxicity of texts with averaged subword embeddings.

A text is the bag of the character runs in its words, three, five or seven bytes long,
with a space marking where a word begins or ends.  Each run has a vector; the
mean of the vectors goes through a linear softmax, and vectors and softmax are
trained together.  A misspelt word shares most of its runs with the right
spelling, and so most of its vector.

Once trained, a run adds one number to the score, so scoring a text is a sum of
table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsight.llm.samples import labelled_sample
from formsight.llm.text import _FOLDED, in_fold, powers, slices, text_bytes

BUCKETS = 1 << 17
ORDERS = (3, 5, 7)
DIMENSIONS = 8
# Labelled documents of each class that the model is fitted to.
SAMPLE_PER_CLASS = 2_500
_STEP = 0xD1342543DE82EF95
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTERS = np.where(_SPACES, _FOLDED[32], _FOLDED)


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every run of the texts, and the position of its text."""
    data, offsets = text_bytes(texts)
    # A space on either side of each text lets its first and last word show their ends.
    padded = np.insert(data, np.repeat(offsets, 2)[1:-1], 32) if len(offsets) > 1 else data
    edges = offsets + 2 * np.arange(len(offsets))
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(edges))
    spaces = np.concatenate([[0], np.cumsum(_SPACES[padded])])
    letters, factors = _LETTERS[padded], powers(_STEP, max(ORDERS) + 1)
    buckets, owners = [], []
    for order in ORDERS:
        n = max(0, len(padded) - order + 1)
        total = np.zeros(n, np.uint64)
        for k in range(order):
            total += letters[k : k + n] * factors[k + 1]
        inside = (spaces[order - 1 : order - 1 + n] == spaces[1 : 1 + n]) & (owner[:n] == owner[order - 1 :][:n])
        buckets.append(((total[inside] ^ np.uint64(order)) >> np.uint64(64 - 17)).astype(np.int32))
        owners.append(owner[:n][inside])
    return np.concatenate(buckets), np.concatenate(owners)


def _fit(epochs: int, rate: float, share: float):
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags, labels = [], []
        for batch in batches:
            for part in slices(batch):
                buckets, owner = _runs(part.column("text"))
                order = np.argsort(owner, kind="stable")
                bounds = np.searchsorted(owner[order], np.arange(part.num_rows + 1))
                for i in range(part.num_rows):
                    at, times = np.unique(buckets[order[bounds[i] : bounds[i + 1]]], return_counts=True)
                    bags.append((at, (times / max(1, times.sum())).astype(np.float32)))
                labels += part.column("label").to_pylist()
        random = np.random.default_rng(11)
        vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
        softmax = random.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
        bias = np.zeros(2, np.float32)
        seen, seen_softmax = np.full(BUCKETS, 1e-8, np.float32), np.full((DIMENSIONS, 2), 1e-8, np.float32)
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            for i in random.permutation(len(bags)):
                at, values = bags[i]
                mean = values @ vectors[at]
                error = mean @ softmax + bias
                error = np.exp(error - error.max())
                error /= error.sum()
                error[labels[i]] -= 1
                back = softmax @ error
                outer = np.outer(mean, error)
                seen_softmax += outer**2
                softmax -= 0.1 * step * outer / np.sqrt(seen_softmax)
                bias -= 0.1 * step * error
                # Rare runs take larger steps, so a few telling ones outweigh a long text.
                seen[at] += values**2 * (back**2).mean()
                vectors[at] -= (step * values / np.sqrt(seen[at]))[:, None] * back
        toxic = labels.count(1)
        prior = np.log(max(share, 1e-6) / max(1 - share, 1e-6)) - np.log((toxic + 1) / (len(labels) - toxic + 1))
        used = np.zeros(BUCKETS, bool)
        for at, _ in bags:
            used[at] = True
        table = vectors @ (softmax[:, 1] - softmax[:, 0]) * used
        yield pa.record_batch({"table": [table.astype(np.float64)], "bias": [float(bias[1] - bias[0] + prior)]})

    return fit


def train(docs: DataFrame, learn: Column, sample: int = SAMPLE_PER_CLASS, epochs: int = 5, rate: float = 2.0) -> tuple[np.ndarray, float]:
    """What each run and the bias add to the log odds, learnt from ``toxic`` (0 or 1) where ``learn`` is true.

    ``sample`` bounds the texts of each class.  The bias is set for the share
    of toxic texts among all that are labelled.
    """
    known = docs.where(learn & F.col("toxic").isin(0, 1))
    share = known.agg(F.avg("toxic")).first()[0]
    if share is None:
        return np.zeros(BUCKETS), 0.0
    row = labelled_sample(known, "toxic", sample).repartition(1).mapInArrow(_fit(epochs, rate, share), "table array<double>, bias double").first()
    return np.array(row["table"]), row["bias"]


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic; it replaces a column of that name.

    Only ``text`` is looked at.  NULL and empty texts get the score of a text
    about which nothing is known.
    """
    table, bias = model

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                buckets, owner = _runs(part.column("text"))
                total = np.bincount(owner, table[buckets], minlength=part.num_rows)
                odds = total / np.maximum(1, np.bincount(owner, minlength=part.num_rows)) + bias
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(1 / (1 + np.exp(-odds)))], [*part.schema.names, "score"])

    docs = docs.drop("score")
    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model fitted to four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    model = train(docs.join(labels.where(~in_fold(5, 0)), "doc_id"), F.lit(True))
    scored = score_toxicity(docs.select("doc_id", in_fold(5, 0).alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
