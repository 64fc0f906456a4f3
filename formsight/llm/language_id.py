"""Tell the language of a text from its character n-grams.

A text becomes a sparse TF-IDF vector over hashed runs of one to three
characters.  A multinomial logistic regression is fitted to it with the
follow-the-regularised-leader rule, whose L1 part keeps most weights at exactly
zero and whose L2 part keeps the others small.  A temperature, fitted on
documents the weights have not seen, turns its scores into probabilities.

Document frequencies come from all training texts; the weights from a bounded
sample of them.  Every label is learnt.  If there are many, blocks of them are
fitted in tasks of their own, each telling its languages from one another and
from a sample of all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsight.llm.samples import labelled_sample
from formsight.llm.text import in_fold, slices

FEATURES = 1 << 14
UNKNOWN = "und"
# Labelled documents of each language that the weights are fitted to.
SAMPLE_PER_LANGUAGE = 1_000
# Languages whose weights are fitted together.
BLOCK_LANGUAGES = 20
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)


@dataclass(frozen=True)
class LanguageClassifier:
    languages: list[str]
    idf: np.ndarray
    blocks: list[tuple[np.ndarray, float]]
    """For each block of languages its weights, features by languages, and its temperature.

    The last row is the intercept.  If there are several blocks, the last column
    of each stands for the languages of the others.
    """


def _counts(text: str) -> np.ndarray:
    """How often each hashed n-gram occurs in the text, without regard to case."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    total, gram = np.zeros(FEATURES, np.int64), np.zeros(len(codes), np.uint32)
    for order, multiplier in enumerate(_MULTIPLIERS):
        gram = (gram[: len(codes) - order] + codes[order:]) * np.uint32(multiplier)
        if not len(gram):
            break
        total += np.bincount((gram ^ (gram >> np.uint32(15))) % np.uint32(FEATURES), minlength=FEATURES)
    return total


def _texts(batch: pa.RecordBatch) -> Iterator[str]:
    for part in slices(batch):
        for text in part.column("text"):
            yield text.as_py() or ""


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, texts = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for text in _texts(batch):
            total += _counts(text) > 0
            texts += 1
    yield pa.record_batch({"feature": np.arange(FEATURES + 1), "texts": np.append(total, texts)})


def _vector(text: str, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(_counts(text)) * idf
    return np.append(weighted / max(np.linalg.norm(weighted), 1e-12), 1.0)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _follow_the_leader(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int, rate: float, l1: float, l2: float) -> np.ndarray:
    """Weights after ``epochs`` passes.  ``vectors`` are (positions, values) of each text."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / rate + l2)

    order = np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(vectors)):
            at, values = vectors[i]
            w = weights(at)
            error = _softmax(values @ w)
            error[labels[i]] -= 1
            gradient = values[:, None] * error
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / rate
            z[at] += gradient - step * w
            n[at] += gradient**2
    return weights(slice(None))


def _fit(blocks: list[list[str]], idf: np.ndarray, epochs: int, rate: float, l1: float, l2: float):
    def fitted(block: int, vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> pa.RecordBatch:
        classes = len(blocks[block]) + (len(blocks) > 1)
        apart = np.arange(len(labels)) % 5 == 0
        learn = np.flatnonzero(~apart)
        weights = _follow_the_leader([vectors[i] for i in learn], labels[learn], classes, epochs, rate, l1, l2)
        scores = np.array([vectors[i][1] @ weights[vectors[i][0]] for i in np.flatnonzero(apart)]).reshape(-1, classes)
        tried = np.geomspace(0.05, 20, 121)
        right = np.arange(len(scores)), labels[apart]
        loss = [-np.log(_softmax(scores / t)[right] + 1e-12).sum() for t in tried]
        return pa.record_batch({"block": pa.array([block], pa.int32()), "weights": [weights.ravel()], "temperature": [float(tried[int(np.argmin(loss))])]})

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Only the sparse vectors of the texts are held."""
        places = [{label: i for i, label in enumerate(block)} for block in blocks]
        found: dict[int, tuple[list, list]] = {}
        for batch in batches:
            for text, label, block in zip(_texts(batch), batch.column("label").to_pylist(), batch.column("block").to_pylist(), strict=True):
                vector = _vector(text, idf)
                at = np.flatnonzero(vector)
                vectors, labels = found.setdefault(block, ([], []))
                vectors.append((at.astype(np.int32), vector[at].astype(np.float32)))
                labels.append(places[block].get(label, len(places[block])))
        for block, (vectors, labels) in found.items():
            yield fitted(block, vectors, np.array(labels, np.int64))

    return fit


def _dealt(sample: DataFrame, blocks: list[list[str]]) -> DataFrame:
    """The sample with the ``block`` of each label, and every text once more in some other block."""
    names = sample.sparkSession.createDataFrame([(label, i) for i, block in enumerate(blocks) for label in block], "label string, own int")
    placed = sample.join(F.broadcast(names), "label")
    n = len(blocks)
    other = F.pmod(F.col("own") + 1 + F.pmod(F.xxhash64("text"), F.lit(max(n - 1, 1))), F.lit(n)).cast("int")
    return placed.select("text", "label", F.explode(F.array_distinct(F.array("own", other))).alias("block"))


def train(docs: DataFrame, learn: Column, sample: int = SAMPLE_PER_LANGUAGE, epochs: int = 3, rate: float = 0.5, l1: float = 0.02, l2: float = 0.1,
          block_languages: int = BLOCK_LANGUAGES) -> LanguageClassifier:
    """Fit to the rows where ``learn`` is true and ``lang`` is not NULL, ``sample`` of each language at most."""
    known = docs.where(learn & F.col("lang").isNotNull())
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    if not languages:
        return LanguageClassifier([], np.ones(FEATURES), [])
    found = known.select("text").mapInArrow(_document_frequencies, "feature long, texts long").groupBy("feature").agg(F.sum("texts")).toPandas().to_numpy()
    frequency = np.zeros(FEATURES + 1)
    frequency[found[:, 0]] = found[:, 1]
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1
    n = -(-len(languages) // block_languages)
    blocks = [languages[i::n] for i in range(n)]
    rows = _dealt(labelled_sample(known, "lang", sample), blocks).repartition(n, "block").mapInArrow(
        _fit(blocks, idf, epochs, rate, l1, l2), "block int, weights array<double>, temperature double").collect()
    fitted = [(np.array(r["weights"]).reshape(FEATURES + 1, -1), r["temperature"]) for r in sorted(rows)]
    return LanguageClassifier([label for block in blocks for label in block], idf, fitted)


def _chances(vector: np.ndarray, blocks: list[tuple[np.ndarray, float]]) -> np.ndarray:
    """The probability of each language, block by block."""
    at = np.flatnonzero(vector)
    chances = [_softmax(vector[at] @ weights[at] / temperature) for weights, temperature in blocks]
    if len(chances) == 1:
        return chances[0]
    own = np.concatenate([c[:-1] for c in chances])
    return own / max(own.sum(), 1e-12)


def _predict(model: LanguageClassifier):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [(np.ascontiguousarray(weights.astype(np.float32)), temperature) for weights, temperature in model.blocks]
        for batch in batches:
            names, scores = [], []
            for text in _texts(batch):
                if not model.languages or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                chance = _chances(_vector(text, model.idf), blocks)
                names.append(model.languages[int(chance.argmax())])
                scores.append(float(chance.max()))
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    return predict


def identify_languages(docs: DataFrame, model: LanguageClassifier) -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``; they replace columns of those names.

    Only ``text`` is looked at.  A text that is NULL or has no letter gets
    ``und`` and 0, as does every text if there was nothing to learn from.
    """
    docs = docs.drop("lang_pred", "score")
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(_predict(model), schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model fitted to two thirds of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(docs, ~in_fold(3, 1))
    return identify_languages(docs.select("doc_id", in_fold(3, 1).alias("held_out"), "text"), model).drop("text")
