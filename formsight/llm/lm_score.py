"""Score texts with unigram language models whose unseen words are spelled from subwords.

A word's probability mixes two sources: its own discounted training count, and
the marginal probability of its spelling, summed over every segmentation into
pieces of an existing subword vocabulary.  Piece probabilities start from the
vocabulary's scores and are re-estimated on the distinct training words.  A
text is a sequence of words closed by one end token.

Each common language of the training texts gets a model of its own, and a
text's probability is the sum over all of them, so a text need not say which
language it is in.

Beside it stands what the vocabulary alone says: every word's marginal
probability under the scores it came with, without anything learnt here.

Word counts live in a table, never in one process.  To score, each chunk of
documents asks for its distinct words once and gets their probabilities back.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsight.llm.lattice import Lattice
from formsight.llm.text import HashIndex, gathered, in_chunks, in_fold, slices, words_of
from formsight.session import work_dir

VOCABULARY = "piece_bpe_32k.model"
# Languages with a model of their own; the texts of all others share one more.
MAX_LANGUAGES = 7
CHUNK_BYTES = 24 << 20


@dataclass(frozen=True)
class _Counts:
    """Totals over the training texts of one language."""

    texts: int
    words: int
    distinct: int
    discount: float


@dataclass(frozen=True)
class LanguageModel:
    """A table of counted words (``word_key``, ``word``, ``n0``, ``n1``, ... by language) and what was learnt from it."""

    words: DataFrame
    lattice: Lattice  # a column of scores for each language, and the vocabulary's own
    counts: list[_Counts]
    tokens: int  # training words and end tokens
    distinct: int


def _distinct(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, where each stands once, and its summed counts."""
    order = np.argsort(keys)
    edges = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0])) if len(keys) else order
    sums = np.add.reduceat(counts[order], edges) if len(keys) else counts
    return keys[order][edges], order[edges], sums


def _count_words(languages: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=8 << 20):
                found = []
                for piece in slices(part):
                    words = words_of(piece.column("text"), fold=True)
                    model = piece.column("model").to_numpy()[words.owner]
                    keys, first, counts = _distinct(words.hashes, (model[:, None] == np.arange(languages)).astype(np.int32))
                    found.append((keys, counts, words.spelled(first, fold=True)))
                keys, first, counts = _distinct(*(np.concatenate([f[i] for f in found]) for i in (0, 1)))
                spelled = pa.concat_arrays([f[2] for f in found]).take(pa.array(first)).cast(pa.string())
                counted = {f"n{k}": counts[:, k].astype(np.int64) for k in range(languages)}
                yield pa.record_batch({"word_key": keys.view(np.int64), "word": spelled} | counted)

    return count


def train(docs: DataFrame, learn: Column, vocabulary: str, rounds: int = 3) -> LanguageModel:
    """Count the words of all texts, learning from the rows where ``learn`` is true.

    ``vocabulary`` is a SentencePiece model file.  ``rounds`` is the number of
    times piece probabilities are re-estimated.  ``lang`` only groups training
    texts; it may be NULL.  Words that only other rows hold are stored with
    counts of 0, so that they can be scored.
    """
    spark = docs.sparkSession
    learn = F.coalesce(learn, F.lit(False))
    sizes = docs.where(learn).groupBy("lang").count()
    common = sizes.orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()
    rest = (sizes.agg(F.sum("count")).first()[0] or 0) - sum(r["count"] for r in common)
    texts = [r["count"] for r in common] + ([rest] if rest or not common else [])
    model = F.lit(len(texts) - 1)
    for k, row in enumerate(common):
        model = F.when(F.col("lang").eqNullSafe(F.lit(row["lang"])), k).otherwise(model)
    names = [f"n{k}" for k in range(len(texts))]

    folder = work_dir(spark, "word-counts")
    (
        docs.select("text", F.when(learn, model).otherwise(-1).alias("model"))
        .mapInArrow(_count_words(len(texts)), f"word_key long, word string, {', '.join(f'{n} long' for n in names)}")
        .groupBy("word_key").agg(F.first("word").alias("word"), *[F.sum(n).alias(n) for n in names])
        .write.parquet(folder)
    )
    words = spark.read.parquet(folder)
    found = words.agg(
        F.count_if(sum(F.col(n) for n in names) > 0),
        *[x for n in names for x in (F.coalesce(F.sum(n), F.lit(0)), *(F.count_if(c) for c in (F.col(n) > 0, F.col(n) == 1, F.col(n) == 2)))],
    ).first()
    counts = []
    for k, n_texts in enumerate(texts):
        n_words, distinct, once, twice = found[1 + 4 * k : 5 + 4 * k]
        counts.append(_Counts(n_texts, n_words, distinct, once / (once + 2 * twice) if once and twice else 0.5))

    given = Lattice.of_vocabulary(vocabulary)
    lattices = [given] * len(texts)
    for _ in range(rounds):
        # At most one row per language and piece of the vocabulary, whatever the corpus.
        sums = _expected(words.select("word", *names), lattices).groupBy("model", "piece").agg(F.sum("expected")).toPandas()
        expected = np.zeros((len(texts), len(lattices[0].keys)))
        expected[sums.iloc[:, 0], sums.iloc[:, 1]] = sums.iloc[:, 2]
        lattices = [m.trained(e, c.distinct) for m, e, c in zip(lattices, expected, counts, strict=True)]
    return LanguageModel(
        words, Lattice.side_by_side([*lattices, given]), counts, sum(c.words + c.texts for c in counts), found[0] + any(texts)
    )


def _expected(words: DataFrame, lattices: list[Lattice]) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(lattices), len(lattices[0].keys)))
        for batch in gathered(batches):
            for k, lattice in enumerate(lattices):
                total[k] += lattice.expected_counts(batch.filter(pc.greater(batch.column(f"n{k}"), 0)).column("word"))
        models, pieces = np.nonzero(total)
        yield pa.record_batch({"model": models, "piece": pieces, "expected": total[models, pieces]})

    return words.mapInArrow(count, "model long, piece long, expected double")


def _probabilities(model: LanguageModel) -> DataFrame:
    """Each word's training count over all languages, and its base-10 log probability in each (``p0``, ``p1``, ...).

    ``spelled`` is that under the vocabulary alone.
    """
    lattice, counts = model.lattice, model.counts

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches):
            spelled = lattice.log_probability(batch.column("word"))
            out = {
                "word_key": batch.column("word_key"), "count": np.zeros(batch.num_rows, np.int64),
                "spelled": (spelled[:, -1] / np.log(10)).astype(np.float32),
            }
            for k, c in enumerate(counts):
                seen = batch.column(f"n{k}").to_numpy()
                out["count"] += seen
                # Discounted counts, and what they leave goes to spelled words; one count more keeps those possible.
                left = np.log(c.discount * c.distinct + 1) + spelled[:, k]
                with np.errstate(divide="ignore"):
                    own = np.log(np.maximum(seen - c.discount, 0))
                out[f"p{k}"] = ((np.logaddexp(own, left) - np.log(c.words + c.texts + 2)) / np.log(10)).astype(np.float32)
            yield pa.record_batch(out)

    columns = ", ".join(f"p{k} float" for k in range(len(counts)))
    return model.words.mapInArrow(score, f"word_key long, count long, spelled float, {columns}")


def _once(keys: np.ndarray) -> np.ndarray:
    """The distinct keys in ascending order; sorting is several times as fast here as the hashing of ``numpy.unique``."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]


def _chunk_words(docs: pa.Table) -> pa.Table:
    keys = _once(np.concatenate([_once(words_of(p.column("text"), fold=True).hashes) for p in slices(docs)]))
    return pa.table({"word_key": keys.view(np.int64), "chunk": np.full(len(keys), docs.column("chunk")[0].as_py(), np.int32)})


def _score_chunk(counts: list[_Counts], tokens: int, distinct: int):
    texts = sum(c.texts for c in counts)
    # Each language's share of the texts, and the probability of its end token.
    start = np.log10([(c.texts + 1) * (c.texts + 1) / (texts + len(counts)) / (c.words + c.texts + 2) for c in counts])
    base_total = np.log10(tokens + 0.1 * (distinct + 1))

    def score(docs: pa.Table, known: pa.Table) -> pa.Table:
        keys = known.column("word_key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys, seen = keys[order], known.column("count").to_numpy()[order]
        each = [seen > 0, np.log10(seen + 0.1) - base_total]
        each += [known.column(c).to_numpy()[order].astype(np.float64) for c in ("spelled", *(f"p{k}" for k in range(len(counts))))]
        index = HashIndex(keys)
        out = [np.zeros((0, len(each) + 1))]
        for part in slices(docs):
            words = words_of(part.column("text"), fold=True)
            at = index.find(words.hashes)
            sums = [np.bincount(words.owner, x[at], minlength=part.num_rows) if len(at) else np.zeros(part.num_rows) for x in each]
            out.append(np.stack([words.counts, *sums], axis=1))
        sums = np.concatenate(out)
        return pa.table({
            "doc_id": docs.column("doc_id"),
            "n_tokens": sums[:, 0].astype(np.int64) + 1,
            "n_known": sums[:, 1].astype(np.int64) + (texts > 0),
            "base_score": sums[:, 2] + np.log10(texts + 0.1) - base_total,
            "score": np.logaddexp.reduce((sums[:, 4:] + start) * np.log(10), axis=1) / np.log(10),
            "lattice_score": sums[:, 3],
        })

    return score


def _with_words_of(docs: DataFrame, model: LanguageModel) -> LanguageModel:
    """The model with the words of ``docs`` that it has not met, each with counts of 0."""
    names = model.words.columns[2:]
    met = docs.select("text", F.lit(-1).alias("model")).mapInArrow(_count_words(len(names)), model.words.schema)
    new = met.groupBy("word_key").agg(*[F.first(c).alias(c) for c in met.columns[1:]]).join(model.words, "word_key", "left_anti")
    return replace(model, words=model.words.unionByName(new))


def score_texts(docs: DataFrame, model: LanguageModel, counted: bool = False) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score, lattice_score`` of every text.

    ``score`` is the base-10 logarithm of the text's probability under the
    model; ``base_score`` that of plain word counts, each raised by 0.1;
    ``lattice_score`` that of spelling its words with the subword vocabulary
    alone, over all segmentations.  ``counted`` says that all texts were among
    those given to :func:`train`, which saves looking for new words.  NULL and
    empty texts consist of the end token; repeated rows are scored each; other
    columns are ignored.
    """
    model = model if counted else _with_words_of(docs, model)
    chunks = in_chunks(docs, chunk_bytes=CHUNK_BYTES)
    asked = chunks.groupBy("chunk").applyInArrow(_chunk_words, "word_key long, chunk int")
    known = asked.join(_probabilities(model), "word_key")
    return chunks.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
        _score_chunk(model.counts, model.tokens, model.distinct),
        "doc_id long, n_tokens long, n_known long, base_score double, score double, lattice_score double",
    )


def language_model_scores(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Score every document with a model of nine tenths of them; the others show how it does on new text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(docs, ~in_fold(10, 0), vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return score_texts(docs, model, counted=True).select(
        "doc_id", in_fold(10, 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "lattice_score",
    )
