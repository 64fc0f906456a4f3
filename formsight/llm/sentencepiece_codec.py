"""Encode texts into SentencePiece ids by a shared-prefix Viterbi search, and decode them exactly.

A text is cut into marked words: a word keeps the spaces before it, written as
the vocabulary's space mark.  Distinct words are sorted, which lists them as a
walk down a trie.  The search keeps the best segmentation of every prefix, so a
word only extends what it does not share with the word before it.

Characters the vocabulary lacks, and a literal space mark, become byte pieces,
so decoding restores every text.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from formsight.llm.segments import SegmentEncoder
from formsight.llm.text import slices, text_bytes

VOCABULARY = "piece_bpe_32k.model"
RANK_COST = 0.01
_MARK = "▁"


def _word_starts(data: np.ndarray) -> np.ndarray:
    """A word starts at a space behind something else; a line feed stands alone."""
    starts = np.zeros(len(data), bool)
    starts[1:] = (data[1:] == 32) & (data[:-1] != 32) | (data[1:] == 10) | (data[:-1] == 10)
    return starts


class Codec:
    """The pieces of a SentencePiece model file.

    A piece costs 1 and a little for its rank by score: the fewest pieces win,
    and among as many the better ones, which is near to what merging by rank gives.
    """

    def __init__(self, model: bytes):
        vocabulary = SentencePieceProcessor(model_proto=model)
        n = vocabulary.get_piece_size()
        self.bytes = {}
        spelled, scored = [b""] * n, []
        for i in range(n):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                spelled[i] = bytes([int(piece[3:5], 16)])
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i)):
                spelled[i] = piece.replace(_MARK, " ").encode()
                scored.append((-vocabulary.get_score(i), i, piece.replace(_MARK, " ")))
        if len(self.bytes) < 256:
            raise ValueError("the vocabulary needs a piece for every byte")
        self.pieces = {piece: (1 + RANK_COST * math.log(rank + 1), i) for rank, (_, i, piece) in enumerate(sorted(scored))}
        self.byte_cost = 2 * (1 + RANK_COST * math.log(len(self.pieces) + 1))
        self.longest = max(map(len, self.pieces))
        sizes = np.array([len(s) for s in spelled])
        self.ends, self.spelled = np.cumsum(sizes), np.frombuffer(b"".join(spelled), np.uint8)

    def encode(self, words: list[str]) -> list[list[int]]:
        """The cheapest ids of each word; ``words`` are sorted so that neighbours share prefixes."""
        pieces, longest = self.pieces, self.longest
        cost, back, out, last = [0.0], [(0, ())], [], ""
        for word in words:
            shared = len(os.path.commonprefix((word, last)))
            del cost[shared + 1 :], back[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                raw = word[end - 1].encode()
                best, step = cost[end - 1] + self.byte_cost * len(raw), None
                for start in range(max(0, end - longest), end):
                    found = pieces.get(word[start:end])
                    if found and cost[start] + found[0] < best:
                        best, step = cost[start] + found[0], (start, (found[1],))
                cost.append(best)
                back.append(step or (end - 1, tuple(self.bytes[b] for b in reversed(raw))))
            ids, at = [], len(word)
            while at:
                at, step = back[at]
                ids.extend(step)
            out.append(ids[::-1])
            last = word
        return out

    def decode(self, ids: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that ``ids`` spell, and the bounds in them of the texts bounded by ``edges`` in ``ids``."""
        ends = self.ends[ids]
        sizes = ends - np.where(ids > 0, self.ends[ids - 1], 0)
        stops = np.concatenate([[0], np.cumsum(sizes)])
        return self.spelled[np.repeat(ends - stops[1:], sizes) + np.arange(stops[-1])], stops[edges]


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> tuple[Codec, SegmentEncoder]:
    codec = Codec(model)
    return codec, SegmentEncoder(_word_starts, codec.encode)


def _encode(model: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encoder = _loaded(model)
        for batch in batches:
            for part in slices(batch):
                ids, edges = encoder(part.column("text"))
                pieces = pa.ListArray.from_arrays(edges.astype(np.int32), ids)
                yield pa.RecordBatch.from_arrays([*part.columns, pieces], [*part.schema.names, "piece_ids"])

    return encode


def _check(model: bytes):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, _ = _loaded(model)
        for batch in batches:
            for part in slices(batch):
                pieces = part.column("piece_ids")
                edges = pieces.offsets.to_numpy()
                data, bounds = codec.decode(pieces.values.to_numpy()[edges[0] : edges[-1]], edges - edges[0])
                texts, offsets = text_bytes(part.column("text"))
                same = [np.array_equal(data[a:b], texts[c:d]) for a, b, c, d in zip(bounds[:-1], bounds[1:], offsets[:-1], offsets[1:], strict=True)]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "n_pieces": np.diff(edges).astype(np.int64), "piece_ids": pieces, "restored": pa.array(same, pa.bool_())})

    return check


def _model(vocabulary: str | None) -> bytes:
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


def encode_pieces(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``piece_ids``, the ids of each text; it replaces a column of that name.

    ``vocabulary`` is a SentencePiece model file with byte pieces.  NULL and
    empty texts have no ids; repeated rows and other columns stay as they are.
    """
    docs = docs.drop("piece_ids")
    schema = docs.withColumn("piece_ids", F.array().cast("array<int>")).schema
    return docs.mapInArrow(_encode(_model(vocabulary)), schema)


def decode_pieces(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text that ``piece_ids`` spell; NULL ids spell an empty text."""
    model = _model(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, _ = _loaded(model)
        for batch in batches:
            texts = []
            for ids in batch.column("piece_ids"):
                ids = np.array(ids.as_py() or [], np.int64)
                texts.append(codec.decode(ids, np.array([0, len(ids)]))[0].tobytes().decode())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(decode, encoded.withColumn("decoded", F.lit("")).schema)


def piece_round_trip(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's piece ids, and whether decoding them restores its text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = _model(vocabulary)
    encode, check = _encode(model), _check(model)
    # Both steps run in one worker process, which loads the vocabulary and holds each text once.
    return docs.mapInArrow(lambda batches: check(encode(batches)), "doc_id long, n_pieces long, piece_ids array<int>, restored boolean")
