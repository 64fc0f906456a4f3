"""Spelling probabilities against a list of all segmentations, and scores of new texts."""

from __future__ import annotations

import math
import os
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from formsight.llm import lm_score
from formsight.llm.lattice import Lattice, _hash
from formsight.llm.text import HashIndex
from tests.llm.conftest import story, words


def segmentations(word: bytes, pieces: dict[bytes, float]) -> list[list[bytes]]:
    if not word:
        return [[]]
    return [[word[:n], *rest] for n in range(1, len(word) + 1) if word[:n] in pieces for rest in segmentations(word[n:], pieces)]


def test_words_sum_over_all_segmentations():
    pieces = {p: 1 / (3 + i) for i, p in enumerate([b" ", b"a", b"b", b"ab", b" a", b"ba", b"aba", b" abab", b"bb"])}
    keys = np.array([_hash(p) for p in pieces], np.uint64)
    order = np.argsort(keys)
    lattice = Lattice(keys[order], np.log(list(pieces.values()))[order], math.log(0.25), max(map(len, pieces)))
    tried = ["", "a", "abab", "b", "bbbbb", "abbababbab", "aaaa", "abab"]
    got, expected = lattice.log_probability(pa.array(tried)), dict.fromkeys(pieces, 0.0)
    for word, value in zip(tried, got, strict=True):
        ways = segmentations(b" " + word.encode(), pieces)
        chances = [math.prod(pieces[p] for p in way) for way in ways]
        assert value == pytest.approx(math.log(sum(chances) * 0.25))
        for way, chance in zip(ways, chances, strict=True):
            for piece in way:
                expected[piece] += chance / sum(chances)
    assert lattice.expected_counts(pa.array(tried)) == pytest.approx(np.array(list(expected.values()))[order])
    both = Lattice.side_by_side([lattice, lattice.trained(np.ones(len(pieces)), 5)]).log_probability(pa.array(tried))
    assert both[:, 0] == pytest.approx(got) and both.shape == (len(tried), 2)


def test_text_without_spaces_takes_seconds(vocabularies):
    lattice = Lattice.of_vocabulary(os.path.join(vocabularies, lm_score.VOCABULARY))
    unbroken = [story(i, 300).replace(" ", "") for i in range(40)] + ["\u65e5\u672c\u8a9e" * 11_000]
    begun = time.monotonic()
    assert (lattice.log_probability(pa.array(unbroken)) < -1000).all()
    assert time.monotonic() - begun < 20


def test_new_texts_are_scored_like_known_ones(spark, docs, rows, vocabularies):
    file = os.path.join(vocabularies, lm_score.VOCABULARY)
    new = F.col("doc_id").isin(4, 5, 6, 13)
    seen_all, seen_some = lm_score.train(docs, ~new, file), lm_score.train(docs.where(~new), F.lit(True), file)
    known = {r["doc_id"]: r for r in lm_score.score_texts(docs, seen_all, counted=True).collect()}
    got = {r["doc_id"]: r for r in lm_score.score_texts(docs.where(new), seen_some).collect()}
    assert sorted(got) == [4, 5, 6, 13]
    for i, r in got.items():
        assert tuple(r) == pytest.approx(tuple(known[i]), rel=1e-5)

    # The vocabulary's own part, by listing every way to spell each word.
    vocabulary = SentencePieceProcessor(model_file=file)
    ranked = sorted(((vocabulary.get_score(i), vocabulary.id_to_piece(i).replace("\u2581", " ").encode()) for i in range(vocabulary.get_piece_size())
                     if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i))), reverse=True)
    weights: dict[bytes, float] = {}
    for piece in [p for _, p in ranked if b" " not in p[1:]] + [bytes([b]) for b in range(255, -1, -1)]:
        weights.setdefault(piece, 1 / (len(weights) + 2))
    total = sum(weights.values())
    pieces = {p: 0.75 * w / total for p, w in weights.items()}
    chances = [sum(math.prod(pieces[p] for p in way) for way in segmentations(b" " + w.encode(), pieces)) / 4 for w in words(rows[13][1])]
    assert got[13]["lattice_score"] == pytest.approx(sum(map(math.log10, chances)), rel=1e-5) and got[6]["lattice_score"] == 0


def test_hashes_are_found_like_by_binary_search():
    random = np.random.default_rng(3)
    crowded = np.arange(50, dtype=np.uint64)  # all with the same leading bits
    for keys in (np.zeros(0, np.uint64), random.integers(0, 2**64, 5000, np.uint64), crowded, np.append(crowded, np.uint64(2**64 - 1))):
        keys = np.unique(keys)
        wanted = np.concatenate([keys, random.integers(0, 2**64, 500, np.uint64), crowded, np.array([0, 2**64 - 1], np.uint64)])
        assert (HashIndex(keys).find(wanted) == np.searchsorted(keys, wanted)).all()
