"""Marginal probability of a word under a subword vocabulary: the sum over all its segmentations.

Many words are scored together: one log-space forward step per position extends
every segmentation that ends there, in all words at once.  So the number of
steps is the length of the longest word, and text without spaces is no
different from any other.  A word is spelled as its UTF-8 bytes behind a space
that marks its start; single bytes are always in the vocabulary, so every word
has a segmentation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from formsight.llm.text import _BASE, _BYTE, _INVERSE, HashIndex, powers, text_bytes

_MARK = "▁"
# Leading hash bits by which most spans that are no piece are told at once.
_SHOWN = np.uint64(64 - 22)
# Bytes of words scored at once; a longer word stands alone.
_CELLS = 1 << 15


def _hash(piece: bytes) -> int:
    data = np.frombuffer(piece, np.uint8)
    return int((_BYTE[data] * powers(_BASE, len(data))).sum(dtype=np.uint64))


@dataclass(frozen=True)
class Lattice:
    """Pieces by ascending hash, the log probability of each, and that of a word's end.

    ``scores`` may hold a column for each of several models over the same pieces.
    """

    keys: np.ndarray
    scores: np.ndarray
    end: float | np.ndarray
    longest: int

    @classmethod
    def of_vocabulary(cls, model_file: str) -> Lattice:
        """Start from a SentencePiece vocabulary: its scores give each piece's rank, and frequency falls as 1 / rank."""
        vocabulary = SentencePieceProcessor(model_file=model_file)
        scored = [(-np.inf, bytes([b])) for b in range(256)]
        for i in range(vocabulary.get_piece_size()):
            spelled = vocabulary.id_to_piece(i).replace(_MARK, " ").encode()
            special = vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i)
            if not special and b" " not in spelled[1:]:
                scored.append((vocabulary.get_score(i), spelled))
        best: dict[bytes, float] = {}
        for score, piece in sorted(scored, reverse=True):
            best.setdefault(piece, 1 / (len(best) + 2))
        keys = np.array([_hash(p) for p in best], np.uint64)
        order = np.argsort(keys)
        weights = np.array(list(best.values()))[order]
        end = 1 / 4  # a word has about three pieces before training says otherwise
        return cls(keys[order], np.log(weights / weights.sum() * (1 - end)), float(np.log(end)), max(map(len, best)))

    def trained(self, expected: np.ndarray, words: int) -> Lattice:
        """The same pieces with probabilities from their expected counts in ``words`` words."""
        counts = expected + 0.01
        total = counts.sum() + words + 1
        return replace(self, scores=np.log(counts / total), end=float(np.log((words + 1) / total)))

    @classmethod
    def side_by_side(cls, models: list[Lattice]) -> Lattice:
        """Models over the same pieces, scored in one pass."""
        scores = np.stack([m.scores for m in models], axis=1)
        return replace(models[0], scores=scores, end=np.array([m.end for m in models]))

    @cached_property
    def _shown(self) -> np.ndarray:
        shown = np.zeros(1 << 22, bool)
        shown[self.keys >> _SHOWN] = True
        return shown

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self.keys, spare_bits=4)

    def _edges(self, words: _Spelled) -> _Edges:
        """Every span of the words that is a piece."""
        n = len(words.cells)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[words.cells] * powers(_BASE, n), out=sums[1:])
        back = powers(_INVERSE, n)
        owner = np.repeat(np.arange(len(words.starts)), words.sizes)
        place = np.arange(n) - words.starts[owner]
        left = words.sizes[owner] - place
        found = []
        for width in range(1, min(self.longest, int(words.sizes.max())) + 1):
            spans = (sums[width:] - sums[:-width]) * back[: n - width + 1]
            may = np.flatnonzero(self._shown[spans >> _SHOWN] & (left[: n - width + 1] >= width))
            shown = spans[may]
            pieces = np.minimum(self._index.find(shown), len(self.keys) - 1)
            hit = self.keys[pieces] == shown
            start = may[hit]
            found.append((start + owner[start], start + owner[start] + width, place[start], place[start] + width, pieces[hit]))
        return _Edges(*map(np.concatenate, zip(*found, strict=True)))

    def _sums(self, count: int, known: np.ndarray, edges: _Edges) -> np.ndarray:
        """Log-sum of all ways from the ``known`` states to each of ``count`` states."""
        narrow = np.min_scalar_type(count)  # 16 bits sort fastest
        order = np.lexsort((edges.target.astype(narrow), (edges.step - edges.step.min()).astype(narrow)))
        source, target, step, pieces = edges.source[order], edges.target[order], edges.step[order], edges.pieces[order]
        first = np.flatnonzero(np.diff(target, prepend=-1))
        bounds = np.append(first, len(order))
        total = np.full((count, *self.scores.shape[1:]), -np.inf)
        total[known] = 0
        for a, b in pairwise([*np.flatnonzero(np.diff(step[first], prepend=step[0] - 1)), len(first)]):
            ways = slice(bounds[a], bounds[b])
            total[target[first[a:b]]] = np.logaddexp.reduceat(total[source[ways]] + self.scores[pieces[ways]], first[a:b] - first[a])
        return total

    def log_probability(self, words: pa.Array) -> np.ndarray:
        """Natural log of each word's probability, summed over its segmentations."""
        out = np.zeros((len(words), *self.scores.shape[1:]))
        for some in _spelled(words):
            begin, end = some.states
            out[some.which] = self._sums(end[-1] + 1, begin, self._edges(some))[end] + self.end
        return out

    def expected_counts(self, words: pa.Array) -> np.ndarray:
        """How often each piece is expected in the words, over all segmentations weighted by probability."""
        total = np.zeros(len(self.keys))
        for some in _spelled(words):
            begin, end = some.states
            edges = self._edges(some)
            forward = self._sums(end[-1] + 1, begin, edges)
            backward = self._sums(end[-1] + 1, end, edges.reversed())
            whole = np.repeat(forward[end], some.sizes + 1)
            share = np.exp(forward[edges.source] + self.scores[edges.pieces] + backward[edges.target] - whole[edges.source])
            total += np.bincount(edges.pieces, share, minlength=len(total))
        return total


@dataclass(frozen=True)
class _Edges:
    """Pieces that lead from one state to another.

    A state is a place between two bytes of a word; a piece's end is reached at
    ``step``, when all that leads to its start is known.
    """

    source: np.ndarray
    target: np.ndarray
    start: np.ndarray
    step: np.ndarray
    pieces: np.ndarray

    def reversed(self) -> _Edges:
        return _Edges(self.target, self.source, -self.step, -self.start, self.pieces)


@dataclass(frozen=True)
class _Spelled:
    """Some words: their positions, their bytes, each word's behind a space, and where each starts."""

    which: np.ndarray
    cells: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @property
    def states(self) -> tuple[np.ndarray, np.ndarray]:
        """The first and the last state of each word."""
        begin = self.starts + np.arange(len(self.starts))
        return begin, begin + self.sizes


def _spelled(words: pa.Array) -> Iterator[_Spelled]:
    """The words in groups of similar length."""
    data, offsets = text_bytes(words)
    lengths = np.diff(offsets)
    order = np.argsort(lengths, kind="stable")
    ends = np.cumsum(lengths[order] + 1)
    at = 0
    while at < len(order):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _CELLS, side="right")))
        which = order[at:to]
        sizes = lengths[which] + 1
        starts = np.cumsum(sizes) - sizes
        # Each word's bytes, and the one before them, which becomes the space.
        source = np.repeat(offsets[which] - 1 - starts, sizes) + np.arange(sizes.sum())
        cells = data[source] if len(data) else np.zeros(len(source), np.uint8)
        cells[starts] = 32
        yield _Spelled(which, cells, starts, sizes)
        at = to
