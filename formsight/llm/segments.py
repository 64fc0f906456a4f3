"""Encode texts segment by segment, running the encoder once per distinct segment.

Where an encoder never joins two neighbouring segments, a text's token ids are
those of its segments in order.  Natural text repeats its words, so most
segments are found in the cache and placed with numpy.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from formsight.llm.text import _BASE, _BYTE, _INVERSE, mix, powers, text_bytes

# Distinct segments kept by one worker process; some 40 bytes each.
MAX_CACHED = 1_500_000
# Segments encoded at once: encoders return objects far larger than the ids.
_AT_ONCE = 1 << 14


class SegmentEncoder:
    """``cut`` marks the bytes that begin a segment; ``encode`` gives the ids of distinct segments, sorted by their bytes."""

    def __init__(self, cut: Callable[[np.ndarray], np.ndarray], encode: Callable[[list[str]], list[list[int]]]):
        self.cut, self.encode = cut, encode
        self._forget()

    def _forget(self) -> None:
        # Hashes of known segments, ascending, and the place of each one's ids.
        self.keys, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _known(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        return known

    def _learn(self, keys: np.ndarray, segments: list[str]) -> None:
        order = sorted(range(len(segments)), key=segments.__getitem__)
        sizes, ids = [], [self.ids]
        for at in range(0, len(order), _AT_ONCE):
            found = self.encode([segments[i] for i in order[at : at + _AT_ONCE]])
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter((i for f in found for i in f), np.int32, sizes[-1].sum()))
        rows = np.empty(len(order), np.int64)
        rows[order] = len(self.keys) + np.arange(len(order))
        at = np.searchsorted(self.keys, keys)
        self.keys, self.rows = np.insert(self.keys, at, keys), np.insert(self.rows, at, rows)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes))])
        self.ids = np.concatenate(ids)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and each text's bounds in them.  NULL counts as empty."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        begins = self.cut(data)
        begins[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(begins)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * powers(_BASE, len(data)), out=sums[1:])
        ends = np.append(starts[1:], len(data))
        hashes = mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts])
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        missing = np.flatnonzero(~self._known(keys))
        if len(missing):
            if len(self.keys) + len(missing) > MAX_CACHED:
                self._forget()
                missing = np.arange(len(keys))  # the cache starts anew with this batch
            spelled = [data[a:b].tobytes().decode() for a, b in zip(starts[first[missing]], ends[first[missing]], strict=True)]
            self._learn(keys[missing], spelled)
        rows = self.rows[np.searchsorted(self.keys, keys)][which]
        begin, sizes = self.starts[rows], self.starts[rows + 1] - self.starts[rows]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(begin - stops[:-1], sizes) + np.arange(stops[-1])]
        return ids, stops[np.searchsorted(starts, offsets)]
