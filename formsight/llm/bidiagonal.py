"""Singular values and right singular vectors of one small matrix, by quotient differences.

Householder reflections bring the matrix to upper bidiagonal form, which keeps
its singular values.  Shifted differential quotient-difference steps (dqds) then
find each of them to nearly full relative accuracy, however small it is next to
the others.  A twisted factorisation of the shifted matrix gives the vector of a
value in one sweep from both ends.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_TINY = np.finfo(float).tiny
# Squared singular values closer than this share count as a cluster, whose vectors are made orthogonal.
_CLOSE = 1e-3


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit ``v`` so that ``x - 2 v (v @ x)`` is zero but for its first entry; zero if it is already."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size and x[1:].any() else np.zeros_like(v)


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of ``left @ matrix @ right``, and ``right``."""
    a, n = matrix.astype(float), len(matrix)
    right = np.eye(n)
    for i in range(n):
        v = _reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i + 2 < n:
            v = _reflector(a[i, i + 1 :])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
            right[:, i + 1 :] -= 2 * np.outer(right[:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _dqds(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """One step; None if the shift exceeds the smallest value.  The last array tells how far it may be raised."""
    new_q, new_e, room = np.empty_like(q), np.empty_like(e), np.empty_like(q)
    d = q[0] - shift
    for k in range(len(e)):
        if d < 0:
            return None
        room[k] = d
        new_q[k] = d + e[k]
        ratio = q[k + 1] / max(new_q[k], _TINY)
        new_e[k] = e[k] * ratio
        d = d * ratio - shift
    new_q[-1] = room[-1] = d
    return None if d < 0 else (new_q, new_e, room)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """All of them, largest first, for a bidiagonal matrix."""
    found, q = [], diagonal**2
    # Values this far below the largest are taken for zero.
    parts = [(np.maximum(q, _TINY + q.max() * _EPS**4), above**2, 0.0)]
    while parts:
        q, e, base = parts.pop()
        while len(q) > 1:
            split = np.flatnonzero(e <= _EPS**2 * (base + q[:-1]))
            if len(split):
                at = split[-1] + 1
                parts.append((q[:at], e[: at - 1], base))
                q, e = q[at:], e[at:]
                continue
            # Without a shift, the inverse's diagonal is 1 / room, and its sum bounds the smallest value from below.
            q, e, room = _dqds(q, e, 0.0)
            shift = (1 - 4 * len(q) * _EPS) / np.sum(1 / np.maximum(room, _TINY))
            stepped = _dqds(q, e, shift) if shift > _EPS * base else None
            if stepped:
                q, e, _ = stepped
                base += shift
        found.append(base + q[0])
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """The unit vector that belongs to one squared singular value."""
    n, d = len(diagonal), diagonal**2
    lower = above / diagonal[:-1]
    down, up = np.zeros(max(n - 1, 0)), np.zeros(max(n - 1, 0))
    s, p = np.full(n, -value), np.empty(n)

    def solid(x: float) -> float:
        return x if abs(x) > _TINY else _TINY

    for k in range(n - 1):
        down[k] = d[k] * lower[k] / solid(s[k] + d[k])
        s[k + 1] = down[k] * lower[k] * s[k] - value
    p[-1] = d[-1] - value
    for k in range(n - 2, -1, -1):
        ratio = d[k] / solid(d[k] * lower[k] ** 2 + p[k + 1])
        up[k] = lower[k] * ratio
        p[k] = p[k + 1] * ratio - value
    z = np.zeros(n)
    twist = int(np.argmin(np.abs(s + p + value)))
    z[twist] = 1
    for k in range(twist - 1, -1, -1):
        z[k] = -down[k] * z[k + 1]
    for k in range(twist, n - 1):
        z[k + 1] = -up[k] * z[k]
    return z / np.linalg.norm(z)


def leading_directions(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest squared singular values above rounding, and a row with the right vector of each."""
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(0), np.zeros((0, len(matrix)))
    diagonal, above, right = bidiagonal(matrix / scale)
    diagonal = np.where(np.abs(diagonal) < _EPS**2, _EPS**2, diagonal)
    values = squared_singular_values(diagonal, above)
    values = values[:k][values[:k] > (len(matrix) * _EPS) ** 2 * values[0]]
    normal = np.diag(np.append(diagonal**2, 0)[: len(diagonal)]) + np.diag(np.append(0, above**2)) + np.diag(diagonal[:-1] * above, 1) + np.diag(diagonal[:-1] * above, -1)
    vectors = np.zeros((len(values), len(matrix)))
    random = np.random.default_rng(0)
    for i, value in enumerate(values):
        z = _twisted(diagonal, above, value)
        near = vectors[:i][values[:i] - value <= _CLOSE * value]
        if len(near):
            # Equal values share a plane, where the factorisation may give the same vector again.
            rest = z - near.T @ (near @ z)
            z = rest if np.linalg.norm(rest) > 0.5 else random.normal(size=len(z))
            shifted = normal - value * (1 + 8 * _EPS) * np.eye(len(z))
            for _ in range(3):
                z = np.linalg.solve(shifted, z / np.linalg.norm(z))
                z -= near.T @ (near @ z)
                z -= near.T @ (near @ z)
            z /= np.linalg.norm(z)
        vectors[i] = z
    return values * scale**2, vectors @ right.T
