"""Leading right singular vectors of a small triangular factor, by the quotient-difference method.

The matrix is brought to upper bidiagonal form by Householder reflections. The
squares of the bidiagonal's entries are a qd array, whose differential steps
(dqds) involve no subtraction but that of the shift, so small values come out
as accurately as large ones. Each vector then comes from a twisted factorisation
of the bidiagonal's Gram matrix, begun at both ends and joined where it fits best.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps

#: Two squared singular values this close, relative to the larger one, have their vectors made orthogonal.
CLOSE = 1e-3


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B, and the orthogonal V, for `matrix` = U B V'."""
    a = np.array(matrix, float)
    size = len(a)
    v = np.eye(size)
    for i in range(size):
        w = _reflector(a[i:, i])
        a[i:, i:] -= np.outer(w, w @ a[i:, i:])
        if i + 2 < size:
            w = _reflector(a[i, i + 1 :])
            a[i:, i + 1 :] -= np.outer(a[i:, i + 1 :] @ w, w)
            v[:, i + 1 :] -= np.outer(v[:, i + 1 :] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _reflector(x: np.ndarray) -> np.ndarray:
    """w with (I - w w') x along the first axis; zeros if x is zero."""
    length = np.linalg.norm(x)
    if length == 0:
        return np.zeros_like(x)
    w = x / length
    w[0] += np.copysign(1, w[0])
    return w / np.sqrt(abs(w[0]))


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of an upper bidiagonal matrix's singular values, largest first, by dqds."""
    q, e = diagonal**2, upper**2
    found, shifted = [], 0.0
    while len(q):
        if len(q) == 1 or e[-1] <= (EPS / 4) ** 2 * (q[-1] + shifted) or q[-1] + e[-1] == 0:
            found.append(q[-1] + shifted)
            q, e = q[:-1], e[:-1]
            continue
        shift = max(0.0, q[-1] - np.sqrt(q[-1] * e[-1]) - e[-1])
        for s in (shift, shift / 4, 0.0):
            step = _dqds(q, e, s)
            if step is not None:
                break
        q, e = step
        shifted += s
    return np.sort(found)[::-1]


def _dqds(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One differential qd step, or None if the shift exceeds the smallest value."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i] = e[i] * ratio
        d = (d * ratio if new_q[i] else q[i + 1]) - shift
    new_q[-1] = d
    return None if d < 0 else (new_q, new_e)


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers from the top and from the bottom of B'B - value, and how far each twist is from singular."""
    size = len(diagonal)
    pivots, factors = diagonal**2, upper / diagonal[:-1]
    tiny = EPS**2 * max(value, pivots.max())
    away = lambda x: x if abs(x) > tiny else tiny
    top, bottom = np.empty(size - 1), np.empty(size - 1)
    s, p = np.empty(size), np.empty(size)
    s[0], p[-1] = -value, pivots[-1] - value
    for i in range(size - 1):
        top[i] = pivots[i] * factors[i] / away(s[i] + pivots[i])
        s[i + 1] = top[i] * factors[i] * s[i] - value
    for i in range(size - 2, -1, -1):
        ratio = pivots[i] / away(pivots[i] * factors[i] ** 2 + p[i + 1])
        bottom[i] = factors[i] * ratio
        p[i] = p[i + 1] * ratio - value
    return top, bottom, np.abs(s + p + value)


def _vector(top: np.ndarray, bottom: np.ndarray, twist: int) -> np.ndarray:
    z = np.zeros(len(top) + 1)
    z[twist] = 1
    for i in range(twist - 1, -1, -1):
        z[i] = -top[i] * z[i + 1]
    for i in range(twist, len(top)):
        z[i + 1] = -bottom[i] * z[i]
    return z / np.linalg.norm(z)


def leading_directions(factor: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of a square matrix, and their right singular vectors as columns.

    At most `most`, and only those that differ from zero beyond rounding.
    """
    scale = np.abs(factor).max(initial=0)
    if scale == 0:
        return np.empty(0), np.empty((len(factor), 0))
    diagonal, upper, v = bidiagonalise(factor / scale)
    least = EPS * np.abs(diagonal).max(initial=np.abs(upper).max(initial=0))
    diagonal = np.where(np.abs(diagonal) < least, least, diagonal)  # a pivot of zero would end the factorisation
    values = squared_singular_values(diagonal, upper)
    values = values[values > (len(values) * EPS) ** 2 * 16 * values[0]][:most]
    found: list[np.ndarray] = []
    for value in values:
        top, bottom, misfit = _twisted(diagonal, upper, value)
        near = [z for z, other in zip(found, values) if other - value <= CLOSE * other]
        for twist in np.argsort(misfit, kind="stable"):
            z = _vector(top, bottom, twist)
            for _ in range(2):
                for other in near:
                    z = z - other * (other @ z)
            length = np.linalg.norm(z)
            if length > 0.1:  # else it repeats a vector already found: another twist gives the next one
                break
        found.append(z / length)
    return values * scale**2, v @ np.array(found).T
