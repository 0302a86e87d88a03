"""Leading eigenvalues and eigenvectors of a small symmetric matrix.

The matrix is reduced to a tridiagonal one by Householder reflections. Counting
sign changes of a Sturm sequence tells how many eigenvalues lie below a number,
so each wanted eigenvalue is found by bisection on its own, without the others.
Inverse iteration gives its vector.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the largest have their vectors made orthogonal to each other.
CLUSTER = 1e-3
_EPS = np.finfo(float).eps


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit reflection vectors, in the order applied."""
    a, reflections = np.array(matrix, float), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        reflections.append(v)
        # (I - 2vv')A(I - 2vv') as one symmetric update of the lower right block.
        rest = a[k + 1:, k + 1:]
        w = rest @ v
        w = 2 * (w - (v @ w) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        a[k, k + 1:] = a[k + 1:, k]
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_below(diagonal: list[float], squares: list[float], x: float, least: float) -> int:
    """Number of eigenvalues below ``x``: the negative terms of the Sturm sequence."""
    below, q = 0, 1.0
    for d, e in zip(diagonal, squares):
        q = d - x - e / q
        if abs(q) < least:
            q = -least
        below += q < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> list[float]:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    size = len(diagonal)
    reach = np.abs(np.concatenate((off, [0]))) + np.abs(np.concatenate(([0], off)))
    low, high = float((diagonal - reach).min()), float((diagonal + reach).max())
    scale = max(abs(low), abs(high))
    if scale == 0:
        return [0.0] * count
    squares, terms, least = [0.0, *(off ** 2).tolist()], diagonal.tolist(), scale * _EPS ** 2
    low, high = low - scale * _EPS, high + scale * _EPS
    values = []
    for k in range(count):
        a, b = low, high
        while b - a > 2 * _EPS * max(abs(a), abs(b), scale * _EPS):
            middle = (a + b) / 2
            if middle in (a, b):
                break
            if count_below(terms, squares, middle, least) >= size - k:
                b = middle
            else:
                a = middle
        values.append((a + b) / 2)
        high = b
    return values


def solve_tridiagonal(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Gaussian elimination with row exchanges; a vanishing pivot becomes ``least``."""
    size = len(diagonal)
    d, x = diagonal.tolist(), right.tolist()
    up, below, far = [*off.tolist(), 0.0], off.tolist(), [0.0] * size
    for i in range(size - 1):
        if abs(below[i]) > abs(d[i]):
            d[i], below[i] = below[i], d[i]
            up[i], d[i + 1] = d[i + 1], up[i]
            far[i], up[i + 1] = up[i + 1], 0.0
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(d[i]) < least:
            d[i] = least
        factor = below[i] / d[i]
        d[i + 1] -= factor * up[i]
        up[i + 1] -= factor * far[i]
        x[i + 1] -= factor * x[i]
    if abs(d[-1]) < least:
        d[-1] = least
    for i in reversed(range(size)):
        if i + 1 < size:
            x[i] -= up[i] * x[i + 1]
        if i + 2 < size:
            x[i] -= far[i] * x[i + 2]
        x[i] /= d[i]
    return np.array(x)


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as rows."""
    count = min(count, len(matrix))
    if not count:
        return np.empty(0), np.empty((0, len(matrix)))
    diagonal, off, reflections = tridiagonalise(matrix)
    values = leading_eigenvalues(diagonal, off, count)
    scale = max(np.abs(diagonal).max(), np.abs(off).max(initial=0)) or 1.0
    random, vectors = np.random.default_rng(0), []
    for k, value in enumerate(values):
        near = [vectors[i] for i in range(k) if abs(values[i] - value) <= CLUSTER * abs(values[0])]
        x = random.standard_normal(len(diagonal))
        for _ in range(5):
            x = solve_tridiagonal(diagonal - value, off, x / np.linalg.norm(x), scale * _EPS)
            for _ in range(2):
                for other in near:
                    x -= (x @ other) * other
        vectors.append(x / np.linalg.norm(x))
    found = np.array(vectors)
    for k in reversed(range(len(reflections))):
        v = reflections[k]
        found[:, k + 1:] -= 2 * np.outer(found[:, k + 1:] @ v, v)
    return np.array(values), found
