"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is brought to tridiagonal form by Householder reflections.
Bisection with Sturm counts finds the largest eigenvalues of that form, inverse
iteration their vectors; vectors of close eigenvalues are kept orthogonal to
each other.  The reflections then carry the vectors back.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal, and the unit vectors of the reflections in order."""
    a, reflections = matrix.astype(float), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            rest = a[k + 1:, k + 1:]
            p = rest @ v
            w = 2 * (p - (v @ p) * v)
            rest -= np.outer(v, w) + np.outer(w, v)
            a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """For each point, how many eigenvalues are smaller: the negative terms of its Sturm sequence."""
    tiny = EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) * EPS + np.finfo(float).tiny
    count, term = np.zeros(len(points), int), np.ones(len(points))
    for d, squared in zip(diagonal, np.append(0, off ** 2)):
        term = d - points - squared / term
        term = np.where(np.abs(term) < tiny, -tiny, term)
        count += term < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each enclosed by bisection."""
    reach = np.append(0, np.abs(off)) + np.append(np.abs(off), 0)
    wanted = len(diagonal) - np.arange(count)  # this many eigenvalues are at most the one sought
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    high += EPS * np.maximum(np.abs(low), np.abs(high)) * len(diagonal)
    for _ in range(200):
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            break
        above = count_below(diagonal, off, middle) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    return (low + high) / 2


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solution of ``(T - shift) x = right`` by elimination with row exchanges; a zero pivot becomes tiny."""
    n, scale = len(diagonal), np.abs(diagonal).max() + np.abs(off).max(initial=0)
    tiny = EPS * scale or 1.0
    x = right.tolist()
    upper = [(0.0, 0.0, 0.0)] * n
    pivot, beside = float(diagonal[0] - shift), float(off[0]) if n > 1 else 0.0
    for i in range(n - 1):
        below, d, after = float(off[i]), float(diagonal[i + 1] - shift), float(off[i + 1]) if i + 2 < n else 0.0
        if abs(below) > abs(pivot):
            factor = pivot / below
            upper[i] = (below, d, after)
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
            pivot, beside = beside - factor * d, -factor * after
        else:
            pivot = pivot if abs(pivot) > tiny else tiny
            factor = below / pivot
            upper[i] = (pivot, beside, 0.0)
            x[i + 1] -= factor * x[i]
            pivot, beside = d - factor * beside, after
    upper[n - 1] = (pivot if abs(pivot) > tiny else tiny, 0.0, 0.0)
    for i in reversed(range(n)):
        a, b, c = upper[i]
        x[i] = (x[i] - (b * x[i + 1] if i + 1 < n else 0) - (c * x[i + 2] if i + 2 < n else 0)) / a
    return np.array(x)


def tridiagonal_vectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors as rows, by inverse iteration; those of a cluster of eigenvalues are orthogonal."""
    scale, start = np.abs(values).max() or 1.0, np.random.default_rng(0)
    vectors = np.zeros((len(values), len(diagonal)))
    for k, value in enumerate(values):
        cluster = vectors[:k][np.abs(values[:k] - value) < 1e-3 * scale]
        x = start.standard_normal(len(diagonal))
        for _ in range(5):
            x = solve_shifted(diagonal, off, value - 2 * EPS * scale * len(cluster), x / np.linalg.norm(x))
            for _ in range(2):  # once more against rounding
                x -= cluster.T @ (cluster @ x)
        vectors[k] = x / np.linalg.norm(x)
    return vectors


def leading_eigen(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as rows."""
    scale = np.abs(matrix).max(initial=0) or 1.0  # keeps squares of very small or large entries in range
    diagonal, off, reflections = tridiagonal(matrix / scale)
    values = largest_eigenvalues(diagonal, off, min(count, len(diagonal)))
    vectors = tridiagonal_vectors(diagonal, off, values)
    for k, v in reversed([*enumerate(reflections)]):
        vectors[:, k + 1:] -= 2 * np.outer(vectors[:, k + 1:] @ v, v)
    return values * scale, vectors
