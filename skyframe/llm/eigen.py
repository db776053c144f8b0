"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections make the matrix tridiagonal. Sturm counts tell how many
eigenvalues lie below a number, so bisection brackets just the wanted ones to double
precision. Inverse iteration turns each into a vector; within a cluster of
close eigenvalues every vector is kept orthogonal to those before it.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
CLUSTER = 1e-3  # eigenvalues nearer than this share of the matrix norm are one cluster


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of the similar tridiagonal matrix, and the unit vectors of the reflections."""
    a = np.array(matrix, float)
    mirrors = []
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        length = np.linalg.norm(mirror)
        head = -np.copysign(length, mirror[0])
        mirror[0] -= head
        if length:
            mirror /= np.linalg.norm(mirror)
            rest = a[k + 1:, k + 1:]
            image = rest @ mirror
            image -= (mirror @ image) * mirror
            rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        a[k + 1, k] = head
        mirrors.append(mirror)
    return a.diagonal().copy(), a.diagonal(-1).copy(), mirrors


def count_below(diagonal: np.ndarray, beside: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix are below each limit: the sign changes of its Sturm sequence."""
    tiny = EPS * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0.0), np.finfo(float).tiny)
    pivot, below = diagonal[0] - limits, np.zeros(len(limits), int)
    below += pivot < 0
    for entry, square in zip(diagonal[1:], beside * beside):
        pivot = entry - limits - square / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of the tridiagonal matrix, falling."""
    around = np.abs(np.concatenate([[0.0], beside])) + np.abs(np.concatenate([beside, [0.0]]))
    low, high = np.full(count, (diagonal - around).min()), np.full(count, (diagonal + around).max())
    place = len(diagonal) - 1 - np.arange(count)  # in rising order
    for _ in range(100):
        middle = (low + high) / 2
        above = count_below(diagonal, beside, middle) <= place
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def solve_tridiagonal(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve the symmetric tridiagonal system by elimination with row exchanges; zero pivots become ``tiny``."""
    n = len(diagonal)
    rows = [[0.0, 0.0, 0.0] for _ in range(n)]  # upper triangle: the entry on the diagonal and two beside it
    x = right.astype(float).tolist()
    d, e = diagonal.tolist(), beside.tolist()
    here = [d[0], e[0] if n > 1 else 0.0, 0.0]
    for k in range(n - 1):
        below = [e[k], d[k + 1], e[k + 1] if k + 2 < n else 0.0]
        if abs(below[0]) > abs(here[0]):
            here, below = below, here
            x[k], x[k + 1] = x[k + 1], x[k]
        here[0] = here[0] or tiny
        factor = below[0] / here[0]
        rows[k] = here
        x[k + 1] -= factor * x[k]
        here = [below[1] - factor * here[1], below[2] - factor * here[2], 0.0]
    rows[-1] = [here[0] if abs(here[0]) > tiny else tiny, 0.0, 0.0]
    x += [0.0, 0.0]
    for k in range(n - 1, -1, -1):
        x[k] = (x[k] - rows[k][1] * x[k + 1] - rows[k][2] * x[k + 2]) / rows[k][0]
    return np.array(x[:n])


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    diagonal, beside, mirrors = tridiagonalise(matrix)
    values = largest_eigenvalues(diagonal, beside, count)
    norm = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0.0)) or 1.0
    vectors = np.zeros((len(diagonal), count))
    rng = np.random.default_rng(0)
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * norm:
            first = k
        vector = rng.standard_normal(len(diagonal))
        for _ in range(4):
            vector = solve_tridiagonal(diagonal - value, beside, vector / np.abs(vector).max(), EPS * norm)
            vector /= np.abs(vector).max()
            for _ in range(2):
                vector -= vectors[:, first:k] @ (vectors[:, first:k].T @ vector)
            vector /= np.linalg.norm(vector)
        vectors[:, k] = vector
    for k in range(len(mirrors) - 1, -1, -1):
        vectors[k + 1:] -= 2 * np.outer(mirrors[k], mirrors[k] @ vectors[k + 1:])
    return values, vectors
