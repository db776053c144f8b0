from __future__ import annotations

import random
from fractions import Fraction
from math import floor

import numpy as np
import pytest

from skyframe.llm.eigen import count_below, leading_eigenpairs, tridiagonalise
from skyframe.llm.whitening import deviations, whiten


@pytest.mark.parametrize("values", [[9.0, 4, 1, 0.5, 0], [5.0, 5, 5, 5, 5], [7.0, 7, 3, 3, 3, 1, 0, 0], [2.0], [3.0, 1], list(range(40)), [1.0] * 20 + [1 + 1e-9] * 10])
def test_eigenpairs_of_a_known_matrix(values):
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
    matrix = basis @ np.diag(values) @ basis.T
    count = min(6, len(values))
    found, vectors = leading_eigenpairs(matrix, count)
    assert np.allclose(found, sorted(values, reverse=True)[:count], atol=1e-12 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11 * max(values))


def test_eigenpairs_of_a_diagonal_matrix():
    found, vectors = leading_eigenpairs(np.diag([1.0, 3.0, 3.0, 2.0]), 3)
    assert np.allclose(found, [3, 3, 2]) and np.allclose(vectors.T @ vectors, np.eye(3))
    assert not leading_eigenpairs(np.zeros((3, 3)), 2)[0].any()


def test_sturm_counts():
    matrix = np.random.default_rng(2).standard_normal((30, 30))
    matrix += matrix.T
    limits = np.linspace(-12, 12, 50)
    assert (count_below(*tridiagonalise(matrix)[:2], limits) == [(np.linalg.eigvalsh(matrix) < x).sum() for x in limits]).all()


def test_deviation_is_exact_or_null():
    x = np.array([[1_000_064, 999_000], [5, 7]], np.int32)
    assert deviations(x, 3, [3_000_100, 2_999_990]) == [(3 * 1_000_064 - 3_000_100) ** 2 + (3 * 999_000 - 2_999_990) ** 2, (15 - 3_000_100) ** 2 + (21 - 2_999_990) ** 2]
    assert deviations(x, 10**7, [10**13, 10**13]) == [(64 * 10**7) ** 2 + (1000 * 10**7) ** 2 if (1000 * 10**7) ** 2 < 2**63 - (64 * 10**7) ** 2 else None, None]


def test_whitening_against_direct_computation(spark):
    rng = random.Random(5)
    vectors = [[rng.gauss(0, 1 + k) + rng.gauss(0, 1) for k in range(5)] for _ in range(300)]
    rows = [(i, v, 1, 2) for i, v in enumerate(vectors)]
    rows += [(1000, vectors[0], 1, 2)] * 3 + [(None, vectors[1], 1, 2), (1001, None, 1, 2), (1002, [1.0, None, 0.0, 0.0, 0.0], 1, 2),
                                              (1003, [1.0, float("nan"), 0.0, 0.0, 0.0], 1, 2), (1004, [float("inf")] * 5, 1, 2), (1005, [1.0], 1, 2), (1006, [], 1, 2)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, x int, id int"), components=3).collect()
    x = np.array([[floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for v in vectors])
    n, sums = len(x), x.sum(0)
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 304 * 3 and {r["n"] for r in got} == {n} and got[0]["identity_error"] < 1e-10
    by_key = {(r["vec_id"], r["component"]): r for r in got}
    for k in (1, 2, 3):
        want = (x - x.mean(0)) @ basis[:, -k] / np.sqrt(values[-k])
        found = np.array([by_key[i, k]["whitened"] for i in range(n)])
        assert min(np.abs(found - want).max(), np.abs(found + want).max()) < 1e-9
        assert by_key[1000, k]["whitened"] == by_key[0, k]["whitened"] and by_key[None, k]["whitened"] == by_key[1, k]["whitened"]
        assert abs(by_key[5, k]["explained"] - values[-k] / values.sum()) < 1e-12
    assert by_key[7, 1]["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[7], sums))
    assert Fraction(by_key[7, 1]["deviation"], n * n) == sum((int(a) - Fraction(int(s), n)) ** 2 for a, s in zip(x[7], sums))


def test_few_or_equal_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    got = whiten(spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 1e30])], schema)).collect()
    assert [(r["component"], round(abs(r["whitened"]), 9)) for r in got] == [(1, 1.0), (1, 1.0)]
