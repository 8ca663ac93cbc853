import math

import numpy as np
import pytest

from kestrel.llm.whitening import from_remainders, largest_roots, null_space, polynomial_modulo, primes_beyond, whiten

SCHEMA = "vec_id long, embedding array<double>, component string, n int"


def test_polynomial_is_the_matrix_own():
    matrix = np.array([[4, 1, 0], [1, 4, 0], [0, 0, 0]], object)
    primes = primes_beyond(10**12)
    assert from_remainders(primes, [polynomial_modulo(matrix, p) for p in primes]) == [0, 15, -8, 1]


def test_repeated_and_close_eigenvalues_are_told_apart():
    close = 10**15
    matrix = np.diag([close, close, close - 1, 3, 0]).astype(object)
    primes = primes_beyond(close**4)
    roots, shift = largest_roots(from_remainders(primes, [polynomial_modulo(matrix, p) for p in primes]), int(np.trace(matrix)), 9)
    assert [(root / 2**shift, times) for root, times in roots] == [(close, 2), (close - 1, 1), (3, 1)]
    both = np.array(null_space(matrix, *roots[0][:1], shift, 2))
    assert np.allclose(both @ both.T, np.eye(2), atol=1e-15) and np.abs(both[:, 2:]).max() < 1e-15


@pytest.mark.parametrize("scale", [1.0, 30_000.0])
def test_whitened_vectors_agree_with_a_plain_decomposition(spark, scale):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3) * scale
    found = whiten(spark.createDataFrame([(k, v.tolist(), "x", 1) for k, v in enumerate(vectors)], SCHEMA), 4).toPandas()
    x = np.floor(vectors * 64).astype(int).astype(object)
    covariance = np.cov(x.T.astype(float), bias=True)
    values, directions = (v[..., ::-1] for v in np.linalg.eigh(covariance))
    want = (x - x.mean(0)).astype(float) @ directions[:, :4] / np.sqrt(values[:4])
    found = found.sort_values(["vec_id", "component"])
    assert np.allclose(np.abs(found.whitened.values.reshape(-1, 4)), np.abs(want), atol=1e-8)
    assert np.allclose(found.explained[:4], values[:4] / values.sum(), rtol=1e-9) and found.identity_error.max() < 1e-9
    assert [int(d) for d in found.deviation[::4]] == ((300 * x - x.sum(0)) ** 2).sum(1).tolist()


def test_unusable_vectors_take_no_part(spark):
    good = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, -1.0]), (4, [0.5, 0.5])]
    bad = [(5, None), (6, []), (7, [1.0, None]), (8, [math.nan, 1.0]), (9, [math.inf, 1.0]), (10, [1e300, 1.0]), (11, [1.0, 2.0, 3.0])]
    frame = lambda rows: spark.createDataFrame([(k, v, "x", 1) for k, v in rows], SCHEMA)
    found = whiten(frame(good + bad)).collect()
    assert sorted((r.vec_id or 0, r.component, r.n) for r in found) == sorted((k or 0, c, 4) for k, _ in good for c in (1, 2))
    assert whiten(frame(bad[:5])).count() == whiten(frame([])).count() == whiten(frame(good[:2])).count() == 0
