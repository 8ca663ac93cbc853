"""Whitening of embeddings with principal components from an exact characteristic polynomial.

Entries are rounded down to steps of 1/64, so that n, the sums and the products of all vectors are whole
numbers and their scatter matrix ``n * sum(x x') - s s'`` is exact however many rows there are.

1. Spark sums the products; what comes back has one number per pair of dimensions.
2. The matrix is reduced to Hessenberg form modulo many primes, one task each, which gives its
   characteristic polynomial modulo each of them. Chinese remaindering joins these to the exact one.
3. All roots are real, so the sign changes of the shifted polynomial count the roots beyond a point exactly.
   Halving intervals isolates each eigenvalue, also when two lie close together or coincide.
4. Inverse iteration in long fixed-point numbers finds the null space at each eigenvalue, one task each.

Steps 2 to 4 depend on the number of dimensions alone; it suits up to some two hundred.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

#: Steps into which the unit is divided.
STEPS = 64
#: Entries of this size and beyond don't take part; their products would not fit 64 bits.
LARGEST = 2.0**22
#: Bits to which eigenvalues are told apart, relative to the sum of all.
EIGENVALUE_BITS = 96
#: Further bits of the fixed-point numbers in inverse iteration.
GUARD_BITS = 96


def _is_prime(n: int) -> bool:
    """Exact for n below 3 * 10 ** 9 by Miller and Rabin's test to the bases 2, 3, 5 and 7."""
    if any(n % p == 0 for p in (2, 3, 5, 7)):
        return n in (2, 3, 5, 7)
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and not any((x := x * x % n) == n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_beyond(bound: int) -> list[int]:
    """Primes below 2 ** 31, largest first, whose product exceeds ``bound``."""
    found, product, n = [], 1, 2**31 - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime below 2 ** 31, constant first."""
    h = (matrix % prime).astype(np.int64)
    d = len(h)
    for k in range(1, d - 1):
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        at = k + int(pivots[0])
        h[[k, at]] = h[[at, k]]
        h[:, [k, at]] = h[:, [at, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k]) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % prime).sum(1)) % prime
    leading = np.zeros((d + 1, d + 1), np.int64)  # row k: the polynomial of the first k rows and columns
    leading[0, 0] = 1
    for k in range(d):
        below, factors = 1, np.zeros(k, np.int64)
        for i in range(k - 1, -1, -1):
            below = below * int(h[i + 1, i]) % prime
            factors[i] = int(h[i, k]) * below % prime
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] -= h[k, k] * leading[k] % prime + (factors[:, None] * leading[:k] % prime).sum(0)
        leading[k + 1] %= prime
    return leading[d]


def from_remainders(primes: list[int], remainders: list[np.ndarray]) -> list[int]:
    """The whole numbers, of either sign, with these remainders modulo each prime."""
    values, modulus = np.zeros(len(remainders[0]), object), 1
    for prime, remainder in zip(primes, remainders):
        values = values + (remainder.astype(object) - values) * pow(modulus, -1, prime) % prime * modulus
        modulus *= prime
    return [int(v - modulus if 2 * v > modulus else v) for v in values]


def _roots_beyond(coefficients: list[int], point: int) -> int:
    """How many roots, all real, exceed ``point``, repeated ones counted as often."""
    shifted = coefficients[:]
    if point:
        for first in range(len(shifted) - 1):
            carry = shifted[-1]
            for k in range(len(shifted) - 2, first - 1, -1):
                carry = shifted[k] = shifted[k] + point * carry
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], bound: int, count: int) -> tuple[list[tuple[int, int]], int]:
    """The ``count`` largest positive roots of a polynomial with real roots from 0 to ``bound``.

    Returns pairs of a root, rounded up to a multiple of 2 ** -shift, and how often it occurs, largest
    first, and ``shift``. Roots closer than that count as one.
    """
    shift = max(0, EIGENVALUE_BITS - bound.bit_length())
    degree = len(coefficients) - 1
    scaled = [c << shift * (degree - k) for k, c in enumerate(coefficients)]

    def sign_beyond(point: int) -> bool:
        value = 0
        for c in reversed(scaled):
            value = value * point + c
        return value > 0

    top = (bound << shift) + 1
    found: list[tuple[int, int]] = []
    parts = [(0, top, _roots_beyond(scaled, 0), 0)]  # roots in (low, high], with the roots beyond both ends
    while parts and sum(times for _, times in found) < count:
        low, high, beyond_low, beyond_high = parts.pop()
        if beyond_low == beyond_high:
            continue
        if high - low == 1:
            found.append((high, beyond_low - beyond_high))
        elif beyond_low - beyond_high == 1:
            side = sign_beyond(high)
            if side == sign_beyond(low):  # a root lies on an end; count on
                middle = (low + high) // 2
                beyond = _roots_beyond(scaled, middle)
                parts += [(low, middle, beyond_low, beyond), (middle, high, beyond, beyond_high)]
                continue
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (low, middle) if sign_beyond(middle) == side else (middle, high)
            found.append((high, 1))
        else:
            middle = (low + high) // 2
            beyond = _roots_beyond(scaled, middle)
            parts += [(low, middle, beyond_low, beyond), (middle, high, beyond, beyond_high)]
    return found, shift


def _unit(vector: np.ndarray, bits: int) -> np.ndarray:
    return (vector << bits) // max(math.isqrt(int((vector * vector).sum())), 1)


def null_space(matrix: np.ndarray, root: int, shift: int, times: int) -> list[list[float]]:
    """``times`` orthogonal unit vectors that the whole-numbered symmetric matrix stretches by root / 2 ** shift."""
    d = len(matrix)
    a = matrix << shift
    a[np.diag_indices(d)] -= root
    a <<= GUARD_BITS
    bits = EIGENVALUE_BITS + GUARD_BITS
    steps = []
    for k in range(d):
        at = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, at]] = a[[at, k]]
        a[k, k] = a[k, k] or 1
        factors = (a[k + 1:, k] << bits) // a[k, k]
        a[k + 1:, k:] -= (factors[:, None] * a[k, k:]) >> bits
        steps.append((at, factors))
    rng = np.random.Generator(np.random.PCG64(3))
    vectors: list[np.ndarray] = []
    for _ in range(times):
        v = rng.integers(-2**40, 2**40, d).astype(object)
        for _ in range(3):
            v = _unit(v, bits)
            for other in vectors:
                v = v - (int((v * other).sum()) * other >> 2 * bits)
            for k, (at, factors) in enumerate(steps):
                v[[k, at]] = v[[at, k]]
                v[k + 1:] -= factors * v[k] >> bits
            for k in range(d - 1, -1, -1):
                v[k] = ((v[k] << bits) - int((a[k, k + 1:] * v[k + 1:]).sum())) // a[k, k]
        v = _unit(v, bits)
        for other in vectors:
            v = v - (int((v * other).sum()) * other >> 2 * bits)
        vectors.append(_unit(v, bits))
    return [[int(x) / (1 << bits) for x in v] for v in vectors]


def _whole(column: pa.Array) -> np.ndarray:
    return np.floor(column.flatten().to_numpy().reshape(len(column), -1) * STEPS).astype(np.int64)


def _products(x: np.ndarray) -> np.ndarray:
    """x' x in exact whole numbers: the digits' products are sums that a double holds."""
    high = (x + 2**13) >> 14
    low = (x - (high << 14)).astype(np.float64)
    out = (low.T @ low).astype(object)
    if high.any():
        high = high.astype(np.float64)
        mixed = (high.T @ low).astype(object)
        out = out + (mixed + mixed.T) * 2**14 + (high.T @ high).astype(object) * 2**28
    return out


def _sums(dimensions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(dimensions, object), np.zeros((dimensions, dimensions), object)
        for batch in batches:
            if len(batch):
                x = _whole(batch.column(0))
                n, sums, products = n + len(x), sums + x.sum(0), products + _products(x)
        if n:
            values = [n, *sums, *products[np.tril_indices(dimensions)]]
            yield pa.RecordBatch.from_arrays([pa.array([[Decimal(int(v)) for v in values]], pa.list_(pa.decimal128(38)))], ["sums"])
    return run


def scatter(rows: DataFrame, dimensions: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of vectors, their sums, and n² times their covariance, all exact. Empty for no rows."""
    parts = rows.select("vector").mapInArrow(_sums(dimensions), "sums array<decimal(38,0)>")
    total = (parts.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
             .collect())  # one number per pair of dimensions
    values = {row["at"]: int(row["value"]) for row in total}
    n, sums = values.get(0, 0), np.array([values.get(k + 1, 0) for k in range(dimensions)], object)
    products = np.zeros((dimensions, dimensions), object)
    for at, (i, j) in enumerate(zip(*np.tril_indices(dimensions)), dimensions + 1):
        products[i, j] = products[j, i] = values.get(at, 0)
    return n, sums, n * products - np.outer(sums, sums)


def principal_components(spark: SparkSession, matrix: np.ndarray, count: int) -> tuple[list[float], np.ndarray]:
    """The ``count`` largest positive eigenvalues of a whole-numbered covariance-like matrix, largest first, and
    their unit eigenvectors as rows."""
    d, trace = len(matrix), int(np.trace(matrix))
    if not trace:
        return [], np.zeros((0, d))
    # No sum of k-fold products of eigenvalues exceeds that of equal ones with the same trace.
    bound = max(math.comb(d, k) * (-(-trace // d))**k for k in range(d + 1))
    primes = primes_beyond(2 * bound)

    def remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([polynomial_modulo(matrix, primes[k]) for k in batch.column(0).to_pylist()], pa.list_(pa.int64()))], ["id", "found"])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([null_space(matrix, roots[k][0], shift, roots[k][1]) for k in batch.column(0).to_pylist()],
                                           pa.list_(pa.list_(pa.float64())))], ["id", "found"])
    found = spark.range(len(primes)).mapInArrow(remainders, "id long, found array<long>").collect()
    polynomial = from_remainders(primes, [np.array(row["found"]) for row in sorted(found)])
    roots, shift = largest_roots(polynomial, trace, count)
    found = spark.range(len(roots)).mapInArrow(vectors, "id long, found array<array<double>>").collect()
    values = [root / (1 << shift) for root, times in roots for _ in range(times)]
    return values[:count], np.array([v for row in sorted(found) for v in row["found"]])[:count]


def whiten(vectors: DataFrame, count: int = 32, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector and component, up to ``count`` of them: id, component (from 1), n, deviation, whitened,
    explained, identity_error.

    ``n`` is the number of vectors, ``deviation`` the exact squared length of n times the vector's distance from
    the mean, in steps of 1/64. ``whitened`` is the coordinate on the component in standard deviations,
    ``explained`` the component's share of the variance and ``identity_error`` how far the covariance of all whitened
    coordinates is from the identity.

    Vectors that are null or empty, or hold null, non-finite or very large (4 million) entries, take no part, nor do those of
    another length than most. Repeated rows and null ids are rows of their own; other columns are ignored. Directions without
    any variance are no components, so equal vectors, or none, give no rows.
    """
    spark = vectors.sparkSession
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    rows = (vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
            .where(F.size("vector") > 0).where(sound))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimensions = usual["size"] if usual else 1
    rows = rows.where(F.size("vector") == dimensions)
    n, sums, matrix = scatter(rows, dimensions)
    values, components = principal_components(spark, matrix, count)
    k = len(values)
    explained = [value / int(np.trace(matrix)) for value in values]
    scales = np.array([n / math.sqrt(value) for value in values])  # an eigenvalue of the covariance is value / n²
    projection = components.reshape(k, dimensions).T * scales
    covariance = np.array([[int(v) / n**2 if n else 0.0 for v in row] for row in matrix])
    identity_error = float(np.abs(projection.T @ covariance @ projection - np.eye(k)).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole_sums = sums.astype(np.int64)
        mean = sums.astype(np.float64) / n
        for batch in batches:
            if not len(batch) or not k:
                continue
            x = _whole(batch.column(1))
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array((x * x).sum(1)[each]), pa.array((x * whole_sums).sum(1)[each]),
                 pa.array(((x - mean) @ projection).ravel()), pa.array(np.tile(explained, len(x)))],
                ["id", "component", "squares", "along", "whitened", "explained"])

    kind = rows.schema["id"].dataType.simpleString()
    whole = lambda value: F.lit(Decimal(int(value))).cast("decimal(38,0)")
    # sum((n x - s)²) = n² sum(x²) - 2 n sum(x s) + sum(s²)
    deviation = whole(n * n) * F.col("squares") - whole(2 * n) * F.col("along") + whole((sums * sums).sum())
    return (rows.mapInArrow(project, f"id {kind}, component int, squares long, along long, whitened double, explained double")
            .select(F.col("id").alias(id_column), "component", F.lit(n).cast("long").alias("n"),
                    deviation.cast("decimal(38,0)").alias("deviation"), "whitened", "explained", F.lit(identity_error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings on their 32 main components. A deviation beyond 64 bits is null."""
    return whiten(read_table(spark, sf_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as long)"))
