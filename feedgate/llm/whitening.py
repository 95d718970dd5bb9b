"""Whiten embeddings: project them on the principal axes of their covariance, at unit variance."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.common import table

STEPS, OFFSET = 1024, 100_000
COMPONENTS = 8
# Entries are kept as whole numbers of steps; above this size they could not be told apart as doubles.
LARGEST = 2.0 ** 40
EXACT = 2.0 ** 53
CHUNK = 4096
WHOLE = pa.decimal128(38, 0)


def usable_vectors(column: str):
    """The vector as doubles, or NULL where it is NULL or empty or holds an entry that can't be used.

    Entries must be present, finite and below 2^40 in size.
    """
    v = F.col(column).cast("array<double>")
    return F.when((F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < LARGEST)), v)


def whole_steps(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as whole numbers, one row for each."""
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    steps = np.floor(values * STEPS).astype(np.int64) + OFFSET
    return steps.reshape(batch.num_rows, -1)


def _exact_product(a: np.ndarray) -> np.ndarray:
    """``a.T @ a`` of whole numbers without rounding: doubles where they hold every sum, else Python integers."""
    if len(a) * float(np.abs(a).max(initial=0)) ** 2 < EXACT:
        return (a.T.astype(float) @ a.astype(float)).astype(object)
    return a.T.astype(object) @ a.astype(object)


def totals(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and their sum in each dimension, exactly."""
    def add(batches):
        n, total = 0, 0
        for batch in batches:
            steps = whole_steps(batch)
            fits = len(steps) * float(np.abs(steps).max(initial=0)) < 2.0 ** 62
            n, total = n + len(steps), total + (steps if fits else steps.astype(object)).sum(axis=0).astype(object)
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total) + 1)), pa.array([Decimal(n), *map(Decimal, total)], WHOLE)],
                ["at", "value"])

    parts = vectors.mapInArrow(add, "at long, value decimal(38,0)")
    found = [int(r.value) for r in parts.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()]
    return (found[0], np.array(found[1:], object)) if found else (0, np.zeros(0, object))


def covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance of the vectors (divisor ``n``), each entry rounded once, to a long double.

    Vectors are centred on the nearest whole numbers to their mean before they are multiplied,
    so all products are exact and the result doesn't depend on the order of the rows. What the
    whole numbers miss of the mean is taken off at the end. Each task sends one matrix.
    """
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    size = len(centre)

    def multiply(batches):
        total = 0
        for batch in batches:
            steps = whole_steps(batch) - centre
            for at in range(0, len(steps), CHUNK):
                total = total + _exact_product(steps[at:at + CHUNK])
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(size * size)), pa.array(map(Decimal, total.ravel()), WHOLE)],
                ["at", "value"])

    parts = vectors.mapInArrow(multiply, "at long, value decimal(38,0)")
    rows = parts.groupBy("at").agg(F.sum("value").alias("value")).collect()
    products = np.zeros(size * size, object)
    for r in rows:
        products[r.at] = int(r.value)
    missed = sums - n * centre.astype(object)
    exact = n * products.reshape(size, size) - np.outer(missed, missed)
    whole = np.array([[v // (n * n) for v in row] for row in exact], np.longdouble)
    rest = np.array([[v % (n * n) for v in row] for row in exact], np.longdouble)
    return whole + rest / np.longdouble(n * n)


def refined_axes(matrix: np.ndarray, passes: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix, to double precision.

    The eigenvectors start in float32. Each pass corrects all of them at once by a few matrix
    products in extended precision, after Ogita and Aishima: errors of length and angle come from
    I - X'X, and how much of one vector is mixed into another from X'AX and the gap between their
    eigenvalues. Vectors of nearly equal eigenvalues can't be told apart that way. They are only
    made orthogonal, and then turned within the space that they span by a small eigenproblem of its
    own, from which their common eigenvalue is taken off first so that the small gaps show.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(size), np.eye(size)
    a = matrix.astype(np.longdouble) / scale
    _, start = np.linalg.eigh(a.astype(np.float32))
    x, one = start.astype(np.longdouble), np.eye(size, dtype=np.longdouble)
    done = 64 * size * np.finfo(np.longdouble).eps
    for _ in range(passes):
        lack, seen = one - x.T @ x, x.T @ a @ x
        seen = (seen + seen.T) / 2
        values = np.diag(seen) / (1 - np.diag(lack))
        gaps = values[None, :] - values[:, None]
        off = seen - np.diag(values)
        near = np.abs(gaps) <= 2 * (np.linalg.norm(off.astype(float)) + np.linalg.norm(lack.astype(float)))
        np.fill_diagonal(near, True)
        mixed = np.where(near, lack / 2, (seen + values[None, :] * lack) / np.where(near, 1, gaps))
        x = x + x @ mixed
        order = np.argsort(-values, kind="stable")
        x, near = x[:, order], near[np.ix_(order, order)]
        turned = 0.0
        for group in _runs(near):
            part = x[:, group]
            level = values[order][group].mean()
            inner = part.T @ (a @ part - level * part)
            inner = (inner + inner.T) / 2
            largest = np.abs(inner).max()
            if largest > done:
                _, turn = np.linalg.eigh((inner / largest).astype(float))
                turn = turn[:, ::-1]
                x[:, group] = part @ turn.astype(np.longdouble)
                loose = inner - np.diag(np.diag(inner))
                turned = max(turned, float(np.abs(loose).max()))
        if float(np.abs(mixed).max()) < done and turned <= done:
            break
    x = x / np.sqrt((x * x).sum(axis=0))
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(float), x[:, order].astype(float)


def _runs(near: np.ndarray) -> list[np.ndarray]:
    """Groups of two or more neighbours, in order of their eigenvalues, of which each is near the next."""
    cuts = np.flatnonzero(~np.diag(near, 1)) + 1
    return [g for g in np.split(np.arange(len(near)), cuts) if len(g) > 1]


def whiten(vectors: DataFrame, key: str, column: str, components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the ``components`` strongest axes of all of them, at unit variance.

    Entries are counted in steps of 1/1024. Returns one row for each usable vector and axis:
    ``key``, ``component`` (from 1, by falling variance), ``n`` (vectors used), ``deviation`` (the
    squared distance from the mean times ``n`` squared, exact), ``whitened``, ``explained`` (the
    axis' share of all variance) and ``identity_error`` (how far the covariance of the results is
    from the identity matrix, measured on the results).

    Vectors that are NULL or empty, or hold a NULL, infinite or not-a-number entry or one of 2^40
    or more, take no part. Where lengths differ, those of the commonest length count (the longer
    one on a tie). An axis without any variance gives 0 for every vector, and doesn't count in
    ``identity_error``. Equal vectors, and those with a NULL or repeated key, each give their own rows.
    """
    usable = vectors.select(F.col(key).alias("key"), usable_vectors(column).alias("vector")).where("vector is not null")
    lengths = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    length = lengths["size"] if lengths else 0
    usable = usable.where(F.size("vector") == length)
    n, sums = totals(usable.select("vector"))
    matrix = covariance(usable.select("vector"), n, sums) if n else np.zeros((0, 0))
    values, axes = refined_axes(matrix)
    trace = float(np.trace(matrix))
    values, axes = values[:components], axes[:, :components]
    some = values > trace * length * 2.0 ** -50
    scales = np.where(some, 1 / np.sqrt(np.where(some, values, 1)), 0)
    explained = values / trace if trace else np.zeros(len(values))
    bound = float(max(map(abs, sums), default=0))

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        steps = whole_steps(batch)
        fits = n * float(np.abs(steps).max()) + bound < 2.0 ** 62
        return steps * n - sums.astype(np.int64) if fits else steps.astype(object) * n - sums

    def spread(batches):
        total = 0
        for batch in batches:
            rows = (centred(batch) / n).astype(float) @ axes * scales
            total = total + rows.T @ rows
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["at", "value"])

    def project(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            away = centred(batch)
            small = float(np.abs(away).max()) ** 2 * length < 2.0 ** 62
            squares = ((away if small else away.astype(object)) ** 2).sum(axis=1)
            squares = pa.array(squares if small else map(Decimal, squares), None if small else WHOLE).cast(WHOLE)
            rows = (away / n).astype(float) @ axes * scales
            k = rows.shape[1]
            owner = pa.array(np.repeat(np.arange(len(rows)), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(owner), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                 squares.take(owner),
                 pa.array(rows.ravel()), pa.array(np.tile(explained, len(rows)))],
                ["key", "component", "deviation", "whitened", "explained"])

    measured = np.zeros(len(values) ** 2)
    for r in usable.select("vector").mapInArrow(spread, "at long, value double").groupBy("at").agg(
            F.sum("value").alias("value")).collect():
        measured[r.at] = r.value / n
    error = np.abs(measured.reshape(len(values), -1) - np.eye(len(values)))[np.ix_(some, some)].max(initial=0) \
        if len(values) else 0.0
    kind = usable.schema["key"].dataType.simpleString()
    rows = usable.mapInArrow(
        project, f"key {kind}, component int, deviation decimal(38,0), whitened double, explained double")
    return rows.select(F.col("key").alias(key), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                       "explained", F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All ``embeddings`` on their eight strongest axes; a ``deviation`` beyond 64 bits is NULL."""
    return whiten(table(spark, folder, "embeddings"), "vec_id", "embedding").withColumn(
        "deviation", F.col("deviation").try_cast("long"))
