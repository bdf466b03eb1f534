"""Whitening of embeddings by the singular values of their centred rows.

Tasks reduce their centred rows to triangular factors block by block, and the
factors to one.  That small matrix is made bidiagonal by reflections; the
differential quotient-difference recurrence finds its singular values to high
relative accuracy, and twisted factorisations the directions that belong to them.
The covariance itself, which would square the rounding, is never formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.vectors import is_finite, longest, matrix
from clientele.sources.tables import load_table

FAN_IN = 16
_EPS = np.finfo(float).eps
_TINY = np.finfo(float).tiny


def bidiagonalise(square: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right transformation of an upper bidiagonal form."""
    a, n = square.astype(float).copy(), len(square)
    right = np.eye(n)
    for i in range(n):
        reflect = _reflector(a[i:, i])
        a[i:, i:] -= np.outer(reflect, reflect @ a[i:, i:])
        if i + 1 < n:
            reflect = _reflector(a[i, i + 1:])
            a[i:, i + 1:] -= np.outer(a[i:, i + 1:] @ reflect, reflect)
            right[:, i + 1:] -= np.outer(right[:, i + 1:] @ reflect, reflect)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _reflector(x: np.ndarray) -> np.ndarray:
    """v with (1 - v v') x along the first axis; zero if x is."""
    v, size = x.copy(), np.linalg.norm(x)
    if size == 0:
        return v
    v[0] += np.copysign(size, x[0])
    return v * (np.sqrt(2) / np.linalg.norm(v))


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, falling, by shifted qd transforms."""
    found: list[float] = []
    parts = [((diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0)]
    while parts:
        q, e, shifted = parts.pop()
        while q:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= _EPS ** 2 * (shifted + q[i] + q[i + 1]) or e[i] < _TINY), None)
            if len(q) == 1 or cut == len(e) - 1:
                found.append(shifted + q.pop())
                e = e[:-1]
                continue
            if cut is not None:
                parts.append((q[:cut + 1], e[:cut], shifted))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            # The smaller root of the last two rows lies close above the least value.
            half = (q[-2] + e[-1] + q[-1]) / 2
            shift = q[-2] * q[-1] / (half + max(half * half - q[-2] * q[-1], 0.0) ** 0.5) if half else 0.0
            shift *= 1 - 4 * _EPS
            while (step := _qd_step(q, e, shift)) is None:
                shift = shift / 4 if shift > _EPS * q[-1] else 0.0
            q, e = step
            shifted += shift
    return np.sort(np.array(found))[::-1]


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential transform; None if the shift exceeds the least value."""
    new_q, new_e, d = [], [], q[0] - shift
    for i, off in enumerate(e):
        if d < 0:
            return None
        total = d + off
        ratio = q[i + 1] / total if total > 0 else 0.0
        new_q.append(total)
        new_e.append(off * ratio)
        d = (d * ratio if total > 0 else q[i + 1]) - shift
    if d < 0:
        return None
    return [*new_q, d], new_e


def directions(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors of a bidiagonal matrix, one column per squared singular value.

    Each comes from the two triangular factorisations of B'B - value, joined
    where they meet with the least remainder.  Values too close to tell apart
    take further joints, until their vectors are independent.
    """
    n, top = len(diagonal), float(values[0]) if len(values) else 0.0
    squares = np.maximum(diagonal ** 2, _EPS ** 2 * max(top, _TINY))
    factor = above * diagonal[:-1] / squares[:-1]
    small, out = _EPS * _EPS * max(top, _TINY), np.zeros((n, len(values)))
    for m, value in enumerate(values.tolist()):
        down, up, remainder = _factorise(squares, factor, value, small)
        close = out[:, :m][:, np.abs(values[:m] - value) <= 1e-5 * top]
        best, most = None, -1.0
        for joint in np.argsort(np.abs(remainder), kind="stable"):
            z = np.zeros(n)
            z[joint] = 1.0
            for i in range(joint - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(joint, n - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z = z - close @ (close.T @ z)
            left = np.linalg.norm(z)
            if left > most:
                best, most = z / max(left, _TINY), left
            if left > 0.1:
                break
        out[:, m] = best - close @ (close.T @ best)
        out[:, m] /= np.linalg.norm(out[:, m])
    return out


def _factorise(squares: np.ndarray, factor: np.ndarray, value: float, small: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers from the top and from the bottom of LDL' - value, and the remainder at every joint."""
    n = len(squares)
    down, up, top, bottom = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
    top[0], bottom[-1] = -value, squares[-1] - value
    for i in range(n - 1):
        pivot = top[i] + squares[i]
        pivot = pivot if abs(pivot) > small else small
        down[i] = squares[i] * factor[i] / pivot
        top[i + 1] = down[i] * factor[i] * top[i] - value
    for i in range(n - 2, -1, -1):
        below = bottom[i + 1] if abs(bottom[i + 1]) > small else small
        pivot = squares[i] * factor[i] ** 2 + below
        pivot = pivot if abs(pivot) > small else small
        up[i] = factor[i] * squares[i] / pivot
        bottom[i] = below * squares[i] / pivot - value
    return down, up, top + bottom + value


def principal_axes(triangle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues and unit eigenvectors (columns) of triangle' triangle."""
    size = np.abs(triangle).max(initial=0.0)
    if size == 0:
        return np.zeros(0), np.zeros((len(triangle), 0))
    diagonal, above, right = bidiagonalise(triangle / size)
    values = squared_singular_values(diagonal, above)
    # Directions without spread can't be scaled to unit variance.
    values = values[values > (len(triangle) * _EPS) ** 2 * 16 * values[0]]
    return values * size ** 2, right @ directions(diagonal, above, values)


def whiten(table: DataFrame, components: int = 32, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Whitened coordinates of every vector, one row per vector and component.

    Entries become x = floor(scale * entry) + offset.  Vectors that are null or
    hold null or infinite entries or NaN are left out; a shorter vector ends in
    zeros.  Components are unit eigenvectors of the covariance of x, numbered by
    falling eigenvalue; those without spread, as when all rows are equal, are left
    out, and equal eigenvalues share their directions in any order.  Repeated rows
    count each, and an empty table gives no rows.  ``deviation`` is null where it
    exceeds 64 bits.

    Sums of the entries, triangular factors joined ``FAN_IN`` at a time and a
    matrix of ``components`` squared are all that leaves the tasks.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows = table.where(is_finite("embedding")).select(F.col("vec_id").cast("long"), "embedding")
    width = longest(rows, "embedding")
    n, sums = _sums(rows, width, scale, offset)
    if n == 0 or width == 0:
        return table.sparkSession.createDataFrame([], schema)

    def gaps(batch: pa.RecordBatch) -> np.ndarray:
        """n * x - sums, exact."""
        return n * _whole(batch, width, scale, offset) - sums

    triangle = _triangle(rows, gaps, n, width)
    values, axes = principal_axes(triangle)
    variances, total = values / n, float((triangle ** 2).sum()) / n
    count = min(components, len(variances))
    if count == 0:
        return table.sparkSession.createDataFrame([], schema)
    project = axes[:, :count] / np.sqrt(variances[:count])
    error = _identity_error(rows, lambda batch: gaps(batch) / n @ project, n, count)
    explained = variances[:count] / total

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000)
                gap = gaps(part)
                size = part.num_rows * count
                fits = (gap.astype(float) ** 2).sum(axis=1) < 2.0 ** 62
                exact = np.einsum("ij,ij->i", gap * fits[:, None], gap)
                yield pa.RecordBatch.from_arrays([
                    part.column("vec_id").take(pa.array(np.repeat(np.arange(part.num_rows), count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), part.num_rows)),
                    pa.array(np.full(size, n)),
                    pa.array(np.repeat(exact, count), mask=np.repeat(~fits, count)),
                    pa.array((gap / n @ project).ravel()),
                    pa.array(np.tile(explained, part.num_rows)),
                    pa.array(np.full(size, error))], [c.split()[0] for c in schema.split(", ")])
    return rows.mapInArrow(write, schema)


def _whole(batch: pa.RecordBatch, width: int, scale: int, offset: int) -> np.ndarray:
    return np.floor(scale * matrix(batch.column("embedding"), width)).astype(np.int64) + offset


def _sums(rows: DataFrame, width: int, scale: int, offset: int) -> tuple[int, np.ndarray]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(width, np.int64)
        for batch in batches:
            n += batch.num_rows
            sums += _whole(batch, width, scale, offset).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, width, dtype=np.int32)), pa.array(np.r_[n, sums])], ["place", "total"])
    found = {r.place: r.total for r in rows.mapInArrow(add, "place int, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()}
    return found.get(-1, 0), np.array([found.get(i, 0) for i in range(width)], np.int64)


def _triangle(rows: DataFrame, gaps, n: int, width: int) -> np.ndarray:
    """The triangular factor of all centred rows."""
    schema = "triangle array<double>"

    def fold(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, width))
        for block in blocks:
            held = np.linalg.qr(np.vstack([held, block]), mode="r")
        if len(held):
            full = np.zeros((width, width))
            full[:len(held)] = held
            yield pa.RecordBatch.from_arrays([pa.array([full.ravel()])], ["triangle"])

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from fold(gaps(b) / n for b in batches if b.num_rows)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from fold(matrix(b.column("triangle").slice(i, 1), width * width).reshape(width, width) for b in batches for i in range(b.num_rows))

    factors, parts = rows.mapInArrow(reduce_rows, schema), rows.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // FAN_IN)
        factors = factors.repartition(parts).mapInArrow(join, schema)
    return np.array(factors.first().triangle).reshape(width, width)


def _identity_error(rows: DataFrame, whitened, n: int, count: int) -> float:
    """Largest absolute entry of the whitened covariance minus the identity."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count + 1, count))
        for batch in batches:
            w = whitened(batch)
            sums[:count] += w.T @ w
            sums[count] += w.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size, dtype=np.int32)), pa.array(sums.ravel())], ["place", "total"])
    found = rows.mapInArrow(add, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
    sums = np.zeros((count + 1) * count)
    for r in found:
        sums[r.place] = r.total / n
    moments, mean = sums[:-count].reshape(count, count), sums[-count:]
    return float(np.abs(moments - np.outer(mean, mean) - np.eye(count)).max())


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened coordinates of every embedding."""
    return whiten(load_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]))
