"""k-means for many values of k in one pass per iteration.

Each Lloyd iteration is a single Spark job: every task assigns its rows to
the nearest centre under every k being fitted and returns per-cluster sums,
counts and squared distances (a few numbers per centre).  The driver only
combines those partial sums, so the work grows with the data on the
executors while the driver's state stays bounded by the centres.  Initial
centres are drawn from all rows by key hash, so the fits repeat exactly
across runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED_PASSES = 4


@dataclass
class KMeansFit:
    centres: np.ndarray
    counts: np.ndarray
    inertia: float
    iterations: int


def kmeans_plus_plus(points: np.ndarray, weights: np.ndarray, k: int, seed: int = 42) -> np.ndarray:
    """``k`` of the weighted points, each drawn by its squared distance to those drawn before."""
    rng = np.random.default_rng(seed)
    centres = [points[rng.choice(len(points), p=weights / weights.sum())]]
    d2 = ((points - centres[0]) ** 2).sum(axis=1)
    for _ in range(1, k):
        pull = weights * d2
        idx = rng.integers(len(points)) if pull.sum() <= 0 else rng.choice(len(points), p=pull / pull.sum())
        centres.append(points[idx])
        d2 = np.minimum(d2, ((points - points[idx]) ** 2).sum(axis=1))
    return np.array(centres)


def _assign(x: np.ndarray, centres: np.ndarray, at_once: int = 1_000_000):
    """Nearest centre of each row and its squared distance, some ``at_once`` distances at a time."""
    chunk = min(4096, max(1, at_once // len(centres)))
    labels = np.empty(len(x), dtype=np.int64)
    best = np.empty(len(x))
    for s in range(0, len(x), chunk):
        part = x[s:s + chunk]
        d2 = (part ** 2).sum(axis=1)[:, None] - 2 * part @ centres.T + (centres ** 2).sum(axis=1)[None, :]
        lab = d2.argmin(axis=1)
        labels[s:s + chunk] = lab
        best[s:s + chunk] = np.maximum(d2[np.arange(len(part)), lab], 0.0)
    return labels, best


def _pass(df: DataFrame, cols: Sequence[str], centres: dict[int, np.ndarray]):
    ks = sorted(centres)
    dims = len(cols)

    def partial(batches):
        acc = {k: (np.zeros((len(centres[k]), dims)), np.zeros(len(centres[k])), 0.0) for k in ks}
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[list(cols)].to_numpy(dtype="float64")
            for k in ks:
                labels, d2 = _assign(x, centres[k])
                sums, counts, inertia = acc[k]
                m = len(centres[k])
                for j in range(dims):
                    sums[:, j] += np.bincount(labels, weights=x[:, j], minlength=m)
                counts += np.bincount(labels, minlength=m)
                acc[k] = (sums, counts, inertia + d2.sum())
        yield pd.DataFrame({"k": ks, "sums": [acc[k][0].ravel().tolist() for k in ks],
                            "counts": [acc[k][1].tolist() for k in ks], "inertia": [acc[k][2] for k in ks]})

    rows = df.select(*cols).mapInPandas(partial, "k int, sums array<double>, counts array<double>, "
                                                 "inertia double").collect()
    out = {}
    for k in ks:
        mine = [r for r in rows if r.k == k]
        sums = np.sum([np.array(r.sums).reshape(-1, dims) for r in mine], axis=0)
        counts = np.sum([np.array(r.counts) for r in mine], axis=0)
        out[k] = (sums, counts, float(sum(r.inertia for r in mine)))
    return out


def _draw(df: DataFrame, key: str, cols: Sequence[str], centres: np.ndarray, rate: float, turn: int) -> np.ndarray:
    """Rows drawn with a chance of ``rate`` times their squared distance to the nearest centre."""
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(turn), F.col(key)), 11) * F.lit(2.0 ** -53)

    def pick(batches):
        for pdf in batches:
            if len(pdf):
                _, d2 = _assign(pdf[list(cols)].to_numpy(dtype="float64"), centres)
                yield pdf.loc[pdf["_chance"].to_numpy() < rate * d2, list(cols)]

    rows = df.select(*[F.col(c).cast("double").alias(c) for c in cols], chance.alias("_chance"))
    return np.array([tuple(r) for r in rows.mapInPandas(pick, ", ".join(f"`{c}` double" for c in cols)).collect()]).reshape(-1, len(cols))


def spread_points(df: DataFrame, key: str, cols: Sequence[str], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Some 2k points per pass drawn from all rows, far ones first, and how many rows are nearest to each (k-means||)."""
    first = df.orderBy(F.xxhash64(F.col(key)), F.col(key)).select(*cols).first()
    points = np.array([[float(v) for v in first]])
    turn = 0
    while True:
        _, counts, cost = _pass(df, cols, {k: points})[k]
        if not cost > 0 or (turn >= SEED_PASSES and len(points) >= k):
            return points, counts
        turn += 1
        more = np.unique(np.concatenate([points, _draw(df, key, cols, points, 2 * k / cost, turn)]), axis=0)
        # With fewer distinct rows than k all are points at some time, though rounding leaves a cost.
        if turn >= SEED_PASSES and len(more) == len(points):
            return points, counts
        points = more


def fit_many(df: DataFrame, key: str, cols: Sequence[str], ks: Sequence[int], max_iter: int = 1000,
             seed: int = 42, init: dict[int, np.ndarray] | None = None, tol: float = 0.0) -> dict[int, KMeansFit]:
    """Lloyd's algorithm for every k in ``ks`` at once.

    A k is done when its centres stand still, or when a pass lowers its inertia
    by no more than the share ``tol``.  Raises RuntimeError if one is not done
    after ``max_iter`` passes.
    """
    if init is None:
        points, weights = spread_points(df, key, cols, max(ks))
        init = {k: kmeans_plus_plus(points, weights, min(k, len(points)), seed + k) for k in ks}
    centres = {k: v.copy() for k, v in init.items()}
    active = set(ks)
    fits: dict[int, KMeansFit] = {}
    for it in range(1, max_iter + 1):
        stats = _pass(df, cols, {k: centres[k] for k in sorted(active)})
        for k, (sums, counts, inertia) in stats.items():
            new = centres[k].copy()
            used = counts > 0
            new[used] = sums[used] / counts[used][:, None]
            still = np.allclose(new, centres[k], rtol=0, atol=1e-12)
            level = tol > 0 and k in fits and fits[k].inertia - inertia <= tol * fits[k].inertia
            # The inertia belongs to the assignment against the centres used in this pass.
            fits[k] = KMeansFit(centres[k], counts, inertia, it)
            centres[k] = new
            if still or level:
                active.discard(k)
        if not active:
            return fits
    raise RuntimeError(f"k-means did not settle in {max_iter} passes for k = {sorted(active)}")


def nearest_centre_udf(centres: np.ndarray):
    """Arrow-batched nearest-centre index, for centre sets too large for one expression."""
    from pyspark.sql.types import IntegerType
    fixed = np.asarray(centres, dtype="float64")

    @F.pandas_udf(IntegerType())
    def nearest(*cols: pd.Series) -> pd.Series:
        x = np.stack([c.to_numpy(dtype="float64") for c in cols], axis=1)
        labels, _ = _assign(x, fixed)
        return pd.Series(labels.astype("int32"))

    return nearest
