"""Penalized maximum-likelihood fits with distributed likelihood sums.

The data stay in Spark: every iteration runs one job in which each task sums
the weighted log-likelihood of its rows at a small stencil of parameter
points (the centre and its finite-difference neighbours).  Only those few
sums reach the driver, which takes a damped Newton step in log-parameters.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


@dataclass
class Fit:
    names: tuple[str, ...]
    params: np.ndarray          # natural scale
    objective: float            # -mean(ll) + penalty * sum(params^2)
    hessian_log: np.ndarray     # Hessian of the objective in log-parameters
    n: float                    # total weight
    iterations: int
    converged: bool

    def as_dict(self) -> dict[str, float]:
        return dict(zip(self.names, self.params.tolist()))


def _stencil(theta: np.ndarray, h: float) -> list[np.ndarray]:
    k = len(theta)
    pts = [theta.copy()]
    for i in range(k):
        for s in (1, -1):
            p = theta.copy()
            p[i] += s * h
            pts.append(p)
    for i, j in itertools.combinations(range(k), 2):
        for si, sj in ((1, 1), (1, -1), (-1, 1), (-1, -1)):
            p = theta.copy()
            p[i] += si * h
            p[j] += sj * h
            pts.append(p)
    return pts


def _weighted_sums(data: DataFrame, columns: Sequence[str], weight: str,
                   loglik: Callable[..., np.ndarray], points: np.ndarray) -> tuple[np.ndarray, float]:
    """Sum of weight * loglik at every parameter point, computed by the executors."""
    nat = np.exp(points)

    def partial(batches):
        total = np.zeros(len(nat))
        wsum = 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            w = pdf[weight].to_numpy(dtype="float64")
            cols = [pdf[c].to_numpy(dtype="float64")[:, None] for c in columns]
            ll = loglik(*cols, *[nat[:, j][None, :] for j in range(nat.shape[1])])
            total += (w[:, None] * ll).sum(axis=0)
            wsum += w.sum()
        yield pd.DataFrame({"sums": [total.tolist()], "w": [wsum]})

    rows = data.mapInPandas(partial, "sums array<double>, w double").collect()
    sums = np.sum([np.array(r.sums) for r in rows], axis=0)
    return sums, float(sum(r.w for r in rows))


def fit_penalized(data: DataFrame, columns: Sequence[str], weight: str, loglik: Callable[..., np.ndarray],
                  names: Sequence[str], start: Sequence[float], penalty: float,
                  max_iter: int = 60, h: float = 1e-4, tol: float = 1e-13,
                  bounds: tuple[float, float] = (-25.0, 12.0)) -> Fit:
    """Minimize -mean(ll) + penalty * sum(params^2) over positive parameters.

    Each iteration runs two jobs: one for the objective, gradient and Hessian
    (finite differences on a stencil), one for a batch of trial step sizes
    along the damped Newton direction.
    """
    theta = np.clip(np.log(np.asarray(start, dtype="float64")), *bounds)
    k = len(theta)
    steps = np.array([1.0, 0.5, 0.25, 0.1, 0.03, 0.01, 1e-3, 1e-4])

    def objective(pts):
        sums, n = _weighted_sums(data, columns, weight, loglik, pts)
        return -sums / n + penalty * np.exp(2 * pts).sum(axis=1), n

    converged = False
    hess = np.eye(k)
    it = 0
    f0, n = np.inf, 0.0
    for it in range(1, max_iter + 1):
        pts = np.array(_stencil(theta, h))
        f, n = objective(pts)
        f0 = f[0]
        grad = np.array([(f[1 + 2 * i] - f[2 + 2 * i]) / (2 * h) for i in range(k)])
        hess = np.zeros((k, k))
        for i in range(k):
            hess[i, i] = (f[1 + 2 * i] - 2 * f[0] + f[2 + 2 * i]) / (h * h)
        base = 1 + 2 * k
        for idx, (i, j) in enumerate(itertools.combinations(range(k), 2)):
            pp, pm, mp, mm = f[base + 4 * idx: base + 4 * idx + 4]
            hess[i, j] = hess[j, i] = (pp - pm - mp + mm) / (4 * h * h)
        # Directions pointing outside the bounds are dropped (projected gradient).
        free = ~(((theta <= bounds[0]) & (grad > 0)) | ((theta >= bounds[1]) & (grad < 0)))
        if np.max(np.abs(grad[free]), initial=0.0) < 1e-9:
            converged = True
            break
        direction = np.zeros(k)
        sub_h, sub_g = hess[np.ix_(free, free)], grad[free]
        damp = 0.0
        for _ in range(60):
            try:
                cand = np.linalg.solve(sub_h + damp * np.eye(len(sub_g)), -sub_g)
                if np.dot(cand, sub_g) < 0:
                    break
            except np.linalg.LinAlgError:
                pass
            damp = max(4 * damp, 1e-8 * (1 + np.abs(np.diag(sub_h)).max()))
        else:
            cand = -sub_g
        direction[free] = cand
        longest = np.max(np.abs(direction))
        if longest > 3.0:
            direction *= 3.0 / longest
        trials = np.clip(theta[None, :] + steps[:, None] * direction[None, :], *bounds)
        ft, _ = objective(trials)
        best = int(np.argmin(ft))
        if not np.isfinite(ft[best]) or ft[best] >= f0:
            converged = abs(np.dot(grad, direction)) < 1e-8
            break
        improvement = f0 - ft[best]
        theta, f0 = trials[best], ft[best]
        if improvement < tol:
            converged = True
            break
    if not converged:
        raise RuntimeError(f"no maximum found for {', '.join(names)} in {it} steps")
    return Fit(tuple(names), np.exp(theta), float(f0), hess, n, it, converged)


def standard_errors(fit: Fit) -> np.ndarray:
    """Standard errors of the natural parameters from the inverse Hessian of the
    total penalized negative log-likelihood (delta method from log space)."""
    jac = np.diag(1.0 / fit.params)
    hess_nat = jac @ fit.hessian_log @ jac * fit.n
    cov = np.linalg.pinv(hess_nat)
    return np.sqrt(np.clip(np.diag(cov), 0, None))
