"""Distribution functions for test statistics, evaluated on aggregated rows.

Spark SQL has no incomplete beta or inverse normal function, so these small
helpers run inside Arrow-batched pandas UDFs over the few rows that remain
after aggregation (one per experiment and metric).  Only the Shapiro-Wilk
coefficients are needed for every observation, and are computed for whole batches.
"""

from __future__ import annotations

import math
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_NORMAL = NormalDist()


def _beta_fraction(a: float, b: float, x: float) -> float:
    """The continued fraction 1/(1 + d1/(1 + d2/(1 + ...))) of the incomplete beta function.

    It is evaluated from its tail upwards, twice as deep each time, until the value settles.
    """
    def from_depth(pairs: int) -> float:
        m = np.arange(pairs, dtype="float64")
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        even = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        value = 1.0
        for step in np.column_stack([odd, even]).ravel()[::-1].tolist():
            value = 1.0 + step / value
        return 1.0 / value

    pairs, settled = 16, from_depth(8)
    while pairs <= 65_536:
        before, settled = settled, from_depth(pairs)
        if abs(settled - before) <= 1e-15 * abs(settled):
            break
        pairs *= 2
    return settled


def incomplete_beta(x: float, a: float, b: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` (possibly fractional) degrees of freedom."""
    if t is None or df is None or not math.isfinite(df) or df <= 0 or math.isnan(t):
        return float("nan")
    if math.isinf(t):
        return 0.0
    return min(1.0, incomplete_beta(df / (df + t * t), df / 2.0, 0.5))


def f_upper_p(w: float, d1: float, d2: float) -> float:
    """P(F >= w) for the F distribution with (d1, d2) degrees of freedom."""
    if w is None or math.isnan(w) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if math.isinf(w):
        return 0.0
    if w <= 0:
        return 1.0
    return incomplete_beta(d2 / (d2 + d1 * w), d2 / 2.0, d1 / 2.0)


def normal_upper(z: float) -> float:
    """1 - Phi(z), accurate in the far tail."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def normal_quantile(p: float) -> float:
    return _NORMAL.inv_cdf(p)


# Acklam's rational approximation of the normal quantile: centre (numerator, denominator), then tails.
CENTRE = ((-39.69683028665376, 220.9460984245205, -275.9285104469687, 138.3577518672690, -30.66479806614716, 2.506628277459239),
          (-54.47609879822406, 161.5858368580409, -155.6989798598866, 66.80131188771972, -13.28068155288572, 1.0))
TAIL = ((-0.007784894002430293, -0.3223964580411365, -2.400758277161838, -2.549732539343734, 4.374664141464968, 2.938163982698783),
        (0.007784695709041462, 0.3224671290700398, 2.445134137142996, 3.754408661907416, 1.0))
_erfc = np.frompyfunc(math.erfc, 1, 1)


def normal_quantiles(p: np.ndarray) -> np.ndarray:
    """Normal quantiles of many probabilities, to double precision by one step of Halley's method."""
    low = np.minimum(p, 1 - p)
    q, r = low - 0.5, np.sqrt(-2 * np.log(low))
    z = np.where(low < 0.02425, np.polyval(TAIL[0], r) / np.polyval(TAIL[1], r), q * np.polyval(CENTRE[0], q * q) / np.polyval(CENTRE[1], q * q))
    gap = (0.5 * _erfc(-z / math.sqrt(2)).astype(float) - low) * math.sqrt(2 * math.pi) * np.exp(z * z / 2)
    z -= gap / (1 + z * gap / 2)
    return np.where(p > 0.5, -z, z)


def _vectorized(fn, *cols):
    out = np.empty(len(cols[0]), dtype="float64")
    for i, vals in enumerate(zip(*cols)):
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals):
            out[i] = np.nan
        else:
            out[i] = fn(*vals)
    return pd.Series(out)


@F.pandas_udf(DoubleType())
def t_p_value(t: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorized(t_two_sided_p, t.astype("float64"), df.astype("float64"))


@F.pandas_udf(DoubleType())
def f_p_value(w: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _vectorized(f_upper_p, w.astype("float64"), d1.astype("float64"), d2.astype("float64"))


@F.pandas_udf(DoubleType())
def normal_two_sided_p(z: pd.Series) -> pd.Series:
    return _vectorized(lambda v: min(1.0, 2.0 * normal_upper(v)), z.astype("float64"))


# Royston's polynomial corrections for the two largest Shapiro-Wilk coefficients (in u = 1/sqrt(n)).
SW_LAST = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
SW_SECOND_LAST = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
# Royston's normalizing transformation of W: small samples (4..11) and larger samples (12+).
SW_SMALL_GAMMA = (-2.273, 0.459)
SW_SMALL_MEAN = (0.5440, -0.39978, 0.025054, -6.714e-4)
SW_SMALL_LOG_SD = (1.3822, -0.77857, 0.062767, -0.0020322)
SW_LARGE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
SW_LARGE_LOG_SD = (-0.4803, -0.082676, 0.0030302)


def _poly(coefs, x):
    return sum(c * x ** k for k, c in enumerate(coefs))


def shapiro_scalars(n: int) -> tuple[float, float, float, float]:
    """(sqrt(M), a_n, a_(n-1), sqrt(phi)) of Royston's coefficient approximation for size n > 3."""
    largest, second = normal_quantile((n - 0.375) / (n + 0.25)), normal_quantile((n - 1.375) / (n + 0.25))
    big_m = sum(float((normal_quantiles((np.arange(i, min(i + 1_000_000, n)) + 0.625) / (n + 0.25)) ** 2).sum()) for i in range(0, n, 1_000_000))
    root_m = math.sqrt(big_m)
    u = 1.0 / math.sqrt(n)
    a_n = largest / root_m + _poly(SW_LAST, u)
    if n > 5:
        a_n1 = second / root_m + _poly(SW_SECOND_LAST, u)
        phi = (big_m - 2 * largest ** 2 - 2 * second ** 2) / (1 - 2 * a_n ** 2 - 2 * a_n1 ** 2)
    else:
        a_n1 = float("nan")
        phi = (big_m - 2 * largest ** 2) / (1 - 2 * a_n ** 2)
    return root_m, a_n, a_n1, math.sqrt(phi)


@lru_cache(maxsize=10_000)
def _scalars(n: int) -> tuple[float, float, float, float]:
    return shapiro_scalars(n)


def shapiro_coefficients(i: np.ndarray, n: int) -> np.ndarray:
    """Coefficients of the i-th smallest (1-based) of n values; they mirror each other with opposite signs."""
    if n < 3:
        return np.full(len(i), np.nan)
    if n == 3:
        return np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])[i - 1]
    _, a_n, a_n1, root_phi = _scalars(n)
    out = normal_quantiles((i - 0.375) / (n + 0.25)) / root_phi
    for place, value in ((n, a_n), (n - 1, a_n1)) if n > 5 else ((n, a_n),):
        out[i == place], out[i == n + 1 - place] = value, -value
    return out


@F.pandas_udf(DoubleType())
def shapiro_weights(i: pd.Series, n: pd.Series) -> pd.Series:
    places, sizes, out = i.to_numpy(np.int64), n.to_numpy(np.int64), np.empty(len(i))
    for size in np.unique(sizes):
        rows = sizes == size
        out[rows] = shapiro_coefficients(places[rows], int(size))
    return pd.Series(out)


def shapiro_p(w: float, n: int) -> float:
    """Royston's p-value for the Shapiro-Wilk statistic."""
    n = int(n)
    if n < 3 or w is None or math.isnan(w):
        return float("nan")
    w = min(w, 1.0)
    if n == 3:
        return max(0.0, min(1.0, 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))))
    if w >= 1.0:
        return 1.0
    if n <= 11:
        gamma = _poly(SW_SMALL_GAMMA, n)
        inner = gamma - math.log1p(-w)
        if inner <= 0:
            return 0.0
        y = -math.log(inner)
        mu = _poly(SW_SMALL_MEAN, n)
        sigma = math.exp(_poly(SW_SMALL_LOG_SD, n))
    else:
        y = math.log1p(-w)
        ln_n = math.log(n)
        mu = _poly(SW_LARGE_MEAN, ln_n)
        sigma = math.exp(_poly(SW_LARGE_LOG_SD, ln_n))
    return normal_upper((y - mu) / sigma)


@F.pandas_udf(DoubleType())
def shapiro_p_value(w: pd.Series, n: pd.Series) -> pd.Series:
    return _vectorized(shapiro_p, w.astype("float64"), n.astype("float64"))
