"""Vectorized formulas of the BG/NBD purchase model and the Gamma-Gamma spend model.

These run inside Arrow-batched UDFs and ``mapInPandas`` tasks over customer
rows; numpy has no log-gamma, so a Lanczos approximation is used.

References: Fader, Hardie and Lee (2005), "Counting your customers the easy
way"; Fader and Hardie (2013), "The Gamma-Gamma model of monetary value".
"""

from __future__ import annotations

import math

import numpy as np

# Lanczos approximation coefficients (g = 7, n = 9).
_LANCZOS_G = 7.0
_LANCZOS = (0.99999999999980993, 676.5203681218851, -1259.1392167224028, 771.32342877765313,
            -176.61502916214059, 12.507343278686905, -0.13857109526572012, 9.9843695780195716e-6,
            1.5056327351493116e-7)


def lgamma(z):
    """log Gamma(z) for positive z, elementwise."""
    z = np.asarray(z, dtype="float64")
    small = z < 0.5
    zz = np.where(small, 1.0 - z, z) - 1.0
    acc = np.full_like(zz, _LANCZOS[0])
    for i, c in enumerate(_LANCZOS[1:], start=1):
        acc = acc + c / (zz + i)
    t = zz + _LANCZOS_G + 0.5
    big = 0.5 * math.log(2 * math.pi) + (zz + 0.5) * np.log(t) - t + np.log(acc)
    with np.errstate(divide="ignore", invalid="ignore"):
        reflected = np.log(np.pi / np.abs(np.sin(np.pi * z))) - big
    return np.where(small, reflected, big)


def bgnbd_loglik(x, t_x, big_t, r, alpha, a, b):
    """Per-customer BG/NBD log-likelihood; parameters broadcast against the data."""
    x, t_x, big_t = (np.asarray(v, dtype="float64") for v in (x, t_x, big_t))
    a1 = lgamma(r + x) - lgamma(r) + r * np.log(alpha)
    a2 = lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
    a3 = -(r + x) * np.log(alpha + big_t)
    with np.errstate(divide="ignore", invalid="ignore"):
        a4 = np.where(x > 0, np.log(a) - np.log(np.maximum(b + x - 1, 1e-300)) - (r + x) * np.log(alpha + t_x),
                      -np.inf)
    return a1 + a2 + np.logaddexp(a3, a4)


def gamma_gamma_loglik(x, m, p, q, v):
    """Per-customer Gamma-Gamma log-likelihood of mean spend m over x transactions."""
    x, m = np.asarray(x, dtype="float64"), np.asarray(m, dtype="float64")
    px = p * x
    return (lgamma(px + q) - lgamma(px) - lgamma(q) + q * np.log(v) + (px - 1) * np.log(m)
            + px * np.log(x) - (px + q) * np.log(x * m + v))


def hyp2f1(a, b, c, z, tol=1e-15, max_terms=1_000_000):
    """Gauss hypergeometric series, summed until every row has converged (|z| < 1)."""
    a, b, c, z = np.broadcast_arrays(*(np.asarray(v, dtype="float64") for v in (a, b, c, z)))
    total = np.ones_like(z)
    term = np.ones_like(z)
    active = np.ones(z.shape, dtype=bool)
    j = 0
    while active.any() and j < max_terms:
        term = np.where(active, term * (a + j) * (b + j) / ((c + j) * (j + 1)) * z, 0.0)
        total = total + term
        active = active & (np.abs(term) > tol * np.abs(total))
        j += 1
    return total


def expected_purchases(t, x, t_x, big_t, r, alpha, a, b):
    """E[purchases in (T, T + t] | x, t_x, T] (Fader, Hardie and Lee 2005, eq. 10).

    Uses Euler's transformation, 2F1(r+x, b+x; c; z) (1-z)^(r+x) =
    (1-z)^(a-1) 2F1(a+b-1-r, a-1; c; z), whose series does not grow with x,
    and evaluates the denominator in log space.
    """
    x, t_x, big_t = (np.asarray(v, dtype="float64") for v in (x, t_x, big_t))
    t = np.asarray(t, dtype="float64")
    if abs(a - 1.0) < 1e-7:
        a = 1.0 + 1e-7
    c = a + b + x - 1
    z = t / (alpha + big_t + t)
    head = c / (a - 1)
    series = np.power(1 - z, a - 1) * hyp2f1(a + b - 1 - r, a - 1, c, z)
    numer = head * (1 - series)
    with np.errstate(divide="ignore", invalid="ignore"):
        log_odds = np.where(x > 0, math.log(a) - np.log(np.maximum(b + x - 1, 1e-300))
                            + (r + x) * (np.log(alpha + big_t) - np.log(alpha + t_x)), -np.inf)
    return numer * np.exp(-np.logaddexp(0.0, log_odds))


def purchase_count_probabilities(big_t, r, alpha, a, b, max_count):
    """P(X(T) = k) for k = 0..max_count-1 and P(X(T) >= max_count), one row per T."""
    big_t = np.asarray(big_t, dtype="float64")
    n_j = np.power(alpha / (alpha + big_t), r)          # N(0)
    ratio = big_t / (alpha + big_t)
    beta_x = np.ones_like(big_t)                         # B(a, b + x) / B(a, b)
    cum_n = np.zeros_like(big_t)                         # sum of N(j) for j < x
    out = []
    for k in range(max_count):
        if k == 0:
            prob = beta_x * n_j
        else:
            tail = a / (a + b + k - 1) * beta_prev       # B(a + 1, b + k - 1) / B(a, b)
            prob = beta_x * n_j + tail * (1 - cum_n)
        out.append(prob)
        cum_n = cum_n + n_j
        beta_prev = beta_x
        beta_x = beta_x * (b + k) / (a + b + k)
        n_j = n_j * (r + k) / (k + 1) * ratio
    probs = np.stack(out, axis=1)
    rest = 1 - probs.sum(axis=1, keepdims=True)
    return np.concatenate([probs, rest], axis=1)
