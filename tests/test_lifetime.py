import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientele.functions import lifetime_math as lm
from clientele.operators.fitting import fit_penalized
from clientele.plans import lifetime


def test_lgamma_matches_math():
    z = np.array([0.05, 0.3, 0.5, 1.0, 2.5, 17.2, 300.0])
    assert np.allclose(lm.lgamma(z), [math.lgamma(v) for v in z], rtol=1e-12, atol=1e-12)


def test_euler_form_matches_direct_series():
    r, alpha, a, b = 0.8, 6.0, 0.7, 2.5
    x = np.array([0.0, 1.0, 4.0, 20.0])
    t_x = np.array([0.0, 5.0, 30.0, 60.0])
    big_t = np.array([10.0, 40.0, 55.0, 61.0])
    for t in (1.0, 12.0, 24.0):
        z = t / (alpha + big_t + t)
        direct = (a + b + x - 1) / (a - 1) * (1 - ((alpha + big_t) / (alpha + big_t + t)) ** (r + x)
                                              * lm.hyp2f1(r + x, b + x, a + b + x - 1, z))
        direct /= 1 + (x > 0) * a / (b + x - 1) * ((alpha + big_t) / (alpha + t_x)) ** (r + x)
        assert np.allclose(lm.expected_purchases(t, x, t_x, big_t, r, alpha, a, b), direct, rtol=1e-10)


def test_expected_purchases_laws(spark, tables):
    rows = lifetime.expected_purchases(spark, tables).collect()
    assert rows
    for r in rows:
        assert 0 <= r.exp_purchases_1w <= r.exp_purchases_12w <= r.exp_purchases_24w


def test_count_probabilities_match_closed_form():
    r, alpha, a, b = 0.8, 6.0, 0.7, 2.5
    big_t = np.array([3.0, 50.0])
    got = lm.purchase_count_probabilities(big_t, r, alpha, a, b, 7)
    for row, t in zip(got, big_t):
        def beta(p, q):
            return math.exp(math.lgamma(p) + math.lgamma(q) - math.lgamma(p + q))

        def nj(j):
            return math.exp(math.lgamma(r + j) - math.lgamma(r) - math.lgamma(j + 1)) * \
                (alpha / (alpha + t)) ** r * (t / (alpha + t)) ** j
        for x in range(7):
            want = beta(a, b + x) / beta(a, b) * nj(x)
            if x > 0:
                want += beta(a + 1, b + x - 1) / beta(a, b) * (1 - sum(nj(j) for j in range(x)))
            assert math.isclose(row[x], want, rel_tol=1e-10)
        assert math.isclose(row.sum(), 1.0, rel_tol=1e-12)


def test_frequency_calibration_sums(spark, tables):
    rows = lifetime.frequency_calibration(spark, tables).collect()
    n = lifetime.clv_inputs(spark, tables).count()
    assert [r.repeat_purchases for r in sorted(rows, key=lambda r: r.repeat_purchases)] == list(range(8))
    assert sum(r.observed for r in rows) == n
    assert math.isclose(sum(r.expected for r in rows), n, rel_tol=1e-9)


def test_bgnbd_fit_recovers_generated_parameters(spark):
    # Made-up customers drawn from the model itself, so the fit should recover the generating values.
    rng = np.random.default_rng(3)
    r, alpha, a, b = 0.9, 4.0, 0.8, 3.0
    rows = []
    for _ in range(20000):
        lam = rng.gamma(r, 1 / alpha)
        p = rng.beta(a, b)
        big_t = rng.uniform(20, 50)
        t, x, t_x = 0.0, 0, 0.0
        while True:
            t += rng.exponential(1 / lam)
            if t > big_t:
                break
            x, t_x = x + 1, t
            if rng.random() < p:
                break
        rows.append((float(x), t_x, big_t))
    df = spark.createDataFrame(rows, "frequency double, recency_weekly double, T_weekly double")
    fit, max_t = lifetime.fit_bgnbd(df, penalty=0.0)
    got = lifetime.bgnbd_parameters(fit, max_t)
    assert fit.converged
    for k, v in {"r": r, "alpha": alpha, "a": a, "b": b}.items():
        assert abs(got[k] - v) / v < 0.25, (k, got[k])


def test_gamma_gamma_fit_recovers_generated_parameters(spark):
    # Made-up spend histories drawn from the Gamma-Gamma model.
    rng = np.random.default_rng(5)
    p, q, v = 6.0, 4.0, 15.0
    rows = []
    for _ in range(20000):
        x = int(rng.integers(1, 8))
        nu = rng.gamma(q, 1 / v)
        spend = rng.gamma(p, 1 / nu, size=x)
        rows.append((float(x), float(spend.mean())))
    df = spark.createDataFrame(rows, "frequency double, monetary_avg double")
    got = lifetime.fit_gamma_gamma(df, penalty=0.0).as_dict()
    for k, want in {"p": p, "q": q, "v": v}.items():
        assert abs(got[k] - want) / want < 0.2, (k, got[k])


def test_fit_is_a_minimum(spark, tables):
    inputs = lifetime.clv_inputs(spark, tables).cache()
    fit, _ = lifetime.fit_bgnbd(inputs)
    other = fit_penalized(
        inputs.groupBy(F.col("frequency").alias("x"),
                       (F.col("recency_weekly") / inputs.agg(F.max("T_weekly")).first()[0]).alias("t_x"),
                       (F.col("T_weekly") / inputs.agg(F.max("T_weekly")).first()[0]).alias("T"))
        .agg(F.count(F.lit(1)).cast("double").alias("w")),
        ["x", "t_x", "T"], "w", lm.bgnbd_loglik, ("r", "alpha", "a", "b"), [0.3, 0.05, 3.0, 3.0], 0.001)
    assert abs(fit.objective - other.objective) < 1e-7


def test_clv_prediction_consistent(spark, tables):
    rows = lifetime.clv_prediction(spark, tables).collect()
    assert rows
    assert {r.tier for r in rows} <= {"A", "B", "C", "D"}
    assert all(r.clv >= 0 and r.exp_purchases_12w <= r.exp_purchases_24w for r in rows)
