import math

import numpy as np
import pytest

from clientele.functions import special
from clientele.plans import experiments
from clientele.plans.oracles import oracle_sql
from clientele.sources import trials
from tests.oracle import assert_matches


@pytest.mark.parametrize("name,job,key", [
    ("trial_ingest", trials.trial_ingest, ["workbook", "arm", "row_no"]),
    ("ab_arm_summary", experiments.ab_arm_summary, ["workbook", "arm", "metric"]),
])
def test_matches_oracle(spark, tables, odd_tables, name, job, key):
    assert_matches(job(spark, tables), tables, oracle_sql(name), key=key)
    assert_matches(job(spark, odd_tables), odd_tables, oracle_sql(name), key=key)


def _t_density(x, df):
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    return c * (1 + x * x / df) ** (-(df + 1) / 2)


def _t_tail_by_integration(t, df, steps=200000):
    # brute force: 2 * integral of the density from |t| to a far bound (substitution x = |t| + u/(1-u))
    total, h = 0.0, 1.0 / steps
    for k in range(steps):
        u = (k + 0.5) * h
        x = abs(t) + u / (1 - u)
        total += _t_density(x, df) / (1 - u) ** 2 * h
    return min(1.0, 2 * total)


@pytest.mark.parametrize("t,df", [(0.3, 5), (2.0, 10), (-3.1, 37.4), (1.2, 78)])
def test_t_p_value_matches_integration(t, df):
    assert math.isclose(special.t_two_sided_p(t, df), _t_tail_by_integration(t, df), rel_tol=1e-6)


def test_f_p_value_is_squared_t():
    for t, df in [(1.5, 12), (2.7, 60)]:
        assert math.isclose(special.f_upper_p(t * t, 1, df), special.t_two_sided_p(t, df), rel_tol=1e-10)


def _groups(spark, tables):
    obs = experiments.observations(spark, tables).toPandas()
    return {k: g for k, g in obs.groupby(["workbook", "metric"])}


def test_t_tests_match_numpy(spark, tables):
    groups = _groups(spark, tables)
    pooled = {(r.workbook, r.metric): r for r in experiments.ab_pooled_t_test(spark, tables).collect()}
    welch = {(r.workbook, r.metric): r for r in experiments.ab_welch_t_test(spark, tables).collect()}
    assert set(pooled) == set(groups) == set(welch)
    for k, g in groups.items():
        x = g[g.arm == "control"].value.to_numpy()
        y = g[g.arm == "test"].value.to_numpy()
        n1, n2 = len(x), len(y)
        if n1 < 2 or n2 < 2:
            assert pooled[k].t is None
            continue
        s2 = ((n1 - 1) * x.var(ddof=1) + (n2 - 1) * y.var(ddof=1)) / (n1 + n2 - 2)
        if s2 > 0:
            t = (x.mean() - y.mean()) / math.sqrt(s2 * (1 / n1 + 1 / n2))
            assert math.isclose(pooled[k].t, t, rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(pooled[k].p_value, special.t_two_sided_p(t, n1 + n2 - 2), rel_tol=1e-9)
        e1, e2 = x.var(ddof=1) / n1, y.var(ddof=1) / n2
        if e1 + e2 > 0:
            tw = (x.mean() - y.mean()) / math.sqrt(e1 + e2)
            dfw = (e1 + e2) ** 2 / (e1 ** 2 / (n1 - 1) + e2 ** 2 / (n2 - 1))
            assert math.isclose(welch[k].t, tw, rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(welch[k].df, dfw, rel_tol=1e-9)


def test_mann_whitney_matches_pair_counts(spark, tables):
    groups = _groups(spark, tables)
    got = {(r.workbook, r.metric): r for r in experiments.ab_mann_whitney(spark, tables).collect()}
    for k, g in groups.items():
        x = g[g.arm == "control"].value.to_numpy()
        y = g[g.arm == "test"].value.to_numpy()
        if len(x) == 0 or len(y) == 0:
            continue
        u = float(sum((xi > y).sum() + 0.5 * (xi == y).sum() for xi in x))
        _, counts = np.unique(np.concatenate([x, y]), return_counts=True)
        n1, n2 = len(x), len(y)
        big_n = n1 + n2
        var = n1 * n2 / 12 * (big_n + 1 - (counts ** 3 - counts).sum() / (big_n * (big_n - 1)))
        if var <= 0:
            assert got[k].U is None
            continue
        z = (abs(u - n1 * n2 / 2) - 0.5) / math.sqrt(var)
        assert math.isclose(got[k].U, u, rel_tol=1e-12)
        assert math.isclose(got[k].p_value, min(1.0, math.erfc(z / math.sqrt(2))), rel_tol=1e-9, abs_tol=1e-15)


def test_levene_matches_numpy(spark, tables):
    groups = _groups(spark, tables)
    got = {(r.workbook, r.metric): r for r in experiments.ab_levene(spark, tables).collect()}
    for k, g in groups.items():
        arms = [g[g.arm == a].value.to_numpy() for a in ("control", "test")]
        if min(len(a) for a in arms) < 2:
            assert got[k].W is None
            continue
        zs = [np.abs(a - np.median(a)) for a in arms]
        allz = np.concatenate(zs)
        if allz.max() == allz.min():
            assert got[k].W is None
            continue
        big_n = len(allz)
        between = sum(len(z) * (z.mean() - allz.mean()) ** 2 for z in zs)
        within = sum(((z - z.mean()) ** 2).sum() for z in zs)
        w = (big_n - 2) * between / within
        assert math.isclose(got[k].W, w, rel_tol=1e-9, abs_tol=1e-12)


def test_many_normal_quantiles_match_single_ones():
    p = np.r_[np.linspace(1e-9, 1 - 1e-9, 999), 1e-14]
    assert np.allclose(special.normal_quantiles(p), [special.normal_quantile(v) for v in p], rtol=1e-12, atol=1e-12)


def test_shapiro_coefficients_sum_to_one():
    for n in (4, 5, 6, 11, 12, 40, 500):
        a = special.shapiro_coefficients(np.arange(1, n + 1), n)
        assert math.isclose(sum(v * v for v in a), 1.0, rel_tol=1e-9)
        assert all(math.isclose(a[i], -a[n - 1 - i]) for i in range(n))


def test_shapiro_calibration_on_normal_samples():
    rng = np.random.default_rng(7)
    for n in (8, 40):
        rejects = 0
        for _ in range(400):
            x = np.sort(rng.normal(size=n))
            a = special.shapiro_coefficients(np.arange(1, n + 1), n)
            w = (a @ x) ** 2 / ((x - x.mean()) ** 2).sum()
            rejects += special.shapiro_p(w, n) < 0.05
        assert 0.015 <= rejects / 400 <= 0.09


def test_shapiro_job_matches_direct_formula(spark, tables):
    obs = experiments.observations(spark, tables).toPandas()
    got = {(r.workbook, r.arm, r.metric): r for r in experiments.ab_shapiro(spark, tables).collect()}
    for k, g in obs.groupby(["workbook", "arm", "metric"]):
        x = np.sort(g.value.to_numpy())
        n = len(x)
        if n < 3:
            assert got[k].W is None
            continue
        a = special.shapiro_coefficients(np.arange(1, n + 1), n)
        ss = ((x - x.mean()) ** 2).sum()
        if ss == 0:
            continue
        w = min(1.0, (a @ x) ** 2 / ss)
        assert math.isclose(got[k].W, w, rel_tol=1e-9)
        assert math.isclose(got[k].p_value, special.shapiro_p(w, n), rel_tol=1e-6, abs_tol=1e-12)


def test_report_picks_tests_consistently(spark, tables):
    rep = experiments.ab_test_report(spark, tables).collect()
    assert rep
    for r in rep:
        if r.test is None:
            continue
        if r.normal_p_control < 0.05 or r.normal_p_test < 0.05:
            assert r.test == "mann_whitney"
        elif r.levene_p < 0.05:
            assert r.test == "welch"
        else:
            assert r.test == "pooled_t"
        assert r.significant == (r.p_value < 0.05)
