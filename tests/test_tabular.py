import math

import pytest
from pyspark.sql import functions as F
from clientele.operators.metrics import roc_auc
from clientele.operators.ranking import global_row_number, running_totals
from clientele.plans import houses, subscribers
from clientele.sources import houses as house_source

ORACLE_JOBS = {
    "subscription_features": (subscribers.subscription_features, ["customerID"]),
    "label_encode_binary": (subscribers.label_encode_binary, ["customerID"]),
    "one_hot_encode": (subscribers.one_hot_encode, ["customerID"]),
    "column_rename_rules": (subscribers.column_rename_rules, ["CUSTOMERID"]),
    "category_summary": (subscribers.category_summary, ["column", "level"]),
    "churn_rate_by_level": (subscribers.churn_rate_by_level, ["column", "level"]),
    "subscriber_group_stats": (subscribers.subscriber_group_stats, ["Contract", "InternetService"]),
    "house_data_stack": (house_source.house_data_stack, ["Id"]),
    "house_grade_encoding": (houses.house_grade_encoding, ["Id"]),
    "house_imputation": (houses.house_imputation, ["Id"]),
    "describe_columns": (houses.describe_columns, ["column"]),
    "column_roles": (houses.column_roles, ["column"]),
    "missing_values_table": (houses.missing_values_table, ["column"]),
    "kfold_assignment": (houses.kfold_assignment, ["Id"]),
    "regression_metrics": (houses.regression_metrics, None),
}


def test_global_row_number_is_a_permutation(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumn("k", (F.col("id") * 7919) % 5000)
    ranked = global_row_number(df, [F.col("k").desc()], "r")
    rows = ranked.select("k", "r").collect()
    assert sorted(r.r for r in rows) == list(range(1, 5001))
    assert all(r.r == 5000 - r.k for r in rows)


def test_running_totals_match_prefix_sums(spark):
    df = spark.range(0, 3000, numPartitions=5).withColumn("w", (F.col("id") % 7).cast("long"))
    out = {r.id: r.w_cum for r in running_totals(df, [F.col("id")], ["w"]).collect()}
    total = 0
    for i in range(3000):
        total += i % 7
        assert out[i] == total


def test_auc_matches_brute_force_with_ties(spark):
    rows = [(1, 0.5), (0, 0.5), (1, 0.9), (0, 0.1), (0, 0.9), (1, None), (1, 0.3), (0, 0.3), (0, 0.3)]
    df = spark.createDataFrame(rows, "y int, s double")
    got = roc_auc(df, "y", "s").first()
    pos = [s for y, s in rows if y == 1 and s is not None]
    neg = [s for y, s in rows if y == 0 and s is not None]
    want = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    assert got.positives == len(pos) and got.negatives == len(neg)
    assert math.isclose(got.auc, want)


def test_stratified_split_keeps_shares(spark, tables):
    s = subscribers.stratified_split(spark, tables).join(
        subscribers.load_subscribers(spark, tables).select("customerID", "Churn"), "customerID")
    per = {r.Churn: (r.m, r.t) for r in s.groupBy("Churn").agg(
        F.count("*").alias("m"), F.count_if(F.col("split") == "test").alias("t")).collect()}
    for m, t in per.values():
        assert abs(t - round(0.2 * m)) <= 1
    n = sum(m for m, _ in per.values())
    assert abs(sum(t for _, t in per.values()) - math.ceil(0.2 * n)) <= 1


def test_house_stack_rejects_clashing_ids(spark):
    sales = spark.createDataFrame([(1, 10.0)], "Id bigint, SalePrice double")
    listings = spark.createDataFrame([(1,)], "Id bigint")
    with pytest.raises(ValueError):
        house_source.stack_houses(sales, listings)


def test_column_quantiles_match_percentile(spark):
    from clientele.operators.quantiles import column_quantiles
    df = spark.range(0, 5000, numPartitions=6).select(
        ((F.col("id") * 7919) % 1013 / 7.0).alias("x"), (F.col("id") % 3).cast("double").alias("y"))
    df = df.union(spark.createDataFrame([(None, None)], "x double, y double"))
    probs = [0.0, 0.01, 0.05, 0.25, 0.5, 0.95, 0.99, 1.0]
    want = df.agg(*[F.percentile(c, F.array(*map(F.lit, probs))).alias(c) for c in ("x", "y")]).first()
    got = column_quantiles(df, ["x", "y"], probs)
    for c in ("x", "y"):
        assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for a, b in zip(got[c], want[c], strict=True))
    assert column_quantiles(df.filter("x is null"), ["x"], [0.5]) == {"x": [None]}


def test_group_quantiles_match_percentile(spark):
    from clientele.operators.quantiles import group_quantiles
    df = spark.range(0, 6000, numPartitions=5).select(
        (F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 997 / 3.0).alias("v"))
    df = df.union(spark.createDataFrame([(5, 1.5), (3, None)], "g long, v double"))
    probs = [0.0, 0.1, 0.5, 0.75, 1.0]
    want = {r.g: r.q for r in df.groupBy("g").agg(F.percentile("v", F.array(*map(F.lit, probs))).alias("q")).collect()}
    got = {r.g: r.q for r in group_quantiles(df, ["g"], "v", probs).collect()}
    assert set(got) == {0, 1, 2, 5}
    for g, qs in got.items():
        assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for a, b in zip(qs, want[g]))
