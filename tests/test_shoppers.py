import pytest
from pyspark.sql import functions as F

from clientele.plans import rfm
from clientele.sources import shoppers as shopper_source

ORACLE_JOBS = {
    "rfm_segmentation": (rfm.rfm_segmentation, ["master_id"]),
    "rfm_segment_summary": (rfm.rfm_segment_summary, ["segment"]),
    "channel_summary": (rfm.channel_summary, ["order_channel"]),
    "premium_audience": (rfm.premium_audience, ["master_id"]),
    "discount_audience": (rfm.discount_audience, ["master_id"]),
    "top_spenders": (rfm.top_spenders, ["rank"]),
    "category_interest_counts": (rfm.category_interest_counts, ["category"]),
    "shopper_behaviour_features": (rfm.shopper_behaviour_features, ["master_id"]),
    "min_max_scale": (rfm.min_max_scale, ["master_id"]),
    "segment_feature_profile": (rfm.segment_feature_profile, ["segment", "feature"]),
}


def test_segments_cover_every_code(spark):
    codes = spark.createDataFrame([(r, f) for r in range(1, 6) for f in range(1, 6)], "r int, f int")
    labelled = codes.select(rfm.segment_of(F.col("r"), F.col("f")).alias("s"))
    assert labelled.filter(F.col("s").isNull()).count() == 0
    assert labelled.distinct().count() == 10


def test_ranked_qcut_matches_pandas_for_small_n(spark):
    import pandas as pd
    for n in (6, 7, 13, 50):
        df = spark.range(1, n + 1).withColumn("b", rfm.ranked_qcut("id", n, 5))
        got = [r.b for r in df.orderBy("id").collect()]
        want = list(pd.qcut(pd.Series(range(1, n + 1)), 5, labels=[1, 2, 3, 4, 5]).astype(int))
        assert got == want


def test_repeated_quintile_edges_fail(spark):
    df = spark.createDataFrame([(str(i), 5) for i in range(10)], "master_id string, recency int")
    with pytest.raises(ValueError):
        rfm.quantile_edges(df, "recency", 5)


def test_approx_quantiles_rank_error(spark, tables):
    est = {r.p: r.value_estimate for r in rfm.approx_value_quantiles(spark, tables).collect()}
    values = sorted(r.v for r in rfm.prepare(rfm.unique_shoppers(rfm.load_shoppers(spark, tables)))
                    .select(F.col("customer_value_total").alias("v")).collect())
    n = len(values)
    for p, v in est.items():
        assert v in values
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        assert lo - max(1, 0.001 * n) <= p * n <= hi + max(1, 0.001 * n)


def test_shopper_ingest_quarantines(spark):
    # Made-up shopper rows for the test: one valid, one conflicting pair, bad dates and counts.
    rows = [
        ("a", "Mobile", "Offline", "2020-01-01", "2021-01-01", "2021-01-01", "2020-06-01", 2.0, 1.0, 10.0, 20.0, "[KADIN, ]"),
        ("a", "Mobile", "Offline", "2020-01-01", "2021-01-01", "2021-01-01", "2020-06-01", 2.0, 1.0, 10.0, 20.0, "[KADIN, ]"),
        ("b", "Mobile", "Offline", "2020-01-01", "2021-01-01", "2021-01-01", "2020-06-01", 2.0, 1.0, 10.0, 20.0, None),
        ("b", "Mobile", "Offline", "2020-01-01", "2021-01-02", "2021-01-02", "2020-06-01", 2.0, 1.0, 10.0, 20.0, None),
        ("c", "Mobile", "Offline", "2020-02-30", "2021-01-01", "2021-01-01", "2020-06-01", 2.0, 1.0, 10.0, 20.0, "[]"),
        ("d", "Mobile", "Offline", "2020-01-01", "2021-01-01", "2021-01-01", "2020-06-01", 1.5, 1.0, 10.0, 20.0, "[]"),
        ("e", "Mobile", "Offline", "2022-01-01", "2021-01-01", "2021-01-01", "2020-06-01", 1.0, 1.0, 10.0, 20.0, "[]"),
    ]
    raw = spark.createDataFrame(rows, shopper_source.SHOPPER_SCHEMA)
    clean, quarantine = shopper_source.validate_shoppers(raw)
    got = {r.master_id: r for r in clean.collect()}
    assert set(got) == {"a"}
    assert got["a"].categories == ["KADIN"]
    assert got["a"].order_num_total_ever_online == 2
    reasons = {r.master_id: r.reason for r in quarantine.collect()}
    assert set(reasons) == {"b", "c", "d", "e"}
    assert "conflicting" in reasons["b"]
    assert "ISO" in reasons["c"]


def test_shopper_ingest_rerun_is_stable(spark, tables, tmp_path):
    out = str(tmp_path / "clean")
    shopper_source.shopper_ingest(spark, tables, output=out)
    shopper_source.shopper_ingest(spark, tables, output=out)
    df = spark.read.parquet(out)
    assert df.count() == df.select("master_id").distinct().count()
