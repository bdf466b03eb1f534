"""CSV exchange, corrected p-values, folds, dendrogram data and backtests against plain Python."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientele.operators.metrics import false_discovery
from clientele.plans import clustering, experiments, lifetime, recommend, rfm
from clientele.sources import reviews
from clientele.sources.tables import load_table, read_csv, write_csv


def test_csv_returns_every_character(spark, tmp_path):
    # Texts made up to break naive CSV files.
    texts = [None, "", " ", '"', '""', '"a"', "a,b", "back\\", '\\"', "line\nbreak", "\r\nboth\r", "\r", "\ttab ", "é😀", "null",
             "\\N", "#x", "'", '",\n"', "NaN"]
    rows = [(t, i / 3, u) for i, t in enumerate(texts) for u in (t, "x", None)] * 2
    df = spark.createDataFrame(rows, "first string, number double, last string")
    write_csv(df, str(tmp_path / "csv"))
    back = read_csv(spark, str(tmp_path / "csv"), schema=df.schema)
    assert Counter(map(tuple, back.collect())) == Counter(rows)


def test_reviews_survive_the_exchange(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        before, after = load_table(spark, folder, "reviews"), reviews.review_csv_exchange(spark, folder)
        assert after.schema == before.schema
        assert Counter(map(tuple, after.collect())) == Counter(map(tuple, before.collect()))


@pytest.mark.parametrize("block", [1, 3, 100])
def test_false_discovery_matches_definition(spark, block):
    p = [0.01, 0.04, 0.03, 0.03, 0.005, 0.9, 0.9, 0.2, 1.0, 0.0]
    df = spark.createDataFrame(list(enumerate(p)), "id int, p double")
    got = {r.id: r.q_value for r in false_discovery(df, "p", ["id"], block=block).collect()}
    ordered = sorted(p)
    want = {i: min(len(p) * ordered[j] / (j + 1) for j in range(len(p)) if ordered[j] >= x) for i, x in enumerate(p)}
    assert got == pytest.approx(want)


def test_false_discovery_goes_through_each_block_once(spark):
    """A frame up to the end of a window is gone through anew for every row."""
    df = spark.createDataFrame([(i, i / 50) for i in range(50)], "id int, p double")
    plan = false_discovery(df, "p", ["id"])._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_discoveries_are_significant(spark, tables):
    rows = experiments.ab_false_discovery(spark, tables).collect()
    assert rows and all(r.q_value >= r.p_value and r.significant >= r.discovery for r in rows)


def test_value_matrix_adds_up(spark, tables):
    matrix = lifetime.segment_value_matrix(spark, tables).cache()
    sizes = {r.segment: r.n for r in matrix.groupBy("segment").agg(F.sum("customers").alias("n")).collect()}
    assert sizes == {r.segment: r.customers for r in rfm.rfm_segment_summary(spark, tables).collect()}
    assert matrix.agg(F.sum("clv_share")).first()[0] == pytest.approx(1)


def test_dendrogram_joins_the_closest_pair(spark, tables):
    rows = clustering.ward_merge_table(spark, tables).orderBy("node").collect()
    assert [r.node for r in rows] == list(range(1, 20))
    mean = {r.node: np.array([r[c] for c in clustering.FEATURES]) for r in rows}
    size = {r.node: r.customers for r in rows}

    def height(a, b):
        return np.sqrt(2 * size[a] * size[b] / (size[a] + size[b])) * np.linalg.norm(mean[a] - mean[b])
    free = set(range(1, 11))
    for r in rows[10:]:
        assert r.height == pytest.approx(min(height(a, b) for a in free for b in free if a < b), rel=1e-9)
        assert r.height == pytest.approx(height(r.left, r.right), rel=1e-9) and r.left < r.right
        free = free - {r.left, r.right} | {r.node}
    assert size[19] == load_table(spark, tables, "shoppers").select("master_id").distinct().count()


def test_dendrogram_of_few_points():
    assert len(clustering.dendrogram_top(np.array([[0.0], [1.0], [5.0]]), np.array([1, 1, 2]), 10)) == 5
    assert len(clustering.dendrogram_top(np.array([[0.0]]), np.array([3]), 10)) == 1


def test_backtest_counts_later_ratings(spark, tables):
    cutoff = "2018-01-01 00:00:00"
    ratings = load_table(spark, tables, "ratings").distinct()
    history, future = ratings.filter(F.col("timestamp") < cutoff), ratings.filter(F.col("timestamp") >= cutoff)
    targets, titles = recommend.targets(spark, tables), load_table(spark, tables, "movies").select("movieId", "title")
    made = recommend.hybrid(history, history, targets, titles).collect()
    best = {}
    for r in future.collect():
        best[r.userId, r.movieId] = max(r.rating, best.get((r.userId, r.movieId), 0))
    got = {r.source: r for r in recommend.recommendation_backtest(spark, tables).collect()}
    for source in ("user_based", "item_based"):
        mine = [(r.target_user, r.movieId) for r in made if r.source == source]
        want = (len({u for u, _ in mine}), len(mine), sum(m in best for m in mine), sum(best.get(m, 0) >= 4 for m in mine))
        assert tuple(got[source])[1:5] == want
