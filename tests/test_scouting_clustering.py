import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientele.operators import kmeans
from clientele.plans import clustering


def test_clusters_are_settled(spark, tables):
    out = clustering.customer_clustering(spark, tables)
    _, z = clustering.standardized_features(spark, tables)
    pdf = out.join(z.select("master_id", *clustering.FEATURES), "master_id").toPandas()
    assert pdf.master_id.is_unique
    k = pdf.cluster.max()
    assert set(pdf.cluster) == set(range(1, k + 1))
    centres = pdf.groupby("cluster")[clustering.FEATURES].mean()
    x = pdf[clustering.FEATURES].to_numpy()
    d = ((x[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(pdf)), pdf.cluster.to_numpy() - 1]
    assert (own <= d.min(axis=1) * (1 + 1e-9) + 1e-12).all()


def test_starting_points_reach_a_far_small_group(spark):
    # 3 of 30,003 rows stand apart; starting points must come from all rows to meet them.
    rows = spark.range(30_003).select("id", F.when(F.col("id") < 3, 1000.0).otherwise(F.col("id") % 7).cast("double").alias("x"))
    fit = kmeans.fit_many(rows, "id", ["x"], [2])[2]
    assert sorted(fit.counts) == [3, 30_000]
    with pytest.raises(RuntimeError):
        kmeans.fit_many(rows, "id", ["x"], [3], max_iter=1, init={3: np.array([[0.0], [1.0], [2.0]])})


def test_more_clusters_than_distinct_rows(spark):
    rows = spark.range(40).select("id", (F.col("id") % 2).cast("double").alias("x"))
    assert kmeans.fit_many(rows, "id", ["x"], [5])[5].inertia == 0


def test_pca_matches_numpy(spark, tables):
    got = clustering.pca_projection(spark, tables).toPandas().set_index("master_id")
    _, z = clustering.standardized_features(spark, tables)
    zp = z.select("master_id", *clustering.FEATURES).toPandas().set_index("master_id").loc[got.index]
    x = zp.to_numpy()
    cov = np.cov(x, rowvar=False, bias=True)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    for c in range(2):
        v = vecs[:, order[c]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(got[f"pc{c + 1}"].to_numpy(), x @ v, atol=1e-9)
        assert np.allclose(got[f"explained{c + 1}"], vals[order[c]] / vals.sum())


def test_elbow_on_planted_curve():
    curve = {k: 100.0 / k if k <= 4 else 25.0 - (k - 4) * 0.5 for k in range(2, 20)}
    assert clustering.elbow(curve)[0] == 4


def test_ward_merges_planted_groups():
    rng = np.random.default_rng(0)
    centres = np.concatenate([rng.normal(m, 0.01, size=(20, 2)) for m in (0, 5, 10, 20)])
    groups = clustering.ward_merges(centres, np.ones(len(centres)), 4)
    for block in range(4):
        assert len(set(groups[block * 20:(block + 1) * 20])) == 1
    assert len(set(groups)) == 4


def exact_ward(x, k):
    """Cluster numbers of all points after joining the cheapest pair until k clusters are left."""
    centre, size, member = x.copy(), np.ones(len(x)), np.arange(len(x))
    cost = clustering.merge_cost(centre, size)
    near = cost.argmin(axis=1)
    least = cost[np.arange(len(x)), near]
    for _ in range(len(x) - k):
        i = int(least.argmin())
        j = int(near[i])
        centre[i] = (size[i] * centre[i] + size[j] * centre[j]) / (size[i] + size[j])
        size[i] += size[j]
        member[member == j] = i
        cost[j], cost[:, j], least[j] = np.inf, np.inf, np.inf
        left = np.isfinite(cost[i])
        cost[i, left] = size[i] * size[left] / (size[i] + size[left]) * ((centre[left] - centre[i]) ** 2).sum(axis=1)
        cost[:, i] = cost[i]
        for r in np.flatnonzero(left & ((near == i) | (near == j) | (cost[i] < least)) | (np.arange(len(x)) == i)):
            near[r] = cost[r].argmin()
            least[r] = cost[r, near[r]]
    return member


def test_ward_clusters_label_everyone(spark, tables):
    out = clustering.ward_clusters(spark, tables)
    n = clustering.behaviour(clustering.load_shoppers(spark, tables)).count()
    assert out.count() == n
    assert {r.cluster for r in out.select("cluster").distinct().collect()} == {1, 2, 3, 4}


def test_cluster_profile_medians(spark, tables):
    raw, z = clustering.standardized_features(spark, tables)
    clusters = clustering.cluster_shoppers(z, 3)
    prof = clustering.cluster_profile(clusters, raw).toPandas()
    pdf = clusters.join(raw, "master_id").toPandas()
    for _, r in prof.iterrows():
        vals = pdf[pdf.cluster == r.cluster][r.feature].astype(float)
        assert r.customers == len(vals)
        assert np.isclose(r["median"], vals.median()) and np.isclose(r["mean"], vals.mean())


def test_distances_to_many_centres_take_little_memory():
    draw = np.random.default_rng(2)
    x, centres = draw.normal(size=(9000, 4)), draw.normal(size=(4000, 4))
    tracemalloc.start()
    labels, d2 = kmeans._assign(x, centres)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6
    assert d2[:50] == pytest.approx([((centres - row) ** 2).sum(axis=1).min() for row in x[:50]])


def test_fewer_rows_than_clusters_end_the_draw(spark):
    rows = spark.range(60).selectExpr("id", "sin(id) * 1000 as a", "cos(id * 3) / 7 as b")
    points, counts = kmeans.spread_points(rows, "id", ["a", "b"], 200)
    assert len(points) <= 60 and counts.sum() == 60
