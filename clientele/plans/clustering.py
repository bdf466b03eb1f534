"""Shopper segmentation by clustering behaviour features.

k-means runs on standardized recency, tenure, orders and spend, fitting every
candidate k in the same Lloyd passes; the number of clusters comes from the
elbow of the inertia curve.  The
final assignment is checked with extra Lloyd passes so every shopper sits
with its nearest centre (the mean of its members).  The Ward hierarchy is
built on k-means micro-clusters, whose sizes and centres are all Ward's
criterion needs, so no pairwise distance matrix of shoppers is ever formed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.operators import kmeans
from clientele.operators.quantiles import group_quantiles
from clientele.operators.scaling import apply_min_max, apply_standardize, fit_moments, fit_range
from clientele.plans.rfm import BEHAVIOUR_FEATURES, behaviour, load_shoppers
from clientele.sources.tables import write_table

FEATURES = list(BEHAVIOUR_FEATURES)
SEED = 42


def standardized_features(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(raw features, standardized features)."""
    raw = behaviour(load_shoppers(spark, tables_dir)).select("master_id", *FEATURES).cache()
    z = apply_standardize(raw, fit_moments(raw, FEATURES)).cache()
    return raw, z


def total_variance(z: DataFrame) -> float:
    """Inertia of a single cluster: n times the summed population variances."""
    row = z.agg(F.count(F.lit(1)).alias("n"), *[F.var_pop(c).alias(c) for c in FEATURES]).first()
    return float(row["n"] * sum(row[c] or 0.0 for c in FEATURES))


def fit_curve(z: DataFrame, ks, tol: float = 1e-3) -> dict[int, kmeans.KMeansFit]:
    """k-means fits for every k > 1 in ``ks``, run until a pass gains less than the share ``tol``."""
    many = [k for k in ks if k > 1]
    return kmeans.fit_many(z, "master_id", FEATURES, many, tol=tol) if many else {}


def inertia(z: DataFrame, ks, fits: dict | None = None) -> dict[int, float]:
    """Within-cluster squared distances for each k, all k fitted together."""
    fits = fits if fits is not None else fit_curve(z, ks)
    curve = {k: f.inertia for k, f in fits.items()}
    if 1 in ks:
        curve[1] = total_variance(z)
    return curve


def inertia_curve(spark: SparkSession, tables_dir: str, ks=range(1, 30)) -> DataFrame:
    _, z = standardized_features(spark, tables_dir)
    curve = inertia(z, list(ks))
    return spark.createDataFrame(sorted(curve.items()), "k int, inertia double")


def elbow(curve: dict[int, float]) -> tuple[int, dict[int, float]]:
    """Kneedle elbow of a decreasing convex curve: the k with the largest gap
    between the normalized curve and the chord joining its ends."""
    ks = sorted(curve)
    x = np.array(ks, dtype=float)
    y = np.array([curve[k] for k in ks])
    xn = (x - x.min()) / (x.max() - x.min())
    span = y.max() - y.min()
    yn = (y - y.min()) / span if span > 0 else np.zeros_like(y)
    gap = (1 - yn) - xn
    return ks[int(np.argmax(gap))], dict(zip(ks, gap.tolist()))


def choose_k(spark: SparkSession, tables_dir: str, ks=range(2, 20)) -> DataFrame:
    _, z = standardized_features(spark, tables_dir)
    curve = inertia(z, list(ks))
    best, gap = elbow(curve)
    rows = [(k, curve[k], gap[k], k == best) for k in sorted(curve)]
    return spark.createDataFrame(rows, "k int, inertia double, gap double, chosen boolean")


def nearest_centre(centres: np.ndarray):
    """Index of the nearest centre as a column expression (centres are literals)."""
    dist = [sum((F.col(c) - F.lit(float(ctr[j]))) ** 2 for j, c in enumerate(FEATURES)) for ctr in centres]
    return F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(i).alias("i")) for i, d in enumerate(dist)]))["i"]


def settle(z: DataFrame, centres: np.ndarray, max_passes: int = 50) -> DataFrame:
    """``z`` with the cluster of each row, whose mean is the nearest of all cluster means.

    Only centres change from pass to pass; rows are labelled where they lie.
    """
    for _ in range(max_passes):
        labelled = z.select("master_id", *FEATURES, nearest_centre(centres).alias("cluster"))
        means = labelled.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in FEATURES]).orderBy("cluster").collect()
        centres = np.array([[r[c] for c in FEATURES] for r in means])
        nearest = F.element_at(F.array(*[F.lit(r["cluster"]) for r in means]), nearest_centre(centres) + 1)
        if labelled.where(nearest != F.col("cluster")).isEmpty():
            return labelled
    raise RuntimeError(f"clusters did not settle in {max_passes} passes")


def cluster_shoppers(z: DataFrame, k: int, start=None) -> DataFrame:
    init = {k: start} if start is not None else None
    settled = settle(z, kmeans.fit_many(z, "master_id", FEATURES, [k], init=init)[k].centres)
    # Number the clusters that are used 1..k' by their smallest member id, a stable order.
    order = settled.groupBy("cluster").agg(F.min("master_id").alias("_first"))
    # One row per cluster (at most k), so an unpartitioned window is cheap here.
    renumber = order.select("cluster", F.row_number().over(Window.orderBy("_first")).alias("label"))
    return settled.join(F.broadcast(renumber), "cluster").select("master_id", F.col("label").cast("int").alias("cluster"))


def cluster_profile(clusters: DataFrame, raw: DataFrame) -> DataFrame:
    """Mean and median of the unscaled features per cluster."""
    joined = clusters.join(raw, "master_id").withColumns({c: F.col(c).cast("double") for c in FEATURES})
    long = joined.unpivot(["master_id", "cluster"], FEATURES, "feature", "value")
    long = long.cache()
    stats = long.groupBy("cluster", "feature").agg(F.count(F.lit(1)).alias("customers"), F.avg("value").alias("mean"))
    medians = group_quantiles(long, ["cluster", "feature"], "value", [0.5], "_q")
    return stats.join(medians, ["cluster", "feature"], "left").select(
        "cluster", "feature", "customers", "mean", F.col("_q")[0].alias("median"))


def customer_clustering(spark: SparkSession, tables_dir: str, output: str | None = None,
                        profile_output: str | None = None, ks=range(2, 20)) -> DataFrame:
    raw, z = standardized_features(spark, tables_dir)
    fits = fit_curve(z, list(ks))
    k, _ = elbow(inertia(z, list(ks), fits=fits))
    clusters = cluster_shoppers(z, k, start=fits[k].centres).cache()
    if output:
        write_table(clusters, output)
    if profile_output:
        write_table(cluster_profile(clusters, raw), profile_output)
    return clusters


def pca_projection(spark: SparkSession, tables_dir: str, components: int = 2) -> DataFrame:
    """Projection on the leading eigenvectors of the standardized features' covariance."""
    _, z = standardized_features(spark, tables_dir)
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]
    row = z.agg(*[F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    cov = np.zeros((len(FEATURES), len(FEATURES)))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    total = values.sum()
    out = [F.col("master_id")]
    for c in range(components):
        v = vectors[:, c]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        out.append(sum(F.col(f) * F.lit(float(w)) for f, w in zip(FEATURES, v)).alias(f"pc{c + 1}"))
    for c in range(components):
        out.append(F.lit(float(values[c] / total) if total > 0 else None).cast("double").alias(f"explained{c + 1}"))
    return z.select(*out)


def merge_cost(centres: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Growth of the within-cluster squares when two groups join, for every pair of groups."""
    d2 = ((centres[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    cost = sizes[:, None] * sizes[None, :] / (sizes[:, None] + sizes[None, :]) * d2
    np.fill_diagonal(cost, np.inf)
    return cost


def ward_tree(centres: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, float]]:
    """All merges (left, right, height) of weighted centres.

    Leaves are nodes 0 to n - 1, and the i-th merge makes node n + i.
    """
    c, n = centres.astype(float), sizes.astype(float)
    nodes = np.arange(len(c))
    merges = []
    for made in range(len(c), 2 * len(c) - 1):
        cost = merge_cost(c, n)
        i, j = np.unravel_index(np.argmin(cost), cost.shape)
        merges.append((int(min(nodes[i], nodes[j])), int(max(nodes[i], nodes[j])), float(np.sqrt(2 * cost[i, j]))))
        c[i] = (n[i] * c[i] + n[j] * c[j]) / (n[i] + n[j])
        n[i] += n[j]
        nodes[i] = made
        c, n, nodes = np.delete(c, j, axis=0), np.delete(n, j), np.delete(nodes, j)
    return merges


def ward_merges(centres: np.ndarray, sizes: np.ndarray, target: int) -> np.ndarray:
    """Group ids 1..target of weighted centres under Ward's hierarchy, the largest group first."""
    members = {i: [i] for i in range(len(centres))}
    for made, (left, right, _) in enumerate(ward_tree(centres, sizes)[:len(centres) - target], start=len(centres)):
        members[made] = members.pop(left) + members.pop(right)
    groups = np.zeros(len(centres), dtype=int)
    for group, leaves in enumerate(sorted(members.values(), key=lambda m: -sizes[m].sum()), start=1):
        groups[leaves] = group
    return groups


def ward_leaves(spark: SparkSession, tables_dir: str, leaves: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """(shoppers with their leaf, leaf means, leaf sizes) on min-max scaled features.

    Exact Ward on all rows is quadratic.  The hierarchy stands on at most
    ``leaves`` k-means micro-clusters weighted by size, whose means and sizes
    are all that Ward's criterion needs.
    """
    raw = behaviour(load_shoppers(spark, tables_dir)).select("master_id", *FEATURES).cache()
    scaled = apply_min_max(raw, fit_range(raw, FEATURES)).cache()
    micro = kmeans.fit_many(scaled, "master_id", FEATURES, [leaves], tol=1e-3)[leaves]
    assigned = scaled.withColumn("leaf", kmeans.nearest_centre_udf(micro.centres)(*FEATURES))
    rows = assigned.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in FEATURES]).orderBy("leaf").collect()
    dense = spark.createDataFrame([(r.leaf, i) for i, r in enumerate(rows)], "leaf int, node int")
    means = np.array([[r[c] for c in FEATURES] for r in rows])
    return assigned.join(F.broadcast(dense), "leaf").select("master_id", "node"), means, np.array([r.n for r in rows])


def ward_clusters(spark: SparkSession, tables_dir: str, k: int = 4, leaves: int = 500) -> DataFrame:
    """Ward labels 1..k for every shopper from min-max scaled features."""
    assigned, means, sizes = ward_leaves(spark, tables_dir, leaves)
    groups = ward_merges(means, sizes, min(k, len(means)))
    mapping = spark.createDataFrame([(i, int(g)) for i, g in enumerate(groups)], "node int, cluster int")
    return assigned.join(F.broadcast(mapping), "node").select("master_id", "cluster")


def dendrogram_top(means: np.ndarray, sizes: np.ndarray, top: int) -> list[tuple]:
    """(node, left, right, height, customers, *means) of the last ``top`` clusters and the merges above them."""
    groups = ward_merges(means, sizes, min(top, len(means)))
    nodes = []
    for group in range(1, groups.max() + 1):
        inside = groups == group
        nodes.append((None, None, None, int(sizes[inside].sum()), np.average(means[inside], axis=0, weights=sizes[inside])))
    for left, right, height in ward_tree(np.array([n[4] for n in nodes]), np.array([n[3] for n in nodes])):
        pair = nodes[left], nodes[right]
        customers = [n[3] for n in pair]
        nodes.append((left + 1, right + 1, height, sum(customers), np.average([n[4] for n in pair], axis=0, weights=customers)))
    return [(i, *node[:4], *map(float, node[4])) for i, node in enumerate(nodes, start=1)]


def ward_merge_table(spark: SparkSession, tables_dir: str, top: int = 10, leaves: int = 500) -> DataFrame:
    """The top of the shoppers' Ward hierarchy as a dendrogram's data: its last clusters and their merges."""
    _, means, sizes = ward_leaves(spark, tables_dir, leaves)
    columns = "node int, left int, right int, height double, customers bigint, " + ", ".join(f"{c} double" for c in FEATURES)
    return spark.createDataFrame(dendrogram_top(means, sizes, top), columns)
