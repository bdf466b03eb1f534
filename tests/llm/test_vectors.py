"""Jobs on vectors against brute force, with nulls, odd lengths, copies and ties.  All vectors are made up for the tests."""

import hashlib

import numpy as np
import pytest

from clientele.llm import nearest_vectors, vector_clusters, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, point string, cell string, distance string, n string"


def table(spark, vectors, ids=None):
    """Vectors beside columns whose names the jobs use themselves."""
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 1, "p", "c", "d", "n") for i, v in zip(ids or range(len(vectors)), vectors)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, [], [None] * 8, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7]


def cloud(n, width=8, seed=1):
    draw = np.random.default_rng(seed)
    return (draw.normal(size=(n, width)) + 2 * draw.integers(-1, 2, size=(n, 1))).astype(np.float32).astype(float)


def neighbours_by_hand(vectors, ids, k):
    scores, out = vectors @ vectors.T, {}
    for i, q in enumerate(ids):
        others = [j for j in range(len(ids)) if ids[j] != q]
        others.sort(key=lambda j: (-scores[i, j], ids[j]))
        out[q] = [ids[j] for j in others[:k]]
    return out


def test_nearest_vectors_match_brute_force(spark):
    vectors = cloud(300)
    vectors[40:90] = vectors[7]  # a group of copies larger than the answer
    rows = table(spark, [*vectors, *ODD, [0.0] * 8])
    found = nearest_vectors.nearest_vectors(rows, rows.where("vec_id % 10 = 0 or vec_id > 299"), k=20).orderBy("query_id", "rank").collect()
    expected = neighbours_by_hand(vectors, list(range(300)), 20)
    got = {}
    for r in found:
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(got[r.query_id])
        assert r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id], rel=1e-12)
    assert got == {q: expected[q] for q in range(0, 300, 10)}


def test_nearest_vectors_of_sampled_lists_reach_the_asked_recall(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "SAMPLE", 400)
    vectors = cloud(6000, 32, seed=2) * np.random.default_rng(3).uniform(0.5, 2, size=(6000, 1)).astype(np.float32)
    vectors = vectors.astype(np.float32).astype(float)
    rows = table(spark, vectors)
    asked = list(range(0, 6000, 50))
    found = nearest_vectors.nearest_vectors(rows, rows.where("vec_id % 50 = 0"), k=10, cell_rows=1000).collect()
    scores, hits = vectors[asked] @ vectors.T, 0
    for i, q in enumerate(asked):
        scores[i, q] = -np.inf
        own = {r.vec_id for r in found if r.query_id == q}
        assert len(own) == 10
        hits += len(own & set(np.argsort(-scores[i])[:10].tolist()))
    assert hits / (10 * len(asked)) >= 0.9


def test_nearest_vectors_of_small_and_repeated_tables(spark):
    few = table(spark, [[1, 0], [0, 1, 1], [1, 1], [1, 1]], ids=[1, 2, 3, 3])
    found = [(r.query_id, r.rank, r.vec_id, r.score) for r in nearest_vectors.nearest_vectors(few, few, k=5).orderBy("query_id", "rank").collect()]
    assert found == [(1, 1, 3, 1.0), (1, 2, 2, 0.0), (2, 1, 3, 1.0), (2, 2, 1, 0.0), (3, 1, 1, 1.0), (3, 2, 2, 1.0)]
    assert nearest_vectors.nearest_vectors(few.limit(0), few).count() == 0
    assert nearest_vectors.nearest_vectors(few, few.limit(0)).count() == 0


def test_pairs_within_reach_are_not_left_early():
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(2000, 96)).astype(np.float32)
    queries = rows[:50] + draw.normal(size=(50, 96)).astype(np.float32) * np.float32(0.6)
    true = nearest_vectors.distances(queries, rows)
    reach = np.sort(true, axis=1)[:, 10]
    q, r = nearest_vectors.within_reach(queries, rows, reach)
    kept, wanted = set(zip(q.tolist(), r.tolist())), set(zip(*(x.tolist() for x in np.nonzero(true <= reach[:, None] - 1e-3))))
    assert len(wanted & kept) >= 0.98 * len(wanted)
    assert all(true[a, b] <= reach[a] + 1e-3 for a, b in kept)


def clusters_by_hand(vectors, ids, k, rounds):
    points = np.floor(1024 * np.array(vectors)).astype(np.int64)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())
    centres = [points[i].tolist() for i in order[:k]]
    for step in range(rounds + 1):
        squares = np.array([[sum((int(a) - b) ** 2 for a, b in zip(p, c)) for c in centres] for p in points])
        chosen = squares.argmin(axis=1)
        if step < rounds:
            for j in range(k):
                rows = points[chosen == j]
                if len(rows):
                    centres[j] = [int(t) // len(rows) for t in rows.sum(axis=0)]
    return chosen.tolist(), squares.min(axis=1).tolist(), centres


@pytest.mark.parametrize("copies", [0, 250])
def test_clusters_match_plain_integer_k_means(spark, copies):
    vectors = cloud(400, 8, seed=5)
    vectors[:copies] = vectors[0]
    rows = table(spark, [*vectors, *ODD, [1.0] * 7, [1.0] * 9])
    found = {r.vec_id: r for r in vector_clusters.cluster(rows, k=5, rounds=4, width=8).collect()}
    chosen, squares, centres = clusters_by_hand(vectors, list(range(400)), 5, 4)
    assert sorted(found) == list(range(400))
    assert [found[i].cluster for i in range(400)] == chosen and [found[i].distance for i in range(400)] == squares
    for i in range(400):
        assert found[i].inertia == sum(squares)
        assert found[i].cluster_inertia == sum(s for s, c in zip(squares, chosen) if c == chosen[i])
        assert found[i].centroid_sha256 == hashlib.sha256(",".join(map(str, centres[chosen[i]])).encode()).hexdigest()


def test_clusters_of_few_rows(spark):
    rows = table(spark, [[0.5] * 8, [0.5] * 8])
    assert [(r.distance, r.inertia) for r in vector_clusters.cluster(rows, width=8).collect()] == [(0, 0), (0, 0)]
    assert vector_clusters.cluster(rows.limit(0), width=8).count() == 0
    with pytest.raises(Exception, match="64 bits"):
        vector_clusters.cluster(table(spark, [[1e9] * 8]), width=8).count()


def test_bounds_of_the_simplex_hold():
    draw = np.random.default_rng(6)
    points = draw.integers(-1000, 1000, size=(300, 12))
    points[5] = points[4]
    simplex = vector_clusters.Simplex(points[:7])
    assert len(simplex.pivots) == 6  # the repeated pivot adds no coordinate
    apexes = simplex.apex(points)
    for i in range(0, 300, 17):
        true = np.sqrt(vector_clusters.squared_distance(points, points[i]))
        low = np.sqrt(((apexes - apexes[i]) ** 2).sum(axis=1))
        high = np.sqrt(((apexes - apexes[i]) ** 2).sum(axis=1) + 4 * apexes[:, -1] * apexes[i, -1])
        assert (low <= true + 1e-3).all() and (high >= true - 1e-3).all()


def test_whitening_matches_the_covariance(spark):
    vectors = cloud(500, 8, seed=7) * np.array([1, 1, 1, 3, .5, 2, 1, 1])
    vectors = vectors.astype(np.float32).astype(float)
    rows = table(spark, [*vectors, *ODD[2:], None]).repartition(20)
    found = whitening.whiten(rows, components=5).orderBy("vec_id", "component").collect()
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    exact = ((500 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    gap = (500 * x - x.sum(axis=0)) / 500
    values, axes = np.linalg.eigh(gap.T @ gap / 500)
    wanted = (gap @ axes / np.sqrt(values))[:, ::-1][:, :5]
    got = np.array([r.whitened for r in found]).reshape(500, 5)
    assert np.abs(np.abs(got) - np.abs(wanted)).max() < 1e-9
    assert [r.deviation for r in found[::5]] == exact.tolist() and {r.n for r in found} == {500}
    assert [r.explained for r in found[:5]] == pytest.approx((values[::-1] / values.sum())[:5])
    assert found[0].identity_error < 1e-9


def test_whitening_leaves_out_directions_without_spread(spark):
    flat = [[a, a, 0.5, b] for a in (0, 1, 2) for b in (0, 1)]
    assert {r.component for r in whitening.whiten(table(spark, flat)).collect()} == {1, 2}
    assert whitening.whiten(table(spark, [[1, 2], [1, 2]])).count() == 0
    assert whitening.whiten(table(spark, [[1, 2]]).limit(0)).count() == 0


@pytest.mark.parametrize("rows", [
    np.random.default_rng(1).normal(size=(200, 30)), np.random.default_rng(2).normal(size=(200, 30)) * np.logspace(0, -6, 30),
    np.diag([3.0, 3, 3, 2, 2, 1, 1, 0]), np.repeat(np.random.default_rng(3).normal(size=(50, 5)), 2, axis=1), np.ones((6, 4))])
def test_principal_axes_match_a_dense_solver(rows):
    triangle = np.zeros((rows.shape[1], rows.shape[1]))
    factor = np.linalg.qr(rows, mode="r")
    triangle[:len(factor)] = factor
    values, axes = whitening.principal_axes(triangle)
    true = np.linalg.svd(rows, compute_uv=False) ** 2
    assert values == pytest.approx(true[:len(values)], rel=1e-10) and (true[len(values):] < 1e-20 * true[0]).all()
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-10
    assert np.abs(rows.T @ (rows @ axes) - axes * values).max() < 1e-10 * values[0]
