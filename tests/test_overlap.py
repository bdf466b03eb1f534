import collections

import numpy as np
import pytest

from clientele.operators.overlap import _added_up, overlaps, packed, packed_overlaps, weighted_means
from clientele.operators.pairwise import pair_sums
from clientele.plans import recommend


@pytest.fixture(scope="module")
def rated():
    draw = np.random.default_rng(3)
    values = np.where(draw.uniform(size=(60, 25)) < 0.5, draw.integers(1, 11, size=(60, 25)) / 2, np.nan)
    values[5] = np.where(np.isnan(values[5]), np.nan, 11 / 3)  # someone who always gives the same mean rating
    values[9, 1:] = np.nan
    return values


def table(spark, values, users=None):
    rows = [(int(u), int(m), float(values[u, m])) for u, m in zip(*np.nonzero(~np.isnan(values))) if users is None or u in users]
    return spark.createDataFrame(rows, "userId long, movieId long, rating double")


@pytest.mark.parametrize("block_rows", [10 ** 6, 40])
def test_overlaps_in_any_number_of_blocks_match_brute_force(spark, rated, block_rows):
    asked = [3, 5, 9, 41]
    found = {(r.target_user, r.userId): r for r in overlaps(table(spark, rated), table(spark, rated, asked), 0.6, block_rows=block_rows).collect()}
    known, expected = ~np.isnan(rated), set()
    for t in asked:
        for u in set(range(60)) - {t}:
            both = known[t] & known[u]
            if both.sum() > 0.6 * known[t].sum():
                expected.add((t, u))
                row = found[t, u]
                assert (row.shared, row.target_movies) == (both.sum(), known[t].sum())
                x, y = rated[t, both], rated[u, both]
                constant = len(x) < 2 or x.min() == x.max() or y.min() == y.max()
                assert row.corr is None if constant else row.corr == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-12)
    assert set(found) == expected


@pytest.mark.parametrize("block_rows", [10 ** 6, 60])
def test_weighted_means_hold_the_best_movies(spark, rated, block_rows):
    near = [(t, u, 0.65 + (t * 7 + u) % 30 / 100) for t in (1, 2) for u in range(10, 40, t)]
    sums = collections.defaultdict(list)
    for t, u, corr in near:
        for m in np.flatnonzero(~np.isnan(rated[u])):
            sums[t, int(m)].append(corr * rated[u, m])
    score = {k: np.mean(v) for k, v in sums.items() if np.mean(v) > 2}
    found = {(r.target_user, r.movieId): r.score for r in weighted_means(
        spark.createDataFrame(near, "target_user long, userId long, corr double"), table(spark, rated), 2.0, 3, block_rows=block_rows).collect()}
    assert all(found[k] == pytest.approx(score[k]) for k in found)
    for t in (1, 2):
        best = sorted((-round(s, 9), m) for (u, m), s in score.items() if u == t)[:3]
        assert best and all((t, m) in found for _, m in best)


def test_common_ratings_are_not_joined(spark, tables):
    """A join of ratings by movie makes a row for every two raters of a movie."""
    for job in (recommend.similar_users, recommend.item_based_recommendations):
        plan = job(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
        assert "MapInArrow" in plan and "covar_pop" not in plan


def test_rows_are_dealt_once_however_many_blocks_they_meet(spark, rated):
    """A copy of every row for each block of the other side would fill the disk on large tables."""
    near = spark.createDataFrame([(t, u, 0.7) for t in range(20) for u in range(20, 60)], "target_user long, userId long, corr double")
    for found in (overlaps(table(spark, rated), table(spark, rated, [3, 5]), 0.6, block_rows=40), weighted_means(near, table(spark, rated), 2.0, 3, block_rows=60)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" in plan and "Generate" not in plan and "Exchange" not in plan
    blocks = packed(near.toDF("owner", "item", "value"), "owner", 7).collect()
    assert sum(b["size"] for b in blocks) == 800 and 1 < len(blocks) <= 7


def test_ratings_given_again_are_added_up_once():
    """Someone who rates the same movies over and over would otherwise cost every target all those rows."""
    rows = {"owner": np.array([1, 1, 1, 2, 2]), "item": np.array([7, 7, 8, 8, 8]), "value": np.array([1.0, 4.0, 2.0, 5.0, 3.5])}
    assert [c.tolist() for c in _added_up(rows)] == [[1, 1, 2], [7, 8, 8], [5.0, 2.0, 8.5], [2, 1, 2]]


def test_repeated_ratings_weigh_by_their_number(spark):
    near = spark.createDataFrame([(1, 2, 0.9), (1, 3, 0.7)], "target_user long, userId long, corr double")
    ratings = spark.createDataFrame([(2, 7, 5.0), (2, 7, 4.0), (3, 7, 2.0), (3, 8, 5.0)], "userId long, movieId long, rating double")
    found = {r.movieId: r.score for r in weighted_means(near, ratings, 1.0, 5).collect()}
    assert found == {7: pytest.approx((0.9 * 9 + 0.7 * 2) / 3), 8: pytest.approx(3.5)}


@pytest.mark.parametrize("held", [10 ** 6, 30])
def test_compressed_pairs_score_like_rows(spark, rated, held):
    """Pairs grow with targets times users, so they are kept as blocks; no pair may get lost or doubled on the way."""
    matrix, asked = table(spark, rated), table(spark, rated, list(range(40)))
    rows = overlaps(matrix, asked, 0.4, 0.2, block_rows=100)
    blocks = packed_overlaps(matrix, asked, 0.4, 0.2, block_rows=100, pairs_held=held)
    assert blocks.columns == ["size", "owner", "item", "value"]
    sizes = [b["size"] for b in blocks.collect()]
    assert sum(sizes) == rows.count() > 100 and (len(sizes) > 1) == (held == 30)
    one, other = ({(r.target_user, r.movieId): r.score for r in weighted_means(near, matrix, 1.0, 100).collect()} for near in (rows, blocks))
    assert one and one == pytest.approx(other)


def test_nobody_alike_gives_no_scores(spark, rated):
    matrix = table(spark, rated)
    blocks = packed_overlaps(matrix, table(spark, rated, [3]), 0.6, 1.1)
    assert weighted_means(blocks, matrix, 1.0, 5).count() == 0


def test_some_million_ratings_are_summed_by_several_tasks(spark):
    """All common raters of up to 1,024 movies would otherwise be added up by a single task."""
    plan = pair_sums(spark.range(6_000_000).selectExpr("id as user", "id % 3 as item", "1D as value"), 3)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan
