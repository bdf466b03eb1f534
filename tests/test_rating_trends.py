import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientele.operators import pairwise
from clientele.plans import rating_trends, recommend
from clientele.plans.oracles import oracle_sql
from clientele.streaming import jobs
from tests.oracle import assert_matches

KEYS = {"genre_taste_shift": ["userId", "year", "genre"], "rating_half_drift": ["movieId"], "similar_movies": ["movieId", "rank"]}
JOBS = {"genre_taste_shift": rating_trends.genre_taste_shift, "rating_half_drift": rating_trends.rating_half_drift, "similar_movies": recommend.similar_movies}


@pytest.mark.parametrize("name", JOBS)
def test_rating_jobs_match_sql(spark, tables, odd_tables, name):
    for folder in (tables, odd_tables):
        assert_matches(JOBS[name](spark, folder), folder, oracle_sql(name), key=KEYS[name])


def test_half_of_a_single_rating(spark):
    one = spark.sql("select 1L userId, 2L movieId, 3.0D rating, timestamp_ntz '2020-01-01 00:00:00' timestamp")
    assert [r.early for r in rating_trends.early_half(one).collect()] == [False]
    assert rating_trends.early_half(one.limit(0)).count() == 0


@pytest.mark.parametrize("rows_per_task", [10 ** 6, 50])
def test_pair_sums_match_brute_force(spark, rows_per_task):
    draw = np.random.default_rng(1)
    rated = np.where(draw.uniform(size=(40, 20)) < 0.4, draw.integers(1, 11, size=(40, 20)) / 2, np.nan)
    rated[7] = 3.0  # someone who rated everything
    rows = [(u, i, float(rated[u, i])) for u, i in zip(*np.nonzero(~np.isnan(rated)))]
    table = spark.createDataFrame([(int(u), int(i), v) for u, i, v in rows], "user long, item long, value double")
    sums = pairwise.pair_sums(table, 20, block=8, rows_per_task=rows_per_task, at_once=30)
    found = {(r["first"], r["second"]): tuple(r)[2:] for r in sums.collect()}
    expected = {}
    for a in range(20):
        for b in range(a + 1, 20):
            both = ~np.isnan(rated[:, a]) & ~np.isnan(rated[:, b])
            x, y = rated[both, a], rated[both, b]
            expected[a, b] = (both.sum(), x.sum(), y.sum(), (x * x).sum(), (y * y).sum(), (x * y).sum())
    assert found == expected


def test_unserved_users_get_popular_movies_they_have_not_rated(spark, tables):
    found = recommend.cold_start_recommendations(spark, tables).collect()
    served = {r.target_user for r in recommend.hybrid_recommendations(spark, tables).select("target_user").distinct().collect()}
    asked = {r.userId for r in spark.read.parquet(f"{tables}/rec_requests.parquet").collect()}
    ratings = spark.read.parquet(f"{tables}/ratings.parquet").distinct()
    popular = sorted(((-r["count"], r.movieId) for r in ratings.groupBy("movieId").count().collect()))
    seen = {}
    for r in ratings.where(F.col("userId").isin(list(asked))).select("userId", "movieId").distinct().collect():
        seen.setdefault(r.userId, set()).add(r.movieId)
    expected = {(u, i, m, -n) for u in asked - served for i, (n, m) in enumerate([p for p in popular if p[1] not in seen.get(u, ())][:5], start=1)}
    assert asked - served and {(r.target_user, r["rank"], r.movieId, r.ratings) for r in found} == expected and len(found) == len(expected)


def test_listings_are_coded_with_saved_levels(spark, tables, tmp_path):
    sales = spark.read.parquet(f"{tables}/house_sales.parquet").withColumn("MSZoning", F.when(F.col("MSZoning") != "RL", F.col("MSZoning")))
    listings = spark.read.parquet(f"{tables}/house_listings.parquet")
    feed = str(tmp_path / "feed")
    os.makedirs(feed)
    listings.repartition(3).write.parquet(f"{feed}/house_listings.parquet")

    def run(sold):
        return jobs.run_listing_encoding_stream(spark, feed, sold, str(tmp_path / "coded"), str(tmp_path / "checkpoint"), listings.schema, max_files=1)
    coded = {r.Id: r for r in run(sales).collect()}
    texts = {c: [None if v[0] is None else str(v[0]) for v in sales.select(c).collect()] for c in jobs.LISTING_CATEGORIES}
    levels = {c: sorted({v for v in t if v is not None}) for c, t in texts.items()}
    usual = {c: min(levels[c], key=lambda v: (-t.count(v), v)) for c, t in texts.items()}
    assert any(r.unseen == ["MSZoning"] for r in coded.values())
    for row in listings.collect():
        values = {c: usual[c] if row[c] is None else str(row[c]) for c in levels}
        assert coded[row.Id].indicators == [int(values[c] == v) for c in levels for v in levels[c][1:]]
        assert coded[row.Id].unseen == [c for c in levels if values[c] not in levels[c]]
    # A restart after more sales neither repeats listings nor codes new ones differently.
    again = run(sales.limit(5))
    assert again.count() == len(coded) == listings.count()
