import collections

import pytest
from pyspark.sql import functions as F
from clientele.plans import movies, rating_trends, recommend
from clientele.plans.oracles import oracle_sql
from clientele.sources import reviews as review_source
from tests.oracle import assert_matches

ORACLE_JOBS = {
    "review_ingest": (review_source.review_ingest, None),
    "movie_rating_counts": (movies.movie_rating_counts, ["movieId"]),
    "genre_rating_summary": (movies.genre_rating_summary, ["genre"]),
    "latest_rating_per_user": (movies.latest_rating_per_user, ["userId"]),
    "user_rating_sequence": (movies.user_rating_sequence, ["userId", "position"]),
    "movie_catalogue_parse": (movies.movie_catalogue_parse, ["movieId"]),
    "factorize_user_ids": (movies.factorize_user_ids, ["userId"]),
    "rare_movie_filter": (movies.rare_movie_filter, ["movieId"]),
    "user_movie_matrix": (movies.user_movie_matrix, ["userId", "movieId"]),
    "overlapping_users": (recommend.overlapping_users, ["target_user", "userId"]),
    "similar_users": (recommend.similar_users, ["target_user", "userId"]),
    "user_based_recommendations": (recommend.user_based_recommendations, ["target_user", "rank"]),
    "seed_movie": (recommend.seed_movie, ["target_user"]),
    "item_based_recommendations": (recommend.item_based_recommendations, ["target_user", "rank"]),
    "hybrid_recommendations": (recommend.hybrid_recommendations, ["target_user", "source", "rank"]),
}


@pytest.mark.parametrize("name", ["review_ingest", "movie_rating_counts",
                                  "user_rating_sequence", "hybrid_recommendations", "latest_rating_per_user"])
def test_matches_oracle_on_odd_rows(spark, odd_tables, name):
    job, key = ORACLE_JOBS[name]
    assert_matches(job(spark, odd_tables), odd_tables, oracle_sql(name), key=key)


def test_approx_distinct_raters_error(spark, tables):
    est = {r.movieId: r.raters_estimate for r in movies.approx_distinct_raters(spark, tables).collect()}
    exact = {r.movieId: r.n for r in movies.load_ratings(spark, tables).groupBy("movieId")
             .agg(F.count_distinct("userId").alias("n")).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= max(0.05 * n, 3 if n < 1000 else 0)


def test_ratings_of_a_popular_movie_are_dealt_into_parts(spark, tables):
    for job in (movies.user_movie_matrix, rating_trends.genre_taste_shift):
        plan = job(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
        assert any("Join LeftOuter" in line and "_part" in line for line in plan.splitlines())
