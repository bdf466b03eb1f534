"""User-based and item-based collaborative filtering for requested users.

Work starts from the requested users rather than from all user pairs: blocks of
their ratings meet blocks of all users, and the overlap count and Pearson sums of
each (target, user) pair are added up inside a task.  Item similarities are
computed once per distinct seed movie.  Rare movies are dropped before any
similarity work, and no user-by-movie pivot is ever built.  Correlations of movies, for seeds as for the lookup table of
the whole catalogue, are summed in blocks of movies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.operators.overlap import overlaps, packed_overlaps, weighted_means
from clientele.operators.pairwise import correlation, pair_sums
from clientele.operators.ranking import global_row_number, top_k_per_group
from clientele.plans.movies import distinct_ratings, load_ratings, rating_matrix, titles
from clientele.session import reliable_checkpoint
from clientele.sources.tables import load_table, write_table

OVERLAP_SHARE = 0.6
MIN_CORR = 0.65
MIN_SCORE = 3.5
TOP_K = 5


def best_first(score: str):
    """Descending order in which scores that differ only by rounding are ties."""
    return F.round(score, 9).desc()


def targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "rec_requests", ["userId"]).distinct() \
        .withColumnRenamed("userId", "target_user")


def target_rows(matrix: DataFrame, target_users: DataFrame) -> DataFrame:
    return matrix.join(target_users, matrix.userId == target_users.target_user, "left_semi")


def pair_stats(matrix: DataFrame, target_users: DataFrame, min_corr: float | None = None) -> DataFrame:
    """Overlap count and Pearson correlation of each target with every user who overlaps enough."""
    return overlaps(matrix, target_rows(matrix, target_users), OVERLAP_SHARE, min_corr)


def overlapping_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    matrix = rating_matrix(distinct_ratings(spark, tables_dir)).cache()
    return pair_stats(matrix, targets(spark, tables_dir)).select("target_user", "userId", "shared", "target_movies")


def neighbours(matrix: DataFrame, target_users: DataFrame, min_corr: float = MIN_CORR) -> DataFrame:
    return pair_stats(matrix, target_users, min_corr).select("target_user", "userId", "corr")


def similar_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    matrix = rating_matrix(distinct_ratings(spark, tables_dir)).cache()
    return neighbours(matrix, targets(spark, tables_dir))


def user_based(ratings: DataFrame, matrix: DataFrame, target_users: DataFrame, movie_titles: DataFrame,
               min_score: float = MIN_SCORE, k: int = TOP_K) -> DataFrame:
    """Mean of corr x rating over the neighbours' rating rows; top k above ``min_score``."""
    near = packed_overlaps(matrix, target_rows(matrix, target_users), OVERLAP_SHARE, MIN_CORR)
    scored = weighted_means(near, ratings, min_score, k)
    top = top_k_per_group(scored, ["target_user"], [best_first("score"), F.col("movieId").asc()], k)
    return top.join(movie_titles, "movieId", "left").select("target_user", "rank", "movieId", "title", "score")


def user_based_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = distinct_ratings(spark, tables_dir).cache()
    return user_based(ratings, rating_matrix(ratings).cache(), targets(spark, tables_dir), titles(spark, tables_dir))


def latest_top_rated(ratings: DataFrame, rating: float = 5.0) -> DataFrame:
    """Every user's latest top-rated movie (ties by the smaller movieId): one row per user."""
    top = ratings.filter(F.col("rating") == rating)
    latest = top.groupBy(F.col("userId").alias("target_user")).agg(
        F.max(F.struct(F.col("timestamp"), (-F.col("movieId")).alias("neg_movie"))).alias("s"))
    return latest.select("target_user", (-F.col("s.neg_movie")).alias("movieId"), F.col("s.timestamp").alias("rated_at"))


def seeds(ratings: DataFrame, target_users: DataFrame, rating: float = 5.0,
          all_seeds: DataFrame | None = None) -> DataFrame:
    """Each target's latest top-rated movie; ties by the smaller movieId."""
    if all_seeds is not None:
        return all_seeds.join(target_users, "target_user", "left_semi")
    top = ratings.filter(F.col("rating") == rating).join(
        target_users, ratings.userId == target_users.target_user, "left_semi")
    return latest_top_rated(top, rating)


def seed_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    seed = seeds(load_ratings(spark, tables_dir), targets(spark, tables_dir))
    return seed.join(titles(spark, tables_dir), "movieId", "left").select("target_user", "movieId", "title", "rated_at")


def numbered_movies(movies: DataFrame, *before: Column) -> DataFrame:
    """``movies`` with item = 0.. in the order of ``before`` and movieId.

    A kept movie has more than one in 20,000 of all ratings, so there are fewer than
    20,000 of them however many ratings come in, and they are numbered in one task.
    """
    return reliable_checkpoint(movies.withColumn("item", F.row_number().over(Window.orderBy(*before, "movieId")) - 1))


def movie_pairs(matrix: DataFrame, numbered: DataFrame, min_common: int, firsts: int | None = None) -> DataFrame:
    """(item, other, n, corr) of numbered movies with at least ``min_common`` common users, each pair both ways."""
    rated = matrix.join(F.broadcast(numbered), "movieId").select(F.col("userId").alias("user"), "item", F.col("rating").alias("value"))
    pairs = pair_sums(rated, numbered.count(), firsts=firsts).filter(F.col("n") >= min_common).withColumn("corr", correlation()).filter("corr is not null")
    return pairs.select(F.explode(F.array(F.struct(F.col("first").alias("item"), F.col("second").alias("other")),
                                          F.struct(F.col("second").alias("item"), F.col("first").alias("other")))).alias("p"), "n", "corr") \
        .select("p.*", "n", "corr")


def item_based(matrix: DataFrame, seed: DataFrame, movie_titles: DataFrame, k: int = TOP_K) -> DataFrame:
    """Movies whose ratings correlate most with each target's seed movie."""
    seed_ids = seed.select("movieId").distinct().withColumn("is_seed", F.lit(True))
    numbered = numbered_movies(matrix.select("movieId").distinct().join(seed_ids, "movieId", "left"), F.col("is_seed").desc_nulls_last())
    pairs = movie_pairs(matrix, numbered, 2, firsts=numbered.where("is_seed").count())
    corr = pairs.join(F.broadcast(numbered.where("is_seed").select("item", F.col("movieId").alias("seed"))), "item") \
        .join(F.broadcast(numbered.select(F.col("item").alias("other"), "movieId")), "other").select("seed", "movieId", "corr")
    best = top_k_per_group(corr, ["seed"], [best_first("corr"), F.col("movieId").asc()], k)
    top = seed.select("target_user", F.col("movieId").alias("seed")).join(best, "seed")
    return top.join(movie_titles, "movieId", "left").select("target_user", "rank", "movieId", "title", "corr")


def item_based_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = distinct_ratings(spark, tables_dir)
    seed = seeds(load_ratings(spark, tables_dir), targets(spark, tables_dir))
    return item_based(rating_matrix(ratings).cache(), seed, titles(spark, tables_dir))


def hybrid(ratings: DataFrame, raw_ratings: DataFrame, target_users: DataFrame, movie_titles: DataFrame,
           k: int = TOP_K, matrix: DataFrame | None = None, all_seeds: DataFrame | None = None) -> DataFrame:
    """User-based and item-based lists stacked with a source tag.

    ``matrix`` and ``all_seeds`` may be passed in when many target batches
    share the same ratings (as in the request stream).
    """
    if matrix is None:
        ratings = ratings.cache()
        matrix = rating_matrix(ratings).cache()
    users = user_based(ratings, matrix, target_users, movie_titles, k=k).select(
        "target_user", F.lit("user_based").alias("source"), "rank", "movieId", "title",
        F.col("score").alias("value"))
    items = item_based(matrix, seeds(raw_ratings, target_users, all_seeds=all_seeds), movie_titles, k).select(
        "target_user", F.lit("item_based").alias("source"), "rank", "movieId", "title",
        F.col("corr").alias("value"))
    return users.unionByName(items)


def hybrid_recommendations(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Five user-based and five item-based suggestions for every requested user."""
    result = hybrid(distinct_ratings(spark, tables_dir), load_ratings(spark, tables_dir),
                    targets(spark, tables_dir), titles(spark, tables_dir))
    if output:
        write_table(result, output)
    return result


def backtest(ratings: DataFrame, target_users: DataFrame, movie_titles: DataFrame, cutoff: str, liked: float = 4.0) -> DataFrame:
    """How the recommendations made from ratings before ``cutoff`` fared afterwards, per recommender."""
    distinct = ratings.distinct()
    before = F.col("timestamp") < F.lit(cutoff)
    history = distinct.filter(before)
    made = hybrid(history, history, target_users, movie_titles).select("source", "target_user", "movieId")
    later = (distinct.filter(~before).join(target_users, F.col("userId") == F.col("target_user"), "left_semi")
             .groupBy(F.col("userId").alias("target_user"), "movieId").agg(F.max("rating").alias("best")))
    counts = made.join(later, ["target_user", "movieId"], "left").groupBy("source").agg(
        F.countDistinct("target_user").alias("users"), F.count(F.lit(1)).alias("recommended"),
        F.count("best").alias("rated"), F.count_if(F.col("best") >= liked).alias("liked"))
    sources = ratings.sparkSession.createDataFrame([("user_based",), ("item_based",)], "source string")
    return (sources.join(counts, "source", "left").fillna(0, ["users", "recommended", "rated", "liked"])
            .withColumn("hit_rate", F.try_divide("rated", "recommended")))


def recommendation_backtest(spark: SparkSession, tables_dir: str, cutoff: str = "2018-01-01 00:00:00") -> DataFrame:
    """Recommendations as they would have been made at ``cutoff``, checked against later ratings."""
    return backtest(load_ratings(spark, tables_dir), targets(spark, tables_dir), titles(spark, tables_dir), cutoff)


def movie_neighbours(matrix: DataFrame, movie_titles: DataFrame, k: int = TOP_K, min_common: int = 20) -> DataFrame:
    """For every movie of the matrix the ``k`` movies whose ratings correlate most with its own."""
    numbered = numbered_movies(matrix.select("movieId").distinct())
    named = movie_pairs(matrix, numbered, min_common).join(F.broadcast(numbered), "item") \
        .join(F.broadcast(numbered.select(F.col("item").alias("other"), F.col("movieId").alias("similar_movieId"))), "other")
    best = top_k_per_group(named, ["movieId"], [best_first("corr"), F.col("similar_movieId").asc()], k)
    return best.join(movie_titles.withColumnRenamed("movieId", "similar_movieId"), "similar_movieId", "left") \
        .select("movieId", "rank", "similar_movieId", "title", F.col("n").alias("common_users"), "corr")


def similar_movies(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Lookup table of the five most similar movies of every sufficiently rated movie."""
    result = movie_neighbours(rating_matrix(distinct_ratings(spark, tables_dir)), titles(spark, tables_dir))
    if output:
        write_table(result, output)
    return result


def popular_unseen(ratings: DataFrame, users: DataFrame, movie_titles: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most rated movies that each user has never rated.

    Whoever rated m movies finds k others among the m + k most rated ones, so only
    those are looked at.
    """
    counts = ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings"))
    popular = global_row_number(counts, [F.col("ratings").desc(), F.col("movieId").asc()], "place")
    seen = ratings.join(users, ratings.userId == users.target_user, "left_semi").select(F.col("userId").alias("target_user"), "movieId").distinct()
    depth = users.join(seen.groupBy("target_user").agg(F.count(F.lit(1)).alias("rated")), "target_user", "left")
    places = depth.select("target_user", F.explode(F.sequence(F.lit(1), F.coalesce("rated", F.lit(0)) + k)).alias("place"))
    unseen = places.join(popular, "place").join(seen, ["target_user", "movieId"], "left_anti")
    best = top_k_per_group(unseen, ["target_user"], [F.col("place").asc()], k)
    return best.join(movie_titles, "movieId", "left").select("target_user", "rank", "movieId", "title", "ratings")


def cold_start_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popular movies for requested users who get nothing from the hybrid recommender."""
    served = hybrid_recommendations(spark, tables_dir).select("target_user").distinct()
    unserved = targets(spark, tables_dir).join(served, "target_user", "left_anti")
    return popular_unseen(distinct_ratings(spark, tables_dir), reliable_checkpoint(unserved), titles(spark, tables_dir))
