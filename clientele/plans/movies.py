"""Film catalogue and ratings: popularity, genres, histories and the rating matrix.

Exact repeated rating rows count once.  The catalogue is a reference table
that does not grow with the ratings; it is broadcast only after its size is
checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions.columns import trimmed
from clientele.operators.ranking import global_row_number, row_number_within
from clientele.sources.tables import load_table

NO_GENRES = "(no genres listed)"
# A movie is kept for similarity work when it has more than this share of all rating rows.
RARE_SHARE = 1 / 20000
SPREAD = 32


def load_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "ratings")


def load_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "movies")


def distinct_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_ratings(spark, tables_dir).distinct()


def titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_movies(spark, tables_dir).select("movieId", "title")


def with_catalogue(rated: DataFrame, movies: DataFrame) -> DataFrame:
    """``rated`` with the columns of its movies; rows of unknown movies stay.

    One movie can hold a tenth of all ratings.  Its rows are dealt by user into
    ``SPREAD`` parts, each with its own copy of the catalogue row, so that no task gets them all.
    """
    part = F.pmod(F.xxhash64("userId"), F.lit(SPREAD)).cast("int")
    copies = movies.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return rated.withColumn("_part", part).join(copies, ["movieId", "_part"], "left").drop("_part")


def movie_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, distinct raters and mean rating of every movie, most rated first."""
    stats = distinct_ratings(spark, tables_dir).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("userId").alias("raters"),
        F.avg("rating").alias("mean_rating"))
    movies = load_movies(spark, tables_dir).select("movieId", "title")
    out = movies.join(stats, "movieId", "full").select(
        "movieId", "title", F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
        F.coalesce("raters", F.lit(0)).cast("bigint").alias("raters"), "mean_rating")
    return out.orderBy(F.col("ratings").desc(), F.col("movieId").asc())


def genre_table(movies: DataFrame) -> DataFrame:
    """(movieId, genre) pairs; a movie without genres has the genre '(no genres listed)'."""
    return movies.select("movieId", F.explode(F.split("genres", r"\|")).alias("genre"))


def genre_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    genres = genre_table(load_movies(spark, tables_dir))
    catalogue = genres.groupBy("genre").agg(F.count_distinct("movieId").alias("movies"))
    rated = distinct_ratings(spark, tables_dir).join(genres, "movieId")
    stats = rated.groupBy("genre").agg(F.count(F.lit(1)).alias("ratings"), F.count_distinct("userId").alias("raters"),
                                       F.avg("rating").alias("mean_rating"))
    return catalogue.join(stats, "genre", "left").select(
        "genre", "movies", F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
        F.coalesce("raters", F.lit(0)).cast("bigint").alias("raters"), "mean_rating")


def latest_rating_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's latest rating; ties by larger movieId, then higher rating."""
    latest = load_ratings(spark, tables_dir).groupBy("userId").agg(
        F.max(F.struct("timestamp", "movieId", "rating")).alias("r"))
    return latest.select("userId", "r.movieId", "r.rating", F.col("r.timestamp").alias("rated_at"))


def user_rating_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each distinct rating in its user's history (time, movie, rating order)."""
    df = distinct_ratings(spark, tables_dir)
    ranked = row_number_within(df, ["userId"], [F.col("timestamp"), F.col("movieId"), F.col("rating")], "position")
    return ranked.select("userId", "position", "movieId", "rating", F.col("timestamp").alias("rated_at"))


def movie_catalogue_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean title, release year and genre list of every movie."""
    movies = load_movies(spark, tables_dir)
    title = trimmed("title")
    pattern = r"(?s)^(.*) \(([0-9]{4})\)$"
    has_year = title.rlike(pattern)
    genres = F.when(F.col("genres") == NO_GENRES, F.array().cast("array<string>")) \
        .otherwise(F.split(F.col("genres"), r"\|"))
    return movies.select(
        "movieId",
        F.when(has_year, trimmed(F.regexp_extract(title, pattern, 1))).otherwise(title).alias("clean_title"),
        F.when(has_year, F.regexp_extract(title, pattern, 2).cast("int")).alias("year"),
        genres.alias("genres"))


def factorize_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense codes 0.. for users in order of first rating, ties by userId."""
    first = load_ratings(spark, tables_dir).groupBy("userId").agg(F.min("timestamp").alias("first_seen"))
    ranked = global_row_number(first, [F.col("first_seen"), F.col("userId")], "_code")
    return ranked.select("userId", (F.col("_code") - 1).alias("code"), "first_seen")


def movie_counts(ratings: DataFrame) -> DataFrame:
    """Distinct rating rows per movie with the kept flag (more than N / 20000 rows)."""
    counts = ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings"))
    total = ratings.agg(F.count(F.lit(1)).alias("_n"))
    return counts.crossJoin(F.broadcast(total)).withColumn(
        "kept", F.col("ratings") > F.col("_n") * F.lit(RARE_SHARE)).drop("_n")


def rare_movie_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = movie_counts(distinct_ratings(spark, tables_dir))
    return counts.join(titles(spark, tables_dir), "movieId", "left").select("movieId", "title", "ratings", "kept")


def rating_matrix(ratings: DataFrame) -> DataFrame:
    """Long (userId, movieId, rating) matrix of mean ratings over kept movies.

    Fewer than 20,000 movies can have more than one in 20,000 of all ratings, so they are
    broadcast and no task gets all ratings of a popular movie.
    """
    kept = movie_counts(ratings).filter("kept").select("movieId")
    return (ratings.join(F.broadcast(kept), "movieId", "left_semi")
            .groupBy("userId", "movieId").agg(F.avg("rating").alias("rating")))


def user_movie_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    matrix = rating_matrix(distinct_ratings(spark, tables_dir))
    return with_catalogue(matrix, titles(spark, tables_dir)).select("userId", "movieId", "title", "rating")


def approx_distinct_raters(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per movie (about 1% relative error)."""
    return load_ratings(spark, tables_dir).groupBy("movieId").agg(
        F.approx_count_distinct("userId", rsd).cast("bigint").alias("raters_estimate"))
