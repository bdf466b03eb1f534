"""How tastes and standings change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.operators.ranking import global_row_number
from clientele.plans.movies import NO_GENRES, distinct_ratings, load_movies, load_ratings, titles, with_catalogue


def genre_shift(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct movies per user, year and genre, and the change since the user's previous active year.

    A year's counts are one map per user, so a year is compared with the one before
    it in a window over a user's few active years.  Years with nothing but movies
    without genres stay in between as empty maps.
    """
    genres = movies.select("movieId", F.filter(F.array_distinct(F.split("genres", r"\|")), lambda g: ~g.isin("", NO_GENRES)).alias("genres"))
    rated = ratings.select("userId", F.year("timestamp").alias("year"), "movieId").distinct()
    counts = with_catalogue(rated, genres).select("userId", "year", F.explode_outer("genres").alias("genre")) \
        .groupBy("userId", "year", "genre").agg(F.count(F.lit(1)).alias("movies"))
    known = F.collect_list(F.when(F.col("genre").isNotNull(), F.struct("genre", "movies")))
    years = counts.groupBy("userId", "year").agg(F.map_from_entries(known).alias("now"))
    before = F.lag("now").over(Window.partitionBy("userId").orderBy("year"))
    years = years.withColumn("before", before)
    nothing = F.map_from_entries(F.array().cast("array<struct<genre:string,movies:bigint>>"))
    both = F.map_zip_with("now", F.coalesce("before", nothing),
                          lambda g, now, old: F.struct(F.coalesce(now, F.lit(0)).alias("now"), F.coalesce(old, F.lit(0)).alias("old")))
    return years.select("userId", "year", F.col("before").isNull().alias("first"), F.explode(both).alias("genre", "n")) \
        .select("userId", "year", "genre", F.col("n.now").alias("movies"), F.when(~F.col("first"), F.col("n.now") - F.col("n.old")).alias("change"))


def genre_taste_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_shift(load_ratings(spark, tables_dir), load_movies(spark, tables_dir))


ROW_ORDER = ("timestamp", "userId", "movieId", "rating")


def early_half(ratings: DataFrame) -> DataFrame:
    """Add ``early``: whether a row is among the first floor(n / 2) in the order of ``ROW_ORDER``.

    Counts per day say on which day the cut falls; only that day's rows are put in order.
    """
    day = F.to_date("timestamp")
    days = ratings.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    # One row per calendar day, however many ratings there are.
    upto = days.withColumn("upto", F.sum("n").over(Window.orderBy("day"))).withColumn("half", F.floor(F.sum("n").over(Window.partitionBy()) / 2))
    cut = upto.filter("half > 0 and upto >= half").orderBy("day").select("day", (F.col("half") - F.col("upto") + F.col("n")).alias("place")).first()
    if cut is None:
        return ratings.withColumn("early", F.lit(False))
    last = global_row_number(ratings.filter(day == F.lit(cut.day)), list(ROW_ORDER), "_place").filter(F.col("_place") == cut.place)
    last = last.select(F.struct(*ROW_ORDER).alias("_last"))
    return ratings.crossJoin(F.broadcast(last)).withColumn("early", F.struct(*ROW_ORDER) <= F.col("_last")).drop("_last")


def half_drift(ratings: DataFrame, movie_titles: DataFrame) -> DataFrame:
    """Ratings and mean rating of each movie in both halves of all ratings, and their difference."""
    halves = early_half(ratings)
    value = {half: F.when(F.col("early") == (half == "early"), F.col("rating")) for half in ("early", "late")}
    stats = halves.groupBy("movieId").agg(*[F.count(v).alias(f"{h}_ratings") for h, v in value.items()], *[F.avg(v).alias(f"{h}_mean") for h, v in value.items()])
    return stats.join(movie_titles, "movieId", "left").select(
        "movieId", "title", "early_ratings", "late_ratings", "early_mean", "late_mean", (F.col("late_mean") - F.col("early_mean")).alias("drift"))


def rating_half_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return half_drift(distinct_ratings(spark, tables_dir), titles(spark, tables_dir))
