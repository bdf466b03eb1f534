"""Streaming jobs over the rating, review, shopper and request feeds.

Every job reads its feed as a file stream, keeps its merged state in the
checkpointed state store and writes changed keys to a ``KeyedTable`` (or an
``AppendLog``) through ``foreachBatch``.  Running a job again with the same
checkpoint resumes after the last committed batch, so nothing is lost or
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions import scores
from clientele.operators.encoding import apply_levels, level_table
from clientele.plans import recommend
from clientele.plans.movies import distinct_ratings, load_ratings, titles
from clientele.plans.reviews import SHORT_COLUMNS, TEXT_COLUMNS
from clientele.session import scratch_path
from clientele.sources.reviews import epoch_date
from clientele.sources.tables import table_path
from clientele.streaming.keyed_table import AppendLog, KeyedTable, run_to_end, stream_table

# Rows may arrive arbitrarily far behind the newest event time (a feed can
# replay whole slices of history), so by default no watermark drops late rows
# and deduplication state is kept for every distinct row, as a compact key.
# A caller that can bound lateness passes it, e.g. "120 days", and state older
# than the watermark is then evicted.
RATING_LATENESS = None
REVIEW_LATENESS = None


def _schema(spark: SparkSession, tables_dir: str, name: str):
    return spark.read.parquet(table_path(tables_dir, name)).schema


def feed(spark: SparkSession, source_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, source_dir, f"{name}*.parquet", schema, max_files)


def rating_latest_stream(ratings: DataFrame) -> DataFrame:
    """Per (user, movie): newest rating (ties: higher rating) and the distinct rows seen."""
    return ratings.groupBy("userId", "movieId").agg(
        F.max(F.struct("timestamp", "rating")).alias("latest"),
        F.collect_set(F.struct("timestamp", "rating")).alias("seen"))


def run_rating_stream_latest(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                             schema, max_files: int | None = None) -> DataFrame:
    table = KeyedTable(target, ["userId", "movieId"])
    stream = rating_latest_stream(feed(spark, source_dir, "ratings", schema, max_files))
    run_to_end(stream, table, checkpoint)
    return table.read(spark).select("userId", "movieId", F.col("latest.rating").alias("rating"),
                                    F.col("latest.timestamp").alias("rated_at"),
                                    F.size("seen").cast("bigint").alias("ratings_seen"))


def rating_stream_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_path(spark, "rating_stream_latest")
    return run_rating_stream_latest(spark, tables_dir, f"{run}/table", f"{run}/checkpoint",
                                    _schema(spark, tables_dir, "ratings"))


def monthly_counts_stream(ratings: DataFrame, lateness: str | None = RATING_LATENESS) -> DataFrame:
    # Watermarks need a zoned timestamp; the sessions run in UTC, so wall times are kept.
    timed = ratings.withColumn("event_time", F.col("timestamp").cast("timestamp"))
    if lateness:
        timed = timed.withWatermark("event_time", lateness)
    deduped = timed.dropDuplicates(["userId", "movieId", "rating", "timestamp", "event_time"])
    month = F.trunc(F.to_date(F.col("timestamp")), "month").alias("month_start")
    return deduped.groupBy("movieId", month).agg(F.count(F.lit(1)).alias("ratings"),
                                                 F.sum("rating").alias("rating_sum"))


def run_monthly_movie_rating_counts(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                                    schema, max_files: int | None = None,
                                    lateness: str | None = RATING_LATENESS) -> DataFrame:
    table = KeyedTable(target, ["movieId", "month_start"])
    stream = monthly_counts_stream(feed(spark, source_dir, "ratings", schema, max_files), lateness)
    run_to_end(stream, table, checkpoint)
    return table.read(spark).select("movieId", "month_start", "ratings",
                                    (F.col("rating_sum") / F.col("ratings")).alias("mean_rating"))


def monthly_movie_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_path(spark, "monthly_movie_rating_counts")
    return run_monthly_movie_rating_counts(spark, tables_dir, f"{run}/table", f"{run}/checkpoint",
                                           _schema(spark, tables_dir, "ratings"))


def review_row_key():
    return [*SHORT_COLUMNS, *[F.sha2(F.col(c), 256).alias(f"_fp_{c}") for c in TEXT_COLUMNS]]


def review_scores_stream(reviews: DataFrame) -> DataFrame:
    """Per product sums over distinct rows; deduplication state covers the whole stream."""
    keyed = reviews.select(*review_row_key())
    deduped = keyed.dropDuplicates([*SHORT_COLUMNS, *[f"_fp_{c}" for c in TEXT_COLUMNS]])
    return deduped.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("overall").alias("rating_sum"),
        F.sum("helpful_yes").cast("bigint").alias("up"),
        F.sum(F.col("total_vote") - F.col("helpful_yes")).cast("bigint").alias("down"))


def run_review_stream_scores(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                             schema, max_files: int | None = None) -> DataFrame:
    table = KeyedTable(target, ["asin"])
    run_to_end(review_scores_stream(feed(spark, source_dir, "reviews", schema, max_files)), table, checkpoint)
    up, down = F.col("up"), F.col("down")
    return table.read(spark).select("asin", "reviews", (F.col("rating_sum") / F.col("reviews")).alias("mean_rating"),
                                    "up", "down", scores.wilson_lower_bound(up, down).alias("wilson_lower_bound"))


def review_stream_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_path(spark, "review_stream_scores")
    return run_review_stream_scores(spark, tables_dir, f"{run}/table", f"{run}/checkpoint",
                                    _schema(spark, tables_dir, "reviews"))


def weekly_counts_stream(reviews: DataFrame, lateness: str | None = REVIEW_LATENESS) -> DataFrame:
    timed = reviews.select(*review_row_key(), F.timestamp_seconds("unixReviewTime").alias("event_time"))
    if lateness:
        timed = timed.withWatermark("event_time", lateness)
    deduped = timed.dropDuplicates(
        [*SHORT_COLUMNS, *[f"_fp_{c}" for c in TEXT_COLUMNS], "event_time"])
    week = F.date_trunc("week", epoch_date(F.col("unixReviewTime")).cast("timestamp"))
    return deduped.groupBy("asin", F.to_date(week).alias("week_start")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("overall").alias("rating_sum"))


def run_weekly_review_counts(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                             schema, max_files: int | None = None,
                             lateness: str | None = REVIEW_LATENESS) -> DataFrame:
    table = KeyedTable(target, ["asin", "week_start"])
    stream = weekly_counts_stream(feed(spark, source_dir, "reviews", schema, max_files), lateness)
    run_to_end(stream, table, checkpoint)
    return table.read(spark).select("asin", "week_start", "reviews",
                                    (F.col("rating_sum") / F.col("reviews")).alias("mean_rating"))


def weekly_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_path(spark, "weekly_review_counts")
    return run_weekly_review_counts(spark, tables_dir, f"{run}/table", f"{run}/checkpoint",
                                    _schema(spark, tables_dir, "reviews"))


SHOPPER_COLUMNS = ("master_id", "order_channel", "last_order_channel", "first_order_date", "last_order_date",
                   "last_order_date_online", "last_order_date_offline", "order_num_total_ever_online",
                   "order_num_total_ever_offline", "customer_value_total_ever_offline",
                   "customer_value_total_ever_online", "interested_in_categories_12")


def shopper_upsert_stream(shoppers: DataFrame) -> DataFrame:
    """Per shopper, the row with the greatest last_order_date; ties go to the later arrival."""
    arrival = F.struct(F.col("last_order_date"), F.col("_metadata.file_modification_time").alias("mtime"),
                       F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("pos"))
    row = F.struct(*[F.col(c) for c in SHOPPER_COLUMNS if c != "master_id"])
    return shoppers.groupBy("master_id").agg(F.max(F.struct(arrival.alias("order"), row.alias("row"))).alias("best"))


def run_shopper_snapshot_upsert(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                                schema, max_files: int | None = None) -> DataFrame:
    table = KeyedTable(target, ["master_id"])
    run_to_end(shopper_upsert_stream(feed(spark, source_dir, "shoppers", schema, max_files)), table, checkpoint)
    return table.read(spark).select("master_id", *[F.col(f"best.row.{c}").alias(c)
                                                   for c in SHOPPER_COLUMNS if c != "master_id"])


def shopper_snapshot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_path(spark, "shopper_snapshot_upsert")
    return run_shopper_snapshot_upsert(spark, tables_dir, f"{run}/table", f"{run}/checkpoint",
                                       _schema(spark, tables_dir, "shoppers"))


def run_request_recommendation_stream(spark: SparkSession, source_dir: str, tables_dir: str, target: str,
                                      checkpoint: str, schema, max_files: int | None = None) -> DataFrame:
    """Serve hybrid recommendations for each micro-batch of requests.

    The rating-derived inputs are built once and cached; each batch only runs
    the target-side work for the users it contains.
    """
    ratings = distinct_ratings(spark, tables_dir).cache()
    raw = load_ratings(spark, tables_dir)
    movie_titles = titles(spark, tables_dir)
    matrix = recommend.rating_matrix(ratings).cache()
    all_seeds = recommend.latest_top_rated(raw).cache()
    log = AppendLog(target)

    def serve(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("request_id", "requested_at", "userId").cache()
        users = batch.select(F.col("userId").alias("target_user")).distinct()
        recs = recommend.hybrid(ratings, raw, users, movie_titles, matrix=matrix, all_seeds=all_seeds)
        served = batch.join(recs, batch.userId == recs.target_user).select(
            "request_id", "requested_at", "target_user", "source", "rank", "movieId", "title", "value")
        log.write_batch(served, batch_id)
        batch.unpersist()

    stream = feed(spark, source_dir, "rec_requests", schema, max_files)
    query = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(serve)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return log.read(spark)


def request_recommendation_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_path(spark, "request_recommendation_stream")
    return run_request_recommendation_stream(spark, tables_dir, tables_dir, f"{run}/log", f"{run}/checkpoint",
                                             _schema(spark, tables_dir, "rec_requests"))


LISTING_CATEGORIES = ("MSSubClass", "MSZoning", "Neighborhood", "MoSold", "YrSold", "SaleCondition")


def run_listing_encoding_stream(spark: SparkSession, source_dir: str, sales: DataFrame, target: str, checkpoint: str,
                                schema, max_files: int | None = None) -> DataFrame:
    """Indicators of each new listing's categories, with levels learned from ``sales``.

    The levels are saved beside the result when the job first runs; a restart reads
    them back, so that all listings are coded alike even if more houses were sold.
    """
    levels = f"{target.rstrip('/')}-levels"
    level_table(sales, LISTING_CATEGORIES).write.mode("ignore").parquet(levels)
    learned = spark.read.parquet(levels).orderBy("place").collect()
    log = AppendLog(target)
    run_to_end(apply_levels(feed(spark, source_dir, "house_listings", schema, max_files), learned, ["Id"]), log, checkpoint, mode="append")
    return log.read(spark)


def listing_encoding_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_path(spark, "listing_encoding_stream")
    sales = spark.read.parquet(table_path(tables_dir, "house_sales"))
    return run_listing_encoding_stream(spark, tables_dir, sales, f"{run}/table", f"{run}/checkpoint", _schema(spark, tables_dir, "house_listings"))
