"""Validating ingest of raw product reviews.

Checks that votes are consistent (0 <= helpful_yes <= total_vote and the
``[yes, total]`` text agrees), that the star rating is 1..5 and that the
``MM DD, YYYY`` date is the UTC calendar date of the epoch timestamp.  Exact
repeated rows count once; invalid rows go to a quarantine table with the
reason.  Texts are kept byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.session import scratch_path
from clientele.sources.tables import load_table, read_csv, write_csv, write_table

REVIEW_COLUMNS = ("reviewerID", "asin", "reviewerName", "reviewText", "summary", "overall", "unixReviewTime",
                  "review_date", "day_diff", "helpful_yes", "total_vote")


def epoch_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def review_problems() -> Column:
    hy, tv = F.col("helpful_yes"), F.col("total_vote")
    stated = F.regexp_replace(F.col("helpful"), r"\s", "")
    expected = F.concat(F.lit("["), hy.cast("string"), F.lit(","), tv.cast("string"), F.lit("]"))
    parsed = F.to_date(F.try_to_timestamp(F.col("reviewTime"), F.lit("MM dd, yyyy")))
    checks = [
        (hy.isNull() | tv.isNull() | (hy < 0) | (hy > tv), "votes out of range"),
        (F.coalesce(stated != expected, F.lit(True)), "helpful text disagrees with vote counts"),
        (~F.coalesce(F.col("overall").isin(1.0, 2.0, 3.0, 4.0, 5.0), F.lit(False)), "overall not in 1..5"),
        (F.coalesce(parsed != epoch_date(F.col("unixReviewTime")), F.lit(True)),
         "reviewTime is not the date of unixReviewTime"),
    ]
    reasons = F.array(*[F.when(c, F.lit(m)) for c, m in checks])
    joined = F.array_join(F.filter(reasons, lambda r: r.isNotNull()), "; ")
    return F.when(joined == "", F.lit(None)).otherwise(joined)


def validate_reviews(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    checked = raw.distinct().withColumn("reason", review_problems())
    clean = checked.filter(F.col("reason").isNull()).withColumn(
        "review_date", epoch_date(F.col("unixReviewTime"))).select(*REVIEW_COLUMNS)
    return clean, checked.filter(F.col("reason").isNotNull())


def review_ingest(spark: SparkSession, tables_dir: str, output: str | None = None,
                  quarantine_output: str | None = None) -> DataFrame:
    clean, quarantine = validate_reviews(load_table(spark, tables_dir, "reviews"))
    if output:
        write_table(clean, output)
    if quarantine_output:
        write_table(quarantine, quarantine_output)
    return clean


def review_csv_exchange(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write all reviews as CSV files for other systems, and return what such files hold when read back."""
    reviews = load_table(spark, tables_dir, "reviews")
    path = output or scratch_path(spark, "reviews-csv")
    write_csv(reviews, path)
    return read_csv(spark, path, schema=reviews.schema)
