"""Validating ingest of raw shopper summaries.

The raw summaries are read under a declared schema, exact repeats are
collapsed, each row is checked (ISO dates, whole order counts of at least one,
non-negative spend, first order not after the last), and a shopper with two
different valid rows is treated as conflicting.  Clean rows get typed dates,
integer counts and a parsed category array; everything else is kept in a
quarantine table with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from clientele.functions.columns import bracket_list
from clientele.sources.tables import table_path, write_table

SHOPPER_SCHEMA = StructType([
    StructField("master_id", StringType()),
    StructField("order_channel", StringType()),
    StructField("last_order_channel", StringType()),
    StructField("first_order_date", StringType()),
    StructField("last_order_date", StringType()),
    StructField("last_order_date_online", StringType()),
    StructField("last_order_date_offline", StringType()),
    StructField("order_num_total_ever_online", DoubleType()),
    StructField("order_num_total_ever_offline", DoubleType()),
    StructField("customer_value_total_ever_offline", DoubleType()),
    StructField("customer_value_total_ever_online", DoubleType()),
    StructField("interested_in_categories_12", StringType()),
])

DATE_COLUMNS = ("first_order_date", "last_order_date",
                "last_order_date_online", "last_order_date_offline")
COUNT_COLUMNS = ("order_num_total_ever_online", "order_num_total_ever_offline")
MONEY_COLUMNS = ("customer_value_total_ever_online", "customer_value_total_ever_offline")


def iso_date(col: str) -> Column:
    """The calendar date written as ``YYYY-MM-DD`` in ``col``, else null."""
    text = F.col(col)
    parsed = F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped & (F.date_format(parsed, "yyyy-MM-dd") == text), parsed)


def _problems(df: DataFrame) -> Column:
    checks = [(F.col("master_id").isNull(), "missing master_id")]
    checks += [(iso_date(c).isNull(), f"{c} is not an ISO date") for c in DATE_COLUMNS]
    for c in COUNT_COLUMNS:
        v = F.col(c)
        bad = v.isNull() | F.isnan(v) | (v < 1) | (v != F.floor(v))
        checks.append((bad, f"{c} is not a whole number of at least 1"))
    for c in MONEY_COLUMNS:
        v = F.col(c)
        checks.append((v.isNull() | F.isnan(v) | (v < 0), f"{c} is negative or missing"))
    checks.append((iso_date("first_order_date") > iso_date("last_order_date"),
                   "first_order_date is after last_order_date"))
    reasons = F.array(*[F.when(cond, F.lit(msg)) for cond, msg in checks])
    return F.array_join(F.filter(reasons, lambda r: r.isNotNull()), "; ")


def validate_shoppers(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): clean has one typed row per shopper."""
    distinct_rows = raw.distinct().withColumn("reason", _problems(raw))
    distinct_rows = distinct_rows.withColumn(
        "reason", F.when(F.col("reason") == "", F.lit(None)).otherwise(F.col("reason")))
    # Aggregate-then-join rather than a keyed window: partial counts combine
    # map-side, so one very common id does not land whole in one task.
    valid_counts = distinct_rows.groupBy("master_id").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_rows"))
    flagged = distinct_rows.join(valid_counts, "master_id", "left")
    flagged = flagged.withColumn(
        "reason", F.when(F.col("reason").isNull() & (F.col("valid_rows") > 1),
                         F.lit("conflicting valid rows for master_id")).otherwise(F.col("reason")))
    quarantine = flagged.filter(F.col("reason").isNotNull()).drop("valid_rows")
    good = flagged.filter(F.col("reason").isNull())
    clean = good.select(
        "master_id", "order_channel", "last_order_channel",
        *[iso_date(c).alias(c) for c in DATE_COLUMNS],
        *[F.col(c).cast("bigint").alias(c) for c in COUNT_COLUMNS],
        *[F.col(c) for c in MONEY_COLUMNS],
        bracket_list("interested_in_categories_12").alias("categories"),
    )
    return clean, quarantine


def shopper_ingest(spark: SparkSession, tables_dir: str, output: str | None = None,
                   quarantine_output: str | None = None) -> DataFrame:
    """Read shoppers under the declared schema, validate, and write clean and quarantined rows."""
    raw = spark.read.schema(SHOPPER_SCHEMA).parquet(table_path(tables_dir, "shoppers"))
    clean, quarantine = validate_shoppers(raw)
    if output:
        write_table(clean, output)
    if quarantine_output:
        write_table(quarantine, quarantine_output)
    return clean
