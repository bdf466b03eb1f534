"""Recency / frequency / monetary segmentation of omnichannel shoppers.

Pipeline: deduplicate the shopper summaries, add channel totals and parsed
dates, measure recency against an anchor two days after the latest order,
score recency and spend by quintile and frequency by rank, then map the
recency and frequency scores to ten named segments.  Campaign audiences and
summaries are built on top of the scored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions.columns import bracket_list, contains_any, ratio
from clientele.operators.quantiles import (bin_by_edges, column_quantiles, group_quantiles,
                                           quantile_edges, ranked_qcut)
from clientele.operators.ranking import global_row_number, top_k
from clientele.sources.tables import load_table, write_csv, write_table

DATE_COLUMNS = ("first_order_date", "last_order_date",
                "last_order_date_online", "last_order_date_offline")

# Segment of each (recency score, frequency score) cell: label, recency scores, frequency scores.
SEGMENT_RULES = (
    ("hibernating", (1, 2), (1, 2)),
    ("at_Risk", (1, 2), (3, 4)),
    ("cant_loose", (1, 2), (5,)),
    ("about_to_sleep", (3,), (1, 2)),
    ("need_attention", (3,), (3,)),
    ("loyal_customers", (3, 4), (4, 5)),
    ("promising", (4,), (1,)),
    ("potential_loyalists", (4, 5), (2, 3)),
    ("new_customers", (5,), (1,)),
    ("champions", (5,), (4, 5)),
)

PREMIUM_SEGMENTS = ("champions", "loyal_customers")
DISCOUNT_SEGMENTS = ("cant_loose", "about_to_sleep", "new_customers")

BEHAVIOUR_FEATURES = ("recency", "tenure", "order_num_total", "customer_value_total")


def load_shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "shoppers")


def unique_shoppers(shoppers: DataFrame) -> DataFrame:
    """One row per master_id; repeated rows of a shopper are copies of each other."""
    return shoppers.dropDuplicates(["master_id"])


def prepare(shoppers: DataFrame) -> DataFrame:
    """Add channel totals and parse the date texts (``yyyy-MM-dd``)."""
    return shoppers.withColumns({
        "order_num_total": F.col("order_num_total_ever_online") + F.col("order_num_total_ever_offline"),
        "customer_value_total": (F.col("customer_value_total_ever_online")
                                 + F.col("customer_value_total_ever_offline")),
        **{f"{c}_dt": F.to_date(F.col(c), "yyyy-MM-dd") for c in DATE_COLUMNS},
    })


def with_anchor(df: DataFrame, days_after: int = 2) -> DataFrame:
    """Attach ``as_of`` = latest last order date + ``days_after`` to every row."""
    anchor = df.agg(F.date_add(F.max("last_order_date_dt"), days_after).alias("as_of"))
    return df.crossJoin(F.broadcast(anchor))


def behaviour(shoppers: DataFrame) -> DataFrame:
    """Per-shopper recency, tenure, totals, order value, purchase rate and shares."""
    df = with_anchor(prepare(unique_shoppers(shoppers)))
    items = bracket_list("interested_in_categories_12")
    return df.select(
        "master_id",
        F.datediff("as_of", "last_order_date_dt").cast("int").alias("recency"),
        F.datediff("as_of", "first_order_date_dt").cast("int").alias("tenure"),
        "order_num_total",
        "customer_value_total",
        ratio("customer_value_total", "order_num_total").alias("avg_order_value"),
        ratio("order_num_total", F.datediff("as_of", "first_order_date_dt")).alias("purchase_freq"),
        ratio("order_num_total_ever_online", "order_num_total").alias("online_ratio"),
        ratio("order_num_total_ever_offline", "order_num_total").alias("offline_ratio"),
        F.size(items).cast("int").alias("category_count_raw"),
        "interested_in_categories_12",
    ).withColumn("category_count",
                 F.when(F.col("interested_in_categories_12").isNull(), F.lit(None).cast("int"))
                 .otherwise(F.col("category_count_raw"))).drop("category_count_raw",
                                                                "interested_in_categories_12")


def rfm_metrics(shoppers: DataFrame) -> DataFrame:
    """Recency (days), frequency (orders) and monetary (spend) per shopper."""
    df = with_anchor(prepare(unique_shoppers(shoppers)))
    return df.select(
        "master_id",
        F.datediff("as_of", "last_order_date_dt").cast("int").alias("recency"),
        F.col("order_num_total").alias("frequency"),
        F.col("customer_value_total").alias("monetary"),
        "interested_in_categories_12",
    )


def segment_of(recency_score: Column, frequency_score: Column) -> Column:
    expr = None
    for label, rs, fs in SEGMENT_RULES:
        cond = recency_score.isin(*rs) & frequency_score.isin(*fs)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Quintile scores, the two-digit RF code and the segment.

    Recency and monetary bins use exact quintile edges (ties stay together);
    frequency, which is heavily tied, is ranked with master_id as tiebreak
    and the rank is binned.
    """
    metrics = metrics.cache()
    recency_edges = quantile_edges(metrics, "recency", 5)
    monetary_edges = quantile_edges(metrics, "monetary", 5)
    n = metrics.count()
    ranked = global_row_number(metrics, [F.col("frequency").asc(), F.col("master_id").asc()],
                               "frequency_rank")
    scored = ranked.withColumns({
        "recency_score": (F.lit(6) - bin_by_edges("recency", recency_edges)).cast("int"),
        "frequency_score": ranked_qcut("frequency_rank", n, 5),
        "monetary_score": bin_by_edges("monetary", monetary_edges),
    })
    return scored.withColumns({
        "rf_score": F.concat(F.col("recency_score").cast("string"),
                             F.col("frequency_score").cast("string")),
        "segment": segment_of(F.col("recency_score"), F.col("frequency_score")),
    }).drop("frequency_rank")


RFM_COLUMNS = ("master_id", "recency", "frequency", "monetary", "recency_score",
               "frequency_score", "monetary_score", "rf_score", "segment")


def create_rfm(shoppers: DataFrame) -> DataFrame:
    """The scored and segmented table, keeping the category text for audiences."""
    return rfm_scores(rfm_metrics(shoppers))


def rfm_segmentation(spark: SparkSession, tables_dir: str, output: str | None = None,
                     csv_output: str | None = None) -> DataFrame:
    """Score every shopper and assign a segment; optionally write Parquet and CSV."""
    result = create_rfm(load_shoppers(spark, tables_dir)).select(*RFM_COLUMNS)
    if output:
        write_table(result, output)
    if csv_output:
        write_csv(result, csv_output)
    return result


def segment_summary(rfm: DataFrame) -> DataFrame:
    return rfm.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("recency_mean"),
        F.avg("frequency").alias("frequency_mean"),
        F.avg("monetary").alias("monetary_mean"),
    )


def rfm_segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and mean recency, frequency and spend of each segment."""
    return segment_summary(create_rfm(load_shoppers(spark, tables_dir)))


def audience(rfm: DataFrame, segments, terms, min_spend: float | None = None) -> DataFrame:
    """Ids of shoppers in ``segments`` whose category text names any of ``terms``."""
    cond = F.col("segment").isin(*segments) & contains_any("interested_in_categories_12", terms)
    if min_spend is not None:
        cond = cond & (F.col("monetary") > F.lit(min_spend))
    return rfm.filter(cond).select("master_id")


def premium_audience(spark: SparkSession, tables_dir: str, csv_output: str | None = None) -> DataFrame:
    """Loyal high spenders interested in the women's category (KADIN)."""
    ids = audience(create_rfm(load_shoppers(spark, tables_dir)), PREMIUM_SEGMENTS, ["KADIN"], 250.0)
    if csv_output:
        write_csv(ids, csv_output)
    return ids


def discount_audience(spark: SparkSession, tables_dir: str, csv_output: str | None = None) -> DataFrame:
    """Lapsing or new shoppers interested in men's (ERKEK) or children's (COCUK) lines."""
    ids = audience(create_rfm(load_shoppers(spark, tables_dir)), DISCOUNT_SEGMENTS, ["ERKEK", "COCUK"])
    if csv_output:
        write_csv(ids, csv_output)
    return ids


def channel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct shoppers, orders and spend per first-order channel."""
    df = prepare(unique_shoppers(load_shoppers(spark, tables_dir)))
    # Rows are unique per master_id here, so a plain count is the distinct count.
    return df.groupBy("order_channel").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("order_num_total").alias("orders"),
        F.sum("customer_value_total").alias("spend"),
    )


def top_spenders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k shoppers with the largest total spend, ties by master_id."""
    df = prepare(unique_shoppers(load_shoppers(spark, tables_dir))).select(
        "master_id", F.col("customer_value_total").alias("total_spend"),
        F.col("order_num_total").alias("total_orders"))
    ranked = top_k(df, [F.col("total_spend").desc(), F.col("master_id").asc()], k)
    return ranked.select("rank", "master_id", "total_spend", "total_orders")


def category_interest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers naming each interest category, and their share of all shoppers."""
    df = unique_shoppers(load_shoppers(spark, tables_dir)).select(
        "master_id", F.array_distinct(bracket_list("interested_in_categories_12")).alias("items"))
    # One row per shopper and each item once per shopper, so counts are distinct counts.
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    counts = (df.select("master_id", F.explode("items").alias("category"))
              .groupBy("category").agg(F.count(F.lit(1)).alias("shoppers")))
    return (counts.crossJoin(F.broadcast(total))
            .select("category", "shoppers", (F.col("shoppers") / F.col("_total")).alias("share")))


def shopper_behaviour_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour(load_shoppers(spark, tables_dir))


def min_max_scaled(features: DataFrame, cols=BEHAVIOUR_FEATURES) -> DataFrame:
    """(x - min) / (max - min) over all rows; a constant column gives 0."""
    bounds = features.agg(*[F.min(c).alias(f"_min_{c}") for c in cols],
                          *[F.max(c).alias(f"_max_{c}") for c in cols])
    joined = features.crossJoin(F.broadcast(bounds))
    out = []
    for c in cols:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        out.append(F.when(hi == lo, F.lit(0.0))
                   .otherwise((F.col(c) - lo).cast("double") / (hi - lo)).alias(c))
    return joined.select("master_id", *out)


def min_max_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return min_max_scaled(behaviour(load_shoppers(spark, tables_dir)))


def segment_feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and median of unscaled behaviour features per RFM segment."""
    shoppers = load_shoppers(spark, tables_dir)
    segments = create_rfm(shoppers).select("master_id", "segment")
    feats = behaviour(shoppers).select("master_id", *BEHAVIOUR_FEATURES)
    long = (segments.join(feats, "master_id")
            .withColumns({c: F.col(c).cast("double") for c in BEHAVIOUR_FEATURES})
            .unpivot(["master_id", "segment"], list(BEHAVIOUR_FEATURES), "feature", "value"))
    long = long.cache()
    stats = long.groupBy("segment", "feature").agg(F.count(F.lit(1)).alias("customers"), F.avg("value").alias("mean"))
    medians = group_quantiles(long, ["segment", "feature"], "value", [0.5], "_q")
    return stats.join(medians, ["segment", "feature"], "left").select(
        "segment", "feature", "customers", "mean", F.col("_q")[0].alias("median"))


def approx_value_quantiles(spark: SparkSession, tables_dir: str,
                           probs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                           accuracy: int = 10000) -> DataFrame:
    """Approximate spend percentiles (rank error at most n / accuracy), one pass."""
    df = prepare(unique_shoppers(load_shoppers(spark, tables_dir)))
    est = df.agg(F.percentile_approx("customer_value_total", [float(p) for p in probs], accuracy)
                 .alias("est"))
    return est.select(F.posexplode("est").alias("i", "value_estimate")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
        "value_estimate")
