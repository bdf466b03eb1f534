"""Telecom subscribers: parsed charges, churn features, encodings and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clientele.functions.columns import cut, number_or, recode
from clientele.operators import encoding, profiling
from clientele.operators.splits import stratified_holdout
from clientele.sources.tables import load_table

SERVICE_COLUMNS = ("OnlineBackup", "OnlineSecurity", "DeviceProtection", "TechSupport",
                   "StreamingTV", "StreamingMovies")
TENURE_EDGES = (-1, 12, 24, 48, 72)
TENURE_LABELS = ("0-1 year", "1-2 year", "2-4 year", "4-6 year")
# Payment methods grouped by how the bill is paid.
PAYMENT_TYPES = {
    "Electronic check": "electronic",
    "Bank transfer (automatic)": "automatic",
    "Credit card (automatic)": "automatic",
    "Mailed check": "manual",
}
BINARY_COLUMNS = ("gender", "Partner", "Dependents", "PhoneService", "PaperlessBilling", "Churn")
ONE_HOT_COLUMNS = ("InternetService", "Contract", "PaymentMethod")
CATEGORICAL_COLUMNS = ("gender", "SeniorCitizen", "Partner", "Dependents", "PhoneService", "MultipleLines",
                       "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
                       "TechSupport", "StreamingTV", "StreamingMovies", "Contract", "PaperlessBilling",
                       "PaymentMethod")


def load_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "subscribers")


def parsed_charges(col: str = "TotalCharges"):
    """Charges text as a number after trimming; anything else counts as 0."""
    return number_or(col, 0.0)


def add_subscription_features(df: DataFrame) -> DataFrame:
    services = sum((F.col(c) == "Yes").cast("int") for c in SERVICE_COLUMNS)
    return df.withColumns({
        "total_charges": parsed_charges(),
        "TenureCat": cut("tenure", TENURE_EDGES, TENURE_LABELS),
        "PaymentType": recode("PaymentMethod", PAYMENT_TYPES),
        "NumServices": F.coalesce(services, F.lit(0)).cast("int"),
    }).withColumns({
        "TotalCharges_log": F.log1p("total_charges"),
        "Has_Internet": F.when(F.col("InternetService") == "No", 0).otherwise(1).cast("int"),
        "churn": F.when(F.col("Churn") == "Yes", 1).when(F.col("Churn") == "No", 0).cast("int"),
    })


def subscription_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = add_subscription_features(load_subscribers(spark, tables_dir))
    return df.select("customerID", "total_charges", "TenureCat", "PaymentType", "NumServices",
                     "TotalCharges_log", "Has_Internet", "churn")


def label_encode_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load_subscribers(spark, tables_dir)
    levels = encoding.fit_levels(df, BINARY_COLUMNS)
    return encoding.label_encode(df, levels).select("customerID", *BINARY_COLUMNS)


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load_subscribers(spark, tables_dir).select("customerID", *ONE_HOT_COLUMNS)
    levels = encoding.fit_levels(df, ONE_HOT_COLUMNS)
    return encoding.one_hot(df, levels, drop_first=True)


def rename_by_rule(df: DataFrame, prefix: str = "NUM_") -> DataFrame:
    """Upper-case every name; prefix columns that are not text."""
    names = [(f.name.upper() if isinstance(f.dataType, StringType) else prefix + f.name.upper())
             for f in df.schema.fields]
    return df.toDF(*names)


def column_rename_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rename_by_rule(load_subscribers(spark, tables_dir))


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.level_counts(load_subscribers(spark, tables_dir), [*CATEGORICAL_COLUMNS, "Churn"])


def churn_rate_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load_subscribers(spark, tables_dir)
    out = profiling.target_rate_by_level(df, CATEGORICAL_COLUMNS, F.col("Churn") == "Yes")
    return out.select("column", "level", "count", F.col("rate").alias("churn_rate"))


def subscriber_group_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load_subscribers(spark, tables_dir)
    return df.groupBy("Contract", "InternetService").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("MonthlyCharges").alias("mean_monthly"),
        F.avg("tenure").alias("mean_tenure"),
        F.avg((F.col("Churn") == "Yes").cast("double")).alias("churn_share"),
        F.sum(parsed_charges()).alias("total_charges"))


def stratified_split(spark: SparkSession, tables_dir: str, test_share: float = 0.2) -> DataFrame:
    df = load_subscribers(spark, tables_dir).select("customerID", "Churn")
    return stratified_holdout(df, "customerID", "Churn", test_share).select("customerID", "split")
