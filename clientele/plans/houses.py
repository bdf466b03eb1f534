"""House sales and listings: profiles, imputation, grade coding and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators import cleaning, encoding, profiling
from clientele.operators.metrics import regression_metrics as error_metrics
from clientele.operators.quantiles import group_quantiles
from clientele.operators.splits import kfold
from clientele.sources.houses import load_houses
from clientele.sources.tables import load_table

GRADE_COLUMNS = ("ExterQual", "ExterCond", "BsmtQual", "BsmtCond", "HeatingQC", "KitchenQual",
                 "FireplaceQu", "GarageQual", "GarageCond", "PoolQC")
# Quality grades from poor to excellent; coded 1..5 in this order.
GRADE_ORDER = ("Po", "Fa", "TA", "Gd", "Ex")
MEDIAN_FILL = ("LotFrontage", "TotalBsmtSF", "GarageCars")
MODE_FILL = ("MSZoning", "KitchenQual")
CODES_AS_TEXT = ("MSSubClass", "MoSold", "YrSold")


def house_grade_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load_houses(spark, tables_dir).select("Id", *GRADE_COLUMNS)
    filled = cleaning.impute_mode(df, GRADE_COLUMNS)
    return encoding.ordinal_encode(filled, GRADE_COLUMNS, GRADE_ORDER)


def house_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load_houses(spark, tables_dir).select("Id", *MEDIAN_FILL, *MODE_FILL).cache()
    df = cleaning.fill_values(df, {**cleaning.fit_medians(df, MEDIAN_FILL), **cleaning.fit_modes(df, MODE_FILL)})
    return df.select("Id", *MEDIAN_FILL, *MODE_FILL)


def profiled_houses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stacked houses without Id, with the numeric codes treated as text."""
    df = load_houses(spark, tables_dir).drop("Id", "labelled")
    return df.withColumns({c: F.col(c).cast("string") for c in CODES_AS_TEXT})


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = load_table(spark, tables_dir, "house_sales")
    cols = profiling.numeric_columns(df, exclude=("Id",))
    return profiling.describe(df, cols, (0.25, 0.5, 0.75), ("q25", "q50", "q75"))


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.column_roles(profiled_houses(spark, tables_dir))


def missing_values_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.missing_table(profiled_houses(spark, tables_dir))


def kfold_assignment(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    df = load_table(spark, tables_dir, "house_sales", ["Id"])
    return kfold(df, [F.col("Id").asc()], folds)


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A neighbourhood-median price guess scored against actual prices."""
    sales = load_table(spark, tables_dir, "house_sales", ["Neighborhood", "SalePrice"])
    medians = group_quantiles(sales, ["Neighborhood"], "SalePrice", [0.5]).select("Neighborhood", F.col("q")[0].alias("pred"))
    return error_metrics(sales.join(medians, "Neighborhood", "left"), "SalePrice", "pred")
