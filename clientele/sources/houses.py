"""Stacking of sold and listed houses for shared preprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.sources.tables import load_table, write_table


def stack_houses(sales: DataFrame, listings: DataFrame, check_ids: bool = True) -> DataFrame:
    """Rows of both tables by column name; ``labelled`` marks sold houses.

    With ``check_ids`` an Id present in both tables (or twice) fails the job.
    """
    stacked = (sales.withColumn("labelled", F.lit(True))
               .unionByName(listings.withColumn("labelled", F.lit(False)), allowMissingColumns=True))
    if check_ids:
        clash = stacked.groupBy("Id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        first = clash.select("Id").limit(1).collect()
        if first:
            raise ValueError(f"house Id {first[0]['Id']} occurs in both sales and listings")
    rest = [c for c in sales.columns if c not in ("Id", "SalePrice")]
    return stacked.select("Id", "labelled", *rest, "SalePrice")


def load_houses(spark: SparkSession, tables_dir: str, check_ids: bool = True) -> DataFrame:
    return stack_houses(load_table(spark, tables_dir, "house_sales"),
                        load_table(spark, tables_dir, "house_listings"), check_ids)


def house_data_stack(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    stacked = load_houses(spark, tables_dir)
    if output:
        write_table(stacked, output)
    return stacked
