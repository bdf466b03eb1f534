"""Ingest of experiment sheet rows.

Each input row is one data row of one sheet of one experiment workbook.  Sheet
names are normalized to the arm (surrounding white space and case ignored);
rows of unknown sheets and rows whose four metrics are all empty are
quarantined with a reason, and copies of a (workbook, sheet, row) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions.columns import trimmed
from clientele.sources.tables import load_table, write_table

METRICS = ("Impression", "Click", "Purchase", "Earning")
# Normalized sheet names and the arm each one holds.
ARMS = {"control group": "control", "test group": "test"}


def arm_of(sheet: str = "sheet"):
    key = F.lower(trimmed(sheet))
    expr = None
    for name, arm in ARMS.items():
        expr = F.when(key == name, arm) if expr is None else expr.when(key == name, arm)
    return expr


def validate_trials(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean observations, quarantined rows); copies of a sheet row count once."""
    return sort_out(raw.dropDuplicates(["workbook", "sheet", "row_no"]))


def sort_out(sheet_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct sheet rows into observations of an arm and rows with a reason to reject them."""
    rows = sheet_rows.withColumn("arm", arm_of())
    blank = F.col(METRICS[0]).isNull()
    for m in METRICS[1:]:
        blank = blank & F.col(m).isNull()
    reason = F.when(F.col("arm").isNull(), F.lit("unknown sheet")).when(blank, F.lit("blank row"))
    tagged = rows.withColumn("reason", reason)
    clean = tagged.filter(F.col("reason").isNull()).select("workbook", "arm", "row_no", *METRICS)
    return clean, tagged.filter(F.col("reason").isNotNull())


def trial_ingest(spark: SparkSession, tables_dir: str, output: str | None = None,
                 quarantine_output: str | None = None) -> DataFrame:
    clean, quarantine = validate_trials(load_table(spark, tables_dir, "ad_trials"))
    if output:
        write_table(clean, output)
    if quarantine_output:
        write_table(quarantine, quarantine_output)
    return clean
