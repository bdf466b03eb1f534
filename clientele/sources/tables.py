"""Reading and writing the estate's tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a tables
folder.  Reads select only the columns a job needs so that column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Sequence[str] | None = None,
               schema: StructType | None = None) -> DataFrame:
    """Load table ``name`` from ``tables_dir``; optionally only ``columns``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(tables_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


# One format for both directions.  Quotes inside a text are doubled, line breaks and outer
# white space stay, and only "\n" outside quotes ends a row.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}
# Stands for a cell with nothing in it while a file is read, so that null and "" stay apart.
NO_VALUE = "\u0000null"


def read_csv(spark: SparkSession, path: str, sep: str = ",",
             schema: StructType | str | None = None) -> DataFrame:
    """CSV with a header row; ``;``-separated files pass ``sep=";"``.

    An empty cell is null, and ``""`` is empty text.  Texts may hold line
    breaks, so each file is read by one task.  Without a schema the column types
    are inferred, which costs an extra pass; production jobs should declare one.
    """
    reader = spark.read.options(**CSV_FORMAT, sep=sep, multiLine=True, nullValue=NO_VALUE, emptyValue="")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` as CSV files with a header row, none longer than ``rows_per_file``."""
    df.write.mode(mode).options(**CSV_FORMAT, maxRecordsPerFile=rows_per_file).csv(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet.  Overwrite makes a rerun leave the same table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
