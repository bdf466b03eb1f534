"""A keyed table fed by streaming micro-batches.

Each micro-batch writes the new values of the keys it changed into its own
folder ``batch=<id>``, overwriting that folder if the batch is replayed after
a failure, so a replay never applies twice.  Stateful operators in the stream
(aggregations, deduplication) hold the merged state in the checkpointed state
store; the table's current content is, per key, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class KeyedTable:
    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id:012d}")

    def read(self, spark: SparkSession) -> DataFrame:
        log = spark.read.parquet(self.path)
        latest = log.groupBy(*self.keys).agg(F.max("batch").alias("batch"))
        return log.join(latest, [*self.keys, "batch"]).drop("batch")


class AppendLog:
    """Rows appended per micro-batch (replays overwrite their own batch folder)."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id:012d}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).drop("batch")


def stream_table(spark: SparkSession, source_dir: str, pattern: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files in ``source_dir`` that match ``pattern``, or that lie in folders that do, as a stream in file order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")


def run_to_end(stream: DataFrame, sink, checkpoint: str, mode: str = "update") -> None:
    """Process everything available, then stop; a rerun resumes from the checkpoint."""
    query = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, batch_id: sink.write_batch(df, batch_id))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
