"""Tables kept between the steps of one job, in the folder that the cluster shares."""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession

from clientele.session import scratch_path

_kept: list[str] = []


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Later steps then start from files that survive the loss of an executor,
    and the planner knows the table's size.  The files go when the process
    that wrote them ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    _kept.append(path)
    return spark.read.schema(df.schema).parquet(path)


def _release() -> None:
    spark = SparkSession.getActiveSession()
    if spark is None or spark.sparkContext._jsc is None:
        return
    configuration = spark.sparkContext._jsc.hadoopConfiguration()
    for path in _kept:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(configuration).delete(folder, True)


atexit.register(_release)
