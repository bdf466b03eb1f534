"""Session construction and shared storage locations.

Jobs never pick machine-local folders on a cluster: lineage cuts and stream
state go under the folder the cluster names in ``spark.checkpoint.dir``.  Only
a local-mode session without that setting (tests, a laptop) gets a fresh
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "clientele", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    Local Python workers inherit this process's environment, so the package
    folder is put on PYTHONPATH for them; on a cluster the package is
    installed on the executors as usual.
    """
    package_root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = os.environ.get("PYTHONPATH", "").split(os.pathsep)
    if package_root not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([package_root, *[p for p in paths if p]])
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Files of a checkpoint go once no table of the session stands on it.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if _is_local(spark):
        root = spark.conf.get("clientele.local.root", None)
        if not root:
            root = tempfile.mkdtemp(prefix="clientele-")
            spark.conf.set("clientele.local.root", root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext's reliable checkpoints at the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in reliable storage and cut its lineage.

    Used where two evaluations of one plan must see identical rows (for
    example partition-derived row numbers) and to keep iterative jobs short.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpoint_once(df: DataFrame) -> DataFrame:
    """Like ``reliable_checkpoint`` for rows that are few but costly.

    A checkpoint computes its rows twice, first to count and then to write them;
    here the second pass reads them from the executors' disks.
    """
    held = df.persist(StorageLevel.DISK_ONLY)
    stored = reliable_checkpoint(held)
    held.unpersist()
    return stored


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/clientele-runs/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[5:]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else os.path.abspath(path)
