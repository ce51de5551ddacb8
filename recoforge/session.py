"""Session settings and the shared storage folder used by jobs.

Jobs write their tables, stream checkpoints and lineage checkpoints under
the folder named by ``spark.checkpoint.dir``. On a cluster that setting
must point at shared storage (HDFS, S3, ...); the jobs never fall back to
a machine-local folder there. Only a local-mode session without the
setting gets a fresh private folder, which is what tests and one-machine
runs want.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC days, adaptive execution with skew
# splitting, and no web UI. Recording the Python line of every column function
# makes large expressions slow to build.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def make_session(master: str = "local[*]", shuffle_partitions: int = 8,
                 app_name: str = "recoforge", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.setdefault("spark.driver.memory", "8g")
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output, read from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new private folder, which
    its context keeps as checkpoint folder, so later jobs reuse it. Any other session
    without the setting is an error: a cluster needs shared storage.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "that every executor can reach")
        path = tempfile.mkdtemp(prefix="recoforge-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run's output table ``name``."""
    base = shared_dir(spark)
    return f"{base}/recoforge/{name}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, name: str, *parts: str) -> str:
    """A folder path that is the same for the same job and inputs.

    Streaming jobs keep their checkpoint and their target table here, so
    a rerun over the same source resumes instead of starting over.
    """
    base = shared_dir(spark)
    key = uuid.uuid5(uuid.NAMESPACE_URL, "|".join(parts)).hex
    return f"{base}/recoforge/{name}/{key}"


def data_path(data_dir: str, table: str) -> str:
    """Path of one input table (a Parquet file or folder) under ``data_dir``."""
    return os.path.join(data_dir, f"{table}.parquet")
