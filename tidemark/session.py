"""Session settings and the shared work folder.

The layers store times as zoneless UTC, so sessions run with the UTC time
zone. Jobs that write intermediate tables or stream checkpoints put them under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never on a
machine-local path; only a local session without that setting gets a private
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every tidemark session relies on: UTC wall-clock times, JSON objects
# that repeat a key (the last value holds), adaptive
# execution (partition coalescing and skew-join splitting at runtime) and the
# Spark UI off for batch runs.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tidemark", **conf: str) -> SparkSession:
    """Create or reuse a session with the tidemark defaults.

    ``master`` is only needed outside ``spark-submit``; extra settings are
    passed as keyword arguments with dots replaced by double underscores,
    e.g. ``spark__sql__shuffle__partitions="64"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session to UTC, which every time rule assumes, and let JSON
    objects repeat a key, as the message reader does."""
    for key in ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys"):
        if spark.conf.get(key) != SESSION_DEFAULTS[key]:
            spark.conf.set(key, SESSION_DEFAULTS[key])


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a private one only when
    a local session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder.

    Jobs that need somewhere to write (stream checkpoints, staged tables, a
    scratch warehouse) take one per run, so concurrent and repeated runs never
    share state.
    """
    root = checkpoint_root(spark)
    path = f"{root}/tidemark-work/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
