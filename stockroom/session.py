"""Spark session settings and the shared folders that jobs write to."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.stockroom.output.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}

# Bytes of a task's input, by setting: Spark's default and what jobs on narrow tables use instead.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": ("134217728b", "32m"),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": ("67108864b", "16m"),
}


def build_session(
    master: str = "local[*]",
    app_name: str = "stockroom",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect (UTC, AQE on, UI off)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = {**DEFAULT_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions)}
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    When a session within one process (a local run or a test) has none, a fresh private folder is
    made and set. On a cluster each executor would write to its own disk there, so that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="stockroom-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs publish tables, audit rows and logs.

    Taken from spark.stockroom.output.dir when set, else a folder beside the checkpoints.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    root = checkpoint_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "stockroom-output")


def keep_tasks_small(spark: SparkSession) -> None:
    """Give tasks less to read than Spark's defaults do; sizes that the session sets itself stay.

    Rows of ids are stored and shuffled in a few bytes each, but take about twenty times as much while
    they are sorted or hashed. At the default sizes a single task would need gigabytes.
    """
    for name, (default, size) in TASK_SIZES.items():
        if spark.conf.get(name) == default:
            spark.conf.set(name, size)


def materialize(df):
    """Write a DataFrame as a Parquet table in the shared checkpoint folder and read it back.

    Used between chained steps whose plans would otherwise repeat their inputs many times. The
    input is computed once (an RDD checkpoint would compute it twice unless cached), the result
    is columnar, and it survives lost executors, unlike a local checkpoint.
    """
    spark = df.sparkSession
    root = checkpoint_dir(spark)
    path = os.path.join(root, "stockroom-steps", uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers that run pandas functions.

    The package is zipped once per session into a fresh local folder and added with addPyFile,
    which copies it to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="stockroom-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "stockroom"), "zip", os.path.dirname(package_dir), "stockroom")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of one job."""
    return os.path.join(output_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")
