"""Session settings the jobs rely on, and the shared folder for checkpoints."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC for any timestamp display, adaptive query
# execution for runtime partition coalescing, skew-join splitting and
# size-checked broadcast joins.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Spark merges small partitions but does not split large ones.  Starting from
    # many keeps a task's share, and so its memory, the same as tables grow.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_CONF` to a session (runtime SQL settings only) and make
    this package importable by the session's Python workers."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add this package to the session's Python path on every executor, as
    ``--py-files`` would, so grouped-map and state functions that refer to it
    can run where the package is not installed.  Done once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    # The archive only needs to exist on the driver, which serves it to the
    # executors like any --py-files archive.
    target = tempfile.mkdtemp(prefix="shoplens-pyfiles-")
    archive = shutil.make_archive(os.path.join(target, "shoplens"), "zip",
                                  root_dir=os.path.dirname(package_dir),
                                  base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def build_session(master: str | None = None, app_name: str = "shoplens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the job settings; the web UI is off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``).  Only when the session names none, as in a
    local test run, one is created and registered for this session."""
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = tempfile.mkdtemp(prefix="shoplens-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    path = os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to the cluster's shared folder and read it
    back.  Later steps then start from files every executor can see, so losing
    an executor costs only its running tasks."""
    spark = df.sparkSession
    path = shared_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Plain file-system path of a ``file:`` URI (other paths unchanged)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
