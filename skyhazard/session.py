"""Session settings and the shared work folder for written tables and checkpoints."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# SQL settings the jobs rely on: UTC for epoch conversions, adaptive execution
# for runtime join selection, partition coalescing and skew splitting, and JSON
# objects with a repeated key kept (last value wins) rather than rejected.
SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the operators assume; returns the session."""
    for k, v in SQL_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Written tables, stream checkpoints and stream state live below it, so
    they survive the loss of any executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    return d.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/skyhazard/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_workspace(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder for one step of job ``name``, which is deleted when the step has ended."""
    path = new_workspace(spark, name)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    try:
        yield path
    finally:
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def run_part() -> str:
    """A sub-folder of a table for the rows of one run."""
    return f"/run={uuid.uuid4().hex[:12]}"
