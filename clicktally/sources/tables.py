"""Named Parquet tables in a folder, and the shared scratch folder for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scratch_dir(spark: SparkSession, purpose: str = "work") -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    Intermediate tables that cut lineage, and jobs that must write and read back, go here. The
    folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint directory), which on a
    cluster names shared storage; a machine-local temporary folder would vanish with an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that stage tables")
        # A single-machine session has no shared storage to name; its own temporary folder serves.
        base = tempfile.mkdtemp(prefix="clicktally-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
