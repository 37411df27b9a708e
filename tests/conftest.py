import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="clicktally-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("clicktally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="clicktally-case-")


def log_table(spark, lines, path="logs/h/2026-03-01.log", mtime="2026-03-02 00:00:00"):
    """A line table from text lines: consecutive byte offsets, one file, one landing time."""
    rows, off = [], 0
    for v in lines:
        rows.append((path, off, v, mtime))
        off += len(v.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "path string, offset bigint, value string, file_mtime string").selectExpr(
        "path", "offset", "value", "cast(file_mtime as timestamp) as file_mtime"
    )
