"""A SparkSession configured for these jobs.

Settings that matter at any scale: adaptive execution (partition coalescing, skew-join
splitting, runtime join selection), UTC as the session zone (event times are UTC; the column
functions never depend on it, but displayed timestamps then read naturally), and ANSI mode left
on so that a bad cast fails loudly instead of producing nulls.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "clicktally", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with :data:`DEFAULT_CONF` plus ``conf`` (which wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
