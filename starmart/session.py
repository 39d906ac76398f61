"""A SparkSession configured the way the jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime re-planning, partition coalescing and
# skewed-join splitting), UTC as the rendering zone and Arrow for the few pandas UDFs.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def get_session(master: str | None = None, app: str = "starmart", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
