"""Where jobs keep their tables: a run folder under the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every executor and the driver must see it (HDFS, an object store, a network mount), since
    tables written there are read back by later stages and later runs. Where it is unset, a
    local master gets a fresh temporary folder and a cluster an error.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the driver and all executors")
    folder = tempfile.mkdtemp(prefix="starmart-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder: later uses and lost executors don't compute it again."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so runs never see each other's tables."""
    return f"{shared_dir(spark)}/starmart/{name}-{uuid.uuid4().hex[:12]}"
