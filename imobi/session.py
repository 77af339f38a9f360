"""Session-level settings the jobs rely on: the shared scratch folder."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs write lineage-cutting tables and streaming progress below it, so it
    must be on storage every executor can reach.  It is read from the session
    and never invented here: a session without it is a configuration error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by "
            "all executors (for example on HDFS or object storage)")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job.

    Every run writes to a new folder, so nothing written earlier is ever
    replaced or removed.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/imobi/{label}/{stamp}-{uuid.uuid4().hex[:12]}"


def ensure_spark_checkpoint_dir(spark: SparkSession) -> str:
    """Points ``SparkContext.checkpoint`` at the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/imobi/rdd")
    return root
