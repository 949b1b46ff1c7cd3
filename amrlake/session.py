"""Spark session settings and the shared work folder.

Jobs that store tables or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``: a shared file system every executor
and a restarted driver can reach.  Each run takes its own sub-folder, so runs
never overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Streaming state that outgrows memory stays on local disk between checkpoints.  The state stores
# of an executor share one limit on memory.
STREAM_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

# Settings the jobs rely on; a cluster deployment adds its own resources.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    **STREAM_STATE_CONF,
}


def build_session(app_name: str = "amrlake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings (an existing session is reused)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when none is configured."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a shared folder (for example on HDFS or "
            "object storage) so stored tables and streaming state survive executor loss"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/amrlake/{purpose}-{uuid.uuid4().hex[:12]}"
