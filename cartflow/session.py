"""Session settings and the shared work folder of a job.

Jobs that write intermediate tables, stream checkpoints or snapshots put them under the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by all executors, so lost executors can be
replaced and their work recovered. Nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so that timestamps print the same on every host, and adaptive
# execution so shuffle partitions coalesce and skewed joins split at run time. What a stream remembers
# lies on disk, as it may outgrow an executor's memory.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_job_settings(spark: SparkSession) -> SparkSession:
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their state")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the shared folder."""
    return os.path.join(shared_dir(spark), "cartflow", f"{name}-{uuid.uuid4().hex[:12]}")
