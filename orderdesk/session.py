"""Session settings the jobs rely on, and the shared working folder.

The jobs never depend on the session time zone (all times are zoneless
UTC wall clock), so :func:`tune` only touches adaptive-execution and task
size settings that are safe to change at runtime.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Runtime SQL settings: adaptive execution re-plans joins from measured
#: sizes (a size-checked broadcast with a shuffle join beyond it), merges
#: small shuffle partitions and splits skewed ones.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.exchange.reuse": "true",
}

#: How much compressed data one task takes, from a shuffle and from a file.
#: A task of a report holds 20 to 30 times that in memory: several sorts and
#: hash tables of unpacked rows at once.
TASK_SIZES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "32m",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply :data:`ADAPTIVE_SETTINGS` to ``spark``, and :data:`TASK_SIZES` where it sets none itself, and return it."""
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in TASK_SIZES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh private folder; a cluster
    session without one is an error, because a machine-local folder is not
    visible to other executors.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="orderdesk-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def job_folder(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder for one job's output under :func:`shared_folder`.

    With ``fresh`` the folder name gets a unique suffix, so a run never
    meets the output of another run.
    """
    names = list(parts)
    if fresh:
        names.append(uuid.uuid4().hex)
    return "/".join([shared_folder(spark), "orderdesk", *names])


def run_id() -> str:
    """A new identifier that sorts after every earlier one: UTC time, then a random suffix."""
    import datetime
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(folder, f"{name}.parquet")
