"""Session helpers shared by every job.

All time logic in this library is defined in UTC, so jobs pin the session time zone.
Durable scratch space (stream checkpoints, materialized intermediates) lives under the
cluster's ``spark.checkpoint.dir``; a job never invents a machine-local folder when the
cluster names one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (truncation to dates and hours depends on it)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only when neither is
    set, as in a local test session, a fresh local folder is created and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="tidelake-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tidelake/{purpose}/{uuid.uuid4().hex}"

def recommended_conf(input_bytes: int, total_cores: int,
                     target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for a run over ``input_bytes`` on ``total_cores`` cores.

    * Shuffle partitions: enough that each holds about ``target_partition_bytes`` of the
      input (shuffled data after partial aggregation is usually smaller), and at least three
      waves of tasks; adaptive execution then coalesces small partitions and splits skewed ones.
    * Scan splits of the same target size, so a scan task's output fits executor memory.
    * Skew handling for joins and rebalanced writes stays on.
    """
    partitions = max(3 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.session.timeZone": UTC,
    }


def apply_conf(spark: SparkSession, conf: dict[str, str]) -> None:
    """Set runtime SQL settings on a session."""
    for key, value in conf.items():
        spark.conf.set(key, value)
