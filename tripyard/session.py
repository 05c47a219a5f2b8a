"""Session helpers: a shared scratch folder for jobs that write, and a session for local use.

Jobs that write intermediate or result tables put them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never under a folder local
to one machine, so a lost executor's work can be recomputed anywhere.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from the SparkContext or ``spark.checkpoint.dir``. Only when neither is
    set (a local session, as in tests) is a fresh local folder made and set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="tripyard-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not created yet)."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE, no web UI)."""
    cores = cores or int(os.environ.get("TRIPYARD_CORES", "8"))
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tripyard")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


def sizing_conf(input_bytes: int, executor_cores: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Settings that size scan splits and shuffles for a job reading ``input_bytes`` on ``executor_cores`` cores.

    Shuffle partitions start at about one per ``target_partition_bytes`` of
    input (never fewer than two waves of the cores) and adaptive execution
    merges small ones and splits skewed ones at run time, so a partition fits
    in one task's memory share at any scale.
    """
    partitions = max(2 * executor_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }
