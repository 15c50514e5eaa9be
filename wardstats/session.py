"""Session helpers: a local session for tools and tests, and the shared folder.

Library jobs never create sessions; they receive one.  Jobs that must write
(snapshots, quarantine, stream checkpoints) write below the folder the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "wardstats") -> SparkSession:
    """A local session configured the way the jobs expect.

    Times are wall times without a zone (``timestamp_ntz``); pinning the session
    zone to UTC keeps any zone-aware conversion from shifting them.  Where
    ``spark.checkpoint.dir`` is not set, it becomes a new temporary folder.
    """
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="wardstats-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd"))
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``, which the session must have set.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used: ``<shared>/wardstats/<job>/<stamp>-<id>``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/wardstats/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


MiB = 1024 * 1024


def tune_for_input(spark: SparkSession, input_bytes: int, partition_bytes: int = 128 * MiB) -> dict[str, str]:
    """Size shuffles for an input of ``input_bytes`` and return what was set.

    The initial shuffle partition count gives about ``partition_bytes`` per
    partition (adaptive execution then coalesces small ones and splits skewed
    join partitions); scans read splits of twice that size.  Only SQL settings
    that may change at run time are touched.
    """
    parts = max(spark.sparkContext.defaultParallelism, input_bytes // partition_bytes + 1)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.files.maxPartitionBytes": str(2 * partition_bytes),
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
