"""Session helpers: a local session for tests and tools, and shared work folders.

Jobs that persist tables or cut lineage write below the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a cluster).  A
local session without that setting uses its warehouse folder; a cluster without
it gets an error, as its machines would not see each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None,
                  app_name: str = "formsight") -> SparkSession:
    """Build (or reuse) a local session configured like the cluster jobs expect.

    Adaptive execution stays on so Spark can coalesce small shuffle partitions,
    turn a join into a broadcast once the real size of a side is known, and
    split skewed join partitions.  ``checkpoint_dir`` is only applied when the
    environment did not already name one.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        # Local files list faster on the driver than through a listing job.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only if none is named."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not fallback and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = fallback or spark.conf.get("spark.sql.warehouse.dir")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared checkpoint folder.

    Nothing is created here; the first write creates it.  Each call returns a
    new name, so reruns never overwrite an earlier run's output.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/formsight/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalog table name that does not collide with earlier runs."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
