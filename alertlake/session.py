"""Session helpers: the shared work folder and the recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins from
# measured sizes (broadcasting only sides proven small), coalesces small shuffle
# partitions, and splits skewed ones in joins and rebalanced writes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if set."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    try:
        return spark.conf.get("spark.checkpoint.dir")
    except Exception:
        return sc.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder. Where none is set, one is set under the
    session's warehouse folder, the location the cluster keeps managed tables in."""
    found = checkpoint_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return found
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    root = f"{warehouse.rstrip('/')}/_alertlake_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's outputs."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/alertlake/{name}-{uuid.uuid4().hex}"
