"""Folders that the whole cluster can reach: the lake and the checkpoints."""

from __future__ import annotations

from pyspark.sql import SparkSession

LAKE_SETTING = "spark.regsnap.lake"


def lake_base(spark: SparkSession) -> str:
    base = spark.conf.get(LAKE_SETTING, None) or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one under the lake only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{lake_base(spark)}/regsnap/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
