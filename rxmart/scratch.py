"""Checkpoint and stage intermediate data on shared storage so it survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rxmart import filesystem
from rxmart.session import is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_dir:
        if not (
            current_dir
            and current_dir.startswith(
                f"{filesystem.qualify_path(spark, configured_dir)}/"
            )
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rxmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so it can be reused without recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics.
    Iterative jobs need this because join size estimates would otherwise compound across
    iterations. The staging directory is deleted when the application exits.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path, mode="errorifexists")
    fs, hadoop_path = filesystem.resolve(df.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_and_observe(
    df: DataFrame, prefix: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Stage ``df`` and return it with a small aggregate metric observed during the write."""
    observation = Observation()
    staged_df = stage(df.observe(observation, metric.alias("value")), prefix)
    return staged_df, observation.get["value"]
