"""Table and console sinks, and the shared folder that jobs write their state to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Write ``df`` as a Parquet table at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, stored tables and lineage cuts live there, so that
    any executor (and a restarted driver) can reach them.  On a local master
    with no folder configured, a fresh temporary folder is set for the session;
    on a cluster the setting is required.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="clickrank-")
    spark.conf.set(CHECKPOINT_DIR_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` inside the shared folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back from there.

    Later steps then read the table instead of running the plan again, also
    after an executor is lost.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def to_console(df: DataFrame, n: int = 20) -> None:
    """Print rows of a batch DataFrame without truncating long text."""
    df.show(n, truncate=False)
