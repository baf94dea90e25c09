"""Shared working folders for jobs that write intermediate or exported data.

On a cluster every executor must see the same folder, so jobs take it from the
session's `spark.checkpoint.dir`, the shared folder the cluster names for
checkpoints. Library code never falls back to a machine-local temporary
folder.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is set."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{CHECKPOINT_SETTING} is not set; point it at a folder every executor can reach")
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark).rstrip("/"), "crunchtime", f"{purpose}-{uuid.uuid4().hex}")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written to a new shared folder and read back: later steps share its
    rows instead of deriving them again."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
