"""Cutting lineage through the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtflow.session import checkpoint_root, scratch_path


def stage(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored where every executor can read it.

    Later steps read the stored rows, so their partitions stay the same when an
    executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table beside the checkpoints, for steps that repeat.

    A checkpoint hands on what the optimizer knows of its columns, order and
    partitions.  In a loop that grows with every round, until planning takes
    minutes and fills the driver; a table starts without it.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
