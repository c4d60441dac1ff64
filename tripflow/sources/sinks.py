"""Writing tables so that a rerun replaces, and never mixes with, earlier output."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tripflow.session import run_dir


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` to the Parquet folder ``path``, replacing its content, and returns a read of it.

    Spark's commit protocol stages task output and publishes it only when the
    job commits, so a stopped run leaves no half-written rows behind, and a
    rerun overwrites the folder whole: it never holds rows of two runs.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_intermediate(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder of this application and returns a read of it.

    What was computed is not computed again, and survives the loss of an
    executor. All such folders of an application lie in ``run_dir``.
    """
    path = f"{run_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
