"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketpulse.session import run_dir


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write a table and read it back: later steps start from the files, also after executors are lost."""
    path = run_dir(frame.sparkSession, job)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
