"""Stored tables, read with their declared schemas.

A table folder holds one Parquet data set per table, named ``<table>.parquet``.
Reading with a declared schema keeps column types fixed whatever the writer
produced, and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketpulse.functions.schemas import (
    API_REQUESTS_SCHEMA,
    ENVELOPE_SCHEMA,
    MINUTE_METRICS_SCHEMA,
    OFFSET_SNAPSHOTS_SCHEMA,
    PRODUCT_METRICS_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def _log(spark: SparkSession, tables_dir: str, name: str, partitions: int | None) -> DataFrame:
    records = read_table(spark, tables_dir, name, ENVELOPE_SCHEMA)
    return records.repartition(partitions) if partitions else records


def order_messages(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Records of the order topic as stored from the log.

    ``partitions`` reshuffles them first, which pays off only where a log of
    a few large row groups would be parsed by a few tasks.
    """
    return _log(spark, tables_dir, "order_messages", partitions)


def payment_messages(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Records of the payment topic as stored from the log; ``partitions`` as
    for the order topic."""
    return _log(spark, tables_dir, "payment_messages", partitions)


def minute_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored long table of per-minute metrics."""
    return read_table(spark, tables_dir, "minute_metrics", MINUTE_METRICS_SCHEMA)


def product_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table of five-minute product metrics."""
    return read_table(spark, tables_dir, "product_window_metrics", PRODUCT_METRICS_SCHEMA)


def api_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytics API request log, one row per request served."""
    return read_table(spark, tables_dir, "api_requests", API_REQUESTS_SCHEMA)


def offset_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumer-offset readings on the scrape grid."""
    return read_table(spark, tables_dir, "offset_snapshots", OFFSET_SNAPSHOTS_SCHEMA)
