"""Batch backfills: recompute metrics from stored topic logs and upsert them
into the serving tables; write rejects to the dead-letter output.

A backfill reads the stored table and writes the merged table to a new
location, never over its own input or any existing folder, so a rerun on the
same input writes the same table again.  Outputs go below the session's shared folder
(``spark.checkpoint.dir``) unless a path is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse import config
from marketpulse.functions.schemas import (
    MINUTE_METRICS_KEY,
    MINUTE_METRICS_SCHEMA,
    PRODUCT_METRICS_KEY,
    PRODUCT_METRICS_SCHEMA,
)
from marketpulse.operators import dedup, ingest, metrics, serving, upsert
from marketpulse.plans import events
from marketpulse.plans import serving as serving_reads
from marketpulse.session import parse_partitions, pin_utc, run_dir
from marketpulse.sources import dead_letter, tables


def _checked(order_records: DataFrame | None, payment_records: DataFrame | None):
    orders = ingest.checked_orders(order_records) if order_records is not None else None
    payments = ingest.checked_payments(payment_records) if payment_records is not None else None
    return orders, payments


def _slim(checked: DataFrame, columns: Sequence[str]) -> DataFrame:
    """What the dead-letter write and the metrics need of parsed records:
    the payload text only where the record is rejected (it is most of a
    record's bytes), the reason, and of the event its id, place in the log
    and the ``columns`` that the metrics read, event_time as an instant."""
    payload = F.when(F.col("error_reason").isNotNull(), F.col("raw_payload")).alias("raw_payload")
    fields = [F.col("event_instant").alias(c) if c == "event_time" else F.col(c) for c in columns]
    return checked.select("source_topic", payload, "error_reason", "event_id", *dedup.DELIVERY_ORDER, *fields)


def _rejects(*checked: DataFrame | None) -> DataFrame:
    return ingest.union_rejects(*[ingest.rejected_events(c) for c in checked if c is not None])


def backfill_minute_metrics(
    spark: SparkSession,
    order_records: DataFrame,
    payment_records: DataFrame,
    stored: DataFrame,
    output_path: str,
    dead_letter_path: str | None = None,
    dead_letter_servers: str | None = None,
) -> DataFrame:
    """Recompute per-minute metrics and upsert them into ``stored``.

    Parsed records feed both the dead-letter write and the metrics, so they
    are kept (memory, then disk) for the two writes instead of being parsed
    twice; only rejected records keep their payload text in that copy.  A
    lost copy is recomputed from the logs.  Returns the merged table as
    written.
    """
    orders, payments = _checked(order_records, payment_records)
    orders = _slim(orders, metrics.ORDER_MINUTE_COLUMNS)
    payments = _slim(payments, metrics.PAYMENT_MINUTE_COLUMNS)
    orders.persist(StorageLevel.MEMORY_AND_DISK)
    payments.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if dead_letter_path or dead_letter_servers:
            dead_letter.append_dead_letters(
                dead_letter.dead_letter_messages(_rejects(orders, payments)),
                folder=dead_letter_path,
                bootstrap_servers=dead_letter_servers,
            )
        valid_orders, valid_payments = (c.where(F.col("error_reason").isNull()) for c in (orders, payments))
        new = metrics.long_minute_metrics(
            metrics.order_minute_metrics(
                dedup.first_delivered(valid_orders, columns=metrics.ORDER_MINUTE_COLUMNS)
            ),
            metrics.payment_minute_metrics(
                dedup.first_delivered(valid_payments, columns=metrics.PAYMENT_MINUTE_COLUMNS)
            ),
        )
        merged = upsert.upsert(stored.select(*MINUTE_METRICS_SCHEMA.fieldNames()), new, MINUTE_METRICS_KEY)
        merged.write.parquet(output_path)
    finally:
        orders.unpersist()
        payments.unpersist()
    return spark.read.schema(MINUTE_METRICS_SCHEMA).parquet(output_path)


def backfill_product_metrics(
    spark: SparkSession,
    order_records: DataFrame,
    stored: DataFrame,
    output_path: str,
) -> DataFrame:
    """Recompute five-minute product metrics and upsert them into ``stored``."""
    orders = ingest.checked_orders(order_records)
    first = dedup.first_delivered(ingest.valid_orders(orders), columns=metrics.PRODUCT_WINDOW_COLUMNS)
    new = metrics.product_window_metrics(first)
    merged = upsert.upsert(stored.select(*PRODUCT_METRICS_SCHEMA.fieldNames()), new, PRODUCT_METRICS_KEY)
    merged.write.parquet(output_path)
    return spark.read.schema(PRODUCT_METRICS_SCHEMA).parquet(output_path)


def backfill_dead_letters(
    spark: SparkSession,
    order_records: DataFrame,
    payment_records: DataFrame,
    folder: str,
) -> DataFrame:
    """Append every reject of both logs to the dead-letter folder; returns
    what the folder then holds."""
    orders, payments = _checked(order_records, payment_records)
    dead_letter.append_dead_letters(dead_letter.dead_letter_messages(_rejects(orders, payments)), folder=folder)
    return dead_letter.read_dead_letters(spark, folder)


def minute_metrics_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The minute_metrics table after upserting metrics recomputed from both logs."""
    pin_utc(spark)
    out = run_dir(spark, "minute_metrics_backfill")
    return backfill_minute_metrics(
        spark,
        tables.order_messages(spark, tables_dir, parse_partitions(spark)),
        tables.payment_messages(spark, tables_dir, parse_partitions(spark)),
        tables.minute_metrics(spark, tables_dir),
        output_path=f"{out}/minute_metrics",
        dead_letter_path=f"{out}/dead_letter",
    )


def product_metrics_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product_window_metrics table after upserting recomputed product windows."""
    pin_utc(spark)
    out = run_dir(spark, "product_metrics_backfill")
    return backfill_product_metrics(
        spark,
        tables.order_messages(spark, tables_dir, parse_partitions(spark)),
        tables.product_window_metrics(spark, tables_dir),
        output_path=f"{out}/product_window_metrics",
    )


def dead_letter_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reject of both logs, written to the dead-letter output as JSON."""
    pin_utc(spark)
    out = run_dir(spark, "dead_letter_backfill")
    return backfill_dead_letters(
        spark,
        tables.order_messages(spark, tables_dir, parse_partitions(spark)),
        tables.payment_messages(spark, tables_dir, parse_partitions(spark)),
        folder=f"{out}/dead_letter",
    )


def backfilled_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard summary served from the backfilled minute_metrics table."""
    return serving.summary(minute_metrics_backfill(spark, tables_dir))


def backfilled_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten top products served from the backfilled product table."""
    return serving.top_products(product_metrics_backfill(spark, tables_dir), config.TOP_PRODUCTS_DEFAULT_LIMIT)


# Reference SQL (DuckDB) over the stored tables, used to check the jobs above:
# every recomputed row, plus every stored row whose key was not recomputed.
MINUTE_METRICS_BACKFILL_SQL = f"""
WITH recomputed AS ({events.UNPIVOT_MINUTE_METRICS_SQL})
SELECT * FROM recomputed
UNION ALL
SELECT m.* FROM minute_metrics m
WHERE NOT EXISTS (
    SELECT 1 FROM recomputed r WHERE r.window_start = m.window_start AND r.metric_name = m.metric_name
)
"""

PRODUCT_METRICS_BACKFILL_SQL = f"""
WITH recomputed AS ({events.PRODUCT_FIVE_MINUTE_METRICS_SQL})
SELECT * FROM recomputed
UNION ALL
SELECT p.* FROM product_window_metrics p
WHERE NOT EXISTS (
    SELECT 1 FROM recomputed r
    WHERE r.window_start = p.window_start AND r.window_end = p.window_end AND r.product_id = p.product_id
)
"""

BACKFILLED_SUMMARY_SQL = serving_reads.summary_sql(f"({MINUTE_METRICS_BACKFILL_SQL})")
BACKFILLED_TOP_PRODUCTS_SQL = serving_reads.top_products_sql(f"({PRODUCT_METRICS_BACKFILL_SQL})")

# One JSON object per reject, every copy; a null payload is left out.
DEAD_LETTER_BACKFILL_SQL = f"""
SELECT CAST(CASE WHEN raw_payload IS NULL
                 THEN json_object('source_topic', source_topic, 'error_reason', error_reason)
                 ELSE json_object('source_topic', source_topic, 'raw_payload', raw_payload, 'error_reason', error_reason)
            END AS VARCHAR) AS value
FROM ({events.UNION_REJECTS_SQL})
"""
