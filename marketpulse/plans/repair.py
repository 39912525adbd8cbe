"""Late events put right: what the streams drop behind the watermark is kept, and the served values are corrected.

A late event changes more than its own window. Where a late copy was delivered first, the streams counted a later copy
of the event, perhaps in another window, which then loses it. So each event is looked at twice: where the streams count
it, and where it belongs.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions.schemas import MINUTE_METRICS_KEY, MINUTE_METRICS_SCHEMA, PRODUCT_METRICS_KEY, PRODUCT_METRICS_SCHEMA
from marketpulse.operators import audit, dedup, ingest, lateness, metrics
from marketpulse.plans import events, replay
from marketpulse.session import pin_utc, run_dir
from marketpulse.sources import tables
from marketpulse.sources.keyed_table import KeyedTable

LATE_COLUMNS = ("source_topic", "batch_id", "partition", "offset", "event_id", "event_time")


def _survivors(spark: SparkSession, records: DataFrame, checker, columns: Sequence[str], folder: str, name: str) -> list[DataFrame]:
    """The events of a log as the streams count them and as they belong.

    Late messages are appended to ``folder``/late_events. One aggregate finds both survivors of an event id.
    """
    extra = [c for c in columns if c != "event_time"]
    replay.checked_topic(records, checker, extra=extra).write.parquet(f"{folder}/{name}_checked")
    placed = lateness.with_late(spark.read.parquet(f"{folder}/{name}_checked"), replay.WATERMARK_SECONDS).where("valid")
    placed.where("late").select(*LATE_COLUMNS).write.mode("append").parquet(f"{folder}/late_events")

    message = F.struct(*dedup.DELIVERY_ORDER, *columns)
    both = placed.groupBy("event_id").agg(F.min(F.when(~F.col("late"), message)).alias("streamed"), F.min(message).alias("complete"))
    both.write.parquet(f"{folder}/{name}_survivors")
    both = spark.read.parquet(f"{folder}/{name}_survivors")
    return [both.where(F.col(side).isNotNull()).select(f"{side}.*") for side in ("streamed", "complete")]


class LateRepair:
    """What the streams serve, what they should serve, and the difference, from both stored logs.

    Each is a table: ``streamed`` and ``complete`` hold a pair (minute metrics, product metrics), ``changes`` has a row
    per value that differs, with ``old_value`` and ``new_value``, null where a side has no such value.
    """

    def __init__(self, spark: SparkSession, order_records: DataFrame, payment_records: DataFrame, folder: str):
        self.spark = spark
        orders = _survivors(spark, order_records, ingest.checked_orders, metrics.PRODUCT_WINDOW_COLUMNS, folder, "orders")
        payments = _survivors(spark, payment_records, ingest.checked_payments, metrics.PAYMENT_MINUTE_COLUMNS, folder, "payments")
        self.streamed, self.complete = (
            (metrics.long_minute_metrics(metrics.order_minute_metrics(o), metrics.payment_minute_metrics(p)), metrics.product_window_metrics(o))
            for o, p in zip(orders, payments)
        )
        compared = audit.compare_values(audit.serving_values(*self.streamed), audit.serving_values(*self.complete))
        values = F.col("stored_value").alias("old_value"), F.col("recomputed_value").alias("new_value")
        compared.where("verdict != 'equal'").select(*audit.KEY, *values).write.parquet(f"{folder}/changes")
        self.changes = spark.read.parquet(f"{folder}/changes")

    def apply(self, minute_table: KeyedTable, product_table: KeyedTable) -> None:
        """Write the new rows of changed keys into the serving tables and remove keys that no event supports any more.

        Rows of other keys stay, also those older than the logs. A second run writes the same rows again.
        """
        run = time.time_ns() // 1_000_000
        for table, complete in zip((minute_table, product_table), self.complete):
            name = "minute_metrics" if table is minute_table else "product_window_metrics"
            changed = self.changes.where(F.col("table_name") == name).select(*table.keys).distinct()
            rows = complete.join(changed, list(table.keys), "left_semi")
            table.write_batch(rows, "late_repair", 0, run)
            gone = changed.join(complete, list(table.keys), "left_anti")
            values = [F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema if f.name not in table.keys]
            table.write_batch(gone.select(*table.keys, *values), "late_repair", 1, run, removed=True)


def late_event_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every served value that late events change, after correcting tables that hold what the streams wrote."""
    pin_utc(spark)
    folder = run_dir(spark, "late_event_repair")
    repair = LateRepair(spark, tables.order_messages(spark, tables_dir), tables.payment_messages(spark, tables_dir), folder)
    minute = KeyedTable(f"{folder}/minute_metrics", MINUTE_METRICS_SCHEMA, MINUTE_METRICS_KEY).create(spark, repair.streamed[0])
    product = KeyedTable(f"{folder}/product_window_metrics", PRODUCT_METRICS_SCHEMA, PRODUCT_METRICS_KEY).create(spark, repair.streamed[1])
    repair.apply(minute, product)
    return repair.changes


# Reference SQL (DuckDB): the values over the first copy of each event that isn't late, against those over its first copy.
def _values(orders: str, payments: str) -> str:
    minute, five = "time_bucket(INTERVAL 1 MINUTE, event_time)", "time_bucket(INTERVAL 5 MINUTE, event_time)"
    parts = [
        ("minute_metrics", minute, 1, "''", name, value, source)
        for name, value, source in (
            ("orders", "count(*)", orders), ("revenue", "sum(amount)", orders),
            ("payments", "count(*)", payments), ("payment_success_rate", "count_if(status = 'succeeded') / count(*) * 100.0", payments),
        )
    ] + [("product_window_metrics", five, 5, "product_id", name, value, orders) for name, value in (("order_count", "count(*)"), ("revenue", "sum(amount)"))]
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, {start} AS window_start, {start} + INTERVAL {minutes} MINUTE AS window_end, {product} AS product_id, "
        f"'{name}' AS metric_name, CAST({value} AS DOUBLE) AS metric_value FROM ({source}) GROUP BY ALL"
        for table, start, minutes, product, name, value, source in parts
    )


def _on_time(valid: str, topic: str) -> str:
    return f"""
    SELECT * FROM ({valid}) WHERE (partition, "offset") NOT IN (
        SELECT (partition, "offset") FROM ({replay.LATE_EVENT_DROPS_SQL}) WHERE source_topic = '{topic}'
    ) QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_ts, partition, "offset") = 1
    """


LATE_EVENT_REPAIR_SQL = f"""
WITH streamed AS ({_values(_on_time(events.VALID_ORDERS_SQL, "orders.v1"), _on_time(events.VALID_PAYMENTS_SQL, "payments.v1"))}),
complete AS ({_values(events.DEDUP_ORDERS_SQL, events.DEDUP_PAYMENTS_SQL)})
SELECT table_name, window_start, window_end, product_id, metric_name, s.metric_value AS old_value, c.metric_value AS new_value
FROM streamed s FULL JOIN complete c USING (table_name, window_start, window_end, product_id, metric_name)
WHERE s.metric_value IS NULL OR c.metric_value IS NULL
   OR NOT (s.metric_value = c.metric_value OR isfinite(s.metric_value) AND isfinite(c.metric_value)
           AND abs(s.metric_value - c.metric_value) <= 1e-9 * greatest(abs(s.metric_value), abs(c.metric_value)))
"""
