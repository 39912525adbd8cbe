"""Publishing: deduplicated valid events as versioned messages on their topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketpulse import config

from marketpulse.operators import publish
from marketpulse.plans import events
from marketpulse.session import pin_utc, run_dir
from marketpulse.sources import topics


def outgoing_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, key, value`` text of every deduplicated valid order and payment."""
    pin_utc(spark)
    return publish.publish_messages(events.dedup_orders(spark, tables_dir), events.dedup_payments(spark, tables_dir))


def publish_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every deduplicated valid order and payment to its topic, in a new
    folder, and return what the topics then hold, as text."""
    folder = f"{run_dir(spark, 'publish')}/topics"
    topics.write_topic_records(publish.as_topic_records(outgoing_messages(spark, tables_dir)), folder=folder)
    written = spark.read.schema("key binary, value binary, topic string").parquet(folder)
    return written.select("topic", *(F.decode(c, "UTF-8").alias(c) for c in ("key", "value")))


def publish_run(spark: SparkSession, tables_dir: str, folder: str | None = None, bootstrap_servers: str | None = None) -> DataFrame:
    """Write the messages to their topics (Kafka, or one folder per topic) and
    return the per-topic counts of the run.

    The counts are observed while the write runs, so the messages are
    computed once.
    """
    messages = outgoing_messages(spark, tables_dir)
    if folder is None and not bootstrap_servers:
        folder = f"{run_dir(spark, 'publish')}/topics"
    sent = Observation("publish_counts")
    observed = messages.observe(
        sent,
        F.count_if(F.col("topic") == config.ORDERS_TOPIC).alias("orders"),
        F.count_if(F.col("topic") == config.PAYMENTS_TOPIC).alias("payments"),
    )
    topics.write_topic_records(publish.as_topic_records(observed), folder=folder, bootstrap_servers=bootstrap_servers)
    counts = sent.get
    return spark.createDataFrame([(counts["orders"], counts["payments"])], "orders bigint, payments bigint")


def publish_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many orders and payments a publish run sends; 0 when none."""
    return publish.publish_counts(outgoing_messages(spark, tables_dir))


# Reference SQL (DuckDB) over the stored tables, used to check the counts job:
# one message per deduplicated valid event.
PUBLISH_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ({events.DEDUP_ORDERS_SQL})) AS orders,
       (SELECT count(*) FROM ({events.DEDUP_PAYMENTS_SQL})) AS payments
"""

# The wire value of each deduplicated event: type and version first, the
# type's fields in order, UTC time text with microseconds only when not zero,
# and non-finite amounts as bare tokens.
_WIRE_AMOUNT = """CASE WHEN isnan(amount) THEN 'NaN' WHEN amount = 'Infinity'::DOUBLE THEN 'Infinity'
     WHEN amount = '-Infinity'::DOUBLE THEN '-Infinity' ELSE CAST(to_json(amount) AS VARCHAR) END"""
_WIRE_TIME = """strftime(event_time, '%Y-%m-%dT%H:%M:%S')
     || CASE WHEN epoch_us(event_time) % 1000000 <> 0
             THEN '.' || lpad(CAST(((epoch_us(event_time) % 1000000) + 1000000) % 1000000 AS VARCHAR), 6, '0')
             ELSE '' END || 'Z'"""


def _text(column: str) -> str:
    return f"CAST(to_json({column}) AS VARCHAR)"


PUBLISH_EVENTS_SQL = f"""
SELECT 'orders.v1' AS topic, order_id AS key,
       '{{"event_type":"order","schema_version":1,"event_id":' || {_text('event_id')}
       || ',"order_id":' || {_text('order_id')} || ',"user_id":' || {_text('user_id')}
       || ',"product_id":' || {_text('product_id')} || ',"amount":' || {_WIRE_AMOUNT}
       || ',"region":' || {_text('region')} || ',"event_time":"' || {_WIRE_TIME} || '"}}' AS value
FROM ({events.DEDUP_ORDERS_SQL})
UNION ALL
SELECT 'payments.v1', order_id,
       '{{"event_type":"payment","schema_version":1,"event_id":' || {_text('event_id')}
       || ',"payment_id":' || {_text('payment_id')} || ',"order_id":' || {_text('order_id')}
       || ',"status":' || {_text('status')} || ',"amount":' || {_WIRE_AMOUNT}
       || ',"event_time":"' || {_WIRE_TIME} || '"}}'
FROM ({events.DEDUP_PAYMENTS_SQL})
"""
