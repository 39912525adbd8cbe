"""Jobs for operating and selling: what saturates first, whether the served figures are right, which rejected or discarded
events can still count, which products go together, and what sells where and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse import config
from marketpulse.operators import audit, dedup, ingest, load, publish, recovery, redrive, related, rollup
from marketpulse.plans import events, monitoring
from marketpulse.session import pin_utc, run_dir
from marketpulse.sources import dead_letter, tables, topics

#: Schema versions that rejected messages may have when they are read again.
REDRIVE_VERSIONS = (1, 2)


def related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every product the ten others whose buyers overlap most with its own."""
    orders = dedup.first_delivered(events.valid_orders(spark, tables_dir), columns=("user_id", "product_id"))
    return related.related_products(orders)


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per five minutes, consumer group and topic: append and consumption rate, remaining lag and API latency."""
    return load.load_report(tables.offset_snapshots(pin_utc(spark), tables_dir), monitoring.latency_p95(spark, tables_dir))


def serving_tables_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value of both serving tables beside its recomputation from the stored messages."""
    pin_utc(spark)
    stored = audit.serving_values(tables.minute_metrics(spark, tables_dir), tables.product_window_metrics(spark, tables_dir))
    recomputed = audit.serving_values(events.unpivot_minute_metrics(spark, tables_dir), events.product_five_minute_metrics(spark, tables_dir))
    return audit.compare_values(stored, recomputed)


def redrive_dead_letters(spark: SparkSession, order_records: DataFrame, payment_records: DataFrame, folder: str) -> DataFrame:
    """Read the rejects of both logs again, with schema version 2 accepted, and publish what was never counted.

    Below ``folder``, ``topics`` gets the recovered events as version 1
    messages and ``dead_letter`` the messages that stay rejected; those whose
    event was counted already go nowhere.  The logs are parsed once, into
    ``checked``.  Returns the recovered events.
    """
    rejected = F.col("error_reason").isNotNull()
    logs = [
        checked.select(
            *redrive.POSITION, rejected.alias("rejected"), F.when(rejected, F.col("raw_payload")).alias("raw_payload"),
            F.lit(topic).alias("topic"), "event_id",
        )
        for checked, topic in (
            (ingest.checked_orders(order_records), config.ORDERS_TOPIC),
            (ingest.checked_payments(payment_records), config.PAYMENTS_TOPIC),
        )
    ]
    logs[0].union(logs[1]).write.parquet(f"{folder}/checked")
    checked = spark.read.parquet(f"{folder}/checked")
    redrive.reread(checked.where("rejected").select(*redrive.POSITION, "raw_payload"), REDRIVE_VERSIONS).write.parquet(f"{folder}/reread")
    again = spark.read.parquet(f"{folder}/reread")
    counted = checked.where("not rejected").select("topic", "event_id")
    valid = again.where("error_reason is null").withColumn("event_time", F.col("event_instant"))
    redrive.uncounted_events(valid, counted).write.parquet(f"{folder}/recovered")
    recovered = spark.read.parquet(f"{folder}/recovered")

    messages = publish.publish_messages(recovered.where("event_type = 'order'"), recovered.where("event_type = 'payment'"))
    topics.write_topic_records(publish.as_topic_records(messages), folder=f"{folder}/topics")
    dead_letter.append_dead_letters(dead_letter.dead_letter_messages(again.where("error_reason is not null")), folder=f"{folder}/dead_letter")
    return recovered.select("topic", "event_id", "source_topic", "order_id", "amount", "event_time")


def dead_letter_redrive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events among the dead letters that are valid once schema version 2 is accepted and were never counted."""
    pin_utc(spark)
    logs = tables.order_messages(spark, tables_dir), tables.payment_messages(spark, tables_dir)
    return redrive_dead_letters(spark, *logs, run_dir(spark, "dead_letter_redrive"))


def sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and distinct buyers by hour and day, region and product, with all subtotals."""
    columns = ("event_time", "region", "product_id", "user_id", "amount")
    return rollup.sales_rollup(dedup.first_delivered(events.valid_orders(spark, tables_dir), columns=columns))


def recover_reused_ids(spark: SparkSession, order_records: DataFrame, payment_records: DataFrame, folder: str) -> DataFrame:
    """Publish the orders and payments that were discarded for a reused event id again, under an id of their own.

    Below ``folder``, ``topics`` gets their messages. Returns the recovered events. The logs are parsed once, into
    ``valid``; later steps read only the columns they need of it.
    """
    orders = ingest.valid_orders(ingest.checked_orders(order_records)).select("*", F.lit(config.ORDERS_TOPIC).alias("topic"), F.col("order_id").alias("own_id"))
    payments = ingest.valid_payments(ingest.checked_payments(payment_records)).select(
        "*", F.lit(config.PAYMENTS_TOPIC).alias("topic"), F.col("payment_id").alias("own_id")
    )
    orders.unionByName(payments, allowMissingColumns=True).write.parquet(f"{folder}/valid")
    recovery.lost_events(spark.read.parquet(f"{folder}/valid")).write.parquet(f"{folder}/recovered")
    recovered = spark.read.parquet(f"{folder}/recovered")

    renamed = recovered.withColumn("event_id", F.col("new_event_id"))
    messages = publish.publish_messages(*(renamed.where(F.col("topic") == t) for t in (config.ORDERS_TOPIC, config.PAYMENTS_TOPIC)))
    topics.write_topic_records(publish.as_topic_records(messages), folder=f"{folder}/topics")
    return recovered.select("topic", F.col("own_id").alias("lost_id"), "event_id", "counted_id", "amount", "event_time", "new_event_id")


def reused_id_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and payments discarded because a restarted producer reused their event id, published so that they count."""
    pin_utc(spark)
    logs = tables.order_messages(spark, tables_dir), tables.payment_messages(spark, tables_dir)
    return recover_reused_ids(spark, *logs, run_dir(spark, "reused_id_recovery"))


# Reference SQL (DuckDB) over the stored tables, used to check the jobs above.
SALES_ROLLUP_SQL = f"""
WITH orders AS (SELECT *, strftime(event_time, '%Y-%m-%dT%H') AS hour FROM ({events.DEDUP_ORDERS_SQL})),
placed AS (SELECT hour AS period, * FROM orders UNION ALL SELECT hour[:10], * FROM orders)
SELECT period, coalesce(region, '') AS region, coalesce(product_id, '') AS product_id,
       count(*) AS orders, sum(amount) AS revenue, count(DISTINCT user_id) AS buyers
FROM placed GROUP BY GROUPING SETS ((period), (period, region), (period, product_id), (period, region, product_id))
"""


def _lost_sql(topic: str, own_id: str, valid: str, counted: str) -> str:
    return f"""
    SELECT '{topic}' AS topic, v.{own_id} AS lost_id, v.event_id, c.{own_id} AS counted_id, v.amount, v.event_time,
           'recovered-' || sha256('{topic}' || chr(10) || v.{own_id}) AS new_event_id
    FROM ({valid}) v JOIN ({counted}) c USING (event_id)
    WHERE v.{own_id} NOT IN (SELECT {own_id} FROM ({counted}))
    QUALIFY row_number() OVER (PARTITION BY v.{own_id} ORDER BY v.broker_ts, v.partition, v."offset") = 1
    """


REUSED_ID_RECOVERY_SQL = f"""
{_lost_sql("orders.v1", "order_id", events.VALID_ORDERS_SQL, events.DEDUP_ORDERS_SQL)}
UNION ALL
{_lost_sql("payments.v1", "payment_id", events.VALID_PAYMENTS_SQL, events.DEDUP_PAYMENTS_SQL)}
"""

RELATED_PRODUCTS_SQL = f"""
WITH baskets AS (SELECT DISTINCT user_id, product_id FROM ({events.DEDUP_ORDERS_SQL})),
buyers AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
    SELECT a.product_id, b.product_id AS related_product_id, count(*) AS shared_buyers
    FROM baskets a JOIN baskets b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2
),
ratios AS (
    SELECT p.*, shared_buyers / (a.n + b.n - shared_buyers) AS similarity
    FROM pairs p JOIN buyers a USING (product_id) JOIN buyers b ON b.product_id = p.related_product_id
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, related_product_id) AS INTEGER) AS rank,
       related_product_id, shared_buyers, similarity
FROM ratios QUALIFY rank <= 10
"""


def _values_sql(minute: str, product: str) -> str:
    return f"""
    SELECT 'minute_metrics' AS table_name, window_start, window_start + INTERVAL 1 MINUTE AS window_end, '' AS product_id, metric_name, metric_value
    FROM ({minute})
    UNION ALL SELECT 'product_window_metrics', window_start, window_end, product_id, 'order_count', CAST(order_count AS DOUBLE) FROM ({product})
    UNION ALL SELECT 'product_window_metrics', window_start, window_end, product_id, 'revenue', revenue FROM ({product})
    """


SERVING_TABLES_AUDIT_SQL = f"""
WITH stored AS ({_values_sql("SELECT * FROM minute_metrics", "SELECT * FROM product_window_metrics")}),
recomputed AS ({_values_sql(events.UNPIVOT_MINUTE_METRICS_SQL, events.PRODUCT_FIVE_MINUTE_METRICS_SQL)})
SELECT table_name, window_start, window_end, product_id, metric_name, s.metric_value AS stored_value, r.metric_value AS recomputed_value,
       CASE WHEN s.metric_value IS NULL THEN 'not_stored' WHEN r.metric_value IS NULL THEN 'not_recomputed'
            WHEN s.metric_value = r.metric_value THEN 'equal'
            WHEN isfinite(s.metric_value) AND isfinite(r.metric_value)
                 AND abs(s.metric_value - r.metric_value) <= 1e-9 * greatest(abs(s.metric_value), abs(r.metric_value)) THEN 'equal'
            ELSE 'differs' END AS verdict
FROM stored s FULL JOIN recomputed r USING (table_name, window_start, window_end, product_id, metric_name)
"""
