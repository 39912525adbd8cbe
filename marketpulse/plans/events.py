"""Batch jobs from the stored topic logs to events, rejects and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpulse.functions.schemas import (
    ORDER_FIELDS,
    ORDER_REQUIRED,
    ORDER_SCHEMA,
    PAYMENT_FIELDS,
    PAYMENT_REQUIRED,
    PAYMENT_SCHEMA,
)
from marketpulse.operators import dedup, ingest, metrics, quality, reconcile
from marketpulse.session import parse_partitions, pin_utc
from marketpulse.sources import tables

ORDER_EVENT_COLUMNS = ("order_id", "user_id", "product_id", "amount", "region", "event_time")
PAYMENT_EVENT_COLUMNS = ("payment_id", "order_id", "status", "amount", "event_time")


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.order_messages(pin_utc(spark), tables_dir, parse_partitions(spark))


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.payment_messages(pin_utc(spark), tables_dir, parse_partitions(spark))


def checked_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order record parsed and validated, with its rejection reason."""
    return ingest.checked_orders(_orders(spark, tables_dir))


def checked_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment record parsed and validated, with its rejection reason."""
    return ingest.checked_payments(_payments(spark, tables_dir))


def decode_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of both topics as source topic, log position and payload text."""
    pin_utc(spark)
    return ingest.decode_envelopes(tables.order_messages(spark, tables_dir)).unionByName(
        ingest.decode_envelopes(tables.payment_messages(spark, tables_dir))
    )


def parse_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order record's payload read leniently into typed order fields."""
    decoded = ingest.decode_envelopes(_orders(spark, tables_dir))
    return ingest.parse_payload(decoded, ORDER_SCHEMA, ("partition", "offset"))


def parse_payment_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment record's payload read leniently into typed payment fields."""
    decoded = ingest.decode_envelopes(_payments(spark, tables_dir))
    return ingest.parse_payload(decoded, PAYMENT_SCHEMA, ("partition", "offset"))


def validate_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order record's first failing rule, or null when valid."""
    return checked_orders(spark, tables_dir).select("partition", "offset", "error_reason")


def validate_payment_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment record's first failing rule, or null when valid."""
    return checked_payments(spark, tables_dir).select("partition", "offset", "error_reason")


def valid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records that pass validation, as typed events; repeats stay."""
    return ingest.valid_orders(checked_orders(spark, tables_dir))


def valid_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment records that pass validation, as typed events; repeats stay."""
    return ingest.valid_payments(checked_payments(spark, tables_dir))


def rejected_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records that fail validation, payload untouched, with the reason."""
    return ingest.rejected_events(checked_orders(spark, tables_dir))


def rejected_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment records that fail validation, payload untouched, with the reason."""
    return ingest.rejected_events(checked_payments(spark, tables_dir))


def union_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dead-letter set: every reject of both topics, every copy."""
    return ingest.union_rejects(rejected_orders(spark, tables_dir), rejected_payments(spark, tables_dir))


def dedup_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One order per event id: the first delivered valid copy."""
    first = dedup.first_delivered(valid_orders(spark, tables_dir))
    return first.select("event_id", "partition", "offset", "broker_ts", *ORDER_EVENT_COLUMNS)


def dedup_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One payment per event id: the first delivered valid copy."""
    first = dedup.first_delivered(valid_payments(spark, tables_dir))
    return first.select("event_id", "partition", "offset", "broker_ts", *PAYMENT_EVENT_COLUMNS)


def order_minute_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per event-time minute."""
    first = dedup.first_delivered(valid_orders(spark, tables_dir), columns=metrics.ORDER_MINUTE_COLUMNS)
    return metrics.order_minute_metrics(first)


def payment_minute_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments and success percentage per event-time minute."""
    first = dedup.first_delivered(valid_payments(spark, tables_dir), columns=metrics.PAYMENT_MINUTE_COLUMNS)
    return metrics.payment_minute_metrics(first)


def product_five_minute_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per product and five-minute window."""
    first = dedup.first_delivered(valid_orders(spark, tables_dir), columns=metrics.PRODUCT_WINDOW_COLUMNS)
    return metrics.product_window_metrics(first)


def unpivot_minute_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute order and payment metrics in the long serving layout."""
    return metrics.long_minute_metrics(
        order_minute_metrics(spark, tables_dir), payment_minute_metrics(spark, tables_dir)
    )


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-lettered messages per source topic and reason."""
    return quality.reject_reason_counts(union_rejects(spark, tables_dir))


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: rejected, duplicate and distinct valid messages."""
    both = checked_orders(spark, tables_dir).select("source_topic", "event_id", "error_reason").unionByName(
        checked_payments(spark, tables_dir).select("source_topic", "event_id", "error_reason")
    )
    return quality.ingest_quality_report(both)


def topic_partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset and broker time ranges as stored."""
    pin_utc(spark)
    records = tables.order_messages(spark, tables_dir).unionByName(
        tables.payment_messages(spark, tables_dir)
    )
    return quality.topic_partition_offsets(records)


def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated payments whose order never arrived or whose amount
    differs from the first delivered order's amount."""
    return reconcile.reconcile_payments(dedup_orders(spark, tables_dir), dedup_payments(spark, tables_dir))


def orphan_payment_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute, deduplicated payments whose order never arrived, and their amount."""
    return reconcile.orphan_payment_minutes(dedup_orders(spark, tables_dir), dedup_payments(spark, tables_dir))


def check_event_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events the producer's write-side contract would refuse."""
    return quality.contract_violations(checked_orders(spark, tables_dir), with_status=False).unionByName(
        quality.contract_violations(checked_payments(spark, tables_dir), with_status=True)
    )


# Reference SQL (DuckDB) over the stored tables, used to check the jobs above.
# A payload is read only when it is a JSON object; text fields take JSON
# numbers and other values as their JSON text; schema_version takes integers
# only and amount numbers only (plus Spark's NaN and infinity strings).
_ISO_SQL = r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?"


def _text_field(name: str) -> str:
    path = f"'$.{name}'"
    return (
        f"CASE WHEN json_type(j, {path}) = 'VARCHAR' THEN json_extract_string(j, {path}) "
        f"WHEN json_type(j, {path}) IS NULL OR json_type(j, {path}) = 'NULL' THEN NULL "
        f"ELSE CAST(json_extract(j, {path}) AS VARCHAR) END AS {name}"
    )


def _field_sql(name: str) -> str:
    if name == "schema_version":
        return (
            "CASE WHEN json_type(j, '$.schema_version') IN ('BIGINT', 'UBIGINT') "
            "THEN TRY_CAST(json_extract(j, '$.schema_version') AS INTEGER) END AS schema_version"
        )
    if name == "amount":
        return (
            "CASE WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            "THEN CAST(json_extract(j, '$.amount') AS DOUBLE) "
            "WHEN json_extract_string(j, '$.amount') IN ('NaN', '+NaN', '-NaN') AND json_type(j, '$.amount') = 'VARCHAR' "
            "THEN 'NaN'::DOUBLE "
            "WHEN json_extract_string(j, '$.amount') IN ('Infinity', '+Infinity', 'INF', '+INF') AND json_type(j, '$.amount') = 'VARCHAR' "
            "THEN 'Infinity'::DOUBLE "
            "WHEN json_extract_string(j, '$.amount') IN ('-Infinity', '-INF') AND json_type(j, '$.amount') = 'VARCHAR' "
            "THEN '-Infinity'::DOUBLE END AS amount"
        )
    return _text_field(name)


def _instant_sql(text: str) -> str:
    parts = [f"regexp_extract({text}, '^{_ISO_SQL}$', {g})" for g in (1, 2, 3, 4)]
    canonical = (
        f"{parts[0]} || ' ' || CASE WHEN {parts[1]} = '' THEN '00:00:00' ELSE {parts[1]} END || '.' || "
        f"rpad({parts[2]}, 6, '0') || CASE WHEN {parts[3]} IN ('', 'Z') THEN '+00:00' ELSE {parts[3]} END"
    )
    return f"CASE WHEN regexp_full_match({text}, '{_ISO_SQL}') THEN TRY_CAST({canonical} AS TIMESTAMPTZ) END"


def _checked_sql(table: str, fields, required, payments: bool) -> str:
    rules = ["WHEN schema_version IS DISTINCT FROM 1 THEN 'unsupported schema version'"]
    for name in required:
        empty = f"{name} = 0" if name == "amount" else f"{name} = ''"
        rules.append(f"WHEN {name} IS NULL OR {empty} THEN 'missing {name}'")
    rules.append("WHEN amount < 0 THEN 'amount must be positive'")
    rules.append(f"WHEN ({_instant_sql('event_time')}) IS NULL THEN 'invalid event_time'")
    if payments:
        rules.append("WHEN status NOT IN ('succeeded', 'failed') THEN 'invalid payment status'")
    names = [n for n, _ in fields]
    return f"""(
    WITH src AS (
        SELECT topic AS source_topic, partition, "offset", timestamp AS broker_ts, decode(value) AS raw_payload
        FROM {table}
    ),
    obj AS (
        SELECT *, CASE WHEN raw_payload IS NOT NULL AND json_valid(raw_payload)
                        AND json_type(raw_payload) = 'OBJECT' THEN raw_payload END AS j
        FROM src
    ),
    parsed AS (SELECT source_topic, partition, "offset", broker_ts, raw_payload, {", ".join(_field_sql(n) for n in names)} FROM obj)
    SELECT *, CASE {" ".join(rules)} ELSE NULL END AS error_reason,
           {_instant_sql('event_time')} AS event_instant
    FROM parsed
)"""


CHECKED_ORDERS_RELATION = _checked_sql("order_messages", ORDER_FIELDS, ORDER_REQUIRED, payments=False)
CHECKED_PAYMENTS_RELATION = _checked_sql("payment_messages", PAYMENT_FIELDS, PAYMENT_REQUIRED, payments=True)

VALID_ORDERS_RELATION = f"""(SELECT partition, "offset", broker_ts, event_id, order_id, user_id, product_id, amount, region,
       event_instant AS event_time FROM {CHECKED_ORDERS_RELATION} WHERE error_reason IS NULL)"""
VALID_PAYMENTS_RELATION = f"""(SELECT partition, "offset", broker_ts, event_id, payment_id, order_id, status, amount,
       event_instant AS event_time FROM {CHECKED_PAYMENTS_RELATION} WHERE error_reason IS NULL)"""
_REJECTS = f"""(SELECT source_topic, raw_payload, error_reason FROM {CHECKED_ORDERS_RELATION} WHERE error_reason IS NOT NULL
    UNION ALL
    SELECT source_topic, raw_payload, error_reason FROM {CHECKED_PAYMENTS_RELATION} WHERE error_reason IS NOT NULL)"""


def _first_delivered(valid: str) -> str:
    return f"""(SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY broker_ts, partition, "offset") AS rn FROM {valid}
    ) WHERE rn = 1)"""


_DEDUP_ORDERS = _first_delivered(VALID_ORDERS_RELATION)
_DEDUP_PAYMENTS = _first_delivered(VALID_PAYMENTS_RELATION)

DECODE_ENVELOPES_SQL = """
SELECT topic AS source_topic, partition, "offset", timestamp AS broker_ts, decode(value) AS raw_payload FROM order_messages
UNION ALL
SELECT topic AS source_topic, partition, "offset", timestamp AS broker_ts, decode(value) AS raw_payload FROM payment_messages
"""
PARSE_ORDER_MESSAGES_SQL = f"""SELECT partition, "offset", {", ".join(n for n, _ in ORDER_FIELDS)} FROM {CHECKED_ORDERS_RELATION}"""
PARSE_PAYMENT_MESSAGES_SQL = f"""SELECT partition, "offset", {", ".join(n for n, _ in PAYMENT_FIELDS)} FROM {CHECKED_PAYMENTS_RELATION}"""
VALIDATE_ORDER_MESSAGES_SQL = f"""SELECT partition, "offset", error_reason FROM {CHECKED_ORDERS_RELATION}"""
VALIDATE_PAYMENT_MESSAGES_SQL = f"""SELECT partition, "offset", error_reason FROM {CHECKED_PAYMENTS_RELATION}"""
VALID_ORDERS_SQL = f"SELECT * FROM {VALID_ORDERS_RELATION}"
VALID_PAYMENTS_SQL = f"SELECT * FROM {VALID_PAYMENTS_RELATION}"
REJECTED_ORDERS_SQL = f"""SELECT source_topic, raw_payload, error_reason FROM {CHECKED_ORDERS_RELATION} WHERE error_reason IS NOT NULL"""
REJECTED_PAYMENTS_SQL = f"""SELECT source_topic, raw_payload, error_reason FROM {CHECKED_PAYMENTS_RELATION} WHERE error_reason IS NOT NULL"""
UNION_REJECTS_SQL = f"SELECT * FROM {_REJECTS}"
DEDUP_ORDERS_SQL = f"""SELECT event_id, partition, "offset", broker_ts, order_id, user_id, product_id, amount, region, event_time
FROM {_DEDUP_ORDERS}"""
DEDUP_PAYMENTS_SQL = f"""SELECT event_id, partition, "offset", broker_ts, payment_id, order_id, status, amount, event_time
FROM {_DEDUP_PAYMENTS}"""
ORDER_MINUTE_METRICS_SQL = f"""SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, count(*) AS orders,
       sum(amount) AS revenue FROM {_DEDUP_ORDERS} GROUP BY 1"""
PAYMENT_MINUTE_METRICS_SQL = f"""SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, count(*) AS payments,
       count_if(status = 'succeeded') / count(*) * 100.0 AS payment_success_rate FROM {_DEDUP_PAYMENTS} GROUP BY 1"""
PRODUCT_FIVE_MINUTE_METRICS_SQL = f"""SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end, product_id,
       count(*) AS order_count, sum(amount) AS revenue FROM {_DEDUP_ORDERS} GROUP BY 1, 2, 3"""
UNPIVOT_MINUTE_METRICS_SQL = f"""
SELECT window_start, 'orders' AS metric_name, CAST(orders AS DOUBLE) AS metric_value FROM ({ORDER_MINUTE_METRICS_SQL})
UNION ALL SELECT window_start, 'revenue', revenue FROM ({ORDER_MINUTE_METRICS_SQL}) WHERE revenue IS NOT NULL
UNION ALL SELECT window_start, 'payments', CAST(payments AS DOUBLE) FROM ({PAYMENT_MINUTE_METRICS_SQL})
UNION ALL SELECT window_start, 'payment_success_rate', payment_success_rate FROM ({PAYMENT_MINUTE_METRICS_SQL})
"""
REJECT_REASON_COUNTS_SQL = f"""SELECT source_topic, error_reason, count(*) AS rejects FROM {_REJECTS} GROUP BY 1, 2"""
INGEST_QUALITY_REPORT_SQL = f"""
WITH checked AS (
    SELECT source_topic, event_id, error_reason FROM {CHECKED_ORDERS_RELATION}
    UNION ALL SELECT source_topic, event_id, error_reason FROM {CHECKED_PAYMENTS_RELATION}
)
SELECT source_topic AS topic, count(*) AS messages, count_if(error_reason IS NOT NULL) AS rejected,
       count_if(error_reason IS NULL) AS valid,
       count(DISTINCT CASE WHEN error_reason IS NULL THEN event_id END) AS events,
       count_if(error_reason IS NULL) - count(DISTINCT CASE WHEN error_reason IS NULL THEN event_id END) AS duplicates
FROM checked GROUP BY source_topic
"""
TOPIC_PARTITION_OFFSETS_SQL = """
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS messages, min(timestamp) AS first_broker_ts, max(timestamp) AS last_broker_ts
FROM (SELECT * FROM order_messages UNION ALL SELECT * FROM payment_messages)
GROUP BY topic, partition
"""
PAYMENT_RECONCILIATION_SQL = f"""
WITH first_orders AS (
    SELECT order_id, amount AS order_amount FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY broker_ts, partition, "offset", amount) AS rn
        FROM {_DEDUP_ORDERS}
    ) WHERE rn = 1
),
checked AS (
    SELECT p.event_id, p.payment_id, p.order_id, p.status, p.amount, o.order_amount,
           CASE WHEN o.order_id IS NULL THEN 'order not found'
                WHEN NOT (p.amount = o.order_amount OR abs(p.amount - o.order_amount) <= 0.005) THEN 'amount differs'
           END AS issue
    FROM {_DEDUP_PAYMENTS} p LEFT JOIN first_orders o ON p.order_id = o.order_id
)
SELECT * FROM checked WHERE issue IS NOT NULL
"""
ORPHAN_PAYMENT_MINUTES_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, p.event_time) AS window_start, count(*) AS payments, sum(p.amount) AS amount
FROM {_DEDUP_PAYMENTS} p
WHERE NOT EXISTS (SELECT 1 FROM {_DEDUP_ORDERS} o WHERE o.order_id = p.order_id)
GROUP BY 1
"""
_ZONED_SQL = r"regexp_matches(event_time, '(Z|[+-]\d{2}:\d{2})$')"
CHECK_EVENT_CONTRACT_SQL = f"""
SELECT source_topic, partition, "offset",
       CASE WHEN event_id = '' THEN 'event_id is required'
            WHEN amount <= 0 THEN 'amount must be positive'
            WHEN NOT {_ZONED_SQL} THEN 'event_time must be timezone-aware' END AS violation
FROM {CHECKED_ORDERS_RELATION} WHERE error_reason IS NULL
  AND (event_id = '' OR amount <= 0 OR NOT {_ZONED_SQL})
UNION ALL
SELECT source_topic, partition, "offset",
       CASE WHEN event_id = '' THEN 'event_id is required'
            WHEN amount <= 0 THEN 'amount must be positive'
            WHEN NOT {_ZONED_SQL} THEN 'event_time must be timezone-aware'
            WHEN status NOT IN ('succeeded', 'failed') THEN 'status must be succeeded or failed' END AS violation
FROM {CHECKED_PAYMENTS_RELATION} WHERE error_reason IS NULL
  AND (event_id = '' OR amount <= 0 OR NOT {_ZONED_SQL} OR status NOT IN ('succeeded', 'failed'))
"""
