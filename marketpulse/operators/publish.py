"""Events to versioned JSON messages, routed to their topic and keyed by order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse import config
from marketpulse.functions import rules as R
from marketpulse.functions.event_time import format_event_time
from marketpulse.functions.json_codec import bare_non_finite, json_object

SCHEMA_VERSION = 1

ORDER_WIRE_FIELDS = ("event_id", "order_id", "user_id", "product_id", "amount", "region", "event_time")
PAYMENT_WIRE_FIELDS = ("event_id", "payment_id", "order_id", "status", "amount", "event_time")


def _wire_value(events: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """``event_type`` and ``schema_version`` first, then the type's fields;
    event_time as UTC text ending in Z; non-finite amounts as bare tokens."""
    columns = [F.col("event_type"), F.lit(SCHEMA_VERSION).alias("schema_version")]
    for name in fields:
        if name == "event_time":
            columns.append(format_event_time(F.col("event_time")).alias("event_time"))
        else:
            columns.append(F.col(name))
    return events.select(
        "event_type",
        F.col("order_id").alias("key"),
        bare_non_finite(json_object(*columns), "amount").alias("value"),
    )


def route(encoded: DataFrame, orders_topic: str = config.ORDERS_TOPIC, payments_topic: str = config.PAYMENTS_TOPIC) -> DataFrame:
    """Pick each message's topic by its event type; any other type fails the run."""
    topic = (
        F.when(F.col("event_type") == "order", F.lit(orders_topic))
        .when(F.col("event_type") == "payment", F.lit(payments_topic))
        .otherwise(F.raise_error(F.concat(F.lit("unknown event type: "), F.coalesce(F.col("event_type"), F.lit("null")))))
    )
    return encoded.select(topic.alias("topic"), "key", "value")


def enforce_write_contract(events: DataFrame, with_status: bool) -> DataFrame:
    """Fail the run on the first event the producer's contract refuses
    (empty event id, amount not above zero, status outside the two
    accepted); rows that pass are unchanged.

    Typed events carry an instant, so the zone rule always holds here; it
    applies to event-time text, which ``contract_violations`` checks.
    """
    checks = [rule for rule in R.write_contract_rules(with_status) if rule[1] != R.EVENT_TIME_NOT_ZONED]
    violation = R.first_failure(checks)
    guard = F.when(violation.isNotNull(), F.raise_error(F.concat(F.lit("refused event: "), violation)))
    return events.select("*", guard.alias("_guard")).where(F.col("_guard").isNull()).drop("_guard")


def encode_orders(orders: DataFrame) -> DataFrame:
    return _wire_value(orders.withColumn("event_type", F.lit("order")), ORDER_WIRE_FIELDS)


def encode_payments(payments: DataFrame) -> DataFrame:
    return _wire_value(payments.withColumn("event_type", F.lit("payment")), PAYMENT_WIRE_FIELDS)


def publish_messages(orders: DataFrame | None, payments: DataFrame | None, strict: bool = False) -> DataFrame:
    """``topic, key, value`` text for every order and payment event.

    ``strict=True`` fails the run on an event the write-side contract refuses.
    """
    parts = []
    if orders is not None:
        parts.append(encode_orders(enforce_write_contract(orders, False) if strict else orders))
    if payments is not None:
        parts.append(encode_payments(enforce_write_contract(payments, True) if strict else payments))
    encoded = parts[0]
    for more in parts[1:]:
        encoded = encoded.unionByName(more)
    return route(encoded)


def publish_counts(messages: DataFrame, orders_topic: str = config.ORDERS_TOPIC, payments_topic: str = config.PAYMENTS_TOPIC) -> DataFrame:
    """One row: messages sent to each topic, 0 when none (a global aggregate
    returns its row on empty input)."""
    return messages.agg(
        F.count_if(F.col("topic") == orders_topic).alias("orders"),
        F.count_if(F.col("topic") == payments_topic).alias("payments"),
    )


def as_topic_records(messages: DataFrame) -> DataFrame:
    """Messages as topic records: key and value as UTF-8 bytes."""
    return messages.select(
        "topic",
        F.encode(F.col("key"), "UTF-8").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
    )
