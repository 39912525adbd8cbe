import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from marketpulse.operators import ingest, publish
from marketpulse.plans import events, publishing


def _records(messages):
    return publish.as_topic_records(messages).select(
        "key", "value", "topic", F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
    )


ORDER_COLUMNS = (
    "event_id string, order_id string, user_id string, product_id string, amount double, region string, event_time timestamp"
)


def test_messages_carry_fields_in_order_and_leave_nulls_as_null(spark):
    """Two invented orders: one with microseconds, one with a missing region and text that needs escaping."""
    orders = spark.createDataFrame([
        ("evt-k2", "ord-k2", "usr-8", "prd-6", 7.5, "Århus", dt.datetime(2026, 2, 3, 4, 5, 6, 70)),
        ("evt-k3", "ord-k3", 'usr "q"', "prd-6", 120.0, None, dt.datetime(2026, 2, 3, 4, 5, 7)),
    ], ORDER_COLUMNS)
    first, second = sorted(publish.publish_messages(orders, None).collect(), key=lambda r: r.key)
    assert first.key == "ord-k2" and json.loads(first.value)["event_time"] == "2026-02-03T04:05:06.000070Z"
    assert [*json.loads(first.value)][:4] == ["event_type", "schema_version", "event_id", "order_id"]
    assert json.loads(second.value)["user_id"] == 'usr "q"' and json.loads(second.value).get("region") is None
    assert tuple(publish.publish_counts(publish.publish_messages(orders, None)).first()) == (2, 0)


def test_wire_time_keeps_microseconds_and_non_finite_amounts_are_bare(spark):
    payments = spark.createDataFrame(
        [("e1", "p1", "ord-1", "succeeded", float("nan"), dt.datetime(2026, 10, 1, 12, 0, 0, 123400)),
         ("e2", "p2", "ord-2", "failed", float("inf"), dt.datetime(2026, 10, 1, 12, 0, 1))],
        "event_id string, payment_id string, order_id string, status string, amount double, event_time timestamp",
    )
    rows = sorted(publish.publish_messages(None, payments).collect(), key=lambda r: r.key)
    assert '"amount":NaN' in rows[0].value and '"event_time":"2026-10-01T12:00:00.123400Z"' in rows[0].value
    assert '"amount":Infinity' in rows[1].value and '"event_time":"2026-10-01T12:00:01Z"' in rows[1].value
    parsed = json.loads(rows[0].value)
    assert math.isnan(parsed["amount"]) and parsed["status"] == "succeeded"


def test_unknown_event_type_fails_the_run(spark):
    bad = spark.createDataFrame([("refund", "ord-1", "{}")], "event_type string, key string, value string")
    with pytest.raises(Exception, match="unknown event type"):
        publish.route(bad).collect()


def test_publishing_round_trips_through_validation(spark, small_tables):
    messages = publishing.publish_events(spark, small_tables)
    records = _records(messages.where(F.col("topic") == "orders.v1"))
    back = ingest.valid_orders(ingest.checked_orders(records)).drop("partition", "offset", "broker_ts")
    original = events.dedup_orders(spark, small_tables).drop("partition", "offset", "broker_ts")
    assert ingest.rejected_events(ingest.checked_orders(records)).count() == 0
    cols = original.columns
    left = sorted(map(repr, (tuple(r) for r in back.select(*cols).collect())))
    right = sorted(map(repr, (tuple(r) for r in original.collect())))
    assert left == right


def test_publish_counts_match_deduplicated_events(spark, small_tables):
    row = publishing.publish_counts(spark, small_tables).collect()[0]
    assert row.orders == events.dedup_orders(spark, small_tables).count()
    assert row.payments == events.dedup_payments(spark, small_tables).count()


def test_publish_run_writes_one_folder_per_topic(spark, small_tables, tmp_path):
    counts = publishing.publish_run(spark, small_tables, folder=str(tmp_path / "topics")).collect()[0]
    written = spark.read.parquet(str(tmp_path / "topics"))
    assert written.where("topic = 'orders.v1'").count() == counts.orders
    assert dict(written.dtypes)["key"] == "binary"


def test_strict_publishing_refuses_a_zero_amount(spark):
    orders = spark.createDataFrame(
        [("evt-z", "ord-z", "usr-5", "prd-9", 0.0, "Porto", dt.datetime(2026, 4, 5, 6, 7))],
        "event_id string, order_id string, user_id string, product_id string, amount double, region string, event_time timestamp",
    )
    assert publish.publish_messages(orders, None).count() == 1
    with pytest.raises(Exception, match="amount must be positive"):
        publish.publish_messages(orders, None, strict=True).collect()
