import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketpulse.functions.event_time import ISO_EVENT_TIME, parse_event_time
from marketpulse.plans import events
from marketpulse.sources import tables
from tests import brute


def test_event_time_is_matched_against_its_shape_once(spark, capsys):
    spark.range(1).select(parse_event_time(F.col("id").cast("string")).alias("instant")).explain()
    assert capsys.readouterr().out.count(ISO_EVENT_TIME) == 1


def test_parse_runs_from_json_once(spark, small_tables):
    plan = events.valid_orders(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_validation_matches_row_by_row_rules(spark, table_dir):
    for read, check, payments in (
        (tables.order_messages, events.validate_order_messages, False),
        (tables.payment_messages, events.validate_payment_messages, True),
    ):
        raw = [r.asDict() for r in read(spark, table_dir).collect()]
        expected = sorted(((r["partition"], r["offset"], r["error_reason"] or "") for r in brute.checked_rows(raw, payments)))
        got = sorted(((r.partition, r.offset, r.error_reason or "") for r in check(spark, table_dir).collect()))
        assert got == expected


def test_parsed_fields_match_row_by_row_reading(spark, table_dir):
    raw = [r.asDict() for r in tables.order_messages(spark, table_dir).collect()]
    expected = []
    for r in raw:
        rec = brute.parse(r["value"], brute.ORDER_FIELDS)
        expected.append((r["partition"], r["offset"], *[rec[f] for f in brute.ORDER_FIELDS]))
    got = [tuple(r) for r in events.parse_order_messages(spark, table_dir).collect()]

    def norm(row):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)

    assert sorted(map(norm, got), key=repr) == sorted(map(norm, expected), key=repr)


def test_valid_and_rejected_partition_the_input(spark, table_dir):
    total = tables.order_messages(spark, table_dir).count()
    assert events.valid_orders(spark, table_dir).count() + events.rejected_orders(spark, table_dir).count() == total
    total_p = tables.payment_messages(spark, table_dir).count()
    assert events.union_rejects(spark, table_dir).count() == (
        total - events.valid_orders(spark, table_dir).count()
        + total_p - events.valid_payments(spark, table_dir).count()
    )


def test_decode_keeps_every_row_and_payload(spark, table_dir):
    decoded = events.decode_envelopes(spark, table_dir)
    orders = tables.order_messages(spark, table_dir)
    payments = tables.payment_messages(spark, table_dir)
    assert decoded.count() == orders.count() + payments.count()
    nulls = decoded.where(F.col("raw_payload").isNull()).count()
    assert nulls == orders.where(F.col("value").isNull()).count() + payments.where(F.col("value").isNull()).count()
