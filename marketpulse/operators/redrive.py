"""Rejected messages read again under newer rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse import config
from marketpulse.functions import rules as R
from marketpulse.functions.schemas import ORDER_SCHEMA, PAYMENT_SCHEMA
from marketpulse.operators import ingest

UNKNOWN_TYPE = "unknown event_type"
POSITION = ("broker_ts", "source_topic", "partition", "offset")

_FIELDS = {f.name: f for f in (T.StructField("event_type", T.StringType()), *ORDER_SCHEMA, *PAYMENT_SCHEMA)}


def reread(rejected: DataFrame, versions: Sequence[int]) -> DataFrame:
    """Rejected messages (log position and raw_payload) with their fields, ``topic`` and new ``error_reason``.

    The payload's event_type decides which rules apply and which topic the
    event belongs to, wherever the message was sent.
    """
    parsed = ingest.with_event_instant(ingest.parse_payload(rejected, T.StructType(list(_FIELDS.values())), (*POSITION, "raw_payload")))
    instant, kind = F.col("event_instant"), F.col("event_type")
    order, payment = (R.first_failure(rules(instant, versions=versions)) for rules in (R.order_rules, R.payment_rules))
    reason = F.when(kind == "order", order).when(kind == "payment", payment).otherwise(UNKNOWN_TYPE)
    topic = F.when(kind == "order", config.ORDERS_TOPIC).when(kind == "payment", config.PAYMENTS_TOPIC)
    return parsed.select("*", topic.alias("topic"), reason.alias("error_reason"))


def uncounted_events(valid: DataFrame, counted: DataFrame) -> DataFrame:
    """One event per topic and event_id of ``valid`` that ``counted`` (topic, event_id) lacks: the copy delivered first.

    Recovered events are few beside those counted, so the counted ids are
    first cut down to the ids in question.
    """
    keys = ["topic", "event_id"]
    known = counted.select(*keys).join(valid.select(*keys).distinct(), keys, "left_semi")
    rest = [c for c in valid.columns if c not in (*keys, *POSITION)]
    first = F.min(F.struct(*POSITION, *rest)).alias("first")
    return valid.join(known, keys, "left_anti").groupBy(*keys).agg(first).select(*keys, "first.*")
