"""From topic records to parsed, validated events and rejects.

The same functions run on batch tables and on streams: a topic record has the
envelope columns ``key, value, topic, partition, offset, timestamp``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.functions import rules as R
from marketpulse.functions.event_time import parse_event_time
from marketpulse.functions.schemas import ORDER_SCHEMA, PAYMENT_SCHEMA

_POSITION = ("partition", "offset")


def decode_envelopes(records: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Source topic and UTF-8 payload text of each record, with its log
    position and any ``extra`` record columns.

    Nothing is trimmed or dropped: one output row per input row.
    """
    return records.select(
        F.col("topic").alias("source_topic"),
        "partition",
        "offset",
        F.col("timestamp").alias("broker_ts"),
        F.col("value").cast("string").alias("raw_payload"),
        *extra,
    )


def _once(value: Column, name: str) -> Column:
    """Compute a value once per row: behind a generator the optimizer cannot
    copy it into each place of use."""
    return F.explode(F.array(value)).alias(name)


def _text(name: str) -> Column:
    """A JSON string or number of ``_found`` as its text; true, false, objects and arrays are null.

    A variant holds fractions, exponents and very long numbers by value, so their text is taken from the payload: of the
    members with this name, the last with the same value.
    """
    value = F.col(f"_found.{name}")
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    member = rf'"{name}"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)'
    number = F.try_variant_get(value, "$", "double")
    spelled = F.filter(F.regexp_extract_all("_payload", F.lit(member), F.lit(1)), lambda n: n.try_cast("double") == number)
    spelled = F.coalesce(F.try_element_at(spelled, F.lit(-1)), text)
    plain = (kind == "STRING") | ((kind == "BIGINT") & (text != "0"))
    return F.when(plain, text).when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), spelled)


def parse_payload(decoded: DataFrame, schema: T.StructType, keep: Sequence[str]) -> DataFrame:
    """Read ``raw_payload`` leniently against ``schema``: unknown fields are
    ignored, a field of the wrong type is null, and a payload that is null,
    malformed or not a JSON object gives null in every field.

    The JSON reader stops after the first complete value, so the payload is
    read as the first of two array elements. The second holds the payload's
    own hash, which no payload can contain: text after the object, a second
    object or brackets that close the array early leave it out of place, and
    the payload counts as malformed.
    """
    read = [T.StructField(f.name, T.VariantType() if f.dataType == T.StringType() else f.dataType) for f in schema.fields]
    framed = T.ArrayType(T.StructType([*read, T.StructField("_end", T.LongType())]))
    end = F.xxhash64("raw_payload")
    text = F.concat(F.lit("["), F.col("raw_payload"), F.lit(',{"_end":'), end.cast("string"), F.lit("}]"))
    parsed = decoded.select(*keep, F.col("raw_payload").alias("_payload"), _once(F.from_json(text, framed, {"allowSingleQuotes": "false"}), "_read"))
    whole = F.when((F.size("_read") == 2) & (F.get("_read", F.lit(1))["_end"] == F.xxhash64("_payload")), F.get("_read", F.lit(0)))
    parsed = parsed.select(*keep, "_payload", whole.alias("_found"))
    fields = [(_text(f.name) if f.dataType == T.StringType() else F.col(f"_found.{f.name}")).alias(f.name) for f in schema.fields]
    return parsed.select(*keep, _once(F.struct(*fields), "_event")).select(*keep, "_event.*")


def validate(parsed: DataFrame, rules: Sequence[R.Rule]) -> DataFrame:
    """Add ``error_reason``: the first failing rule's reason, or null."""
    return parsed.withColumn("error_reason", R.first_failure(rules))


def with_event_instant(parsed: DataFrame) -> DataFrame:
    """Add ``event_instant``, the instant the event_time text names (null
    when refused).

    It too is computed inside a generator: validation filters on it and the
    valid rows carry it, and a filter pushed below a plain projection would
    otherwise repeat the parse for each use.
    """
    instant = F.explode(F.array(parse_event_time(F.col("event_time")))).alias("event_instant")
    return parsed.select("*", instant)


def _checked(records: DataFrame, schema: T.StructType, rules, extra: Sequence[str], finite_amounts: bool) -> DataFrame:
    keep = ("source_topic", "partition", "offset", "broker_ts", "raw_payload", *extra)
    parsed = with_event_instant(parse_payload(decode_envelopes(records, extra), schema, keep))
    return validate(parsed, rules(F.col("event_instant"), finite_amounts))


def checked_orders(records: DataFrame, extra: Sequence[str] = (), finite_amounts: bool = False) -> DataFrame:
    """Order records parsed and validated: position, payload, fields,
    event instant and reason.  ``extra`` record columns are carried along;
    ``finite_amounts`` also rejects NaN and infinite amounts."""
    return _checked(records, ORDER_SCHEMA, R.order_rules, extra, finite_amounts)


def checked_payments(records: DataFrame, extra: Sequence[str] = (), finite_amounts: bool = False) -> DataFrame:
    """Payment records parsed and validated: position, payload, fields,
    event instant and reason.  ``extra`` record columns are carried along;
    ``finite_amounts`` also rejects NaN and infinite amounts."""
    return _checked(records, PAYMENT_SCHEMA, R.payment_rules, extra, finite_amounts)


def valid_events(checked: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows with no reason, as typed events whose event_time is an instant."""
    fields = [n for n in schema.fieldNames() if n != "schema_version"]
    columns: list[Column] = [F.col(c) for c in ("partition", "offset", "broker_ts")]
    for name in fields:
        if name == "event_time":
            columns.append(F.col("event_instant").alias("event_time"))
        else:
            columns.append(F.col(name))
    return checked.where(F.col("error_reason").isNull()).select(*columns)


def valid_orders(checked: DataFrame) -> DataFrame:
    return valid_events(checked, ORDER_SCHEMA)


def valid_payments(checked: DataFrame) -> DataFrame:
    return valid_events(checked, PAYMENT_SCHEMA)


def rejected_events(checked: DataFrame) -> DataFrame:
    """Rows with a reason: source topic, untouched payload text, reason."""
    return checked.where(F.col("error_reason").isNotNull()).select(
        "source_topic", "raw_payload", "error_reason"
    )


def union_rejects(*rejects: DataFrame) -> DataFrame:
    """Bag union of reject sets; every copy stays."""
    result = rejects[0]
    for more in rejects[1:]:
        result = result.unionByName(more)
    return result
