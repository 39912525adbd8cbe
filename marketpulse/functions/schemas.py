"""Declared schemas.  Nothing is ever inferred from the data."""

from pyspark.sql import types as T

# A topic record as Spark's Kafka source delivers it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Order payload fields in wire order, after the event_type tag.
ORDER_FIELDS = (
    ("schema_version", T.IntegerType()),
    ("event_id", T.StringType()),
    ("order_id", T.StringType()),
    ("user_id", T.StringType()),
    ("product_id", T.StringType()),
    ("amount", T.DoubleType()),
    ("region", T.StringType()),
    ("event_time", T.StringType()),
)

# Payment payload fields in wire order, after the event_type tag.
PAYMENT_FIELDS = (
    ("schema_version", T.IntegerType()),
    ("event_id", T.StringType()),
    ("payment_id", T.StringType()),
    ("order_id", T.StringType()),
    ("status", T.StringType()),
    ("amount", T.DoubleType()),
    ("event_time", T.StringType()),
)

ORDER_SCHEMA = T.StructType([T.StructField(n, t) for n, t in ORDER_FIELDS])
PAYMENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in PAYMENT_FIELDS])

# Fields that must be present, checked in this order; the first one missing names the reason.
ORDER_REQUIRED = ("event_id", "order_id", "user_id", "product_id", "amount", "region", "event_time")
PAYMENT_REQUIRED = ("event_id", "payment_id", "order_id", "status", "amount", "event_time")

# Payment statuses the pipeline accepts, exact text.
PAYMENT_STATUSES = ("succeeded", "failed")

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("source_topic", T.StringType()),
        T.StructField("raw_payload", T.StringType()),
        T.StructField("error_reason", T.StringType()),
    ]
)

MINUTE_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("metric_value", T.DoubleType()),
    ]
)
MINUTE_METRICS_KEY = ("window_start", "metric_name")

PRODUCT_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)
PRODUCT_METRICS_KEY = ("window_start", "window_end", "product_id")

API_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("instance", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("duration_s", T.DoubleType()),
    ]
)

OFFSET_SNAPSHOTS_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("consumer_group", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("committed_offset", T.LongType()),
    ]
)
