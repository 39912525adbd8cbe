"""Event-time window metrics and the long metric layout.

Windows are tumbling and epoch aligned, ``[start, start + length)``; a
window with no events produces no row.  Aggregates are partial first, so a
hot minute or a hot product is summed per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse import config

# What each set of metrics reads of an event, for the steps before to carry no more.
ORDER_MINUTE_COLUMNS = ("event_time", "amount")
PAYMENT_MINUTE_COLUMNS = ("event_time", "status")
PRODUCT_WINDOW_COLUMNS = ("event_time", "product_id", "amount")


def order_minute_metrics(orders: DataFrame, window: str = config.MINUTE_WINDOW) -> DataFrame:
    """Per minute: number of orders and the sum of their amount (paid or not)."""
    return (
        orders.groupBy(F.window("event_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"))
        .select(F.col("w.start").alias("window_start"), "orders", "revenue")
    )


def payment_minute_metrics(payments: DataFrame, window: str = config.MINUTE_WINDOW) -> DataFrame:
    """Per minute: number of payments and the percentage that succeeded.

    The rate divides first and multiplies by 100 after, as the serving table
    has always stored it.
    """
    return (
        payments.groupBy(F.window("event_time", window).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if(F.col("status") == "succeeded").alias("_succeeded"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            "payments",
            (F.col("_succeeded") / F.col("payments") * F.lit(100.0)).alias("payment_success_rate"),
        )
    )


def product_window_metrics(orders: DataFrame, window: str = config.PRODUCT_WINDOW) -> DataFrame:
    """Per window and product: number of orders and revenue."""
    return (
        orders.groupBy(F.window("event_time", window).alias("w"), "product_id")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("revenue"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "product_id",
            "order_count",
            "revenue",
        )
    )


def unpivot_metrics(wide: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    """Wide per-minute rows to ``(window_start, metric_name, metric_value)``.

    Only the named metrics present in ``wide`` are kept, and a null value
    gives no row.
    """
    present = [m for m in metrics if m in wide.columns]
    long = wide.select(
        "window_start",
        *[F.col(m).cast("double").alias(m) for m in present],
    ).unpivot("window_start", present, "metric_name", "metric_value")
    return long.where(F.col("metric_value").isNotNull())


def long_minute_metrics(order_minutes: DataFrame | None, payment_minutes: DataFrame | None) -> DataFrame:
    """Both wide metric sets in the long layout of the minute_metrics table."""
    parts = []
    if order_minutes is not None:
        parts.append(unpivot_metrics(order_minutes, config.ORDER_METRICS))
    if payment_minutes is not None:
        parts.append(unpivot_metrics(payment_minutes, config.PAYMENT_METRICS))
    result = parts[0]
    for more in parts[1:]:
        result = result.unionByName(more)
    return result
