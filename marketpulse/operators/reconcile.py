"""Payments checked against the orders they pay for.

A payment names its order by ``order_id``.  Payments can arrive for orders
the order topic never carried, and a payment's amount can differ from the
order's; both need follow-up before revenue and payment figures agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_NOT_FOUND = "order not found"
AMOUNT_DIFFERS = "amount differs"


def first_order_amounts(orders: DataFrame) -> DataFrame:
    """One row per order id: the amount of its first delivered order event.

    Reducing the order side to one row per id first keeps the join from
    multiplying payments, and is a partial aggregate, so an order id carried
    by many events is combined in each task before the shuffle.
    """
    first = F.min(F.struct("broker_ts", "partition", "offset", "amount")).alias("_first")
    return orders.groupBy("order_id").agg(first).select("order_id", F.col("_first.amount").alias("order_amount"))


def reconcile_payments(orders: DataFrame, payments: DataFrame, tolerance: float = 0.005, splits: int = 8) -> DataFrame:
    """Payments whose order never arrived or whose amount differs from it.

    Both sides are large, so this is a shuffle join on ``order_id``.  An order
    id can have very many payments: they are dealt over ``splits`` parts, and
    the order's one small row is repeated for each part.  Amounts equal within ``tolerance`` (half a cent) match,
    as do equal non-finite amounts.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(splits - 1))).alias("_part")
    known = first_order_amounts(orders).select("*", F.lit(True).alias("_found"), parts)
    dealt = payments.withColumn("_part", F.pmod(F.xxhash64("event_id"), F.lit(splits)).cast("int"))
    joined = dealt.join(known, ["order_id", "_part"], "left")
    same = (F.col("amount") == F.col("order_amount")) | (F.abs(F.col("amount") - F.col("order_amount")) <= tolerance)
    issue = (
        F.when(F.col("_found").isNull(), F.lit(ORDER_NOT_FOUND))
        .when(~same, F.lit(AMOUNT_DIFFERS))
    )
    return joined.select(
        "event_id", "payment_id", "order_id", "status", "amount", "order_amount", issue.alias("issue")
    ).where(F.col("issue").isNotNull())


def orphan_payment_minutes(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per event-time minute: payments whose order never arrived and their
    total amount, so the reconciliation backlog can be followed over time.

    Only order ids are needed from the order side, reduced to distinct ids
    before the anti join, and payments are first added up per order and
    minute, so an order with very many payments is a few rows in the join.
    """
    known = orders.select("order_id").distinct()
    totals = payments.groupBy("order_id", F.window("event_time", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount")
    )
    return (
        totals.join(known, "order_id", "left_anti")
        .groupBy("w")
        .agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount"))
        .select(F.col("w.start").alias("window_start"), "payments", "amount")
    )
