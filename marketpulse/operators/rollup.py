"""Sales by period, region and product, with every subtotal."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("region", "product_id")


def sales_rollup(orders: DataFrame) -> DataFrame:
    """Orders, revenue and distinct buyers per hour and per day, by region and product and over all of either ('').

    Orders are first added up per buyer, hour, region and product, and only these sums take part in the subtotals. A
    buyer is then one row of each total, so counting buyers needs no set of ids, however many of them a total has.
    """
    hour = F.date_format("event_time", "yyyy-MM-dd'T'HH").alias("hour")
    bought = orders.groupBy(hour, *DIMENSIONS, "user_id").agg(F.count("*").alias("orders"), F.sum("amount").alias("revenue"))
    periods = F.explode(F.array("hour", F.split_part("hour", F.lit("T"), F.lit(1)))).alias("period")
    levels = [["period", *kept, "user_id"] for n in range(len(DIMENSIONS) + 1) for kept in combinations(DIMENSIONS, n)]
    sums = F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    buyers = bought.select(periods, *DIMENSIONS, "user_id", "orders", "revenue").groupingSets(
        [[F.col(c) for c in level] for level in levels], *(F.col(c) for c in ("period", *DIMENSIONS, "user_id"))
    ).agg(*sums)
    named = buyers.select("period", *(F.coalesce(c, F.lit("")).alias(c) for c in DIMENSIONS), "orders", "revenue")
    return named.groupBy("period", *DIMENSIONS).agg(*sums, F.count("*").alias("buyers"))
