"""Dashboard reads over the stored serving tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpulse import config
from marketpulse.operators import serving
from marketpulse.session import pin_utc
from marketpulse.sources import tables


def latest_metric_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored value of each served metric, independently per metric."""
    stored = tables.minute_metrics(pin_utc(spark), tables_dir)
    return serving.latest_metric_values(stored).select("metric_name", "window_start", "metric_value")


def latest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard summary row: newest orders, revenue, success rate, 0.0 when absent."""
    return serving.summary(tables.minute_metrics(pin_utc(spark), tables_dir))


def latest_product_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product rows of the latest stored five-minute window."""
    return serving.latest_product_window(tables.product_window_metrics(pin_utc(spark), tables_dir))


def top_products(
    spark: SparkSession, tables_dir: str, limit: int = config.TOP_PRODUCTS_DEFAULT_LIMIT
) -> DataFrame:
    """Top products by revenue in the latest stored window."""
    return serving.top_products(tables.product_window_metrics(pin_utc(spark), tables_dir), limit)


# Reference SQL (DuckDB) over the stored tables, used to check the jobs above.
# The builders take the minute or product table as a relation, so the same
# statements also state the reads over a backfilled table.
def latest_metric_values_sql(minute_table: str = "minute_metrics") -> str:
    return f"""
SELECT metric_name, window_start, metric_value FROM (
    SELECT *, row_number() OVER (PARTITION BY metric_name ORDER BY window_start DESC) AS rn
    FROM {minute_table} WHERE metric_name IN ('orders', 'revenue', 'payment_success_rate')
) WHERE rn = 1
"""


def summary_sql(minute_table: str = "minute_metrics") -> str:
    return f"""
SELECT coalesce(max(metric_value) FILTER (WHERE metric_name = 'orders'), 0.0) AS orders,
       coalesce(max(metric_value) FILTER (WHERE metric_name = 'revenue'), 0.0) AS revenue,
       coalesce(max(metric_value) FILTER (WHERE metric_name = 'payment_success_rate'), 0.0) AS payment_success_rate
FROM ({latest_metric_values_sql(minute_table)})
"""


def latest_product_window_sql(product_table: str = "product_window_metrics") -> str:
    return f"""
SELECT * FROM {product_table}
WHERE window_end = (SELECT max(window_end) FROM {product_table})
"""


def top_products_sql(product_table: str = "product_window_metrics", limit: int = 10) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, order_count, revenue
FROM ({latest_product_window_sql(product_table)})
ORDER BY rank LIMIT {limit}
"""


LATEST_METRIC_VALUES_SQL = latest_metric_values_sql()
LATEST_SUMMARY_SQL = summary_sql()
LATEST_PRODUCT_WINDOW_SQL = latest_product_window_sql()
TOP_PRODUCTS_SQL = top_products_sql()
