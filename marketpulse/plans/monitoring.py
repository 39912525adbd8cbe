"""Monitoring jobs over the stored request log and consumer-offset readings.

The stored logs cover one monitoring window; series are evaluated on its
15-second tick grid, each tick the exclusive end of its trailing window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse import config
from marketpulse.operators import monitoring as M
from marketpulse.session import pin_utc
from marketpulse.sources import tables

# The monitoring window the stored request log and offset readings cover (UTC).
WINDOW_START = "2026-10-05T00:00:00Z"
WINDOW_END = "2026-10-05T08:00:00Z"


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.api_requests(pin_utc(spark), tables_dir)


def request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API responses per path and status code."""
    return M.request_counts(_requests(spark, tables_dir))


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative request-duration histogram per path."""
    return M.latency_histogram(_requests(spark, tables_dir))


def request_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per second over the trailing minute at every tick."""
    return M.request_rate(_requests(spark, tables_dir), spark, WINDOW_START, WINDOW_END)


def request_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of server errors among requests over the trailing minute at every tick."""
    return M.error_rate(_requests(spark, tables_dir), spark, WINDOW_START, WINDOW_END)


def latency_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95th-percentile duration over the trailing five minutes, from buckets."""
    return M.latency_quantile_series(_requests(spark, tables_dir), WINDOW_START, WINDOW_END)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total consumer lag per scrape tick."""
    return M.consumer_lag(tables.offset_snapshots(pin_utc(spark), tables_dir))


def lag_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks where total lag has stayed above the threshold for five minutes."""
    return M.sustained_above(consumer_lag(spark, tables_dir), "lag", config.LAG_THRESHOLD)


def latency_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks where the latency p95 has stayed above 0.5 s for five minutes."""
    return M.sustained_above(latency_p95(spark, tables_dir), "p95", config.LATENCY_P95_THRESHOLD)


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, end, length and peak of each firing episode of both alerts."""
    firing = lag_alert(spark, tables_dir).select(
        F.lit(config.LAG_ALERT_NAME).alias("alert"), "ts", F.col("lag").cast("double").alias("value")
    ).unionByName(
        latency_alert(spark, tables_dir).select(
            F.lit(config.LATENCY_ALERT_NAME).alias("alert"), "ts", F.col("p95").alias("value")
        )
    )
    return M.alert_episodes(firing)


def latency_quantiles_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 duration per path and five-minute window."""
    return M.latency_quantiles_by_path(_requests(spark, tables_dir))


# Reference SQL (DuckDB) over the stored tables, one statement per job, used
# to check the jobs above.  Ticks are the monitoring window's 15-second grid.
_DISTINCT_REQUESTS = "requests AS (SELECT DISTINCT * FROM api_requests)"
_TICKS = (
    "ticks AS (SELECT generate_series AS ts FROM generate_series("
    "TIMESTAMPTZ '2026-10-05 00:00:15+00', TIMESTAMPTZ '2026-10-05 08:00:00+00', INTERVAL 15 SECOND))"
)
_BUCKETS = (
    "buckets(i, lower_bound, upper_bound) AS (VALUES (1, 0.0, 0.005), (2, 0.005, 0.01), (3, 0.01, 0.025), "
    "(4, 0.025, 0.05), (5, 0.05, 0.075), (6, 0.075, 0.1), (7, 0.1, 0.25), (8, 0.25, 0.5), (9, 0.5, 0.75), "
    "(10, 0.75, 1.0), (11, 1.0, 2.5), (12, 2.5, 5.0), (13, 5.0, 7.5), (14, 7.5, 10.0), (15, 10.0, 'Infinity'::DOUBLE))"
)

REQUEST_COUNTS_SQL = f"""
WITH {_DISTINCT_REQUESTS}
SELECT path, status, count(*) AS requests FROM requests GROUP BY path, status
"""

LATENCY_HISTOGRAM_SQL = f"""
WITH {_DISTINCT_REQUESTS}, {_BUCKETS}
SELECT r.path, b.upper_bound AS le, count_if(r.duration_s <= b.upper_bound) AS cumulative_count,
       count(*) AS total_count, sum(r.duration_s) AS duration_sum
FROM requests r CROSS JOIN buckets b
GROUP BY r.path, b.upper_bound
"""

REQUEST_RATE_SQL = f"""
WITH {_DISTINCT_REQUESTS}, {_TICKS}
SELECT t.ts, count(r.ts) / 60.0 AS rate
FROM ticks t LEFT JOIN requests r ON r.ts >= t.ts - INTERVAL 60 SECOND AND r.ts < t.ts
GROUP BY t.ts
"""

REQUEST_ERROR_RATE_SQL = f"""
WITH {_DISTINCT_REQUESTS}, {_TICKS}
SELECT t.ts, count(r.ts) AS requests, count(CASE WHEN r.status >= 500 THEN 1 END) AS errors,
       CASE WHEN count(r.ts) > 0 THEN count(CASE WHEN r.status >= 500 THEN 1 END) / count(r.ts) ELSE 0.0 END AS error_rate
FROM ticks t LEFT JOIN requests r ON r.ts >= t.ts - INTERVAL 60 SECOND AND r.ts < t.ts
GROUP BY t.ts
"""

LATENCY_P95_SQL = f"""
WITH {_DISTINCT_REQUESTS}, {_TICKS}, {_BUCKETS},
windowed AS (
    SELECT t.ts, r.duration_s FROM ticks t
    JOIN requests r ON r.ts >= t.ts - INTERVAL 300 SECOND AND r.ts < t.ts
),
totals AS (SELECT ts, count(*) AS n FROM windowed GROUP BY ts),
cumulative AS (
    SELECT w.ts, b.i, b.lower_bound, b.upper_bound, count_if(w.duration_s <= b.upper_bound) AS cum
    FROM windowed w CROSS JOIN buckets b GROUP BY w.ts, b.i, b.lower_bound, b.upper_bound
),
ranked AS (
    SELECT c.*, t.n, coalesce(lag(c.cum) OVER (PARTITION BY c.ts ORDER BY c.i), 0) AS below
    FROM cumulative c JOIN totals t USING (ts)
),
first_reaching AS (SELECT ts, min(i) AS i FROM ranked WHERE cum >= 0.95 * n GROUP BY ts)
SELECT ts,
       CASE WHEN i = 15 THEN 10.0
            ELSE lower_bound + (upper_bound - lower_bound) * (0.95 * n - below) / (cum - below) END AS p95
FROM ranked JOIN first_reaching USING (ts, i)
"""

CONSUMER_LAG_SQL = """
SELECT ts, CAST(sum(end_offset - committed_offset) AS BIGINT) AS lag
FROM (SELECT DISTINCT * FROM offset_snapshots)
WHERE committed_offset IS NOT NULL
GROUP BY ts
"""


def _sustained_sql(series_sql: str, value: str, threshold: str) -> str:
    return f"""
WITH series AS ({series_sql}),
above AS (SELECT ts, {value}, CAST(epoch(ts) AS BIGINT) // 15 AS k FROM series WHERE {value} > {threshold}),
runs AS (SELECT *, k - row_number() OVER (ORDER BY ts) AS run FROM above),
starts AS (SELECT *, min(ts) OVER (PARTITION BY run) AS run_start FROM runs)
SELECT ts, {value} FROM starts WHERE ts - run_start >= INTERVAL 5 MINUTE
"""


LAG_ALERT_SQL = _sustained_sql(CONSUMER_LAG_SQL, "lag", "10000")
LATENCY_ALERT_SQL = _sustained_sql(LATENCY_P95_SQL, "p95", "0.5")

ALERT_EPISODES_SQL = f"""
WITH firing AS (
    SELECT 'KafkaConsumerLagHigh' AS alert, ts, CAST(lag AS DOUBLE) AS value FROM ({LAG_ALERT_SQL})
    UNION ALL
    SELECT 'ApiP95LatencyHigh' AS alert, ts, p95 AS value FROM ({LATENCY_ALERT_SQL})
),
islands AS (
    SELECT *, CAST(epoch(ts) AS BIGINT) // 15 - row_number() OVER (PARTITION BY alert ORDER BY ts) AS island
    FROM firing
)
SELECT alert, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS ticks, max(value) AS peak
FROM islands GROUP BY alert, island
"""
