"""Marketplace event analytics on Spark.

Turns versioned order and payment events, read from topic logs, into
per-minute marketplace metrics and five-minute product sales, keeps the
serving tables up to date with replay-safe upserts, answers the dashboard's
summary and top-product reads, and computes request, latency and consumer-lag
series with their alerts.  Every transform is a DataFrame -> DataFrame
function that runs on batch tables and, where Spark allows, on streams.
"""

__version__ = "0.1.0"
