"""Defaults shared by the jobs.  Every one is also a parameter where used."""

# Topic names of the event logs and the dead-letter log.
ORDERS_TOPIC = "orders.v1"
PAYMENTS_TOPIC = "payments.v1"
DEAD_LETTER_TOPIC = "dead-letter.v1"

# Event-time handling of the metric streams.
WATERMARK_DELAY = "10 minutes"
MINUTE_WINDOW = "1 minute"
PRODUCT_WINDOW = "5 minutes"

# Replay of a stored topic as a stream: one micro-batch per broker-time bucket.
REPLAY_BUCKET_SECONDS = 30 * 60

# Metric names of the long minute_metrics table, and the three the summary serves.
ORDER_METRICS = ("orders", "revenue")
PAYMENT_METRICS = ("payments", "payment_success_rate")
SERVED_METRICS = ("orders", "revenue", "payment_success_rate")

# Top-products reads: default and allowed range of `limit`.
TOP_PRODUCTS_DEFAULT_LIMIT = 10
TOP_PRODUCTS_MAX_LIMIT = 100

# Request-duration histogram bucket upper bounds in seconds (the +Inf bucket is implicit).
LATENCY_BUCKETS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0)

# Monitoring: scrape interval, trailing windows, alert thresholds and hold time.
TICK_SECONDS = 15
RATE_WINDOW_SECONDS = 60
LATENCY_WINDOW_SECONDS = 300
LAG_THRESHOLD = 10_000
LATENCY_P95_THRESHOLD = 0.5
ALERT_HOLD_SECONDS = 300
LAG_ALERT_NAME = "KafkaConsumerLagHigh"
LATENCY_ALERT_NAME = "ApiP95LatencyHigh"
