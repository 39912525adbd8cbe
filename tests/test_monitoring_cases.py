"""Monitoring figures worked out by hand."""

import datetime as dt

from marketpulse.operators import monitoring

START = dt.datetime(2026, 10, 5, tzinfo=dt.timezone.utc)
END = START + dt.timedelta(minutes=10)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def requests(spark, rows):
    return spark.createDataFrame(
        [(at(s), "GET", "/summary", status, took) for s, status, took in rows],
        "ts timestamp, method string, path string, status int, duration_s double",
    )


def by_tick(frame, start=START):
    return {(r.ts.astimezone(dt.timezone.utc) - start).total_seconds(): tuple(r)[1:] for r in frame.collect()}


def test_rate_counts_the_trailing_minute_without_its_end(spark):
    log = requests(spark, [(0, 200, 0.1), (15, 200, 0.1), (59, 500, 0.1), (600, 200, 0.1), (-61, 200, 0.1), (-30, 200, 0.2)])
    rate = by_tick(monitoring.request_rate(log, spark, START, END))
    assert rate[15] == (2 / 60,) and rate[30] == (3 / 60,) and rate[60] == (3 / 60,) and rate[75] == (2 / 60,)
    assert rate[120] == (0.0,) and rate[600] == (0.0,)
    errors = by_tick(monitoring.error_rate(log, spark, START, END))
    assert errors[60] == (3, 1, 1 / 3) and errors[120] == (0, 0, 0.0)


def test_quantile_inside_a_bucket_and_beyond_the_last(spark):
    # Rank 9.5 of 10: all are in (0.1, 0.25], so 0.1 + 0.15 * 9.5 / 10.
    log = requests(spark, [(k, 200, 0.2) for k in range(10)])
    (p95,) = by_tick(monitoring.latency_quantile_series(log, START, END))[15]
    assert abs(p95 - 0.2425) < 1e-12
    slow = requests(spark, [(1, 200, 60.0)])
    assert by_tick(monitoring.latency_quantile_series(slow, START, END))[15] == (10.0,)


def test_alert_needs_every_tick_of_its_hold_time(spark):
    def firing(ticks):
        series = spark.createDataFrame([(at(15 * k), 2.0) for k in ticks], "ts timestamp, value double")
        return sorted(by_tick(monitoring.sustained_above(series, "value", 1.0, hold_seconds=60)))

    assert firing(range(4)) == []
    assert firing(range(5)) == [60]
    assert firing([0, 1, 2, 4, 5, 6, 7]) == []
    assert firing([0, 1, 2, 4, 5, 6, 7, 8]) == [120]


def test_lag_may_be_negative_and_skips_partitions_without_commit(spark):
    rows = [(START, "g", "t", 0, 10, 14), (START, "g", "t", 1, 10, None), (START, "g", "t", 2, 5, 4)]
    kinds = "ts timestamp, group_id string, topic string, partition int, end_offset long, committed_offset long"
    assert [r.lag for r in monitoring.consumer_lag(spark.createDataFrame(rows, kinds)).collect()] == [-3]
