"""Operational series from the API request log and consumer-offset readings.

The figures a metrics server would scrape (request counter, latency
histogram, consumer lag) and the alert rules over them, computed exactly from
the logged rows.  Ticks sit on a fixed grid; each tick is the exclusive end of
its trailing window.  Sliding windows are built by pre-aggregating per grid
step and then fanning each step out to the few ticks whose window covers it,
so the per-row work stays one aggregation and no row is ever compared with
another.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse import config

_MICROS = 1_000_000


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Rows equal in every column are one request shipped twice."""
    return requests.dropDuplicates()


def request_counts(requests: DataFrame) -> DataFrame:
    """Responses per exact path text and status code, all methods."""
    return distinct_requests(requests).groupBy("path", "status").agg(F.count(F.lit(1)).alias("requests"))


def latency_histogram(requests: DataFrame, bounds: Sequence[float] = config.LATENCY_BUCKETS) -> DataFrame:
    """Cumulative duration buckets per path, with request count and duration sum.

    One aggregate per path counts every bound at once; the +Inf bucket equals
    the path's total.
    """
    counted = distinct_requests(requests).groupBy("path").agg(
        *[F.count_if(F.col("duration_s") <= F.lit(b)).alias(f"_le{i}") for i, b in enumerate(bounds)],
        F.count(F.lit(1)).alias("total_count"),
        F.sum("duration_s").alias("duration_sum"),
    )
    buckets = F.array(
        *[F.struct(F.lit(float(b)).alias("le"), F.col(f"_le{i}").alias("cumulative_count")) for i, b in enumerate(bounds)],
        F.struct(F.lit(float("inf")).alias("le"), F.col("total_count").alias("cumulative_count")),
    )
    return counted.select("path", F.inline(buckets), "total_count", "duration_sum")


def _to_instant(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def _epoch_micros(value: str | dt.datetime) -> int:
    instant = _to_instant(value)
    return int((instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


def tick_grid(spark: SparkSession, start, end, tick_seconds: int = config.TICK_SECONDS) -> DataFrame:
    """Ticks every ``tick_seconds`` after ``start`` up to and including ``end``.

    ``tick`` is the tick's index on the epoch-aligned grid; ``ts`` its time.
    """
    step = tick_seconds * _MICROS
    first = _epoch_micros(start) // step + 1
    last = _epoch_micros(end) // step
    return spark.range(first, last + 1).select(
        F.col("id").alias("tick"), F.timestamp_micros(F.col("id") * step).alias("ts")
    )


def _looked_at(requests: DataFrame, start, end, window_seconds: int) -> DataFrame:
    """The requests in the trailing windows of the ticks in ``(start, end]``;
    the bounds are constants, so the scan skips what lies outside them."""
    first, last = _epoch_micros(start) - window_seconds * _MICROS, _epoch_micros(end)
    return requests.where((F.col("ts") >= F.timestamp_micros(F.lit(first))) & (F.col("ts") < F.timestamp_micros(F.lit(last))))


def _step(ts: Column, tick_seconds: int) -> Column:
    """Index of the grid step ``[k * tick, (k + 1) * tick)`` holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(tick_seconds * _MICROS)).cast("bigint")


def _fan_out(steps: DataFrame, window_seconds: int, tick_seconds: int) -> DataFrame:
    """Give each grid step to every tick whose trailing window covers it.

    A window ``[t - window, t)`` ending at tick ``k`` covers steps ``k - n``
    to ``k - 1`` with ``n = window / tick``.
    """
    n = window_seconds // tick_seconds
    return steps.withColumn("tick", F.explode(F.sequence(F.col("step") + 1, F.col("step") + n)))


def request_rate(
    requests: DataFrame,
    spark: SparkSession,
    start,
    end,
    window_seconds: int = config.RATE_WINDOW_SECONDS,
    tick_seconds: int = config.TICK_SECONDS,
) -> DataFrame:
    """Requests per second over the trailing window at every tick; 0.0 when idle."""
    per_step = (
        distinct_requests(_looked_at(requests, start, end, window_seconds))
        .groupBy(_step(F.col("ts"), tick_seconds).alias("step"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_tick = _fan_out(per_step, window_seconds, tick_seconds).groupBy("tick").agg(F.sum("_n").alias("_n"))
    grid = tick_grid(spark, start, end, tick_seconds)
    return grid.join(per_tick, "tick", "left").select(
        "ts", (F.coalesce(F.col("_n"), F.lit(0)) / F.lit(float(window_seconds))).alias("rate")
    )


def error_rate(
    requests: DataFrame,
    spark: SparkSession,
    start,
    end,
    window_seconds: int = config.RATE_WINDOW_SECONDS,
    tick_seconds: int = config.TICK_SECONDS,
) -> DataFrame:
    """Per tick over the trailing window: requests, server errors (status
    500 and above) and their share; 0.0 when there were no requests."""
    per_step = (
        distinct_requests(_looked_at(requests, start, end, window_seconds))
        .groupBy(_step(F.col("ts"), tick_seconds).alias("step"))
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("status") >= 500).alias("_errors"))
    )
    per_tick = _fan_out(per_step, window_seconds, tick_seconds).groupBy("tick").agg(
        F.sum("_n").alias("_n"), F.sum("_errors").alias("_errors")
    )
    grid = tick_grid(spark, start, end, tick_seconds)
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    errors = F.coalesce(F.col("_errors"), F.lit(0)).cast("bigint")
    return grid.join(per_tick, "tick", "left").select(
        "ts",
        n.alias("requests"),
        errors.alias("errors"),
        F.when(n > 0, errors / n).otherwise(F.lit(0.0)).alias("error_rate"),
    )


def histogram_quantile(q: float, cumulative: Column, total: Column, bounds: Sequence[float]) -> Column:
    """Quantile ``q`` from cumulative bucket counts, interpolating linearly
    inside the first bucket whose count reaches ``q * total``.

    ``cumulative`` is an array of the counts at each finite bound followed by
    the total.  When the rank falls in the +Inf bucket the highest finite
    bound is returned.
    """
    rank = F.lit(q) * total
    upper_bounds = F.array(*[F.lit(float(b)) for b in bounds])
    lower_bounds = F.array(*[F.lit(float(b)) for b in (0.0, *bounds[:-1])])
    position = F.array_position(F.transform(cumulative, lambda c: c >= rank), True).cast("int")
    below = F.when(position == 1, F.lit(0)).otherwise(F.element_at(cumulative, F.greatest(position - 1, F.lit(1))))
    inside = F.element_at(cumulative, position) - below
    lower = F.element_at(lower_bounds, F.least(position, F.lit(len(bounds))))
    upper = F.element_at(upper_bounds, F.least(position, F.lit(len(bounds))))
    interpolated = lower + (upper - lower) * (rank - below) / inside
    return F.when(position > F.lit(len(bounds)), F.lit(float(bounds[-1]))).otherwise(interpolated)


def latency_quantile_series(
    requests: DataFrame,
    start,
    end,
    q: float = 0.95,
    window_seconds: int = config.LATENCY_WINDOW_SECONDS,
    tick_seconds: int = config.TICK_SECONDS,
    bounds: Sequence[float] = config.LATENCY_BUCKETS,
) -> DataFrame:
    """Quantile ``q`` of request duration over the trailing window, from
    histogram bucket counts, at every tick in ``(start, end]`` with requests."""
    counts = [F.count_if(F.col("duration_s") <= F.lit(b)).alias(f"_le{i}") for i, b in enumerate(bounds)]
    per_step = (
        distinct_requests(_looked_at(requests, start, end, window_seconds))
        .groupBy(_step(F.col("ts"), tick_seconds).alias("step"))
        .agg(*counts, F.count(F.lit(1)).alias("_n"))
    )
    names = [f"_le{i}" for i in range(len(bounds))] + ["_n"]
    step = tick_seconds * _MICROS
    first, last = _epoch_micros(start) // step + 1, _epoch_micros(end) // step
    per_tick = (
        _fan_out(per_step, window_seconds, tick_seconds)
        .where(F.col("tick").between(first, last))
        .groupBy("tick")
        .agg(*[F.sum(c).alias(c) for c in names])
    )
    cumulative = F.array(*[F.col(c) for c in names])
    return per_tick.select(
        F.timestamp_micros(F.col("tick") * step).alias("ts"),
        histogram_quantile(q, cumulative, F.col("_n"), bounds).alias("p95" if q == 0.95 else f"q{q}"),
    )


def consumer_lag(snapshots: DataFrame) -> DataFrame:
    """Total lag per tick: end minus committed offset, summed over every
    group, topic and partition with a committed offset at that tick."""
    return (
        snapshots.dropDuplicates()
        .where(F.col("committed_offset").isNotNull())
        .groupBy("ts")
        .agg(F.sum(F.col("end_offset") - F.col("committed_offset")).cast("bigint").alias("lag"))
    )


def sustained_above(
    series: DataFrame,
    value: str,
    threshold: float,
    hold_seconds: int = config.ALERT_HOLD_SECONDS,
    tick_seconds: int = config.TICK_SECONDS,
) -> DataFrame:
    """Ticks where ``value`` has stayed above ``threshold`` for ``hold_seconds``.

    On a regular grid, a tick fires exactly when it and every tick in the
    ``hold_seconds`` before it are present and above the threshold: a missing
    tick ends a run.  Each tick above the threshold vouches for itself and the
    ``hold / tick`` ticks after it; a tick fires when all of its
    ``hold / tick + 1`` vouchers are there.  ``series`` holds one row per tick.
    """
    n = hold_seconds // tick_seconds
    step = tick_seconds * _MICROS
    above = series.where(F.col(value) > F.lit(threshold)).select(
        (F.unix_micros("ts") / F.lit(step)).cast("bigint").alias("_tick"), F.col(value)
    )
    vouched = above.select(
        F.explode(F.sequence(F.col("_tick"), F.col("_tick") + n)).alias("_at"),
        F.col("_tick"),
        F.col(value),
    )
    return (
        vouched.groupBy("_at")
        .agg(
            F.count(F.lit(1)).alias("_vouchers"),
            F.max(F.when(F.col("_tick") == F.col("_at"), F.col(value))).alias(value),
        )
        .where((F.col("_vouchers") == n + 1) & F.col(value).isNotNull())
        .select(F.timestamp_micros(F.col("_at") * step).alias("ts"), F.col(value))
    )


def alert_episodes(firing: DataFrame, tick_seconds: int = config.TICK_SECONDS) -> DataFrame:
    """One row per run of consecutive firing ticks of each alert.

    ``firing`` has ``alert, ts, value``: one row per firing tick, so its size
    is bounded by the number of grid ticks in the period, not by the input
    data.  Consecutive ticks share ``tick index - row number``.
    """
    step = tick_seconds * _MICROS
    order = Window.partitionBy("alert").orderBy("ts")
    islands = firing.withColumn(
        "_island", (F.unix_micros("ts") / F.lit(step)).cast("bigint") - F.row_number().over(order)
    )
    return islands.groupBy("alert", "_island").agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("ticks"),
        F.max(F.col("value").cast("double")).alias("peak"),
    ).drop("_island")


def latency_quantiles_by_path(
    requests: DataFrame,
    window: str = config.PRODUCT_WINDOW,
    accuracy: int = 1_000,
) -> DataFrame:
    """Median, 95th and 99th percentile duration per path and window.

    Quantile sketches merge across tasks, so a path carrying most of the
    traffic is still summarised per task first.  ``accuracy`` 1,000 keeps the
    rank error within 1/1,000 of the count, ten times inside a 1% band, while
    each window's sketch stays small.
    """
    quantiles = F.percentile_approx("duration_s", [0.5, 0.95, 0.99], accuracy)
    return (
        distinct_requests(requests)
        .groupBy("path", F.window("ts", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("requests"), quantiles.alias("_q"))
        .select(
            "path",
            F.col("w.start").alias("window_start"),
            "requests",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            F.col("_q")[2].alias("p99"),
        )
    )
