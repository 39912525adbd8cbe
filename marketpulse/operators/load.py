"""How fast topics grow, how fast consumers follow, and how the API copes, window by window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOAD_WINDOW_SECONDS = 300
_SERIES = ("consumer_group", "topic", "partition")


def load_report(snapshots: DataFrame, p95: DataFrame, window_seconds: int = LOAD_WINDOW_SECONDS) -> DataFrame:
    """Per window, consumer group and topic with a reading: appended and consumed messages a second, the lag left at
    the window's end, and the API's p95 latency (``ts, p95``) then.

    An offset at an instant is that of the latest reading before it, so growth
    across missing readings counts where the next one comes, and is never lost;
    before a partition's first reading nothing has grown.  Each task first
    reduces its readings to one row per partition and window; only these are
    put in order.
    """
    window = F.window("ts", f"{window_seconds} seconds")["start"].alias("window_start")
    committed_at = F.when(F.col("committed_offset").isNotNull(), F.col("ts"))
    latest = snapshots.groupBy(*_SERIES, window).agg(
        F.max_by("end_offset", "ts").alias("end"), F.min_by("end_offset", "ts").alias("first_end"),
        F.max_by("committed_offset", committed_at).alias("committed"), F.min_by("committed_offset", committed_at).alias("first_committed"),
        F.max_by(F.col("end_offset") - F.col("committed_offset"), committed_at).alias("lag"),
    )
    windows = latest.select("consumer_group", "topic", "window_start").distinct()
    grid = windows.join(latest.select(*_SERIES).distinct(), ["consumer_group", "topic"])
    readings = grid.join(latest, [*_SERIES, "window_start"], "left")

    series = Window.partitionBy(*_SERIES).orderBy("window_start")
    until_end = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until_start = series.rowsBetween(Window.unboundedPreceding, -1)
    always = series.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def growth(offset: str) -> Column:
        first = F.first(f"first_{offset}", ignorenulls=True).over(always)
        at_end, at_start = (F.coalesce(F.last(offset, ignorenulls=True).over(w), first) for w in (until_end, until_start))
        return at_end - at_start

    carried = readings.select(
        "window_start", "consumer_group", "topic", growth("end").alias("appended"), growth("committed").alias("consumed"),
        F.last("lag", ignorenulls=True).over(until_end).alias("lag"),
    )
    totals = carried.groupBy("window_start", "consumer_group", "topic").agg(
        (F.sum("appended") / window_seconds).alias("appended_per_s"),
        (F.coalesce(F.sum("consumed"), F.lit(0)) / window_seconds).alias("consumed_per_s"),
        F.sum("lag").alias("lag"),
    )
    ended = p95.select((F.col("ts") - F.make_dt_interval(secs=F.lit(window_seconds))).alias("window_start"), F.col("p95").alias("api_p95"))
    return totals.join(ended, "window_start", "left").select(
        "window_start", "consumer_group", "topic", "appended_per_s", "consumed_per_s", "lag", "api_p95"
    )
