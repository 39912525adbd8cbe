"""One row per event id.

A topic delivers at least once, so the same event can arrive several times.
In a batch run the survivor is the copy delivered first: earliest broker
time, then lowest partition, then lowest offset.  The reduction is an
aggregate, so each task first keeps the first copy it holds (map-side
combine) and a heavily repeated id never gathers all its copies in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELIVERY_ORDER = ("broker_ts", "partition", "offset")


def first_delivered(events: DataFrame, key: str = "event_id", columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per ``key``, the row delivered first (batch input only).

    The aggregate carries whole rows, so Spark can't prune them: name in
    ``columns`` what is used afterwards and only that is shuffled.
    """
    rest = [c for c in columns or events.columns if c != key and c not in DELIVERY_ORDER]
    ordered = list(DELIVERY_ORDER) + rest
    first = F.min(F.struct(*ordered)).alias("_first")
    return events.groupBy(key).agg(first).select(key, *[F.col(f"_first.{c}").alias(c) for c in ordered])


def stream_dedup(events: DataFrame, key: str = "event_id", scope: str = "global") -> DataFrame:
    """Drop repeated ids of a stream that already carries a watermark.

    ``scope="global"`` remembers every id for the life of the query, so an id
    seen once is never counted again.  ``scope="watermark"`` forgets ids once
    the watermark passes their event time, which keeps state bounded; an id
    returning after that counts again.  Rows at or behind the watermark are
    dropped as late by either form before they reach the id state.
    """
    if scope == "global":
        return events.dropDuplicates([key])
    if scope == "watermark":
        return events.dropDuplicatesWithinWatermark([key])
    raise ValueError(f"unknown dedup scope {scope!r}: use 'global' or 'watermark'")
