"""Events that deduplication discards although they are events of their own.

A producer that restarts may number its events from the start again. Its new orders and payments then carry ids that
were counted before, and deduplication takes them for further copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.operators.dedup import DELIVERY_ORDER


def lost_events(valid: DataFrame) -> DataFrame:
    """The first message of every order or payment that no deduplicated event stands for.

    ``valid`` holds the valid messages of all topics with their ``topic``, ``event_id`` and ``own_id``, the id of the
    order or payment. Added are ``counted_id``, the order or payment that the event id counts for, and
    ``new_event_id``, a free id that depends on topic and own id alone unless someone else has taken it.
    """
    counted = valid.groupBy("topic", "event_id").agg(F.min(F.struct(*DELIVERY_ORDER, "own_id"))["own_id"].alias("counted_id"))
    discarded = valid.join(counted, ["topic", "event_id"]).where("own_id != counted_id")
    alive = counted.select("topic", F.col("counted_id").alias("own_id"))
    rest = [c for c in discarded.columns if c not in ("topic", "own_id", *DELIVERY_ORDER)]
    lost = discarded.join(alive, ["topic", "own_id"], "left_anti").groupBy("topic", "own_id").agg(
        F.min(F.struct(*DELIVERY_ORDER, *rest)).alias("first")
    ).select("topic", "own_id", "first.*")

    name = F.concat(F.lit("recovered-"), F.sha2(F.concat_ws("\n", "topic", "own_id"), 256)).alias("name")
    named = lost.select("*", name)
    length = len("recovered-") + 64
    taken = valid.where(F.col("event_id").startswith("recovered-")).groupBy(F.substring("event_id", 1, length).alias("name")).agg(
        F.max(F.length("event_id")).alias("longest")
    )
    # Longer than every id that begins with this name, so none of them is equal to it.
    free = F.rpad("name", F.coalesce(F.col("longest") + 1, F.lit(length)), F.lit("0")).alias("new_event_id")
    return named.join(taken, "name", "left").select(*lost.columns, free)
