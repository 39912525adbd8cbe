"""Connected components of a distributed list of links, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.storage import stored


def _closer(links: DataFrame, small: bool) -> DataFrame:
    """One step of the star method: link neighbours of each node to the smallest node nearby.

    The small step moves a node and its smaller neighbours, the large step its larger neighbours. The smallest
    neighbour is found by a partial aggregate, and a node's neighbours stay separate rows, so a node with very
    many links needs no large group.
    """
    both = links if small else links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(least, "a")
    if small:
        rows = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    else:
        rows = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return rows.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node, the smallest node it can reach: (node, root), from links (a, b) in any direction.

    Links of a node with itself and repeated links change nothing; nodes without links aren't returned. The steps
    are repeated, each from stored files, until one changes no link; their number grows with the logarithm of the
    longest chain.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        links = stored(links, "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        state = now
        links = _closer(_closer(links, small=False), small=True)
