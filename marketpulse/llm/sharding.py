"""Sharding by a hierarchical weighted hash tree.

A document descends from the root over region and rack to a shard. At each level every child draws a number from
the hash of the document and its own name, scaled by the child's weight, and the best draw wins. A child's draws
don't depend on its siblings, so when a weight changes or a child is added, documents only move into or out of
that subtree.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RUN = 50_000


@dataclass(frozen=True)
class Node:
    """A region or rack with children, or a shard with a number. Without a weight it has its children's sum."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float | None = None

    @property
    def weight(self) -> float:
        if self.own_weight is not None:
            return self.own_weight
        return sum(c.weight for c in self.children) if self.children else 1.0


def layout(shards: int, racks: int = 2, shards_per_rack: int = 2) -> tuple[Node, ...]:
    """Regions of `racks` racks, filled in shard order; the last region may be smaller."""
    leaves = [Node(f"shard-{i}", shard=i) for i in range(shards)]
    size = racks * shards_per_rack
    return tuple(
        Node(f"region-{r // size}", tuple(
            Node(f"rack-{k // shards_per_rack}", tuple(leaves[k : min(k + shards_per_rack, r + size)]))
            for k in range(r, min(r + size, shards), shards_per_rack)
        ))
        for r in range(0, shards, size)
    )


def with_region(tree: tuple[Node, ...], shard: int, weight: float = 1.0) -> tuple[Node, ...]:
    """The tree grown by one shard in a region of its own: it takes documents only into that shard."""
    leaf = Node(f"shard-{shard}", shard=shard, own_weight=weight)
    return (*tree, Node(f"region-of-{shard}", (Node(f"rack-of-{shard}", (leaf,)),)))


def _draw(key: Column, node: Node) -> Column:
    """A negative number, the nearer to 0 the heavier the node: the winner's odds are exactly its weight's share."""
    unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 11) + 0.5) / math.ldexp(1, 53)
    return F.log(unit) / node.weight


def choose(key: Column, nodes: tuple[Node, ...]) -> Column:
    """The shard that a key reaches below these siblings."""
    nodes = tuple(n for n in nodes if n.weight > 0)
    if not nodes:
        raise ValueError("a shard with a positive weight is needed below every node that has one")
    below = [F.lit(n.shard) if n.shard is not None else choose(key, n.children) for n in nodes]
    if len(nodes) == 1:
        return below[0]
    draws = [_draw(key, n) for n in nodes]
    best = F.greatest(*draws)
    found = F.when(draws[0] == best, below[0])
    for draw, shard in zip(draws[1:], below[1:]):
        found = found.when(draw == best, shard)
    return found


def assign_shards(docs: DataFrame, tree: tuple[Node, ...], grown: tuple[Node, ...] | None = None) -> DataFrame:
    """Per row of `docs`: doc_id, size, text_crc32, shard, slot, and grown_shard, its shard in the tree `grown`.

    Only doc_id and the tree decide about the shard; rows with the same doc_id, null included, share one. Size is
    the text's UTF-8 bytes plus 1; a null text has no bytes. Slots number the rows of a shard without gaps. They
    are counted per short run of rows first, so no task has to sort a whole shard.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    data = F.coalesce(F.col("text").cast("string"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(data) + F.lit(1)).cast("long").alias("size"),
        F.crc32(data.cast("binary")).alias("text_crc32"),
        choose(key, tree).cast("int").alias("shard"),
        (choose(key, grown) if grown else F.lit(None)).cast("int").alias("grown_shard"),
    )
    runs = max(1, docs.select("doc_id").count() // ROWS_PER_RUN)
    placed = placed.withColumn("run", F.pmod(F.xxhash64("doc_id", F.lit("run")), F.lit(runs)))
    counts = placed.groupBy("shard", "run").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("run")) - F.col("rows")
    starts = counts.select("shard", "run", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32", "size")) - 1
    numbered = placed.withColumn("within", within).join(starts, ["shard", "run"])
    slot = (F.col("before") + F.col("within")).cast("long").alias("slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", slot, "grown_shard")
