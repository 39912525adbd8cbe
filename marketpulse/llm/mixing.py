"""Mixing sources to target weights, with exact quotas for every output shard.

Each source is cut into blocks of documents in a random (hashed) order. The target of a source fixes how many
blocks are drawn: whole passes over it, then a part of one more pass, whose last block is cut where the target is
reached. A splitting tree deals the draws of all sources to the output shards: at each node the left half gets a
multivariate hypergeometric share, so every shard has its exact size and the sources are mixed as if all blocks
had been shuffled. A shard finds its ranges of draws by going down the tree alone, so no list of all draws exists
anywhere; its documents are then shuffled locally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.storage import stored

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0
BLOCK_WORDS = 1 << 16
SHARD_BLOCKS = 64

#: Documents stand at places from 0 to this in the random order of their source; doubles hold them exactly.
_PLACES = 1 << 52


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], total_share: float, max_repeats: float
) -> DataFrame:
    """Per source: source_size and target, from rows of (source, size).

    Sources in code-point order (null last) take the weights in turn and share `total_share` of all sizes. No
    target exceeds `max_repeats` times its source's size; what is cut off goes to the others by weight. With the
    sources ordered by size per weight, the full ones come first, and one share per weight serves all others: the
    highest that any split into full and other sources gives.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("turn", (F.row_number().over(order) - 1) % len(weights))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") + 1).cast("int")))
        .withColumn("most", F.col("source_size") * max_repeats)
        .withColumn("ratio", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * total_share)
        .withColumn("full_before", F.sum("most").over(fill) - F.col("most"))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.sum("weight").over(fill) + F.col("weight"))
        .withColumn("level", (F.col("total") - F.col("full_before")) / F.col("weight_left"))
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def _deal(counts: np.ndarray, sizes: np.ndarray, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The first draw of each source that a shard gets, and how many it gets: one path down the tree."""
    low, high, start, counts = 0, len(sizes), np.zeros_like(counts), counts.copy()
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng((seed, low, high))
        left, want, rest = np.zeros_like(counts), int(sizes[low:middle].sum()), int(counts.sum())
        for k, count in enumerate(counts.tolist()):
            rest -= count
            left[k] = rng.hypergeometric(count, rest, want) if want and count else 0
            want -= int(left[k])
        if shard < middle:
            counts, high = left, middle
        else:
            start, counts, low = start + left, counts - left, middle
    return start, counts


def _blocks(size: Column, block_words: int) -> Column:
    return F.greatest(F.lit(1), F.ceil(size / block_words)).cast("long").alias("blocks")


def _last_blocks(placed: DataFrame) -> DataFrame:
    """Per source with a partial pass: the block in which it ends, and the last place that still belongs to it.

    Words are first added up per block and then only inside the one block of each source, so a source of any
    size stays spread over many tasks.
    """
    rest = (F.col("target") - F.floor(F.col("target") / F.col("source_size")) * F.col("source_size")).alias("rest")
    words = placed.groupBy("source", "block", rest).agg(F.sum("size").alias("words"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("block"))
    ends = words.withColumn("before", running - F.col("words")).where("before < rest and before + words >= rest")
    inside = placed.select("source", "block", "place", "doc_id", "size").alias("p").join(
        ends.alias("e"), F.col("p.source").eqNullSafe(F.col("e.source")) & (F.col("p.block") == F.col("e.block"))
    )
    upto = F.sum("size").over(Window.partitionBy("p.source").orderBy("place", "doc_id"))
    taken = inside.select("p.source", "p.block", "place", (F.col("before") + upto - F.col("size") / 2 <= F.col("rest")).alias("taken"))
    until = F.coalesce(F.max(F.when(F.col("taken"), F.col("place"))), F.lit(-1))
    return taken.groupBy("source", F.col("block").alias("last")).agg(until.alias("until"))


def _plan(placed: DataFrame, targets: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """A row per drawn block: source, block, pass, shard, and `until`, the last place that is used of it."""
    spark = placed.sparkSession
    ends = _last_blocks(placed)
    passes = F.floor(F.col("target") / F.col("source_size")).alias("passes")
    sources = (
        targets.where("source_size > 0").alias("t")
        .join(ends.alias("e"), F.col("t.source").eqNullSafe(F.col("e.source")), "left")
        .select("t.source", "blocks", passes, F.coalesce("last", F.lit(-1)).alias("last"), F.coalesce("until", F.lit(-1)).alias("until"))
        .orderBy("source").collect()
    )
    schema = "source string, block long, pass long, shard long, until long"
    if not sources:
        return spark.createDataFrame([], schema)
    names = [r.source for r in sources]
    blocks, passes, last, until = (np.array([r[k] for r in sources], np.int64) for k in (1, 2, 3, 4))
    drawn = passes * blocks + last + 1
    shards = max(1, -(-int(drawn.sum()) // shard_blocks))
    shared = spark.sparkContext.broadcast((names, blocks, passes, last, until, drawn))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, blocks, passes, last, until, drawn = shared.value
        total = int(drawn.sum())
        quota = total // shards + (np.arange(shards) < total % shards).astype(np.int64)
        for frame in frames:
            for shard in frame.id.tolist():
                start, count = _deal(drawn, quota, shard, seed)
                source = np.repeat(np.arange(len(drawn)), count)
                draw = np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count) + start[source]
                block, turn = draw % blocks[source], draw // blocks[source]
                cut = (turn == passes[source]) & (block == last[source])
                yield pd.DataFrame({
                    "source": pd.Series([names[k] for k in source], dtype=object), "block": block, "pass": turn,
                    "shard": shard, "until": np.where(cut, until[source], _PLACES),
                })

    return spark.range(shards).mapInPandas(run, schema)


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: float = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mix `docs` (doc_id, source, text): the mixture, the sizes of all documents, and the sources' targets.

    The mixture has a row per use of a document (doc_id, size, pass, shard). Size is the number of words of a
    text, 0 for null. A null source is a source of its own; a source without words is never drawn. Rows that share
    a doc_id and source are drawn together. Reruns give the same mixture; an empty table gives an empty one.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")
    sizes = stored(docs.select("doc_id", F.col("source").cast("string"), size), "mixing-sizes")
    targets = source_targets(sizes, weights, total_share, max_repeats)
    targets = stored(targets.withColumn("blocks", _blocks(F.col("source_size"), block_words)), "mixing-targets")
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12).alias("place")
    placed = (
        sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("d.source", "doc_id", "size", "source_size", "target", "blocks", place).where("source_size > 0")
        .withColumn("block", F.floor(F.col("place") / F.lit(_PLACES) * F.col("blocks")))
    )
    plan = stored(_plan(placed, targets, shard_blocks, seed), "mixing-plan")
    same = F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.block") == F.col("p.block"))
    drawn = placed.alias("d").join(plan.alias("p"), same & (F.col("place") <= F.col("until")))
    return drawn.select("doc_id", "d.source", "size", "pass", "shard"), sizes, targets


def mixed_documents(docs: DataFrame, seed: int = 0, **settings) -> DataFrame:
    """The documents of the mixture with all their columns, repeated as often as they are drawn.

    Rows are grouped by output shard and shuffled inside it. Other columns may have any names.
    """
    mixture, _, _ = mix(docs, seed=seed, **settings)
    drawn = mixture.select("doc_id", "source", "shard", "pass").distinct().alias("m")
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row")).alias("r")
    same = F.col("r.row.doc_id").eqNullSafe(F.col("m.doc_id")) & F.col("r.row.source").cast("string").eqNullSafe(F.col("m.source"))
    mixed = rows.join(drawn, same).repartition("m.shard")
    return mixed.sortWithinPartitions("m.shard", F.xxhash64("m.doc_id", "m.pass", F.lit(seed))).select("row.*")
