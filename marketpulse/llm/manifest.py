"""Merkle manifest of a corpus: one digest vouches for every document, and a short proof shows that one belongs to it.

The documents of a source, in order of doc_id, are the leaves of the source's tree; the sources' roots, in order of
source, are the leaves of the top tree. Every run of up to 16 nodes has a record that names the run's digest and its
children. Records are found by digest, so equal parts are stored once and a record can't be changed unnoticed.

To prove leaves, requests descend from the root: the digits of a leaf's rank, in base 16, pick the child at each record,
and the children not picked become a segment of the path. Read backwards, the path leads from the leaf to the root.
Requests travel together as long as they share records, and paths are joined to runs of leaves, not to single ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.storage import stored

FANOUT = 16
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<left:string,right:string>>"


@dataclass(frozen=True)
class Manifest:
    """`leaves` (doc_id, leaf, tree, rank), `trees` (tree, height, digest, rank), the levels of records below them, and the root."""

    leaves: DataFrame
    trees: DataFrame
    tree_levels: list[DataFrame]
    top_levels: list[DataFrame]
    root: str | None


def _field(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digests(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, source, and leaf, the SHA-256 over its fields with their lengths. Nulls differ from empty texts."""
    return docs.select("doc_id", "source", F.sha2(F.concat(*(_field(F.col(c)) for c in LEAF_FIELDS)), 256).alias("leaf"))


def _ranked(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """`rows` with their rank (from 0) within `tree` and the tree's size.

    Rows are sorted over all tasks by ranges; only one number for each task and tree is added up, so one tree may hold
    most rows.
    """
    ordered = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    task = F.shiftright("at", 33).alias("task")
    counts = ordered.groupBy(tree, task).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    all_rows = Window.partitionBy(tree)
    before = F.sum("rows").over(all_rows.orderBy("task")) - F.col("rows") - F.col("first")
    counts = counts.select(tree, "task", before.alias("before"), F.sum("rows").over(all_rows).alias("size"))
    return ordered.withColumn("task", task).join(counts, [tree, "task"]).withColumn("rank", F.col("at") + F.col("before")).drop("at", "before", "task")


def _levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The records of some trees, level by level, and each tree's height and root digest, from nodes (tree, rank, size, digest)."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels, roots = [], nodes.where("size = 1").select("tree", F.lit(0).alias("height"), "digest")
    while largest > 1:
        runs = nodes.where("size > 1").groupBy("tree", F.floor(F.col("rank") / FANOUT).alias("rank"), F.ceil(F.col("size") / FANOUT).alias("size"))
        runs = runs.agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "digest"))), lambda n: n["digest"]).alias("children"))
        nodes = stored(runs.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "manifest-records")
        levels.append(nodes)
        roots = roots.union(nodes.where("size = 1").select("tree", F.lit(len(levels)), "digest"))
        largest = -(-largest // FANOUT)
    return levels, roots


def build_manifest(leaves: DataFrame) -> Manifest:
    """Build the trees over leaves (doc_id, source, leaf). A null source is a source too, and comes first.

    Repeated rows are leaves of their own. Without rows there is no root.
    """
    rows = leaves.select("doc_id", "leaf", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree"))
    ranked = _ranked(rows, "tree", "doc_id", "leaf")
    levels, roots = _levels(ranked.withColumnRenamed("leaf", "digest"))
    trees = stored(_ranked(roots.withColumn("top", F.lit("")), "top", "tree"), "manifest-trees")
    top_levels, top = _levels(trees.select(F.col("top").alias("tree"), "rank", "size", "digest"))
    root = top.first()
    return Manifest(ranked, trees.select("tree", "height", "digest", "rank"), levels, top_levels, root and root["digest"])


def _children(nodes: DataFrame, level: DataFrame) -> DataFrame:
    """`nodes` with the children that the record of their digest names."""
    return nodes.join(level.groupBy("digest").agg(F.first("children").alias("children")), "digest")


def _beside(children: str, place: Column) -> Column:
    """The children left and right of one, as a path segment."""
    return F.struct(
        F.array_join(F.slice(children, F.lit(1), place), "").alias("left"),
        F.array_join(F.slice(children, place + 2, F.lit(FANOUT)), "").alias("right"),
    )


def _descend(nodes: DataFrame, level: DataFrame, wanted: DataFrame) -> DataFrame:
    """From nodes (tree, rank, digest, path) to those of their children that are among the `wanted` (tree, rank)."""
    below = _children(nodes, level).select("tree", "rank", "path", "children", F.posexplode("children").alias("place", "digest"))
    below = below.withColumn("rank", F.col("rank") * FANOUT + F.col("place")).join(wanted, ["tree", "rank"], "left_semi")
    return below.select("tree", "rank", "digest", F.concat("path", F.array(_beside("children", F.col("place")))).alias("path"))


def _prefixes(requests: DataFrame, height: int) -> DataFrame:
    """The nodes at some height that lead to the requested leaves (tree, rank)."""
    return requests.select("tree", F.floor(F.col("rank") / FANOUT**height).alias("rank")).distinct()


def _paths(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Per run of leaves with a request (tree, rank): tree, run, its children (null for a lone leaf), and the path from the root to it."""
    wanted = manifest.trees.join(requests.select("tree").distinct(), "tree", "left_semi").select(F.lit("").alias("tree"), "rank")
    spark = requests.sparkSession
    nodes = spark.range(1).select(F.lit("").alias("tree"), "id", F.lit(manifest.root).alias("digest"), F.array().cast(_PATH).alias("path"))
    nodes = nodes.withColumnRenamed("id", "rank")
    for height in range(len(manifest.top_levels), 0, -1):
        nodes = _descend(nodes, manifest.top_levels[height - 1], _prefixes(wanted, height - 1))
    sources = nodes.select("rank", "path").join(manifest.trees, "rank").select("tree", "height", F.lit(0).cast("long").alias("rank"), "digest", "path")

    entering = lambda height: sources.where(F.col("height") == height).drop("height")
    runs = entering(0).select("tree", F.col("rank").alias("run"), F.lit(None).cast("array<string>").alias("children"), "path")
    if not manifest.tree_levels:
        return runs
    nodes = entering(len(manifest.tree_levels))
    for height in range(len(manifest.tree_levels), 1, -1):
        nodes = _descend(nodes, manifest.tree_levels[height - 1], _prefixes(requests, height - 1)).union(entering(height - 1))
    return runs.union(_children(nodes, manifest.tree_levels[0]).select("tree", F.col("rank").alias("run"), "children", "path"))


def prove(manifest: Manifest, received: DataFrame) -> DataFrame:
    """Check documents, received as (doc_id, leaf), against the manifest.

    Per leaf of the manifest with that doc_id: doc_id, leaf, subroot and root as stored, siblings (all digests beside
    the way from leaf to root, nearest first, left to right), and folded_root, which is the root only if the received
    leaf is the stored one. Documents that the manifest doesn't have give no row, equal ones received twice one.
    """
    received = received.select(F.col("doc_id").alias("id"), F.col("leaf").alias("received")).distinct()
    asked = manifest.leaves.join(received, manifest.leaves["doc_id"].eqNullSafe(F.col("id"))).select("tree", "rank", "doc_id", "leaf", "received")
    asked = stored(asked, "manifest-requests")
    run = F.floor(F.col("rank") / FANOUT).alias("run")
    groups = asked.groupBy("tree", run).agg(F.collect_list(F.struct("rank", "doc_id", "leaf", "received")).alias("leaves"))
    paths = _paths(manifest, asked.select("tree", "rank").distinct())

    place = lambda leaf: (leaf["rank"] % FANOUT).cast("int")
    last = lambda leaf: F.when(F.col("children").isNull(), F.array().cast(_PATH)).otherwise(F.array(_beside("children", place(leaf))))
    upwards = lambda leaf: F.concat(last(leaf), F.reverse("path"))
    fold = lambda way, leaf: F.aggregate(way, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))
    siblings = lambda way: F.array_join(F.transform(way, lambda beside: F.concat(beside["left"], beside["right"])), "")
    proved = F.transform("leaves", lambda leaf: F.struct(
        leaf["doc_id"].alias("doc_id"), leaf["leaf"].alias("leaf"),
        siblings(upwards(leaf)).alias("siblings"), fold(upwards(leaf), leaf["received"]).alias("folded_root"),
    ))
    rows = groups.join(paths, ["tree", "run"]).select("tree", F.explode(proved).alias("found")).select("tree", "found.*")
    subroots = manifest.trees.select("tree", F.col("digest").alias("subroot"))
    return rows.join(subroots, "tree").select("doc_id", "leaf", "subroot", F.lit(manifest.root).alias("root"), "siblings", "folded_root")
