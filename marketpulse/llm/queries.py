"""Corpus jobs over a folder of stored tables: `(spark, tables_dir) -> DataFrame`."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm import (
    chat, decontaminate, language, licenses, line_dedup, manifest, mixing, quality, sharding, shingle_join, substring_dedup,
    token_files, vector_codes,
)
from marketpulse.session import run_dir

TOKENIZER = "byte_bpe_50k.json"
SHARDS = 8


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer file's content, from a folder that is TOKENIZER_DIR by default."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER).read_text(encoding="utf-8")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the repetition and compression rules, with the measures behind it."""
    return quality.quality_report(_table(spark, tables_dir, "documents"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and report each one's place, length and checksum, as read back."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_json())
    return token_files.read_token_files(spark, path)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mixture takes, beside its source's size and target."""
    mixture, sizes, targets = mixing.mix(_table(spark, tables_dir, "documents"))
    taken = mixture.groupBy("doc_id").agg(F.sum("size").alias("taken"))
    same = F.col("d.source").eqNullSafe(F.col("t.source"))
    rows = sizes.alias("d").join(targets.alias("t"), same).join(taken, "doc_id", "left")
    return rows.select("doc_id", "size", "source_size", F.col("target").cast("double"), F.coalesce("taken", F.lit(0)).alias("taken"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document, and where it would go with one more shard."""
    tree = sharding.layout(SHARDS)
    placed = sharding.assign_shards(_table(spark, tables_dir, "documents"), tree, sharding.with_region(tree, SHARDS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Turns, loss text and lengths of all conversations, read back from their prefix trees."""
    return chat.conversation_digests(chat.build_trees(conversations))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document; a third of the labelled ones is held out from training."""
    docs = _table(spark, tables_dir, "documents")
    network = language.train(docs.where(~language.held_out(F.col("doc_id"))))
    predicted = language.predict_languages(docs, network)
    return predicted.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain passages of benchmark items, and how many of their words these cover."""
    docs, benchmark = (_table(spark, tables_dir, x) for x in ("documents", "benchmark"))
    found = decontaminate.find_matches(docs, benchmark)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases, tags and notices in each document."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near-duplicates that each document belongs to."""
    return shingle_join.similar_documents(_table(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of each document that repeat, exactly or nearly, a line seen earlier in the corpus."""
    docs = _table(spark, tables_dir, "documents")
    removed = line_dedup.repeated_lines(docs)
    found = F.coalesce("removed_lines", F.array().cast("array<int>"))
    rows = docs.select("doc_id").join(removed, "doc_id", "left").select("doc_id", found.alias("removed_lines"))
    return rows.withColumn("n_removed", F.size("removed_lines").cast("long"))


def manifest_proofs(documents: DataFrame, received: DataFrame) -> DataFrame:
    """Which of the received documents are still those of the corpus, by the Merkle manifest of the corpus."""
    found = manifest.prove(manifest.build_manifest(manifest.leaf_digests(documents)), manifest.leaf_digests(received))
    verified = (F.col("folded_root") == F.col("root")).alias("verified")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root", verified)


def vector_codes_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short codes for all stored embeddings, with what they lose by it."""
    return vector_codes.vector_report(_table(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document belong to passages that stand earlier in the corpus, and what is left."""
    kept = substring_dedup.drop_repeated_passages(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
