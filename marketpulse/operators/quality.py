"""Ingest accounting: where every message went, and what the log holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions import rules as R


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    """Dead-lettered messages per source topic and reason, every copy counted."""
    return rejects.groupBy("source_topic", "error_reason").agg(F.count(F.lit(1)).alias("rejects"))


def ingest_quality_report(checked: DataFrame) -> DataFrame:
    """Per topic: messages = rejected + valid, and valid = events + duplicates.

    ``checked`` holds every message with its ``error_reason``.  Distinct ids
    are counted exactly in two aggregation steps: first per (topic, id), which
    collapses repeated copies in each task before the shuffle, then per topic.
    Rejected rows all fall into one null-id group per topic.
    """
    is_valid = F.col("error_reason").isNull()
    per_id = checked.groupBy(
        "source_topic",
        is_valid.alias("_valid"),
        F.when(is_valid, F.col("event_id")).alias("_id"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_id.groupBy(F.col("source_topic").alias("topic"))
        .agg(
            F.sum("_n").alias("messages"),
            F.coalesce(F.sum(F.when(~F.col("_valid"), F.col("_n"))), F.lit(0)).alias("rejected"),
            F.coalesce(F.sum(F.when(F.col("_valid"), F.col("_n"))), F.lit(0)).alias("valid"),
            F.count_if(F.col("_valid")).alias("events"),
        )
        .select(
            "topic",
            F.col("messages").cast("bigint").alias("messages"),
            F.col("rejected").cast("bigint").alias("rejected"),
            F.col("valid").cast("bigint").alias("valid"),
            F.col("events").cast("bigint").alias("events"),
            (F.col("valid") - F.col("events")).cast("bigint").alias("duplicates"),
        )
    )


def topic_partition_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, broker time range.

    A record stored twice at one offset counts once.  Offsets are first
    reduced per (topic, partition, offset), so even a partition holding most
    of the log is summed per task before its final step.
    """
    per_offset = records.groupBy("topic", "partition", "offset").agg(
        F.min("timestamp").alias("_first_ts"), F.max("timestamp").alias("_last_ts")
    )
    return per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.min("_first_ts").alias("first_broker_ts"),
        F.max("_last_ts").alias("last_broker_ts"),
    )


def contract_violations(checked: DataFrame, with_status: bool) -> DataFrame:
    """Valid events that the producer's write-side contract would refuse.

    ``checked`` carries the parsed fields with event_time still as text.
    One row per failing event with its first violation.
    """
    rules = R.write_contract_rules(with_status)
    return (
        checked.where(F.col("error_reason").isNull())
        .withColumn("event_time_text", F.col("event_time"))
        .select("source_topic", "partition", "offset", R.first_failure(rules).alias("violation"))
        .where(F.col("violation").isNotNull())
    )
