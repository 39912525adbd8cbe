"""The streaming pipeline.

Four queries, each with its own checkpoint:

* orders   -> watermark -> dedup -> one-minute count and revenue  -> minute table
* payments -> watermark -> dedup -> one-minute count and success % -> minute table
* orders   -> watermark -> dedup -> five-minute product metrics    -> product table
* rejects of both topics -> dead-letter output, appended as they come

Aggregates run in update mode: every micro-batch emits the new total of each
window it changed, and the sink writes those totals over earlier ones by key
(see ``KeyedTable``), so a replayed batch changes nothing.  Rows at or behind
the watermark are dropped before deduplication.  The checkpoint keeps
offsets, dedup state and window totals, so a restarted query resumes where
it stopped.  Input is any stream of topic records: Kafka, or a folder.
"""

from __future__ import annotations

import threading
import time
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from marketpulse import config
from marketpulse.operators import dedup, ingest, metrics, serving
from marketpulse.sources import dead_letter
from marketpulse.sources.keyed_table import KeyedTable

ORDER_COLUMNS = ("event_id", "event_time", "amount")
PRODUCT_COLUMNS = ("event_id", "event_time", "product_id", "amount")
PAYMENT_COLUMNS = ("event_id", "event_time", "status")


def _kept(valid: DataFrame, columns: Sequence[str], watermark: str, scope: str) -> DataFrame:
    return dedup.stream_dedup(valid.select(*columns).withWatermark("event_time", watermark), scope=scope)


def order_minute_updates(records: DataFrame, watermark: str = config.WATERMARK_DELAY, scope: str = "global") -> DataFrame:
    """Per-minute order count and revenue of an order-record stream."""
    valid = ingest.valid_orders(ingest.checked_orders(records))
    return metrics.order_minute_metrics(_kept(valid, ORDER_COLUMNS, watermark, scope))


def payment_minute_updates(records: DataFrame, watermark: str = config.WATERMARK_DELAY, scope: str = "global") -> DataFrame:
    """Per-minute payment count and success percentage of a payment-record stream."""
    valid = ingest.valid_payments(ingest.checked_payments(records))
    return metrics.payment_minute_metrics(_kept(valid, PAYMENT_COLUMNS, watermark, scope))


def product_window_updates(records: DataFrame, watermark: str = config.WATERMARK_DELAY, scope: str = "global") -> DataFrame:
    """Five-minute per-product order count and revenue of an order-record stream."""
    valid = ingest.valid_orders(ingest.checked_orders(records))
    return metrics.product_window_metrics(_kept(valid, PRODUCT_COLUMNS, watermark, scope))


def reject_stream(order_records: DataFrame | None, payment_records: DataFrame | None) -> DataFrame:
    """Dead-letter values of every reject of both topic streams."""
    parts = []
    if order_records is not None:
        parts.append(ingest.rejected_events(ingest.checked_orders(order_records)))
    if payment_records is not None:
        parts.append(ingest.rejected_events(ingest.checked_payments(payment_records)))
    return dead_letter.dead_letter_messages(ingest.union_rejects(*parts))


def triggered(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def new_run() -> int:
    """A number for a sink's run that is higher than those of earlier starts: its start time in milliseconds."""
    return time.time_ns() // 1_000_000


def start_minute_sink(
    updates: DataFrame,
    table: KeyedTable,
    writer: str,
    metric_names: Sequence[str],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    updates_folder: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch's changed minutes into ``table`` in the long
    layout.  With ``updates_folder``, each batch's emitted totals are also
    kept there with their ``batch_id``, which shows what every batch changed
    (read them with ``window_updates``)."""
    run = new_run()

    def write(batch: DataFrame, batch_id: int) -> None:
        if updates_folder is None:
            table.write_batch(metrics.unpivot_metrics(batch, tuple(metric_names)), writer, batch_id, run)
            return
        # Two writes of one micro-batch: keep its rows rather than run the
        # stateful plan twice.
        batch.persist()
        try:
            emitted = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            emitted.write.mode("append").parquet(f"{updates_folder}/batch={batch_id}")
            table.write_batch(metrics.unpivot_metrics(batch, tuple(metric_names)), writer, batch_id, run)
        finally:
            batch.unpersist()

    stream = (
        updates.writeStream.queryName(f"{writer}_minute_metrics")
        .outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    return triggered(stream, available_now, processing_time).start()


def start_product_sink(
    updates: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    writer: str = "products",
    available_now: bool = True,
    processing_time: str | None = None,
    dashboard_folder: str | None = None,
    dashboard_limit: int = config.TOP_PRODUCTS_DEFAULT_LIMIT,
) -> StreamingQuery:
    """Upsert each micro-batch's changed product windows into ``table``.

    With ``dashboard_folder``, after each batch the top products of the
    latest window, as the dashboard would then read them, are written there
    with the batch id (read them with ``dashboard_reports``).
    """
    run = new_run()

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, writer, batch_id, run)
        if dashboard_folder is not None:
            spark = batch.sparkSession
            # Merging keeps every key, so the newest window of the merged
            # table is the newest window of any version: find it on the raw
            # versions and merge only that window's rows.
            versions = table.versions(spark, as_of_batch=batch_id, run=run)
            newest = versions.agg(F.max("window_end")).scalar()
            latest = table.merge(versions.where(F.col("window_end") == newest))
            top = serving.top_products(latest, dashboard_limit)
            top.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*").write.mode("append").parquet(
                f"{dashboard_folder}/batch={batch_id}"
            )

    stream = (
        updates.writeStream.queryName(f"{writer}_window_metrics")
        .outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    return triggered(stream, available_now, processing_time).start()


def window_updates(spark: SparkSession, folder: str) -> DataFrame:
    """What each micro-batch emitted, one row per batch and window: a batch
    replayed after a failure writes the same totals again."""
    return spark.read.parquet(folder).drop("batch").dropDuplicates(["batch_id", "window_start"])


def dashboard_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The top products after each micro-batch, one row per batch and rank."""
    return spark.read.parquet(folder).drop("batch").dropDuplicates(["batch_id", "rank"])


def start_dead_letter_sink(
    messages: DataFrame,
    checkpoint: str,
    folder: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str = config.DEAD_LETTER_TOPIC,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append dead-letter values to Kafka or a folder, exactly once per
    reject across restarts (the file sink commits through its own log)."""
    stream = messages.writeStream.queryName("dead_letters").outputMode("append").option("checkpointLocation", checkpoint)
    if bootstrap_servers:
        stream = stream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    else:
        if folder is None:
            raise ValueError("give a folder or Kafka bootstrap servers")
        stream = stream.format("parquet").option("path", folder)
    return triggered(stream, available_now, processing_time).start()


def compaction(spark: SparkSession, tables: Sequence[KeyedTable], every_seconds: float = 3600) -> Callable[[], None]:
    """A task for ``await_all`` that compacts serving tables from time to time while streams write to them."""
    due = time.monotonic() + every_seconds

    def run() -> None:
        nonlocal due
        if time.monotonic() >= due:
            for table in tables:
                table.fold(spark)
            due = time.monotonic() + every_seconds

    return run


def await_all(queries: Sequence[StreamingQuery], poll_seconds: float = 0.5, meanwhile: Callable[[], None] | None = None) -> None:
    """Wait until every query in ``queries`` ends; if one fails, stop the
    others and raise its error.  ``meanwhile`` is called between the checks.

    Only these queries are watched, so other queries of the session, and
    their failures, do not affect the run.
    """
    pending = list(queries)
    try:
        while pending:
            for query in list(pending):
                if query.awaitTermination(poll_seconds):
                    pending.remove(query)
            if meanwhile and pending:
                meanwhile()
    except BaseException:
        for query in queries:
            if query.isActive:
                query.stop()
        raise


class LateDrops(StreamingQueryListener):
    """Rows dropped by the watermark in every micro-batch.

    A query object keeps only its latest progress reports; a listener gets
    all of them.  Add it with ``spark.streams.addListener`` before the queries
    start.  It holds one number per micro-batch.
    """

    def __init__(self):
        self._dropped: dict[str, dict[int, int]] = defaultdict(dict)
        self._ended: set[str] = set()
        self._news = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        dropped = sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)
        with self._news:
            batches = self._dropped[str(progress.id)]
            batches[progress.batchId] = max(dropped, batches.get(progress.batchId, 0))

    def onQueryTerminated(self, event) -> None:
        with self._news:
            self._ended.add(str(event.runId))
            self._news.notify_all()

    def per_batch(self, query: StreamingQuery, timeout: float = 60) -> list[tuple[int, int]]:
        """``(batch_id, dropped rows)`` of a query so far, summed over its
        stateful operators.  Reports arrive a little after the fact, so for a
        query that has ended this waits up to ``timeout`` seconds for the last."""
        active = query.isActive
        with self._news:
            self._news.wait_for(lambda: active or str(query.runId) in self._ended, timeout)
            return sorted(self._dropped[str(query.id)].items())


class MarketplaceStreams:
    """The four pipeline queries over two topic streams, run together.

    ``minute_table`` and ``product_table`` are the serving tables the metric
    queries upsert into; ``root`` holds one checkpoint folder per query.
    """

    def __init__(
        self,
        spark: SparkSession,
        order_records: DataFrame,
        payment_records: DataFrame,
        minute_table: KeyedTable,
        product_table: KeyedTable,
        root: str,
        dead_letter_folder: str | None = None,
        dead_letter_servers: str | None = None,
        watermark: str = config.WATERMARK_DELAY,
        scope: str = "global",
    ):
        self.spark = spark
        self.order_records = order_records
        self.payment_records = payment_records
        self.minute_table = minute_table
        self.product_table = product_table
        self.root = root.rstrip("/")
        self.dead_letter_folder = dead_letter_folder or f"{self.root}/dead_letter"
        self.dead_letter_servers = dead_letter_servers
        self.watermark = watermark
        self.scope = scope

    def start(self, available_now: bool = True, processing_time: str | None = None) -> list[StreamingQuery]:
        cp = f"{self.root}/checkpoints"
        trig = {"available_now": available_now, "processing_time": processing_time}
        queries = []
        try:
            queries.append(
                start_minute_sink(
                    order_minute_updates(self.order_records, self.watermark, self.scope),
                    self.minute_table, "orders", config.ORDER_METRICS, f"{cp}/orders", **trig,
                )
            )
            queries.append(
                start_minute_sink(
                    payment_minute_updates(self.payment_records, self.watermark, self.scope),
                    self.minute_table, "payments", config.PAYMENT_METRICS, f"{cp}/payments", **trig,
                )
            )
            queries.append(
                start_product_sink(
                    product_window_updates(self.order_records, self.watermark, self.scope),
                    self.product_table, f"{cp}/products", **trig,
                )
            )
            queries.append(
                start_dead_letter_sink(
                    reject_stream(self.order_records, self.payment_records),
                    f"{cp}/dead_letter",
                    folder=self.dead_letter_folder,
                    bootstrap_servers=self.dead_letter_servers,
                    **trig,
                )
            )
        except BaseException:
            for q in queries:
                q.stop()
            raise
        return queries

    def run(self, compact_every_seconds: float | None = None) -> None:
        """A bounded run: process all available input, then stop.  The serving
        tables can be compacted meanwhile."""
        tables = (self.minute_table, self.product_table)
        task = compaction(self.spark, tables, compact_every_seconds) if compact_every_seconds is not None else None
        await_all(self.start(available_now=True), meanwhile=task)
