import collections
import datetime as dt

from pyspark.sql import functions as F

from marketpulse.operators import  metrics
from marketpulse.plans import events, monitoring
from marketpulse.sources import tables
from tests import brute


def _brute_valid(spark, table_dir, payments):
    read = tables.payment_messages if payments else tables.order_messages
    raw = [r.asDict() for r in read(spark, table_dir).collect()]
    valid = [r for r in brute.checked_rows(raw, payments) if r["error_reason"] is None]
    for r in valid:
        r["instant"] = brute.event_instant(r["event_time"])
        r["broker_ts"] = r["broker_ts"].replace(tzinfo=None)
    return valid


def test_dedup_keeps_first_delivered_copy(spark, table_dir):
    expected = brute.first_delivered(_brute_valid(spark, table_dir, False))
    got = {r.event_id: r for r in events.dedup_orders(spark, table_dir).collect()}
    assert set(got) == set(expected)
    for key, row in got.items():
        assert (row.partition, row.offset) == (expected[key]["partition"], expected[key]["offset"])


def test_order_minutes_match_row_by_row(spark, table_dir):
    kept = brute.first_delivered(_brute_valid(spark, table_dir, False)).values()
    counts, sums = collections.Counter(), collections.defaultdict(float)
    for r in kept:
        minute = brute.floor_to(r["instant"], 60)
        counts[minute] += 1
        sums[minute] += r["amount"]
    got = {r.window_start: r for r in events.order_minute_metrics(spark, table_dir).collect()}
    assert set(got) == set(counts)
    for minute, row in got.items():
        assert row.orders == counts[minute]
        assert brute.same_double(row.revenue, sums[minute])


def test_payment_minutes_match_row_by_row(spark, table_dir):
    kept = brute.first_delivered(_brute_valid(spark, table_dir, True)).values()
    counts, ok = collections.Counter(), collections.Counter()
    for r in kept:
        minute = brute.floor_to(r["instant"], 60)
        counts[minute] += 1
        ok[minute] += r["status"] == "succeeded"
    got = {r.window_start: r for r in events.payment_minute_metrics(spark, table_dir).collect()}
    assert set(got) == set(counts)
    for minute, row in got.items():
        assert row.payments == counts[minute]
        assert brute.same_double(row.payment_success_rate, ok[minute] / counts[minute] * 100)


def test_product_windows_match_row_by_row(spark, table_dir):
    kept = brute.first_delivered(_brute_valid(spark, table_dir, False)).values()
    counts, sums = collections.Counter(), collections.defaultdict(float)
    for r in kept:
        key = (brute.floor_to(r["instant"], 300), r["product_id"])
        counts[key] += 1
        sums[key] += r["amount"]
    got = {(r.window_start, r.product_id): r for r in events.product_five_minute_metrics(spark, table_dir).collect()}
    assert set(got) == set(counts)
    for key, row in got.items():
        assert row.window_end == key[0] + dt.timedelta(minutes=5)
        assert row.order_count == counts[key]
        assert brute.same_double(row.revenue, sums[key])


def test_unpivot_leaves_out_what_a_minute_lacks(spark):
    noon = dt.datetime(2027, 3, 14, 12)
    wide = [(noon, 2, 50.0), (noon.replace(hour=13), None, 0.0), (noon.replace(hour=14), None, None)]
    rows = spark.createDataFrame(wide, "window_start timestamp, payments bigint, payment_success_rate double")
    got = {(r.window_start.hour, r.metric_name, r.metric_value) for r in metrics.unpivot_metrics(rows, ("payments", "payment_success_rate")).collect()}
    assert got == {(12, "payments", 2.0), (12, "payment_success_rate", 50.0), (13, "payment_success_rate", 0.0)}


def test_unpivot_minute_metrics_layout(spark, small_tables):
    long = events.unpivot_minute_metrics(spark, small_tables)
    assert long.columns == ["window_start", "metric_name", "metric_value"]
    assert long.groupBy("window_start", "metric_name").count().where("count > 1").count() == 0
    names = {r.metric_name for r in long.select("metric_name").distinct().collect()}
    assert names == {"orders", "revenue", "payments", "payment_success_rate"}


def test_quality_report_laws(spark, table_dir):
    report = events.ingest_quality_report(spark, table_dir).collect()
    assert {r.topic for r in report} == {"orders.v1", "payments.v1"}
    for r in report:
        assert r.messages == r.rejected + r.valid
        assert r.valid == r.events + r.duplicates
    by_topic = {r.topic: r for r in report}
    assert by_topic["orders.v1"].events == events.dedup_orders(spark, table_dir).count()
    assert by_topic["payments.v1"].rejected == events.rejected_payments(spark, table_dir).count()


def test_reject_reason_counts_sum_to_rejects(spark, table_dir):
    counts = events.reject_reason_counts(spark, table_dir)
    total = counts.agg(F.sum("rejects")).collect()[0][0]
    assert total == events.union_rejects(spark, table_dir).count()


def test_partition_offsets_count_each_offset_once(spark, table_dir):
    got = {(r.topic, r.partition): r for r in events.topic_partition_offsets(spark, table_dir).collect()}
    raw = tables.order_messages(spark, table_dir).unionByName(tables.payment_messages(spark, table_dir)).collect()
    offsets = collections.defaultdict(set)
    for r in raw:
        offsets[(r.topic, r.partition)].add(r.offset)
    assert set(got) == set(offsets)
    for key, row in got.items():
        assert row.messages == len(offsets[key])
        assert (row.first_offset, row.last_offset) == (min(offsets[key]), max(offsets[key]))


def test_latency_quantiles_stay_within_their_rank_band(spark, table_dir):
    from marketpulse.plans import monitoring

    requests = {tuple(r) for r in tables.api_requests(spark, table_dir).collect()}
    groups = collections.defaultdict(list)
    for ts, _instance, _method, path, _status, duration in requests:
        groups[(path, brute.floor_to(ts.replace(tzinfo=None) if ts.tzinfo else ts, 300))].append(duration)
    got = monitoring.latency_quantiles_by_path(spark, table_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.path, r.window_start)]
        n = len(values)
        assert r.requests == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            at_most = sum(1 for x in values if x <= v)
            below = sum(1 for x in values if x < v)
            assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n, (r.path, q)


def test_reconciliation_splits_an_order_with_very_many_payments(spark):
    from marketpulse.operators import reconcile

    # Made-up orders and payments: a third of all payments name order 0, every eleventh an order that never arrived.
    orders = spark.sql("select concat('o', id) order_id, 10.0D amount, now() broker_ts, 0 partition, id offset from range(100)")
    payments = spark.sql("""select concat('p', id) event_id, concat('p', id) payment_id, 'ok' status, id % 4 + 8.0D amount,
        case when id % 3 = 0 then 'o0' when id % 11 = 0 then 'gone' else concat('o', id % 100) end order_id,
        timestamp_seconds(id div 500 * 60) event_time from range(3000)""")
    found = reconcile.reconcile_payments(orders, payments)
    orphans = [i for i in range(3000) if i % 3 and i % 11 == 0]
    expected = {f"p{i}": "amount differs" for i in range(3000) if i % 4 != 2} | {f"p{i}": "order not found" for i in orphans}
    assert {r.event_id: r.issue for r in found.collect()} == expected and found.count() == len(expected)
    minutes = reconcile.orphan_payment_minutes(orders, payments).orderBy("window_start").collect()
    assert [(r.payments, r.amount) for r in minutes] == [
        (len(own), sum(i % 4 + 8.0 for i in own)) for own in ([i for i in orphans if i // 500 == m] for m in range(6))
    ]


def test_only_used_columns_are_deduplicated_and_requests_are_pruned(spark, small_tables):
    plan = events.order_minute_metrics(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    groups = [line for line in plan.splitlines() if "Aggregate [event_id" in line]
    assert groups and not any(name in line for line in groups for name in ("user_id", "region", "product_id"))
    scan = monitoring.request_rate(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ts" in scan
