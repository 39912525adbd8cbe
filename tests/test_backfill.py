import json

from marketpulse.functions.schemas import MINUTE_METRICS_KEY
from marketpulse.plans import backfill, events
from marketpulse.sources import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_minute_backfill_replaces_by_key_and_is_replay_safe(spark, small_tables, tmp_path):
    stored = tables.minute_metrics(spark, small_tables)
    args = (spark, tables.order_messages(spark, small_tables), tables.payment_messages(spark, small_tables))
    first = backfill.backfill_minute_metrics(*args, stored, str(tmp_path / "a"), dead_letter_path=str(tmp_path / "dl"))
    again = backfill.backfill_minute_metrics(*args, stored, str(tmp_path / "b"))
    reapplied = backfill.backfill_minute_metrics(*args, first, str(tmp_path / "c"))
    assert _rows(first) == _rows(again) == _rows(reapplied)

    new = events.unpivot_minute_metrics(spark, small_tables)
    new_keys = {(r.window_start, r.metric_name) for r in new.collect()}
    kept = [r for r in stored.collect() if (r.window_start, r.metric_name) not in new_keys]
    assert sorted(_rows(new) + [tuple(r) for r in kept]) == _rows(first)
    assert first.groupBy(*MINUTE_METRICS_KEY).count().where("count > 1").count() == 0

    dead = sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in spark.read.parquet(str(tmp_path / "dl")).collect())
    rejects = sorted(
        json.dumps({k: v for k, v in r.asDict().items() if v is not None}, sort_keys=True)
        for r in events.union_rejects(spark, small_tables).collect()
    )
    assert dead == rejects


def test_product_backfill_replaces_by_key(spark, small_tables, tmp_path):
    stored = tables.product_window_metrics(spark, small_tables)
    merged = backfill.backfill_product_metrics(spark, tables.order_messages(spark, small_tables), stored, str(tmp_path / "p"))
    new = {(r.window_start, r.window_end, r.product_id): r for r in events.product_five_minute_metrics(spark, small_tables).collect()}
    got = {(r.window_start, r.window_end, r.product_id): r for r in merged.collect()}
    for key, row in new.items():
        assert (got[key].order_count, got[key].revenue) == (row.order_count, row.revenue)
    for row in stored.collect():
        key = (row.window_start, row.window_end, row.product_id)
        if key not in new:
            assert tuple(got[key]) == tuple(row)
    assert len(got) == len(new) + sum(1 for r in stored.collect() if (r.window_start, r.window_end, r.product_id) not in new)


def test_backfilled_reads_serve_the_merged_tables(spark, small_tables):
    summary = backfill.backfilled_summary(spark, small_tables).collect()
    assert len(summary) == 1
    top = backfill.backfilled_top_products(spark, small_tables).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all(a.revenue >= b.revenue for a, b in zip(top, top[1:]))
