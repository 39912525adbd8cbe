"""Reports against plain Python versions, and the laws they promise."""

from __future__ import annotations

import collections
import datetime as dt
import hashlib
import json
import math

from marketpulse.functions.schemas import OFFSET_SNAPSHOTS_SCHEMA
from marketpulse.operators import load, related, rollup
from marketpulse.plans import events, monitoring, reports
from marketpulse.sources import tables

NINE = dt.datetime(2027, 3, 14, 9)
FIVE = dt.timedelta(minutes=5)


def test_related_products_with_a_user_who_bought_everything(spark):
    """Made-up orders; in blocks of three products the busy user meets itself in many pairs of blocks."""
    baskets = [("all", f"p{i}") for i in range(40)] + [(f"u{i}", f"p{i * k % 23}") for i in range(60) for k in (1, 2, 5)]
    baskets += [("alone", "rare"), ("All", "p1"), ("All", "P1")] + baskets[:50]
    buyers = collections.defaultdict(set)
    for user, product in baskets:
        buyers[product].add(user)
    expected = []
    for product, own in buyers.items():
        others = [(-len(own & b) / len(own | b), other, len(own & b)) for other, b in buyers.items() if other != product and own & b]
        expected += [(product, rank, other, shared, -s) for rank, (s, other, shared) in enumerate(sorted(others)[:10], 1)]
    orders = spark.createDataFrame(baskets, "user_id string, product_id string")
    assert sorted(map(tuple, related.related_products(orders, block_products=3).collect())) == sorted(expected)


def readings(spark, rows):
    return spark.createDataFrame([(NINE + dt.timedelta(seconds=s), "readers", "t", p, end, done) for s, p, end, done in rows], OFFSET_SNAPSHOTS_SCHEMA)


def test_missing_readings_delay_growth_but_lose_none(spark):
    """Partition 0 isn't read from 9:04 to 9:12; partition 1 is never committed."""
    log = readings(spark, [(0, 0, 100, 40), (0, 0, 100, 40), (240, 0, 400, 100), (720, 0, 1300, None), (885, 0, 1600, 700), *((t, 1, 50 + t, None) for t in range(0, 900, 60))])
    p95 = spark.createDataFrame([(NINE + FIVE, 0.25)], "ts timestamp, p95 double")
    rows = sorted(map(tuple, load.load_report(log, p95).collect()))
    assert [r[0] for r in rows] == [NINE, NINE + FIVE, NINE + 2 * FIVE]
    assert [round(r[3] * 300) for r in rows] == [300 + 240, 300, 1200 + 300]
    assert [round(r[4] * 300) for r in rows] == [60, 0, 600]
    assert [r[5:] for r in rows] == [(300, 0.25), (300, None), (900, None)]


def test_load_report_matches_readings_one_by_one(spark, table_dir):
    series = collections.defaultdict(dict)
    for r in tables.offset_snapshots(spark, table_dir).collect():
        series[r.consumer_group, r.topic, r.partition][r.ts] = (r.end_offset, r.committed_offset)
    series = {k: sorted(v.items()) for k, v in series.items()}
    p95 = {r.ts: r.p95 for r in monitoring.latency_p95(spark, table_dir).collect()}

    def at(log, instant):
        earlier = [value for ts, value in log if ts < instant]
        return earlier[-1] if earlier else log[0][1]

    for row in reports.load_report(spark, table_dir).collect():
        start, end = row.window_start, row.window_start + FIVE
        appended = consumed = lag = 0
        for (group, topic, _), log in series.items():
            if (group, topic) == (row.consumer_group, row.topic):
                appended += at(log, end)[0] - at(log, start)[0]
                committed = [x for x in log if x[1][1] is not None]
                if committed:
                    consumed += at(committed, end)[1] - at(committed, start)[1]
                    if committed[0][0] < end:
                        lag += at(committed, end)[0] - at(committed, end)[1]
        assert (round(row.appended_per_s * 300), round(row.consumed_per_s * 300), row.lag or 0, row.api_p95) == (appended, consumed, lag, p95.get(end))


def test_rollup_counts_a_buyer_of_two_hours_once_a_day(spark):
    """Made-up orders; region and product differ by case and white space."""
    later = NINE + dt.timedelta(hours=1)
    bought = [("ann", "a", "X", NINE, 1.0), ("ann", "a", "X", later, 2.0), ("bo", "a ", "x", NINE, math.inf), ("ann", "a", "x", NINE, 4.0)]
    rows = spark.createDataFrame(bought, "user_id string, region string, product_id string, event_time timestamp, amount double")
    expected = {}
    for user, region, product, time, amount in bought:
        for period in (f"{time:%Y-%m-%dT%H}", f"{time:%Y-%m-%d}"):
            for key in {(period, r, p) for r in (region, "") for p in (product, "")}:
                orders, revenue, buyers = expected.get(key, (0, 0.0, set()))
                expected[key] = orders + 1, revenue + amount, buyers | {user}
    found = {(r.period, r.region, r.product_id): (r.orders, r.revenue, r.buyers) for r in rollup.sales_rollup(rows).collect()}
    assert found == {k: (n, revenue, len(buyers)) for k, (n, revenue, buyers) in expected.items()}
    assert rollup.sales_rollup(rows.limit(0)).count() == 0
