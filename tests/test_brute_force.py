"""Queries without exact SQL, checked against brute-force versions of what they promise."""

import datetime
from dataclasses import replace

import duckdb
import pytest
from pyspark.sql import functions as F

from orderdesk import jobs
from orderdesk.plans import loads, report, summaries_sql
from orderdesk.plans.summaries import order_totals
from orderdesk.sources.tables import OrderTables


def _con(folder):
    con = duckdb.connect()
    for t in ["purchase_orders", "order_items", "deliveries", "customers", "customer_companies", "incoming_orders"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(params=["small_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_within_the_rank_error(spark, folder):
    values = sorted(r[0] for r in order_totals(OrderTables.read(spark, folder))
                    .select(F.col("total_amount").cast("double")).collect())
    n = len(values)
    for row in jobs.approx_order_value_quantiles(spark, folder).collect():
        lo = sum(v < row.value for v in values)
        hi = sum(v <= row.value for v in values)
        target = row.quantile * n
        assert row.value in values
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_products_within_five_percent(spark, folder):
    exact = dict(_con(folder).sql(summaries_sql.DISTINCT_PRODUCTS_BY_MONTH_SQL).fetchall())
    got = {r.month: r.products for r in jobs.approx_distinct_products_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_heavy_hitters_meet_their_bounds(spark, folder):
    counts = dict(_con(folder).sql(
        "SELECT product, count(*) FROM (SELECT DISTINCT id, product FROM order_items) "
        "WHERE product IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.product: r.count_estimate for r in jobs.approx_top_products(spark, folder).collect()}
    assert len(got) <= 20
    assert all(p in got for p, c in counts.items() if c > n / 20)
    assert all(abs(got[p] - counts[p]) <= 0.001 * n for p in got)
    assert all(counts[p] >= n / 40 for p in got)


def test_upsert_delta_equals_comparing_whole_reports(spark, folder):
    tables = OrderTables.read(spark, folder)
    merged = loads.upsert_orders(tables.purchase_orders, tables.incoming_orders)
    brute = loads.report_delta(report.order_report(tables),
                               report.order_report(replace(tables, purchase_orders=merged)))
    fast = jobs.report_delta_after_upsert(spark, folder)
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, brute.collect()))


def test_daily_stream_counts_lie_between_non_late_and_all_rows(spark, small_folder):
    rows = _con(small_folder).sql("""
        SELECT id, try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS t FROM purchase_orders
        WHERE regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]Z')
    """).fetchall()
    raw = _con(small_folder).sql("SELECT id, created_at FROM purchase_orders").fetchall()
    valid = {i: t for i, t in rows if t is not None}
    newest, on_time, every = None, {}, {}
    for i, text in raw:
        t = valid.get(i) if text is not None and i in valid else None
        if t is None:
            continue
        late = newest is not None and t < newest - datetime.timedelta(hours=48)
        newest = t if newest is None or t > newest else newest
        every.setdefault(t.date(), set()).add(i)
        if not late:
            on_time.setdefault(t.date(), set()).add(i)
    got = {r.day: r.orders for r in jobs.streaming_daily_orders(spark, small_folder).collect()}
    for day, ids in every.items():
        assert len(on_time.get(day, ())) <= got.get(day, 0) <= len(ids)
