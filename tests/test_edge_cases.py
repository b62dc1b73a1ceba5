"""Edge cases on small rows invented for the tests."""

import os
import tempfile
from decimal import Decimal

import pytest

from orderdesk import schemas
from orderdesk.operators import checks
from orderdesk.operators.ranking import first_distinct, newest_first_order
from orderdesk.plans import loads, paging, report
from orderdesk.plans.summaries import order_totals
from orderdesk.sources.sinks import read_written_table
from orderdesk.sources.tables import OrderTables


def make(spark, orders, items=(), deliveries=(), customers=(), companies=(), incoming=()):
    df = spark.createDataFrame
    return OrderTables(
        purchase_orders=df(list(orders), schemas.PURCHASE_ORDERS),
        order_items=df(list(items), schemas.ORDER_ITEMS),
        deliveries=df(list(deliveries), schemas.DELIVERIES),
        customers=df(list(customers), schemas.CUSTOMERS),
        customer_companies=df(list(companies), schemas.CUSTOMER_COMPANIES),
        incoming_orders=df(list(incoming), schemas.PURCHASE_ORDERS),
    )


def by_id(df, key="order_id"):
    return {r[key]: r for r in df.collect()}


def test_same_name_time_and_customer(spark):
    t = make(spark, [(1, "2021-05-01T00:00:00Z", "PO", "c"), (2, "2021-05-01T00:00:00Z", "PO", "c")],
             [(10, 1, Decimal("1"), 1, "A"), (20, 2, Decimal("2"), 1, "B")])
    assert len(report.order_report(t).collect()) == 2
    merged = report.order_report(t, compat=True).collect()
    assert len(merged) == 1 and merged[0].order_id == 1 and merged[0].total_amount == "$3.00"
    _, summary = paging.dashboard_request(t, compat=True)
    assert summary.first().total == 2


@pytest.mark.parametrize("utc, day, included", [
    ("2020-04-04T13:00:00Z", "2020-04-05", True),    # Melbourne midnight starting 5 April (UTC+11)
    ("2020-04-04T12:59:59Z", "2020-04-05", False),
    ("2020-04-05T13:59:59Z", "2020-04-05", True),    # last second of 5 April (UTC+10 after the change)
    ("2020-04-05T14:00:00Z", "2020-04-05", False),
    ("2020-10-03T14:00:00Z", "2020-10-04", True),    # midnight starting 4 October (UTC+10)
    ("2020-10-04T12:59:59Z", "2020-10-04", True),    # last second of 4 October (UTC+11 after the change)
    ("2020-10-04T13:00:00Z", "2020-10-04", False),
])
def test_local_day_bounds_on_daylight_saving_days(spark, utc, day, included):
    t = make(spark, [(1, utc, "PO", "c")])
    found = paging.searched_orders(t, None, day, day).collect()
    assert bool(found) == included


def test_search_covers_products_and_totals_all_items(spark):
    t = make(spark, [(1, "2021-05-01T00:00:00Z", "PO", "c")],
             [(10, 1, Decimal("1"), 1, "Red Tape"), (11, 1, Decimal("2"), 1, "red tape roll"),
              (12, 1, Decimal("4"), 1, "Box")])
    rows, summary = paging.dashboard_request(t, text="RED TAPE")
    got = rows.collect()
    assert len(got) == 1 and got[0].total_amount == "$7.00" and summary.first().total == 1


@pytest.mark.parametrize("text, literal, pattern", [
    ("%", [2], [1, 2, 3, 4]),
    ("_", [3], [1, 2, 3, 4]),
    ("\\", [4], []),
    ("'", [1], [1]),
])
def test_search_text_with_special_characters(spark, text, literal, pattern):
    # Invented order names holding quote, percent, underscore and backslash.
    names = {1: "O'Neil", 2: "50% off", 3: "a_b", 4: "back\\slash"}
    t = make(spark, [(i, "2021-05-01T00:00:00Z", n, "c") for i, n in names.items()])
    assert sorted(r.id for r in paging.searched_orders(t, text).collect()) == literal
    assert sorted(r.id for r in paging.coded_orders(t, text).collect()) == pattern


def test_empty_results_keep_one_summary_row(spark):
    t = make(spark, [(1, "2021-05-01T00:00:00Z", "PO", "c")])
    for kwargs in ({"text": "nothing"}, {"start": "2021-06-01", "end": "2021-05-01"}, {"page": 5}):
        rows, summary = paging.dashboard_request(t, **kwargs)
        assert rows.count() == 0 and summary.count() == 1


def test_labels_for_empty_and_half_cent_orders(spark):
    t = make(spark, [(1, "2021-05-01T00:00:00Z", "PO", "c"), (2, "2021-05-01T00:00:01Z", "PO", "c")],
             [(20, 2, Decimal("1.005"), 1, "A")])
    rows = by_id(report.order_report(t))
    assert (rows[1].total_amount, rows[1].delivered_amount) == ("$0.00", "-")
    assert rows[2].total_amount == "$1.01"


def test_lookups_with_unknown_and_repeated_keys(spark):
    # Invented customer documents; logins and passwords are placeholders.
    customers = [("known", "l", "p", "Zed", 99, None), ("known", "l", "p", "Amy", 5, None),
                 ("known", "l", "p", None, 1, None), ("nocomp", "l", "p", "Bo", 77, "[]")]
    companies = [(0, "Placeholder"), (5, "Zeta"), (5, "Alpha"), (5, None)]
    orders = [(1, "2021-05-01T00:00:00Z", "PO", "unknown"), (2, "2021-05-01T00:00:00Z", "PO", "known"),
              (3, "2021-05-01T00:00:00Z", "PO", "nocomp"), (4, "2021-05-01T00:00:00Z", "PO", " known"),
              (5, "2021-05-01T00:00:00Z", "PO", None)]
    rows = by_id(report.order_report(make(spark, orders, customers=customers, companies=companies)))
    assert len(rows) == 5
    assert (rows[1].customer_name, rows[1].customer_company) == (None, None)
    assert (rows[2].customer_name, rows[2].customer_company) == ("Amy", "Alpha")
    assert (rows[3].customer_name, rows[3].customer_company) == ("Bo", None)
    assert rows[4].customer_name is None and rows[5].customer_name is None


def test_deliveries_zero_over_and_orphans(spark):
    t = make(spark, [(1, "2021-05-01T00:00:00Z", "PO", "c"), (2, "2021-05-01T00:00:00Z", "PO", "c")],
             [(10, 1, Decimal("2"), 3, "A"), (20, 2, Decimal("1"), 1, "B"), (30, 99, Decimal("5"), 1, "orphan")],
             [(100, 10, 0), (200, 20, 4), (201, 20, -1), (300, 77, 9), (200, 20, 4)])
    rows = by_id(report.order_report(t))
    assert (rows[1].delivered_amount, rows[1].total_amount) == ("-", "$6.00")
    assert (rows[2].delivered_amount, rows[2].total_amount) == ("$3.00", "$1.00")
    assert set(rows) == {1, 2}


def test_clean_tables_load_in_one_commit_and_dirty_ones_not_at_all(spark):
    clean = make(spark, [(1, "2021-05-01T00:00:00Z", "O'Brien, \"quoted\"", "c")],
                 [(10, 1, Decimal("2"), 3, "Tape, 2\" wide")], [(100, 10, 3)])
    target = os.path.join(tempfile.mkdtemp(), "db")
    result = by_id(loads.load_order_tables(spark, clean, target), "table_name")
    assert all(r.rows_written == r.rows_read == 1 and r.violations == 0 for r in result.values())
    orders = read_written_table(spark, target, "purchase_orders", schemas.LOADED_ORDERS).first()
    assert orders.order_name == "O'Brien, \"quoted\""
    dirty = make(spark, [(1, "2021-05-01T00:00:00Z", "x" * 129, "c"), (1, "2021-05-01T00:00:00Z", "x" * 129, "c"),
                         (2, "bad", "ok", "c")],
                 [(10, 1, None, 3, "A")], [(100, 10, 3)])
    target2 = os.path.join(tempfile.mkdtemp(), "db")
    result = by_id(loads.load_order_tables(spark, dirty, target2), "table_name")
    assert all(r.rows_written == 0 for r in result.values())
    assert not os.path.exists(target2)
    found = {(r.id, r.column_name, r.rule) for r in
             checks.constraint_check({"purchase_orders": dirty.purchase_orders,
                                     "order_items": dirty.order_items}).collect()}
    assert {(1, "id", "duplicate"), (1, "order_name", "too_long"), (2, "created_at", "bad_time"),
            (10, "price_per_unit", "null")} <= found
    kept = loads.kept_violations(spark, target2).collect()
    assert {(r.table_name, r.id, r.column_name, r.rule) for r in kept} >= {
        ("purchase_orders", 1, "id", "duplicate"), ("order_items", 10, "price_per_unit", "null")}


def test_incremental_load_appends_only_a_clean_batch(spark):
    existing = make(spark, [(1, "2021-05-01T00:00:00Z", "PO", "c")]).purchase_orders
    target = os.path.join(tempfile.mkdtemp(), "orders")
    good = spark.createDataFrame([(2, "2021-05-02T00:00:00Z", "PO 2", "c")], schemas.PURCHASE_ORDERS)
    assert loads.incremental_order_load(spark, good, existing, target).count() == 0
    assert spark.read.parquet(target).count() == 1
    bad = spark.createDataFrame([(1, "2021-05-02T00:00:00Z", "PO 1", "c")], schemas.PURCHASE_ORDERS)
    assert loads.incremental_order_load(spark, bad, existing, target).first().rule == "exists"
    assert spark.read.parquet(target).count() == 1


def test_upsert_is_idempotent(spark):
    existing = spark.createDataFrame([(1, "t1", "a", "c"), (1, "t1", "a", "c"), (2, "t2", "b", "c")],
                                     schemas.PURCHASE_ORDERS)
    batch = spark.createDataFrame([(2, "t3", "B", None), (3, "t4", "c", "d")], schemas.PURCHASE_ORDERS)
    once = loads.upsert_orders(existing, batch)
    twice = loads.upsert_orders(once, batch)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [
        (1, "t1", "a", "c"), (2, "t3", "B", None), (3, "t4", "c", "d")]


def test_first_distinct_falls_back_when_copies_crowd_the_top(spark):
    # One order copied many times at the newest time, then distinct older orders.
    rows = [(1, 100)] * 20 + [(i, 100 - i) for i in range(2, 12)]
    df = spark.createDataFrame(rows, "id long, created_at long")
    got = [r.id for r in first_distinct(df, "id", newest_first_order(), 5)]
    assert got == [1, 2, 3, 4, 5]
    few = spark.createDataFrame([(1, 5), (1, 5), (2, 4)], "id long, created_at long")
    assert [r.id for r in first_distinct(few, "id", newest_first_order(), 5)] == [1, 2]


def test_paging_arguments_below_one_are_rejected(spark):
    t = make(spark, [(1, "2021-05-01T00:00:00Z", "PO", "c")])
    with pytest.raises(ValueError):
        report.order_page(t, 0, 5)
    with pytest.raises(ValueError):
        paging.page_summary(order_totals(t), 1, 0)


def test_multiset_difference_counts_repeats(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k long, v string")
    right = spark.createDataFrame([(1, "a"), (2, None)], "k long, v string")
    assert [(r.k, r._surplus) for r in loads.multiset_difference(left, right).collect()] == [(1, 1)]
    assert loads.multiset_difference(left, left).count() == 0


def test_pages_too_large_to_hold_locally_stay_distributed(spark, monkeypatch):
    from orderdesk.plans import report as report_module
    orders = [(i, f"2021-05-{1 + i % 9:02d}T00:00:0{i % 10}Z", f"PO {i}", "c") for i in range(1, 30)]
    items = [(100 + i, i, Decimal("1.5"), i, "A") for i in range(1, 30, 2)]
    t = make(spark, orders, items)
    local = sorted(map(repr, report.order_page(t, 2, 7).collect()))
    monkeypatch.setattr(report_module, "LOCAL_PAGE_ROWS", 3)
    distributed = sorted(map(repr, report.order_page(t, 2, 7).collect()))
    assert local == distributed and len(local) == 7


def test_document_load_appends_again_on_rerun(spark):
    from orderdesk.sources.documents import read_documents
    # Invented customer documents with placeholder secrets.
    t = make(spark, [], customers=[("u1", "l", "p", "Ann", 1, "[]"), ("u1", "l", "p", "Ann", 1, "[]")],
             companies=[(1, "Acme")])
    target = os.path.join(tempfile.mkdtemp(), "collections")
    first = {r.collection: r.documents_written for r in loads.load_customer_documents(spark, t, target).collect()}
    second = {r.collection: r.documents_written for r in loads.load_customer_documents(spark, t, target).collect()}
    assert first == second == {"customers": 2, "customer_companies": 1}
    assert read_documents(spark, os.path.join(target, "customers"), schemas.CUSTOMERS).count() == 4


def test_a_loaded_batch_is_among_the_orders_and_is_refused_the_second_time(spark):
    target = os.path.join(tempfile.mkdtemp(), "orders")
    loads.ingest_orders(make(spark, [(1, "2021-05-01T00:00:00Z", "PO", "c")]).purchase_orders).write.parquet(target)
    batch = spark.createDataFrame([(2, "2021-05-02T00:00:00Z", "PO 2", "c")], schemas.PURCHASE_ORDERS)
    load = lambda: loads.incremental_order_load(spark, batch, spark.read.parquet(target), target).collect()
    assert load() == []
    assert {r.id for r in spark.read.parquet(target).collect()} == {1, 2}
    assert [(r.id, r.rule) for r in load()] == [(2, "exists")]
    assert spark.read.parquet(target).count() == 2


def test_readers_get_the_merged_orders_also_after_a_rerun(spark):
    target = os.path.join(tempfile.mkdtemp(), "orders")
    old = make(spark, [(1, "2021-05-01T00:00:00Z", "old", "c"), (2, "2021-05-01T00:00:00Z", "kept", "c")]).purchase_orders
    batch = spark.createDataFrame([(1, "2021-05-02T00:00:00Z", "new", "c")], schemas.PURCHASE_ORDERS)
    for _ in range(2):
        loads.order_upsert(spark, old, batch, target)
        assert sorted((r.id, r.order_name) for r in loads.current_orders(spark, target).collect()) == [(1, "new"), (2, "kept")]
