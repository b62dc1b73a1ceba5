"""Archiving, forgetting customers and exact medians, with reruns and stops."""

from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderdesk.operators.medians import group_medians
from orderdesk.plans import upkeep
from orderdesk.plans.report import order_report
from orderdesk.schemas import DELIVERIES, ORDER_ITEMS, PURCHASE_ORDERS
from orderdesk.sources.tables import OrderTables


def rows(df):
    return Counter(map(repr, df.collect()))


@pytest.fixture(scope="module")
def odd(spark, odd_folder):
    return OrderTables.read(spark, odd_folder)


def test_each_row_is_live_or_archived_and_the_reports_add_up(spark, odd, tmp_path):
    target = str(tmp_path)
    first = sorted(map(tuple, upkeep.archive_old_orders(spark, odd, target, "2020-06-01").collect()))
    live, archived = upkeep.live_tables(spark, target, odd), upkeep.archived_tables(spark, target, odd)
    for name in upkeep.ARCHIVED_TABLES:
        assert rows(getattr(live, name)) + rows(getattr(archived, name)) == rows(getattr(odd, name))
    assert rows(order_report(live)) + rows(order_report(archived)) == rows(order_report(odd))
    # A rerun moves nothing; a later day moves more, and the archive keeps what it had.
    again = upkeep.archive_old_orders(spark, odd, target, "2020-06-01", go_on=True)
    assert sorted(map(tuple, again.collect())) == first
    upkeep.archive_old_orders(spark, odd, target, "2021-01-01", go_on=True)
    later = upkeep.archived_tables(spark, target, odd)
    assert rows(archived.deliveries) < rows(later.deliveries)
    assert rows(upkeep.live_tables(spark, target, odd).deliveries) + rows(later.deliveries) == rows(odd.deliveries)


def test_a_stop_leaves_the_published_tables(spark, odd, tmp_path, monkeypatch):
    target = str(tmp_path)
    upkeep.archive_old_orders(spark, odd, target, "2020-01-01")
    before = rows(upkeep.live_tables(spark, target, odd).purchase_orders)

    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(upkeep, "publish", stopped)
    with pytest.raises(RuntimeError):
        upkeep.archive_old_orders(spark, odd, target, "2021-06-01", go_on=True)
    assert rows(upkeep.live_tables(spark, target, odd).purchase_orders) == before


def test_archiving_empty_tables(spark, odd, tmp_path):
    empty = replace(odd, purchase_orders=spark.createDataFrame([], PURCHASE_ORDERS),
                    order_items=spark.createDataFrame([], ORDER_ITEMS), deliveries=spark.createDataFrame([], DELIVERIES))
    done = upkeep.archive_old_orders(spark, empty, str(tmp_path), "2021-01-01").collect()
    assert sorted(map(tuple, done)) == [(name, 0, 0) for name in sorted(upkeep.ARCHIVED_TABLES)]


def test_forgotten_customers_are_in_no_table_and_no_order_is_lost(spark, odd, tmp_path):
    # Invented orders that name one customer in several spellings.
    orders = [(1, "2020-01-01T00:00:00Z", "a", " CU1 "), (2, "2020-01-01T00:00:00Z", "b", "cu1"), (2, "2020-01-01T00:00:00Z", "b", "cu1"),
              (3, "bad", "c", None), (4, "2020-01-01T00:00:00Z", "d", "cu12")]
    tables = replace(odd, purchase_orders=spark.createDataFrame(orders, PURCHASE_ORDERS))
    ids = ["cu1", "nobody"]
    done = {(r.user_id, r.table_name): r.affected_rows for r in upkeep.customer_erasure(spark, tables, str(tmp_path), ids).collect()}
    assert len(done) == 6 and done["cu1", "purchase_orders"] == 3 and done["nobody", "purchase_orders"] == 0
    left = upkeep.erased_tables(spark, str(tmp_path), tables)
    assert sorted((r.id, r.customer_id) for r in left.purchase_orders.where("id <> 3").collect()) == [(1, ""), (2, ""), (2, ""), (4, "cu12")]
    assert left.purchase_orders.where("id = 3 and customer_id is null").count() == 1
    assert upkeep.customer_erasure(spark, left, str(tmp_path), ids).agg(F.sum("affected_rows")).first()[0] == 0


def test_medians_of_every_size_of_number(spark):
    groups = {"one": ["-0.0001"], "even": ["3", "1", "2", "2.5"], "signs": ["-99999999999999.9999", "-1", "-0.5", "99999999999999.9999"],
              "close": ["100.0001", "100.0002", "100.0003", "200", "0"], "same": ["7"] * 5, "low": ["-100.01", "-100", "-99.9999"]}
    data = [(k, Decimal(v)) for k, values in groups.items() for v in values] + [("one", None), (None, Decimal(1))]
    found = group_medians(spark.createDataFrame(data, "k string, v decimal(18,4)"), "k", "v", "m").collect()
    assert {r.k: r.m for r in found} == {k: sorted(map(Decimal, v))[(len(v) + 1) // 2 - 1] for k, v in groups.items()}
