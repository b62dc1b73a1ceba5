"""Reports over bucketed tables: the same rows, and no shuffle of orders, items or deliveries."""

from collections import Counter
from dataclasses import replace

import pytest

from orderdesk.operators.amounts import item_delivery_totals
from orderdesk.plans import order_store
from orderdesk.plans.report import order_report
from orderdesk.plans.summaries import order_totals
from orderdesk.schemas import DELIVERIES, ORDER_ITEMS, PURCHASE_ORDERS
from orderdesk.sources.tables import OrderTables


def rows(df):
    return Counter(map(repr, df.collect()))


@pytest.fixture(scope="module")
def odd(spark, odd_folder):
    return OrderTables.read(spark, odd_folder)


@pytest.fixture(scope="module")
def store(spark, odd, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("it's a store"))
    order_store.store_orders(spark, odd, target)
    return target


@pytest.fixture
def large(spark):
    """Plans as for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_items_meet_their_deliveries_without_a_shuffle(spark, odd, store, large):
    stored = order_store.stored_item_totals(spark, store)
    assert shuffles(stored) == 0
    assert rows(stored) == rows(item_delivery_totals(odd.order_items, odd.deliveries))


def test_order_totals_shuffle_only_subtotals(spark, odd, store, large):
    stored = order_store.stored_order_totals(spark, store)
    assert shuffles(stored) == 1 < shuffles(order_totals(odd))
    assert rows(stored) == rows(order_totals(odd))


@pytest.mark.parametrize("compat", [False, True])
def test_the_stored_report_is_the_report(spark, odd, store, compat):
    assert rows(order_store.stored_order_report(spark, odd, store, compat)) == rows(order_report(odd, compat))


def test_another_session_finds_the_buckets(spark, odd, store, large):
    want = rows(order_store.stored_order_totals(spark, store))
    for (name,) in [(r.tableName,) for r in spark.sql("SHOW TABLES LIKE 'orderdesk_*'").collect()]:
        spark.sql(f"DROP TABLE {name}")  # the entry only: the files stay
    again = order_store.stored_order_totals(spark, store)
    assert shuffles(again) == 1 and rows(again) == want


def test_other_bucket_counts_and_empty_tables(spark, odd, tmp_path):
    order_store.store_orders(spark, odd, str(tmp_path / "few"), buckets=3)
    assert rows(order_store.stored_order_totals(spark, str(tmp_path / "few"))) == rows(order_totals(odd))
    empty = replace(odd, purchase_orders=spark.createDataFrame([], PURCHASE_ORDERS), order_items=spark.createDataFrame([], ORDER_ITEMS),
                    deliveries=spark.createDataFrame([], DELIVERIES))
    order_store.store_orders(spark, empty, str(tmp_path / "empty"))
    assert order_store.stored_order_report(spark, odd, str(tmp_path / "empty")).count() == 0
