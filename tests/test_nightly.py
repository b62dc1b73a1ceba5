"""The nightly refresh: rejected orders, reruns, and stops between its writes. All orders are made up."""

from dataclasses import replace

import pytest

from orderdesk.plans import nightly
from orderdesk.schemas import PURCHASE_ORDERS
from orderdesk.sources.tables import OrderTables


@pytest.fixture
def tables(spark, small_folder):
    orders = [(1, "2020-01-01T00:00:00Z", "one", "a"), (2, "not a time", "two", "a"), (3, "2020-01-03T00:00:00Z", "three", "b")]
    batch = [(1, "2020-01-01T00:00:00Z", "renamed", "a"), (1, "2020-01-01T00:00:00Z", "renamed", "a"), (3, "2020-13-01T00:00:00Z", "bad", "b"),
             (4, "2020-01-04T00:00:00Z", "", ""), (5, "2020-01-05T00:00:00Z", None, "x" * 129)]
    return replace(OrderTables.read(spark, small_folder), purchase_orders=spark.createDataFrame(orders, PURCHASE_ORDERS),
                   incoming_orders=spark.createDataFrame(batch, PURCHASE_ORDERS))


def names(rows, key):
    return {r[key]: r.order_name for r in rows.collect()}


def published(spark, target):
    folder = nightly.published_folder(spark, target)
    return names(spark.read.parquet(f"{folder}/orders"), "id"), names(spark.read.parquet(f"{folder}/report"), "order_id")


def test_broken_orders_change_nothing_and_are_kept(spark, tables, tmp_path):
    target = str(tmp_path)
    report = names(nightly.nightly_order_refresh(spark, tables, target), "order_id")
    assert report == {1: "renamed", 3: "three", 4: ""}
    assert published(spark, target) == ({**report, 2: "two"}, report)
    rejected = spark.read.parquet(f"{nightly.published_folder(spark, target)}/rejected").collect()
    assert {r.id: {tuple(b) for b in r.broken_rules} for r in rejected} == {
        3: {("created_at", "bad_time")}, 5: {("order_name", "null"), ("customer_id", "too_long")}}
    # The next night goes on from here; the same batch again changes nothing.
    again = nightly.nightly_order_refresh(spark, nightly.published_tables(spark, target, tables), target)
    assert names(again, "order_id") == report
    nothing = replace(nightly.published_tables(spark, target, tables), incoming_orders=tables.incoming_orders.limit(0))
    assert names(nightly.nightly_order_refresh(spark, nothing, target), "order_id") == report


@pytest.mark.parametrize("step", ["upsert_orders", "order_report", "publish"])
def test_a_stop_leaves_the_old_orders_with_the_old_report(spark, tables, tmp_path, monkeypatch, step):
    target = str(tmp_path)
    nightly.nightly_order_refresh(spark, replace(tables, incoming_orders=tables.incoming_orders.limit(0)), target)
    before = published(spark, target)

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(nightly, step, stopped)
        with pytest.raises(RuntimeError):
            nightly.nightly_order_refresh(spark, tables, target)
    assert published(spark, target) == before and before[1][1] == "one"
    nightly.nightly_order_refresh(spark, tables, target)
    assert published(spark, target)[1] == {1: "renamed", 3: "three", 4: ""}
