"""Each job against its reference SQL in DuckDB over the same tables.

Runs on the smallest shipped tables and on the copy with nulls, repeated
rows and repeated keys.
"""

import datetime
import decimal
import importlib

import duckdb
import pytest

from orderdesk import jobs

TABLES = ["purchase_orders", "order_items", "deliveries", "customers", "customer_companies", "incoming_orders"]
SQL_MODULES = ["orderdesk.plans.report_sql", "orderdesk.plans.summaries_sql", "orderdesk.operators.checks_sql",
               "orderdesk.plans.loads_sql"]

NAMES = [
    "order_report", "order_report_compat", "order_page", "order_page_compat", "order_totals", "order_totals_compat",
    "order_report_search", "match_count", "page_summary", "page_summary_compat", "newest_first", "page_slice",
    "name_search", "name_search_compat", "product_search", "utc_date_range", "local_date_range", "combined_filter",
    "item_delivery_totals", "order_lines_join", "customer_lookup", "company_lookup", "order_date_labels",
    "amount_labels", "daily_order_summary", "monthly_company_revenue", "customer_value_ranking", "top_products",
    "fulfilment_by_customer", "delivery_split_profile", "basket_size_profile", "product_price_range",
    "local_day_shift_by_month", "undelivered_orders", "revenue_rollup", "over_delivery_audit", "orphan_audit",
    "late_arrival_audit", "duplicate_order_names", "product_name_variants", "merged_order_groups",
    "customer_master", "company_master", "customer_public_view", "customer_order_history",
    "first_last_order_per_customer", "constraint_check", "card_list_audit", "ingest_orders", "load_order_tables",
    "load_customer_documents", "incremental_order_load", "order_upsert",
    "all_pages_export", "report_export_by_month", "order_search_page", "item_fulfilment_by_product", "customer_order_positions",
    "order_search_page_summary", "customer_retention", "unknown_customer_repair", "coded_report_differences",
    "nightly_order_refresh", "products_ordered_together", "active_customers", "repeated_orders", "price_slip_audit",
    "archive_old_orders", "customer_erasure", "last_order_page", "indexed_order_search", "stored_order_report",
]


def sql_for(name):
    for module in SQL_MODULES:
        sql = getattr(importlib.import_module(module), name.upper() + "_SQL", None)
        if sql:
            return sql
    raise KeyError(name)


def norm(v):
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def compare(spark, folder, name, con):
    got = sorted((norm(tuple(r)) for r in getattr(jobs, name)(spark, folder).collect()), key=repr)
    want = sorted((norm(r) for r in con.sql(sql_for(name)).fetchall()), key=repr)
    assert len(got) == len(want), name
    assert got == want, name


@pytest.fixture(scope="module")
def small_duck(small_folder):
    return duck(small_folder)


@pytest.fixture(scope="module")
def odd_duck(odd_folder):
    return duck(odd_folder)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_folder, small_duck, name):
    compare(spark, small_folder, name, small_duck)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd_folder, odd_duck, name):
    compare(spark, odd_folder, name, odd_duck)


def _page_rows(con, sql):
    cur = con.sql(sql)
    return [dict(zip(cur.columns, r)) for r in cur.fetchall()]


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= 1e-9 * max(1.0, abs(float(b)))
    return a == b


@pytest.mark.parametrize("folder_fixture", ["small_folder", "odd_folder"])
def test_json_pages_match_the_page_sql(spark, request, folder_fixture):
    import json
    from orderdesk.plans import report_sql, summaries_sql
    folder = request.getfixturevalue(folder_fixture)
    con = duck(folder)
    total = con.sql(summaries_sql.PAGE_SUMMARY_COMPAT_SQL).fetchall()[0][1]

    doc = json.loads(jobs.order_page_json(spark, folder).first().page)
    assert (doc["current_page"], doc["total"], doc["from"], doc["to"], doc["per_page"], doc["last_page"]) == (
        1, total, 1, min(5, total), 5, -(-total // 5))
    want = _page_rows(con, report_sql.ORDER_PAGE_SQL)
    keys = ["order_id", "customer_id", "order_name", "customer_company", "customer_name", "order_date",
            "delivered_amount_float", "delivered_amount", "total_amount_float", "total_amount"]
    assert len(doc["data"]) == len(want)
    for got, row in zip(doc["data"], want):
        assert all(_close(got.get(k), row[k]) for k in keys)

    coded = json.loads(jobs.order_page_json_compat(spark, folder).first().page)
    assert coded["to"] == 5 and coded["last_page"] == total // 5 and coded["total"] == total
    want = _page_rows(con, report_sql.ORDER_PAGE_COMPAT_SQL)
    for got, row in zip(coded["data"], want):
        assert got["ID"] == "" and got.get("CustomerID") == (row["customer_id"] or None)
        assert "order_id" not in got and "customer_id" not in got
        for k in keys[2:]:
            value = row[k]
            if value in (None, "", 0, 0.0):
                assert k not in got
            else:
                assert _close(got[k], value)


@pytest.mark.parametrize("name", ["order_report", "order_report_compat", "order_lines_join", "customer_lookup",
                                  "customer_order_positions"])
def test_salted_paths_with_many_hot_keys(spark, small_folder, small_duck, monkeypatch, name):
    from orderdesk.operators import skew
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
    compare(spark, small_folder, name, small_duck)
