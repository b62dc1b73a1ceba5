"""Physical plans: pushdown, top-k, salting, and no Python in the hot path."""

import re

import pytest

from orderdesk import jobs
from orderdesk.operators import skew


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    "order_report", "order_report_compat", "order_report_search", "match_count", "page_summary", "newest_first",
    "page_slice", "name_search", "name_search_compat", "product_search", "utc_date_range", "local_date_range",
    "combined_filter", "order_totals", "order_totals_compat", "item_delivery_totals", "order_lines_join",
    "customer_lookup", "company_lookup", "order_date_labels", "amount_labels", "daily_order_summary",
    "monthly_company_revenue", "customer_value_ranking", "top_products", "fulfilment_by_customer",
    "delivery_split_profile", "basket_size_profile", "product_price_range", "local_day_shift_by_month",
    "undelivered_orders", "revenue_rollup", "over_delivery_audit", "orphan_audit", "late_arrival_audit",
    "duplicate_order_names", "product_name_variants", "merged_order_groups", "constraint_check",
    "customer_master", "company_master", "customer_public_view", "card_list_audit", "customer_order_history",
    "first_last_order_per_customer", "approx_order_value_quantiles", "approx_distinct_products_by_month",
    "approx_top_products", "report_delta_after_upsert",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, small_folder, name):
    plan = plan_text(getattr(jobs, name)(spark, small_folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan, (name, marker)


def test_date_bounds_reach_the_parquet_reader(spark, small_folder):
    for name in ("utc_date_range", "local_date_range"):
        df = getattr(jobs, name)(spark, small_folder)
        scans = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n")
                 if "FileScan parquet" in line]
        assert any("GreaterThanOrEqual(created_at" in s and "LessThan(created_at" in s for s in scans), name


def test_full_report_scans_only_needed_columns(spark, small_folder):
    plan = plan_text(jobs.order_report(spark, small_folder))
    assert "password" not in plan and "login" not in plan and "credit_cards" not in plan


def test_shallow_page_uses_top_k(spark, small_folder):
    from orderdesk.operators.orders import valid_orders
    from orderdesk.operators.ranking import newest_first_order, top_n
    from orderdesk.sources.tables import OrderTables
    orders = valid_orders(OrderTables.read(spark, small_folder).purchase_orders, columns=())
    assert "TakeOrderedAndProject" in plan_text(top_n(orders, newest_first_order(), 5, 10))


@pytest.mark.parametrize("hot_rows, keys", [(1_000_000, "customer_id"), (20, "customer_id, _salt")])
def test_orders_are_shuffled_once_on_their_customer(spark, small_folder, monkeypatch, hot_rows, keys):
    """With tables too large to broadcast: hot customers are split, and finding them costs the orders no shuffle."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_rows)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = re.sub(r"#\d+L?", "", plan_text(jobs.order_report(spark, small_folder)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = re.findall(r"Exchange hashpartitioning\(((?:customer_id|user_id)[^0-9]*), \d", plan)
    # The customer documents are shuffled to make one of each, and again if hot ones are repeated.
    assert shuffles.count(keys) == (1 if hot_rows > 100 else 2) and all(k in ("user_id", keys) for k in shuffles)
    assert "BroadcastExchange" in plan  # the company catalogue


def test_page_reads_only_its_rows(spark, small_folder):
    plan = plan_text(jobs.order_page(spark, small_folder))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    item_scans = [s for s in scans if "order_items" in s]
    delivery_scans = [s for s in scans if "deliveries" in s]
    assert all("In(order_id" in s for s in item_scans)
    assert delivery_scans and all("In(order_item_id" in s for s in delivery_scans)
