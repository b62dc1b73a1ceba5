"""Named jobs over a folder of landed tables.

Every function here takes a Spark session and the folder holding the
``<table>.parquet`` files and returns the job's result as a DataFrame.
Parameters that the dashboard would take from a request are keyword
arguments with the dashboard's defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdesk import session
from orderdesk.operators import amounts, audits, checks, filters, orders as order_ops
from orderdesk.plans import baskets, customers, exports, loads, models, nightly, order_store, page_store, paging, report, search_index, sketches, slips, summaries, upkeep
from orderdesk.sources.tables import OrderTables
from orderdesk.streaming import jobs as streams


def _tables(spark: SparkSession, folder: str) -> OrderTables:
    session.tune(spark)
    return OrderTables.read(spark, folder)


# The report and its pages ---------------------------------------------------

def order_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid order with totals, customer and company names, and labels."""
    return report.order_report(_tables(spark, folder))


def order_report_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The report as the original handler computed it (merged orders, inflated totals)."""
    return report.order_report(_tables(spark, folder), compat=True)


def stored_order_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report over orders, items and deliveries stored in buckets, which later reports join without shuffling them."""
    tables, target = _tables(spark, folder), session.job_folder(spark, "order_store")
    order_store.store_orders(spark, tables, target)
    return order_store.stored_order_report(spark, tables, target)


def order_page(spark: SparkSession, folder: str, page: int = 1, per_page: int = 5) -> DataFrame:
    """One page of the report, newest first."""
    return report.order_page(_tables(spark, folder), page, per_page)


def order_page_compat(spark: SparkSession, folder: str, page: int = 1, per_page: int = 5) -> DataFrame:
    """One page as coded: orders paged first, then merged and totalled."""
    return report.order_page(_tables(spark, folder), page, per_page, compat=True)


def order_page_json(spark: SparkSession, folder: str, page: int = 1, per_page: int = 5) -> DataFrame:
    """The handler's response for a page as one JSON document."""
    return paging.page_json(_tables(spark, folder), page, per_page)


def order_page_json_compat(spark: SparkSession, folder: str, page: int = 1, per_page: int = 5) -> DataFrame:
    """The handler's response as coded: empty fields dropped, raw ID keys."""
    return paging.page_json(_tables(spark, folder), page, per_page, compat=True)


def order_report_search(spark: SparkSession, folder: str, text: str = "kraft mailer",
                        start: str = "2020-01-01", end: str = "2020-06-30") -> DataFrame:
    """The report for orders found by name or product within Melbourne days."""
    return paging.order_report_search(_tables(spark, folder), text, start, end)


def order_search_page(spark: SparkSession, folder: str, text: str = "kraft mailer", start: str = "2020-01-01",
                      end: str = "2020-06-30", page: int = 1, per_page: int = 5) -> DataFrame:
    """One page of the report search, newest first: the dashboard's request with a search."""
    rows, _ = paging.dashboard_request(_tables(spark, folder), text, start, end, page, per_page)
    return rows


def last_order_page(spark: SparkSession, folder: str, per_page: int = 5) -> DataFrame:
    """The report's last page, the oldest orders, found through stored counts instead of a ranking."""
    return page_store.last_order_page(spark, _tables(spark, folder), session.job_folder(spark, "pages"), per_page)


def indexed_order_search(spark: SparkSession, folder: str, text: str = "bubble wrap") -> DataFrame:
    """Orders found by name or product through a stored index of the texts."""
    target = session.job_folder(spark, "search")
    search_index.store_search_index(spark, _tables(spark, folder), target)
    return search_index.indexed_search(spark, target, text)


def match_count(spark: SparkSession, folder: str, text: str = "kraft mailer",
                start: str = "2020-01-01", end: str = "2020-06-30") -> DataFrame:
    """Number of orders a search matches, before paging."""
    return paging.match_count(paging.searched_orders(_tables(spark, folder), text, start, end))


def page_summary(spark: SparkSession, folder: str, text: str = "kraft mailer", start: str = "2020-01-01",
                 end: str = "2020-06-30", page: int = 3, per_page: int = 5) -> DataFrame:
    """Pager numbers for a search, last page rounded up."""
    orders = paging.searched_orders(_tables(spark, folder), text, start, end)
    return paging.page_summary(orders, page, per_page)


def order_search_page_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Pager numbers that go with :func:`order_search_page`."""
    return page_summary(spark, folder, page=1)


def page_summary_compat(spark: SparkSession, folder: str, page: int = 3, per_page: int = 5) -> DataFrame:
    """Pager numbers as coded, over all valid orders."""
    orders = order_ops.valid_orders(_tables(spark, folder).purchase_orders, columns=())
    return paging.page_summary(orders, page, per_page, compat=True)


def newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid order's rank, newest first."""
    return paging.newest_first(_tables(spark, folder))


def page_slice(spark: SparkSession, folder: str, page: int = 200, per_page: int = 5) -> DataFrame:
    """One page of the newest-first ranking."""
    return paging.page_slice(_tables(spark, folder), page, per_page)


# Filters -------------------------------------------------------------------

def name_search(spark: SparkSession, folder: str, text: str = "k\\o") -> DataFrame:
    """Orders whose name contains the text literally, ignoring case."""
    orders = order_ops.valid_orders(_tables(spark, folder).purchase_orders)
    return filters.name_search(orders, text).select(F.col("id").alias("order_id"), "order_name")


def name_search_compat(spark: SparkSession, folder: str, text: str = "_2") -> DataFrame:
    """Orders whose name matches the text as a case-insensitive pattern."""
    orders = order_ops.valid_orders(_tables(spark, folder).purchase_orders)
    return filters.name_search_compat(orders, text).select(F.col("id").alias("order_id"), "order_name")


def product_search(spark: SparkSession, folder: str, text: str = "bubble wrap") -> DataFrame:
    """Orders matched on name or any item's product, with what matched."""
    tables = _tables(spark, folder)
    orders = order_ops.valid_orders(tables.purchase_orders)
    found = filters.product_search(orders, tables.order_items, text)
    return found.select(F.col("id").alias("order_id"), "order_name", "matched_by")


def utc_date_range(spark: SparkSession, folder: str, start: str = "2020-04-04", end: str = "2020-04-05") -> DataFrame:
    """Orders whose UTC calendar day lies in the range."""
    raw = filters.utc_day_bounds(_tables(spark, folder).purchase_orders, start, end)
    found = filters.in_utc_days(order_ops.valid_orders(raw, columns=()), start, end)
    return found.select(F.col("id").alias("order_id"), "created_at")


def local_date_range(spark: SparkSession, folder: str, start: str = "2020-04-05", end: str = "2020-10-04") -> DataFrame:
    """Orders whose Melbourne calendar day lies in the range."""
    raw = filters.local_day_bounds(_tables(spark, folder).purchase_orders, start, end)
    found = filters.in_local_days(order_ops.valid_orders(raw, columns=()), start, end)
    return found.select(F.col("id").alias("order_id"), "created_at")


def combined_filter(spark: SparkSession, folder: str, text: str = "-b", start: str = "2021-01-01",
                    end: str = "2021-06-30") -> DataFrame:
    """Orders matching the coded filter set: name pattern and UTC day range."""
    found = paging.coded_orders(_tables(spark, folder), text, start, end)
    return found.select(F.col("id").alias("order_id"), "created_at")


# Amounts and joins -----------------------------------------------------------

def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ordered and delivered value per valid order."""
    totals = summaries.order_totals(_tables(spark, folder))
    return totals.select(F.col("id").alias("order_id"), "item_count", "total_amount", "delivered_amount")


def order_totals_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Order values as coded: merged orders, lines counted per delivery."""
    merged = report.merge_same_orders(summaries.order_totals(_tables(spark, folder)))
    return merged.select(F.col("id").alias("order_id"), F.col("total_amount_compat").alias("total_amount"),
                         "delivered_amount")


def item_delivery_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's distinct deliveries, summed once."""
    tables = _tables(spark, folder)
    totals = amounts.item_delivery_totals(tables.order_items, tables.deliveries)
    return totals.select("item_id", "quantity", "delivery_count", "delivered_quantity")


def order_lines_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid order with each of its distinct items; orders without items once."""
    from orderdesk.plans.lines import order_lines
    return order_lines(_tables(spark, folder))


def customer_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid order with its customer's name and company id."""
    return customers.customer_lookup(_tables(spark, folder))


def company_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer with its company's name."""
    return customers.company_lookup(_tables(spark, folder))


def order_date_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid order's days and labels in UTC, Melbourne and Brisbane time."""
    from orderdesk.functions.timefmt import COMPAT_DISPLAY_ZONE, date_label, local_time
    orders = order_ops.valid_orders(_tables(spark, folder).purchase_orders, columns=())
    local = local_time("created_at")
    return orders.select(F.col("id").alias("order_id"), F.to_date("created_at").alias("utc_day"),
                         local.alias("local_time"), F.to_date(local).alias("local_day"),
                         date_label(local).alias("order_date"),
                         date_label(local_time("created_at", COMPAT_DISPLAY_ZONE)).alias("order_date_compat"))


def amount_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid order's amounts as money text."""
    from orderdesk.functions.money import delivered_label, money_label
    totals = summaries.order_totals(_tables(spark, folder))
    return totals.select(F.col("id").alias("order_id"), money_label("total_amount").alias("total_amount"),
                         delivered_label("delivered_amount").alias("delivered_amount"))


# Summaries ---------------------------------------------------------------------

def daily_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, items and value per Melbourne day."""
    return summaries.daily_order_summary(_tables(spark, folder))


def monthly_company_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered and delivered value per Melbourne month and company."""
    return summaries.monthly_company_revenue(_tables(spark, folder))


def customer_value_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred customers with the greatest ordered value."""
    return summaries.customer_value_ranking(_tables(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty products most ordered by quantity."""
    return summaries.top_products(_tables(spark, folder))


def fulfilment_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered share of each customer's orders."""
    return summaries.fulfilment_by_customer(_tables(spark, folder))


def item_fulfilment_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered, delivered and short quantity per product."""
    return summaries.item_fulfilment_by_product(_tables(spark, folder))


def delivery_split_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Items per number of deliveries."""
    return summaries.delivery_split_profile(_tables(spark, folder))


def basket_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per number of items."""
    return summaries.basket_size_profile(_tables(spark, folder))


def product_price_range(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest, highest and mean unit price per product."""
    return summaries.product_price_range(_tables(spark, folder))


def local_day_shift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per month whose Melbourne day differs from the UTC day."""
    return summaries.local_day_shift_by_month(_tables(spark, folder))


def undelivered_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with items and nothing delivered."""
    return summaries.undelivered_orders(_tables(spark, folder))


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered value by company and customer with subtotals and a grand total."""
    return summaries.revenue_rollup(_tables(spark, folder))


# Audits -------------------------------------------------------------------------

def over_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Items delivered beyond the ordered quantity."""
    tables = _tables(spark, folder)
    return audits.over_delivery_audit(tables.order_items, tables.deliveries)


def orphan_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Items without an order and deliveries without an item."""
    tables = _tables(spark, folder)
    return audits.orphan_audit(tables.purchase_orders, tables.order_items, tables.deliveries)


def late_arrival_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Orders created more than a day before an order with a smaller id."""
    return audits.late_arrival_audit(_tables(spark, folder).purchase_orders)


def duplicate_order_names(spark: SparkSession, folder: str) -> DataFrame:
    """Order names used by several orders, ignoring case and surrounding spaces."""
    return audits.duplicate_order_names(_tables(spark, folder).purchase_orders)


def product_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Product names that differ only in case or spacing."""
    return audits.product_name_variants(_tables(spark, folder).order_items)


def merged_order_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Orders the coded grouping would merge."""
    return audits.merged_order_groups(_tables(spark, folder).purchase_orders)


def constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every broken table rule in the three relational tables."""
    tables = _tables(spark, folder)
    return checks.constraint_check({"purchase_orders": tables.purchase_orders, "order_items": tables.order_items,
                                    "deliveries": tables.deliveries})


# Customers ------------------------------------------------------------------------

def customer_master(spark: SparkSession, folder: str) -> DataFrame:
    """One clean record per customer."""
    return customers.customer_master(_tables(spark, folder))


def company_master(spark: SparkSession, folder: str) -> DataFrame:
    """One clean record per company."""
    return customers.company_master(_tables(spark, folder))


def customer_public_view(spark: SparkSession, folder: str) -> DataFrame:
    """Customer directory without secrets."""
    return customers.customer_public_view(_tables(spark, folder))


def card_list_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validity and size of stored card lists, without card text."""
    return customers.card_list_audit(_tables(spark, folder))


def customer_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's orders as one time-ordered list."""
    return customers.customer_order_history(_tables(spark, folder))


def customer_order_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's orders numbered by time, one row per order."""
    return customers.customer_order_positions(_tables(spark, folder))


def first_last_order_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's first and most recent order."""
    return customers.first_last_order_per_customer(_tables(spark, folder))


# Approximate statistics -------------------------------------------------------------

def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and upper quantiles of order value."""
    return sketches.approx_order_value_quantiles(_tables(spark, folder))


def approx_distinct_products_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of different products per Melbourne month."""
    return sketches.approx_distinct_products_by_month(_tables(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequently ordered products by item count."""
    return sketches.approx_top_products(_tables(spark, folder))


# Loads, sources and sinks ----------------------------------------------------------

def ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order rows typed as the loader types them."""
    return loads.ingest_orders(_tables(spark, folder).purchase_orders)


def load_order_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Checks, then writes orders, items and deliveries in one commit or not at all."""
    target = session.job_folder(spark, "relational", fresh=True)
    return loads.load_order_tables(spark, _tables(spark, folder), target)


def load_customer_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Appends the customer and company documents to their collections."""
    target = session.job_folder(spark, "collections", fresh=True)
    return loads.load_customer_documents(spark, _tables(spark, folder), target)


def incremental_order_load(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the orders, then checks the incoming batch against them and appends it only when clean."""
    tables = _tables(spark, folder)
    target = session.job_folder(spark, "loaded_orders", fresh=True)
    loads.ingest_orders(tables.purchase_orders).write.parquet(target)
    return loads.incremental_order_load(spark, tables.incoming_orders, spark.read.parquet(target), target)


def order_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merges the incoming batch into the orders by id; the result replaces the table that ``loads.current_orders`` reads."""
    tables = _tables(spark, folder)
    target = session.job_folder(spark, "order_upsert")
    return loads.order_upsert(spark, tables.purchase_orders, tables.incoming_orders, target)


def nightly_order_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Takes the incoming batch into the orders, sets broken ones aside, and publishes the orders with their new report."""
    return nightly.nightly_order_refresh(spark, _tables(spark, folder), session.job_folder(spark, "nightly"))


def report_delta_after_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows the incoming batch adds, removes or changes."""
    return loads.report_delta_after_upsert(_tables(spark, folder))


def coded_report_differences(spark: SparkSession, folder: str) -> DataFrame:
    """What each order shows differently in the original dashboard's report."""
    return report.coded_report_differences(_tables(spark, folder))


def products_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred pairs of products most often in the same order."""
    return baskets.products_ordered_together(_tables(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers order again in each month after their first."""
    return customers.customer_retention(_tables(spark, folder).purchase_orders)


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers ordered in the 30 days up to each day, and how many of them were new."""
    return customers.active_customers(_tables(spark, folder).purchase_orders)


def repeated_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that repeat an earlier one of the same customer, product for product."""
    return slips.repeated_orders(_tables(spark, folder))


def price_slip_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Items priced ten times above or below what their product usually costs."""
    return slips.price_slip_audit(_tables(spark, folder).order_items)


def archive_old_orders(spark: SparkSession, folder: str, before: str = "2021-01-01") -> DataFrame:
    """Moves orders from before a day into the archive, with their items and deliveries."""
    return upkeep.archive_old_orders(spark, _tables(spark, folder), session.job_folder(spark, "archive"), before)


def customer_erasure(spark: SparkSession, folder: str,
                     user_ids: tuple[str, ...] = ("cu000000000", "cu000000007", "cu000000042")) -> DataFrame:
    """Removes customers' documents and their id from every order."""
    return upkeep.customer_erasure(spark, _tables(spark, folder), session.job_folder(spark, "erasure"), user_ids)


def unknown_customer_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of unknown customers, with the customer probably meant."""
    tables = _tables(spark, folder)
    return customers.unknown_customer_repair(tables.purchase_orders, tables.customers)


# Exports ------------------------------------------------------------------------------

def all_pages_export(spark: SparkSession, folder: str, per_page: int = 5) -> DataFrame:
    """Writes the whole report cut into pages; returns the written rows."""
    target = session.job_folder(spark, "all_pages", fresh=True)
    return exports.all_pages_export(spark, _tables(spark, folder), target, per_page)


def report_export_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the report partitioned by Melbourne month; returns per-month totals."""
    target = session.job_folder(spark, "report_by_month")
    return exports.report_export_by_month(spark, _tables(spark, folder), target)


# Streams ----------------------------------------------------------------------------------

def streaming_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of orders per customer from the order stream."""
    session.tune(spark)
    return streams.customer_totals(spark, folder)


def streaming_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per UTC day from the order stream, late rows dropped."""
    session.tune(spark)
    return streams.daily_orders(spark, folder)


def streaming_delivery_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's delivered value kept current from the delivery stream."""
    session.tune(spark)
    return streams.delivery_progress(spark, folder)


def streaming_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The full report kept current while orders, items and deliveries stream in."""
    session.tune(spark)
    return streams.report_refresh(spark, folder)


def streaming_delivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery stream written once per delivery id."""
    session.tune(spark)
    return streams.delivery_dedup(spark, folder)


def streaming_incoming_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming orders merged into the orders by id as their batches stream in."""
    session.tune(spark)
    return streams.incoming_upsert(spark, folder)


def document_reload_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """A resumable copy of the customer documents, each written exactly once."""
    session.tune(spark)
    return streams.document_reload(spark, folder)


# Models ------------------------------------------------------------------------------------

def customer_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Customers grouped into segments by order count, value and delivery completeness."""
    return models.customer_segmentation(_tables(spark, folder))


def order_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of daily ordered value for the four weeks after the history."""
    return models.order_value_forecast(_tables(spark, folder))


def delivery_shortfall_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's estimated probability of being delivered short."""
    return models.delivery_shortfall_model(_tables(spark, folder))
