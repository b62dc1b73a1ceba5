"""Any page of the orders without ranking them all.

The orders are kept in time order with the number of orders of each hour.
Those numbers lead straight to the hours that hold a page, so the last page
costs as much as the first: only its own hours are read and sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderdesk.operators.orders import valid_orders
from orderdesk.operators.ranking import newest_first_order, ranked_slice
from orderdesk.plans.nightly import publish, published_folder
from orderdesk.plans.report import order_page
from orderdesk.session import run_id
from orderdesk.sources.tables import OrderTables

#: Length of ``yyyy-MM`` and ``yyyy-MM-dd HH`` in a time's text. Both sort like the times they begin.
MONTH, HOUR = 7, 13


def store_pages(spark: SparkSession, tables: OrderTables, target: str) -> None:
    """Publishes the valid orders laid out by time, a folder for each month, with their counts by hour."""
    version = run_id()
    folder = f"{target.rstrip('/')}/versions/{version}"
    text = F.col("created_at").cast("string")
    orders = valid_orders(tables.purchase_orders).select("*", text.substr(1, HOUR).alias("hour"), text.substr(1, MONTH).alias("month"))
    (orders.repartitionByRange("created_at", "id").sortWithinPartitions("month", "created_at", "id")
     .write.partitionBy("month").parquet(f"{folder}/orders"))
    _orders(spark, folder).groupBy("hour").agg(F.count(F.lit(1)).alias("orders")).coalesce(1).write.parquet(f"{folder}/hours")
    publish(spark, target, version)


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("id bigint, created_at timestamp_ntz, order_name string, customer_id string, hour string, month string"
                             ).parquet(f"{folder}/orders")


def _hours(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("hour string, orders bigint").parquet(f"{folder}/hours")


def stored_page_count(spark: SparkSession, target: str, per_page: int = 5) -> int:
    """Number of pages; 0 without orders."""
    total = _hours(spark, published_folder(spark, target)).agg(F.sum("orders")).first()[0] or 0
    return -(-total // per_page)


def stored_slice(spark: SparkSession, target: str, page: int, per_page: int = 5) -> DataFrame:
    """The orders of a page with their ``position`` among all orders, newest first; no rows past the end."""
    if page < 1 or per_page < 1:
        raise ValueError(f"page and per_page must be at least 1, got page={page}, per_page={per_page}")
    folder = published_folder(spark, target)
    first, last = (page - 1) * per_page + 1, page * per_page
    # One row for each hour of the calendar that has orders, so this window stays small.
    newer = Window.orderBy(F.col("hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = _hours(spark, folder).withColumn("newer", F.coalesce(F.sum("orders").over(newer), F.lit(0)))
    held = (hours.where((F.col("newer") < last) & (F.col("newer") + F.col("orders") >= first))
            .agg(F.min("hour").alias("oldest"), F.max("hour").alias("newest"), F.min("newer").alias("newer")).first())
    orders = _orders(spark, folder)
    if held.oldest is None:
        return orders.drop("hour", "month").withColumn("position", F.lit(0).cast("bigint")).limit(0)
    inside = orders.where(F.col("month").between(held.oldest[:MONTH], held.newest[:MONTH]) & F.col("hour").between(held.oldest, held.newest))
    found = ranked_slice(inside.drop("hour", "month"), newest_first_order(), first - held.newer, last - held.newer)
    return found.withColumn("position", F.col("position") + F.lit(held.newer))


def stored_page(spark: SparkSession, tables: OrderTables, target: str, page: int, per_page: int = 5) -> DataFrame:
    """A page of the report, as :func:`orderdesk.plans.report.order_page` gives it, found through the stored counts."""
    return order_page(tables, 1, per_page, orders=stored_slice(spark, target, page, per_page).drop("position"))


def last_order_page(spark: SparkSession, tables: OrderTables, target: str, per_page: int = 5) -> DataFrame:
    """Stores the pages and returns the last one: the oldest orders, newest of them first."""
    store_pages(spark, tables, target)
    return stored_page(spark, tables, target, max(1, stored_page_count(spark, target, per_page)), per_page)
