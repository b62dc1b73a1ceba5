"""Orders expanded to their item lines.

An order may hold a large share of all items, so the lines are not built
by shuffling items to their order.  Items are joined to the valid orders
through the salted lookup (hot orders spread over many tasks), and orders
without items are found against the distinct order ids of the items,
where each order is one row whatever its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdesk.operators.orders import distinct_items, valid_orders
from orderdesk.operators.skew import lookup_join
from orderdesk.sources.tables import OrderTables

LINE_COLUMNS = ["order_id", "item_id", "price_per_unit", "quantity", "product"]


def order_lines(tables: OrderTables) -> DataFrame:
    """One row per valid order and distinct item; an order with no items gives one null line."""
    orders = valid_orders(tables.purchase_orders, columns=()).select(F.col("id").alias("order_id"))
    items = distinct_items(tables.order_items, ("order_id", "price_per_unit", "quantity", "product"))
    items = items.withColumnRenamed("id", "item_id")
    with_items = lookup_join(items, orders, "order_id", "inner",
                             counts_from=tables.order_items.select("order_id"))
    item_orders = items.select("order_id").distinct()
    empty = orders.join(item_orders, "order_id", "left_anti").select(
        "order_id", F.lit(None).cast("bigint").alias("item_id"),
        F.lit(None).cast("decimal(18,4)").alias("price_per_unit"),
        F.lit(None).cast("int").alias("quantity"), F.lit(None).cast("string").alias("product"))
    return with_items.select(*LINE_COLUMNS).unionByName(empty)
