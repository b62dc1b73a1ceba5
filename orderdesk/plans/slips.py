"""Likely slips: prices off by a power of ten, and goods ordered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderdesk.functions.text import spacing_key
from orderdesk.functions.timefmt import month_label
from orderdesk.operators.medians import group_medians
from orderdesk.operators.orders import distinct_items, valid_orders
from orderdesk.operators.skew import lookup_join
from orderdesk.sources.tables import OrderTables


def price_slip_audit(order_items: DataFrame, times: int = 10) -> DataFrame:
    """Items priced at least ``times`` above or below the median price of their product.

    Case and spacing of the product's name don't matter. Products with a
    median of 0 or less are left out.
    """
    items = (distinct_items(order_items, ("order_id", "product", "price_per_unit"))
             .where(F.col("product").isNotNull() & F.col("price_per_unit").isNotNull())
             .withColumn("_name", spacing_key("product")))
    usual = group_medians(items, "_name", "price_per_unit", "usual_price").where(F.col("usual_price") > 0)
    price, median = F.col("price_per_unit"), F.col("usual_price")
    names = order_items.select(spacing_key("product").alias("_name"))
    return (lookup_join(items, usual, "_name", "inner", counts_from=names).where((price >= median * times) | (price * times <= median))
            .select(F.col("id").alias("item_id"), "order_id", "product", "price_per_unit", "usual_price"))


def order_contents(order_items: DataFrame) -> DataFrame:
    """``order_id`` and ``content``, equal for orders of the same products in the same quantities.

    The content is a 128-bit digest over all products of the order, put
    together from partial ones, so an order may have any number of items.
    Items without a product count together as one product.
    """
    lines = (distinct_items(order_items, ("order_id", "product", "quantity"))
             .groupBy("order_id", spacing_key("product").alias("product"))
             .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity")))

    def digest(half: int) -> Column:
        return F.bit_xor(F.xxhash64(F.substring(F.md5(F.to_json(F.struct("product", "quantity"))), 1 + 16 * half, 16)))

    return lines.groupBy("order_id").agg(F.struct(F.count(F.lit(1)).alias("products"), digest(0).alias("a"), digest(1).alias("b")).alias("content"))


def repeated_orders(tables: OrderTables) -> DataFrame:
    """Orders with the content of an earlier order of the same customer, and the latest such order.

    Equal orders are compared month by month; only the first of each month
    looks back at the months before, so a customer may repeat one order any
    number of times.
    """
    orders = valid_orders(tables.purchase_orders, columns=("customer_id",)).where(F.col("customer_id").isNotNull())
    known = (orders.join(order_contents(tables.order_items).withColumnRenamed("order_id", "id"), "id")
             .select("customer_id", "content", month_label("created_at").alias("month"), F.struct("created_at", "id").alias("order")))
    same = ["customer_id", "content"]
    within = known.withColumn("before", F.lag("order").over(Window.partitionBy(*same, "month").orderBy("order")))
    months = (known.groupBy(*same, "month").agg(F.max("order").alias("last"))
              .withColumn("last", F.lag("last").over(Window.partitionBy(*same).orderBy("month"))).where(F.col("last").isNotNull()))
    firsts = within.where(F.col("before").isNull()).drop("before").join(months.withColumnRenamed("last", "before"), [*same, "month"])
    repeats = within.where(F.col("before").isNotNull()).select("order", "before").union(firsts.select("order", "before"))
    return repeats.select(F.col("order.id").alias("order_id"), F.col("before.id").alias("repeats_order_id"),
                          F.timestamp_diff("SECOND", F.col("before.created_at"), F.col("order.created_at")).alias("seconds_between"))
