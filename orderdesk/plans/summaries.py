"""Analytic summaries built on exact order totals.

All summaries aggregate with map-side partial aggregation, so a customer
or order that holds a large share of the rows reaches the final aggregate
as one partial row per task.  Ranked outputs use Spark's top-k, and names
are looked up only for the few ranked rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderdesk.functions.money import AMOUNT, line_value
from orderdesk.functions.timefmt import DISPLAY_ZONE, local_time, month_label
from orderdesk.operators.amounts import item_delivery_totals, order_amounts
from orderdesk.operators.lookups import customer_dim, lookup_companies, lookup_customers
from orderdesk.operators.orders import distinct_items, valid_orders
from orderdesk.sources.tables import OrderTables


def order_totals(tables: OrderTables) -> DataFrame:
    """Valid orders with ``item_count`` and exact ``total_amount`` / ``delivered_amount``."""
    return order_amounts(valid_orders(tables.purchase_orders), tables.order_items, tables.deliveries)


def named_order_totals(tables: OrderTables) -> DataFrame:
    """:func:`order_totals` with ``customer_name`` and ``customer_company``."""
    named = lookup_customers(order_totals(tables), tables.customers, counts_from=tables.purchase_orders)
    return lookup_companies(named, tables.customer_companies)


def _local_day(col: str = "created_at") -> F.Column:
    return F.to_date(local_time(col, DISPLAY_ZONE))


def daily_order_summary(tables: OrderTables) -> DataFrame:
    """Orders, items and exact amounts per Melbourne calendar day."""
    return (order_totals(tables).groupBy(_local_day().alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("item_count").alias("items"),
                 F.sum("total_amount").cast(AMOUNT).alias("total_amount"),
                 F.sum("delivered_amount").cast(AMOUNT).alias("delivered_amount")))


def monthly_company_revenue(tables: OrderTables) -> DataFrame:
    """Exact ordered and delivered value per Melbourne month and company."""
    month = month_label(local_time("created_at", DISPLAY_ZONE))
    return (named_order_totals(tables).groupBy(month.alias("month"), "customer_company")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_amount").cast(AMOUNT).alias("total_amount"),
                 F.sum("delivered_amount").cast(AMOUNT).alias("delivered_amount")))


def _rank_top(df: DataFrame, order: list, n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    # At most n rows reach this window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def customer_value_ranking(tables: OrderTables, n: int = 100) -> DataFrame:
    """The ``n`` customers with the greatest exact ordered value."""
    per_customer = (order_totals(tables).where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(AMOUNT).alias("total_amount")))
    top = _rank_top(per_customer, [F.col("total_amount").desc(), F.col("customer_id").asc()], n)
    wanted = F.broadcast(top.select(F.col("customer_id").alias("user_id")))
    names = customer_dim(tables.customers.join(wanted, "user_id", "left_semi"))
    named = top.join(F.broadcast(names.select(F.col("user_id").alias("customer_id"), "customer_name")),
                     "customer_id", "left")
    return named.select(F.col("rank").cast("int"), "customer_id", "customer_name", "orders", "total_amount")


def _valid_order_items(tables: OrderTables, *group: str) -> DataFrame:
    """Distinct items of valid orders, pre-aggregated per order and ``group``.

    Items are reduced to one row per (order, group) before meeting the
    orders, so an order holding a large share of all items crosses the join
    as a handful of rows.
    """
    items = distinct_items(tables.order_items, ("order_id", "price_per_unit", "quantity", "product"))
    per_order = (items.groupBy("order_id", *group)
                 .agg(F.sum("quantity").alias("quantity"),
                      F.sum(line_value("price_per_unit", "quantity")).alias("revenue"),
                      F.count(F.lit(1)).alias("items")))
    orders = valid_orders(tables.purchase_orders, columns=()).select(F.col("id").alias("order_id"), "created_at")
    return per_order.join(orders, "order_id")


def top_products(tables: OrderTables, n: int = 50) -> DataFrame:
    """The ``n`` products most ordered by quantity among valid orders, with revenue."""
    per_product = (_valid_order_items(tables, "product").where(F.col("product").isNotNull())
                   .groupBy("product")
                   .agg(F.sum("quantity").cast("bigint").alias("quantity"),
                        F.sum("revenue").cast(AMOUNT).alias("revenue")))
    top = _rank_top(per_product, [F.col("quantity").desc(), F.col("product").asc()], n)
    return top.select(F.col("rank").cast("int"), "product", "quantity", "revenue")


def fulfilment_by_customer(tables: OrderTables) -> DataFrame:
    """Per customer: orders, exact amounts and orders delivered in full."""
    complete = (F.col("item_count") > 0) & (F.col("short_items") == 0)
    return (order_totals(tables).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_amount").cast(AMOUNT).alias("total_amount"),
                 F.sum("delivered_amount").cast(AMOUNT).alias("delivered_amount"),
                 F.count(F.when(complete, 1)).alias("complete_orders")))


def delivery_split_profile(tables: OrderTables) -> DataFrame:
    """Number of items per count of distinct deliveries."""
    return (item_delivery_totals(tables.order_items, tables.deliveries)
            .groupBy("delivery_count").agg(F.count(F.lit(1)).alias("items")))


def basket_size_profile(tables: OrderTables) -> DataFrame:
    """Number of valid orders per count of distinct items (0 included)."""
    return order_totals(tables).groupBy("item_count").agg(F.count(F.lit(1)).alias("orders"))


def product_price_range(tables: OrderTables) -> DataFrame:
    """Lowest, highest and mean unit price per product over distinct priced items."""
    items = distinct_items(tables.order_items, ("price_per_unit", "product"))
    return (items.where(F.col("product").isNotNull() & F.col("price_per_unit").isNotNull())
            .groupBy("product")
            .agg(F.count(F.lit(1)).alias("items"), F.min("price_per_unit").alias("min_price"),
                 F.max("price_per_unit").alias("max_price"),
                 (F.sum("price_per_unit").cast("double") / F.count(F.lit(1))).alias("avg_price")))


def local_day_shift_by_month(tables: OrderTables) -> DataFrame:
    """Per UTC month: valid orders, and those whose Melbourne day differs from the UTC day."""
    orders = valid_orders(tables.purchase_orders, columns=())
    shifted = _local_day() != F.to_date("created_at")
    return (orders.groupBy(month_label("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count(F.when(shifted, 1)).alias("shifted")))


def undelivered_orders(tables: OrderTables) -> DataFrame:
    """Orders with items of which nothing has been delivered: the backlog."""
    return (order_totals(tables)
            .where((F.col("item_count") > 0) & (F.col("delivered_amount") <= 0))
            .select(F.col("id").alias("order_id"), "created_at", "total_amount"))


def revenue_rollup(tables: OrderTables) -> DataFrame:
    """Ordered value per customer, company subtotals and a grand total.

    ``grouping_id`` tells a subtotal's null apart from a null name or company.
    """
    rolled = (named_order_totals(tables).rollup("customer_company", "customer_name")
              .agg(F.grouping_id().alias("_level"), F.count(F.lit(1)).alias("orders"),
                   F.sum("total_amount").cast(AMOUNT).alias("total_amount")))
    level = F.when(F.col("_level") == 0, "customer").when(F.col("_level") == 1, "company").otherwise("all")
    return rolled.select(level.alias("level"), "customer_company", "customer_name", "orders", "total_amount")


def item_fulfilment_by_product(tables: OrderTables) -> DataFrame:
    """Per product: items, ordered, delivered and short quantity over distinct items of valid orders.

    ``short_quantity`` sums, per item, how far deliveries fall below the
    ordered quantity (0 when delivered in full or beyond).  Items are
    reduced per (order, product) before meeting the orders, so an order
    holding many items crosses the join as a few rows.
    """
    items = item_delivery_totals(tables.order_items, tables.deliveries, extra=("product",))
    short = F.greatest(F.col("quantity") - F.col("delivered_quantity"), F.lit(0))
    per_order = (items.where(F.col("product").isNotNull()).groupBy("order_id", "product")
                 .agg(F.count(F.lit(1)).alias("items"), F.sum("quantity").alias("ordered"),
                      F.sum("delivered_quantity").alias("delivered"), F.sum(short).alias("short")))
    orders = valid_orders(tables.purchase_orders, columns=()).select(F.col("id").alias("order_id"))
    return (per_order.join(orders, "order_id").groupBy("product")
            .agg(F.sum("items").cast("bigint").alias("items"),
                 F.sum("ordered").cast("bigint").alias("ordered_quantity"),
                 F.sum("delivered").cast("bigint").alias("delivered_quantity"),
                 F.sum("short").cast("bigint").alias("short_quantity")))
