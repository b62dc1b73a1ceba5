"""Products that are ordered together.

Two products can share no more orders than the rarer one has. So the pairs
of the most ordered products are counted first; the hundredth of these is a
bound that every other product must reach to take part at all, and only the
few that do are paired in a second count. The result is exact.

An order with very many products is cut into blocks of products, and each two
blocks are paired by a task of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdesk.functions.text import spacing_key
from orderdesk.operators.orders import valid_orders
from orderdesk.operators.ranking import top_n
from orderdesk.operators.skew import lookup_join
from orderdesk.session import shared_folder
from orderdesk.sources.tables import OrderTables

#: Products whose pairs are counted first.
FIRST_PRODUCTS = 100
#: Products of one order that are paired in one piece.
BLOCK_PRODUCTS = 256


def order_products(tables: OrderTables) -> DataFrame:
    """``order_id`` and ``product`` once for every product in a valid order, whatever its case and spacing."""
    items = tables.order_items.where(F.col("product").isNotNull()).select("order_id", spacing_key("product").alias("product")).distinct()
    orders = valid_orders(tables.purchase_orders, columns=()).select(F.col("id").alias("order_id"))
    return items.join(orders, "order_id", "left_semi")


def pair_counts(baskets: DataFrame) -> DataFrame:
    """``orders`` that hold both ``product_a`` and ``product_b``, the first in binary order, for every pair there is."""
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK_PRODUCTS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("product"), F.col("blocks")).cast("int")
    met = (baskets.join(sizes, "order_id").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .groupBy("order_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
           .agg(F.collect_list(F.struct("product", "own")).alias("products")))
    pairs = (met.select("low", "high", "products", F.explode("products").alias("a"))
             .select("low", "high", "a", F.explode("products").alias("b"))
             .where((F.col("a.product") < F.col("b.product")) & ((F.col("low") == F.col("high")) | (F.col("a.own") != F.col("b.own")))))
    return (pairs.groupBy(F.col("a.product").alias("product_a"), F.col("b.product").alias("product_b"))
            .agg(F.count(F.lit(1)).alias("orders")))


def products_ordered_together(tables: OrderTables, top: int = 100) -> DataFrame:
    """The ``top`` pairs of products found together in most orders, with the orders of each product.

    Ties go by the products' names in binary order.
    """
    shared_folder(tables.order_items.sparkSession)
    baskets = order_products(tables).checkpoint()
    products = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    order = [F.desc("orders"), F.asc("product_a"), F.asc("product_b")]

    def best(chosen: DataFrame) -> DataFrame:
        return pair_counts(lookup_join(baskets, chosen.select("product"), "product", "inner")).orderBy(*order).limit(top)

    first = best(products.orderBy(F.desc("orders"), "product").limit(FIRST_PRODUCTS)).agg(
        F.count(F.lit(1)).alias("pairs"), F.min("orders").alias("least")).first()
    able = products.where(F.col("orders") >= (first.least if first.pairs == top else 1))
    ranked = top_n(pair_counts(lookup_join(baskets, able.select("product"), "product", "inner")), order, top, 0, "rank")
    for side in ("a", "b"):
        ranked = ranked.join(products.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "product_a", "product_b", "orders", "orders_a", "orders_b")
