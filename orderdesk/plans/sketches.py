"""Approximate statistics for dashboards over very many orders.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``),
distinct counts use HyperLogLog++ (``approx_count_distinct``); both keep a
fixed-size sketch per task and merge them, so memory does not grow with the
data.  Heavy hitters are exact counts per product (partial aggregation
keeps them one row per product per task) compared with a share of all
items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdesk.functions.timefmt import DISPLAY_ZONE, local_time, month_label
from orderdesk.operators.orders import distinct_items, valid_orders
from orderdesk.plans.summaries import order_totals
from orderdesk.sources.tables import OrderTables

#: Quantiles reported for order value.
ORDER_VALUE_QUANTILES = (0.5, 0.9, 0.99)
#: Quantile summary accuracy: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
#: Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_order_value_quantiles(tables: OrderTables, quantiles: tuple[float, ...] = ORDER_VALUE_QUANTILES) -> DataFrame:
    """Approximate quantiles of the report's order values."""
    values = order_totals(tables).select(F.col("total_amount").cast("double").alias("v"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = values.agg(F.percentile_approx("v", qs, QUANTILE_ACCURACY).alias("_est"))
    pairs = F.arrays_zip(qs.alias("quantile"), F.col("_est").alias("value"))
    return est.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.quantile").cast("double").alias("quantile"), F.col("_p.value").cast("double").alias("value"))


def approx_distinct_products_by_month(tables: OrderTables) -> DataFrame:
    """Approximate number of different products per Melbourne month of valid orders."""
    pairs = tables.order_items.where(F.col("product").isNotNull()).select("order_id", "product").distinct()
    orders = valid_orders(tables.purchase_orders, columns=()).select(
        F.col("id").alias("order_id"), month_label(local_time("created_at", DISPLAY_ZONE)).alias("month"))
    return (pairs.join(orders, "order_id").groupBy("month")
            .agg(F.approx_count_distinct("product", DISTINCT_RSD).alias("products")))


def approx_top_products(tables: OrderTables, share: float = 1 / 20, limit: int = 20) -> DataFrame:
    """Products on more than ``share`` of all distinct items, most frequent first."""
    items = distinct_items(tables.order_items, ("product",)).where(F.col("product").isNotNull())
    counts = items.groupBy("product").agg(F.count(F.lit(1)).alias("count_estimate"))
    total = items.agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    joined = counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    heavy = joined.where(F.col("count_estimate") > F.col("_n") * F.lit(share))
    return (heavy.orderBy(F.col("count_estimate").desc(), F.col("product").asc()).limit(limit)
            .select("product", "count_estimate"))
