"""Data-quality audits over the order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderdesk.functions.text import spacing_key, trimmed_lower
from orderdesk.operators.amounts import item_delivery_totals
from orderdesk.operators.orders import valid_orders

#: Orders per id bucket in the late-arrival scan: the largest group one
#: window task sorts, whatever the data's skew.
ID_BUCKET = 1 << 16


def over_delivery_audit(order_items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Items whose distinct deliveries add up to more than was ordered."""
    totals = item_delivery_totals(order_items, deliveries)
    return (totals.where(F.col("delivered_quantity") > F.col("quantity"))
            .select("item_id", "order_id", "quantity", "delivered_quantity",
                    (F.col("delivered_quantity") - F.col("quantity")).alias("excess")))


def orphan_audit(purchase_orders: DataFrame, order_items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Items whose order is missing and deliveries whose item is missing.

    Any ``purchase_orders`` row, valid or not, makes an order exist.  The
    anti-joins run on distinct parent ids first, so a parent with very many
    children is one row there; the children are then fetched by semi-join.
    """
    order_ids = purchase_orders.select(F.col("id").alias("order_id"))
    item_ids = order_items.select(F.col("id").alias("order_item_id"))
    missing_orders = order_items.select("order_id").distinct().join(order_ids, "order_id", "left_anti")
    missing_items = deliveries.select("order_item_id").distinct().join(item_ids, "order_item_id", "left_anti")
    item_orphans = (order_items.select("id", "order_id").join(missing_orders, "order_id", "left_semi")
                    .select(F.lit("order_items").alias("table_name"), "id", F.col("order_id").alias("missing_id")))
    delivery_orphans = (deliveries.select("id", "order_item_id").join(missing_items, "order_item_id", "left_semi")
                        .select(F.lit("deliveries").alias("table_name"), "id",
                                F.col("order_item_id").alias("missing_id")))
    return item_orphans.unionByName(delivery_orphans).distinct()


def _running_max_before(df: DataFrame, group: str, order: str, value: str, out: str) -> DataFrame:
    """Adds ``out`` = max of ``value`` over earlier rows (by ``order``) of the same ``group``."""
    earlier = Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(out, F.max(value).over(earlier))


def late_arrival_audit(purchase_orders: DataFrame, bucket: int = ID_BUCKET) -> DataFrame:
    """Valid orders created more than a day before some order with a smaller id.

    ``lateness_seconds`` = latest creation time among smaller ids minus this
    order's.  The running maximum over ids is built in three levels, each a
    window over bounded groups: orders within an id bucket (``bucket`` ids),
    buckets within a super-bucket (``bucket`` buckets), and super-buckets
    overall (one row per ``bucket²`` ids).  No task sorts more than
    ``bucket`` rows at the first two levels.
    """
    orders = (valid_orders(purchase_orders, columns=())
              .withColumn("_b", F.floor(F.col("id") / bucket))
              .withColumn("_s", F.floor(F.col("id") / (bucket * bucket))))
    in_bucket = _running_max_before(orders, "_b", "id", "created_at", "_in_bucket")
    buckets = orders.groupBy("_s", "_b").agg(F.max("created_at").alias("_b_max"))
    in_super = _running_max_before(buckets, "_s", "_b", "_b_max", "_in_super")
    supers = buckets.groupBy("_s").agg(F.max("_b_max").alias("_s_max"))
    # One row per super-bucket (bucket² ids): this window is small.
    overall = supers.withColumn("_before_super", F.max("_s_max").over(
        Window.orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)))
    prior = (in_super.join(overall.select("_s", "_before_super"), "_s", "left")
             .select("_b", F.greatest("_in_super", "_before_super").alias("_before_bucket")))
    joined = in_bucket.join(prior, "_b", "left")
    latest = F.greatest("_in_bucket", "_before_bucket")
    lateness = F.timestamp_diff("SECOND", F.col("created_at"), latest)
    return (joined.select(F.col("id").alias("order_id"), "created_at", lateness.alias("lateness_seconds"))
            .where(F.col("lateness_seconds") > 24 * 3600))


def duplicate_order_names(purchase_orders: DataFrame) -> DataFrame:
    """Order names (trimmed, lower-cased) shared by two or more valid orders."""
    orders = valid_orders(purchase_orders).withColumn("name_key", trimmed_lower("order_name"))
    return (orders.where(F.col("name_key").isNotNull())
            .groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"))
            .where(F.col("orders") >= 2))


def product_name_variants(order_items: DataFrame) -> DataFrame:
    """Products spelled several ways that differ only in case or spacing."""
    items = order_items.select("id", "product").where(F.col("product").isNotNull()).dropDuplicates(["id"])
    return (items.withColumn("name_key", spacing_key("product"))
            .groupBy("name_key")
            .agg(F.array_sort(F.collect_set("product")).alias("spellings"), F.count(F.lit(1)).alias("items"))
            .where(F.size("spellings") >= 2))


def merged_order_groups(purchase_orders: DataFrame) -> DataFrame:
    """Sets of distinct valid orders sharing name, time and customer."""
    return (valid_orders(purchase_orders)
            .groupBy("order_name", "created_at", "customer_id")
            .agg(F.array_sort(F.collect_list("id")).alias("order_ids"))
            .where(F.size("order_ids") >= 2)
            .select("order_ids", "order_name", "created_at", "customer_id"))
