"""Ordered and delivered value per item and per order.

Deliveries are summed per item before they meet the items, so an item
delivered in several parts is counted once.  Every aggregation is a
``groupBy`` with map-side partial aggregation, so a hot key (one order
holding a large share of all items) reaches the final aggregate as one
partial row per map task rather than as its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdesk.functions.money import AMOUNT, line_value
from orderdesk.operators.orders import distinct_deliveries, distinct_items
from orderdesk.operators.ranking import local_if_within

#: Most item rows of a page held on the driver to filter the delivery scan.
LOCAL_ITEM_ROWS = 10_000


def delivery_totals(deliveries: DataFrame) -> DataFrame:
    """Per ``order_item_id``: distinct deliveries and their summed quantity."""
    return (distinct_deliveries(deliveries)
            .groupBy("order_item_id")
            .agg(F.count(F.lit(1)).alias("delivery_count"),
                 F.sum("delivered_quantity").alias("delivered_quantity")))


def item_delivery_totals(order_items: DataFrame, deliveries: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct item with its delivery count and delivered quantity.

    Columns: ``item_id``, ``order_id``, ``price_per_unit``, ``quantity``, any
    ``extra`` item columns, ``delivery_count`` (0 when none) and
    ``delivered_quantity`` (0 when none, uncapped, negatives kept).
    Deliveries of unknown items drop out.
    """
    items = distinct_items(order_items, ("order_id", "price_per_unit", "quantity", *extra))
    return attach_deliveries(items, delivery_totals(deliveries), extra)


def attach_deliveries(items: DataFrame, per_item: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The rows of :func:`item_delivery_totals` from distinct items and their :func:`delivery_totals`."""
    joined = items.join(per_item, items["id"] == per_item["order_item_id"], "left")
    return joined.select(
        items["id"].alias("item_id"), "order_id", "price_per_unit", "quantity", *extra,
        F.coalesce("delivery_count", F.lit(0)).cast("bigint").alias("delivery_count"),
        F.coalesce(per_item["delivered_quantity"], F.lit(0)).cast("bigint").alias("delivered_quantity"),
    )


def item_values(item_totals: DataFrame) -> DataFrame:
    """Adds exact line values to :func:`item_delivery_totals` rows.

    ``item_total`` = price × quantity; ``item_delivered`` = price ×
    delivered quantity; ``item_total_compat`` counts the line once per
    delivery (once when undelivered), as the original grouped join did.
    """
    return item_totals.select(
        "*",
        line_value("price_per_unit", "quantity").alias("item_total"),
        line_value("price_per_unit", "delivered_quantity").alias("item_delivered"),
        line_value("price_per_unit", F.col("quantity") * F.greatest(F.col("delivery_count"), F.lit(1)))
        .alias("item_total_compat"),
        (F.col("delivered_quantity") >= F.col("quantity")).alias("item_complete"),
    )


def per_order_amounts(values: DataFrame) -> DataFrame:
    """Sums :func:`item_values` per ``order_id`` (partial aggregation first)."""
    return (values.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("item_count"),
                 F.sum("item_total").cast(AMOUNT).alias("total_amount"),
                 F.sum("item_delivered").cast(AMOUNT).alias("delivered_amount"),
                 F.sum("item_total_compat").cast(AMOUNT).alias("total_amount_compat"),
                 F.sum(F.when(~F.col("item_complete"), 1).otherwise(0)).alias("short_items")))


def attach_amounts(orders: DataFrame, amounts: DataFrame) -> DataFrame:
    """Left-joins per-order amounts to ``orders`` (keyed ``id``), 0 when none."""
    joined = orders.join(amounts, orders["id"] == amounts["order_id"], "left").drop("order_id")
    zero = F.lit(0).cast(AMOUNT)
    return joined.select(
        *[orders[c] for c in orders.columns],
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
        F.coalesce("total_amount", zero).alias("total_amount"),
        F.coalesce("delivered_amount", zero).alias("delivered_amount"),
        F.coalesce("total_amount_compat", zero).alias("total_amount_compat"),
        F.coalesce("short_items", F.lit(0)).cast("bigint").alias("short_items"),
    )


def line_deliveries(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each order line repeated once per distinct delivery of its item; undelivered lines once.

    The row shape the original grouped join summed over.  Reports never
    build it (they sum deliveries per item first); it states the coded
    totals literally, for checking them.
    """
    per = distinct_deliveries(deliveries).select(F.col("order_item_id").alias("item_id"), "delivered_quantity")
    return lines.join(per, "item_id", "left")


def order_amounts(orders: DataFrame, order_items: DataFrame, deliveries: DataFrame,
                  restrict: bool = False) -> DataFrame:
    """``orders`` (one row per ``id``) with item count and exact amounts.

    With ``restrict`` only the items of ``orders`` (and their deliveries)
    are aggregated; use it when ``orders`` is a small part of all orders.
    """
    if restrict:
        order_items = order_items.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
        deliveries = deliveries.join(order_items.select(F.col("id").alias("order_item_id")), "order_item_id",
                                     "left_semi")
    values = item_values(item_delivery_totals(order_items, deliveries))
    return attach_amounts(orders, per_order_amounts(values))


def pruned_order_amounts(orders: DataFrame, order_items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """As :func:`order_amounts` for a handful of orders held as a local relation (a page).

    The order ids become a literal ``IN`` filter on the item scan, which
    Parquet uses to skip row groups.  When those orders hold few items
    (:data:`LOCAL_ITEM_ROWS`) the items are held locally too and their ids
    filter the delivery scan the same way; otherwise deliveries are
    semi-joined to the items (adaptive execution broadcasts them if small).
    An order holding very many items therefore never reaches the driver.
    """
    ids = [r.id for r in orders.select("id").collect()]
    items = order_items.where(F.col("order_id").isin(ids))
    held = local_if_within(items, LOCAL_ITEM_ROWS)
    if held is not None:
        item_ids = sorted({r.id for r in held.select("id").collect()})
        wanted = deliveries.where(F.col("order_item_id").isin(item_ids))
        items = held
    else:
        wanted = deliveries.join(items.select(F.col("id").alias("order_item_id")), "order_item_id", "left_semi")
    values = item_values(item_delivery_totals(items, wanted))
    return attach_amounts(orders, per_order_amounts(values))
