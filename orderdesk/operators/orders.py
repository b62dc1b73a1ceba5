"""Valid orders and de-duplicated child rows.

Landed rows repeat exactly (rows equal in id are copies), so keeping one
row per id keeps the distinct rows.  ``dropDuplicates(["id"])`` plans a
partial aggregate before its shuffle: copies collapse within each map task
first, so even one id copied across a third of all rows reaches the
shuffle as at most one row per task.  The output is hash-partitioned by
``id``, the key the next join uses: order totals (partitioned by
``order_id``) join valid orders and delivery totals (by ``order_item_id``)
join items without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdesk.functions.timefmt import parse_utc_time


def valid_orders(purchase_orders: DataFrame, columns: tuple[str, ...] = ("order_name", "customer_id")) -> DataFrame:
    """Distinct orders whose ``created_at`` is exact ``yyyy-MM-ddTHH:mm:ssZ`` text.

    Returns ``id``, ``created_at`` (parsed, TIMESTAMP_NTZ) and ``columns``.
    The validity filter runs in the scan stage, before the shuffle.
    """
    parsed = (purchase_orders
              .select("id", parse_utc_time("created_at").alias("created_at"), *columns)
              .where(F.col("created_at").isNotNull()))
    return parsed.dropDuplicates(["id"])


def distinct_items(order_items: DataFrame, columns: tuple[str, ...] = ("order_id", "price_per_unit", "quantity")) -> DataFrame:
    """One row per item id, hash-partitioned by ``id``."""
    return order_items.select("id", *columns).dropDuplicates(["id"])


def distinct_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per delivery id: ``id``, ``order_item_id``, ``delivered_quantity``."""
    return deliveries.select("id", "order_item_id", "delivered_quantity").dropDuplicates(["id"])
