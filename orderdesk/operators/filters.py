"""Order searches and date ranges.

Date bounds become literal bounds on the raw ``created_at`` text as well
as on the parsed time.  Valid creation times are fixed-width
``yyyy-MM-ddTHH:mm:ssZ`` text, which sorts exactly like the time it names,
so the text bounds are exact for every valid row and reach the Parquet
reader as pushed filters (row groups outside the range are skipped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdesk.functions.text import contains_ignore_case, matches_compat_pattern
from orderdesk.functions.timefmt import DISPLAY_ZONE, local_midnight_utc, utc_text


def utc_day_bounds(purchase_orders: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Raw orders whose creation text lies in UTC days ``[start, end]``.

    Compares the raw text with ``start`` and the day after ``end``; exact for
    valid creation times.  Either bound may be omitted.
    """
    df = purchase_orders
    if start:
        df = df.where(F.col("created_at") >= F.lit(start).cast("date").cast("string"))
    if end:
        after = F.date_add(F.lit(end).cast("date"), 1).cast("string")
        df = df.where(F.col("created_at") < after)
    return df


def local_day_bounds(purchase_orders: DataFrame, start: str | None, end: str | None,
                     zone: str = DISPLAY_ZONE) -> DataFrame:
    """Raw orders created from local midnight of ``start`` to before local midnight after ``end``."""
    df = purchase_orders
    if start:
        df = df.where(F.col("created_at") >= utc_text(local_midnight_utc(start, zone)))
    if end:
        df = df.where(F.col("created_at") < utc_text(local_midnight_utc(end, zone, days_after=1)))
    return df


def in_utc_days(orders: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Parsed orders whose UTC calendar day lies in ``[start, end]``."""
    day = F.to_date("created_at")
    if start:
        orders = orders.where(day >= F.lit(start).cast("date"))
    if end:
        orders = orders.where(day <= F.lit(end).cast("date"))
    return orders


def in_local_days(orders: DataFrame, start: str | None, end: str | None, zone: str = DISPLAY_ZONE) -> DataFrame:
    """Parsed orders created on local calendar days ``[start, end]`` in ``zone``."""
    if start:
        orders = orders.where(F.col("created_at") >= local_midnight_utc(start, zone))
    if end:
        orders = orders.where(F.col("created_at") < local_midnight_utc(end, zone, days_after=1))
    return orders


def name_search(orders: DataFrame, text: str | None) -> DataFrame:
    """Orders whose ``order_name`` contains ``text`` literally, ignoring case."""
    if not text:
        return orders
    return orders.where(contains_ignore_case("order_name", text))


def name_search_compat(orders: DataFrame, text: str | None) -> DataFrame:
    """Orders whose ``order_name`` matches ``%text%`` as a case-insensitive pattern."""
    if not text:
        return orders
    return orders.where(matches_compat_pattern("order_name", text))


def product_hits(order_items: DataFrame, text: str) -> DataFrame:
    """Distinct ``order_id`` of items whose product contains ``text``.

    Partial aggregation collapses a hot order's matching items map-side.
    """
    return (order_items.where(contains_ignore_case("product", text))
            .select("order_id").distinct())


def product_search(orders: DataFrame, order_items: DataFrame, text: str | None) -> DataFrame:
    """Orders matched on name or on any item's product, with ``matched_by``.

    ``matched_by`` is ``name``, ``product`` or ``both``.  Without text every
    order matches, by name.
    """
    if not text:
        return orders.withColumn("matched_by", F.lit("name"))
    hits = product_hits(order_items, text).select(F.col("order_id").alias("_hit_id"), F.lit(True).alias("_by_product"))
    joined = orders.join(hits, orders["id"] == hits["_hit_id"], "left")
    by_name = contains_ignore_case("order_name", text)
    by_product = F.coalesce("_by_product", F.lit(False))
    matched = (F.when(by_name & by_product, "both").when(by_name, "name").when(by_product, "product"))
    return (joined.select(*[orders[c] for c in orders.columns], matched.alias("matched_by"))
            .where(F.col("matched_by").isNotNull()))
