"""Fixed schemas of the order-and-delivery tables and their load rules.

Schemas are declared, never inferred.  The relational rules (unique ids,
non-null columns, text of at most 128 characters, a parseable creation
time) are intended for the landed data but not enforced by it; the
constraint check in :mod:`orderdesk.operators.checks` reports breaches.
"""

from __future__ import annotations

from pyspark.sql import types as T

PURCHASE_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("order_name", T.StringType()),
    T.StructField("customer_id", T.StringType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("price_per_unit", T.DecimalType(18, 4)),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("product", T.StringType()),
])

DELIVERIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_item_id", T.LongType()),
    T.StructField("delivered_quantity", T.IntegerType()),
])

CUSTOMERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("login", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("credit_cards", T.StringType()),
])

CUSTOMER_COMPANIES = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("company_name", T.StringType()),
])

#: Landed schema of every table, by table name.  ``incoming_orders`` is a
#: later batch with the columns of ``purchase_orders``.
SCHEMAS: dict[str, T.StructType] = {
    "purchase_orders": PURCHASE_ORDERS,
    "incoming_orders": PURCHASE_ORDERS,
    "order_items": ORDER_ITEMS,
    "deliveries": DELIVERIES,
    "customers": CUSTOMERS,
    "customer_companies": CUSTOMER_COMPANIES,
}

#: Typed order table as loaded: the creation time parsed to UTC wall clock.
LOADED_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("order_name", T.StringType()),
    T.StructField("customer_id", T.StringType()),
])

#: Longest text a bounded text column may hold, in Unicode code points.
MAX_TEXT = 128

#: Bounded text columns per relational table.
BOUNDED_TEXT: dict[str, list[str]] = {
    "purchase_orders": ["order_name", "customer_id"],
    "incoming_orders": ["order_name", "customer_id"],
    "order_items": ["product"],
    "deliveries": [],
}

#: Document fields that are secrets and never reported.
SECRET_FIELDS = ("login", "password", "credit_cards")
