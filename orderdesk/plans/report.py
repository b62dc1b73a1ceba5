"""The order report: totals, names and labels for every order or one page.

The dashboard's report shows, per order, the ordered and delivered value,
the customer's and company's names and display labels.  Two behaviours are
offered:

* the default, as documented: every item counted once, one row per order,
  times shown in Melbourne;
* ``compat``: the behaviour of the original handler: orders sharing name,
  time and customer merged into one row, each line counted once per
  delivery, times shown in Brisbane.

Plan shape for the full report: deliveries, items and orders are each
shuffled once on their own id to drop repeated rows; delivery totals join
items and order totals join orders on the partitioning they already have;
the customer lookup salts hot customers, and the company catalogue is
broadcast once its size is checked.  A page is cut from the raw orders'
top-k before anything is joined, held as a small local relation, and its
ids filter the item, delivery and customer scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderdesk.functions.money import delivered_label, money_label
from orderdesk.functions.timefmt import COMPAT_DISPLAY_ZONE, DISPLAY_ZONE, date_label, local_time
from orderdesk.operators.amounts import order_amounts, pruned_order_amounts
from orderdesk.operators.lookups import lookup_companies, lookup_customers, lookup_customers_of_few
from orderdesk.operators.orders import valid_orders
from orderdesk.functions.timefmt import parse_utc_time
from orderdesk.operators.ranking import LOCAL_PAGE_ROWS, bounded_local, first_distinct, newest_first_order, top_n
from orderdesk.sources.tables import OrderTables

#: Columns of a report row, in order.
REPORT_COLUMNS = [
    "order_id", "created_at", "customer_id", "order_name", "customer_company", "customer_name",
    "order_date", "delivered_amount", "total_amount", "delivered_amount_float", "total_amount_float",
]


def _labelled(rows: DataFrame, zone: str, total: str, delivered: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Report columns from rows holding ids, names and exact amounts."""
    return rows.select(
        F.col("id").alias("order_id"), "created_at", "customer_id", "order_name",
        "customer_company", "customer_name",
        date_label(local_time("created_at", zone)).alias("order_date"),
        delivered_label(delivered).alias("delivered_amount"),
        money_label(total).alias("total_amount"),
        F.col(delivered).cast("double").alias("delivered_amount_float"),
        F.col(total).cast("double").alias("total_amount_float"),
        *keep,
    )


def _with_names(rows: DataFrame, tables: OrderTables, few: DataFrame | None = None) -> DataFrame:
    if few is not None:
        named = lookup_customers_of_few(rows, tables.customers, few)
    else:
        named = lookup_customers(rows, tables.customers, counts_from=tables.purchase_orders)
    return lookup_companies(named, tables.customer_companies)


def merge_same_orders(orders: DataFrame) -> DataFrame:
    """Orders sharing name, time and customer (nulls equal) merged into one row.

    ``id`` is the group's lowest id; amounts are summed over the group.
    """
    return (orders.groupBy("order_name", "created_at", "customer_id")
            .agg(F.min("id").alias("id"),
                 F.sum("item_count").alias("item_count"),
                 F.sum("total_amount").alias("total_amount"),
                 F.sum("delivered_amount").alias("delivered_amount"),
                 F.sum("total_amount_compat").alias("total_amount_compat")))


def report_rows(tables: OrderTables, orders: DataFrame, compat: bool = False,
                small: bool = False, keep: tuple[str, ...] = (), restrict_items: bool = False) -> DataFrame:
    """Report rows for ``orders`` (valid orders with ``id``, ``created_at``,
    ``order_name``, ``customer_id`` and any ``keep`` columns).

    ``small`` marks a bounded set of orders held as a local relation (a
    page): their ids are pushed into the item scan and only their customer
    documents are read.  ``restrict_items`` semi-joins the items to
    ``orders`` first, for a subset of orders too large to hold locally.
    """
    if small:
        amounts = pruned_order_amounts(orders, tables.order_items, tables.deliveries)
    else:
        amounts = order_amounts(orders, tables.order_items, tables.deliveries, restrict=restrict_items)
    return rows_of_amounts(tables, amounts, compat, orders if small else None, keep)


def rows_of_amounts(tables: OrderTables, amounts: DataFrame, compat: bool = False, few: DataFrame | None = None,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Report rows for orders whose amounts are known; ``few`` are the orders of a page held as a local relation."""
    if compat:
        amounts = merge_same_orders(amounts)
    named = _with_names(amounts, tables, few)
    total = "total_amount_compat" if compat else "total_amount"
    named = named.withColumn("total_amount_exact", F.col(total)).withColumn(
        "delivered_amount_exact", F.col("delivered_amount"))
    zone = COMPAT_DISPLAY_ZONE if compat else DISPLAY_ZONE
    return _labelled(named, zone, total, "delivered_amount", keep)


def order_report(tables: OrderTables, compat: bool = False) -> DataFrame:
    """Every valid order with totals, names and labels (the full-table report)."""
    return report_rows(tables, valid_orders(tables.purchase_orders), compat=compat)


def _check_paging(page: int, per_page: int) -> None:
    if page < 1 or per_page < 1:
        raise ValueError(f"page and per_page must be at least 1, got page={page}, per_page={per_page}")


def page_orders(orders: DataFrame, page: int, per_page: int) -> DataFrame:
    """The page's orders, newest first with ties by ascending id, ``position`` from 1."""
    _check_paging(page, per_page)
    return top_n(orders, newest_first_order(), per_page, (page - 1) * per_page, "position")


def newest_page(purchase_orders: DataFrame, page: int, per_page: int) -> DataFrame:
    """A page of valid orders cut from the raw table, as a local relation with ``position``.

    The newest ``page × per_page`` distinct orders are found from the raw
    rows' top-k (:func:`first_distinct`), without shuffling the table; the
    top-k carries the order's other columns, so the table is read once.
    """
    depth = page * per_page
    columns = ("order_name", "customer_id")
    parsed = (purchase_orders.select("id", parse_utc_time("created_at").alias("created_at"), *columns)
              .where(F.col("created_at").isNotNull()))
    top = first_distinct(parsed, "id", newest_first_order(), depth,
                         deduplicated=valid_orders(purchase_orders, columns=columns))
    start = (page - 1) * per_page
    kept = [(*[r[c] for c in parsed.columns], position)
            for position, r in enumerate(top[start:depth], start=1)]
    schema = T.StructType(parsed.schema.fields + [T.StructField("position", T.IntegerType())])
    return purchase_orders.sparkSession.createDataFrame(kept, schema)


def _positioned(rows: DataFrame) -> DataFrame:
    """Renumbers ``position`` newest first, then by order id (a bounded page)."""
    from pyspark.sql import Window
    w = Window.orderBy(F.col("created_at").desc(), F.col("order_id").asc())
    return rows.withColumn("position", F.row_number().over(w))


def order_page(tables: OrderTables, page: int = 1, per_page: int = 5, compat: bool = False,
               orders: DataFrame | None = None) -> DataFrame:
    """One page of the report, newest first.

    The page is cut from the (optionally pre-filtered) valid orders before
    any join; totals still cover all items of each kept order.  In
    ``compat`` mode the kept orders are then merged as the original handler
    did, and positions number the merged rows.
    """
    _check_paging(page, per_page)
    if page * per_page > LOCAL_PAGE_ROWS:
        source = valid_orders(tables.purchase_orders) if orders is None else orders
        kept = page_orders(source, page, per_page).drop("position")
        rows = report_rows(tables, kept, compat=compat, restrict_items=True)
    else:
        if orders is None:
            kept = newest_page(tables.purchase_orders, page, per_page)
        else:
            kept = page_orders(orders, page, per_page)
        kept = bounded_local(kept.drop("position"), per_page)
        rows = report_rows(tables, kept, compat=compat, small=True)
    return _positioned(rows).select(*REPORT_COLUMNS, F.col("position").cast("int"))


def report_order() -> list[Column]:
    """Report ordering: newest first, then ascending order id."""
    return [F.col("created_at").desc(), F.col("order_id").asc()]


def coded_report_differences(tables: OrderTables) -> DataFrame:
    """Fields that an order shows differently in the compat report: order_id, field, documented, coded.

    An order's compat row is the one of its name, time and customer. A
    difference in ``order_id`` means that the order was merged into another.
    """
    shared, shown = ["order_name", "created_at", "customer_id"], ["order_id", "order_date", "delivered_amount", "total_amount"]

    def texts(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*(F.col(c).alias(f"{name}_{c}") for c in shared),
                           F.struct(*(F.col(c).cast("string").alias(c) for c in shown)).alias(name))

    documented = texts(order_report(tables), "documented")
    coded = texts(order_report(tables, compat=True), "coded")
    same = [F.col(f"documented_{c}").eqNullSafe(F.col(f"coded_{c}")) for c in shared]
    fields = F.explode(F.array(*(F.struct(F.lit(c).alias("field"), F.col("documented")[c].alias("documented"),
                                          F.col("coded")[c].alias("coded")) for c in shown))).alias("of")
    return (documented.join(coded, same).select(F.col("documented.order_id").cast("long").alias("order_id"), fields)
            .select("order_id", "of.*").where(~F.col("documented").eqNullSafe(F.col("coded"))))
