"""Searches, pager numbers and the handler's JSON page.

The pager needs the number of matching orders before paging; it is a
count over the filtered orders alone, no join.  The JSON page is the
page's rows (at most ``per_page``, so one small group) serialised with the
pager numbers as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderdesk.operators.filters import (in_local_days, in_utc_days, local_day_bounds, name_search_compat,
                                         product_search, utc_day_bounds)
from orderdesk.operators.orders import valid_orders
from orderdesk.operators.ranking import newest_first_order, ranked_slice
from orderdesk.plans.report import order_page, report_rows
from orderdesk.sources.tables import OrderTables


def searched_orders(tables: OrderTables, text: str | None = None, start: str | None = None,
                    end: str | None = None) -> DataFrame:
    """Valid orders matching ``text`` on name or product, created on Melbourne days ``[start, end]``."""
    raw = local_day_bounds(tables.purchase_orders, start, end)
    orders = in_local_days(valid_orders(raw), start, end)
    return product_search(orders, tables.order_items, text).drop("matched_by")


def coded_orders(tables: OrderTables, text: str | None = None, start: str | None = None,
                 end: str | None = None) -> DataFrame:
    """Valid orders matching the coded filters: name pattern and UTC days ``[start, end]``."""
    raw = utc_day_bounds(tables.purchase_orders, start, end)
    return name_search_compat(in_utc_days(valid_orders(raw), start, end), text)


def order_report_search(tables: OrderTables, text: str | None = None, start: str | None = None,
                        end: str | None = None) -> DataFrame:
    """The report for orders found by name or product within Melbourne days."""
    return report_rows(tables, searched_orders(tables, text, start, end), restrict_items=True)


def match_count(orders: DataFrame) -> DataFrame:
    """One row: ``total`` = number of orders."""
    return orders.agg(F.count(F.lit(1)).alias("total"))


def _summary(total: Column, page: int, per_page: int, compat: bool) -> list[Column]:
    first = F.lit((page - 1) * per_page + 1).cast("bigint")
    if compat:
        to = F.lit(page * per_page).cast("bigint")
        last_page = (total / F.lit(per_page)).cast("bigint")
        from_ = first
    else:
        past_end = first > total
        to = F.when(~past_end, F.least(F.lit(page * per_page).cast("bigint"), total))
        from_ = F.when(~past_end, first)
        last_page = F.ceil(total / F.lit(per_page)).cast("bigint")
    return [F.lit(page).cast("int").alias("current_page"), total.alias("total"), from_.alias("from"),
            to.alias("to"), F.lit(per_page).cast("int").alias("per_page"), last_page.alias("last_page")]


def page_summary(orders: DataFrame, page: int, per_page: int, compat: bool = False) -> DataFrame:
    """Pager numbers for ``page`` over ``orders``.

    Default: ``last_page`` rounded up, ``to`` capped at the total, ``from``
    and ``to`` null past the end.  ``compat``: ``last_page`` rounded down and
    ``to`` uncapped, as the original handler computed them.
    """
    if page < 1 or per_page < 1:
        raise ValueError(f"page and per_page must be at least 1, got page={page}, per_page={per_page}")
    counted = match_count(orders)
    return counted.select(*_summary(F.col("total").cast("bigint"), page, per_page, compat))


_DATA_FIELDS = ["order_id", "customer_id", "order_name", "customer_company", "customer_name", "order_date",
                "delivered_amount_float", "delivered_amount", "total_amount_float", "total_amount"]


def _blank_to_null(c: str) -> Column:
    """Null for 0, empty text or null, so the JSON writer leaves the key out."""
    col = F.col(c)
    if c.endswith("_float"):
        return F.when(col != 0, col)
    return F.when(col != "", col)


def page_json(tables: OrderTables, page: int = 1, per_page: int = 5, compat: bool = False,
              text: str | None = None, start: str | None = None, end: str | None = None) -> DataFrame:
    """One row whose ``page`` column is the handler's JSON response to a request.

    The request is :func:`dashboard_request`'s.  Default: pager numbers as
    in :func:`page_summary`, ``data`` the page's rows in position order
    with ``order_id`` and ``customer_id`` keys.  ``compat``: keys with zero,
    empty or null values are left out, rows carry ``ID`` (always empty) and
    ``CustomerID`` as the original handler wrote them.
    """
    rows, summary = dashboard_request(tables, text, start, end, page, per_page, compat)
    if compat:
        entry = F.struct(F.lit("").alias("ID"), F.col("customer_id").alias("CustomerID"),
                         *[_blank_to_null(c).alias(c) for c in _DATA_FIELDS if c not in ("order_id", "customer_id")])
    else:
        entry = F.struct(*[F.col(c) for c in _DATA_FIELDS])
    # A page holds at most per_page rows: this is one small group.
    data = rows.agg(F.array_sort(F.collect_list(F.struct(F.col("position").alias("_pos"), entry.alias("_row"))))
                    .alias("_data"))
    data = data.select(F.transform("_data", lambda e: e["_row"]).alias("data")).withColumn("_k", F.lit(1))
    fields = [F.col(c) for c in ("current_page", "total", "from", "to", "per_page", "last_page")]
    if compat:
        fields = [F.when(f != 0, f).alias(n) for f, n in zip(fields, ("current_page", "total", "from", "to",
                                                                        "per_page", "last_page"))]
        data_col = F.when(F.size("data") > 0, F.col("data")).alias("data")
    else:
        data_col = F.col("data")
    doc = summary.withColumn("_k", F.lit(1)).join(data, "_k").select(F.to_json(F.struct(*fields, data_col)).alias("page"))
    return doc


def newest_first(tables: OrderTables) -> DataFrame:
    """Every valid order ranked newest first (ties by ascending id), without gaps."""
    from orderdesk.operators.ranking import global_rank
    orders = valid_orders(tables.purchase_orders, columns=())
    ranked = global_rank(orders, newest_first_order(), "position")
    return ranked.select(F.col("id").alias("order_id"), "created_at", "position")


def page_slice(tables: OrderTables, page: int = 200, per_page: int = 5) -> DataFrame:
    """Rows ``(page − 1) × per_page + 1`` to ``page × per_page`` of the newest-first ranking."""
    if page < 1 or per_page < 1:
        raise ValueError(f"page and per_page must be at least 1, got page={page}, per_page={per_page}")
    orders = valid_orders(tables.purchase_orders, columns=())
    first = (page - 1) * per_page + 1
    sliced = ranked_slice(orders, newest_first_order(), first, page * per_page, "position")
    return sliced.select(F.col("id").alias("order_id"), "created_at", F.col("position").cast("bigint"))


def dashboard_request(tables: OrderTables, text: str | None = None, start: str | None = None,
                      end: str | None = None, page: int = 1, per_page: int = 5,
                      compat: bool = False) -> tuple[DataFrame, DataFrame]:
    """The dashboard's one request: ``(page rows, pager numbers)``.

    Default: search on order name or product, literal text, Melbourne days.
    ``compat``: name pattern only, UTC days, pager numbers as coded.  With
    no search and no dates the page is cut straight from the raw orders'
    top-k and the pager counts valid orders.
    """
    if not (text or start or end):
        rows = order_page(tables, page, per_page, compat=compat)
        return rows, page_summary(valid_orders(tables.purchase_orders, columns=()), page, per_page, compat=compat)
    finder = coded_orders if compat else searched_orders
    orders = finder(tables, text, start, end)
    rows = order_page(tables, page, per_page, compat=compat, orders=orders)
    return rows, page_summary(orders, page, per_page, compat=compat)
