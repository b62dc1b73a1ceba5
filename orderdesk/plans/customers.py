"""Customer and company views over the keyless document collections.

No view ever selects ``login``, ``password`` or card text: the secrets are
pruned away in the scan.  The card audit reads the card text only to
validate it and outputs a flag and a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderdesk.functions.text import json_string_array_size, trimmed_lower
from orderdesk.functions.timefmt import local_time, month_label
from orderdesk.operators.lookups import company_dim, customer_dim, lookup_companies, lookup_customers
from orderdesk.operators.orders import valid_orders
from orderdesk.operators.ranking import global_rank
from orderdesk.operators.skew import lookup_join
from orderdesk.sources.tables import OrderTables


def customer_lookup(tables: OrderTables) -> DataFrame:
    """Each valid order with its customer document's name and company id."""
    orders = valid_orders(tables.purchase_orders, columns=("customer_id",))
    named = lookup_customers(orders, tables.customers, counts_from=tables.purchase_orders)
    return named.select(F.col("id").alias("order_id"), "customer_id", "customer_name", "company_id")


def company_lookup(tables: OrderTables) -> DataFrame:
    """Each customer with its company's name (null when unknown)."""
    customers = customer_dim(tables.customers).select("user_id", "company_id")
    named = lookup_companies(customers, tables.customer_companies)
    return named.select("user_id", "company_id", F.col("customer_company").alias("company_name"))


def customer_master(tables: OrderTables) -> DataFrame:
    """One record per customer, with its document count and a conflict flag."""
    return customer_dim(tables.customers).select(
        "user_id", F.col("customer_name").alias("name"), "company_id", "documents", "conflicting")


def company_master(tables: OrderTables) -> DataFrame:
    """One record per company, with its document count and distinct names."""
    return company_dim(tables.customer_companies)


def customer_public_view(tables: OrderTables) -> DataFrame:
    """Customer directory: id, name and company name, never secrets."""
    named = lookup_companies(customer_dim(tables.customers), tables.customer_companies)
    return named.select("user_id", F.col("customer_name").alias("name"), F.col("customer_company").alias("company_name"))


def card_list_audit(tables: OrderTables) -> DataFrame:
    """Per distinct (customer, card list): whether it is a JSON array of strings and its size."""
    pairs = tables.customers.select("user_id", "credit_cards").distinct()
    size = json_string_array_size("credit_cards")
    return pairs.select("user_id", size.isNotNull().alias("valid"), size.cast("int").alias("cards"))


def customer_order_history(tables: OrderTables) -> DataFrame:
    """Each customer's valid orders as one list ordered by time, then id.

    Lists are built per (customer, month) first, in parallel, then joined in
    month order, so even a customer owning a large share of all orders has
    its sorting spread over many tasks; only the final concatenation of
    already sorted pieces happens per customer.
    """
    orders = (valid_orders(tables.purchase_orders, columns=("customer_id",))
              .where(F.col("customer_id").isNotNull()))
    month = F.date_trunc("month", "created_at")
    pieces = (orders.groupBy("customer_id", month.alias("_month"))
              .agg(F.array_sort(F.collect_list(F.struct("created_at", "id"))).alias("_piece")))
    history = (pieces.groupBy("customer_id")
               .agg(F.array_sort(F.collect_list(F.struct("_month", "_piece"))).alias("_pieces")))
    flat = F.flatten(F.transform("_pieces", lambda p: p["_piece"]))
    as_orders = F.transform(flat, lambda o: F.struct(o["id"].alias("order_id"), o["created_at"].alias("created_at")))
    return history.select("customer_id", as_orders.alias("orders"))


def first_last_order_per_customer(tables: OrderTables) -> DataFrame:
    """Each customer's earliest and latest valid order (lowest id on ties)."""
    orders = (valid_orders(tables.purchase_orders, columns=("customer_id",))
              .where(F.col("customer_id").isNotNull()))
    firsts = F.min(F.struct("created_at", "id")).alias("_first")
    lasts = F.max(F.struct(F.col("created_at"), (-F.col("id")).alias("neg_id"))).alias("_last")
    return (orders.groupBy("customer_id").agg(firsts, lasts)
            .select("customer_id", F.col("_first.id").alias("first_order_id"), F.col("_first.created_at").alias("first_at"),
                    (-F.col("_last.neg_id")).alias("last_order_id"), F.col("_last.created_at").alias("last_at")))


def customer_order_positions(tables: OrderTables) -> DataFrame:
    """Each customer's valid orders numbered 1, 2, ... by time, then id: one row per order.

    A window per customer would sort a customer owning a third of all orders
    in one task.  Instead every order gets its rank in the global order
    (customer, time, id), each customer's first rank is a partial-aggregate
    minimum, and the position is the difference, with the per-customer
    minimum joined back through the salted lookup.
    """
    orders = (valid_orders(tables.purchase_orders, columns=("customer_id",))
              .where(F.col("customer_id").isNotNull()))
    ranked = global_rank(orders, [F.col("customer_id").asc(), F.col("created_at").asc(), F.col("id").asc()], "_rank")
    first = ranked.groupBy("customer_id").agg(F.min("_rank").alias("_first"))
    joined = lookup_join(ranked, first, "customer_id", "inner", counts_from=orders.select("customer_id"))
    return joined.select("customer_id", (F.col("_rank") - F.col("_first") + 1).alias("position"),
                         F.col("id").alias("order_id"), "created_at")


def customer_retention(purchase_orders: DataFrame) -> DataFrame:
    """Customers per month of their first order (``cohort``) who order in each month after it.

    Months are Melbourne calendar months. Each customer is reduced to its
    distinct months first, so a customer of very many orders is a few rows.
    """
    local = local_time("created_at")
    months = (valid_orders(purchase_orders, ("customer_id",)).where("customer_id is not null")
              .select("customer_id", month_label(local).alias("label"), (F.year(local) * 12 + F.month(local)).alias("month"))
              .distinct())
    first = Window.partitionBy("customer_id")
    since = months.select(F.min("label").over(first).alias("cohort"),
                          (F.col("month") - F.min("month").over(first)).alias("months_later"))
    counts = since.groupBy("cohort", "months_later").agg(F.count(F.lit(1)).alias("customers"))
    start = F.when(F.col("months_later") == 0, F.col("customers"))
    return counts.withColumn("cohort_customers", F.max(start).over(Window.partitionBy("cohort")))


def active_customers(purchase_orders: DataFrame, days: int = 30) -> DataFrame:
    """For each day, the customers who ordered in the ``days`` days up to it, and those whose first order lies in them.

    Days are Melbourne days. A customer counts from each order until ``days``
    days after it or the next order, whichever comes first; so only the
    changes are added up, one row a day, and no customer is counted twice.
    """
    seen = (valid_orders(purchase_orders, columns=("customer_id",)).where(F.col("customer_id").isNotNull())
            .select("customer_id", F.to_date(local_time("created_at")).alias("day")).distinct())
    by_day = Window.partitionBy("customer_id").orderBy("day")
    spans = seen.select("day", F.least(F.date_add("day", days), F.lead("day").over(by_day)).alias("active_end"),
                        F.when(F.lag("day").over(by_day).isNull(), F.date_add("day", days)).alias("new_end"))
    new = F.when(F.col("new_end").isNotNull(), 1).otherwise(0)
    changes = spans.select(F.explode(F.array(
        F.struct(F.col("day"), F.lit(1).alias("active"), new.alias("new"), F.lit(1).alias("orders")),
        F.struct(F.col("active_end").alias("day"), F.lit(-1).alias("active"), F.lit(0).alias("new"), F.lit(0).alias("orders")),
        F.struct(F.coalesce("new_end", "day").alias("day"), F.lit(0).alias("active"), (-new).alias("new"), F.lit(0).alias("orders")),
    )).alias("change")).select("change.*").groupBy("day").agg(*[F.sum(c).alias(c) for c in ("active", "new", "orders")])
    # From here on there is one row a day.
    span = changes.where(F.col("orders") > 0).agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar.join(changes, "day", "left").select("day", *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(f"{c}_customers")
                                                                  for c in ("active", "new")])
            .where(F.col("active_customers") > 0))


def unknown_customer_repair(purchase_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Valid orders whose customer is unknown, and the one customer whose id differs only in case or outer spaces."""
    unknown = valid_orders(purchase_orders, ("customer_id",)).join(
        customers.select(F.col("user_id").alias("customer_id")).distinct(), "customer_id", "left_anti")
    one = F.count_distinct("user_id") == 1
    meant = (customers.select("user_id", trimmed_lower("user_id").alias("_key")).groupBy("_key")
             .agg(F.when(one, F.min("user_id")).alias("suggested_user_id")).where("suggested_user_id is not null"))
    named = meant.join(customer_dim(customers).select(F.col("user_id").alias("suggested_user_id"),
                                                      F.col("customer_name").alias("suggested_name")), "suggested_user_id")
    return (lookup_join(unknown.withColumn("_key", trimmed_lower("customer_id")), named, "_key")
            .select(F.col("id").alias("order_id"), "customer_id", "suggested_user_id", "suggested_name"))
