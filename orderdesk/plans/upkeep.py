"""Upkeep of the live tables: archiving old orders and forgetting customers.

Both write new tables into a version folder of their own and publish it when
it is complete, so a stop anywhere leaves readers with the tables they had,
and the run can be started again. Former versions are never deleted here;
whoever forgets customers must also drop the former tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderdesk.functions.timefmt import local_midnight_utc, parse_utc_time
from orderdesk.operators.skew import lookup_join
from orderdesk.plans.nightly import publish, published_folder
from orderdesk.schemas import SCHEMAS
from orderdesk.session import run_id
from orderdesk.sources.sinks import write_tables_together
from orderdesk.sources.tables import OrderTables

ARCHIVED_TABLES = ("purchase_orders", "order_items", "deliveries")


def _flagged(rows: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``place``: ``archive`` where ``key`` is one of the ``old`` ids, else ``live``."""
    known = old.select(F.col("id").alias(key), F.lit("archive").alias("place")).distinct()
    return lookup_join(rows, known, key).fillna("live", ["place"]).select(*rows.columns, "place")


def place_rows(tables: OrderTables, before: str) -> dict[str, DataFrame]:
    """Every row of orders, items and deliveries with its ``place``, ``archive`` or ``live``.

    Orders with a readable time before Melbourne midnight of ``before`` go to
    the archive, and with them their items and those items' deliveries.
    """
    old = F.coalesce(parse_utc_time("created_at") < local_midnight_utc(before), F.lit(False))
    orders = tables.purchase_orders.withColumn("place", F.when(old, "archive").otherwise("live"))
    items = _flagged(tables.order_items, orders.where(F.col("place") == "archive"), "order_id")
    deliveries = _flagged(tables.deliveries, items.where(F.col("place") == "archive"), "order_item_id")
    return {"purchase_orders": orders, "order_items": items, "deliveries": deliveries}


def _placed(spark: SparkSession, paths: list[str], place: str, tables: OrderTables) -> OrderTables:
    fields = {f.name: f for name in ARCHIVED_TABLES for f in SCHEMAS[name].fields}
    folders = [StructField(name, StringType()) for name in ("table_name", "place")]
    reader = spark.read.schema(StructType([*fields.values(), *folders]))
    rows = reduce(DataFrame.union, [reader.parquet(p) for p in paths]).where(F.col("place") == place)
    return replace(tables, **{
        name: rows.where(F.col("table_name") == name).select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
        for name in ARCHIVED_TABLES})


def _archive_folders(spark: SparkSession, folder: str) -> list[str]:
    """One folder for each run that has archived rows."""
    return sorted(r.folder for r in spark.read.parquet(f"{folder}/archives").collect())


def live_tables(spark: SparkSession, target: str, tables: OrderTables) -> OrderTables:
    """``tables`` with the published live orders, items and deliveries in place of its own."""
    return _placed(spark, [f"{published_folder(spark, target)}/rows"], "live", tables)


def archived_tables(spark: SparkSession, target: str, tables: OrderTables) -> OrderTables:
    """``tables`` with all archived orders, items and deliveries in place of its own."""
    return _placed(spark, _archive_folders(spark, published_folder(spark, target)), "archive", tables)


def archive_old_orders(spark: SparkSession, tables: OrderTables, target: str, before: str, go_on: bool = False) -> DataFrame:
    """Moves orders from before a Melbourne day out of the live tables, with their items and deliveries.

    One job writes every row once, to its place. With ``go_on`` the published
    live tables are taken instead of the given ones, and what was archived
    before stays where it is. Returns ``archived_rows`` and ``live_rows`` of
    each table after the run.
    """
    earlier = _archive_folders(spark, published_folder(spark, target)) if go_on else []
    source = live_tables(spark, target, tables) if go_on else tables
    version = run_id()
    folder = f"{target.rstrip('/')}/versions/{version}"
    write_tables_together(place_rows(source, before), f"{folder}/rows", by=("place",))
    spark.createDataFrame([(f,) for f in [*earlier, f"{folder}/rows"]], "folder string").coalesce(1).write.parquet(f"{folder}/archives")
    publish(spark, target, version)
    return _place_counts(live_tables(spark, target, tables), archived_tables(spark, target, tables))


def _place_counts(live: OrderTables, archived: OrderTables) -> DataFrame:
    counts = [getattr(tables, name).agg(F.count(F.lit(1)).alias("n")).select(
                  F.lit(name).alias("table_name"), *[(F.col("n") if tables is t else F.lit(0)).alias(c)
                                                     for t, c in ((archived, "archived_rows"), (live, "live_rows"))])
              for name in ARCHIVED_TABLES for tables in (live, archived)]
    return reduce(DataFrame.union, counts).groupBy("table_name").agg(
        F.sum("archived_rows").alias("archived_rows"), F.sum("live_rows").alias("live_rows"))


# Forgetting customers -------------------------------------------------------------------

#: Tables that name customers, and the column that does.
CUSTOMER_COLUMNS = {"customers": "user_id", "purchase_orders": "customer_id", "incoming_orders": "customer_id"}


def _meant(value: Column) -> Column:
    """A customer id without surrounding white space of any script, lower-cased."""
    return F.lower(F.regexp_replace(value, r"(?U)^\s+|\s+$", ""))


def without_customers(tables: OrderTables, user_ids: Sequence[str]) -> OrderTables:
    """``tables`` without the customers' documents, and with empty text for their id in every order.

    An id is recognised whatever its case and surrounding white space.
    """
    def named(column: str) -> Column:
        meant = F.array(*[_meant(F.lit(u)) for u in user_ids]) if user_ids else F.array().cast("array<string>")
        return F.coalesce(F.array_contains(meant, _meant(F.col(column))), F.lit(False))

    def cleared(orders: DataFrame) -> DataFrame:
        return orders.withColumn("customer_id", F.when(named("customer_id"), "").otherwise(F.col("customer_id")))

    return replace(tables, customers=tables.customers.where(~named("user_id")), purchase_orders=cleared(tables.purchase_orders),
                   incoming_orders=cleared(tables.incoming_orders))


def erased_tables(spark: SparkSession, target: str, tables: OrderTables) -> OrderTables:
    """``tables`` with the published customers and orders in place of its own."""
    folder = published_folder(spark, target)
    return replace(tables, **{name: spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}") for name in CUSTOMER_COLUMNS})


def customer_erasure(spark: SparkSession, tables: OrderTables, target: str, user_ids: Sequence[str]) -> DataFrame:
    """Publishes the tables :func:`without_customers` and returns the rows removed or changed for each id and table.

    Every pair of a given id and a table has its row, also with 0 rows.
    """
    version = run_id()
    clean = without_customers(tables, user_ids)
    for name in CUSTOMER_COLUMNS:
        getattr(clean, name).write.parquet(f"{target.rstrip('/')}/versions/{version}/{name}")
    publish(spark, target, version)
    asked = spark.createDataFrame([(u, name) for u in dict.fromkeys(user_ids) for name in CUSTOMER_COLUMNS],
                                  "user_id string, table_name string").withColumn("_meant", _meant(F.col("user_id")))
    found = reduce(DataFrame.union, [
        getattr(tables, name).groupBy(_meant(F.col(column)).alias("_meant")).agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("table_name", F.lit(name)) for name, column in CUSTOMER_COLUMNS.items()])
    return (asked.join(found, ["_meant", "table_name"], "left")
            .select("user_id", "table_name", F.coalesce("rows", F.lit(0)).alias("affected_rows")))
