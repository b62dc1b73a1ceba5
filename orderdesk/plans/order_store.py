"""Orders, items and delivered quantities stored in buckets, for reports that run again and again.

Every report drops repeated rows and brings items to their deliveries and
orders to their items, which shuffles all three tables. Here that is done once:
the distinct orders and items are stored in buckets by id, and each item's
deliveries as one row in the bucket of their item. Reports then join bucket to
bucket; all they still shuffle is one subtotal for each order and task. No
bucket key repeats, so an item with very many deliveries is a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderdesk.operators.amounts import attach_amounts, attach_deliveries, delivery_totals, item_values, per_order_amounts
from orderdesk.operators.orders import distinct_items, valid_orders
from orderdesk.plans.nightly import publish, published_folder
from orderdesk.plans.report import rows_of_amounts
from orderdesk.session import run_id
from orderdesk.sources.tables import OrderTables

#: The stored tables: bucket key and columns.
LAYOUT = {
    "orders": ("id", "id bigint, created_at timestamp_ntz, order_name string, customer_id string"),
    "items": ("id", "id bigint, order_id bigint, price_per_unit decimal(18,4), quantity int, product string"),
    "item_deliveries": ("order_item_id", "order_item_id bigint, delivery_count bigint, delivered_quantity bigint"),
}


def _bucketed(spark: SparkSession, folder: str, name: str, buckets: int) -> str:
    """The catalogue name of a stored table, which is entered there if this session doesn't know it yet."""
    key, columns = LAYOUT[name]
    table = f"orderdesk_{name}_{folder.rsplit('/', 1)[1]}".replace("-", "_").lower()
    location = f"{folder}/{name}".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
              f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'")
    return table


def store_orders(spark: SparkSession, tables: OrderTables, target: str, buckets: int | None = None) -> None:
    """Publishes the tables of :data:`LAYOUT`.

    By default there are as many buckets as the session has shuffle
    partitions: then the subtotals of a report in a like session meet the
    stored orders where they are.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    version = run_id()
    folder = f"{target.rstrip('/')}/versions/{version}"
    rows = {"orders": valid_orders(tables.purchase_orders),
            "items": distinct_items(tables.order_items, ("order_id", "price_per_unit", "quantity", "product")),
            "item_deliveries": delivery_totals(tables.deliveries)}
    for name, df in rows.items():
        # One task for each bucket, so each is one file.
        df.repartition(buckets, LAYOUT[name][0]).write.insertInto(_bucketed(spark, folder, name, buckets))
    spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(f"{folder}/layout")
    publish(spark, target, version)


def stored_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A published table of :data:`LAYOUT`, read by its buckets."""
    folder = published_folder(spark, target)
    buckets = spark.read.schema("buckets int").parquet(f"{folder}/layout").first().buckets
    return spark.table(_bucketed(spark, folder, name, buckets))


def stored_item_totals(spark: SparkSession, target: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each item with its deliveries, as :func:`orderdesk.operators.amounts.item_delivery_totals` gives it."""
    return attach_deliveries(stored_table(spark, target, "items"), stored_table(spark, target, "item_deliveries"), extra)


def stored_order_totals(spark: SparkSession, target: str) -> DataFrame:
    """Every valid order with its exact amounts, as :func:`orderdesk.plans.summaries.order_totals` gives it."""
    return attach_amounts(stored_table(spark, target, "orders"), per_order_amounts(item_values(stored_item_totals(spark, target))))


def stored_order_report(spark: SparkSession, tables: OrderTables, target: str, compat: bool = False) -> DataFrame:
    """The order report over the stored orders, with names from the current customer documents."""
    return rows_of_amounts(tables, stored_order_totals(spark, target), compat)
