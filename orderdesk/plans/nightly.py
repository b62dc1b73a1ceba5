"""The nightly refresh: a new batch of orders and the report that shows it.

Each run writes its orders table and its report into a version folder of
their own. Readers find the current version through one small published row,
added when both are complete. So a run that stops anywhere leaves readers
with the old orders and the old report, never with one of each, and can
simply be started again.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdesk.operators.checks import rule_flags
from orderdesk.plans.loads import upsert_orders
from orderdesk.plans.report import order_report
from orderdesk.schemas import SCHEMAS
from orderdesk.session import run_id
from orderdesk.sources.tables import OrderTables


def with_broken_rules(batch: DataFrame) -> DataFrame:
    """Adds ``broken_rules``, the (column_name, rule) pairs that each incoming order breaks."""
    broken = [F.when(flag, F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule")))
              for name, rule, flag in rule_flags(batch, "incoming_orders")]
    return batch.withColumn("broken_rules", F.filter(F.array(*broken), lambda rule: rule.isNotNull()))


def nightly_order_refresh(spark: SparkSession, tables: OrderTables, target: str) -> DataFrame:
    """Takes the incoming orders into the orders table and publishes it with its new report, which is returned.

    An order with a null, overlong text or an unreadable time is rejected and
    changes nothing; rejected orders stay in the version's ``rejected`` table
    with the rules they break. The others replace the order with their id or
    are added. Running the same batch again gives the same tables. To go on
    from the last night, pass :func:`published_tables`.
    """
    version = run_id()
    folder = f"{target.rstrip('/')}/versions/{version}"
    checked = with_broken_rules(tables.incoming_orders)
    checked.where(F.size("broken_rules") > 0).distinct().write.parquet(f"{folder}/rejected")
    accepted = checked.where(F.size("broken_rules") == 0).drop("broken_rules")
    upsert_orders(tables.purchase_orders, accepted).write.parquet(f"{folder}/orders")
    order_report(replace(tables, purchase_orders=_orders(spark, folder))).write.parquet(f"{folder}/report")
    publish(spark, target, version)
    return spark.read.parquet(f"{folder}/report")


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["purchase_orders"]).parquet(f"{folder}/orders")


def publish(spark: SparkSession, target: str, version: str) -> None:
    """Makes a complete version the current one: one row, written by one task in one commit."""
    spark.range(1).select(F.lit(version).alias("version")).coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}/published")


def published_folder(spark: SparkSession, target: str) -> str:
    """The folder of the current version: ``orders``, ``report`` and ``rejected``."""
    newest = spark.read.schema("version string").parquet(f"{target.rstrip('/')}/published").agg(F.max("version")).first()[0]
    return f"{target.rstrip('/')}/versions/{newest}"


def published_tables(spark: SparkSession, target: str, tables: OrderTables) -> OrderTables:
    """``tables`` with the published orders in place of its own, for the next night's run."""
    return replace(tables, purchase_orders=_orders(spark, published_folder(spark, target)))
