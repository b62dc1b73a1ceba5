"""Reading the landed tables.

Each table is read with its declared schema so a scan never infers types,
and Catalyst prunes the scan to the columns a job uses and pushes its
filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderdesk.schemas import SCHEMAS
from orderdesk.session import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` from ``<folder>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class OrderTables:
    """The order domain's tables as lazily read DataFrames.

    Tables can be replaced (``dataclasses.replace``) to run the same jobs on
    derived data, such as orders after an upsert.
    """

    purchase_orders: DataFrame
    order_items: DataFrame
    deliveries: DataFrame
    customers: DataFrame
    customer_companies: DataFrame
    incoming_orders: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "OrderTables":
        return cls(**{name: read_table(spark, folder, name) for name in SCHEMAS})
