"""Order search that opens only the part of the texts that can match.

Order names and products are kept in blocks of similar texts, beside a list of
the three-letter sequences that occur in each block. A search opens the blocks
that hold every sequence of its text and compares the texts there, so its
result is that of reading them all. How much stays unread depends on the text:
products repeat and fill few blocks each, while a piece from the middle of an
order name may occur in most blocks of names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdesk.functions.text import contains_ignore_case
from orderdesk.operators.orders import valid_orders
from orderdesk.operators.ranking import local_if_within
from orderdesk.operators.skew import lookup_join
from orderdesk.plans.nightly import publish, published_folder
from orderdesk.session import run_id
from orderdesk.sources.tables import OrderTables

#: Texts of one block, about.
BLOCK_ROWS = 1_000_000
#: Most blocks named in a filter; more are joined.
LISTED_BLOCKS = 10_000
GRAM = 3


def _texts(tables: OrderTables) -> DataFrame:
    """Every text an order is found by: its name (also a null one) and each different product of its items."""
    orders = valid_orders(tables.purchase_orders, columns=("order_name",)).withColumnRenamed("id", "order_id")
    products = tables.order_items.where(F.col("product").isNotNull()).select("order_id", F.col("product").alias("text")).distinct()
    found = lookup_join(products, orders, "order_id", "inner")
    names = orders.withColumn("text", F.col("order_name"))
    columns = ["order_id", "created_at", "order_name", "text"]
    return names.select(F.lit("name").alias("kind"), *columns).union(found.select(F.lit("product").alias("kind"), *columns))


def _grams(text: Column) -> Column:
    """Every sequence of three characters, lower-cased; null for shorter texts."""
    low = F.lower(text)
    starts = F.sequence(F.lit(1), F.length(low) - (GRAM - 1))
    return F.when(F.length(low) >= GRAM, F.array_distinct(F.transform(starts, lambda i: F.substring(low, i, F.lit(GRAM)))))


def store_search_index(spark: SparkSession, tables: OrderTables, target: str, block_rows: int = BLOCK_ROWS) -> None:
    """Publishes the searchable texts in blocks, and the sequences of each block."""
    version = run_id()
    folder = f"{target.rstrip('/')}/versions/{version}"
    blocks = 1 + (tables.purchase_orders.count() + tables.order_items.count()) // block_rows
    # The block is written with its rows, so sequences read back from there always describe it.
    (_texts(tables).repartitionByRange(blocks, "kind", F.lower("text"), "order_id").withColumn("block", F.spark_partition_id())
     .write.partitionBy("block").parquet(f"{folder}/texts"))
    (_stored_texts(spark, folder).select("block", "text").distinct().select("block", F.explode(_grams(F.col("text"))).alias("gram")).distinct()
     .repartitionByRange("gram", "block").sortWithinPartitions("gram", "block").write.parquet(f"{folder}/grams"))
    publish(spark, target, version)


def _stored_texts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("kind string, order_id bigint, created_at timestamp_ntz, order_name string, text string, block int"
                             ).parquet(f"{folder}/texts")


def candidate_texts(spark: SparkSession, target: str, text: str) -> DataFrame:
    """The stored texts of all blocks that can hold ``text``; every block for fewer than three characters."""
    folder = published_folder(spark, target)
    texts, low = _stored_texts(spark, folder), text.lower()
    grams = sorted({low[i:i + GRAM] for i in range(len(low) - GRAM + 1)})
    if not grams:
        return texts
    index = spark.read.schema("block int, gram string").parquet(f"{folder}/grams")
    blocks = index.where(F.col("gram").isin(grams)).groupBy("block").count().where(F.col("count") == len(grams)).select("block")
    listed = local_if_within(blocks, LISTED_BLOCKS)
    if listed is None:
        return texts.join(blocks, "block", "left_semi")
    return texts.where(F.col("block").isin([r.block for r in listed.collect()]))


def indexed_search(spark: SparkSession, target: str, text: str | None) -> DataFrame:
    """Orders whose name or product contains ``text``, ignoring case: order_id, created_at, order_name, matched_by.

    The rows of :func:`orderdesk.operators.filters.product_search`. Without text every order matches, by name.
    """
    texts = candidate_texts(spark, target, text or "")
    hits = texts.where(contains_ignore_case("text", text) if text else F.col("kind") == "name")
    by_name, by_product = (F.max(F.col("kind") == kind) for kind in ("name", "product"))
    return (hits.groupBy("order_id").agg(F.first("created_at").alias("created_at"), F.first("order_name").alias("order_name"),
                                         F.when(by_name & by_product, "both").when(by_name, "name").otherwise("product").alias("matched_by")))
