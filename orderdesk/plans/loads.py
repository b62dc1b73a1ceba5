"""Loading the landed data: typing, checking, committing and merging.

* The relational load types orders, items and deliveries, checks every
  rule on all three first, and writes all three in one commit or none.
* The document load appends customer and company documents as they are:
  collections enforce no key.
* A later batch of orders is either appended whole after checks (insert)
  or merged by id with corrections winning (upsert, safe to rerun).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderdesk.functions.timefmt import parse_utc_time
from orderdesk.operators.checks import batch_violations, constraint_check
from orderdesk.operators.orders import valid_orders
from orderdesk.plans.report import report_rows
from orderdesk.schemas import CUSTOMERS, LOADED_ORDERS, SCHEMAS
from orderdesk.sources.documents import append_documents, read_documents
from orderdesk.plans.exports import current_export
from orderdesk.session import run_id
from orderdesk.sources.seed_csv import read_seed_csv, read_seed_text, seed_violations, typed
from orderdesk.sources.sinks import read_written_table, write_tables_together
from orderdesk.sources.tables import OrderTables

RELATIONAL = ("purchase_orders", "order_items", "deliveries")
DOCUMENTS = ("customers", "customer_companies")


def ingest_orders(purchase_orders: DataFrame) -> DataFrame:
    """Typed orders, one per source row: ``created_at`` parsed, null when not exact UTC text."""
    return purchase_orders.select("id", parse_utc_time("created_at").alias("created_at"), "order_name", "customer_id")


def _typed(name: str, df: DataFrame) -> DataFrame:
    return ingest_orders(df) if name in ("purchase_orders", "incoming_orders") else df


def _beside(left: DataFrame, right: DataFrame) -> DataFrame:
    """Two one-row aggregates side by side, joined on a constant key."""
    return left.withColumn("_k", F.lit(1)).join(right.withColumn("_k", F.lit(1)), "_k").drop("_k")


def _keep_violations(violations: DataFrame, target: str) -> DataFrame:
    """Writes the violations of one load run beside ``target`` and reads them back."""
    run = f"{target.rstrip('/')}-violations/run={run_id()}"
    violations.write.parquet(run)
    return violations.sparkSession.read.schema(violations.schema).parquet(run)


def kept_violations(spark: SparkSession, target: str) -> DataFrame:
    """The violations that all loads into ``target`` found, with the ``run`` of each."""
    return spark.read.parquet(f"{target.rstrip('/')}-violations")


def load_order_tables(spark: SparkSession, tables: OrderTables, target: str) -> DataFrame:
    """Checks the three relational tables, then writes all of them in one commit or none.

    Returns one row per table: ``rows_read`` (repeats included),
    ``violations`` (its broken rules) and ``rows_written``. The violations
    themselves stay readable beside the target (:func:`kept_violations`).
    """
    frames = {name: getattr(tables, name) for name in RELATIONAL}
    return _load_if_clean(spark, frames, constraint_check(frames), target)


def load_seed_files(spark: SparkSession, csv_folder: str, target: str) -> DataFrame:
    """Loads orders, items and deliveries from seed-style CSV in ``csv_folder/<table>``, all or nothing.

    Files are read as text first, so that a number or time that cannot be
    read is reported beside the other broken rules (:func:`kept_violations`)
    and stops the whole load. An empty text field is empty text. Returns the
    columns of :func:`load_order_tables`.
    """
    text = {name: read_seed_text(spark, f"{csv_folder.rstrip('/')}/{name}", SCHEMAS[name]).na.fill("") for name in RELATIONAL}
    found = [seed_violations(df, SCHEMAS[name], name).select(F.lit(name).alias("table_name"), "id", "column_name", "rule")
             for name, df in text.items()]
    return _load_if_clean(spark, {name: typed(df, SCHEMAS[name]) for name, df in text.items()},
                          reduce(DataFrame.unionByName, found), target)


def _load_if_clean(spark: SparkSession, frames: dict[str, DataFrame], violations: DataFrame, target: str) -> DataFrame:
    """Keeps the violations; without any, writes all tables in one commit."""
    violations = _keep_violations(violations, target)
    counts = {r["table_name"]: r["count"] for r in violations.groupBy("table_name").count().collect()}
    clean = sum(counts.values()) == 0
    if clean:
        write_tables_together({name: _typed(name, df) for name, df in frames.items()}, target)
    parts = []
    for name, df in frames.items():
        read = df.agg(F.count(F.lit(1)).alias("rows_read"))
        if clean:
            schema = LOADED_ORDERS if name == "purchase_orders" else SCHEMAS[name]
            written = read_written_table(spark, target, name, schema).agg(F.count(F.lit(1)).alias("rows_written"))
        else:
            written = spark.range(1).select(F.lit(0).cast("bigint").alias("rows_written"))
        part = (_beside(read, written)
                .select(F.lit(name).alias("table_name"), "rows_read",
                        F.lit(counts.get(name, 0)).cast("bigint").alias("violations"), "rows_written"))
        parts.append(part)
    return reduce(DataFrame.unionByName, parts)


def load_customer_documents(spark: SparkSession, tables: OrderTables, target: str) -> DataFrame:
    """Appends both document collections as they are; returns documents written per collection."""
    parts = []
    for name in DOCUMENTS:
        batch = append_documents(getattr(tables, name), f"{target.rstrip('/')}/{name}")
        written = read_documents(spark, batch, SCHEMAS[name]).agg(F.count(F.lit(1)).alias("documents_written"))
        parts.append(written.select(F.lit(name).alias("collection"), "documents_written"))
    return reduce(DataFrame.unionByName, parts)


def incremental_order_load(spark: SparkSession, incoming: DataFrame, existing: DataFrame, target: str) -> DataFrame:
    """Appends a batch of orders to ``target`` only if it breaks no rule.

    Rules are those of the relational load, checked on the batch as one
    table, plus ``exists`` for ids already among ``existing``.  Returns the
    breaches; the batch is appended in one job commit when there are none.
    """
    violations = _keep_violations(batch_violations(incoming, existing), target)
    if violations.isEmpty():
        ingest_orders(incoming).write.mode("append").parquet(target)
    return violations


def upsert_orders(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Orders merged by id: an incoming row replaces every existing row of its id.

    Values are copied as given (text untouched); repeated rows count once.
    Merging the same batch again changes nothing.
    """
    incoming_rows = incoming.distinct()
    kept = existing.join(incoming.select("id").distinct(), "id", "left_anti").distinct()
    return kept.unionByName(incoming_rows)


def order_upsert(spark: SparkSession, existing: DataFrame, incoming: DataFrame, target: str) -> DataFrame:
    """Replaces the orders table at ``target`` with the merged orders and returns them.

    Each run writes a new ``run=<sortable id>`` folder, which becomes the
    table once it is complete; readers take the newest
    (:func:`current_orders`). Merging is idempotent, so a rerun, or a rerun
    after a failure, gives the same table again.
    """
    run = f"{target.rstrip('/')}/run={run_id()}"
    upsert_orders(existing, incoming).write.parquet(run)
    return spark.read.schema(SCHEMAS["purchase_orders"]).parquet(run)


def current_orders(spark: SparkSession, target: str) -> DataFrame:
    """The orders table that :func:`order_upsert` last wrote to ``target``."""
    return current_export(spark, target)


def report_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report rows ``added``, ``removed`` or ``changed`` between two versions of the report."""
    cols = [c for c in before.columns if c != "order_id"]
    b = before.select("order_id", F.struct(*cols).alias("_b"))
    a = after.select("order_id", F.struct(*cols).alias("_a"))
    joined = b.join(a, "order_id", "full")
    change = (F.when(F.col("_b").isNull(), "added").when(F.col("_a").isNull(), "removed")
              .when(~F.col("_b").eqNullSafe(F.col("_a")), "changed"))
    return joined.select("order_id", change.alias("change")).where(F.col("change").isNotNull())


def report_delta_after_upsert(tables: OrderTables) -> DataFrame:
    """How merging the incoming batch into the orders changes the report.

    Only orders whose id the batch carries can change, so both versions of
    the report are computed for those ids alone: before from the existing
    rows, after from the batch's rows (which replace them).
    """
    affected = tables.incoming_orders.select("id").distinct()
    before_orders = valid_orders(tables.purchase_orders.join(affected, "id", "left_semi"))
    after_orders = valid_orders(tables.incoming_orders)
    before = report_rows(tables, before_orders, restrict_items=True)
    after = report_rows(tables, after_orders, restrict_items=True)
    return report_delta(before, after)


def _normalised(df: DataFrame) -> DataFrame:
    """Null and empty text made equal, for comparing CSV round trips."""
    return df.select(*[F.coalesce(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in df.schema.fields])


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows whose count differs between ``left`` and ``right``, with ``_surplus``.

    One aggregate over both sides, signed +1 and -1 (partial aggregation
    first, so a row repeated very many times is one row per task).
    """
    cols = left.columns
    signed = (left.select(*cols, F.lit(1).alias("_sign"))
              .unionByName(right.select(*cols, F.lit(-1).alias("_sign"))))
    return signed.groupBy(*cols).agg(F.sum("_sign").alias("_surplus")).where(F.col("_surplus") != 0)


def compare_csv_tables(spark: SparkSession, tables: OrderTables, csv_folder: str) -> DataFrame:
    """Reads each table's seed-style CSV from ``csv_folder/<table>`` and compares it with the table.

    Files are read by column position and typed with the table's schema.
    One row per table: ``rows`` read and ``matching`` = the read rows equal
    the table's rows as a multiset, null and empty text counting as equal.
    """
    parts = []
    for name in RELATIONAL + DOCUMENTS:
        back = read_seed_csv(spark, f"{csv_folder.rstrip('/')}/{name}", SCHEMAS[name])
        diff = multiset_difference(_normalised(getattr(tables, name)), _normalised(back)).agg(
            F.count(F.lit(1)).alias("_diff"))
        rows = back.agg(F.count(F.lit(1)).alias("rows"))
        parts.append(_beside(rows, diff).select(F.lit(name).alias("table_name"), "rows",
                                                (F.col("_diff") == 0).alias("matching")))
    return reduce(DataFrame.unionByName, parts)


def scan_customer_documents(spark: SparkSession, path: str) -> DataFrame:
    """Customer documents stored as JSON lines, in the fixed six-field shape.

    Unknown fields are ignored and absent fields are null.
    """
    return read_documents(spark, path, CUSTOMERS)
