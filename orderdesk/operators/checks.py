"""Table rules checked before a load.

Rules: ``duplicate`` (an id on more than one row, exact repeats included),
``null`` (a null in any column), ``too_long`` (bounded text over 128 code
points) and ``bad_time`` (a creation time that is not exact
``yyyy-MM-ddTHH:mm:ssZ`` naming a real UTC time); for a batch appended to
existing orders also ``exists`` (the id is already loaded).

All rules of a table are evaluated in one scan and one aggregate per id
(map-side partial aggregation first), then one row is generated per broken
rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderdesk.functions.timefmt import parse_utc_time
from orderdesk.schemas import BOUNDED_TEXT, MAX_TEXT


#: A column's name, the rule and the condition that breaks it.
RuleFlag = tuple[str, str, Column]


def rule_flags(df: DataFrame, table: str) -> list[RuleFlag]:
    """(column_name, rule, per-row flag) for every per-row rule of ``table``."""
    flags = [(c, "null", F.col(c).isNull()) for c in df.columns] + length_flags(table)
    if "created_at" in df.columns:
        flags.append(("created_at", "bad_time", F.col("created_at").isNotNull() & parse_utc_time("created_at").isNull()))
    return flags


def length_flags(table: str) -> list[RuleFlag]:
    """Text longer than its column of ``table`` may hold."""
    return [(c, "too_long", F.coalesce(F.length(c) > MAX_TEXT, F.lit(False))) for c in BOUNDED_TEXT.get(table, [])]


def table_violations(df: DataFrame, table: str) -> DataFrame:
    """Distinct ``(id, column_name, rule)`` breaches of one table."""
    return violations(df, rule_flags(df, table))


def violations(df: DataFrame, flags: list[RuleFlag]) -> DataFrame:
    """Distinct ``(id, column_name, rule)`` breaches of ``flags``, and ids on several rows.

    One aggregate per id holds every rule: the row count (for ``duplicate``)
    and one number with a bit per rule that any of the id's rows breaks.
    Partial aggregation runs before the shuffle, so an id copied across a
    large share of the rows is one row per task.  The breaches are then
    generated for the ids that have any, with no further shuffle.
    """
    bits = reduce(Column.bitwiseOR, [F.when(flag, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, (_, _, flag) in enumerate(flags)])
    repeated = F.col("id").isNotNull() & (F.col("_rows") > 1)
    per_id = (df.select("id", bits.alias("_broken")).groupBy("id")
              .agg(F.count(F.lit(1)).alias("_rows"), F.bit_or("_broken").alias("_broken"))
              .where(repeated | (F.col("_broken") != 0)))
    broken = [F.when(repeated, F.struct(F.lit("id").alias("column_name"), F.lit("duplicate").alias("rule")))]
    broken += [F.when(F.col("_broken").bitwiseAND(F.lit(1 << i)) != 0, F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule")))
               for i, (c, rule, _) in enumerate(flags)]
    return (per_id.select("id", F.explode(F.filter(F.array(*broken), lambda v: v.isNotNull())).alias("_v"))
            .select("id", F.col("_v.column_name").alias("column_name"), F.col("_v.rule").alias("rule")))


def constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Breaches of every table in ``tables`` (name → landed DataFrame), with ``table_name``."""
    parts = [table_violations(df, name).select(F.lit(name).alias("table_name"), "id", "column_name", "rule")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_violations(batch: DataFrame, existing: DataFrame, table: str = "incoming_orders") -> DataFrame:
    """Breaches of a batch checked as one table, plus ids already in ``existing``."""
    exists = (batch.select("id").where(F.col("id").isNotNull()).distinct()
              .join(existing.select("id"), "id", "left_semi")
              .select("id", F.lit("id").alias("column_name"), F.lit("exists").alias("rule")))
    return table_violations(batch, table).unionByName(exists)
