"""Exact medians of groups of any size.

The median's digits are found from the highest down. Each step counts the
values of a group by their next six digits, at most a few million counts
however many rows the group has, and keeps those in which the median lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Steps for DECIMAL(18,4), whose values are whole ten-thousandths below 10^18.
STEPS = (10 ** 12, 10 ** 6, 1)


def group_medians(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``key`` and the median of ``value``, a DECIMAL(18,4), under ``name``.

    Of n values the median is the one at place n / 2, rounded up, in
    ascending order. Rows without key or value take no part.
    """
    units = (F.col(value) * 10_000).cast("decimal(18,0)").cast("bigint")
    counts = (rows.where(F.col(key).isNotNull() & F.col(value).isNotNull())
              .groupBy(key, units.alias("_units")).agg(F.count(F.lit(1)).alias("_n")))
    place = counts.groupBy(key).agg(F.ceil(F.sum("_n") / 2).alias("_place"))
    in_order = Window.partitionBy(key).orderBy("_digits")
    found = None
    for step in STEPS:
        level = counts.withColumn("_digits", F.expr(f"_units div {step} - if(_units % {step} < 0, 1, 0)"))
        if found is not None:
            level = level.join(found.select(key, F.col("_digits").alias("_above")), key).where(
                F.expr(f"_units div {above} - if(_units % {above} < 0, 1, 0) = _above")).drop("_above")
        upto = level.groupBy(key, "_digits").agg(F.sum("_n").alias("_n")).withColumn("_upto", F.sum("_n").over(in_order))
        found = (upto.join(place, key).where((F.col("_upto") >= F.col("_place")) & (F.col("_upto") - F.col("_n") < F.col("_place")))
                 .select(key, "_digits", (F.col("_place") - F.col("_upto") + F.col("_n")).alias("_place")))
        place, above = found.select(key, "_place"), step
    return found.select(key, (F.col("_digits").cast("decimal(18,0)") / 10_000).cast("decimal(18,4)").alias(name))
