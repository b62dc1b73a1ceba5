"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so when one customer
owns a third of all orders, one task does a third of the join.  The lookup
below salts only the hot keys: a small aggregate (partial aggregation makes
it one count per key per map task) finds keys holding more rows than one
task should take, each hot key's fact rows are spread over several salt
values by a hash of the row, and only the hot keys' dimension rows are
repeated once per salt.  Cold keys keep salt 0.  A hot key gets one salt
per ``HOT_KEY_ROWS`` of its rows, so the dimension grows by at most
twice (fact rows / ``HOT_KEY_ROWS``) rows, and the join stays
one shuffle with no task holding much more than ``HOT_KEY_ROWS`` rows of
one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot when it holds more than this many fact rows, about what
#: one join task should handle; a hot key is split into one salt per this
#: many rows.
HOT_KEY_ROWS = 1_000_000

#: Most hot keys sent to every task.
MAX_BROADCAST_KEYS = 100_000


def hot_keys(rows: DataFrame, key: str, min_rows: int | None = None) -> DataFrame:
    """Every hot value of ``key`` with ``_salts``, the pieces to split it into.

    ``min_rows`` defaults to :data:`HOT_KEY_ROWS`. There are fewer hot keys
    than rows / ``min_rows``.
    """
    min_rows = HOT_KEY_ROWS if min_rows is None else min_rows
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return (counts.where(F.col("_rows") > min_rows)
            .select(key, F.ceil(F.col("_rows") / F.lit(min_rows)).cast("int").alias("_salts")))


def lookup_join(facts: DataFrame, dim: DataFrame, key: str, how: str = "left",
                counts_from: DataFrame | None = None,
                min_rows: int | None = None) -> DataFrame:
    """Join ``facts`` to ``dim`` on ``key``, ``dim`` holding at most one row per key.

    ``how`` is ``left`` or ``inner``.  Hot keys are counted in
    ``counts_from`` (default ``facts``); any DataFrame with the same key
    distribution will do, such as a one-column scan of the raw table.  They
    are counted at once: without any, the facts are shuffled once on ``key``;
    up to :data:`MAX_BROADCAST_KEYS` are broadcast, so the facts are shuffled
    once on key and salt; more are joined by shuffle.  The result equals a
    plain join on ``key``.
    """
    source = facts if counts_from is None else counts_from
    hot = hot_keys(source.select(key), key, min_rows)
    found = hot.limit(MAX_BROADCAST_KEYS + 1).collect()
    if not found:
        return facts.join(dim, key, how)
    if len(found) <= MAX_BROADCAST_KEYS:
        hot = F.broadcast(facts.sparkSession.createDataFrame(found, hot.schema))
    spread = F.xxhash64(*[F.col(c) for c in facts.columns])
    salted_facts = (facts.join(hot, key, "left")
                    .withColumn("_salt", F.coalesce(F.pmod(spread, F.col("_salts")), F.lit(0)).cast("int"))
                    .drop("_salts"))
    salted_dim = (dim.join(hot, key, "left")
                  .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
                  .drop("_salts"))
    return salted_facts.join(salted_dim, [key, "_salt"], how).drop("_salt")
