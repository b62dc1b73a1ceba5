"""Global ranking, top-n and paging without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one
task.  :func:`global_rank` instead range-partitions on the sort key, numbers
rows within each sorted range, and adds the row counts of all earlier
ranges (a table of one row per partition, broadcast).  The sorted ranges
are checkpointed once so both uses see the same partitions.  Shallow pages use
Spark's top-k (``TakeOrderedAndProject``), which keeps ``offset + limit``
rows per task; deep pages fall back to the global rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderdesk.session import shared_folder

#: Pages ending deeper than this many rows are cut from the global rank
#: instead of the per-task top-k.
TOP_K_DEPTH = 100_000

_LOCAL_BITS = 33  # monotonically_increasing_id: partition index << 33 | row index


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Adds ``rank_col`` = 1, 2, ... in ``order``, which must be a total order.

    The rows are range-partitioned on ``order``, sorted within each range
    and checkpointed once to the shared checkpoint folder, so the row
    numbers within ranges and the per-range counts (a table of one row per
    range, broadcast) come from the same stored partitions.  Recomputing a
    lost task re-reads those partitions and numbers them the same way.
    """
    spark = df.sparkSession
    shared_folder(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.withColumn("_rowid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright("_rowid", _LOCAL_BITS).alias("_part"),
        (F.col("_rowid") - F.shiftleft(F.shiftright("_rowid", _LOCAL_BITS), _LOCAL_BITS)).alias("_local"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: this window is small.
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    ranked = tagged.join(F.broadcast(offsets), "_part")
    return ranked.select(*df.columns, (F.col("_before") + F.col("_local") + 1).alias(rank_col))


def top_n(df: DataFrame, order: list[Column], n: int, offset: int = 0, rank_col: str = "position") -> DataFrame:
    """Rows ``offset + 1`` to ``offset + n`` in ``order``, numbered from 1.

    Uses the per-task top-k when the page is shallow, the global rank
    otherwise.  ``rank_col`` numbers rows within the slice.
    """
    if offset + n <= TOP_K_DEPTH:
        page = df.orderBy(*order).offset(offset).limit(n)
        # The slice holds at most n rows, so this window is tiny.
        return page.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    ranked = global_rank(df, order, "_rank")
    return (ranked.where((F.col("_rank") > offset) & (F.col("_rank") <= offset + n))
            .withColumn(rank_col, (F.col("_rank") - offset).cast("int")).drop("_rank"))


def ranked_slice(df: DataFrame, order: list[Column], first: int, last: int, rank_col: str = "position") -> DataFrame:
    """Rows whose global rank lies in ``[first, last]``, keeping the global rank."""
    n = last - first + 1
    if last <= TOP_K_DEPTH:
        page = df.orderBy(*order).offset(first - 1).limit(n)
        return page.withColumn(rank_col, (F.row_number().over(Window.orderBy(*order)) + (first - 1)).cast("bigint"))
    ranked = global_rank(df, order, rank_col)
    return ranked.where((F.col(rank_col) >= first) & (F.col(rank_col) <= last))


#: Largest page that is held as a local relation once it is cut.
LOCAL_PAGE_ROWS = 10_000


def bounded_local(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` computed once and held as a local relation of at most ``max_rows`` rows.

    For results bounded by construction, such as one page: every later use
    reads the held rows instead of recomputing the page, and their keys can
    be pushed into scans as literal ``IN`` filters.  More rows than
    ``max_rows`` is an error, never a silent cut.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows")
    return df.sparkSession.createDataFrame(rows, df.schema)


def local_if_within(df: DataFrame, max_rows: int) -> DataFrame | None:
    """``df`` held as a local relation when it has at most ``max_rows`` rows, else None."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return df.sparkSession.createDataFrame(rows, df.schema)


def first_distinct(rows: DataFrame, key: str, order: list[Column], depth: int,
                   deduplicated: DataFrame | None = None) -> list:
    """The first ``depth`` rows of distinct ``key`` in ``order``, as a list of rows.

    ``rows`` may repeat a key (repeats are copies and sort next to each
    other).  The top ``2 × depth`` raw rows are fetched with the per-task
    top-k, so the table is never shuffled; when they hold at least
    ``depth`` distinct keys, or are all the rows there are, the answer is
    among them.  Otherwise ``deduplicated`` (default: ``rows`` without
    repeats) is ranked instead.  Exact either way; at most ``2 × depth``
    rows reach the driver.
    """
    candidates = rows.orderBy(*order).limit(2 * depth).collect()
    unique, seen = [], set()
    for row in candidates:
        if row[key] not in seen:
            seen.add(row[key])
            unique.append(row)
    if len(unique) >= depth or len(candidates) < 2 * depth:
        return unique[:depth]
    source = rows.dropDuplicates([key]) if deduplicated is None else deduplicated
    return source.orderBy(*order).limit(depth).collect()


def newest_first_order(created_at: str = "created_at", key: str = "id") -> list[Column]:
    """Newest first, ties broken by ascending key: a total order on distinct keys."""
    return [F.col(created_at).desc(), F.col(key).asc()]
