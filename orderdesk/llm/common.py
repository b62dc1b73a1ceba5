"""Small steps shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from orderdesk.llm.words import text_slices
from orderdesk.session import job_folder, table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(folder, name))


def map_texts(rows: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
              column: str = "text") -> DataFrame:
    """Apply ``function`` to record batches of bounded text size."""
    def run(batches):
        for piece in text_slices(batches, column):
            yield function(piece)
    return rows.mapInArrow(run, schema)


def fold(key: Column, folds: int) -> Column:
    """The fold of a row, 0 to ``folds`` - 1, fixed by its key alone."""
    return F.crc32(key.cast("string")) % folds


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows spread evenly over the keys, or all rows if there are fewer.

    A row is in by the hash of its key, so a rerun takes the same rows.
    """
    total = rows.count()
    if total <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) < int(1_000_000 * most / total))


#: Makes Spark delete a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once to the cluster's shared folder and read them back, so lost executors cost no rerun.

    Nothing reads the shuffles behind written rows again, so their files go
    at once instead of filling the executors' disks until the job ends.
    """
    spark = rows.sparkSession
    path = job_folder(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)


class Workspace:
    """Intermediate tables of one piece of work in a folder of their own, which goes when the work is done.

    Whatever is read after the ``with`` block must be stored outside it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.name = spark, f"work-{uuid.uuid4().hex}"

    def stored(self, rows: DataFrame, name: str) -> DataFrame:
        """As :func:`stored`, until the work is done."""
        return stored(rows, f"{self.name}/{name}")

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(job_folder(self.spark, "llm", self.name))
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


#: Rows that one task numbers together.
BUCKET_ROWS = 50_000


def running_total(rows: DataFrame, group: str, value: Column, order: list[str], name: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the same group.

    Groups may be of any size: rows are summed in small buckets, and each
    bucket starts where the earlier ones of its group end. ``order`` names
    the columns that settle the order; ``group`` must not be null. ``rows``
    is read three times.
    """
    buckets = rows.count() // BUCKET_ROWS + 1
    dealt = rows.withColumns({"_bucket": F.pmod(F.xxhash64(F.lit("bucket"), *order), F.lit(buckets)), "_value": value})
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(F.col(group).alias("_group"), "_bucket").agg(F.sum("_value").alias("_sum"))
              .select("_group", F.col("_bucket").alias("_of"),
                      F.coalesce(F.sum("_sum").over(before.partitionBy("_group").orderBy("_bucket")), F.lit(0)).alias("_start")))
    within = F.coalesce(F.sum("_value").over(before.partitionBy(group, "_bucket").orderBy(*order)), F.lit(0))
    return (dealt.withColumn("_within", within)
            .join(starts, (F.col(group) == F.col("_group")) & (F.col("_bucket") == F.col("_of")))
            .withColumn(name, F.col("_start") + F.col("_within"))
            .drop("_bucket", "_value", "_within", "_group", "_of", "_start"))
