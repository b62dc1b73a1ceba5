"""Writing the relational tables.

Spark commits a write job as a whole: task outputs are promoted only when
every task has finished.  The relational load uses that to make three
tables one commit: the typed rows of all three are written by a single
job into one dataset partitioned by ``table_name``; each table is then read
back from its partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _superset(frames: dict[str, DataFrame]) -> list[T.StructField]:
    fields: dict[str, T.StructField] = {}
    for df in frames.values():
        for f in df.schema.fields:
            fields.setdefault(f.name, f)
    return list(fields.values())


def write_tables_together(frames: dict[str, DataFrame], path: str, mode: str = "errorifexists",
                          by: tuple[str, ...] = ()) -> None:
    """Writes several tables in one job commit under a new ``path/table_name=<name>``, in a folder for each value of ``by``."""
    fields = _superset(frames)
    aligned = [
        df.select(F.lit(name).alias("table_name"),
                  *[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in fields])
        for name, df in frames.items()
    ]
    combined = reduce(DataFrame.unionByName, aligned)
    combined.write.mode(mode).partitionBy("table_name", *by).parquet(path)


def read_written_table(spark: SparkSession, path: str, name: str, schema: T.StructType) -> DataFrame:
    """One table of a :func:`write_tables_together` dataset, with its own columns."""
    data = spark.read.parquet(path).where(F.col("table_name") == name)
    return data.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
