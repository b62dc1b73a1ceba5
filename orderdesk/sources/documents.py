"""Document collections stored as JSON lines.

A collection is a folder of JSON-lines files, one document per line.  It
enforces no key: appending the same documents twice keeps both copies.
Documents are read with a fixed schema: unknown fields are ignored and
absent fields are null.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Documents under ``path`` decoded into ``schema``'s fields."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").json(path)


def write_documents(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes one JSON object per row to a new ``path``; null fields are left out of each object."""
    df.write.mode(mode).option("ignoreNullFields", "true").json(path)


def append_documents(df: DataFrame, collection: str) -> str:
    """Appends ``df`` to ``collection`` as a new batch folder and returns that folder.

    Each batch lands in its own folder in one job commit, so a failed
    append leaves no partial batch behind and a finished batch can be
    counted on its own.
    """
    batch = f"{collection.rstrip('/')}/batch={uuid.uuid4().hex}"
    write_documents(df, batch, mode="errorifexists")
    return batch
