"""Reading seed-style CSV files: header row, comma separator, CRLF line ends.

Fields holding a comma, quote or line break are quoted with inner quotes
doubled; an empty field is null.  Files are read by column position as
text, then typed with the table's fixed schema; values that do not cast are
listed by :func:`cast_failures`.  All text is kept as it is.

One file is read by many tasks, although a quoted field may hold line breaks.
Whether a block of the file begins inside quotes follows from the number of
quotes before it, so these are counted per block first and summed in order.
Each task then joins its lines to records, and the few records that cross
into another block are put together from their parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderdesk.functions.timefmt import parse_utc_time
from orderdesk.operators.checks import RuleFlag, length_flags, violations

#: What a row of :func:`_block_records` is: a record, or the part of one that crosses into another block.
WHOLE, BEGINS, GOES_ON, ENDS = range(4)

#: A comma and the field after it, quoted or not.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its file and block; lines of a block are in order within their task."""
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
            .select("value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")))


def _begun_in_quotes(lines: DataFrame) -> set[tuple[int, int]]:
    """The (file, block) that begin inside a quoted field; at most one for each block of the files."""
    quotes = F.when(F.contains("value", F.lit('"')), F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).otherwise(0)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes")).withColumn("before", F.sum("quotes").over(before))
    return {(r.file, r.block) for r in blocks.where("before % 2 = 1").select("file", "block").collect()}


def _block_records(batches: Iterator[pa.RecordBatch], open_blocks: set[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each block to records."""
    block, inside, kept, begun = None, 0, [], False

    def part(kind: int) -> tuple[str, int, int, int]:
        return "\n".join(kept), *block, kind

    for batch in batches:
        lines, files, blocks = batch.column("value"), *(batch.column(c).to_numpy() for c in ("file", "block"))
        odd = pc.count_substring(lines, '"').to_numpy() & 1
        edges = np.flatnonzero((files[1:] != files[:-1]) | (blocks[1:] != blocks[:-1])) + 1
        whole, parts = [], []
        for first, last in zip([0, *edges], [*edges, len(files)]):
            if first == last:
                continue
            if block != (files[first], blocks[first]):
                if kept:
                    parts.append(part(BEGINS if begun else GOES_ON))
                block = (int(files[first]), int(blocks[first]))
                inside, kept, begun = int(block in open_blocks), [], False
                if block[1] == 0:  # the header
                    first += 1
            after = (inside + np.cumsum(odd[first:last])) & 1
            before = np.concatenate([[inside], after[:-1]])[:len(after)]
            whole.append(first + np.flatnonzero((before == 0) & (after == 0)))
            for i in np.flatnonzero((before == 1) | (after == 1)):
                begun = begun or before[i] == 0
                kept.append(lines[first + int(i)].as_py())
                if after[i] == 0:
                    parts.append(part(WHOLE if begun else ENDS))
                    kept, begun = [], False
            inside = int(after[-1]) if len(after) else inside
        records = lines.take(pa.array(np.concatenate(whole) if whole else np.zeros(0, np.int64)))
        yield _rows(records, np.zeros(len(records), np.int64), np.zeros(len(records), np.int64), np.full(len(records), WHOLE))
        yield _rows(*([list(c) for c in zip(*parts)] or [[]] * 4))
    if kept:
        yield _rows(*([c] for c in part(BEGINS if begun else GOES_ON)))


def _rows(*columns) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(c, k) if not isinstance(c, pa.Array) else c for c, k in zip(columns, kinds, strict=True)],
                                      ["record", "file", "block", "kind"])


def _joined(parts: pd.DataFrame) -> pd.DataFrame:
    """Records of one file that cross blocks, from their parts."""
    found: list[list[str]] = []
    parts = parts.assign(late=parts["kind"] == BEGINS).sort_values(["block", "late"])
    for text, kind in zip(parts["record"], parts["kind"], strict=True):
        if kind == BEGINS or not found:
            found.append([])
        found[-1].append(text)
    return pd.DataFrame({"record": ["\n".join(texts) for texts in found]}, dtype="object")


def read_seed_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads seed-style CSV files as text, one string column per field of ``schema``, by position.

    Fields beyond the schema are ignored and missing ones are null, as are
    empty fields without quotes. Empty lines between records are skipped.
    """
    lines = _lines(spark, path)
    open_blocks = _begun_in_quotes(lines)
    rows = lines.mapInArrow(lambda batches: _block_records(batches, open_blocks), "record string, file long, block long, kind int")
    records = rows.where(F.col("kind") == WHOLE).select("record")
    if open_blocks:
        records = records.unionByName(rows.where(F.col("kind") != WHOLE).groupBy("file").applyInPandas(_joined, "record string"))
    record = F.when(F.endswith("record", F.lit("\r")), F.substr("record", F.lit(1), F.length("record") - 1)).otherwise(F.col("record"))
    # Most records hold no quotes; splitting those at commas costs far less than matching fields.
    fields = (F.when(F.contains("record", F.lit('"')), F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1)))
              .otherwise(F.split(record, ",")))

    def plain(field: Column) -> Column:
        inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), inner).when(field != "", field)

    return (records.where(~F.col("record").isin("", "\r")).select(fields.alias("fields"))
            .select(*(plain(F.get("fields", F.lit(i))).alias(f.name) for i, f in enumerate(schema.fields))))


def typed(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns cast to ``schema``'s types; text that is not a value of its type becomes null.

    Pair with :func:`cast_failures` so that a failed cast is reported, not
    silently lost.
    """
    return text.select(*[(F.col(f.name) if isinstance(f.dataType, T.StringType)
                          else F.col(f.name).try_cast(f.dataType)).alias(f.name) for f in schema.fields])


def cast_failures(text: DataFrame, schema: T.StructType, key: str | None = "id") -> DataFrame:
    """One row per non-empty text value that is not a value of its column's type.

    Columns: ``id`` (the row's id when it casts, else null), ``column_name``
    and ``rule`` = ``bad_value``.
    """
    checks = [F.when(F.col(f.name).isNotNull() & (F.col(f.name) != "") & F.col(f.name).try_cast(f.dataType).isNull(),
                     F.lit(f.name))
              for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    ident = F.col(key).try_cast("bigint") if key else F.lit(None).cast("bigint")
    return (text.select(ident.alias("id"), F.explode(F.filter(F.array(*checks), lambda c: c.isNotNull())).alias("column_name"))
            .select("id", "column_name", F.lit("bad_value").alias("rule")))


def unreadable_flags(schema: T.StructType) -> list[RuleFlag]:
    """Fields that are empty or no value of their type: ``bad_number``, and ``bad_time`` for a creation time."""
    flags = [(f.name, "bad_number", F.col(f.name).try_cast(f.dataType).isNull())
             for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    if "created_at" in schema.names:
        flags.append(("created_at", "bad_time", parse_utc_time("created_at").isNull()))
    return flags


def seed_violations(text: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Breaches of one table read as text: unreadable fields, overlong text and repeated ids.

    One row per (id, column_name, rule); rows whose id is itself unreadable
    share a null id.
    """
    flags = unreadable_flags(schema) + length_flags(table)
    tested = text.select(F.col("id").try_cast("bigint").alias("id"), *(flag.cast("boolean").alias(f"_{i}") for i, (_, _, flag) in enumerate(flags)))
    return violations(tested, [(name, rule, F.col(f"_{i}")) for i, (name, rule, _) in enumerate(flags)])


def read_seed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads seed-style CSV files by position and types them with ``schema``."""
    return typed(read_seed_text(spark, path, schema), schema)
