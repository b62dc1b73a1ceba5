"""How differently the sources of a language use its words.

Every source is a column of word counts over the language's vocabulary. The
vocabulary is reordered so that words with equal counts stand together, and
each column is run-length encoded. Two sources are then compared run by run:
between two neighbouring run boundaries both shares are constant, so their
difference is taken once and multiplied by the length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from orderdesk.llm.common import map_texts, stored
from orderdesk.llm.words import LETTERS, LOWER, column_bytes, combine, find_words, span_texts

#: Documents of a language that a word must occur in to be compared.
LEAST_DOCUMENTS = 30
#: Added to every count, so that an unseen word has a share too.
SMOOTHING = 5
#: Shares are whole numbers of this part of all words.
SCALE = 1_000_000_000
#: Words listed for each source, those it uses more than its language does.
LISTED_TERMS = 50
#: Counts that one block of the vocabulary holds, about; bounds what one task compares at a time.
BLOCK_COUNTS = 1_000_000
#: Most (language, source) groups sent to every task; more are joined by shuffle.
BROADCAST_GROUPS = 100_000


def _counted(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of every word of each (lang, source) in a slice of texts."""
    data, offsets = column_bytes(batch.column("text"))
    data = LOWER[data]
    words = find_words(data, offsets, LETTERS)
    hashes, document = words.hashes(), words.document
    _, at, times = np.unique(combine([hashes, document.astype(np.uint64)]), return_index=True, return_counts=True)
    groups = pa.StructArray.from_arrays([batch.column(c) for c in ("lang", "source")], ["lang", "source"])
    names = [batch.column(c).dictionary_encode() for c in ("lang", "source")]
    number = names[0].indices.to_numpy().astype(np.uint64) << np.uint64(32) | names[1].indices.to_numpy().astype(np.uint64)
    _, first, group = np.unique(combine([hashes[at], number[document[at]]]), return_index=True, return_inverse=True)
    at_first, n = at[first], len(first)
    named = groups.take(pa.array(document[at_first]))
    return pa.RecordBatch.from_arrays([
        named.field("lang"), named.field("source"), span_texts(data, words.start[at_first], words.end[at_first]),
        pa.array(np.bincount(group, times, n).astype(np.int64)), pa.array(np.bincount(group, minlength=n).astype(np.int64))],
        ["lang", "source", "term", "count", "documents"])


def vocabulary(docs: DataFrame) -> DataFrame:
    """lang, term and uses (source and count, by source) of every word in enough documents of its language."""
    counts = (map_texts(docs.select("text", "lang", "source"), _counted,
                        "lang string, source string, term string, count long, documents long")
              .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))
    return (counts.groupBy("lang", "term")
            .agg(F.sum("documents").alias("documents"), F.sort_array(F.collect_list(F.struct("source", "count"))).alias("uses"))
            .where(F.col("documents") >= LEAST_DOCUMENTS).select("lang", "term", "uses"))


def _share(count: Column, words: Column, terms: Column) -> Column:
    """The smoothed share of a word in exact whole-number arithmetic, from 1."""
    wide = [c.cast("decimal(19,0)") for c in (count + SMOOTHING, words + SMOOTHING * terms)]
    return 1 + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * wide[0], wide[1])


def _columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run-length encode every source's counts over blocks of an ordered vocabulary.

    Rows are (lang, uses, terms): a combination of counts and how many words
    have it. Each block gives one row for each source that occurs in it, with
    the places where its count changes, and one without a source that holds
    the block's length.
    """
    blocks = 0

    def encoded(rows: list[dict]) -> pa.RecordBatch:
        nonlocal blocks
        ends = np.cumsum([r["terms"] for r in rows])
        runs: dict[str, list[list[int]]] = {}
        for end, r in zip(ends.tolist(), rows, strict=True):
            for use in r["uses"]:
                starts, counts, at = runs.setdefault(use["source"], [[0], [0], [0]])
                begin = end - r["terms"]
                if begin > at[0]:  # the words since the last use have none
                    _change(starts, counts, at[0], 0)
                _change(starts, counts, begin, use["count"])
                at[0] = end
        for starts, counts, at in runs.values():
            if at[0] < ends[-1]:
                _change(starts, counts, at[0], 0)
        number = TaskContext.get().partitionId() << 32 | blocks
        blocks += 1
        found = [{"source": None, "starts": [int(ends[-1])], "counts": []}]
        found += [{"source": s, "starts": starts, "counts": counts} for s, (starts, counts, _) in runs.items()]
        return pa.RecordBatch.from_pylist([{"lang": rows[0]["lang"], "block": number, **f} for f in found], _COLUMN_FIELDS)

    rows, held = [], 0
    for batch in batches:
        for r in batch.to_pylist():
            if rows and (held > BLOCK_COUNTS or r["lang"] != rows[0]["lang"]):
                yield encoded(rows)
                rows, held = [], 0
            rows.append(r)
            held += len(r["uses"])
    if rows:
        yield encoded(rows)


_COLUMN_FIELDS = pa.schema([("lang", pa.string()), ("block", pa.int64()), ("source", pa.string()),
                            ("starts", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])


def _change(starts: list[int], counts: list[int], at: int, count: int) -> None:
    """Let the count be ``count`` from ``at`` on."""
    if starts[-1] == at:
        starts.pop()
        counts.pop()
    if not counts or counts[-1] != count:
        starts.append(at)
        counts.append(count)


def run_difference(length: int, starts: np.ndarray, shares: np.ndarray, other_starts: np.ndarray, other_shares: np.ndarray) -> int:
    """Sum of absolute differences of two run-length encoded columns of ``length`` places."""
    bounds = np.union1d(starts, other_starts)
    own = shares[np.searchsorted(starts, bounds, side="right") - 1]
    other = other_shares[np.searchsorted(other_starts, bounds, side="right") - 1]
    return int(np.abs(own - other) @ np.diff(np.append(bounds, length)))


def _compared(block: pd.DataFrame) -> pd.DataFrame:
    """Differences of all sources of a language over one block of its vocabulary."""
    block = block.sort_values("source", ignore_index=True)
    length, columns = int(block["length"].iat[0]), list(zip(block["starts"], block["shares"], strict=True))
    found = [(a, b, run_difference(length, *columns[a], *columns[b]) if length else 0)
             for a in range(len(columns)) for b in range(a)]
    a, b, value = (np.array([f[i] for f in found], dtype=np.int64) for i in range(3))
    names = block["source"].to_numpy()
    return pd.DataFrame({"lang": block["lang"].iat[0], "source": names[a], "item": names[b], "value": value})


def source_divergence(docs: DataFrame) -> DataFrame:
    """How far each (lang, source) is from the language's other sources, and its characteristic words.

    Words are runs of letters, A-Z lower-cased; each language compares those
    in at least 30 of its documents. A word's share is smoothed and in parts
    of a billion. Returns lang, source, part, item, value and rank: in part
    ``pair`` the summed difference to every other source (0 if the language
    has no such word), in part ``term`` the :data:`LISTED_TERMS` words that
    the source uses most above its language. Null text, lang and source
    count as empty text; repeated rows count each. The pairs are as many as
    the sources of a language squared.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    kept = stored(vocabulary(docs), "vocabulary")
    used = kept.select("lang", "term", F.explode("uses").alias("use")).select("lang", "term", "use.source", "use.count")
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum(F.aggregate(
        "uses", F.lit(0).cast("long"), lambda n, use: n + use["count"])).alias("lang_words"))
    groups = stored(docs.select("lang", "source").distinct()
                    .join(used.groupBy("lang", "source").agg(F.sum("count").alias("words")), ["lang", "source"], "left")
                    .join(terms, "lang", "left").na.fill(0, ["words", "terms", "lang_words"]), "sources")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def shown(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(ranked).alias("rank"))

    return shown(_differences(kept, groups), "pair").union(
        shown(_characteristic(kept, groups), "term").where(F.col("rank") <= LISTED_TERMS))


def _differences(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item and value for every two sources of a language, both ways round."""
    # Equal combinations of counts are one row, and neighbours in this order share the counts they begin with.
    # The ranges are drawn by the first counts and a hash, so that Spark's sample of them stays small.
    ordered = (kept.groupBy("lang", "uses").agg(F.count("*").alias("terms"))
               .repartitionByRange("lang", F.slice("uses", 1, 2), F.xxhash64("uses")).sortWithinPartitions("lang", "uses"))
    columns = stored(ordered.mapInArrow(_columns, "lang string, block long, source string, starts array<long>, counts array<long>"),
                     "count-columns")
    lengths = columns.where("source is null").select("lang", "block", F.col("starts")[0].alias("length")).union(
        groups.where("terms = 0").select("lang", F.lit(-1).cast("long"), F.lit(0).cast("long")).distinct())
    # A source that is not in a block has one run of zeros there.
    every = (lengths.join(groups, "lang").join(columns.where("source is not null"), ["lang", "block", "source"], "left")
             .withColumns({"starts": F.coalesce("starts", F.array(F.lit(0).cast("long"))),
                           "counts": F.coalesce("counts", F.array(F.lit(0).cast("long")))})
             .select("lang", "block", "source", "length", "starts", F.transform(
                 "counts", lambda count: F.when(F.col("terms") > 0, _share(count, F.col("words"), F.col("terms"))).otherwise(0)).alias("shares")))
    halves = (every.groupBy("lang", "block").applyInPandas(_compared, "lang string, source string, item string, value long")
              .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    return halves.select("lang", "value", F.explode(F.array(
        F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).alias("of")).select(
            "lang", "of.source", "of.item", "value")


def _characteristic(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item and value of every word that a source uses more than its language does."""
    if groups.count() <= BROADCAST_GROUPS:
        groups = F.broadcast(groups)
    total = F.aggregate("uses", F.lit(0).cast("long"), lambda n, use: n + use["count"])
    used = (kept.select("lang", F.col("term").alias("item"), total.alias("total"), F.explode("uses").alias("use"))
            .select("lang", "item", "total", "use.source", "use.count").join(groups, ["lang", "source"]))
    above = _share(F.col("count"), F.col("words"), F.col("terms")) - _share(F.col("total"), F.col("lang_words"), F.col("terms"))
    return used.withColumn("value", above).where("value > 0").select("lang", "source", "item", "value")
