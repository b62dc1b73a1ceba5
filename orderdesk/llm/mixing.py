"""A training mix that takes from every source its share of words.

Each source's words, end to end, are cut into blocks of one length. A
multinomial draw deals each source's blocks out to the output shards, so that
its total is exact whatever the shards draw; these slots are
numbered through the source and mapped to its blocks by pseudorandom
permutations, a new one for each pass over the source, so blocks are used
equally often before any is used again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderdesk.llm.common import map_texts, running_total, stored
from orderdesk.llm.words import SPACED, column_bytes, combine, find_words
from orderdesk.operators.ranking import global_rank

#: Relative weights of the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
BLOCK_WORDS = 64
#: Blocks in an output shard, about.
SHARD_BLOCKS = 4096
#: Blocks of a source that are dealt to shards in one piece, about.
DRAWN_SLOTS = 1_000_000
#: Times that a source is passed over at most.
PASSES = 3
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Words to take from each source so that they add up to all sizes: source, number, source_size and target.

    Shares follow the weights; what a source cannot give in :data:`PASSES`
    passes is shared out again among the others until none is above. Sources
    may be any number: only sums over them come to the driver.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_rank(totals, [F.col("source").asc_nulls_last()], "number").withColumn("number", F.col("number").cast("long") - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    sources = stored(ranked.withColumn("weight", weight), "sources")
    most, share, full = PASSES * F.col("source_size"), 0.0, -1
    while True:
        above = most < share * F.col("weight")
        now = sources.where("source_size > 0").agg(
            F.sum("source_size").alias("all"), F.sum(F.when(above, most).otherwise(0)).alias("given"),
            F.sum(F.when(~above, F.col("weight"))).alias("open"), F.count_if(above).alias("full")).first()
        if now.full == full or not now.open:
            break
        share, full = (now.all - now.given) / now.open, now.full
    return sources.select("source", "number", "source_size", F.least(most.cast("double"), share * F.col("weight")).alias("target"))


def shard_counts(slots: int, shards: int, number: int, first: int, end: int) -> Iterator[tuple[int, int, int]]:
    """The multinomial draw that deals ``slots`` blocks of a source to equal shards: (shard, first slot, count).

    Shards ``first`` to ``end`` alone are returned, without those that get
    nothing. Each half of the shards gets a binomial share, then each half of
    a half, and so on; so any stretch of shards can be drawn by itself.
    """
    todo = [(0, shards, 0, slots)]
    while todo:
        low, high, begin, count = todo.pop()
        if high <= first or low >= end or not count:
            continue
        if high - low == 1:
            yield low, begin, count
            continue
        middle = (low + high) // 2
        left = int(np.random.default_rng([SEED, number, low, high]).binomial(count, (middle - low) / (high - low)))
        todo += [(middle, high, begin + left, count - left), (low, middle, begin, left)]


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map 0 .. size-1 one to one onto itself, in an order that ``key`` picks.

    A four-round Feistel network over a square at least as large as
    ``size``; values that land outside go round again.
    """
    side = np.ceil(np.sqrt(size)).astype(np.uint64)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] // side[todo], out[todo] % side[todo]
        for turn in range(4):
            drawn = combine([key[todo].astype(np.uint64), np.full(len(todo), turn, np.uint64), right]) % side[todo]
            left, right = right, (left + drawn) % side[todo]
        out[todo] = left * side[todo] + right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and number of white-space separated words; a repeated document counts once.

    Rows without doc_id stay apart, one for each.
    """
    def counted(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = column_bytes(batch.column("text"))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"),
                                           pa.array(find_words(data, offsets, SPACED).count.astype(np.int64))],
                                          ["doc_id", "source", "size"])
    def sizes(rows: DataFrame) -> DataFrame:
        return map_texts(rows.select("doc_id", "text", "source"), counted, "doc_id long, source string, size long")
    return (sizes(docs.where("doc_id is not null")).groupBy("doc_id").agg(F.min("source").alias("source"), F.max("size").alias("size"))
            .union(sizes(docs.where("doc_id is null"))))


def mix_blocks(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS
               ) -> tuple[DataFrame, DataFrame]:
    """Lay out the mix of documents given as doc_id, source and size.

    Returns the sources (source, number, source_size, target) and the mix:
    one row for each stretch of a document in a taken block, as shard, slot,
    number, block, doc_id, first_word and words. Documents without words and
    sources without documents are in no block. The same input gives the same
    mix.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    words = F.greatest(F.col("source_size") / F.greatest(blocks, F.lit(1)), F.lit(1))
    sources = stored(source_targets(sizes, weights).withColumns({
        "blocks": blocks, "slots": F.least(F.round(F.col("target") / words).cast("long"), PASSES * blocks)}), "targets")
    shards = (sources.agg(F.sum("slots")).first()[0] or 0) // SHARD_BLOCKS + 1

    numbered = (sizes.where("size > 0").join(sources.select("source", "number"), sizes["source"].eqNullSafe(sources["source"]))
                .select("doc_id", "number", "size"))
    placed = running_total(numbered, "number", F.col("size"), ["doc_id"], "start")
    length = F.lit(block_words)
    pieces = (placed.withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
              .withColumn("first_word", F.greatest(F.col("block") * length - F.col("start"), F.lit(0)))
              .withColumn("words", F.least((F.col("block") + 1) * length - F.col("start"), "size") - F.col("first_word"))
              .select("number", "block", "doc_id", "first_word", "words"))

    def draw(batches):
        for batch in batches:
            for row in batch.to_pylist():
                first, end = (shards * p // row["pieces"] for p in (row["piece"], row["piece"] + 1))
                drawn = list(shard_counts(row["slots"], shards, row["number"], first, end))
                shard, begin, count = np.array(drawn, dtype=np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(drawn), row[c])) for c in ("number", "blocks")]
                                                 + [pa.array(c) for c in (shard, begin, count)],
                                                 ["number", "blocks", "shard", "begin", "count"])

    def blocks_of(batches):
        for batch in batches:
            slot, size = (batch.column(c).to_numpy() for c in ("slot", "blocks"))
            key = combine([batch.column("number").to_numpy().astype(np.uint64), (slot // size).astype(np.uint64),
                           np.full(len(slot), SEED, np.uint64)])
            yield pa.RecordBatch.from_arrays([batch.column("shard"), batch.column("slot"), batch.column("number"),
                                              pa.array(permuted(slot % size, size, key))],
                                             ["shard", "slot", "number", "block"])

    pieces_of = F.least(F.lit(shards), F.floor(F.col("slots") / DRAWN_SLOTS) + 1)
    drawn = (sources.where("slots > 0").select("number", "blocks", "slots", pieces_of.alias("pieces"))
             .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
             .repartition("number", "piece").mapInArrow(draw, "number long, blocks long, shard long, begin long, count long"))
    slots = (drawn.repartition("number", "shard")
             .select("shard", "number", "blocks", F.explode(F.expr("sequence(begin, begin + count - 1)")).alias("slot"))
             .mapInArrow(blocks_of, "shard long, slot long, number long, block long"))
    # Both sides grow with the corpus, though the slots come of a few rows and look small to the optimiser.
    return sources.select("source", "number", "source_size", "target"), slots.join(pieces.hint("merge"), ["number", "block"])


def words_taken(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """doc_id, size, source_size, target and the words that the mix takes of each document, repeats counted.

    Rows without doc_id are taken once, whole, and are in no source's size or target.
    """
    sizes = stored(document_sizes(docs), "sizes")
    sources, mix = mix_blocks(sizes.where("doc_id is not null"), weights)
    taken = mix.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return (sizes.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left")
            .join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.when(F.col("doc_id").isNull(), F.col("size")), F.lit(0)).alias("taken"), "source"))


#: Words of a block when whole texts are mixed.
TEXT_BLOCK_WORDS = 1024


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    A document comes once for each pass that takes it. Where a pass takes
    only some of its blocks, each unbroken stretch is a row with that part
    of the text, and ``n_chars``, if there is such a column, counts it.
    Documents that no slot takes are left out. Rows without doc_id come
    once, whole, if they have words.
    """
    sizes = stored(document_sizes(docs.where("doc_id is not null")), "sizes")
    _, mix = mix_blocks(sizes, weights, TEXT_BLOCK_WORDS)
    uses = (mix.groupBy("doc_id", "first_word").agg(F.max("words").alias("words"), F.count("*").alias("times"))
            .groupBy(F.col("doc_id").alias("_doc"))
            .agg(F.sort_array(F.collect_list(F.struct("first_word", "words", "times"))).alias("_uses")))
    names = docs.columns

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = column_bytes(batch.column("text"))
        words = find_words(data, offsets, SPACED)
        row, texts = [], []
        for i, uses_ in enumerate(batch.column("_uses").to_pylist()):
            first = int(words.first[i])
            for turn in range(1, max(u["times"] for u in uses_) + 1):
                for begin, end in _stretches([(u["first_word"], u["words"]) for u in uses_ if u["times"] >= turn]):
                    at = offsets[i] if begin == 0 else words.start[first + begin]
                    to = offsets[i + 1] if first + end == words.first[i + 1] else words.end[first + end - 1]
                    row.append(i)
                    texts.append(data[at:to].tobytes().decode())
        taken = batch.take(pa.array(row, pa.int64())).select(names)
        out = {"text": pa.array(texts, pa.string())}
        if "n_chars" in names:
            out["n_chars"] = pa.array([len(t) for t in texts], pa.int64()).cast(taken.schema.field("n_chars").type)
        return pa.RecordBatch.from_arrays([out.get(n, taken.column(k)) for k, n in enumerate(names)], names)

    nameless = docs.where(F.col("doc_id").isNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return map_texts(docs.join(uses, docs["doc_id"] == uses["_doc"]).drop("_doc"), cut, docs.schema).unionByName(nameless)


def _stretches(pieces: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join neighbouring (first word, words) pieces into (first word, end)."""
    joined: list[tuple[int, int]] = []
    for first, words in pieces:
        if joined and joined[-1][1] == first:
            joined[-1] = (joined[-1][0], first + words)
        else:
            joined.append((first, first + words))
    return joined
