"""Exact top-k inner products over a bit-sliced index.

Vectors are rounded to whole numbers, and each component is stored as
bitmaps, one for each binary digit, over a block of rows. A query's scores
come from adding those bitmaps with word-wide logic, all rows of a block at
once; the best rows are then read off from the highest digit down, and rows
that tie at the last place are settled by their ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

#: Rows of an index block and queries of a query block; bounds on what one task holds.
BLOCK_ROWS, BLOCK_QUERIES = 8_192, 128
#: Vector components are multiplied by this and rounded down.
SCALE = 256.0


class SlicedBlock:
    """Bitmaps of a block of integer vectors (rows × components)."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.rows, self.components = vectors.shape
        self.low = vectors.min(axis=0, initial=0)
        above = (vectors - self.low).astype(np.uint64)
        self.digits = int(above.max(initial=0)).bit_length()
        words = -(-self.rows // 64)
        bits = np.zeros((self.components, self.digits, words * 64), dtype=np.uint8)
        for digit in range(self.digits):
            bits[:, digit, :self.rows] = (above >> np.uint64(digit) & np.uint64(1)).T
        self.slices = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[int, list[np.ndarray]]:
        """A constant and the digits, lowest first, whose sum is each row's inner product with ``query``."""
        size = np.abs(query).astype(np.uint64)
        # A negative factor adds the inverted digits and takes the same off the constant.
        flip = np.where(query < 0, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))
        constant = int(query @ self.low) - int(size[query < 0].sum()) * ((1 << self.digits) - 1)
        digits, carried, place = [], [], 0
        while place < self.digits + int(size.max(initial=0)).bit_length() or carried:
            terms = carried
            for digit in range(min(place + 1, self.digits)):
                chosen = np.flatnonzero(size >> np.uint64(place - digit) & np.uint64(1))
                if len(chosen):
                    terms = [*terms, self.slices[chosen, digit] ^ flip[chosen, None]]
            total, carried = _added(terms, self.slices.shape[2])
            digits.append(total)
            place += 1
        return constant, digits

    def best(self, query: np.ndarray, k: int, skip: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` rows with the highest scores, lower rows first among equals, and their scores."""
        constant, digits = self.scores(query)
        open_ = np.packbits(np.arange(self.slices.shape[2] * 64) < self.rows, bitorder="little").view(np.uint64).copy()
        if skip is not None:
            open_[skip // 64] &= ~(np.uint64(1) << np.uint64(skip % 64))
        sure = np.zeros_like(open_)
        for digit in reversed(digits):
            tried = sure | (open_ & digit)
            if np.bitwise_count(tried).sum() >= k:
                open_ &= digit
            else:
                sure, open_ = tried, open_ & ~digit
        rows = np.concatenate([_rows(sure), _rows(open_)[:k - int(np.bitwise_count(sure).sum())]])
        words, bits = rows // 64, (rows % 64).astype(np.uint64)
        score = np.full(len(rows), constant, dtype=np.int64)
        for place, digit in enumerate(digits):
            score += (digit[words] >> bits & np.uint64(1)).astype(np.int64) << place
        return rows, score


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _added(terms: list[np.ndarray], words: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of one place: the sum's digit, and the bitmaps carried to the next place."""
    left = np.concatenate(terms) if terms else np.zeros((0, words), dtype=np.uint64)
    carried = []
    while len(left) > 1:
        n = max(len(left) // 3, 1)
        a, b, c = left[:n], left[n:2 * n], left[2 * n:3 * n]
        either = a ^ b
        if len(c):
            carried.append((a & b) | (c & either))
            left = np.concatenate([either ^ c, left[3 * n:]])
        else:
            carried.append(a & b)
            left = either
    return (left[0] if len(left) else np.zeros(words, dtype=np.uint64)), carried


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` rows with the highest integer inner products, its own row left out.

    Both inputs have ``vec_id`` and ``embedding``. Returns query_id, rank
    from 1, vec_id and score; equal scores go to the smaller vec_id. Null
    vectors and vectors with null or non-finite components take no part, and
    only vectors of equal length are compared. Repeated rows count each.
    The index is moved once; the queries, in blocks, are copied to every
    block of it and stream past. They return at most ``k`` rows for each
    query and block. Rows without vec_id take no part.
    """
    def whole(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
        good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = rows.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & good)
        blocks = rows.count() // size + 1
        return (rows.select(F.struct("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")).alias("row"),
                            F.size("embedding").alias("length"),
                            F.pmod(F.xxhash64(F.lit("block"), "vec_id"), F.lit(blocks)).cast("int").alias("block"))
                .groupBy("length", "block").agg(F.sort_array(F.collect_list("row")).alias("rows"))), blocks

    index, blocks = whole(vectors, BLOCK_ROWS)
    asked = whole(queries, BLOCK_QUERIES)[0].withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    # The block itself comes first, then all queries for it.
    met = (index.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)))
           .repartition("length", "block").sortWithinPartitions("length", "block", "asks"))

    def search(batches):
        place, block, ids = None, None, None
        for batch in batches:
            for i in range(batch.num_rows):
                rows = batch.column("rows")[i].values
                length, asks = batch.column("length")[i].as_py(), batch.column("asks")[i].as_py()
                here = length, batch.column("block")[i].as_py()
                if not asks:
                    place, block, ids = here, SlicedBlock(_vectors(rows, length)), rows.field("vec_id").to_numpy()
                elif here == place:
                    found = []
                    for query_id, query in zip(rows.field("vec_id").to_pylist(), _vectors(rows, length), strict=True):
                        own = np.flatnonzero(ids == query_id)
                        best, scores = block.best(query, k + max(len(own) - 1, 0), int(own[0]) if len(own) else None)
                        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": scores}))
                    together = pd.concat(found)
                    yield pa.RecordBatch.from_pandas(together[together["query_id"] != together["vec_id"]], preserve_index=False)

    found = met.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _vectors(rows: pa.StructArray, length: int) -> np.ndarray:
    return rows.field("vector").flatten().to_numpy().reshape(len(rows), length)
