"""Toxicity scores from a sparse linear model over hashed word pairs.

A logistic regression over the presence of words, neighbouring word pairs
and pairs that skip a word is trained by FTRL-proximal: every coordinate has
its own learning rate, and an L1 penalty leaves most of them exactly zero,
so the weights are a small table that every task can hold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderdesk.llm.common import bounded_sample, map_texts
from orderdesk.llm.words import ALPHANUMERIC, LOWER, Words, column_bytes, find_words, mix

#: Size of the hashed feature space, as a power of two; bounds the broadcast weights.
FEATURE_BITS = 20
#: Labelled rows that training reads at most, about.
TRAINING_ROWS = 16_000
EPOCHS = 4
#: Learning-rate scale and offset, and the L1 penalty that keeps words seen a few times at zero.
ALPHA, BETA, L1 = 2.0, 1.0, 4.0


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words and pairs, and the document of each."""
    hashes, document = words.hashes(), words.document
    shift = np.uint64(64 - FEATURE_BITS)
    pairs, at = words.windows(2, hashes)
    skips, skip_at = words.windows(3, hashes, steps=(0, 2))
    cells = np.concatenate([mix(hashes), pairs, mix(skips + np.uint64(1))]) >> shift
    return cells.astype(np.int32), np.concatenate([document, document[at], document[skip_at]])


def _words(texts: pa.Array) -> Words:
    data, offsets = column_bytes(texts)
    return find_words(LOWER[data], offsets, ALPHANUMERIC)


def _feature_lists(batch: pa.RecordBatch) -> pa.RecordBatch:
    cells, document = features(_words(batch.column("text")))
    keys = np.unique(document.astype(np.int64) << FEATURE_BITS | cells)
    ends = np.searchsorted(keys >> FEATURE_BITS, np.arange(batch.num_rows + 1)).astype(np.int32)
    lists = pa.ListArray.from_arrays(ends, (keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32))
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), lists],
                                      ["doc_id", "label", "cells"])


def ftrl(rows: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> np.ndarray:
    """Weights (the bias last) of a logistic regression on binary features, one row at a time."""
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    rows = [np.append(r, size - 1) for r in rows]
    penalty = np.full(size, L1)
    penalty[-1] = 0

    def weights(i) -> np.ndarray:
        return np.where(np.abs(z[i]) <= penalty[i], 0.0,
                        (np.sign(z[i]) * penalty[i] - z[i]) / ((BETA + np.sqrt(n[i])) / ALPHA))

    for _ in range(epochs):
        for i, label in zip(rows, labels, strict=True):
            w = weights(i)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            sigma = (np.sqrt(n[i] + gradient ** 2) - np.sqrt(n[i])) / ALPHA
            z[i] += gradient - sigma * w
            n[i] += gradient ** 2
    return weights(np.arange(size))


def _fit(sample: pd.DataFrame) -> pd.DataFrame:
    sample = sample.sort_values(["turn", "doc_id"])
    weights = ftrl(list(sample["cells"]), sample["label"].to_numpy())
    kept = np.flatnonzero(weights)
    return pd.DataFrame({"cell": kept, "weight": weights[kept]})


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model on ``labels`` (doc_id, label 0/1) of ``docs`` and return its non-zero cells and weights.

    Reads about ``most`` labelled rows, chosen by a hash of doc_id. Without
    any row the model is empty and scores every text 0.5.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label is not null")
    sample = docs.select("doc_id", "text").join(F.broadcast(bounded_sample(known, "doc_id", most)), "doc_id")
    lists = map_texts(sample, _feature_lists, "doc_id long, label int, cells array<int>")
    turns = lists.withColumn("turn", F.xxhash64(F.lit("turn"), "doc_id"))
    # One sequential learner: the group is the bounded sample, never the corpus.
    fitted = turns.groupBy(F.lit("model")).applyInPandas(_fit, "cell long, weight double").toPandas()
    return fitted["cell"].to_numpy(np.int64), fitted["weight"].to_numpy(np.float64)


def score(texts: pa.Array, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Probability of label 1 for each text; a null or empty text gets the bias alone."""
    cells, weights = model
    table = np.zeros((1 << FEATURE_BITS) + 1)
    table[cells] = weights
    found, document = features(_words(texts))
    weighty = table[found] != 0
    keys = np.unique(document[weighty].astype(np.int64) << FEATURE_BITS | found[weighty])
    total = np.bincount(keys >> FEATURE_BITS, table[keys & ((1 << FEATURE_BITS) - 1)], len(texts)) + table[-1]
    return 1 / (1 + np.exp(-total))


def toxicity_scores(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """doc_id and score (0 to 1) of every document's whole text."""
    def scored(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score(batch.column("text"), model))],
                                          ["doc_id", "score"])
    return map_texts(docs.select("doc_id", "text"), scored, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], threshold: float) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    def kept(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(score(batch.column("text"), model) < threshold))
    return map_texts(docs, kept, docs.schema)
