"""Languages of a text as a mixture, inferred by expectation-maximisation.

Each learned language is a table of letter-trigram probabilities. A text's
words are taken to come from a mixture of languages: the E-step shares each
word among the languages by its trigram likelihoods, the M-step makes the
shares the new proportions. How many languages a text has is settled by a
penalised likelihood: one more counts only if it explains the words clearly
better.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from orderdesk.llm.common import bounded_sample, map_texts
from orderdesk.llm.words import ALPHANUMERIC, Words, column_bytes, find_words, text_slices

#: Hashed letter trigrams of a language's table; a power of two.
CELLS = 1 << 15
#: Texts that training reads at most, about.
TRAINING_ROWS = 20_000
STEPS = 8
#: Cost of one more language, in units of the logarithm of the word count.
PENALTY = 3.0
UNKNOWN = "und"

_LETTERS = ALPHANUMERIC.copy()
_LETTERS[0x30:0x3A] = False


@dataclass
class LanguageModel:
    """Languages in code-point order and the log-probability of each trigram cell (cells × languages)."""

    names: list[str]
    log_probability: np.ndarray


def _trigrams(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words of letters, and for each byte the trigram cell around it (its neighbours blank at a word's edge)."""
    data, offsets = column_bytes(pc.utf8_lower(texts))
    words = find_words(data, offsets, _LETTERS)
    letters = np.where(_LETTERS[data], data, 0x20).astype(np.uint32)
    before, after = np.roll(letters, 1), np.roll(letters, -1)
    edge = offsets[offsets < len(data)]
    before[edge] = 0x20
    after[edge - 1] = 0x20
    cells = (letters * np.uint32(2654435761) + before * np.uint32(2246822519) + after * np.uint32(3266489917))
    return words, ((cells ^ (cells >> np.uint32(13))) * np.uint32(668265263) >> np.uint32(17)).astype(np.int32)


def train(labelled: DataFrame, most: int = TRAINING_ROWS) -> LanguageModel:
    """Learn a trigram table for each value of ``lang`` from ``labelled`` (doc_id, text, lang).

    Rows with a null text or lang teach nothing. About ``most`` rows are
    read, chosen by a hash of doc_id.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")

    def counted(batches):
        for batch in text_slices(batches):
            languages = batch.column("lang").dictionary_encode()
            words, cells = _trigrams(batch.column("text"))
            owner = np.repeat(np.asarray(languages.indices)[words.document], words.end - words.start)
            inside = _LETTERS[words.data]
            keys, n = np.unique(owner.astype(np.int64) * CELLS + cells[inside], return_counts=True)
            yield pa.RecordBatch.from_arrays([languages.dictionary.take(pa.array(keys // CELLS)),
                                              pa.array((keys % CELLS).astype(np.int32)), pa.array(n)],
                                             ["lang", "cell", "n"])

    counts = (bounded_sample(rows, "doc_id", most).mapInArrow(counted, "lang string, cell int, n long")
              .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas())
    return _model(counts)


def _model(counts: pd.DataFrame) -> LanguageModel:
    names = sorted(counts["lang"].unique())
    table = np.full((CELLS, len(names)), 0.1)
    table[counts["cell"], counts["lang"].map({name: i for i, name in enumerate(names)}).astype(int)] += counts["n"]
    return LanguageModel(names, np.log(table / table.sum(axis=0, keepdims=True)).astype(np.float32))


def _mixture(likelihood: np.ndarray, first: np.ndarray, start: np.ndarray, steps: int
             ) -> tuple[np.ndarray, np.ndarray]:
    """Proportions and log-likelihood of each document by EM.

    ``likelihood`` is words × languages, ``first`` where each document's
    words begin, ``start`` the initial proportions; a zero there stays zero.
    """
    n = np.diff(np.append(first, len(likelihood)))
    shares = start
    for step in range(steps + 1):
        weighted = likelihood * np.repeat(shares, n, axis=0)
        total = weighted.sum(axis=1)
        if step == steps:
            return shares, np.add.reduceat(np.log(total + 1e-30), first)
        shares = np.add.reduceat(weighted / (total[:, None] + 1e-30), first, axis=0) / n[:, None]
    raise AssertionError


def mixtures(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Language proportions of each text (texts × languages); all zero for a text without letters."""
    shares = np.zeros((len(texts), len(model.names)), dtype=np.float32)
    words, cells = _trigrams(texts)
    lettered = np.asarray(pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False), bool)
    there = np.flatnonzero((words.count > 0) & lettered)
    if not len(there) or not model.names:
        return shares
    scores = np.empty((len(words.start), len(model.names)), dtype=np.float32)
    inside = _LETTERS[words.data]
    for i in range(len(model.names)):
        of_byte = np.where(inside, model.log_probability[cells, i], np.float32(0))
        scores[:, i] = np.add.reduceat(of_byte, words.start)
    keep = np.repeat(np.isin(np.arange(len(texts)), there), words.count)
    likelihood = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -20))[keep]
    n = words.count[there]
    first = np.concatenate([[0], np.cumsum(n)[:-1]])
    even = np.full((len(there), len(model.names)), 1 / len(model.names), dtype=np.float32)
    overall, _ = _mixture(likelihood, first, even, STEPS)
    ranks = np.argsort(np.argsort(-overall, axis=1, kind="stable"), axis=1)
    best, fit = _mixture(likelihood, first, (ranks == 0).astype(np.float32), 0)
    open_ = np.arange(len(there))
    for size in range(2, len(model.names) + 1):
        rows = np.repeat(np.isin(np.arange(len(there)), open_), n)
        begin = np.concatenate([[0], np.cumsum(n[open_])[:-1]])
        chosen = np.where(ranks[open_] < size, overall[open_] + 1e-3, 0)
        tried, gained = _mixture(likelihood[rows], begin, chosen / chosen.sum(axis=1, keepdims=True), STEPS // 2)
        better = gained - fit[open_] > PENALTY * np.log(n[open_] + 1)
        open_ = open_[better]
        if not len(open_):
            break
        best[open_], fit[open_] = tried[better], gained[better]
    shares[there] = best
    return shares


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Main language, its share of the words, and all languages of every document.

    Returns doc_id, lang_pred, score and languages (a map from language to
    share). A null text, a text without letters and a model without
    languages give ``und``, 0 and an empty map; equal shares go to the
    language that sorts first.
    """
    names = np.array([*model.names, UNKNOWN], dtype=object)

    def predicted(batch: pa.RecordBatch) -> pa.RecordBatch:
        shares = mixtures(batch.column("text"), model)
        top = np.argmax(np.column_stack([shares, np.full(len(shares), 1e-9)]), axis=1)
        row, which = np.nonzero(shares > 0)
        ends = np.searchsorted(row, np.arange(len(shares) + 1)).astype(np.int32)
        mixed = pa.MapArray.from_arrays(ends, pa.array(names[which], pa.string()),
                                        pa.array(shares[row, which].astype(np.float64)))
        score = np.clip(np.column_stack([shares, np.zeros(len(shares))])[np.arange(len(shares)), top], 0, 1)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[top], pa.string()),
                                           pa.array(score.astype(np.float64)), mixed],
                                          ["doc_id", "lang_pred", "score", "languages"])

    return map_texts(docs.select("doc_id", "text"), predicted,
                     "doc_id long, lang_pred string, score double, languages map<string,double>")
