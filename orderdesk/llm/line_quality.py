"""Text quality from labelled lines: a linear-chain conditional random field.

Every line is good or bad. A line's own measures and those of its two
neighbours speak for either label, and so does the label of the line before,
so a menu or a run of rubbish inside a text is seen as a whole. The chance
that a line is good comes from the forward-backward algorithm; the mean over
all lines, weighted by their length, is the quality of the text.

Chains are multiplied out by doubling (two, four, eight lines at a time) for
all texts of a slice together, so one text with very many lines costs no more
steps than the logarithm of their number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderdesk.llm.common import bounded_sample, map_texts
from orderdesk.llm.words import SPACED, column_bytes, combine, find_words, span_hashes

#: Labelled rows that training reads at most, about, and bytes of the longest text among them.
TRAINING_ROWS, TRAINING_TEXT_BYTES = 8_000, 100_000
#: Bounds that part bad lines evenly by a measure, as many for good lines and for the measure's distinct values.
BOUNDS = 5
RANGES = 3 * BOUNDS + 1
STEPS = 120
#: Pull of the weights towards 0, in training lines.
SHRINKAGE = 0.3

_BYTES = np.arange(256)
_IN_LINE = _BYTES != 0x0A
_CAPITALS = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_DIGITS = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_MARKS = SPACED & (_BYTES > 0x20) & (_BYTES < 0x7F) & ~_CAPITALS & ~_DIGITS & ~((_BYTES >= 0x61) & (_BYTES <= 0x7A))
MEASURES = ["words", "word_length", "marks", "capitals", "digits", "stutter", "repeated"]


@dataclass
class Lines:
    """Lines with a word of a slice of texts: ``first[d]`` up to ``first[d + 1]`` are those of text ``d``."""

    first: np.ndarray
    length: np.ndarray
    measures: np.ndarray


def measured_lines(texts: pa.Array) -> Lines:
    """The lines of whole texts and their :data:`MEASURES`, one row for each line."""
    data, offsets = column_bytes(texts)
    lines, words = find_words(data, offsets, _IN_LINE), find_words(data, offsets, SPACED)
    begins = np.searchsorted(words.start, lines.start)
    n = np.searchsorted(words.start, lines.end) - begins
    worded = n > 0
    start, end, n, begins, owner = lines.start[worded], lines.end[worded], n[worded], begins[worded], lines.document[worded]
    first = np.searchsorted(owner, np.arange(len(offsets)))
    if not len(start):
        return Lines(first, np.zeros(0), np.zeros((0, len(MEASURES))))

    def counted(marked: np.ndarray) -> np.ndarray:
        ends = np.append(marked, False)
        return np.add.reduceat(ends, np.stack([start, end], axis=1).ravel(), dtype=np.int64)[::2]

    hashes = words.hashes()
    same = np.concatenate([[0], np.cumsum(hashes[1:] == hashes[:-1])])
    stutter = same[begins + n - 1] - same[begins]
    again = np.ones(len(start), dtype=bool)
    again[np.unique(combine([span_hashes(data, start, end), owner.astype(np.uint64)]), return_index=True)[1]] = False
    characters = counted(SPACED[data])
    measures = [n, characters / n, counted(_MARKS[data]) / characters, counted(_CAPITALS[data]) / characters,
                counted(_DIGITS[data]) / characters, stutter / n, again]
    return Lines(first, (end - start).astype(float), np.stack(measures, axis=1).astype(float))


def chained(steps: np.ndarray, longest: int) -> np.ndarray:
    """For every place, (1, 1) times all 2 × 2 matrices up to it, scaled to sum 1.

    A chain begins with a matrix of equal rows, which forgets what came
    before, so many chains can stand one after another. ``longest`` is the
    length of the longest.
    """
    product, reach = steps / steps.sum(axis=(1, 2), keepdims=True), 1
    while reach < longest:
        product = np.concatenate([product[:reach], product[:-reach] @ product[reach:]])
        product /= product.sum(axis=(1, 2), keepdims=True)
        reach *= 2
    total = product.sum(axis=1)
    return total / total.sum(axis=1, keepdims=True)


def line_chances(scores: np.ndarray, changes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of every line to be good, and of each (label before, label) inside a text.

    ``scores`` speak for good, ``changes`` for a label after another; 0 is
    bad and 1 good.
    """
    begins = np.zeros(len(scores) + 1, dtype=bool)
    begins[first] = True
    own = np.exp(np.stack([np.minimum(-scores, 0), np.minimum(scores, 0)], axis=1))
    steps = np.where(begins[:-1, None, None], 1.0, np.exp(changes)) * own[:, None, :]
    longest = int(np.diff(first).max(initial=1))
    before = chained(steps, longest)
    # Backwards, a chain's last line takes the matrix that begins the next chain.
    after = chained(np.concatenate([np.ones((1, 2, 2)), steps[:0:-1].transpose(0, 2, 1)]), longest)[::-1]
    both = before * after
    pairs = before[:-1, :, None] * steps[1:] * after[1:, None, :]
    pairs = (pairs / pairs.sum(axis=(1, 2), keepdims=True))[~begins[1:-1]]
    return both[:, 1] / both.sum(axis=1), pairs


@dataclass
class LineModel:
    """Bounds of the ranges, a weight for each range of a line's and its neighbours' measures, and the changes."""

    bounds: np.ndarray
    weights: np.ndarray
    changes: np.ndarray
    #: Quality of a text without lines: the share of good training texts.
    without_lines: float

    def cells(self, lines: Lines) -> np.ndarray:
        """Which weights speak about each line: its own, the previous line's and the next one's."""
        own = np.stack([np.searchsorted(b, m) for b, m in zip(self.bounds, lines.measures.T, strict=True)], axis=1)
        none = np.full((1, own.shape[1]), RANGES)
        before, after = np.concatenate([none, own[:-1]]), np.concatenate([own[1:], none])
        filled = np.unique(lines.first[:-1][np.diff(lines.first) > 0])
        before[filled] = RANGES
        after[filled[1:] - 1] = RANGES
        every = np.concatenate([own, before, after], axis=1)
        return every + np.arange(every.shape[1]) * (RANGES + 1)

    def quality(self, texts: pa.Array) -> np.ndarray:
        """Share of good text in each text, by length; :attr:`without_lines` where there is no word."""
        lines = measured_lines(texts)
        out = np.full(len(texts), self.without_lines)
        filled = np.diff(lines.first) > 0
        if filled.any():
            first = np.append(lines.first[:-1][filled], lines.first[-1])
            good, _ = line_chances(self.weights[self.cells(lines)].sum(axis=1), self.changes, first)
            out[filled] = np.add.reduceat(good * lines.length, first[:-1]) / np.add.reduceat(lines.length, first[:-1])
        return out


def fit(lines: Lines, good: np.ndarray) -> LineModel:
    """Fit by gradient ascent on the likelihood that all lines of a text have its label.

    Each weight has its own step, which grows while its gradient keeps its
    sign and shrinks when it turns.
    """
    n = np.diff(lines.first)
    label = np.repeat(good, n).astype(float)
    places = np.linspace(0, 1, BOUNDS + 2)[1:-1]
    bounds = np.array([np.sort(np.concatenate([np.quantile(values, places) for values in (
        measure[label <= label.min()], measure[label >= label.max()], np.unique(measure))])) for measure in lines.measures.T])
    model = LineModel(bounds, np.zeros(3 * len(MEASURES) * (RANGES + 1)), np.zeros((2, 2)), float(good.mean()))
    cells, size = model.cells(lines), len(model.weights)
    first = np.append(lines.first[:-1][n > 0], lines.first[-1])
    kept = np.array([(~good * np.maximum(n - 1, 0)).sum(), (good * np.maximum(n - 1, 0)).sum()])
    values, step, last = np.zeros(size + 4), np.full(size + 4, 0.1), np.zeros(size + 4)
    for _ in range(STEPS):
        chance, pairs = line_chances(values[cells].sum(axis=1), values[size:].reshape(2, 2), first)
        gradient = np.concatenate([np.bincount(cells.ravel(), np.repeat(label - chance, cells.shape[1]), size),
                                   (np.diag(kept) - pairs.sum(axis=0)).ravel()]) - SHRINKAGE * values
        turned = gradient * last
        step = np.clip(np.where(turned > 0, step * 1.2, np.where(turned < 0, step * 0.5, step)), 1e-6, 1.0)
        values += np.sign(gradient) * step
        last = gradient
    return LineModel(bounds, values[:size], values[size:].reshape(2, 2), model.without_lines)


def _fit_rows(sample: pd.DataFrame) -> pd.DataFrame:
    sample = sample.sort_values("doc_id")
    flat = np.concatenate(sample["measures"].tolist()).reshape(-1, len(MEASURES))
    first = np.concatenate([[0], np.cumsum(sample["measures"].map(len) // len(MEASURES))]).astype(np.int64)
    if not len(flat):
        return pd.DataFrame({"bounds": [], "weights": [], "changes": [], "without_lines": []})
    model = fit(Lines(first, np.ones(len(flat)), flat), sample["good"].to_numpy(dtype=bool))
    return pd.DataFrame({"bounds": [model.bounds.ravel()], "weights": [model.weights], "changes": [model.changes.ravel()],
                         "without_lines": [model.without_lines]})


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS, most_bytes: int = TRAINING_TEXT_BYTES) -> LineModel | None:
    """Learn from ``labels`` (doc_id, good) of ``docs``; None without any labelled line.

    Reads about ``most`` labelled rows, chosen by a hash of doc_id, and of
    these the texts of up to ``most_bytes``. One task fits the model.
    """
    sample = F.broadcast(bounded_sample(labels.select("doc_id", "good").where("good is not null"), "doc_id", most))
    chosen = docs.select("doc_id", "text").where(F.octet_length("text") <= most_bytes).join(sample, "doc_id")

    def listed(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines = measured_lines(batch.column("text"))
        lists = pa.ListArray.from_arrays((lines.first * len(MEASURES)).astype(np.int32), lines.measures.ravel())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("good"), lists], ["doc_id", "good", "measures"])

    fitted = (map_texts(chosen, listed, "doc_id long, good boolean, measures array<double>").groupBy(F.lit("model"))
              .applyInPandas(_fit_rows, "bounds array<double>, weights array<double>, changes array<double>, without_lines double").first())
    if fitted is None:
        return None
    return LineModel(np.array(fitted.bounds).reshape(len(MEASURES), -1), np.array(fitted.weights),
                     np.array(fitted.changes).reshape(2, 2), fitted.without_lines)


def quality_scores(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """doc_id and score, the share of good text from 0 to 1, of every whole text.

    A null text, or one without a word, has the share of good training
    texts; without a model every text has 0.5. Repeated rows count each.
    """
    def scored(batch: pa.RecordBatch) -> pa.RecordBatch:
        quality = np.full(batch.num_rows, 0.5) if model is None else model.quality(batch.column("text"))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(quality)], ["doc_id", "score"])
    return map_texts(docs.select("doc_id", "text"), scored, "doc_id long, score double")
