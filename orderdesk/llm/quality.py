"""Text quality by a learned list of readable rules.

Rules are found by sequential covering: a rule grows one threshold at a time
towards the poor texts of one part of the labelled rows, is pruned on the
other part, and is kept if it is precise there; its texts are then set aside
and the next rule is sought. The list becomes one ordered Spark conditional
expression over the text statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from orderdesk.llm.common import bounded_sample, map_texts
from orderdesk.llm.words import SPACED, column_bytes, combine, find_words, span_hashes

#: Labelled rows that rule learning reads at most, about.
TRAINING_ROWS = 20_000
MOST_CONDITIONS = 4
#: Share of poor texts that a rule must reach on the pruning rows, and the fewest it must find there.
PRECISION, SUPPORT = 0.9, 5

_BYTES = np.arange(256)
_SYMBOLS = np.isin(_BYTES, list(b"#*$%&|<>"))
_CAPITALS = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_DIGITS = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_CHARACTERS = (_BYTES & 0xC0) != 0x80
_IN_LINE = _BYTES != 0x0A

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_lines", "n_capitals", "n_digits"]

#: What rules may test: a name and the Spark expression that computes it.
MEASURES = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
}


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them repeat an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    every = later.copy()
    every[order[:-1]] |= same
    return every, later


def _statistics(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = column_bytes(batch.column("text"))

    def per_text(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[offsets])

    words = find_words(data, offsets, SPACED)
    windows, at = words.windows(3)
    found = at[_repeated(combine([windows, words.document[at].astype(np.uint64)]))[0]]
    in_repeat = np.zeros(len(words.start), dtype=bool)
    for step in range(3):
        in_repeat[found + step] = True
    lines = find_words(data, offsets, _IN_LINE)
    so_far = np.concatenate([[0], np.cumsum(SPACED[data])])
    worded = so_far[lines.end] > so_far[lines.start]
    owner = lines.document[worded]
    hashes = span_hashes(data, lines.start[worded], lines.end[worded])
    again = _repeated(combine([hashes, owner.astype(np.uint64)]))[1]
    n = batch.num_rows
    columns = [words.count, per_text(SPACED[data] & _CHARACTERS[data]), per_text(_SYMBOLS[data]),
               np.bincount(owner[again], minlength=n), np.bincount(words.document[in_repeat], minlength=n),
               np.bincount(owner, minlength=n), per_text(_CAPITALS[data]), per_text(_DIGITS[data])]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in columns)],
                                      ["doc_id", *STATISTICS])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts that describe every whole text; all are 0 for a null or empty one.

    ``word_chars``: code points in words; ``n_dup_lines``: lines with a word
    that repeat an earlier line; ``n_repeat_words``: words in a three-word
    window that occurs twice or more in the text.
    """
    return map_texts(docs.select("doc_id", "text"), _statistics,
                     "doc_id long, " + ", ".join(f"{name} long" for name in STATISTICS))


@dataclass
class Rule:
    """A conjunction of thresholds (measure, ``<=`` or ``>``, value)."""

    conditions: list[tuple[str, str, float]]

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        held = np.ones(len(rows), dtype=bool)
        for name, sign, value in self.conditions:
            held &= (rows[name] > value) if sign == ">" else (rows[name] <= value)
        return held

    def expression(self) -> str:
        """The rule as Spark SQL."""
        return " AND ".join(f"({MEASURES[name]}) {sign} {value!r}D" for name, sign, value in self.conditions)


def _grow(rows: pd.DataFrame, poor: np.ndarray) -> Rule:
    """Add the threshold with the best information gain until only poor texts are left."""
    rule, held = Rule([]), np.ones(len(rows), dtype=bool)
    while len(rule.conditions) < MOST_CONDITIONS and (held & ~poor).any():
        share = np.log2(poor[held].mean())
        best = (0.0, None, None)
        for name in MEASURES:
            values = rows[name].to_numpy()
            for value in np.unique(np.quantile(values[held & poor], np.linspace(0, 1, 21))):
                for sign in ("<=", ">"):
                    new = held & ((values > value) if sign == ">" else (values <= value))
                    p = (new & poor).sum()
                    gain = p * (np.log2(p / new.sum()) - share) if p else 0.0
                    if gain > best[0] + 1e-9:
                        best = (gain, (name, sign, float(value)), new)
        if best[1] is None:
            break
        name, sign, value = best[1]
        values = rows[name].to_numpy()[held]
        if (values > value).any():  # half way to the next value, so neither side is tight
            value = float(values[values <= value].max(initial=value) + values[values > value].min()) / 2
        rule.conditions.append((name, sign, value))
        held = held & rule.covers(rows)
    return rule


def _prune(rule: Rule, rows: pd.DataFrame, poor: np.ndarray) -> Rule:
    """The shortest beginning of the rule that separates best on rows it was not grown on."""
    def worth(cut: Rule) -> float:
        held = cut.covers(rows)
        return (poor[held].sum() - (~poor[held]).sum()) / max(held.sum(), 1)
    cuts = [Rule(rule.conditions[:n]) for n in range(1, len(rule.conditions) + 1)]
    return max(cuts, key=worth, default=rule)


def learn_rules(labelled: pd.DataFrame) -> list[Rule]:
    """Learn the rules that find poor texts from measures and ``good`` (true or false).

    Rows alternate between growing and pruning, two to one, in the order
    given. Without poor texts, or without precise rules, the list is empty.
    """
    rules: list[Rule] = []
    left = labelled.reset_index(drop=True)
    while True:
        growing = np.arange(len(left)) % 3 != 2
        poor = ~left["good"].to_numpy(dtype=bool)
        if poor[growing].sum() < SUPPORT:
            return rules
        rule = _prune(_grow(left[growing], poor[growing]), left[~growing], poor[~growing])
        held = rule.covers(left[~growing])
        hits = poor[~growing][held].sum()
        if not rule.conditions or hits < SUPPORT or hits < PRECISION * held.sum():
            return rules
        rules.append(rule)
        left = left[~rule.covers(left)].reset_index(drop=True)


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> list[Rule]:
    """Learn rules from ``labels`` (doc_id, good) of ``docs``; about ``most`` labelled rows are read.

    Only the measures of those rows come to the driver.
    """
    sample = F.broadcast(bounded_sample(labels.select("doc_id", "good").where("good is not null"), "doc_id", most))
    measured = (text_statistics(docs.select("doc_id", "text").join(sample.select("doc_id"), "doc_id", "left_semi"))
                .join(sample, "doc_id").selectExpr("good", "xxhash64('turn', doc_id) as turn", "doc_id",
                                                   *(f"{how} as {name}" for name, how in MEASURES.items())))
    return learn_rules(measured.toPandas().sort_values(["turn", "doc_id"]))


def verdict(rules: list[Rule]) -> Column:
    """True for texts that no rule finds, as one ordered conditional expression."""
    branches = F
    for rule in rules:
        branches = branches.when(F.expr(rule.expression()), F.lit(False))
    return branches.otherwise(F.lit(True)) if rules else F.lit(True)


def rule_number(rules: list[Rule]) -> Column:
    """The first rule that finds the text, from 1; null if none does."""
    branches = F
    for number, rule in enumerate(rules, 1):
        branches = branches.when(F.expr(rule.expression()), F.lit(number))
    return branches if rules else F.lit(None).cast("int")
