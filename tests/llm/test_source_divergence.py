"""Differences between sources against brute force; all texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderdesk.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, item string"


def brute_force(rows, least=divergence.LEAST_DOCUMENTS, listed=divergence.LISTED_TERMS):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = set()
    for lang, source in counts:
        kept = [t for t, n in documents[lang].items() if n >= least]
        whole = sum((c for (of, _), c in counts.items() if of == lang), Counter())

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // total for t in kept}

        own, common = shares(counts[lang, source]), shares(whole)
        others = {s: shares(c) for (of, s), c in counts.items() if of == lang and s != source}
        pairs = [(-sum(abs(own[t] - other[t]) for t in kept), s.encode()) for s, other in others.items()]
        terms = [(common[t] - own[t], t.encode()) for t in kept if counts[lang, source][t] and own[t] > common[t]]
        for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:listed])):
            found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("block", [divergence.BLOCK_COUNTS, 20])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK_COUNTS", block)
    chance = random.Random(3)
    words = [f"{a}{b}" for a in "Abcdéf漢" for b in "uvwxyzß"]
    texts = [" ".join(chance.choices(words, [1 / (i + 1) for i in range(len(words))], k=chance.randrange(60))) for _ in range(400)]
    rows = [(i, t, chance.choice(["aa", "aa", "bb", None]), chance.choice(["s1", "s1", "s2", "s10", "é", None]), "clash")
            for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (None, "av av", "aa", "s1", None), (901, None, "aa", "without text", None), (902, "1 2 - 3", "cc", "s1", None),
             (903, "rare words", "cc", "s2", None), (904, "avé" * 3000, "bb", "s1", None), (905, "alone", "dd", "s1", None)]
    got = [tuple(r) for r in divergence.source_divergence(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)
    assert {r[3:] for r in got if r[0] == "cc"} == {("s2", 0, 1), ("s1", 0, 1)}


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_are_compared_from_boundary_to_boundary():
    a, b = np.array([4, 4, 4, 1, 1, 7, 7, 7]), np.array([2, 2, 5, 5, 5, 5, 5, 0])
    starts = [np.flatnonzero(np.append(True, c[1:] != c[:-1])) for c in (a, b)]
    assert divergence.run_difference(8, starts[0], a[starts[0]], starts[1], b[starts[1]]) == np.abs(a - b).sum()
