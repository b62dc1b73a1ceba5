"""Licence notices in texts, found with a suffix automaton of licence words.

All notices form one generalised suffix automaton. Reading a text through it
gives, at every word, the longest run of words ending there that occurs in
some notice, and the suffix links the longest for each other notice. Long
runs of one notice that follow each other in the same order are chained; a
chain that covers most of the notice is a find if the words that tell
licences apart are the notice's own. Short phrases are found whole by the
same pass.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderdesk.llm.common import map_texts
from orderdesk.llm.words import ALPHANUMERIC, LOWER, column_bytes, find_words

#: Phrases that count wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_GNU = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
        "the Free Software Foundation, either version {} of the License, or (at your option) any later version")


def _gnu(name: str, version: str, *works: str) -> list[str]:
    return [f"This work is licensed under the GNU {name}, version {version}", *(_GNU.format(w, name, version) for w in works)]


def _creative_commons(short: str, long: str) -> list[str]:
    return [f"Licensed under CC {short}", f"This work is licensed under a Creative Commons {long}"]


#: Wording of common licence notices.
NOTICES = {
    "agpl-3.0": _gnu("Affero General Public License", "3", "program"),
    "apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
            "Released under the BSD License"],
    "bsl-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "cc-by": _creative_commons("BY", "Attribution"),
    "cc-by-nc": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "cc-by-nc-nd": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "cc-by-nc-sa": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "cc-by-nd": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "cc-by-sa": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "cc0": ["has waived all copyright and related or neighboring rights to this work"],
    "epl-1.0": ["made available under the terms of the Eclipse Public License v1.0"],
    "epl-2.0": ["made available under the terms of the Eclipse Public License 2.0"],
    "gpl-2.0": _gnu("General Public License", "2", "program"),
    "gpl-3.0": _gnu("General Public License", "3", "program"),
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "lgpl-2.0": _gnu("Library General Public License", "2", "library"),
    "lgpl-2.1": _gnu("Lesser General Public License", "2.1", "library"),
    "lgpl-3.0": _gnu("Lesser General Public License", "3", "library"),
    "mit": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"],
    "mpl-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software"],
}

#: Words that tell licences apart, by what they say; "library" is one of them only after "GNU".
TERMS = {"nc": "nc", "noncommercial": "nc", "sa": "sa", "sharealike": "sa", "nd": "nd", "noderivatives": "nd", "noderivs": "nd",
         "lesser": "lesser", "affero": "affero", "library": "library"}
#: Numbers of versions, which count for labels that name one; 2 and 2.0 are the same.
VERSIONS = {"v1": "1", "v2": "2", "v3": "3"} | {n: n for n in "123456789"}

#: Fewest words of a run that joins a chain, most text words between two runs, and the notice's share to cover.
SHORTEST_RUN, WIDEST_GAP, COVERAGE = 3, 8, 0.8


def words_of(text: str) -> list[str]:
    """Lower-cased words of letters and digits."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


@dataclass
class Find:
    """A notice or phrase in a text: its label, first and last word, and the share of its words found."""

    label: str
    first: int
    last: int
    covered: float
    phrase: bool


@dataclass
class LicenceAutomaton:
    """Generalised suffix automaton over word numbers; state 0 is the empty run."""

    notices: dict[str, list[str]]
    phrases: dict[str, str]
    following: list[dict[int, int]] = field(default_factory=lambda: [{}])
    suffix: list[int] = field(default_factory=lambda: [-1])
    longest: list[int] = field(default_factory=lambda: [0])

    def __post_init__(self) -> None:
        texts = [(label, words_of(t), False) for label, many in self.notices.items() for t in many]
        texts += [(label, words_of(t), True) for t, label in self.phrases.items()]
        self.vocabulary = sorted({w for _, words, _ in texts for w in words} | {"gnu", *TERMS, *VERSIONS})
        number = {w: i for i, w in enumerate(self.vocabulary)}
        self.labels = [(label, len(words), phrase) for label, words, phrase in texts]
        #: For each state, a place in each notice where its run ends.
        ends: list[dict[int, int]] = [{}]
        for notice, (_, words, _) in enumerate(texts):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, number[word])
                ends += [{} for _ in range(len(self.longest) - len(ends))]
                ends[last].setdefault(notice, at)
        for state in sorted(range(1, len(self.longest)), key=lambda s: -self.longest[s]):
            for notice, at in ends[state].items():
                ends[self.suffix[state]].setdefault(notice, at)
        self.ends = ends
        self.own_terms = [self.terms([number[w] for w in words], 0, len(words) - 1, label) for label, words, _ in texts]
        #: For each state, the notices that hold only a shorter end of its run: a place there and the length.
        self.shorter: list[dict[int, tuple[int, int]]] = [{} for _ in ends]
        for state in sorted(range(1, len(self.longest)), key=lambda s: self.longest[s]):
            link = self.suffix[state]
            if self.longest[link] >= SHORTEST_RUN:
                held = self.shorter[link] | {n: (end, self.longest[link]) for n, end in ends[link].items()}
                self.shorter[state] = {n: run for n, run in held.items() if n not in ends[state]}
        #: Phrases that end wherever a state is reached by a run of at least their length.
        self.whole: list[list[tuple[int, str]]] = [[] for _ in ends]
        for _, words, phrase in texts:
            if phrase:
                state = 0
                for word in words:
                    state = self.following[state][number[word]]
                self.whole[state].append((len(words), self.phrases[" ".join(words)]))
        for state in sorted(range(1, len(self.longest)), key=lambda s: self.longest[s]):
            self.whole[state] = self.whole[state] + self.whole[self.suffix[state]]

    def _state(self, longest: int, following: dict[int, int], suffix: int) -> int:
        self.longest.append(longest)
        self.following.append(following)
        self.suffix.append(suffix)
        return len(self.longest) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state for exactly the parent's longest run and ``word``, split off if it shares a longer one's."""
        target = self.following[parent][word]
        if self.longest[target] == self.longest[parent] + 1:
            return target
        copy = self._state(self.longest[parent] + 1, dict(self.following[target]), self.suffix[target])
        self.suffix[target] = copy
        while parent >= 0 and self.following[parent].get(word) == target:
            self.following[parent][word] = copy
            parent = self.suffix[parent]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.following[last]:
            return self._split(last, word)
        new, parent = self._state(self.longest[last] + 1, {}, 0), last
        while parent >= 0 and word not in self.following[parent]:
            self.following[parent][word] = new
            parent = self.suffix[parent]
        if parent >= 0:
            self.suffix[new] = self._split(parent, word)
        return new

    def terms(self, numbers: list[int], first: int, last: int, label: str) -> list[str]:
        """What the words ``first`` to ``last``, and terms that directly follow them, say about the licence."""
        found, versioned = [], any(c in "123456789" for c in label)
        for at in range(first, len(numbers)):
            word = self.vocabulary[numbers[at]] if numbers[at] >= 0 else ""
            term = TERMS.get(word)
            if word == "library" and (at == 0 or numbers[at - 1] < 0 or self.vocabulary[numbers[at - 1]] != "gnu"):
                term = None
            version = VERSIONS.get(word) if versioned else None
            if at > last and not term and not (version and self.vocabulary[numbers[at - 1]] in VERSIONS):
                break
            found += [t for t in (term, version) if t]
        return found

    def _held(self, state: int, length: int) -> dict[int, tuple[int, int]]:
        """For each notice, where the longest run that it shares with the text read so far ends, and its length."""
        if length < SHORTEST_RUN:
            return {}
        return self.shorter[state] | {n: (end, length) for n, end in self.ends[state].items()}

    def scan(self, numbers: list[int], start: int = 0) -> tuple[list[Find], list[tuple[int, int, int, int]]]:
        """Phrases and long runs in consecutive known words, the first of which is word ``start`` of the text.

        A run is (notice, text word, notice word, length).
        """
        following, suffix, longest, whole = self.following, self.suffix, self.longest, self.whole
        phrases, runs, state, length = [], [], 0, 0
        held: dict[int, tuple[int, int]] = {}
        for at, word in enumerate(numbers, start):
            grown = following[state].get(word)
            while grown is None and state:
                state = suffix[state]
                length = longest[state]
                grown = following[state].get(word)
            if grown is not None:
                state, length = grown, length + 1
            if held or length >= SHORTEST_RUN:
                now = self._held(state, length)
                runs += [(n, at - size, end - size + 1, size) for n, (end, size) in held.items()
                         if n not in now or now[n][1] != size + 1]
                held = now
            for size, label in whole[state]:
                if length >= size and grown is not None:
                    phrases.append(Find(label, at - size + 1, at, 1.0, True))
        after = start + len(numbers)
        runs += [(n, after - size, end - size + 1, size) for n, (end, size) in held.items()]
        return phrases, runs

    def chains(self, runs: list[tuple[int, int, int, int]], numbers: list[int]) -> list[Find]:
        """Join runs of one notice that follow each other in text and notice, and keep chains that cover it.

        ``numbers`` are all words of the text. A run that goes back in the
        notice starts a chain of its own beside the open ones.
        """
        by_notice = defaultdict(list)
        for notice, at, begin, length in runs:
            by_notice[notice].append((at, begin, length))
        found = []
        for notice, pieces in by_notice.items():
            label, size, phrase = self.labels[notice]
            if phrase:
                continue
            chains, open_chains = [], []
            for at, begin, length in sorted(pieces):
                open_chains = [c for c in open_chains if at - c[1] <= WIDEST_GAP]
                fitting = [c for c in open_chains if begin + length > c[2]]
                if fitting:
                    chain = max(fitting, key=lambda c: c[3])
                    chain[3] += min(length, begin + length - chain[2])
                    chain[1:3] = at + length - 1, begin + length
                else:
                    chains.append([at, at + length - 1, begin + length, length])
                    open_chains.append(chains[-1])
            reached = -1
            for first, last, _, covered in chains:
                if covered >= COVERAGE * size and first > reached and (
                        self.terms(numbers, first, last, label) == self.own_terms[notice]):
                    found.append(Find(label, first, last, min(1.0, covered / size), False))
                    reached = last
        return found


def scan_texts(texts: pa.Array, automaton: LicenceAutomaton) -> tuple[np.ndarray, list[list[Find]]]:
    """Number of words and all finds of each text; a null text has neither."""
    data, offsets = column_bytes(texts)
    words = find_words(LOWER[data], offsets, ALPHANUMERIC)
    known = find_words(np.frombuffer(" ".join(automaton.vocabulary).encode(), dtype=np.uint8),
                       np.array([0, sum(len(w.encode()) + 1 for w in automaton.vocabulary) - 1]), ALPHANUMERIC).hashes()
    order = np.argsort(known)
    hashes = words.hashes()
    place = np.minimum(np.searchsorted(known[order], hashes), len(known) - 1)
    number = np.where(known[order][place] == hashes, order[place], -1)
    # Runs of two or more known words inside one text; shorter ones hold no phrase.
    document = words.document
    joined = (number[1:] >= 0) & (number[:-1] >= 0) & (document[1:] == document[:-1])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]])))
    found: list[list[Find]] = [[] for _ in range(len(texts))]
    runs = defaultdict(list)
    for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        owner = int(document[begin])
        phrases, long_runs = automaton.scan(number[begin:end + 1].tolist(), begin - int(words.first[owner]))
        found[owner] += phrases
        if long_runs:
            runs[owner] += long_runs
    for owner, many in runs.items():
        begin = int(words.first[owner])
        found[owner] += automaton.chains(many, number[begin:begin + int(words.count[owner])].tolist())
    return words.count, found


def licence_spans(docs: DataFrame, notices: dict[str, list[str]] | None = None,
                  phrases: dict[str, str] | None = None) -> DataFrame:
    """doc_id, n_words and finds of every document's whole text.

    ``finds`` lists (label, first, last, covered, phrase): the words counted
    from 0 and the share of the notice's words that the span covers. Null
    and empty texts have 0 words and no finds.
    """
    automaton = LicenceAutomaton(notices or NOTICES, phrases or PHRASES)
    kind = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                               ("covered", pa.float64()), ("phrase", pa.bool_())]))

    def scanned(batch: pa.RecordBatch) -> pa.RecordBatch:
        n_words, found = scan_texts(batch.column("text"), automaton)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words.astype(np.int64)),
                                           pa.array([[vars(f) for f in many] for many in found], kind)],
                                          ["doc_id", "n_words", "finds"])

    return map_texts(docs.select("doc_id", "text"), scanned, "doc_id long, n_words long, finds array<struct<"
                     "label: string, first: long, last: long, covered: double, phrase: boolean>>")
