"""Words of whole Arrow text columns, found and hashed with numpy.

A column's texts lie end to end in one buffer, so splitting, hashing and
n-gram windows run over a slice of many documents at once instead of word
by word. Every function treats a null text as empty and never lets a word
or a window cross from one document into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled in one step; one longer text is a step of its own.
SLICE_BYTES = 2 << 20

_BYTES = np.arange(256, dtype=np.uint8)
#: A-Z to a-z, every other byte unchanged.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words ended by white space: ``[^\x20\x09-\x0D]+``.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes of words of letters and digits: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`` of lower-cased text.
ALPHANUMERIC = (((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80))
#: Bytes of words of letters: ``[^\x00-\x40\x5B-\x60\x7B-\x7F]+``.
LETTERS = ((LOWER >= 0x61) & (LOWER <= 0x7A)) | (_BYTES >= 0x80)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0xD1342543DE82EF95
_UNBASE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, kept for the longest slice so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            size = max(n, min(2 * n, SLICE_BYTES + 1))
            self.up, self.down = _powers(_BASE, size), _powers(_UNBASE, size)


_POWERS = _Powers()


@dataclass
class Words:
    """Words of a slice of documents.

    ``start`` and ``end`` are byte positions in ``data``; document ``d`` owns
    the words ``first[d]`` up to ``first[d + 1]`` and the bytes
    ``offsets[d]`` up to ``offsets[d + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def count(self) -> np.ndarray:
        """Words of each document."""
        return np.diff(self.first)

    @property
    def document(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.count)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same in every process."""
        return span_hashes(self.data, self.start, self.end)

    def windows(self, n: int, hashes: np.ndarray | None = None, steps: tuple[int, ...] | None = None
                ) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the windows of ``n`` words inside one document, and each window's first word.

        ``steps`` picks words by their distance from the first instead of
        ``n`` neighbours, such as ``(0, 2)`` for a pair that skips a word.
        """
        hashes = self.hashes() if hashes is None else hashes
        steps = steps or tuple(range(n))
        reach = steps[-1]
        last = np.repeat(self.first[1:], self.count)
        at = np.flatnonzero(np.arange(len(hashes)) + reach < last)
        return combine([hashes[at + s] for s in steps]), at


def combine(parts: list[np.ndarray]) -> np.ndarray:
    """One hash of several columns of hashes; their order counts."""
    total = np.full(len(parts[0]), len(parts), dtype=np.uint64)
    for part in parts:
        total = mix(total * np.uint64(_BASE) + part)
    return total


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span of ``data``; equal bytes have equal hashes wherever they stand.

    Spans must be in order and not overlap. They are hashed a slice at a
    time, so a very long text needs no more working memory than others.
    """
    total = np.zeros(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        to = max(int(np.searchsorted(end, start[at] + SLICE_BYTES, side="right")), at + 1)
        first, last = int(start[at]), int(end[to - 1])
        if last - first <= SLICE_BYTES:
            running = _running(data[first:last])
            total[at:to] = (running[end[at:to] - first] - running[start[at:to] - first]) * _POWERS.down[start[at:to] - first]
        else:  # one span longer than a slice: its slices' sums, each moved to its place
            parts = [int(_running(data[i:min(i + SLICE_BYTES, last)])[-1]) * pow(_BASE, i - first, 1 << 64)
                     for i in range(first, last, SLICE_BYTES)]
            total[at] = np.uint64(sum(parts) % (1 << 64))
        at = to
    return mix(total + (end - start).astype(np.uint64))


def _running(data: np.ndarray) -> np.ndarray:
    """Sums of the symbols before each byte of a slice, every symbol times a power of the base."""
    _POWERS.reach(len(data) + 1)
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_SYMBOLS[data] * _POWERS.up[:len(data)], out=running[1:])
    return running


def span_texts(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.StringArray:
    """The byte spans of ``data`` as text."""
    ends = np.concatenate([[0], np.cumsum(end - start)])
    at = np.arange(ends[-1]) + np.repeat(start - ends[:-1], end - start)
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[at]))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and where each text begins and the last one ends."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, dtype=np.int64, count=column.offset + len(column) + 1)[column.offset:] \
        if places is not None and len(column) else np.zeros(len(column) + 1, dtype=np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    """Split texts into runs of the bytes marked in ``kind`` (:data:`SPACED` or :data:`ALPHANUMERIC`)."""
    inside = kind[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int | None = None) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text, to bound a step's memory."""
    limit = max_bytes or SLICE_BYTES
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = column_bytes(batch.column(batch.schema.get_field_index(column)))[1]
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(lengths, lengths[at] + limit, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to
