"""Fill-in-the-middle training documents, assembled from sorted pieces.

A document is cut into prefix, middle and suffix, and these change places
behind marks, so that a model learns to write the middle last. Texts travel
as small pieces keyed by document and place: one shuffle brings a document's
pieces together, sorting within the partition puts them in order, and
whatever reads them streams, so no text is ever held whole there. Sorting the
same pieces by their place in the original text restores it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderdesk.llm.common import map_texts

#: Code points of a piece.
PIECE_CHARS = 8192
#: Marks before prefix, middle and suffix, in the order of the original text.
MARKS = (b"<P>", b"<M>", b"<S>")
#: Percent of documents that are rearranged, and of these the percent that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20

PIECES = ("row long, doc_id long, place long, piece string, pieces int, "
          "n long, form string, prefix_chars long, middle_chars long")
_DOCUMENT = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]


def plan(doc_id: int | None, text: str, seed: int = 1) -> tuple[str, int, int]:
    """The form of a document and where its prefix and its middle end; fixed by ``seed`` and doc_id."""
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    cut, other, kept, first = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or kept % 100 >= REARRANGED or any(mark.decode() in text for mark in MARKS):
        return "plain", len(text), len(text)
    begin, end = sorted((cut % (len(text) + 1), other % (len(text) + 1)))
    return "spm" if first % 100 < SUFFIX_FIRST else "psm", begin, end


def _cut(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The pieces of every text in the order of the rearranged document."""
    rows, pieces, places, documents = [], [], [], []
    for i, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)):
        text = text or ""
        form, begin, end = plan(doc_id, text)
        prefix, middle, suffix = (("<P>", 0, begin), ("<M>", begin, end), ("<S>", end, len(text)))
        parts = {"plain": [("", 0, len(text))], "psm": [prefix, suffix, middle], "spm": [suffix, prefix, middle]}[form]
        own = [(mark if at == first else "") + text[at:min(at + PIECE_CHARS, last)]
               for mark, first, last in parts for at in range(first, max(last, first + 1), PIECE_CHARS)]
        rows += [i] * len(own)
        pieces += own
        places += range(len(own))
        documents.append((len(own), len(text), form, *((None, None) if form == "plain" else (begin, end - begin))))
    at = np.array(rows, dtype=np.int64)
    columns = [pa.array(c, kind).take(pa.array(at)) for c, kind in zip(
        zip(*documents), (pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64()), strict=True)]
    return pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(at)) for c in ("row", "doc_id")), pa.array(places, pa.int64()),
                                       pa.array(pieces, pa.string()), *columns],
                                      ["row", "doc_id", "place", "piece", "pieces", "n", "form", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """The rearranged documents as pieces, each document's together and in order.

    Forms: ``psm`` is ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, ``spm``
    begins with ``<S>`` suffix; ``plain`` is the text itself, for empty or
    null texts, texts that contain a mark, and one in ten others. ``n``,
    ``prefix_chars`` and ``middle_chars`` count code points; the last two are
    null if plain. Rows that repeat a doc_id, or have none, stay apart.
    :func:`joined_texts` makes whole texts of the pieces.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return map_texts(numbered, _cut, PIECES).repartition("row").sortWithinPartitions("row", "place")


def _restoring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take off the marks, give each piece its place in the original text and digest each document on the way."""
    digest, seen, part, at = hashlib.sha256(), 0, 0, 0
    for batch in batches:
        pieces, places, digests = [], [], []
        for piece, count, form in zip(batch.column("piece").cast(pa.binary()).to_pylist(), batch.column("pieces").to_pylist(),
                                      batch.column("form").to_pylist(), strict=True):
            digest.update(piece)
            if form != "plain" and piece[:3] in MARKS:
                part, at, piece = MARKS.index(piece[:3]), 0, piece[3:]
            pieces.append(piece)
            places.append(part << 40 | at)
            seen, at = seen + 1, at + 1
            digests.append(digest.hexdigest() if seen == count else None)
            if seen == count:
                digest, seen, part, at = hashlib.sha256(), 0, 0, 0
        new = {"piece": pa.array(pieces, pa.binary()).cast(pa.string()), "place": pa.array(places, pa.int64()),
               "output_sha256": pa.array(digests, pa.string())}
        names = [*batch.schema.names, "output_sha256"]
        yield pa.RecordBatch.from_arrays([new[c] if c in new else batch.column(c) for c in names], names)


def restored(pieces: DataFrame) -> DataFrame:
    """The pieces of the original texts in order, rebuilt from those of :func:`fill_in_middle` and their form.

    The piece that ended a rearranged document has its ``output_sha256``.
    """
    return pieces.mapInArrow(_restoring, PIECES + ", output_sha256 string").sortWithinPartitions("row", "place")


def _documents(batches: Iterator[pa.RecordBatch], start, add, end) -> Iterator[tuple[pa.RecordBatch, list[int], list]]:
    """Fold each document's pieces: the batch, the rows that end a document, and what ``end`` makes of each."""
    state, seen = start(), 0
    for batch in batches:
        last, found = [], []
        for i, (piece, count) in enumerate(zip(batch.column("piece").cast(pa.binary()).to_pylist(),
                                               batch.column("pieces").to_pylist(), strict=True)):
            add(state, piece)
            seen += 1
            if seen == count:
                last.append(i)
                found.append(end(state))
                state, seen = start(), 0
        yield batch, last, found


def joined_texts(pieces: DataFrame) -> DataFrame:
    """doc_id, form and whole text of every document, from pieces in order."""
    def joined(batches):
        for batch, last, texts in _documents(batches, list, list.append, b"".join):
            ended = batch.take(pa.array(last, pa.int64()))
            yield pa.RecordBatch.from_arrays([ended.column("doc_id"), ended.column("form"), pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["doc_id", "form", "text"])
    return pieces.mapInArrow(joined, "doc_id long, form string, text string")


def round_trip(docs: DataFrame) -> DataFrame:
    """Every document's form and cuts, and digests of its rearranged and its restored text."""
    def digested(batches):
        output = None
        for batch, last, digests in _documents(batches, hashlib.sha256, lambda d, piece: d.update(piece), lambda d: d.hexdigest()):
            outputs, own = [], batch.column("output_sha256").to_pylist()
            first = 0
            for end in [*last, len(own) - 1]:
                output = next((d for d in own[first:end + 1] if d), output)
                outputs.append(output)
                first = end + 1
            ended = batch.take(pa.array(last, pa.int64()))
            yield pa.RecordBatch.from_arrays([*(ended.column(c) for c in _DOCUMENT), pa.array(outputs[:len(last)], pa.string()),
                                              pa.array(digests, pa.string())], [*_DOCUMENT, "output_sha256", "restored_sha256"])
    return restored(fill_in_middle(docs)).mapInArrow(
        digested, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")
