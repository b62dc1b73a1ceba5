"""SentencePiece encoding and decoding by shared-prefix Viterbi search.

A text's distinct words, marked with the space before them, are sorted, which
lines them up as a depth-first walk of their trie. The forward pass keeps,
for every prefix on the current path, the piece that its encoding ends with;
the next word goes on from the prefix it shares with the last one.

For a byte-pair model the encoding of a prefix is unique, and a piece can
follow it exactly if merging the last two pieces' characters gives those two
pieces again. So the forward state needs no numeric score, and the result is
the model's own encoding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderdesk.llm.words import column_bytes, span_hashes, span_texts, text_slices

#: Distinct words whose pieces one task remembers, at about 40 bytes each.
REMEMBERED_WORDS = 600_000
#: Pairs of pieces, and endings, that a Python worker remembers at a time.
REMEMBERED_PAIRS = 1 << 16


class PieceModel:
    """Pieces of a SentencePiece byte-pair model with byte fallback; a space stands for the word mark.

    The mark character itself, where a text has it, is spelt in bytes, so
    decoding gives every text back exactly.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        self.ids: dict[str, int] = {}
        self.rank: dict[str, float] = {}
        self.bytes: list[bytes] = []
        self.byte_ids = [0] * 256
        lengths = defaultdict(set)
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i).replace("▁", " ")
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.bytes.append(bytes([int(piece[1:-1], 16)]))
                continue
            plain = not (model.is_control(i) or model.is_unknown(i))
            self.bytes.append(piece.encode() if plain else b"")
            if plain:
                self.ids[piece] = i
                self.rank[piece] = -model.get_score(i)
                lengths[piece[-3:]].add(len(piece))
        self._lengths = lengths
        self._edges: dict[str, tuple[list, list]] = {}
        self.lengths_after = lru_cache(REMEMBERED_PAIRS)(self._lengths_after)
        self.follows = lru_cache(REMEMBERED_PAIRS)(self._follows)

    def _lengths_after(self, tail: str) -> list[int]:
        """Lengths of the pieces that may end a word that ends in ``tail``, longest first."""
        found = set().union(*(self._lengths.get(tail[i:], ()) for i in range(len(tail))), {1})
        return sorted((n for n in found if n >= len(tail) or tail[-n:] in self.ids or n == 1), reverse=True)

    def edges(self, piece: str) -> tuple[list, list]:
        """What stands first, and last, while neighbours are merged into ``piece``, each with the rank that ends it."""
        if piece in self._edges:
            return self._edges[piece]
        parts, now, first, last = list(piece), 0.0, [], []
        while len(parts) > 1:
            best, at = min((self.rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            now = max(now, best)
            if at == 0:
                first.append((parts[0], now))
            if at == len(parts) - 2:
                last.append((parts[-1], now))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        found = [*first, (piece, np.inf)], [*last, (piece, np.inf)]
        if piece in self.ids:
            self._edges[piece] = found
        return found

    def _follows(self, last: str, piece: str) -> bool:
        """Whether merging the characters of both gives these two pieces: nothing merges across their border first."""
        ends, begins, i, j = self.edges(last)[1], self.edges(piece)[0], 0, 0
        while True:
            (left, left_until), (right, right_until) = ends[i], begins[j]
            across = self.rank.get(left + right, np.inf)
            if across < left_until and across <= right_until:
                return False
            if left_until == right_until == np.inf:
                return True
            if left_until <= right_until:
                i += 1
            else:
                j += 1

    def extend(self, word: str, path: list[str], at: int) -> None:
        """Set ``path[i]``, the last piece of the first ``i`` characters, for every ``i`` beyond ``at``."""
        del path[at + 1:]
        ids, follows, lengths_after = self.ids, self.follows, self.lengths_after
        for end in range(at + 1, len(word) + 1):
            for length in lengths_after(word[max(0, end - 3):end]):
                piece = word[end - length:end] if length <= end else ""
                if (piece in ids or length == 1) and (length == end or follows(path[end - length], piece)):
                    path.append(piece)
                    break

    def encode_words(self, words: list[str]) -> Iterator[list[int]]:
        """Piece ids of sorted marked words, by a depth-first walk over their common prefixes."""
        path, last = [""], ""
        for word in words:
            shared = min(len(last), len(word))
            while last[:shared] != word[:shared]:
                shared -= 1
            self.extend(word, path, shared)
            ids, end = [], len(word)
            while end:
                piece = path[end]
                end -= len(piece)
                if piece in self.ids:
                    ids.append(self.ids[piece])
                else:
                    ids += [self.byte_ids[b] for b in reversed(piece.encode())]
            ids.reverse()
            yield ids
            last = word

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` spell, without the space put before its first word."""
        return b"".join([self.bytes[i] for i in ids.tolist()]).decode()[1:]


def marked_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts, a space put before each, into words with the spaces before them, and spaces that end a text.

    Returns the bytes, where words begin and end (they leave no gap) and
    each text's first word; a null or empty text has none.
    """
    data, offsets = column_bytes(texts)
    filled = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][filled], 0x20)
    offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
    inside = data != 0x20
    last = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
    ends = np.union1d(last, offsets[1:][filled])
    return data, np.concatenate([[0], ends[:-1]]).astype(np.int64), ends, np.searchsorted(ends, offsets, side="right")


class WordPieces:
    """Piece ids of the words that one task has met, end to end in one array and found by the words' hashes."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.number = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)
        self.first = np.zeros(1, dtype=np.int64)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words; ``hashes`` must be in order."""
        order = sorted(range(len(words)), key=words.__getitem__)
        found = list(self.model.encode_words([words[i] for i in order]))
        number = np.empty(len(words), dtype=np.int64)
        number[order] = np.arange(len(words)) + len(self.number)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.number = np.insert(self.hashes, at, hashes), np.insert(self.number, at, number)
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        flat = np.fromiter(chain.from_iterable(found), dtype=np.int32, count=int(lengths.sum()))
        self.ids = np.concatenate([self.ids, flat])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(lengths)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts end to end, and where each text begins; a null text has none."""
        data, start, end, text = marked_words(texts)
        hashes, at, word = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.number) > REMEMBERED_WORDS:
            self.clear()
        new = np.ones(len(hashes), dtype=bool)
        if len(self.hashes):
            new = self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] != hashes
        self.learn(hashes[new], span_texts(data, start[at[new]], end[at[new]]).to_pylist())
        word = self.number[np.searchsorted(self.hashes, hashes)][word]
        lengths = self.first[word + 1] - self.first[word]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.arange(ends[-1]) + np.repeat(self.first[word] - ends[:-1], lengths)
        return self.ids[places], ends[text]


@lru_cache(1)
def _model(path: str) -> PieceModel:
    """One model for each Python worker."""
    return PieceModel(path)


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_tokens, token_ids and decoded of every document's whole text.

    ``decoded`` is spelt from ``token_ids`` alone and equals the text. A null
    text has null ids and no tokens; an empty one has an empty list.
    ``model_path`` must be readable on every executor.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = WordPieces(_model(model_path))
        for batch in text_slices(batches):
            there = batch.column("text").is_valid()
            ids, first = pieces.encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids), mask=pc.invert(there))
            decoded = [pieces.model.decode(ids[a:b]) if valid else None
                       for a, b, valid in zip(first, first[1:], there.to_pylist(), strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(first).astype(np.int32)), lists,
                                              pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "token_ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(
        encoded, "doc_id long, n_tokens int, token_ids array<int>, decoded string")
