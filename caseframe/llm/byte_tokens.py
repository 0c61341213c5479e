"""Texts to token ids of a byte-level BPE vocabulary, and back.

A text is split into pieces, and each piece is merged by itself.  New pieces of similar length
are the rows of a padded matrix.  In every round each row merges its leftmost pair of least
rank, which a hash table of all mergeable pairs names, and closes the gap.  Pieces that a
Python worker has met before are only looked up.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How the vocabularies' texts are split: contractions, then letters, digits or other signs after a blank, and white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
EMPTY, NONE = np.int64(-1), np.int64(1 << 40)
#: Widths of the matrices.  A longer piece is merged alone, since its rounds would take time in the square of its length.
WIDTHS = (4, 8, 16, 32, 64, 128, 256)
#: Places of a matrix, so that it stays in the processor's cache.
PLACES = 1 << 18
#: Pieces and tokens of pieces that a Python worker remembers.
REMEMBERED = 1 << 20


def read_ranks(ranks: bytes) -> dict[bytes, int]:
    """The tokens of a rank file with their ranks."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


class Vocabulary:
    """Tokens by rank, read from lines of a token in base64 and its rank; and the pairs that merge."""

    def __init__(self, ranks: bytes):
        self.rank = read_ranks(ranks)
        self.byte = np.array([self.rank[bytes([b])] for b in range(256)], np.int64)
        find = self.rank.get
        pairs = [(left << 32 | right, rank) for token, rank in self.rank.items() for cut in range(1, len(token))
                 if (left := find(token[:cut])) is not None and (right := find(token[cut:])) is not None]
        self.keys = np.full(1 << (8 * len(pairs) + 8).bit_length(), EMPTY)
        self.merged = np.full(len(self.keys), NONE)
        keys, merged = np.array(pairs, np.int64).reshape(-1, 2).T
        at = self._slot(keys)
        while len(keys):  # those that find their slot taken try the next one
            free = self.keys[at] == EMPTY
            self.keys[at[free]], self.merged[at[free]] = keys[free], merged[free]
            left = self.keys[at] != keys
            # Of several that wrote to one slot the last stays, with its own rank.
            self.merged[at[~left]] = merged[~left]
            keys, merged, at = keys[left], merged[left], self._next(at[left])

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(65 - len(self.keys).bit_length())).astype(np.int64)

    def _next(self, at: np.ndarray) -> np.ndarray:
        return at + 1 & len(self.keys) - 1

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of what each pair merges to, or ``NONE``."""
        keys = (left << 32 | right).ravel()
        at = self._slot(keys)
        held = self.keys[at]
        out = np.where(held == keys, self.merged[at], NONE)
        other = np.flatnonzero((held != keys) & (held != EMPTY))
        while len(other):
            at[other] = self._next(at[other])
            held = self.keys[at[other]]
            out[other] = np.where(held == keys[other], self.merged[at[other]], NONE)
            other = other[(held != keys[other]) & (held != EMPTY)]
        return out.reshape(left.shape)


def merge_rows(rows: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Merge all rows of tokens, padded with ``EMPTY``, until no pair of theirs is in the vocabulary."""
    out = np.full(rows.shape, EMPTY)
    owner = np.arange(len(rows))
    ranks = vocabulary.pair_ranks(rows[:, :-1], rows[:, 1:])
    while len(rows):
        at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
        least = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NONE)
        done = least == NONE
        if done.any():
            out[owner[done], :rows.shape[1]] = rows[done]
            rows, ranks, owner, at, least = (x[~done] for x in (rows, ranks, owner, at, least))
        here, place = np.arange(len(rows)), np.arange(rows.shape[1] - 1)
        rows = np.take_along_axis(rows, place + (place > at[:, None]), 1)
        rows[here, at] = least
        ranks = np.take_along_axis(ranks, place[:-1] + (place[:-1] >= at[:, None]), 1)
        for first in (at - 1, at):  # the pairs on both sides of the new token
            inside = np.flatnonzero((first >= 0) & (first < ranks.shape[1]))
            place = first[inside]
            ranks[inside, place] = vocabulary.pair_ranks(rows[inside, place], rows[inside, place + 1])
    return out


def merge_long(piece: bytes, rank: dict[bytes, int]) -> list[int]:
    """The same merges for one long piece: pairs wait in a heap, by rank and place."""
    ends = list(range(1, len(piece) + 1)) + [0]  # where the token that starts here ends; 0: none starts here
    before = list(range(-1, len(piece)))
    waiting: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        if start >= 0 and (middle := ends[start]) < len(piece):
            found = rank.get(piece[start:ends[middle]])
            if found is not None:
                heapq.heappush(waiting, (found, start, ends[middle]))

    for start in range(len(piece)):
        offer(start)
    while waiting:
        _, start, end = heapq.heappop(waiting)
        middle = ends[start]
        if middle and middle < end and ends[middle] == end:
            ends[start], ends[middle], before[end] = end, 0, start
            offer(start)
            offer(before[start])
    return [rank[piece[start:end]] for start, end in enumerate(ends) if end]


class PieceTokens:
    """Token ids of texts, piece by piece."""

    def __init__(self, ranks: bytes, pattern: str):
        self.vocabulary, self.split = Vocabulary(ranks), regex.compile(pattern).findall
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.starts = array("i"), array("q", [0])

    def add(self, piece: str, ids: list[int] | array) -> None:
        self.number[piece] = len(self.number)
        self.ids.extend(ids)
        self.starts.append(len(self.ids))

    def learn(self, pieces: set[str]) -> None:
        """A piece that is a token stays whole; the others are merged from their bytes."""
        rank, merging = self.vocabulary.rank, []
        for piece in pieces:
            raw = piece.encode()
            if raw in rank:
                self.add(piece, [rank[raw]])
            elif len(raw) > WIDTHS[-1]:
                self.add(piece, merge_long(raw, rank))
            else:
                merging.append((len(raw), raw, piece))
        merging.sort()
        lengths = np.array([size for size, _, _ in merging], np.int64)
        cuts = np.searchsorted(lengths, WIDTHS, "right").tolist()
        for width, first, last in zip(WIDTHS, [0, *cuts], cuts):
            for at in range(first, last, PLACES // width):
                part = merging[at:min(last, at + PLACES // width)]
                rows = np.full((len(part), width), EMPTY)
                rows[np.arange(width) < lengths[at:at + len(part), None]] = self.vocabulary.byte[
                    np.frombuffer(b"".join([raw for _, raw, _ in part]), np.uint8)]
                merged = merge_rows(rows, self.vocabulary)
                used = merged != EMPTY
                known = len(self.number)
                self.number.update(zip([piece for _, _, piece in part], range(known, known + len(part))))
                self.starts.frombytes((len(self.ids) + np.cumsum(used.sum(axis=1))).astype(np.int64).tobytes())
                self.ids.frombytes(merged[used].astype(np.int32).tobytes())

    def encode(self, texts: list[str]) -> pa.ListArray:
        split = [self.split(text) for text in texts]
        pieces = list(chain.from_iterable(split))
        if len(self.number) > REMEMBERED or len(self.ids) > 8 * REMEMBERED:
            self.forget()
        numbers = self.find(pieces)
        fresh = np.flatnonzero(numbers < 0)
        missed = [pieces[i] for i in fresh.tolist()]
        self.learn(set(missed))
        numbers[fresh] = self.find(missed)
        starts = np.frombuffer(self.starts, np.int64)
        begin = starts[numbers]
        lengths = starts[numbers + 1] - begin
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = np.frombuffer(self.ids, np.int32)[np.repeat(begin - ends[:-1], lengths) + np.arange(ends[-1])]
        cuts = ends[np.cumsum([0] + [len(s) for s in split])]
        return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids, pa.int32()))

    def find(self, pieces: list[str]) -> np.ndarray:
        return np.fromiter(map(self.number.get, pieces, repeat(-1)), np.int64, len(pieces))


@cache
def _piece_tokens(ranks: bytes, pattern: str) -> PieceTokens:
    return PieceTokens(ranks, pattern)


def encode_texts(docs: DataFrame, ranks: bytes, pattern: str = PIECES) -> DataFrame:
    """Token ids of every document: ``doc_id`` and ``ids``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``ranks`` is the content of a rank
    file (a token in base64 and its rank on each line).  Strings of special tokens are ordinary text.  A null or
    empty text has no ids.  Repeated rows and null ids are encoded like any other row; an empty table gives none.
    Letters of the very latest Unicode version may count as letters here and as signs in other libraries.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _piece_tokens(ranks, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([part["doc_id"], tokens.encode(part["text"].to_pylist())],
                                                 ["doc_id", "ids"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        encode, "doc_id long, ids array<int>")


def decode_ids(ids: Column, ranks: bytes) -> Column:
    """The bytes that token ids stand for; null gives null, and an unknown id ends the job.

    Tokens are looked up in hex by Spark itself, so decoding takes no Python worker with tables of its own.
    """
    token_of = {rank: token.hex() for token, rank in read_ranks(ranks).items()}
    unknown = "?"   # no hex digit
    tokens = F.split(F.lit(",".join(token_of.get(rank, unknown) for rank in range(max(token_of) + 1))), ",")
    text = F.unhex(F.array_join(F.transform(ids, lambda i: F.get(tokens, i)), "", unknown))
    return F.coalesce(text, F.when(ids.isNotNull(), F.raise_error(F.lit("an id is not in the vocabulary"))))
