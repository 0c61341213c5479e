"""Pack documents into token sequences, similar documents next to each other.

A document's hashed vector is projected to four dimensions.  Its place on a Hilbert curve
through them is the sort key: documents that are close on the curve are alike.  The sorted
documents are cut into sequences without regard to their ends.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain, repeat
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

DIMENSIONS, ORDER = 4, 12
#: Buckets for runs of four bytes.
BUCKETS = 1 << 10
END_ID = 1
#: Words whose tokens a Python worker remembers.
REMEMBERED = 1_500_000
SEQUENCES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@cache
def _projection() -> np.ndarray:
    return np.random.default_rng(1).standard_normal((BUCKETS, DIMENSIONS))


def vector(text: bytes) -> np.ndarray:
    """Coordinates from 0 to 1: how often runs of four bytes occur, hashed and projected at random."""
    if len(text) < 4:
        return np.full(DIMENSIONS, 0.5)
    runs = np.concatenate([np.frombuffer(text, "<u4", (len(text) - at) // 4, at) for at in range(min(4, len(text) - 3))])
    counts = np.bincount(runs * np.uint32(0x9E3779B1) >> np.uint32(22), minlength=BUCKETS)
    projected = counts @ _projection()
    return 0.5 + 0.5 * projected / (np.abs(projected).max() + 1e-9)


def hilbert_key(points: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Positions on the Hilbert curve of integer points (rows) with ``order`` bits a coordinate.

    The coordinates' bits are turned, from the highest down, into the frame of the curve's
    current cell, then Gray-decoded and interleaved (Skilling, 2004).
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    bit = 1 << (order - 1)
    while bit > 1:
        low = bit - 1
        for i in range(n):
            set_here = (x[i] & bit) != 0
            swap = np.where(set_here, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(set_here, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    bit = 1 << (order - 1)
    while bit > 1:
        turn ^= np.where(x[n - 1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(order - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> level & 1)
    return key


def curve_key(text: Column) -> Column:
    """A document's place on the curve; empty and very short texts lie in the middle of the space."""

    @F.arrow_udf("long")
    def place(texts: pa.Array) -> pa.Array:
        points = np.array([vector(t.as_buffer()) for t in texts]).reshape(-1, DIMENSIONS)
        return pa.array(hilbert_key((points * ((1 << ORDER) - 1)).astype(np.int64)))

    return place(text)


class WordTokens:
    """Token ids of texts, word by word.

    The tokenizer must lower-case, drop white space, mark the last token of each word, and separate
    letters from what isn't one.  A word's ids then depend on the word alone, so each is looked up,
    and only new words are encoded.
    """

    def __init__(self, tokenizer: Tokenizer, remembered: int = REMEMBERED):
        self.tokenizer, self.remembered = tokenizer, remembered
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.ids, self.starts = array("I"), array("Q", [0])

    def add(self, word: bytes, ids: array | list[int]) -> None:
        self.number[word] = len(self.number)
        self.ids.extend(ids)
        self.starts.append(len(self.ids))

    def add_encoded(self, text: str) -> None:
        self.add(text.encode(), self.tokenizer.encode(text, add_special_tokens=False).ids)

    def learn(self, words: set[bytes]) -> None:
        """Encode new words: their letters together, and punctuation before and after them apart."""
        spelled, joined = set(), []
        for word in words:
            text = word.decode()
            rest = text.lstrip(punctuation)
            core = rest.rstrip(punctuation)
            before, after = text[:len(text) - len(rest)], rest[len(core):]
            # 's and the like are words of their own, and so are added tokens.
            if not core.isalpha() or "'" in before or any(token in text for token in self.added):
                self.add_encoded(text)
                continue
            core = core.lower() if core.isascii() else core
            parts = [part.encode() for part in (before, core, after) if part]
            if parts[bool(before)] not in self.number:
                spelled.add(core)
            if parts != [word]:
                joined.append((word, parts))
        spelled = list(spelled)
        for at in range(0, len(spelled), 1000):
            part = spelled[at:at + 1000]
            ids = array("I", self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids)
            ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
            if len(ends) == len(part):
                for core, start, end in zip(part, [0, *ends], ends):
                    self.add(core.encode(), ids[start:end])
            else:  # a letter that lower case turns into more than letters
                for core in part:
                    self.add_encoded(core)
        for word, parts in joined:
            ids = array("I")
            for part in parts:
                if part not in self.number:
                    self.add_encoded(part.decode())
                at = self.number[part]
                ids += self.ids[self.starts[at]:self.starts[at + 1]]
            if word not in self.number:
                self.add(word, ids)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Each text's ids, followed by the id that ends a document."""
        split = [t.split() for t in texts]
        words = list(chain.from_iterable(split))
        numbers = self.find(words)
        if (numbers < 0).any():
            if len(self.number) > self.remembered:
                self.forget()
                numbers[:] = -1
            fresh = np.flatnonzero(numbers < 0)
            missed = [words[i] for i in fresh.tolist()]
            self.learn(set(missed))
            numbers[fresh] = self.find(missed)
        starts = np.frombuffer(self.starts, np.uint64).astype(np.int64)
        begin = starts[numbers]
        lengths = starts[numbers + 1] - begin
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = np.frombuffer(self.ids, np.uint32)[np.repeat(begin - ends + lengths, lengths) + np.arange(total)] \
            if total else np.empty(0, np.uint32)
        cuts = np.concatenate([[0], ends])[np.cumsum([0] + [len(w) for w in split])]
        return [np.append(ids[a:b], np.uint32(END_ID)) for a, b in zip(cuts, cuts[1:])]

    def find(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))


@cache
def _word_tokens(tokenizer: str, remembered: int) -> WordTokens:
    return WordTokens(Tokenizer.from_str(tokenizer), remembered)


def fill(docs: list[tuple], sizes: list[int], first: int) -> tuple[pa.RecordBatch, list[tuple]]:
    """Fill sequences of the given sizes, numbered from ``first``, and return what is left over.

    ``docs`` has the id, token ids and first unused position of each document.
    """
    rows: list[tuple] = []
    sizes, number, filled = iter(sizes), first - 1, 0
    room = 0
    for at, (doc, ids, start) in enumerate(docs):
        while start < len(ids):
            if not room:
                room, number, filled = next(sizes, 0), number + 1, 0
                if not room:
                    return _batch(rows), [(doc, ids, start), *docs[at + 1:]]
            take = min(len(ids) - start, room)
            rows.append((doc, start, take, ids[start:start + take].astype("<u4").tobytes(), len(ids), number, filled))
            start, room, filled = start + take, room - take, filled + take
    return _batch(rows), []


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = [x.split()[0] for x in SEQUENCES.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, remembered: int = REMEMBERED) -> DataFrame:
    """Pack all documents into sequences of ``size`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``tokenizer`` is the
    JSON description of a tokenizer that drops white space.  Each document's ids end with id 1;
    a null or empty text is that id alone.  Returns a row for each piece of a document: ``doc_id``,
    ``start`` and ``length`` within its ids, ``ids`` (little-endian, 4 bytes each), ``doc_tokens``,
    ``sequence_id`` and ``offset`` there.  Pieces fill each sequence without gaps.  What is left
    at the end of a partition goes into sequences whose sizes are powers of two, so none has
    padding.  ``remembered`` words are kept in each Python worker; fewer take less memory and more time.
    Repeated rows and null ids are packed like any other row; an empty table gives none.
    """
    cleaned = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    ordered = (cleaned.withColumn("place", curve_key(F.col("text")))
               .repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words = _word_tokens(tokenizer, remembered)
        first = TaskContext.get().partitionId() << 40
        rest: list[tuple] = []  # documents, or their ends, that don't fill a sequence yet
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                encoded = words.encode([t.as_buffer().to_pybytes() for t in part["text"]])
                rest += [(doc, ids, 0) for doc, ids in zip(part["doc_id"].to_pylist(), encoded)]
                whole = sum(len(ids) - start for _, ids, start in rest) // size
                if whole:
                    made, rest = fill(rest, [size] * whole, first)
                    first += whole
                    yield made
        left = sum(len(ids) - start for _, ids, start in rest)
        sizes = [1 << b for b in range(left.bit_length() - 1, -1, -1) if left >> b & 1]
        if sizes:
            yield fill(rest, sizes, first)[0]

    return ordered.select("doc_id", "text").mapInArrow(pack, SEQUENCES)
