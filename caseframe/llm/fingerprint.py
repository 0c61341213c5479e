"""64-bit SimHash fingerprints of whole texts."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
#: Shingles hashed at a time, so that a very long text needs no memory beyond this.
BLOCK = 1 << 18


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text, as an unsigned number.

    Words are runs without ASCII white space; A-Z are lower-cased.  Each run of
    ``shingle_words`` words counts as often as it occurs, and a shorter text is
    one shingle.  A bit is 1 if more than half of the shingles' XXH64 values have
    it.  A text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(shingle_words, len(words))
    starts = (ends - lengths)[: len(words) - width + 1]
    ends = ends[width - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        cuts = map(slice, starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())
        digests = b"".join(map(xxhash.xxh64_digest, map(joined.__getitem__, cuts), repeat(SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def simhash_column(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column as a signed long; a null text counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = (simhash(t.as_buffer().to_pybytes(), shingle_words) for t in texts)
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return fingerprints(F.coalesce(text, F.lit("")).cast("binary"))
