"""Draw the documents whose words are most like those of a target collection.

Runs of adjacent words are hashed to buckets by their CRC.  A bucket's gain says how much more often
the target has it than the documents do.  A document's weight is the mean gain of its runs, and a
random number that depends on its id alone turns the highest weights into a weighted draw.

Texts are scanned with an Aho-Corasick automaton of their distinct words, each between two blanks.  A word
found emits its CRC and length.  The CRC of a run of words is put together from those of adjacent words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseframe.llm.tables import stored

#: Letters and digits stay, A-Z in lower case; every other ASCII character is a blank.  Other letters' bytes stay.
FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: Bytes of text that are scanned with one automaton; a longer text has its own.
SCANNED = 8 << 20
END = b" \0 "


@cache
def _fed(power: int) -> np.ndarray:
    """What ``2**power`` zero bytes turn a CRC into, for each value (column) of each of its bytes (row)."""
    values = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    if power:
        return feed(feed(values, power - 1), power - 1)
    one = np.array([~crc32(bytes([b ^ 255])) & 0xFFFFFFFF ^ 0xFFFFFF for b in range(256)], np.uint32)
    return one[values & 255] ^ values >> np.uint32(8)


def feed(crcs: np.ndarray, power: int) -> np.ndarray:
    table = _fed(power)
    return (table[0][crcs & 255] ^ table[1][crcs >> np.uint32(8) & 255] ^ table[2][crcs >> np.uint32(16) & 255]
            ^ table[3][crcs >> np.uint32(24)])


def joined_crc(first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC of two strings in a row, from the CRC of each and the length of the second."""
    for power in range(int(size.max(initial=0)).bit_length()):
        first = np.where(size >> power & 1, feed(first, power), first)
    return first ^ second


def scan(texts: list[bytes], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRCs of all runs of 1 to ``longest`` words, the number of the text each is from, and each text's words."""
    text = b" " + END.join(t.translate(FOLD) for t in texts) + END
    words = list(set(text.split()))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, word in enumerate(words):
        automaton.add_word(f" {word.decode()} ", number)
    automaton.make_automaton()
    found = np.fromiter((number for _, number in automaton.iter(text.decode())), np.int64)
    ends = found == words.index(b"\0")
    owner, found = np.cumsum(ends)[~ends], found[~ends]
    size = np.fromiter(map(len, words), np.int64, len(words))[found]
    crc = np.fromiter(map(crc32, words), np.uint32, len(words))[found]
    spaced = joined_crc(np.full(len(crc), crc32(b" "), np.uint32), crc, size) if longest > 1 else crc
    run, runs, owners = crc, [crc], [owner]
    for more in range(1, longest):
        run = joined_crc(run[:-1], spaced[more:], size[more:] + 1)
        within = owner[more:] == owner[:len(owner) - more]
        runs.append(run[within])
        owners.append(owner[more:][within])
    return np.concatenate(runs), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``SCANNED`` bytes of text."""
    sizes = np.cumsum([len(t.as_buffer()) for t in batch["text"]])
    cuts = [0, *(np.flatnonzero(np.diff(sizes // SCANNED)) + 1).tolist(), batch.num_rows]
    for first, last in zip(cuts, cuts[1:]):
        if first < last:
            yield batch.slice(first, last - first)


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t.as_buffer().to_pybytes() for t in batch["text"]]


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """How many runs of words of all texts fall in each bucket: ``bucket`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _parts(batch):
                total += np.bincount(scan(_texts(part), longest)[0] % buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    return docs.select(_bytes(F.col("text")).alias("text")).mapInArrow(count, "bucket long, n long").groupBy(
        "bucket").agg(F.sum("n").alias("n"))


def _bytes(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the documents.

    One count for each bucket reaches the driver.  Each bucket counts as held once more.
    """
    held = []
    for texts in (docs, target):
        counts = np.zeros(buckets)
        for row in bucket_counts(texts, longest, buckets).collect():
            counts[row.bucket] = row.n
        held.append(counts)
    own, wanted = held
    return np.floor(1000 * np.log((wanted + 1) * (own.sum() + buckets) / ((own + 1) * (wanted.sum() + buckets)))).astype(np.int64)


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
                      buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Score all documents by their likeness to ``target`` and draw ``percent`` of those with ``min_words`` words.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns are ignored.  Features are all runs
    of 1 to ``longest`` adjacent words, repeats included.  Returns one row for each input row: ``doc_id``,
    ``n_features``, ``weight`` (0 without features), ``score`` and ``rank``, which is null for documents not drawn.
    Equal scores go to the smaller ``doc_id``.  A null text is empty.  Rows without an id share one random number, and
    repeated rows are drawn one by one.  An empty table gives none; with an empty target, rare words weigh more.
    """
    gains = bucket_gains(docs, target, longest, buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                crcs, owner, words = scan(_texts(part), longest)
                runs = np.bincount(owner, minlength=len(words))
                sums = np.zeros(len(words), np.int64)
                np.add.at(sums, owner, gains[crcs % buckets])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(words), pa.array(runs), pa.array(sums // np.maximum(runs, 1))],
                    ["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select("doc_id", _bytes(F.col("text")).alias("text")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw))))
                    .withColumn("long_enough", F.col("n_words") >= min_words))
    return ranked(scored, percent).select("doc_id", "n_features", "weight", "score", "rank")


def ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Add ``rank`` to the highest ``percent`` of the rows marked ``long_enough``.

    Scores are whole numbers within a few ten thousands.  Their counts give every score its first rank,
    so rows are only sorted among those of equal score.
    """
    counts = scored.where("long_enough").groupBy("score").agg(F.count("*").alias("n"))
    first = counts.selectExpr("score", "true AS long_enough", "sum(n) OVER (ORDER BY score DESC) - n AS higher",
                              f"sum(n) OVER () * {int(percent)} DIV 100 AS drawn")
    place = F.expr("row_number() OVER (PARTITION BY long_enough, score ORDER BY doc_id NULLS LAST)") + F.col("higher")
    return scored.join(first, ["score", "long_enough"], "left").withColumn("place", place).withColumn(
        "rank", F.when(F.col("place") <= F.col("drawn"), F.col("place")))
