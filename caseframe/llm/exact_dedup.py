"""Exact duplicates by an exchange of compressed fingerprints.

Each sender, a batch of documents, sorts the fingerprints of its texts and sends every
owner its share as Golomb-Rice codes.  An owner sees all copies of a fingerprint and
answers each message with a bitmap of those that occurred elsewhere.  Only the suspects'
texts, picked by a Bloom filter of their ids, are then shuffled and compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseframe.llm.tables import likely_in, stored

#: Bits of a fingerprint that an owner compares; the owner itself is drawn from other bits.
PRINT_BITS = 48


def rice_encode(values: np.ndarray) -> bytes:
    """Code ascending, distinct numbers below 2**PRINT_BITS by their gaps.

    Layout: 4 bytes count, 1 byte remainder width, the gaps' remainders, then their
    quotients in unary, each closed by a 1 bit.
    """
    gaps = np.diff(values.astype(np.int64), prepend=0)
    width = max(0, int(np.log2(max(1.0, gaps.mean())))) if len(gaps) else 0
    remainders = (gaps[:, None] >> np.arange(width)) & 1
    unary = np.zeros(int((gaps >> width).sum()) + len(gaps), np.uint8)
    unary[np.cumsum((gaps >> width) + 1) - 1] = 1
    return (len(gaps).to_bytes(4, "little") + bytes([width])
            + np.packbits(remainders.astype(np.uint8)).tobytes() + np.packbits(unary).tobytes())


def rice_decode(code: bytes) -> np.ndarray:
    count, width = int.from_bytes(code[:4], "little"), code[4]
    split = 5 + (count * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(code[5:split], np.uint8), count=count * width).reshape(count, width)
    remainders = bits.astype(np.int64) @ (1 << np.arange(width, dtype=np.int64))
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(code[split:], np.uint8)))[:count]
    return np.cumsum((np.diff(ends, prepend=-1) - 1 << width) + remainders)


def _messages(owners: int):
    """Digest each text; give each batch's documents, by owner, with the code of their fingerprints."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = b"".join(hashlib.sha256(t.as_buffer()).digest() for t in batch["text"])
            words = np.frombuffer(digests, ">u8").reshape(-1, 4)
            prints = (words[:, 0] >> np.uint64(64 - PRINT_BITS)).astype(np.int64)
            owner = (words[:, 1] % np.uint64(owners)).astype(np.int64)
            order = np.lexsort((prints, owner))
            cuts = np.flatnonzero(np.diff(owner[order], prepend=-1)).tolist() + [len(order)]
            ids, out = batch["doc_id"], []
            for start, end in zip(cuts, cuts[1:]):
                own = order[start:end]
                distinct, index, count = np.unique(prints[own], return_inverse=True, return_counts=True)
                out.append({
                    "owner": int(owner[own[0]]), "code": rice_encode(distinct),
                    "docs": [{"doc_id": ids[i].as_py(), "digest": digests[32 * i:32 * i + 32], "at": at,
                              "twice": twice}
                             for i, at, twice in zip(own.tolist(), index.tolist(), (count[index] > 1).tolist())]})
            yield pa.RecordBatch.from_pylist(out, SENT)

    return send


SENT = pa.schema([("owner", pa.int64()), ("code", pa.binary()), ("docs", pa.list_(pa.struct([
    ("doc_id", pa.int64()), ("digest", pa.binary()), ("at", pa.int32()), ("twice", pa.bool_())])))])
SENT_DDL = "owner long, code binary, docs array<struct<doc_id: long, digest: binary, at: int, twice: boolean>>"


def _answer(table: pa.Table) -> pa.Table:
    """An owner's answers: for each message, a bitmap of the fingerprints that other messages hold too."""
    sent = [rice_decode(code.as_py()) for code in table["code"]]
    values, count = np.unique(np.concatenate(sent), return_counts=True)
    shared = values[count > 1]
    bitmaps = [np.packbits(np.isin(prints, shared)).tobytes() for prints in sent]
    return pa.table({"message": table["message"], "bitmap": pa.array(bitmaps, pa.binary())})


def exact_duplicates(docs: DataFrame, owners: int | None = None) -> DataFrame:
    """Group documents with equal texts; of each group the row with the largest ``doc_id`` stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts are compared
    as they are, and a null text counts as empty.  Returns one row for each input row:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.  Rows that
    repeat the kept ``doc_id`` are all marked as kept.  A null ``doc_id`` is never kept
    when its group has another.  An empty table gives an empty result.

    ``owners`` is the number of tasks that compare fingerprints (default: the session's
    number of shuffle partitions).  A sender names each fingerprint once, so a text that
    fills a third of the table still costs its owner one entry for each batch.
    """
    owners = owners or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    sent = stored(texts.mapInArrow(_messages(owners), SENT_DDL)).withColumn("message", F.monotonically_increasing_id())
    answers = (sent.select("owner", "message", "code").groupBy("owner")
               .applyInArrow(_answer, "message long, bitmap binary"))

    doc = F.col("doc")
    byte = F.conv(F.hex(F.substring("bitmap", (doc["at"] / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.expr("shiftright(byte, 7 - doc.at % 8) & 1") == 1
    rows = (sent.join(answers, "message").select("bitmap", F.explode("docs").alias("doc"))
            .withColumn("byte", byte)
            .select(doc["doc_id"].alias("doc_id"), F.lower(F.hex(doc["digest"])).alias("text_sha256"),
                    (doc["twice"] | bit).alias("suspect")))
    rows = stored(rows)

    # The filter keeps all suspects' texts.  The few others that pass it are compared too, and match nothing.
    suspect = likely_in(rows.where("suspect").select("doc_id"))
    same = (texts.where(suspect(F.col("doc_id"))).groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
            .where("group_size > 1")
            .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    return rows.join(same, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256")
