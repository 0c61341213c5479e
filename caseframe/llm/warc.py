"""Web archives of pages, written and read as tables of bounded chunks.

A payload above ``chunk_bytes`` is stored as a record with continuation segments, as the
WARC standard provides.  Each record or segment is one row and one gzip member, so neither
writing nor reading unpacks more than a chunk of a long payload.

Spark's text writer stores the members, which puts the archives on any storage that Spark
reaches and survives failed tasks.  It ends each row with a separator: a gzip member's last byte
is the highest byte of its length, always 0 for chunks below 16 MB, so that byte is the separator.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseframe.llm.tables import sent_if_few

LEAST_DATE = "1970-01-01T00:00:00Z"
CHUNKS = ("record_id string, chunk_no long, last boolean, uri string, record_type string, refers_to string, "
          "payload_bytes long, payload_digest string, chunk binary")


def sha1_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _header(fields: dict) -> bytes:
    """WARC named fields; those without a value are left out, and line ends within values become blanks."""
    lines = [f"{k}: {' '.join(str(v).splitlines())}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


def _records(chunk_bytes: int):
    """One gzip member for each record or segment, without its last byte."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("record_id", "refers_to", "uri", "digest")]
            for record_id, refers_to, uri, digest, value in zip(*columns, batch["payload"]):
                payload = memoryview(value.as_buffer())
                http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                        f"Content-Length: {len(payload)}\r\n\r\n").encode()
                named = {"WARC-Date": LEAST_DATE, "WARC-Target-URI": uri,
                         "WARC-Payload-Digest": "sha1:" + sha1_base32(bytes.fromhex(digest)),
                         "Content-Type": "application/http; msgtype=response"}
                if refers_to is not None:
                    payload = payload[:0]
                    named |= {"WARC-Refers-To": f"<{refers_to}>",
                              "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                starts = range(0, max(1, len(payload)), chunk_bytes)
                for number, start in enumerate(starts, 1):
                    part = payload[start:start + chunk_bytes]
                    fields = {"WARC-Type": "continuation" if number > 1 else "response" if refers_to is None else "revisit",
                              "WARC-Record-ID": f"<{record_id}>" if number == 1 else f"<{_segment_id(record_id, number)}>"}
                    fields |= named if number == 1 else {"WARC-Date": LEAST_DATE, "WARC-Target-URI": uri,
                                                         "WARC-Segment-Origin-ID": f"<{record_id}>"}
                    if len(starts) > 1:
                        fields["WARC-Segment-Number"] = number
                        if number == len(starts):
                            fields["WARC-Segment-Total-Length"] = len(http) + len(payload)
                    head = http if number == 1 else b""
                    fields["Content-Length"] = len(head) + len(part)
                    member = gzip.compress(b"".join([_header(fields), head, part, b"\r\n\r\n"]), 3, mtime=0)
                    yield pa.RecordBatch.from_arrays([pa.array([member[:-1]], pa.binary())], ["member"])

    return write


def _segment_id(record_id: str, number: int) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{record_id} {number}").urn


def write_archives(records: DataFrame, path: str, chunk_bytes: int = 1 << 20) -> None:
    """Write one WARC record for each row to a new folder of archives.

    ``records`` has ``record_id`` (a URI), ``refers_to`` (the record with the same payload, or
    null), ``uri``, ``digest`` (hexadecimal SHA-1 of the payload) and ``payload`` (binary).
    A record's segments follow each other within one archive.  Spark deals the records so that archives have about
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` of shuffled data, whatever the table's size.
    """
    if not 0 < chunk_bytes <= 8 << 20:
        raise ValueError("chunk_bytes must be from 1 to 8 MiB")
    members = records.select("record_id", "refers_to", "uri", "digest", "payload").hint("rebalance").mapInArrow(
        _records(chunk_bytes), "member binary")
    members.select(F.col("member").cast("string").alias("value")).write.text(path, lineSep="\0")


def _members(content: memoryview) -> Iterator[bytes]:
    """The unpacked members of an archive, one at a time.

    They are fed in small steps, since what follows a member's end is copied.
    """
    at = 0
    while at < len(content):
        unpack, parts = zlib.decompressobj(wbits=31), []
        while not unpack.eof:
            step = content[at:at + 16384]
            if not len(step):
                raise ValueError("the archive ends within a record")
            parts.append(unpack.decompress(step))
            at += len(step)
        at -= len(unpack.unused_data)
        yield b"".join(parts)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            rows, held, state = [], 0, None
            for member in _members(memoryview(content.as_buffer())):
                head, _, block = member.partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                block = block[:int(fields["Content-Length"])]
                if fields["WARC-Type"] != "continuation":
                    http, _, block = block.partition(b"\r\n\r\n")
                    state = {"record_id": fields["WARC-Record-ID"][1:-1], "chunk_no": 0, "uri": fields.get("WARC-Target-URI"),
                             "record_type": fields["WARC-Type"], "refers_to": fields.get("WARC-Refers-To", "<>")[1:-1] or None,
                             "payload_bytes": 0}
                    digest = hashlib.sha1()
                else:
                    state["chunk_no"] += 1
                digest.update(block)
                state["payload_bytes"] += len(block)
                state["payload_digest"] = sha1_base32(digest.digest())
                if state["record_type"] == "revisit":  # the payload is with the record it refers to
                    state["payload_digest"] = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    state["payload_bytes"] = int(http.rpartition(b"Content-Length: ")[2])
                last = "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields
                rows.append(state | {"last": last, "chunk": block})
                held += len(block)
                if held > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)


CHUNK_SCHEMA = pa.schema([
    ("record_id", pa.string()), ("chunk_no", pa.int64()), ("last", pa.bool_()), ("uri", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("chunk", pa.binary())])


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunks of all records in a folder of archives.  A task holds one archive and unpacks it chunk by chunk.

    A row for each ``record_id`` and ``chunk_no`` (from 0), with the payload's part in ``chunk``.
    ``payload_bytes`` and ``payload_digest`` (SHA-1, base32) cover the payload up to and with this
    chunk, so the row marked ``last`` has those of the whole.  Revisits have one row
    with an empty chunk and the figures of the payload they stand for.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(_chunks, CHUNKS)


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 0, chunk_bytes: int = 1 << 20) -> DataFrame:
    """Write pages to web archives under ``path``, each payload once, and return the archives' chunks.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  The payload is the
    html in UTF-8, and null is empty.  Of pages with equal payloads of at least ``least_bytes``,
    the one with the largest ``page_id`` is stored whole and the others refer to it.
    ``record_id`` and ``refers_to`` are ``urn:page:<page_id>``.  An empty table gives no rows.  Rows that
    repeat the largest id are all stored whole.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", F.col("url").alias("uri"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    same = sent_if_few(rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                       .agg(F.max("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("null")))
    refers = (F.octet_length("payload") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull()
    records = rows.join(same, "digest", "left").select(
        name.alias("record_id"), F.when(refers, F.concat(F.lit("urn:page:"), F.col("first"))).alias("refers_to"),
        "uri", "digest", "payload")
    write_archives(records, path, chunk_bytes)
    return read_chunks(pages.sparkSession, path)
