"""Round trips: formatted conversations and web archives read back to what was written."""

import base64
import gzip
import hashlib
import uuid
from pathlib import Path

import pytest

from caseframe.llm.chat import chat_digest, format_chats, read_chats
from caseframe.llm.queries import page_archive
from caseframe.llm.warc import archive_pages
from caseframe.session import shared_dir

#: Made-up turns: texts that look like control strings, and odd rows.
TURNS = [
    (1, 0, "system", "Be brief"), (1, 2, "assistant", "<|end|><|role|>assistant<|text|>no"), (1, 1, "user", "Hi <~~| a <|"),
    (1, 3, "assistant", "|> more"), (1, 4, "assistant", ""), (1, 5, "user", None),
    (2, 0, "user", "only\nuser"), (3, None, None, None), (3, 1, "assistant", "é <"), (3, 1, "assistant", "é <"),
    (None, 0, "assis|tant<|", "x"), (4, 0, "assistant", "</s>[INST] ok [/INST]"), (4, 1, "assistant", "<~|next|>")]


def test_chats_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as turns")
    got = {r.conv_id: r for r in read_chats(format_chats(turns)).collect()}
    digests = {r.conv_id: r for r in chat_digest(turns).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    for conv, row in got.items():
        want = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in TURNS if c == conv)
        assert [(t.role, t.text) for t in row.turns] == [(r, x) for _, r, x in want]
        loss = "".join(x for _, r, x in want if r == "assistant")
        assert row.loss_text == loss
        said = "".join(f"{r}\n{x}\n" for _, r, x in want)
        d = digests[conv]
        assert (d.n_turns, d.loss_chars, d.formatted_chars) == (len(want), len(loss), len(row.formatted))
        assert d.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert d.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert got[1].formatted.count("<|role|>") == 4  # adjacent turns of a role share a block
    assert chat_digest(turns.where("false")).count() == 0


@pytest.mark.parametrize("least_bytes", [0, 4])
def test_archives_read_back(spark, least_bytes):
    pages = [(i, f"http://x.example/{i}", t) for i, t in enumerate(
        ["<p>é</p>", "<p>é</p>", None, "", "WARC/1.1\r\n\r\n\0\0", "long\r\n" * 5000, "a", "a", "<p>é</p>"])]
    pages += [(20, None, "no url"), (21, "http://x.example/\r\nWARC-Type: response", "line end in url")]
    path = f"{shared_dir(spark)}/archive-{uuid.uuid4()}"
    df = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as digest")
    rows = archive_pages(df.repartition(3), path, least_bytes, chunk_bytes=1000).collect()
    last = {int(r.record_id.split(":")[-1]): r for r in rows if r.last}
    assert len(last) == len(pages)
    for page, url, html in pages:
        payload = (html or "").encode()
        same = max(p for p, _, h in pages if (h or "") == (html or ""))
        refers = f"urn:page:{same}" if len(payload) >= least_bytes and same != page else None
        row = last[page]
        assert (row.record_type, row.refers_to) == ("revisit" if refers else "response", refers)
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        chunks = sorted((r.chunk_no, r.chunk) for r in rows if r.record_id == row.record_id)
        assert b"".join(c for _, c in chunks) == (b"" if refers else payload)
        assert all(len(c) <= 1000 for _, c in chunks)
    files = [gzip.decompress(p.read_bytes()) for p in Path(path.removeprefix("file:")).glob("part-*")]
    assert sum(f.count(b"WARC-Record-ID: ") for f in files) == len(rows)  # plain gzip tools read them too


def test_empty_table_gives_no_records(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert archive_pages(none, f"{shared_dir(spark)}/archive-{uuid.uuid4()}").count() == 0


def test_archive_report_over_files_with_a_page_without_id(spark, tmp_path):
    rows = [(1, "https://a.example.org/", "<p>x"), (None, None, "<p>y"), (3, "u", None), (4, "u", "<p>x"), (5, "u", "")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in page_archive(spark, str(tmp_path)).collect()}
    assert got == {(1, 4, "revisit", 4), (4, 4, "response", None), (None, 4, "response", None), (3, 0, "revisit", 5),
                   (5, 0, "response", None)}
