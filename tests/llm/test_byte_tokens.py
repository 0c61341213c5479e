"""Byte-level tokens equal those of tiktoken, and decode to the text they came from."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from caseframe.llm.byte_tokens import PIECES, Vocabulary, decode_ids, encode_texts, merge_long, merge_rows


@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=Vocabulary(ranks).rank, special_tokens={})


def test_ids_equal_tiktoken_and_decode_to_the_text(make_docs, odd_texts, ranks, reference):
    random.seed(5)
    mixed = "".join(chr(random.randrange(0x20, 0x2500)) for _ in range(9000))
    texts = [*odd_texts, mixed, "  a\n\n  b \t\n c   ", "I'll we'VE 12345 ½٣ x² 日本語テキスト", "ab" * 4000]
    rows = encode_texts(make_docs(texts), ranks).withColumn("back", decode_ids(F.col("ids"), ranks)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == reference.encode_ordinary(text), text[:80]
        assert bytes(row.back) == text.encode()


def test_repeated_rows_null_ids_and_an_empty_table(make_docs, ranks):
    docs = make_docs(["a b", "a b", None], ids=[None, None, 4])
    assert sorted((r.doc_id or 0, len(r.ids)) for r in encode_texts(docs, ranks).collect()) == [(0, 2), (0, 2), (4, 0)]
    assert encode_texts(docs.limit(0), ranks).count() == 0
    assert docs.select(decode_ids(F.lit(None).cast("array<int>"), ranks).alias("b")).where("b is not null").count() == 0


def merged_plainly(piece: bytes, rank: dict[bytes, int]) -> list[int]:
    tokens = [piece[i:i + 1] for i in range(len(piece))]
    while pairs := [(rank[a + b], i) for i, (a, b) in enumerate(zip(tokens, tokens[1:])) if a + b in rank]:
        _, at = min(pairs)
        tokens[at:at + 2] = [tokens[at] + tokens[at + 1]]
    return [rank[t] for t in tokens]


def test_matrix_and_heap_merge_like_the_plain_rule(ranks):
    """Also for a made-up vocabulary in which long tokens rank before their parts."""
    random.seed(3)
    odd = {bytes([b]): b for b in range(256)} | {
        t: 256 + i for i, t in enumerate([b"aba", b"ab", b"ba", b"aaaa", b"aa", b"abab", b"bb", b"abba"])}
    made_up = b"\n".join(base64.b64encode(t) + b" %d" % r for t, r in odd.items())
    for vocabulary, letters in ((Vocabulary(ranks), "etaoin sh"), (Vocabulary(made_up), "ab")):
        pieces = ["".join(random.choice(letters) for _ in range(random.randrange(1, 17))).encode() for _ in range(400)]
        rows = np.full((len(pieces), 16), -1, np.int64)
        for row, piece in zip(rows, pieces):
            row[:len(piece)] = [vocabulary.rank[piece[i:i + 1]] for i in range(len(piece))]
        for piece, row in zip(pieces, merge_rows(rows, vocabulary)):
            want = merged_plainly(piece, vocabulary.rank)
            assert row[row >= 0].tolist() == want == merge_long(piece, vocabulary.rank), piece


def test_decoding_needs_the_tokens_only(spark):
    """Two tokens, from which no text could be merged."""
    ranks = b"aGk= 0\nIQ== 1"
    rows = spark.createDataFrame([([0, 1, 1],), ([],), (None,)], "ids array<int>")
    got = [r.text for r in rows.select(decode_ids(F.col("ids"), ranks).alias("text")).collect()]
    assert [None if text is None else bytes(text) for text in got] == [b"hi!!", b"", None]


def test_decoding_takes_no_python_worker(spark):
    decoded = spark.range(1).select(decode_ids(F.array(F.col("id").cast("int")), b"aGk= 0").alias("text"))
    assert "Python" not in decoded._jdf.queryExecution().executedPlan().toString()
    assert bytes(decoded.first().text) == b"hi"


def test_an_unknown_id_ends_the_job(spark):
    for unknown in (1, 9):   # between known ranks, and beyond them
        with pytest.raises(Exception, match="not in the vocabulary"):
            spark.range(1).select(decode_ids(F.array(F.lit(unknown)), b"aGk= 0\nIQ== 2")).collect()
