"""Quality rules: counts over whole texts, and lines that too many documents of a host repeat."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseframe.llm.tables import stored

SYMBOLS = b"#*$%&|<>"
#: White space between words, and the bytes within a UTF-8 character after its first.
NOT_CHARACTERS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
MIN_WORDS = 20
#: A document with fewer words beside its host's frequent lines is depleted.
MIN_WORDS_LEFT = 10
WINDOW = 8
#: Words at either end of a line by which a changed copy of it is known.
EDGE = 4
#: Adjacent words by which documents are compared: distinct documents seldom share them, near copies share most.
RUN = 3
#: Odd multipliers that join the hashes of 1, 2 and 4 words to those of twice as many.
JOIN = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)]


def line_hash(line: bytes) -> int:
    """Hash of a line with A-Z in lower case and single blanks, as a signed number."""
    return xxhash.xxh64_intdigest(b" ".join(line.lower().split())) - (1 << 63)


def repeated_words(hashes: np.ndarray) -> int:
    """Words within 8-word windows that occur twice or more."""
    for number, factor in enumerate(JOIN):
        step = 1 << number
        if len(hashes) <= step:
            return 0
        hashes = hashes[:-step] * factor + hashes[step:]
    ordered = np.sort(hashes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(hashes, twice))
    return int(np.minimum(np.diff(starts, append=starts[-1] + WINDOW), WINDOW).sum())


def line_edges(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each line's first and last words, ``EDGE`` of them or the whole line."""
    begin, end = hashes[starts], hashes[ends - 1]
    for i in range(1, EDGE):
        longer = starts + i < ends
        begin = np.where(longer, begin * JOIN[0] + hashes[np.minimum(starts + i, ends - 1)], begin)
        end = np.where(longer, end * JOIN[1] + hashes[np.maximum(ends - 1 - i, starts)], end)
    return begin.view(np.int64), (~end).view(np.int64)


def measure(text: bytes) -> dict:
    """The counts of one text, its distinct lines, and for each line its edges and the least hash of three words in it."""
    words = text.split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    sizes = [len(line.split()) for line in lines]
    kinds: dict[int, list[int]] = {}
    if lines:
        ends = np.cumsum(sizes)
        starts = ends - sizes
        begins, stops = line_edges(hashes, starts, ends)
        runs = np.full(len(hashes), ~np.uint64(0))
        pairs = hashes[:-1] * JOIN[0] + hashes[1:]
        runs[:max(0, len(hashes) - RUN + 1)] = (pairs[:-1] * JOIN[1] + hashes[2:]) >> np.uint64(2)
        for back in range(1, RUN):  # no run spans two lines
            runs[np.maximum(ends - back, starts)] = ~np.uint64(0)
        # A shorter line counts whole, and only where a text has no longer one: many texts share short lines.
        short = ends - starts < RUN
        runs[starts[short]] = begins[short].view(np.uint64) >> np.uint64(2) | np.uint64(1 << 62)
        least = (np.minimum.reduceat(runs, starts) & np.uint64((1 << 63) - 1)).tolist()
        for line, size, low, begin, end in zip(lines, sizes, least, begins.tolist(), stops.tolist()):
            kind = kinds.setdefault(line_hash(line), [0, low, begin, end])
            kind[0], kind[1] = kind[0] + size, min(kind[1], low)
    return {
        "n_words": len(words), "word_chars": len(text.translate(None, NOT_CHARACTERS)),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": repeated_words(hashes),
        "sketch": min((low for _, low, _, _ in kinds.values()), default=0),
        "lines": [dict(zip(LINE, (line, *kind))) for line, kind in kinds.items()]}


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LINE = ["line", "words", "least", "begin", "end"]
MEASURED = pa.schema([("doc_id", pa.int64()), ("host", pa.int64()), *[(c, pa.int64()) for c in COUNTS],
                      ("sketch", pa.int64()), ("lines", pa.list_(pa.struct([(c, pa.int64()) for c in LINE])))])


def _measure_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):  # the rows' lines take much more memory than their texts
            part = batch.slice(at, 500)
            rows = [{"doc_id": doc_id, "host": host} | measure(text.as_buffer().to_pybytes()) for doc_id, host, text
                    in zip(part["doc_id"].to_pylist(), part["host"].to_pylist(), part["text"])]
            yield pa.RecordBatch.from_pylist(rows, MEASURED)


def quality_rules(docs: DataFrame, max_share: float = 0.05, min_docs: int = 10) -> DataFrame:
    """Judge each document by its own counts and by what is left without its host's frequent lines.

    ``docs`` needs ``doc_id``, ``text`` and ``source`` (the host); other columns are
    ignored.  A line is removed if more than ``max_share`` of its host's distinct documents
    contain it, and at least ``min_docs``.  Documents are compared by their own lines: those whose
    first and last words few other documents of the host have at a line's ends.  They count as
    distinct if they differ there in the least hash of three adjacent words; documents without own
    lines are compared whole.  So a template of many lines doesn't hide how many documents it
    holds, and a text that was copied often, even with changes, doesn't make its own lines boilerplate.

    Returns one row for each input row: ``doc_id``; ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words in repeated 8-word windows);
    ``base_failed`` (under 20 words, or over 30 % of them repeated); ``kept`` (not failed, and
    10 words or more left); ``words_left`` and ``dropped_lines`` (hashes of the removed lines).
    Null text counts as empty and fails.  Rows with a null source form a host of their own.
    Repeated rows and null ids are judged row by row.
    """
    texts = docs.select("doc_id", F.xxhash64(F.col("source").isNull(), "source").alias("host"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    ddl = (f"doc_id long, host long, {', '.join(c + ' long' for c in COUNTS)}, sketch long, "
           f"lines array<struct<{', '.join(c + ': long' for c in LINE)}>>")
    measured = stored(texts.mapInArrow(_measure_all, ddl)).withColumn("row", F.monotonically_increasing_id())
    lines = measured.select("row", "host", F.inline("lines"))

    def often(counted: DataFrame, of: DataFrame) -> DataFrame:
        return (counted.where(F.col("n_docs") >= min_docs).join(of, "host")
                .where(F.col("n_docs") > max_share * F.col("host_docs")).drop("n_docs", "host_docs"))

    edges = stored(often(
        lines.select("row", "host", F.explode(F.array("begin", "end")).alias("edge"))
        .groupBy("host", "edge").agg(F.count_distinct("row").alias("n_docs")),
        measured.groupBy("host").agg(F.count_distinct("sketch").alias("host_docs"))))
    begins, ends = (edges.withColumnRenamed("edge", c) for c in ("begin", "end"))
    own = (lines.join(begins, ["host", "begin"], "left_anti").join(ends, ["host", "end"], "left_anti")
           .groupBy("row").agg(F.min("least").alias("own")))
    compared = stored(measured.select("row", "host", "sketch").join(own, "row", "left")
                      .select("row", "host", F.coalesce("own", "sketch").alias("rest")))

    shared = lines.join(begins, ["host", "begin"], "left_semi").select("row", "host", "line", "words")
    frequent = often(
        shared.join(compared.drop("host"), "row").groupBy("host", "line").agg(F.count_distinct("rest").alias("n_docs")),
        compared.groupBy("host").agg(F.count_distinct("rest").alias("host_docs")))
    removed = (shared.join(frequent, ["host", "line"], "left_semi")
               .groupBy("row").agg(F.sum("words").alias("removed"), F.collect_list("line").alias("dropped_lines")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return measured.join(removed, "row", "left").select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (left >= MIN_WORDS_LEFT)).alias("kept"),
        left.alias("words_left"), F.coalesce("dropped_lines", F.array().cast("array<long>")).alias("dropped_lines"))


def without_lines(text: Column, dropped: Column) -> Column:
    """The text without the lines whose hashes (see :func:`line_hash`) are listed."""

    @F.arrow_udf("string")
    def strip(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        out = []
        for value, drop in zip(texts.to_pylist(), hashes.to_pylist()):
            if value and drop:
                drop = set(drop)
                value = "\n".join(x for x in value.split("\n") if not x.strip() or line_hash(x.encode()) not in drop)
            out.append(value)
        return pa.array(out, pa.string())

    changed = F.size(dropped) > 0
    return F.when(changed, strip(F.when(changed, text), dropped)).otherwise(text)  # other texts needn't go to Python
