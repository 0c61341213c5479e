"""Mix sources to target weights in blocks of a fixed number of words.

Each source's documents form one stream, cut into blocks.  Small sources have shorter blocks, so that they meet their
targets too.  A multinomial draw spreads a
source's share of the mix over the output shards; a pseudorandom permutation of the block
numbers says which block each place gets.  Blocks and places are joined by number.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseframe.llm.tables import numbered, stored
from caseframe.operators.scan import prefix_scan

#: A source is cut into no fewer blocks, if it has as many words.
SMALLEST_PARTS = 128
#: Documents whose running word count one task sums.
CHUNK_DOCS = 1 << 14


class Mix(NamedTuple):
    """``documents``: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``.  ``pieces``: what is
    taken, as ``shard``, ``slot``, ``row``, ``doc_id``, ``start`` and ``words``; a slot is one place in the mix."""

    documents: DataFrame
    pieces: DataFrame


def count_words(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(t.as_buffer().to_pybytes().split()) for t in texts], pa.int64())

    return count(F.coalesce(text, F.lit("")).cast("binary"))


def targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Deal ``share`` of all words by weight; none gets over ``most`` times its size, the rest is dealt again."""
    limits = most * np.array(sizes, float)
    weights = np.array(weights, float)
    out, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        out[open_] = weights[open_] * (share * sum(sizes) - out[~open_].sum()) / weights[open_].sum()
        above = open_ & (out > limits)
        if not above.any():
            break
        out[above], open_ = limits[above], open_ & ~above
    return out.tolist()


def permute(index: np.ndarray, size: int, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1 for each key, by a Feistel network; numbers outside go round again."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = np.uint64((1 << half) - 1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            mixed = (right + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15) ^ key[todo]
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ mixed >> np.uint64(32) & mask
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _spread(shards: int, seed: int):
    """One multinomial draw for each source: how many of its slots each shard gets."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.random.default_rng([seed, row["source_no"]]).multinomial(row["slots"], [1 / shards] * shards)
                same = [pa.array(np.full(shards, row[c])) for c in ("source_no", "blocks")]
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(np.arange(shards)), pa.array(np.cumsum(counts) - counts), pa.array(counts)],
                    ["source_no", "blocks", "shard", "first", "count"])

    return draw


def _slots(seed: int):
    """Each slot's block: round by round, the source's blocks in a new order."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                slot = np.arange(row["first"], row["first"] + row["count"])
                turns, index = np.divmod(slot, row["blocks"])
                keys = np.array([xxhash.xxh64_intdigest(f"{row['source_no']} {t}", seed)
                                 for t in range(int(turns.max(initial=0)) + 1)], np.uint64)
                block = permute(index, row["blocks"], keys[turns])
                same = [pa.array(np.full(len(slot), row[c])) for c in ("source_no", "shard")]
                yield pa.RecordBatch.from_arrays([*same, pa.array(slot), pa.array(block)],
                                                 ["source_no", "shard", "slot", "block"])

    return place


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
                block_words: int = 256, shard_blocks: int = 1 << 16, seed: int = 7,
                row: str | None = None) -> Mix:
    """Choose what each source gives to a mix of ``share`` times all words.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored.  Sources in
    the order of their names, null last, have the weights in turn.  One row for each source
    reaches the driver, as each has its own weight.  No word is taken more than ``most`` times.
    Documents without words (null or empty text) give nothing, and an empty table gives an
    empty mix.  Repeated rows are mixed one by one.  The result depends on the rows and the
    seed only, not on how the table is partitioned.  ``row`` names a column that numbers the
    rows, by which the pieces can be joined to them; without it they are numbered here.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.xxhash64("doc_id").alias("place"),
                        F.xxhash64("text").alias("content"), *([F.col(row).alias("row")] if row else []))
    rows = stored(sized) if row else stored(sized).withColumn("row", F.monotonically_increasing_id())
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in totals]
    goals = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, most)

    plan = []
    for number, (total, goal) in enumerate(zip(totals, goals)):
        size = total["size"]
        step = min(block_words, max(1, size // SMALLEST_PARTS))
        blocks = -(-size // step)
        turns = int(goal // size) if size else 0
        slots = min(most * blocks, turns * blocks + round((goal - turns * size) / step))
        plan.append((number, total.source, size, goal, step, blocks, slots))
    sources = spark.createDataFrame(plan, "source_no long, source string, source_size long, target double, "
                                          "step long, blocks long, slots long")

    bits = max(0, (sum(r["docs"] for r in totals) // CHUNK_DOCS).bit_length())
    known = rows.join(sources, rows["source"].eqNullSafe(sources["source"])).select(
        "row", "doc_id", "place", "content", "size", "source_no", "source_size", "target", "step")
    placed = prefix_scan(known.where("size > 0").select("row", "doc_id", "place", "content", "size", "source_no", "step"),
                         ["source_no"], [F.col("place"), F.col("doc_id"), F.col("size"), F.col("content")],
                         [F.shiftright("place", 64 - bits) if bits else F.lit(0)],
                         sums={"before": F.col("size")}, inclusive=False)
    end, begin = F.col("before") + F.col("size"), F.col("block") * F.col("step")
    blocks = (placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("before") / F.col("step")),
                                                              F.floor((end - 1) / F.col("step")))))
              .select("row", "doc_id", "source_no", "block",
                      (F.greatest(begin, F.col("before")) - F.col("before")).alias("start"),
                      (F.least(begin + F.col("step"), end) - F.greatest(begin, F.col("before"))).alias("words")))

    shards = max(1, -(-sum(p[-1] for p in plan) // shard_blocks))
    slots = (sources.where("slots > 0").select("source_no", "blocks", "slots")
             .mapInArrow(_spread(shards, seed), "source_no long, blocks long, shard long, first long, count long")
             .repartition("source_no", "shard")
             .mapInArrow(_slots(seed), "source_no long, shard long, slot long, block long"))
    pieces = stored(slots.join(blocks, ["source_no", "block"])
                    .select("shard", "source_no", "slot", "row", "doc_id", "start", "words"))
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    documents = known.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    return Mix(documents, pieces)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents as the mix takes them, with the columns of ``docs``.

    A text is cut down to the words taken, and words taken again follow once more.  Documents of
    which nothing is taken are left out.  ``n_chars``, if there, is counted anew.  Rows that share
    a ``doc_id``, or have none, each get what is taken of themselves.
    """
    rows = numbered(docs)
    pieces = mix_sources(rows, row="_row", **options).pieces.withColumnRenamed("row", "_row")
    spans = (pieces.groupBy("_row", "start", "words").agg(F.count("*").alias("times"))
             .groupBy("_row").agg(F.collect_list(F.struct("start", "words", "times")).alias("_spans")))
    mixed = rows.join(spans, "_row").withColumn("text", taken_text(F.col("text"), F.col("_spans"))).drop("_row", "_spans")
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else mixed


def taken_text(text: Column, spans: Column) -> Column:
    """The words of the spans, in order, with the white space between them; once for each time they are taken."""

    @F.arrow_udf("string")
    def take(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        return pa.array([_take(t.as_py() or "", s.as_py()) for t, s in zip(texts, all_spans)], pa.string())

    return take(text, spans)


def _take(text: str, spans: list[dict]) -> str:
    white = np.isin(np.frombuffer(text.encode("utf-32-le"), np.uint32), [32, 9, 10, 11, 12, 13])
    edges = np.diff(white, prepend=True, append=True).nonzero()[0]
    starts, ends = edges[::2], edges[1::2]
    out = []
    for turn in range(1, max(s["times"] for s in spans) + 1):
        runs: list[list[int]] = []
        for start, words in sorted((s["start"], s["words"]) for s in spans if s["times"] >= turn):
            if runs and runs[-1][1] == start:
                runs[-1][1] += words
            else:
                runs.append([start, start + words])
        out += [text[starts[a]:ends[b - 1]] for a, b in runs]
    return "\n".join(out)
