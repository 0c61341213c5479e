"""How much the sources of each language differ in their words.

Arrow functions split texts into words and count them by group, a few texts at a time.  Spark merges
the counts and deals each language's words to shards.  A shard is a matrix of its words by all
sources, and adds up how far every two sources are apart there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseframe.llm.tables import stored

#: What lies between words: all ASCII characters but letters.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of text that are split at a time.
SPLIT = 16 << 20
#: Counts that a task merges before it passes them on.
MERGED = 1 << 21
#: Places of a shard's matrix, about.
PLACES = 1 << 16
COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()),
                    ("docs", pa.int64())])
APART = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()),
                   ("value", pa.int64())])


def count_terms(texts: pa.RecordBatch) -> pa.Table:
    """For each group of a few texts and each of its words: how often it occurs, and in how many texts."""
    words = pc.split_pattern_regex(pc.ascii_lower(texts["text"]), BETWEEN)
    coded = pc.list_flatten(words).dictionary_encode()
    lang, source = texts["lang"].dictionary_encode(), texts["source"].dictionary_encode()
    group = pc.add(pc.multiply(lang.indices.cast(pa.int64()), len(source.dictionary)), source.indices.cast(pa.int64()))

    def counted(high: pa.Array, low: pa.Array, **columns: pa.Array) -> pa.Table:
        key = pc.bit_wise_or(pc.shift_left(high, 32), low)
        return pa.table({"key": key, **columns}).group_by("key", use_threads=False)

    by_text = counted(pc.list_parent_indices(words).cast(pa.int64()), coded.indices.cast(pa.int64())).aggregate(
        [([], "count_all")]).combine_chunks()
    key, times = by_text["key"], by_text["count_all"]
    merged = counted(group.take(pc.shift_right(key, 32)), pc.bit_wise_and(key, (1 << 32) - 1), n=times).aggregate(
        [("n", "sum"), ("n", "count")])
    group, term = pc.shift_right(merged["key"], 32), coded.dictionary.take(pc.bit_wise_and(merged["key"], (1 << 32) - 1))
    of_lang = pc.divide(group, max(1, len(source.dictionary)))
    of_source = pc.subtract(group, pc.multiply(of_lang, len(source.dictionary)))
    return pa.table([lang.dictionary.take(of_lang), source.dictionary.take(of_source), term, merged["n_sum"],
                     merged["n_count"]], schema=COUNTS).filter(pc.not_equal(term, ""))


def _merged(counts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    names = ["lang", "source", "term"]
    sums = pa.concat_tables(counts).group_by(names, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    yield from sums.select([*names, "n_sum", "docs_sum"]).rename_columns(COUNTS.names).to_batches(1 << 16)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy().astype(np.int64))
        cuts = [0, *(np.flatnonzero(np.diff(sizes // SPLIT)) + 1).tolist(), batch.num_rows]
        for first, last in zip(cuts, cuts[1:]):
            if first < last:
                held.append(count_terms(batch.slice(first, last - first)))
            if sum(map(len, held)) > MERGED:
                yield from _merged(held)
                held = []
    if held:
        yield from _merged(held)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """One more than the whole part of 10**9 times ``counts / totals``, without leaving 64 bits."""
    out, rest = 0, counts
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // totals, rest % totals
    return out + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_shard(shard: pa.Table, top: int) -> pa.Table:
    """A shard's part of each pair's distance, and each source's ``top`` words that it has more of than its language.

    Rows without a term hold the sources' totals; the others hold the counts of the shard's words.
    """
    is_total = pc.is_null(shard["term"])
    totals, held = shard.filter(is_total).combine_chunks(), shard.filter(pc.invert(is_total)).combine_chunks()
    sources = totals["source"].combine_chunks()
    kept = totals["kept"][0].as_py()
    total = totals["n"].to_numpy() + 2 * kept
    terms = held["term"].combine_chunks().dictionary_encode()
    row, column = terms.indices.to_numpy(), pc.index_in(held["source"], value_set=sources).to_numpy()
    matrix = np.empty((len(terms.dictionary), len(sources)), np.int64)
    if len(row):
        matrix[:] = shares(np.int64(2), total)
        matrix[row, column] = shares(held["n"].to_numpy() + 2, total[column])

    part = pa.array(["pair"] * len(sources))
    lang = pa.array([shard["lang"][0].as_py()] * len(sources))
    out = []
    for number in range(len(sources)):
        value = distance(matrix, matrix[:, number:number + 1]).sum(axis=0)
        same = pa.array([sources[number].as_py()] * len(sources))
        out.append(pa.table([lang, same, part, sources, pa.array(value)], schema=APART).filter(
            pa.array(np.arange(len(sources)) != number)))

    own = matrix[row, column]
    common = shares(held["lang_n"].to_numpy() + 2, totals["lang_total"][0].as_py() + 2 * kept)
    more = np.flatnonzero(own > common)
    telling = pa.table([held["lang"].take(more), held["source"].take(more), pa.array(["term"] * len(more), pa.string()),
                        held["term"].take(more), pa.array(distance(own, common)[more])], schema=APART).sort_by(
        [("source", "ascending"), ("value", "descending"), ("item", "ascending")])
    source = telling["source"].combine_chunks().dictionary_encode().indices.to_numpy()
    place = np.arange(len(source)) - np.searchsorted(source, source)
    return pa.concat_tables([*out, telling.filter(pa.array(place < top))])


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the words that set each source apart.

    ``docs`` needs ``text``, ``lang`` and ``source``; other columns are ignored, and null counts as ''.  A language's
    words are those in at least ``min_docs`` of its documents.  A word's share in a group is counted in billionths, with
    two more occurrences of every word.  The distance of two shares p and q is the whole part of (p-q)²/(p+q).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part 'pair' has each other source of the
    language and the sum of distances over all words, 0 if there are none.  Part 'term' has the ``top`` words that the
    source has more of than its language, with their distances.  Ranks go by value, then item.  Repeated rows count each
    time.  A language with one source has no pairs.  An empty table gives none.
    """
    cleaned = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    # Dealt by language and word once, so that sums over a word's sources need no further shuffle.
    counts = (cleaned.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
              .repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    word = Window.partitionBy("lang", "term")
    held = stored(counts.select(
        "lang", "source", "term", "n", F.sum("n").over(word).alias("lang_n"), F.sum("docs").over(word).alias("docs"),
        (F.row_number().over(word.orderBy("source")) == 1).alias("first")).where(F.col("docs") >= min_docs))

    known = held.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count_if("first").alias("first"))
    lang = Window.partitionBy("lang")
    totals = stored(cleaned.select("lang", "source").distinct().join(known, ["lang", "source"], "left").fillna(0).select(
        "lang", "source", "n", F.sum("n").over(lang).alias("lang_total"), F.sum("first").over(lang).alias("kept"),
        F.count("*").over(lang).alias("sources")))
    shards = 1 + (totals.agg(F.max(F.col("kept") * F.col("sources"))).first()[0] or 0) // PLACES
    of_words = held.select("lang", F.expr(f"pmod(xxhash64(term), {shards})").alias("shard"), "source", "term", "n", "lang_n")
    of_sources = totals.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1))).alias("shard"), "source",
                               "n", "lang_total", "kept")
    shards = of_words.unionByName(of_sources, allowMissingColumns=True)
    apart = stored(shards.groupBy("lang", "shard").applyInArrow(
        lambda shard: compare_shard(shard, top), "lang string, source string, part string, item string, value long"))

    rank = F.expr("row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)")
    pairs = apart.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    terms = apart.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top)
    return pairs.withColumn("rank", rank).union(terms)
