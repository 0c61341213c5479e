"""Near-duplicate documents by SimHash, through an index of fingerprint bytes and their positions.

Two fingerprints that differ in at most ``max_bits`` of 64 bits have at least
``8 - max_bits`` equal bytes.  A single byte is shared by one document in 256, so
posting lists of single bytes would pair nearly everything.  The index therefore posts
small sets of positional bytes, chosen so that every pair with enough equal bytes meets
in at least one list.  Pairs that meet are tallied by equal bytes, those below the
guaranteed minimum go, and the bit distance of the rest is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseframe.llm.fingerprint import simhash_column
from caseframe.llm.tables import connected_components, stored

BYTES = 8


def position_sets(matches: int) -> list[tuple[int, ...]]:
    """Sets of byte positions, one of which lies within any ``matches`` equal bytes.

    With four or more guaranteed matches, triples suffice.  The positions are dealt to
    three classes in a ring; triples within one class, and those with two positions in a
    class and one in the next, hit every set of four.  With fewer matches, all sets of
    that size are needed.
    """
    if matches < 4:
        return list(combinations(range(BYTES), matches))

    def covers(triple: tuple[int, ...]) -> bool:
        a, b, c = sorted(p % 3 for p in triple)
        return a == c or (a, b, c) in ((0, 0, 1), (1, 1, 2), (0, 2, 2))

    return [t for t in combinations(range(BYTES), 3) if covers(t)]


def linked(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``max_bits`` among rows of equal key; ``keys`` is sorted.

    Pairs that are already connected are skipped, so a dense group of near copies gives
    one link for each member, not one for each pair.
    """
    root = np.arange(len(keys))
    first = np.arange(len(keys) - 1) if len(keys) else root
    step = 1
    while len(first := first[first + step < len(keys)]):
        first = first[keys[first] == keys[first + step]]
        left = first[root[first] != root[first + step]]
        differing = prints[left] ^ prints[left + step]
        tally = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
        enough = tally >= BYTES - max_bits
        left = left[enough][np.bitwise_count(differing[enough]) <= max_bits]
        while len(left := left[root[left] != root[left + step]]):
            a, b = root[left], root[left + step]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
        step += 1
    joined = np.flatnonzero(root != np.arange(len(root)))
    return prints[joined], prints[root[joined]]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``print``) within ``max_bits``."""
    if not 0 <= max_bits < BYTES:
        raise ValueError(f"max_bits must be from 0 to {BYTES - 1}")
    sets = position_sets(BYTES - max_bits)
    byte = [F.shiftrightunsigned("print", 8 * p).bitwiseAND(255) for p in range(BYTES)]
    postings = []
    for number, positions in enumerate(sets):
        key = F.lit(number).cast("long")
        for p in positions:
            key = F.shiftleft(key, 8).bitwiseOR(byte[p])
        postings.append(key)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            values = np.concatenate([values, batch["print"].to_numpy()])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last list may go on
            yield links(keys[:whole], values[:whole])
            keys, values = keys[whole:], values[whole:]
        yield links(keys, values)

    def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        a, b = linked(keys, values.view(np.uint64), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (prints.select("print", F.explode(F.array(*postings)).alias("key"))
            .repartition("key").sortWithinPartitions("key").mapInArrow(pairs, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    for each input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of the group.  A null or empty text has
    fingerprint zero and is linked like any other.  A row with a null ``doc_id`` is
    grouped too, but names a group only if no other member has an id.  An empty table
    gives an empty result.
    """
    rows = stored(docs.select("doc_id", simhash_column(F.col("text"), shingle_words).alias("print")))
    nodes = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(fingerprint_links(nodes, max_bits)).withColumnRenamed("node", "print")
    grouped = nodes.join(labels, "print", "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    groups = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = grouped.join(groups, "component").select("print", "component_id")
    return rows.join(members, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
