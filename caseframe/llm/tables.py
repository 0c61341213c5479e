"""Helpers shared by the text operators: cut lineage on shared storage, and connected components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseframe.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Compute a frame once and keep it in the shared checkpoint folder, so that a lost executor loses nothing."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def numbered(df: DataFrame, name: str = "_row") -> DataFrame:
    """The frame with a number for each row, which stays the same whenever the frame is read.

    Rows of files are numbered by their file and their place in it.  Other frames are stored first.
    """
    try:
        placed = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    except AnalysisException:  # not read from files
        return stored(df).withColumn(name, F.monotonically_increasing_id())
    files = placed.select("_file").distinct().toPandas()["_file"].sort_values().tolist()
    numbers = df.sparkSession.createDataFrame([(number, file) for number, file in enumerate(files)], "_number long, _file string")
    # As many rows as the table has files, whose names are on the driver anyway.
    return placed.join(F.broadcast(numbers), "_file").withColumn(
        name, F.shiftleft("_number", 40) + F.col("_place")).drop("_number", "_file", "_place")


def likely_in(ids: DataFrame, bits: int = 1 << 26) -> Callable[[Column], Column]:
    """A test of whether a long number is likely in the first column of ``ids``: never false for those that are.

    It is a Bloom filter of fixed size, so it can be sent to all tasks however many ids there are.  The more there are, the
    more often it holds for others.
    """
    def places(number: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(number, F.lit(seed)), F.lit(bits)) for seed in (1, 2)]

    at = F.explode(F.array(*places(ids[ids.columns[0]])))
    words = ids.select(at.alias("at")).groupBy(F.shiftright("at", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(at & 63))")).alias("set")).toArrow()
    filled = np.zeros(bits >> 6, np.int64)
    filled[words["word"].to_numpy()] = words["set"].to_numpy()

    @F.arrow_udf("boolean")
    def test(first: pa.Array, second: pa.Array) -> pa.Array:
        found = [filled[at >> 6] >> (at & 63) & 1 for at in (first.to_numpy(), second.to_numpy())]
        return pa.array((found[0] & found[1]).astype(bool))

    return lambda number: test(*places(number))


#: Rows of two or three columns that may be sent to all tasks: some 50 MB.
FEW_ROWS = 1 << 20


def sent_if_few(df: DataFrame, rows: int = FEW_ROWS) -> DataFrame:
    """The stored frame, to be sent to all tasks in a join if it has few rows; otherwise Spark shuffles both sides."""
    df = stored(df)
    return F.broadcast(df) if df.count() <= rows else df


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it reaches.

    ``links`` has two long columns, ``a`` and ``b``; repeated links, both
    directions and links from a node to itself are allowed.  Returns ``node`` and
    ``component``, one row for each node with a link to another.

    Each pass joins every node's larger neighbours to its smallest one, then its
    smaller neighbours likewise.  This flattens long chains in a logarithmic number of
    passes, and no pass makes more links than there were.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                   .distinct())
    state = _signature(edges)
    while True:
        both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(edges.select("lo", "hi"))
        nearest = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (both.join(nearest, "node").where("other > node")
                  .select(F.col("other").alias("hi"), F.least("node", "least").alias("lo")).distinct())
        lowest = larger.groupBy("hi").agg(F.min("lo").alias("least"))
        smaller = (larger.join(lowest, "hi").where("lo <> least")
                   .select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
        edges = stored(smaller.union(lowest.select("hi", "least")).distinct())
        before, state = state, _signature(edges)
        if state == before:
            break
    return (edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .union(edges.select("lo", "lo").distinct()))


def _signature(edges: DataFrame) -> tuple:
    """Tells two sets of links apart: their number and the sum of their hashes."""
    hashed = F.xxhash64("hi", "lo").cast("decimal(20)")
    return tuple(edges.agg(F.count("*"), F.sum(hashed)).first())
