"""Value distribution of every column of a table, from two scans.

The first scan sketches each column: every task keeps values at even distances in the sorted order,
with the rows they stand for, and the tasks' sketches are merged a few dozen at a time.  They name the
endpoints.  The second scan counts the rows at and between them, so the figures are exact.

Whole numbers, decimals and timestamps are handled as long numbers, text by its UTF-8 bytes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, TimestampNTZType

from caseframe.functions.columns import micros_since_epoch

#: Parts that a sketch cuts a column into.  Each time rows are thinned out, a value's place moves by less than one part.
SKETCH = 10_000
#: Parts of equal size that the endpoints cut a column into; with its least value there is one endpoint more.
STEPS = 160
#: Sketches merged in one task.
MERGED = 64
POINTS = "column int, part long, number long, text string, n long"


def _coded(name: str, kind: DataType) -> Column:
    """The column as text or as a long number of the same order."""
    if isinstance(kind, StringType):
        return F.col(name)
    if isinstance(kind, TimestampNTZType):
        return micros_since_epoch(name)
    if isinstance(kind, DecimalType):
        return (F.col(name) * 10 ** kind.scale).cast("long")
    return F.col(name).cast("long")


def _shown(value: int | str, kind: DataType) -> str:
    if isinstance(kind, TimestampNTZType):
        return (datetime(1970, 1, 1) + timedelta(microseconds=value)).strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(Decimal(value).scaleb(-kind.scale)) if isinstance(kind, DecimalType) else str(value)


def distinct_values(column: pa.Array) -> tuple[list, np.ndarray]:
    """Distinct values in no order, without null, and their counts."""
    counted = pc.value_counts(column.drop_null())
    return counted.field("values").to_pylist(), counted.field("counts").to_numpy()


def thin(sketches: list[tuple[list, np.ndarray]], steps: int) -> tuple[list, np.ndarray]:
    """Merge sketches, each of values and weights: keep the least value and those that reach a next part.

    A dropped value's weight goes to the next one kept.  A value of more than one part always stays, and
    less than one part lies between two neighbours.
    """
    sums: dict = {}
    for values, weights in sketches:
        for value, weight in zip(values, weights.tolist()):
            sums[value] = sums.get(value, 0) + weight
    ordered = sorted(sums)
    upto = np.cumsum([sums[value] for value in ordered])
    kept = np.flatnonzero(np.diff(upto * steps // upto[-1], prepend=-1))
    return [ordered[i] for i in kept.tolist()], np.diff(upto[kept], prepend=0)


def _rows(column: int, part: int, values: list, weights: np.ndarray) -> pa.RecordBatch:
    text = bool(values) and isinstance(values[0], str)
    return pa.RecordBatch.from_pydict({
        "column": [column] * len(values), "part": [part] * len(values),
        "number": [None] * len(values) if text else values, "text": values if text else [None] * len(values),
        "n": weights}, pa.schema([("column", pa.int32()), ("part", pa.int64()), ("number", pa.int64()),
                                  ("text", pa.string()), ("n", pa.int64())]))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    # Two sketches of equal level make one of the next, so rows are thinned out only a few times.
    held: dict[int, dict[int, tuple[list, np.ndarray]]] = {}
    for batch in batches:
        for number, column in enumerate(batch.columns):
            found, level = distinct_values(column), 0
            if found[0]:
                levels = held.setdefault(number, {})
                found = thin([found], SKETCH)
                while level in levels:
                    found, level = thin([levels.pop(level), found], SKETCH), level + 1
                levels[level] = found
    for number, levels in held.items():
        yield _rows(number, TaskContext.get().partitionId(), *thin(list(levels.values()), SKETCH))


def endpoints(coded: DataFrame) -> dict[int, list]:
    """Ascending endpoints of each column, by its position.  Columns that are all null have none."""
    def merge(steps: int):
        def merged(points: pa.Table) -> pa.Table:
            number = points["column"][0].as_py()
            held = points["text"] if points["number"].null_count else points["number"]
            return pa.Table.from_batches([_rows(number, points["part"][0].as_py() // MERGED, *thin(
                [(held.to_pylist(), points["n"].to_numpy())], steps))])
        return merged

    sketches, parts = coded.mapInArrow(_sketch, POINTS), coded.rdd.getNumPartitions()
    while parts > MERGED:
        sketches = sketches.groupBy("column", F.expr(f"part DIV {MERGED}")).applyInArrow(merge(SKETCH), POINTS)
        parts = -(-parts // MERGED)
    found: dict[int, list] = {}
    for row in sketches.groupBy("column").applyInArrow(merge(STEPS), POINTS).collect():
        found.setdefault(row.column, []).append(row.number if row.text is None else row.text)
    return {number: sorted(values) for number, values in found.items()}


def column_histograms(df: DataFrame) -> DataFrame:
    """At most 161 endpoints of each column: ``column``, ``value`` (as text), ``repeats`` and ``upto``.

    ``repeats`` is the number of rows that hold the value, ``upto`` that of rows that hold it or a lesser one.  The
    least and the greatest value are endpoints, and so is every value of more than 1 % of the column's rows.
    Less than 1 % lie between two neighbours.  The endpoints pass through the driver; their number doesn't
    grow with the table.  Columns that are all null give no row.
    """
    kinds = [field.dataType for field in df.schema.fields]
    coded = df.select(*[_coded(name, kind).alias(name) for name, kind in zip(df.columns, kinds)])
    ends = endpoints(coded)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = {number: np.zeros(len(values), np.int64) for number, values in ends.items()}
        below = {number: np.zeros(len(values), np.int64) for number, values in ends.items()}
        for batch in batches:
            for number, cuts in ends.items():
                values, weights = distinct_values(batch.column(number))
                place = np.array([bisect_left(cuts, value) for value in values], np.int64)
                equal = np.array([cuts[i] == value for i, value in zip(place.tolist(), values)], bool)
                np.add.at(at[number], place[equal], weights[equal])
                np.add.at(below[number], place[~equal], weights[~equal])
        for number, cuts in ends.items():
            yield pa.RecordBatch.from_pydict({"number": np.full(len(cuts), number), "place": np.arange(len(cuts)),
                                              "at": at[number], "below": below[number]})

    counts = coded.mapInArrow(count, "number long, place long, at long, below long").groupBy("number", "place").agg(
        F.sum("at").alias("repeats"), F.sum(F.col("at") + F.col("below")).alias("more"))
    names = df.sparkSession.createDataFrame(
        [(number, place, df.columns[number], _shown(value, kinds[number]))
         for number, values in ends.items() for place, value in enumerate(values)],
        "number long, place long, column string, value string")
    return counts.join(names, ["number", "place"]).select(
        "column", "value", "repeats", F.sum("more").over(Window.partitionBy("number").orderBy("place")).alias("upto"))
