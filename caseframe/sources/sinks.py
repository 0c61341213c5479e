"""Table writers: atomic versioned tables, partition refresh, layouts and exports.

A Parquet overwrite is not atomic: readers can see a half-deleted folder.
``write_versioned`` writes each build to a new folder and commits it by a
small marker file, created only after the data is complete.  The marker
lists the version's folders, so a refresh of one partition names the new
folder beside the unchanged ones and copies nothing.  ``read_versioned``
reads the newest committed version: either the old or the new table, never
a mix.  Old folders stay until you delete them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from typing import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseframe.functions.columns import interleaved, micros_since_epoch

VERSIONS = "_versions"
COMMITS = "_commits"
BUILD = "_build"        # names each build's folder, as a partition column that readers drop
MOST_OPEN_FILES = 20    # of a task that writes unfolded rows; with more partition values it sorts the rest
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"   # how Spark names the folder of NULL


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, target: str) -> list[str]:
    """Committed version ids of a versioned table, oldest first."""
    fs, _, jvm = _fs(spark, target)
    commits = jvm.org.apache.hadoop.fs.Path(f"{target}/{COMMITS}")
    if not fs.exists(commits):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(commits))


def _commit(spark: SparkSession, target: str, version: str, folders: Sequence[str]) -> None:
    """Make a version visible.  The marker is renamed into place, so that none is ever read half-written."""
    fs, _, jvm = _fs(spark, target)
    hpath = jvm.org.apache.hadoop.fs.Path
    draft = hpath(f"{target}/{VERSIONS}/{version}.list")
    out = fs.create(draft, False)
    out.write(bytearray("\n".join(folders).encode()))
    out.close()
    fs.mkdirs(hpath(f"{target}/{COMMITS}"))
    if not fs.rename(draft, hpath(f"{target}/{COMMITS}/{version}")):
        raise OSError(f"could not commit version {version} of {target}")


def write_versioned(df: DataFrame, target: str, partition_cols: Sequence[str] = (),
                    sort_cols: Sequence[str] = (), unfold: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """Write ``df`` as a new version of ``target`` and commit it; returns the version id.  ``unfold``: see :func:`write_table`."""
    version = _new_version()
    write_table(df, f"{target}/{VERSIONS}/{BUILD}={version}", partition_cols, sort_cols, unfold=unfold)
    _commit(df.sparkSession, target, version, [f"{BUILD}={version}"])
    return version


def write_for_search(df: DataFrame, target: str, cols: Sequence[str], files: int | None = None, bits: int = 8,
                     like: DataFrame | None = None, unfold: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """Commit ``df`` as a version of ``target`` in which a filter on any one of ``cols`` reads few files.

    Each column is cut into parts of about equal size, at bounds from a sketch.  Rows are ordered by the bits of
    their parts' numbers, taken from the columns in turn, so every file covers a small range of each column.
    Numbers and timestamps will do; rows without a value are in the first part.  ``files`` is their least number (default:
    that of shuffle partitions, at least 64).  ``like`` has values spread like those of ``df``, for the sketch: give it where
    ``df`` is costly to compute.  ``unfold`` turns the ordered rows into those to store, without a shuffle.
    """
    spark = df.sparkSession
    files = files or max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    numbers = [micros_since_epoch(c) if df.schema[c].dataType.typeName().startswith("timestamp") else F.col(c) for c in cols]
    cuts = (df if like is None else like).select(*[n.cast("double").alias(c) for c, n in zip(cols, numbers)]).approxQuantile(
        list(cols), [i / 2**bits for i in range(1, 2**bits)], 2.0 ** -bits / 4)

    def part(number: Column, bounds: list[float]) -> Column:
        """How many bounds the number reaches; 0 for null."""
        reached = F.filter(F.array(*map(F.lit, sorted(set(bounds)))), lambda bound: bound <= number)
        return F.when(number.isNull(), 0).otherwise(F.size(reached))

    parts = [part(number, bounds) for number, bounds in zip(numbers, cuts)]
    version = _new_version()
    ordered = df.withColumn("_place", interleaved(parts, bits)).repartitionByRange(files, "_place", *cols)
    ordered = ordered.sortWithinPartitions("_place", *cols).drop("_place")
    (unfold(ordered) if unfold else ordered).write.parquet(f"{target}/{VERSIONS}/{BUILD}={version}")
    _commit(spark, target, version, [f"{BUILD}={version}"])
    return version


def files_to_read(stored: DataFrame, searches: dict[str, tuple[str, object, object]]) -> DataFrame:
    """What each search for values between two bounds finds in a stored table, and how many files it has to open.

    ``searches`` maps a name to a column, its least and its greatest value.  Returns ``search``, ``rows`` (those that match),
    ``files`` (all that hold rows) and ``candidates``, the files whose own least and greatest value leave a match possible.
    """
    per_file = stored.groupBy(F.col("_metadata.file_path")).agg(*[
        figure for name, (c, low, high) in searches.items() for figure in (
            F.count_if(F.col(c).between(F.lit(low), F.lit(high))).alias(f"{name}_rows"),
            F.coalesce((F.min(c) <= F.lit(high)) & (F.max(c) >= F.lit(low)), F.lit(False)).alias(f"{name}_open"))])
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("search"), F.col(f"{name}_rows").alias("rows"),
                                        F.col("files"), F.col(f"{name}_open").alias("candidates")) for name in searches]))
    return per_file.agg(F.count("*").alias("files"), *[
        total for name in searches for total in (F.coalesce(F.sum(f"{name}_rows"), F.lit(0)).alias(f"{name}_rows"),
                                                 F.count_if(f"{name}_open").alias(f"{name}_open"))]).select(rows.alias("_r")).select("_r.*")


def current_folders(spark: SparkSession, target: str) -> list[str]:
    """The folders, below the versions folder, that make up the newest committed version."""
    versions = committed_versions(spark, target)
    if not versions:
        raise FileNotFoundError(f"no committed version under {target}")
    marker = spark.read.text(f"{target}/{COMMITS}/{versions[-1]}")
    return [row.value for row in marker.collect()]


def read_versioned(spark: SparkSession, target: str, schema: StructType | None = None) -> DataFrame:
    """The newest committed version of a versioned table."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    paths = [f"{target}/{VERSIONS}/{folder}" for folder in current_folders(spark, target)]
    return reader.option("basePath", f"{target}/{VERSIONS}").parquet(*paths).drop(BUILD)


def refresh_partition(df: DataFrame, target: str, partition_col: str, value: str | None,
                      sort_cols: Sequence[str] = ()) -> str:
    """Commit a version in which one partition holds ``df``'s rows of that value; the others stay as they are.

    The partition is named, not inferred from the rows, so a value that now has no rows is
    cleared too.  ``None`` names the rows without a value.  Run one refresh of a table at a
    time: of two at once, the later commit wins.
    """
    spark = df.sparkSession
    fs, _, jvm = _fs(spark, target)

    def partitions(folder: str) -> list[str]:
        if "/" in folder:
            return [folder]
        listed = fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{target}/{VERSIONS}/{folder}"))
        names = [status.getPath().getName() for status in listed]
        return [f"{folder}/{name}" for name in names if name.startswith(f"{partition_col}=")]

    replaced = f"{partition_col}={NULL_PARTITION if value is None else value}"
    kept = [path for folder in current_folders(spark, target) for path in partitions(folder)
            if unquote(path.split("/", 1)[1]) != replaced]
    version = _new_version()
    write_table(df.filter(F.col(partition_col).eqNullSafe(F.lit(value))), f"{target}/{VERSIONS}/{BUILD}={version}",
                [partition_col], sort_cols)
    _commit(spark, target, version, kept + partitions(f"{BUILD}={version}"))
    return version


def replace_rows(kept: DataFrame, new: DataFrame, target: str, partition_cols: Sequence[str],
                 sort_cols: Sequence[str] = ()) -> str:
    """Commit a version of stored rows that stay and of new ones, without dealing the stored ones to tasks again.

    ``kept`` is read from the table and filtered without a shuffle.  Each of its files is rewritten by a task of its own, so
    that it covers no more of the sort columns than before.  The new rows get files beside them; a full write joins
    these again.
    """
    spark, version = kept.sparkSession, _new_version()
    folders = [f"{BUILD}={version}", f"{BUILD}={version}-new"]
    write_table(new, f"{target}/{VERSIONS}/{folders[1]}", partition_cols, sort_cols)
    cost = "spark.sql.files.openCostInBytes"   # as much as a task may read: no two files share a task
    usual = spark.conf.get(cost)
    spark.conf.set(cost, spark.conf.get("spark.sql.files.maxPartitionBytes"))
    try:
        (kept.sortWithinPartitions(*partition_cols, *sort_cols).write.partitionBy(*partition_cols)
         .parquet(f"{target}/{VERSIONS}/{folders[0]}"))
    finally:
        spark.conf.set(cost, usual)
    _commit(spark, target, version, folders)
    return version


def write_table(df: DataFrame, path: str, partition_cols: Sequence[str] = (), sort_cols: Sequence[str] = (),
                mode: str = "overwrite", unfold: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write Parquet laid out for skipping: every file covers a small range of the sort columns within one partition.

    Rows are dealt to tasks by ranges of the sort columns alone.  That splits a large partition value over
    many tasks, and rows that differ in their partition only stay together, so that the shuffle packs
    them well.  Sorting within files makes row-group min/max statistics selective too.

    ``unfold`` turns rows, dealt and sorted by the sort columns, into those to store, in the same order.  So what would be
    many wide rows is shuffled and sorted as few.  Each task then keeps a file open for every partition value
    that it meets, instead of sorting the wide rows by them.
    """
    keys = [*partition_cols, *sort_cols]
    out = df
    if unfold:
        out = unfold(df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols))
    elif keys:
        out = out.repartitionByRange(*[F.col(c) for c in sort_cols or keys]).sortWithinPartitions(*keys)
    w = out.write.mode(mode)
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    spark, open_files = df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters"
    usual = spark.conf.get(open_files)
    if unfold:
        spark.conf.set(open_files, MOST_OPEN_FILES)
    try:
        w.parquet(path)
    finally:
        spark.conf.set(open_files, usual)


def write_csv_report(df: DataFrame, path: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> None:
    """Write a result as CSV files with a header, replacing earlier output in ``path``.

    Blanks are written as they are (a single blank stays a blank) and NULL
    is an empty field.
    """
    (df.write.mode("overwrite").option("header", True)
     .option("timestampNTZFormat", timestamp_format).option("timestampFormat", timestamp_format)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_report(spark: SparkSession, path: str, schema: StructType,
                    timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    return (spark.read.schema(schema).option("header", True)
            .option("timestampNTZFormat", timestamp_format).option("timestampFormat", timestamp_format)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def write_json_report(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


# -- the snapshot's storage operations under their workflow names -----------------

SNAPSHOT_PARTITION = "b_org"
SNAPSHOT_SORT = ("roid", "actdt")


def snapshot_layout(df: DataFrame, path: str, partition_cols: Sequence[str] = (SNAPSHOT_PARTITION,),
                    sort_cols: Sequence[str] = SNAPSHOT_SORT) -> None:
    """Write a table so organisation, assignee and date filters skip partitions and row groups."""
    write_table(df, path, partition_cols, sort_cols)


def snapshot_refresh(df: DataFrame, target: str, unfold: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """Replace the stored snapshot with ``df``; readers see the old or the new version, never a mix."""
    return write_versioned(df, target, [SNAPSHOT_PARTITION], SNAPSHOT_SORT, unfold)


def snapshot_replace_rows(kept: DataFrame, new: DataFrame, target: str) -> str:
    """Store a snapshot of rows that stay and of new ones; see :func:`replace_rows`."""
    return replace_rows(kept, new, target, [SNAPSHOT_PARTITION], SNAPSHOT_SORT)


def snapshot_refresh_org(df: DataFrame, target: str, org: str | None) -> str:
    """Replace one organisation's rows of the stored snapshot by those in ``df``; see :func:`refresh_partition`."""
    return refresh_partition(df, target, SNAPSHOT_PARTITION, org, SNAPSHOT_SORT)


def report_export(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a result for people to read, as CSV with a header or as JSON lines, replacing earlier output."""
    if fmt == "csv":
        write_csv_report(df, path)
    elif fmt == "json":
        write_json_report(df, path)
    else:
        raise ValueError(f"unsupported report format: {fmt}")
