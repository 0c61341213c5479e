"""Finding where two versions of a table differ without comparing all their rows.

Rows fall into leaves by the hash of their key, and leaves into branches.  Each has a digest: the number of
its rows and the sum of their hashes.  Branches are compared first, then the leaves of those that differ.
Only the rows of differing leaves are left to compare column by column.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Leaves of a digest tree, and how many of them make a branch.
LEAVES, BRANCH = 1 << 16, 1 << 8


def leaf(keys: Sequence[str], leaves: int = LEAVES) -> Column:
    """The leaf that a row's key falls into; a NULL key has one too."""
    return F.pmod(F.xxhash64(*keys), F.lit(leaves))


def digest_tree(df: DataFrame, keys: Sequence[str], cols: Sequence[str], leaves: int = LEAVES) -> DataFrame:
    """One row for each leaf that has rows: ``branch``, ``leaf``, ``n`` and ``digest``.

    The order of rows doesn't matter; repeated rows count each time.  NULL differs from any value.  The tree
    has at most ``leaves`` rows, so it can be stored beside a replica and sent instead of it.
    """
    # A hash passes over NULLs, so which columns are NULL is hashed as well.
    hashed = F.xxhash64(*keys, *cols, F.array(*[F.col(c).isNull() for c in [*keys, *cols]]))
    return (df.select(leaf(keys, leaves).alias("leaf"), hashed.cast("decimal(20)").alias("hash"))
            .groupBy("leaf").agg(F.count("*").alias("n"), F.sum("hash").alias("digest"))
            .select(F.floor(F.col("leaf") / BRANCH).alias("branch"), "leaf", "n", "digest"))


def differing_leaves(left: DataFrame, right: DataFrame) -> DataFrame:
    """The leaves whose digests differ between two trees, also those that only one of them has."""
    def differing(level: str, one: DataFrame, other: DataFrame) -> DataFrame:
        signed = one.select(level, "n", "digest").union(other.select(level, -F.col("n"), -F.col("digest")))
        return signed.groupBy(level).agg(F.sum("n").alias("n"), F.sum("digest").alias("digest")).where(
            "n <> 0 OR digest <> 0").select(level)

    branches = F.broadcast(differing("branch", left, right))  # at most a row for each branch
    return differing("leaf", *(tree.join(branches, "branch", "left_semi") for tree in (left, right)))


def differing_parts(left: DataFrame, right: DataFrame, keys: Sequence[str], cols: Sequence[str],
                    leaves: int = LEAVES) -> tuple[DataFrame, DataFrame]:
    """Both tables without the rows of leaves that are the same on both sides.

    Any comparison by key gives the same differences on these parts as on the whole tables.  A changed
    row brings its leaf's other rows along: more ``leaves`` make the parts smaller and the trees larger.
    """
    trees = [digest_tree(df, keys, cols, leaves) for df in (left, right)]
    changed = F.broadcast(differing_leaves(*trees).withColumnRenamed("leaf", "_leaf"))  # at most ``leaves`` numbers
    return tuple(df.withColumn("_leaf", leaf(keys, leaves)).join(changed, "_leaf", "left_semi").drop("_leaf")
                 for df in (left, right))
