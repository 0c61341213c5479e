"""Comparing only what digests tell apart gives the same differences as comparing whole tables."""

import random

import pytest

from caseframe.operators import reconcile
from caseframe.operators.digests import differing_leaves, differing_parts, digest_tree

COLUMNS = "id long, a string, b string, c double"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("seed", range(3))
def test_same_differences_from_fewer_rows(spark, seed):
    rng = random.Random(seed)
    old = [(i, rng.choice(["x", "", None]), rng.choice(["x", None]), rng.choice([0.0, 1.5, None])) for i in range(3000)]
    old += [(None, "x", None, 1.0), (7, "again", None, None), (7, "again", None, None)]
    new = [row for row in old if row[0] is None or row[0] % 997]
    new[5] = (new[5][0], None, "moved", 1.0)
    new[9] = (new[9][0], "other", None, None)
    new += [(5000, "x", None, None), (7, "again", None, None)]
    rng.shuffle(new)
    left, right = (spark.createDataFrame(rows, COLUMNS) for rows in (old, new))
    parts = differing_parts(left, right, ["id"], ["a", "b", "c"], leaves=1024)
    assert 0 < parts[0].count() < 100
    assert rows_of(reconcile.key_diff(*parts, ["id"])) == rows_of(reconcile.key_diff(left, right, ["id"]))
    assert rows_of(reconcile.value_diff(*parts, ["id"], ["a", "b", "c"])) == \
        rows_of(reconcile.value_diff(left, right, ["id"], ["a", "b", "c"]))


def test_a_value_that_moves_to_another_column_is_seen(spark):
    left, right = (spark.createDataFrame([row], COLUMNS) for row in ((1, "x", None, None), (1, None, "x", None)))
    trees = [digest_tree(df, ["id"], ["a", "b", "c"]) for df in (left, right)]
    assert differing_leaves(*trees).count() == 1 and differing_leaves(trees[0], trees[0]).count() == 0
    assert differing_leaves(trees[0], digest_tree(right.where("false"), ["id"], ["a", "b", "c"])).count() == 1
