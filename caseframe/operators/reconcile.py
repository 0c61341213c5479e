"""Reconciling a table with another version of it: counts, keys and values.

Both sides are shuffled once on the key; counts, one-sided keys and value
differences come out of the same full outer join, so a reconciliation costs
one join instead of one query per check.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def count_parity(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: both row counts (repeats counted) and their difference."""
    tagged = left.select(F.lit(True).alias("_l")).unionByName(right.select(F.lit(False).alias("_l")))
    return (tagged.agg(F.count_if(F.col("_l")).alias("left_rows"), F.count_if(~F.col("_l")).alias("right_rows"))
            .withColumn("diff", F.col("left_rows") - F.col("right_rows")))


COUNT_PARITY_SQL = """
SELECT CAST((SELECT count(*) FROM case_entity) AS BIGINT) AS left_rows,
       CAST((SELECT count(*) FROM entity_replica) AS BIGINT) AS right_rows,
       CAST((SELECT count(*) FROM case_entity) - (SELECT count(*) FROM entity_replica) AS BIGINT) AS diff
"""


def key_diff(left: DataFrame, right: DataFrame, keys: Sequence[str] = ("tinsid",)) -> DataFrame:
    """Distinct keys present on one side only, tagged ``left_only`` or ``right_only``."""
    keys = list(keys)
    lk = left.select(*keys).distinct()
    rk = right.select(*keys).distinct()
    cond = None
    for k in keys:
        eq = lk[k].eqNullSafe(rk[k])
        cond = eq if cond is None else cond & eq
    lo = lk.join(rk, cond, "left_anti").select(F.lit("left_only").alias("side"), *keys)
    ro = rk.join(lk, cond, "left_anti").select(F.lit("right_only").alias("side"), *keys)
    return lo.unionByName(ro)


KEY_DIFF_SQL = """
SELECT 'left_only' AS side, tinsid FROM (SELECT tinsid FROM case_entity EXCEPT SELECT tinsid FROM entity_replica)
UNION ALL
SELECT 'right_only' AS side, tinsid FROM (SELECT tinsid FROM entity_replica EXCEPT SELECT tinsid FROM case_entity)
"""


def any_differs(cols: Sequence[str], lp: str = "l_", rp: str = "r_", nulls_differ: bool = False) -> Column:
    """True when any compared column differs; NULL equals NULL unless ``nulls_differ``.

    ``nulls_differ=True`` treats any comparison involving NULL as a
    difference, so two NULLs are flagged too.
    """
    cond = None
    for c in cols:
        a, b = F.col(f"{lp}{c}"), F.col(f"{rp}{c}")
        d = F.coalesce(a != b, F.lit(True)) if nulls_differ else ~a.eqNullSafe(b)
        cond = d if cond is None else cond | d
    return cond


def table_minus(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows of ``left`` over ``cols`` that are absent from ``right`` (SQL ``MINUS``; NULLs equal)."""
    return left.select(*cols).subtract(right.select(*cols))


def normalized_minus(left: DataFrame, right: DataFrame, cols: Sequence[str], sentinels: Mapping[str, object],
                     null_equivalents: Mapping[str, Sequence[object]] | None = None) -> DataFrame:
    """``table_minus`` after mapping NULL, and any listed null-equivalent values, to one sentinel per column."""
    null_equivalents = null_equivalents or {}

    def norm(df: DataFrame) -> DataFrame:
        out = []
        for c in cols:
            x = F.col(c)
            if c in sentinels:
                s = F.lit(sentinels[c]).cast(df.schema[c].dataType)
                eq = null_equivalents.get(c, ())
                x = F.when(x.isNull() | (x.isin(list(eq)) if eq else F.lit(False)), s).otherwise(x)
            out.append(x.alias(c))
        return df.select(*out)

    return norm(left).subtract(norm(right))


def value_diff(left: DataFrame, right: DataFrame, keys: Sequence[str], cols: Sequence[str],
               nulls_differ: bool = False) -> DataFrame:
    """For shared keys with any differing column: one row per side, tagged, sorted by key and side.

    Keys join with plain equality, so NULL keys never pair (as ``JOIN USING``).
    """
    keys, cols = list(keys), [c for c in cols if c not in keys]
    l = left.select(*keys, *[F.col(c).alias(f"l_{c}") for c in cols])
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[F.col(c).alias(f"r_{c}") for c in cols])
    cond = None
    for k in keys:
        eq = l[k] == r[f"_rk_{k}"]
        cond = eq if cond is None else cond & eq
    j = l.join(r, cond, "inner").filter(any_differs(cols, nulls_differ=nulls_differ))
    sides = F.array(
        F.struct(F.lit("left").alias("side"), *[F.col(f"l_{c}").alias(c) for c in cols]),
        F.struct(F.lit("right").alias("side"), *[F.col(f"r_{c}").alias(c) for c in cols]))
    return (j.select(*keys, F.explode(sides).alias("_s")).select(*keys, "_s.*")
            .orderBy(*[F.col(k).asc_nulls_last() for k in keys], "side"))


def reconcile(left: DataFrame, right: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Five checks: row counts, keys on one side only, and keys whose values differ.

    Rows: ``check``, ``n``, ``passed``.  Values compare NULL-equal-NULL, and
    NULL differs from a blank and from any value.  Keys match null-safely.
    The value comparison is one full outer join on the key; its per-row
    flags are computed once and reduced by one group-by on the key, so each
    key counts once however often it repeats.  Row counts come from a
    key-only scan of each side.
    """
    keys, cols = list(keys), [c for c in cols if c not in keys]
    l = left.select(*[F.col(k).alias(f"_lk_{k}") for k in keys], F.lit(True).alias("_lp"),
                    *[F.col(c).alias(f"l_{c}") for c in cols])
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], F.lit(True).alias("_rp"),
                     *[F.col(c).alias(f"r_{c}") for c in cols])
    cond = None
    for k in keys:
        eq = l[f"_lk_{k}"].eqNullSafe(r[f"_rk_{k}"])
        cond = eq if cond is None else cond & eq
    lp, rp = F.col("_lp").isNotNull(), F.col("_rp").isNotNull()
    flags = l.join(r, cond, "full_outer").select(
        *[F.coalesce(F.col(f"_lk_{k}"), F.col(f"_rk_{k}")).alias(k) for k in keys],
        lp.alias("_in_l"), rp.alias("_in_r"), F.coalesce(lp & rp & any_differs(cols), F.lit(False)).alias("_diff"))
    per_key = flags.groupBy(*keys).agg(F.max("_in_l").alias("_l"), F.max("_in_r").alias("_r"),
                                       F.max("_diff").alias("_d"))
    key_checks = per_key.agg(F.count_if(F.col("_l") & ~F.col("_r")).alias("left_only"),
                             F.count_if(F.col("_r") & ~F.col("_l")).alias("right_only"),
                             F.count_if(F.col("_d")).alias("value_diff"))
    key_rows = key_checks.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("n"), (F.col(n) == 0).alias("passed"))
        for n in ("left_only", "right_only", "value_diff")])).alias("_c")).select("_c.*")
    counts = count_parity(left.select(*keys), right.select(*keys))
    count_rows = counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("n"),
                 (F.col("left_rows") == F.col("right_rows")).alias("passed"))
        for n in ("left_rows", "right_rows")])).alias("_c")).select("_c.*")
    return count_rows.unionByName(key_rows)


def sync_changes(source: DataFrame, replica: DataFrame, key: str) -> DataFrame:
    """The inserts, updates and deletes that turn ``replica`` into ``source``: one row per key that needs one.

    ``changed`` names an update's differing columns in table order.  NULL equals NULL only.  The key
    must be unique on either side and never NULL.
    """
    cols = [c for c in source.columns if c != key]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, F.struct(*cols).alias(name))

    both = side(source, "new").join(side(replica, "old"), key, "full_outer")
    differing = F.array_compact(F.array(*[
        F.when(~F.col("new")[c].eqNullSafe(F.col("old")[c]), F.lit(c)) for c in cols]))
    action = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
              .when(~F.col("new").eqNullSafe(F.col("old")), "update"))
    return both.select(key, action.alias("action"), F.when(action == "update", differing)
                       .otherwise(F.array().cast("array<string>")).alias("changed")).filter("action IS NOT NULL")


# -- the same results stated in SQL, run by DuckDB in the tests ---------------

def _entity_columns() -> list[tuple[str, str]]:
    from caseframe.sources.catalog import table_schema
    return [(f.name, f.dataType.simpleString()) for f in table_schema("case_entity").fields]


def _norm(c: str, t: str, q: str = "") -> str:
    return f"NULLIF({q}{c}, '')" if t == "string" else f"{q}{c}"


def replica_reconcile_sql(excluded: tuple[str, ...] = ("tinsid", "arisk", "grade")) -> str:
    cols = [(c, t) for c, t in _entity_columns() if c not in excluded]
    differs = " OR ".join(f"{_norm(c, t, 'l.')} IS DISTINCT FROM {_norm(c, t, 'r.')}" for c, t in cols)
    return f"""
WITH n AS (
  SELECT 'left_rows' AS "check", (SELECT count(*) FROM case_entity) AS n, 1 AS o
  UNION ALL SELECT 'right_rows', (SELECT count(*) FROM entity_replica), 2
  UNION ALL SELECT 'left_only', (SELECT count(*) FROM (SELECT tinsid FROM case_entity
                                                      EXCEPT SELECT tinsid FROM entity_replica)), 3
  UNION ALL SELECT 'right_only', (SELECT count(*) FROM (SELECT tinsid FROM entity_replica
                                                       EXCEPT SELECT tinsid FROM case_entity)), 4
  UNION ALL SELECT 'value_diff', (SELECT count(DISTINCT l.tinsid) FROM case_entity l
                                  JOIN entity_replica r ON r.tinsid = l.tinsid WHERE {differs}), 5)
SELECT "check", CAST(n AS BIGINT) AS n,
       CASE WHEN o <= 2 THEN (SELECT count(*) FROM case_entity) = (SELECT count(*) FROM entity_replica)
            ELSE n = 0 END AS passed
FROM n
"""


def table_minus_sql(excluded: tuple[str, ...] = ("tinsid", "arisk", "grade")) -> str:
    cols = ", ".join(f"{_norm(c, t)} AS {c}" for c, t in _entity_columns() if c not in excluded)
    return f"SELECT DISTINCT {cols} FROM case_entity EXCEPT SELECT {cols} FROM entity_replica"


def replica_sync_sql() -> str:
    names = ", ".join(
        f"CASE WHEN {_norm(c, t, 's.')} IS DISTINCT FROM {_norm(c, t, 'r.')} THEN '{c}' END"
        for c, t in _entity_columns() if c != "tinsid")
    return f"""
WITH j AS (
  SELECT coalesce(s.tinsid, r.tinsid) AS tinsid, s.tinsid IS NULL AS gone, r.tinsid IS NULL AS fresh,
         list_filter([{names}], lambda x: x IS NOT NULL) AS names
  FROM case_entity s FULL JOIN entity_replica r ON r.tinsid = s.tinsid)
SELECT tinsid, CASE WHEN fresh THEN 'insert' WHEN gone THEN 'delete' ELSE 'update' END AS action,
       CASE WHEN fresh OR gone THEN [] ELSE names END AS changed
FROM j WHERE fresh OR gone OR len(names) > 0
"""


REPLICA_SYNC_SQL = replica_sync_sql()
REPLICA_RECONCILE_SQL = replica_reconcile_sql()
TABLE_MINUS_SQL = table_minus_sql()


def without_defaults(df: DataFrame, cols: Sequence[str], defaults: Mapping[str, object]) -> DataFrame:
    """Make missing values alike: NULL, blank text and the number 0 become the column's default, or else NULL."""
    def alike(name: str) -> Column:
        kind, x = df.schema[name].dataType, F.col(name)
        default = F.lit(defaults.get(name)).cast(kind)
        if isinstance(kind, StringType):
            return F.when(F.trim(x) != "", x).otherwise(default)
        return F.when(x != 0, x).otherwise(default) if isinstance(kind, NumericType) else x

    return df.select(*[alike(c).alias(c) for c in cols])


def _normalized_sql() -> str:
    """DuckDB text: the compared columns by kind, with missing values made alike."""
    from caseframe.sources.catalog import table_schema
    out = []
    for f in table_schema("case_entity").fields:
        if f.name in ("tinsid", "arisk", "grade"):
            continue
        default = {"predcd": "'X'", "pred_updt_cyc": "-1"}.get(f.name, "NULL")
        if isinstance(f.dataType, StringType):
            out.append(f"CASE WHEN trim(\"{f.name}\") <> '' THEN \"{f.name}\" ELSE {default} END AS \"{f.name}\"")
        elif isinstance(f.dataType, NumericType):
            out.append(f"CASE WHEN \"{f.name}\" <> 0 THEN \"{f.name}\" ELSE {default} END AS \"{f.name}\"")
        else:
            out.append(f'"{f.name}"')
    return ", ".join(out)


NORMALIZED_MINUS_COLUMNS = (
    "extrdt", "tin", "tinfs", "tintt", "tp", "tp2", "street", "city", "state", "zipcde", "casecode", "subcode", "totassd",
    "tothrs", "assncff", "status", "closedt", "risk", "predcd", "pred_updt_cyc")
NORMALIZED_MINUS_SQL = f"""
SELECT {', '.join(NORMALIZED_MINUS_COLUMNS)}
FROM (SELECT {_normalized_sql()} FROM case_entity EXCEPT SELECT {_normalized_sql()} FROM entity_replica)
"""
