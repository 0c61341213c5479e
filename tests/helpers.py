"""Comparing a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
from datetime import datetime

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from caseframe.sources.catalog import TABLE_DDL, table_schema


def duck(root: str) -> duckdb.DuckDBPyConnection:
    c = duckdb.connect()
    for t in (*TABLE_DDL, "answer_statind", "answer_assnque", "answer_pick", "answer_qpick"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return c


def canon(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return "<NULL>"
    if isinstance(v, float) and math.isnan(v):
        return "<NULL>"
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    if isinstance(v, (pd.Timestamp, datetime)):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "tolist") and not isinstance(v, str):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return str([canon(x) for x in v])
    return str(v)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(canon(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None)]


def assert_same(sdf: DataFrame, sql: str, root: str, ordered: bool = False) -> int:
    """Spark rows equal DuckDB rows (as multisets, or in order); returns the row count."""
    a = sdf.toPandas()
    b = duck(root).execute(sql).df()
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    ra, rb = rows_of(a), rows_of(b)
    if not ordered:
        ra, rb = sorted(ra), sorted(rb)
    if ra != rb:
        only_a = sorted(set(ra) - set(rb))[:5]
        only_b = sorted(set(rb) - set(ra))[:5]
        raise AssertionError(f"rows differ: spark {len(ra)} duck {len(rb)}; spark only {only_a}; duck only {only_b}")
    return len(ra)


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A small frame of a case table; columns not given are NULL."""
    schema = table_schema(table)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def widest_shuffle(df: DataFrame) -> int:
    """The most columns that any shuffle of the plan carries when no side of a join is small enough to broadcast."""
    conf, name = df.sparkSession.conf, "spark.sql.autoBroadcastJoinThreshold"
    usual = conf.get(name)
    conf.set(name, "-1")
    try:
        waiting, widest = [df.select("*")._jdf.queryExecution().executedPlan().initialPlan()], 0
        while waiting:
            node = waiting.pop()
            if node.nodeName() == "Exchange":
                widest = max(widest, node.output().size())
            waiting += [node.children().apply(i) for i in range(node.children().size())]
        return widest
    finally:
        conf.set(name, usual)
