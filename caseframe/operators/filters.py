"""Row filters: assignee rules, hierarchy branch, age, roles, logs, sessions, dates.

All predicates are plain comparisons on stored columns so Catalyst pushes
them into the Parquet scan (visible as ``PushedFilters`` in the plan).
"""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseframe.functions.columns import (
    contains_ci, days_ago, in_hierarchy, midnight, trimmed_user, ts_lit, valid_assignee,
)


def assignee_range_filter(df: DataFrame, id_cols: Sequence[str] = ("roid", "aroid")) -> DataFrame:
    """Keep a row when any of ``id_cols`` holds a valid assignee id."""
    cond = None
    for c in id_cols:
        cond = valid_assignee(c) if cond is None else cond | valid_assignee(c)
    return df.filter(cond)


ASSIGNEE_RANGE_FILTER_SQL = """
SELECT actsid, roid, aroid, mft, period, actdt
FROM case_activity
WHERE (roid BETWEEN 21011000 AND 35165899 AND roid % 1000000 BETWEEN 10000 AND 169999
       AND roid % 10000 BETWEEN 1000 AND 5899)
   OR (aroid BETWEEN 21011000 AND 35165899 AND aroid % 1000000 BETWEEN 10000 AND 169999
       AND aroid % 10000 BETWEEN 1000 AND 5899)
"""


def hierarchy_filter(df: DataFrame, id_col: str = "roid", level: int = 6, value: int = 261337,
                     width: int = 8) -> DataFrame:
    """Keep ids whose first ``level`` digits equal ``value`` (NULL ids dropped)."""
    return df.filter(in_hierarchy(id_col, level, value, width))


HIERARCHY_FILTER_SQL = """
SELECT actsid, roid, aroid, actdt FROM case_activity WHERE roid // 100 = 261337
"""


def recency_filter(df: DataFrame, col: str = "actdt", days: int = 30,
                   as_of: datetime | str = "2024-06-15 12:00:00", whole_days: bool = True) -> DataFrame:
    """Keep rows at most ``days`` old; future dates pass, NULL dates are dropped.

    With ``whole_days`` the age counts from midnight of ``as_of``; otherwise
    from the instant itself.  The cutoff is a literal, so it is pushed down.
    """
    return df.filter(F.col(col) >= ts_lit(days_ago(as_of, days, whole_days)))


RECENCY_FILTER_SQL = """
SELECT actsid, roid, actdt FROM case_activity
WHERE actdt >= date_trunc('day', TIMESTAMP '2024-06-15 12:00:00') - INTERVAL 30 DAY
"""


def role_lookup(roles: DataFrame, user: str = "00601") -> DataFrame:
    """One user's role rows, matched on the trimmed id, in level then role order."""
    return (roles.filter(trimmed_user("seid") == F.lit(user.strip()))
            .orderBy(F.col("elevel").asc_nulls_last(), F.col("roid").asc(), F.col("seid").asc()))


ROLE_LOOKUP_SQL = """
SELECT seid, roid, elevel, eactive, primary_roid, podcd FROM staff_role
WHERE trim(seid) = '00601'
ORDER BY elevel ASC NULLS LAST, roid ASC, seid ASC
"""


def log_search(logs: DataFrame, *, index: str = "case_k8s_dev", cluster_name: str = "batch-cluster-a",
               namespace: str = "case-entity-dev", container_name: str = "case-etl-batch",
               pod_prefix: str = "case-etl-batch-daily", keyword: str = "dailyLogger",
               as_of: datetime | str = "2024-06-10 09:00:00") -> DataFrame:
    """Field equality, pod prefix, keyword in any case, ts from midnight of the day before ``as_of``."""
    start = midnight(as_of) - timedelta(days=1)
    return logs.filter(
        (F.col("index") == index) & (F.col("cluster_name") == cluster_name)
        & (F.col("namespace") == namespace) & (F.col("container_name") == container_name)
        & F.col("pod").startswith(pod_prefix)
        & F.col("ts").between(ts_lit(start), ts_lit(as_of))
        & contains_ci("raw", keyword))


LOG_SEARCH_SQL = """
SELECT seq, ts, pod, raw FROM job_logs
WHERE "index" = 'case_k8s_dev' AND cluster_name = 'batch-cluster-a'
  AND namespace = 'case-entity-dev' AND container_name = 'case-etl-batch'
  AND starts_with(pod, 'case-etl-batch-daily')
  AND ts BETWEEN TIMESTAMP '2024-06-09 00:00:00' AND TIMESTAMP '2024-06-10 09:00:00'
  AND contains(lower(raw), 'dailylogger')
"""


def session_triage(sessions: DataFrame, sql_id: str = "7qh2kx9mzv0ab",
                   sids: Sequence[int] | None = None) -> DataFrame:
    """Sampled sessions running one statement (or in a sid list), by logon time."""
    cond: Column = F.col("sql_id") == sql_id if sql_id is not None else F.lit(True)
    if sids is not None:
        cond = cond & F.col("sid").isin(list(sids))
    return (sessions.filter(cond)
            .orderBy(*[F.col(c).asc_nulls_last() for c in ("logon_time", "sid", "serial", "sample_time")]))


SESSION_TRIAGE_SQL = """
SELECT sample_time, sid, serial, logon_time, machine, program, status, event FROM db_sessions
WHERE sql_id = '7qh2kx9mzv0ab'
ORDER BY logon_time ASC NULLS LAST, sid ASC NULLS LAST, serial ASC NULLS LAST, sample_time ASC NULLS LAST
"""

# Accepted text forms of a received date: month/day/year, optionally with a 24-hour time.
DATE_SHAPES = (
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "MM/dd/yyyy HH:mm:ss"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
)


def parse_received_date(c: str | Column) -> Column:
    """TIMESTAMP_NTZ of a date received as text, NULL when it is not a valid date.

    Shape is checked by regex (two-digit fields, four-digit year); calendar
    validity by Spark's strict datetime parser.  Date-only values are midnight.
    """
    x = F.col(c) if isinstance(c, str) else c
    out = None
    for shape, fmt in DATE_SHAPES:
        ok = x.rlike(shape) & F.try_to_timestamp(x, F.lit(fmt)).isNotNull()
        parsed = F.when(ok, F.to_timestamp_ntz(x, F.lit(fmt)))
        out = parsed if out is None else F.coalesce(out, parsed)
    return out


def invalid_date_scan(df: DataFrame, key: str = "request_id", cols: Sequence[str] = ("assndt",)) -> DataFrame:
    """One row per non-null value of ``cols`` that is not a valid received date."""
    long = df.select(
        F.col(key),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                            for c in cols])).alias("kv"))
    return (long.select(key, "kv.column", "kv.value")
            .filter(F.col("value").isNotNull() & parse_received_date("value").isNull()))


INVALID_DATE_SCAN_SQL = """
SELECT request_id, 'assndt' AS "column", assndt AS "value"
FROM trail_requests
WHERE NULLIF(assndt, '') IS NOT NULL
  AND NOT (
    (regexp_full_match(assndt, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       AND try_strptime(assndt, '%m/%d/%Y %H:%M:%S') IS NOT NULL)
    OR (regexp_full_match(assndt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
       AND try_strptime(assndt, '%m/%d/%Y') IS NOT NULL))
"""
