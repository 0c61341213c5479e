"""Assignment-trail history: latest rows, per-class latest dates and status.

Top-1-per-group is computed as an aggregate over an ordering struct, not a
window: Spark combines partial results map-side, so an entity or assignee
with a huge trail never lands whole in one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseframe.functions.columns import activity_class, seg_match, sentinel_ts


def latest_trail(trail: DataFrame, keys: Sequence[str] = ("tinsid", "org"),
                 payload: Sequence[str] | None = None) -> DataFrame:
    """The latest trail row per ``keys``: greatest ``extrdt`` with NULL ranking first, ties to the highest row_id.

    Returns ``keys`` plus ``payload`` columns (default: all trail columns) of the chosen row.
    """
    keys = list(keys)
    payload = [c for c in (payload or trail.columns) if c not in keys]
    if "row_id" not in payload:
        payload.append("row_id")
    best = F.max(F.struct(
        F.col("extrdt").isNull().alias("_undated"),
        F.col("extrdt").alias("_extrdt"),
        F.col("row_id").alias("_row_id"),
        *[F.col(c) for c in payload])).alias("_best")
    return trail.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


LATEST_TRAIL_SQL = """
SELECT tinsid, org, row_id, extrdt FROM (
  SELECT tinsid, org, row_id, extrdt,
         row_number() OVER (PARTITION BY tinsid, org
                            ORDER BY extrdt DESC NULLS FIRST, row_id DESC) AS rn
  FROM assign_trail) t
WHERE rn = 1
"""


def segment_dates(trail: DataFrame) -> DataFrame:
    """Per (tinsid, roid, seg_match): latest extract stamp (sentinel when all NULL) and latest assignment date.

    One aggregate serves both the status resolution and the assignment-date lookup.
    """
    return (trail.groupBy("tinsid", "roid", seg_match("segind").alias("seg_match"))
            .agg(F.coalesce(F.max("extrdt"), sentinel_ts()).alias("max_extrdt"),
                 F.max("assnro").alias("max_assnro")))


def latest_extract_by_segment(trail: DataFrame) -> DataFrame:
    return segment_dates(trail).select("tinsid", "roid", "seg_match", "max_extrdt")


LATEST_EXTRACT_BY_SEGMENT_SQL = """
SELECT tinsid, roid, CASE WHEN NULLIF(segind, '') IN ('A','C','I') THEN 1 ELSE 0 END AS seg_match,
       coalesce(max(extrdt), TIMESTAMP '1900-01-01 00:00:00') AS max_extrdt
FROM assign_trail GROUP BY ALL
"""


def max_assignment_by_segment(trail: DataFrame) -> DataFrame:
    return segment_dates(trail).select("tinsid", "roid", "seg_match", "max_assnro")


MAX_ASSIGNMENT_BY_SEGMENT_SQL = """
SELECT tinsid, roid, CASE WHEN NULLIF(segind, '') IN ('A','C','I') THEN 1 ELSE 0 END AS seg_match,
       max(assnro) AS max_assnro
FROM assign_trail GROUP BY ALL
"""


def status_by_segment(trail: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Per (tinsid, roid, seg_match): the lowest-row_id trail row, of either class, on the class's latest date.

    The first row per (tinsid, roid, extrdt) is pre-aggregated, so the join
    to the class dates is one-to-one and cannot multiply rows.
    """
    dates = dates if dates is not None else segment_dates(trail)
    first_on_date = (trail.filter(F.col("extrdt").isNotNull())
                     .groupBy("tinsid", "roid", "extrdt")
                     .agg(F.min(F.struct("row_id", "status")).alias("_first")))
    return (dates.join(first_on_date,
                       (dates.tinsid == first_on_date.tinsid) & (dates.roid == first_on_date.roid)
                       & (dates.max_extrdt == first_on_date.extrdt), "inner")
            .select(dates.tinsid, dates.roid, dates.seg_match,
                    F.col("_first.row_id").alias("row_id"), F.col("_first.status").alias("status")))


STATUS_BY_SEGMENT_SQL = """
WITH g AS (
  SELECT tinsid, roid, CASE WHEN segind IN ('A','C','I') THEN 1 ELSE 0 END AS seg_match,
         coalesce(max(extrdt), TIMESTAMP '1900-01-01 00:00:00') AS d
  FROM assign_trail GROUP BY ALL)
SELECT g.tinsid, g.roid, g.seg_match,
       (SELECT min(t.row_id) FROM assign_trail t
         WHERE t.tinsid = g.tinsid AND t.roid = g.roid AND t.extrdt = g.d) AS row_id,
       (SELECT t.status FROM assign_trail t
         WHERE t.tinsid = g.tinsid AND t.roid = g.roid AND t.extrdt = g.d ORDER BY t.row_id LIMIT 1) AS status
FROM g
WHERE EXISTS (SELECT 1 FROM assign_trail t WHERE t.tinsid = g.tinsid AND t.roid = g.roid AND t.extrdt = g.d)
"""


def status_tie_audit(trail: DataFrame) -> DataFrame:
    """Count trail rows dated on the *other* class's latest date (non-null dates only).

    These are the rows where resolving status within one class only would
    choose differently.  One aggregate per (tinsid, roid), one join, one count.
    """
    cls = trail.select("tinsid", "roid", "extrdt", seg_match("segind").alias("seg_match"))
    per_pair = (cls.groupBy("tinsid", "roid")
                .agg(F.max(F.when(F.col("seg_match") == 0, F.col("extrdt"))).alias("m0"),
                     F.max(F.when(F.col("seg_match") == 1, F.col("extrdt"))).alias("m1")))
    hit = ((F.col("seg_match") == 1) & (F.col("extrdt") == F.col("m0"))) | \
          ((F.col("seg_match") == 0) & (F.col("extrdt") == F.col("m1")))
    return (cls.join(per_pair, ["tinsid", "roid"], "inner")
            .agg(F.count_if(F.coalesce(hit, F.lit(False))).alias("edge_case_rows")))


STATUS_TIE_AUDIT_SQL = """
WITH r AS (
  SELECT tinsid, roid, extrdt, CASE WHEN segind IN ('A','C','I') THEN 1 ELSE 0 END AS s
  FROM assign_trail),
g AS (SELECT tinsid, roid, s, max(extrdt) AS d FROM r WHERE extrdt IS NOT NULL GROUP BY ALL)
SELECT CAST(count(*) AS BIGINT) AS edge_case_rows
FROM r JOIN g ON r.tinsid = g.tinsid AND r.roid = g.roid AND r.extrdt = g.d AND r.s <> g.s
"""


def with_activity_class(activity: DataFrame, mft_col: str = "mft") -> DataFrame:
    return activity.withColumn("_cls", activity_class(mft_col))


def resolve_status(activity: DataFrame, trail: DataFrame, statuses: DataFrame | None = None,
                   default: str = "P") -> DataFrame:
    """Each activity's status from its assignee's trail in the activity's class; ``default`` when none."""
    statuses = statuses if statuses is not None else status_by_segment(trail)
    s = statuses.select(F.col("tinsid").alias("_s_tinsid"), F.col("roid").alias("_s_roid"),
                        F.col("seg_match").alias("_s_cls"), F.col("status").alias("_s_status"))
    a = with_activity_class(activity)
    out = a.join(s, (a.actsid == s._s_tinsid) & (a.roid == s._s_roid) & (a._cls == s._s_cls), "left")
    return out.withColumn("status", F.coalesce(F.col("_s_status"), F.lit(default))).drop(
        "_s_tinsid", "_s_roid", "_s_cls", "_s_status", "_cls")


RESOLVE_STATUS_SQL = """
WITH g AS (
  SELECT tinsid, roid, CASE WHEN segind IN ('A','C','I') THEN 1 ELSE 0 END AS seg_match,
         coalesce(max(extrdt), TIMESTAMP '1900-01-01 00:00:00') AS d
  FROM assign_trail GROUP BY ALL)
SELECT a.actsid, a.roid, a.mft,
       coalesce((SELECT t.status FROM g JOIN assign_trail t
                   ON t.tinsid = g.tinsid AND t.roid = g.roid AND t.extrdt = g.d
                  WHERE g.tinsid = a.actsid AND g.roid = a.roid
                    AND g.seg_match = CASE WHEN a.mft = 0 THEN 0 ELSE 1 END
                  ORDER BY t.row_id LIMIT 1), 'P') AS status
FROM case_activity a
"""


def assignee_history(trail: DataFrame) -> DataFrame:
    """Both classes side by side, one row per (tinsid, roid): ``status_0``, ``status_1``, ``assnro_0``, ``assnro_1``.

    The same answers as :func:`status_by_segment` and :func:`max_assignment_by_segment`, for joins that
    learn the class only later.  Two aggregates over the trail, without a join.
    """
    cls, dated = seg_match("segind"), F.col("extrdt")
    by_date = trail.groupBy("tinsid", "roid", "extrdt").agg(
        F.min(F.struct("row_id", "status")).alias("_first"),
        *[F.max(cls == c).alias(f"_has_{c}") for c in (0, 1)],
        *[F.max(F.when(cls == c, F.col("assnro"))).alias(f"assnro_{c}") for c in (0, 1)])
    latest = F.struct(dated.alias("at"), F.col("_first.status").alias("status"))

    def status(c: int) -> Column:
        # A class without any date stands for the sentinel date, on which rows of the other class may lie.
        found = F.max(F.when(F.col(f"_has_{c}") & dated.isNotNull(), latest))
        undated = F.max(F.col(f"_has_{c}")) & found.isNull()
        return F.when(undated, F.max(F.when(dated == sentinel_ts(), latest))["status"]).otherwise(found["status"])

    return by_date.groupBy("tinsid", "roid").agg(
        *[status(c).alias(f"status_{c}") for c in (0, 1)], *[F.max(f"assnro_{c}").alias(f"assnro_{c}") for c in (0, 1)])


def assignment_dates(trail: DataFrame) -> DataFrame:
    """``assnro_0`` and ``assnro_1`` of :func:`assignee_history` alone, from one aggregate."""
    return trail.groupBy("tinsid", "roid").agg(
        *[F.max(F.when(seg_match("segind") == c, F.col("assnro"))).alias(f"assnro_{c}") for c in (0, 1)])


def latest_assignment_date(activity: DataFrame, trail: DataFrame, dates: DataFrame | None = None,
                           out_col: str = "assnro_out") -> DataFrame:
    """Greatest assignment date in the activity's class under either its ``roid`` or its ``aroid``.

    A lookup under either assignee is split into two equi-joins; Spark's
    ``greatest`` skips NULLs, which is exactly the rule here.
    """
    dates = dates if dates is not None else segment_dates(trail)
    d = dates.select("tinsid", "roid", "seg_match", "max_assnro")
    r = d.select(F.col("tinsid").alias("_r_t"), F.col("roid").alias("_r_id"),
                 F.col("seg_match").alias("_r_c"), F.col("max_assnro").alias("_m_roid"))
    ar = d.select(F.col("tinsid").alias("_a_t"), F.col("roid").alias("_a_id"),
                  F.col("seg_match").alias("_a_c"), F.col("max_assnro").alias("_m_aroid"))
    a = with_activity_class(activity)
    out = (a.join(r, (a.actsid == r._r_t) & (a.roid == r._r_id) & (a._cls == r._r_c), "left")
           .join(ar, (a.actsid == ar._a_t) & (a.aroid == ar._a_id) & (a._cls == ar._a_c), "left"))
    return out.withColumn(out_col, F.greatest("_m_roid", "_m_aroid")).drop(
        "_r_t", "_r_id", "_r_c", "_a_t", "_a_id", "_a_c", "_m_roid", "_m_aroid", "_cls")


LATEST_ASSIGNMENT_DATE_SQL = """
SELECT a.actsid, a.roid, a.aroid, a.mft,
       (SELECT max(t.assnro) FROM assign_trail t
         WHERE t.tinsid = a.actsid AND (t.roid = a.roid OR t.roid = a.aroid)
           AND CASE WHEN t.segind IN ('A','C','I') THEN 1 ELSE 0 END
               = CASE WHEN a.mft = 0 THEN 0 ELSE 1 END) AS assnro_out
FROM case_activity a
"""
