"""Joins of activities to entities, latest trails, indicators and module facts.

Each per-row lookup is an aggregate on the looked-up side followed by an
equi-join; the aggregated side is unique on the join key, so no join can
multiply activity rows except where the output is one row per match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseframe.functions.columns import in_segment
from caseframe.operators.derive import DEC, entity_with_latest_trail, prefixed
from caseframe.operators.history import latest_trail
from caseframe.operators.lookups import DUE_DATE_MFTS, OPEN_MODULE, attach_due_date, max_due_date

INDICATOR_COUNTS = ("cnt_941", "cnt_941_14", "tdi_cnt_941")
INDICATOR_BALANCES = ("bal_941", "bal_941_14")


def entity_activity_join(entity: DataFrame, activity: DataFrame) -> DataFrame:
    """Activities paired with their entity; activities without one are dropped."""
    e = prefixed(entity, "e_")
    return activity.join(e, activity.actsid == e.e_tinsid, "inner")


ENTITY_ACTIVITY_JOIN_SQL = """
SELECT a.actsid AS tinsid, a.roid, a.aroid, a.mft, a.actdt, NULLIF(e.tp, '') AS tp, NULLIF(e.state, '') AS state
FROM case_activity a JOIN case_entity e ON e.tinsid = a.actsid
"""


def attach_latest_trail(df: DataFrame, trail: DataFrame, org: str | None = None,
                        key: str = "actsid", trail_cols: tuple[str, ...] | None = None,
                        how: str = "left") -> DataFrame:
    """Left join each row to its entity's latest trail row per org (trail columns as ``b_*``).

    Without ``org`` there is one output row per organisation in which the
    entity has trail.  With ``org`` the trail is filtered to that
    organisation *before* choosing the latest row, so an activity without
    trail there keeps one row with NULL ``b_`` columns.
    """
    t = trail if org is None else trail.filter(F.col("org") == org)
    b = prefixed(latest_trail(t, payload=list(trail_cols) if trail_cols else None), "b_")
    return df.join(b, df[key] == b.b_tinsid, how)


ATTACH_LATEST_TRAIL_SQL = """
SELECT a.actsid, a.roid, a.mft, a.actdt, b.row_id AS b_row_id, b.org AS b_org, b.status AS b_status
FROM case_activity a
LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tinsid, org
                                                       ORDER BY extrdt DESC NULLS FIRST, row_id DESC) rn
                          FROM assign_trail) WHERE rn = 1) b
  ON b.tinsid = a.actsid
"""


def attach_indicators(df: DataFrame, indicators: DataFrame, key: str = "actsid",
                      tinfs_col: str = "e_tinfs", how: str = "left") -> DataFrame:
    """Join indicator rows on entity and filing source; zeros where an entity has none.

    A matched row keeps its stored values, NULLs included.  ``how="inner"``
    drops activities without indicators (an empty table-function result).
    """
    c = indicators.select(F.col("tinsid").alias("_c_tinsid"), F.col("tinfs").alias("_c_tinfs"),
                          F.lit(True).alias("_c_hit"), "ind_941", F.col("mft").alias("c_mft"),
                          *INDICATOR_COUNTS, *INDICATOR_BALANCES)
    j = df.join(c, (df[key] == c._c_tinsid) & (df[tinfs_col] == c._c_tinfs), how)
    hit = F.col("_c_hit").isNotNull()
    filled = [F.when(hit, F.col(n)).otherwise(F.lit(0).cast("bigint")).alias(n) for n in INDICATOR_COUNTS]
    filled += [F.when(hit, F.col(n)).otherwise(F.lit(0).cast(DEC)).alias(n) for n in INDICATOR_BALANCES]
    keep = [x for x in j.columns if x not in (*INDICATOR_COUNTS, *INDICATOR_BALANCES, "_c_tinsid", "_c_tinfs", "_c_hit")]
    return j.select(*keep, *filled)


ATTACH_INDICATORS_SQL = """
SELECT a.actsid, a.roid, a.mft, a.actdt, c.ind_941,
       CASE WHEN c.tinsid IS NULL THEN 0 ELSE c.cnt_941 END AS cnt_941,
       CASE WHEN c.tinsid IS NULL THEN 0 ELSE c.cnt_941_14 END AS cnt_941_14,
       CASE WHEN c.tinsid IS NULL THEN 0 ELSE c.tdi_cnt_941 END AS tdi_cnt_941,
       CASE WHEN c.tinsid IS NULL THEN 0 ELSE c.bal_941 END::DECIMAL(18,2) AS bal_941,
       CASE WHEN c.tinsid IS NULL THEN 0 ELSE c.bal_941_14 END::DECIMAL(18,2) AS bal_941_14
FROM case_activity a JOIN case_entity e ON e.tinsid = a.actsid
LEFT JOIN case_indicators c ON c.tinsid = e.tinsid AND c.tinfs = e.tinfs
"""


def min_selection_codes(module: DataFrame) -> DataFrame:
    return module.groupBy(F.col("emodsid").alias("tinsid")).agg(F.min("selcode").alias("selcode"))


def min_selection_code(entity: DataFrame, module: DataFrame, key: str = "tinsid") -> DataFrame:
    """Smallest module selection code per entity (NULL when none); the scalar subquery as a join."""
    m = min_selection_codes(module).select(F.col("tinsid").alias("_m_tinsid"), "selcode")
    return entity.join(m, entity[key] == m._m_tinsid, "left").drop("_m_tinsid")


MIN_SELECTION_CODE_SQL = """
SELECT e.tinsid, (SELECT min(m.selcode) FROM case_module m WHERE m.emodsid = e.tinsid) AS selcode
FROM case_entity e
"""

PYRENT_CASECODES = ("201", "301", "401", "601")   # case codes eligible for the flag
PYRENT_MIN_ASSESSED = 10000                        # minimum total assessed amount
PYRENT_LEAD_DAYS = 150                             # days between assignment and due date


def pyrent_col(status: str = "b_status", segind: str = "b_segind", casecode: str = "casecode",
               totassd: str = "totassd", assnro: str = "b_assnro", max_due: str = "max_due"):
    cond = ((F.col(status) == "O") & in_segment(segind)
            & F.col(casecode).isin(*PYRENT_CASECODES)
            & (F.col(totassd) >= F.lit(PYRENT_MIN_ASSESSED).cast(DEC))
            & F.col(max_due).isNotNull()
            & (F.col(assnro) + F.expr(f"INTERVAL {PYRENT_LEAD_DAYS} DAYS") < F.col(max_due)))
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def module_facts(module: DataFrame, due_dates: DataFrame) -> DataFrame:
    """Per entity, in one pass over its modules: smallest selection code and latest open due date."""
    eligible = (F.col("status") == OPEN_MODULE) & F.col("mft").isin(list(DUE_DATE_MFTS))
    return (attach_due_date(module, due_dates)
            .groupBy(F.col("emodsid").alias("tinsid"))
            .agg(F.min("selcode").alias("selcode"), F.max(F.when(eligible, F.col("due"))).alias("max_due")))


def attach_module_facts(df: DataFrame, module: DataFrame, due_dates: DataFrame, key: str = "actsid",
                        trail_key: str = "b_tinsid") -> DataFrame:
    """``selcode`` by the entity and ``max_due`` by the latest trail's entity, from one module aggregate.

    The trail's entity is the activity's own whenever a trail row is attached,
    so one join on the entity serves both; ``max_due`` is NULL without trail.
    """
    m = module_facts(module, due_dates).select(F.col("tinsid").alias("_m_tinsid"), "selcode",
                                                F.col("max_due").alias("_m_max_due"))
    j = df.join(m, df[key] == m._m_tinsid, "left")
    return j.withColumn("max_due", F.when(F.col(trail_key) == F.col(key), F.col("_m_max_due"))).drop(
        "_m_tinsid", "_m_max_due")


def attach_max_due(df: DataFrame, module: DataFrame, due_dates: DataFrame, key: str = "b_tinsid") -> DataFrame:
    md = max_due_date(module, due_dates).select(F.col("tinsid").alias("_p_tinsid"), "max_due")
    return df.join(md, df[key] == md._p_tinsid, "left").drop("_p_tinsid")


def pyrent_flag(entity: DataFrame, trail: DataFrame, module: DataFrame, due_dates: DataFrame) -> DataFrame:
    """1 for entity-trail pairs open, in segment, eligible, large enough and assigned well before the due date."""
    j = entity_with_latest_trail(entity, trail, ("org", "status", "segind", "assnro", "row_id"))
    j = attach_max_due(j, module, due_dates)
    return j.select("tinsid", F.col("b_org").alias("org"), pyrent_col().alias("pyrent"))


PYRENT_FLAG_SQL = """
WITH b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tinsid, org
                                                       ORDER BY extrdt DESC NULLS FIRST, row_id DESC) rn
                          FROM assign_trail) WHERE rn = 1),
md AS (SELECT m.emodsid AS tinsid, max(d.due) AS max_due
       FROM case_module m LEFT JOIN due_dates d ON d.mft = m.mft AND d.period = m.period
       WHERE m.status = 'O' AND m.mft IN (1, 9, 11, 12, 13, 14, 16, 64) GROUP BY m.emodsid)
SELECT e.tinsid, b.org,
       CASE WHEN b.status = 'O' AND b.segind IN ('A','C','I') AND e.casecode IN ('201','301','401','601')
                 AND e.totassd >= 10000 AND md.max_due IS NOT NULL
                 AND b.assnro + INTERVAL 150 DAY < md.max_due THEN 1 ELSE 0 END AS pyrent
FROM case_entity e LEFT JOIN b ON b.tinsid = e.tinsid LEFT JOIN md ON md.tinsid = b.tinsid
"""
