"""Choosing the preferred trail row of an entity for a match request.

Preference: the request's own assignee first; status O, then C/T, then R,
then others; latest assignment date; earliest close date; earliest extract
stamp (NULL last); lowest row id.  Missing assignment and close dates count
as the 1900-01-01 sentinel.

The undated match needs no request-by-trail product: the best candidate of
each (entity, assignee) and of each entity are aggregated once, and a
request takes its own assignee's best if there is one.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseframe.functions.columns import micros_since_epoch, order_key, sentinel_ts
from caseframe.operators.filters import parse_received_date
from caseframe.operators.scan import prefix_scan

MATCH_ORGS = ("CF", "CP", "AD")     # organisations whose trail can be matched
EXCLUDED_STATUSES = ("E", "X")      # erased and excluded trail rows


def status_rank(c: Column) -> Column:
    return (F.when(c == "O", F.lit(1)).when(c.isin("C", "T"), F.lit(2))
            .when(c == "R", F.lit(3)).otherwise(F.lit(4)))


def match_candidates(trail: DataFrame, orgs: Sequence[str] = MATCH_ORGS, status: str | None = None) -> DataFrame:
    """Trail rows that may be matched: listed orgs, and one status or any but erased/excluded."""
    t = trail.filter(F.col("org").isin(list(orgs)))
    if status is not None:
        t = t.filter(F.col("status") == status)
    else:
        t = t.filter(F.col("status").isNotNull() & ~F.col("status").isin(*EXCLUDED_STATUSES))
    return t


def _preference(own: Column | None = None) -> list[tuple]:
    spec = [] if own is None else [(~own, True, True)]
    spec += [
        (status_rank(F.col("status")), True, True),
        (micros_since_epoch(F.coalesce(F.col("assnro"), sentinel_ts())), False, True),
        (micros_since_epoch(F.coalesce(F.col("closedt"), sentinel_ts())), True, True),
        (micros_since_epoch(F.col("extrdt")), True, True),
        (F.col("row_id"), True, True),
    ]
    return spec


def _best(df: DataFrame, keys: Sequence[str], own: Column | None = None) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.min(F.struct(order_key(_preference(own)).alias("k"), F.col("row_id"), F.col("status"),
                       F.col("roid").alias("t_roid"))).alias("_best"))


def trail_match(requests: DataFrame, trail: DataFrame, orgs: Sequence[str] = MATCH_ORGS) -> DataFrame:
    """One row per request: the first candidate's row_id, status and roid (NULL when none)."""
    cand = match_candidates(trail, orgs)
    own = _best(cand, ["tinsid", "roid"]).select(
        F.col("tinsid").alias("_o_tinsid"), F.col("roid").alias("_o_roid"), F.col("_best").alias("_own"))
    anyb = _best(cand, ["tinsid"]).select(F.col("tinsid").alias("_a_tinsid"), F.col("_best").alias("_any"))
    r = requests.select("request_id", "tinsid", "roid")
    j = (r.join(own, (r.tinsid == own._o_tinsid) & (r.roid == own._o_roid), "left")
         .join(anyb, r.tinsid == anyb._a_tinsid, "left"))
    best = F.coalesce(F.col("_own"), F.col("_any"))
    return j.select("request_id", best["row_id"].alias("row_id"), best["status"].alias("status"),
                    best["t_roid"].alias("roid"))


_CANDIDATES_SQL = """
SELECT q.request_id, q.roid AS q_roid, q.assndt, t.row_id, t.status, t.roid,
       t.assnro, t.assnfld, t.closedt, t.extrdt
FROM trail_requests q JOIN assign_trail t ON t.tinsid = q.tinsid
WHERE t.org IN ('CF','CP','AD') AND t.status IS NOT NULL AND t.status NOT IN ('E','X')
"""

_ORDER_SQL = """
ORDER BY CASE WHEN c.roid = c.q_roid THEN 0 ELSE 1 END,
         CASE c.status WHEN 'O' THEN 1 WHEN 'C' THEN 2 WHEN 'T' THEN 2 WHEN 'R' THEN 3 ELSE 4 END,
         coalesce(c.assnro, TIMESTAMP '1900-01-01') DESC, coalesce(c.closedt, TIMESTAMP '1900-01-01') ASC,
         c.extrdt ASC NULLS LAST, c.row_id ASC
"""

TRAIL_MATCH_SQL = f"""
WITH c AS ({_CANDIDATES_SQL}),
r AS (SELECT c.*, row_number() OVER (PARTITION BY c.request_id {_ORDER_SQL}) AS rk FROM c)
SELECT q.request_id, r.row_id, r.status, r.roid
FROM trail_requests q LEFT JOIN r ON r.request_id = q.request_id AND r.rk = 1
"""


def trail_match_dated(requests: DataFrame, trail: DataFrame, orgs: Sequence[str] = MATCH_ORGS,
                      date_col: str = "assndt") -> DataFrame:
    """``trail_match`` where the request's received date must be on or after the earlier of assnro and assnfld.

    An entity's requests and trail rows are put in date order together.  A running minimum then
    gives each request the preferred row so far, among all assignees and among its own, so no
    request is paired with trail rows.
    """
    best = F.struct(order_key(_preference()).alias("k"), "row_id", "status", F.col("roid").alias("t_roid"))
    rows = (match_candidates(trail, orgs).filter(F.col("assnro").isNotNull() & F.col("assnfld").isNotNull())
            .select("tinsid", "roid", F.least("assnro", "assnfld").alias("at"), F.lit(False).alias("asks"),
                    best.alias("best")))
    asked = requests.select("request_id", "tinsid", "roid", parse_received_date(date_col).alias("at"),
                            F.lit(True).alias("asks"))
    scopes = F.array(F.struct(F.lit(False).alias("own"), F.lit(0).cast("bigint").alias("assignee")),
                     F.struct(F.lit(True).alias("own"), F.col("roid").cast("bigint").alias("assignee")))
    events = (asked.unionByName(rows, allowMissingColumns=True)
              .select("request_id", "tinsid", "at", "asks", "best", F.inline(scopes))
              .dropna(subset=["tinsid", "at", "assignee"]))
    scanned = prefix_scan(events, ["tinsid", "own", "assignee"], [F.col("at"), F.col("asks")], [F.to_date("at")],
                          [("first", "min", F.col("best"), True)])
    found = (scanned.filter(F.col("asks") & F.col("first").isNotNull())
             .groupBy(F.col("request_id").alias("_b_id"))
             .agg(F.min(F.struct((~F.col("own")).alias("other"), "first"))["first"].alias("_best")))
    out = requests.select("request_id").join(found, F.col("request_id") == F.col("_b_id"), "left")
    return out.select("request_id", F.col("_best.row_id").alias("row_id"), F.col("_best.status").alias("status"),
                      F.col("_best.t_roid").alias("roid"))


TRAIL_MATCH_DATED_SQL = f"""
WITH q0 AS (
  SELECT request_id, coalesce(
      CASE WHEN regexp_full_match(assndt, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
           THEN try_strptime(assndt, '%m/%d/%Y %H:%M:%S') END,
      CASE WHEN regexp_full_match(assndt, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
           THEN try_strptime(assndt, '%m/%d/%Y') END) AS d
  FROM trail_requests),
c AS (SELECT x.* FROM ({_CANDIDATES_SQL}) x JOIN q0 ON q0.request_id = x.request_id
      WHERE q0.d IS NOT NULL AND x.assnro IS NOT NULL AND x.assnfld IS NOT NULL
        AND q0.d >= least(x.assnro, x.assnfld)),
r AS (SELECT c.*, row_number() OVER (PARTITION BY c.request_id {_ORDER_SQL}) AS rk FROM c)
SELECT q.request_id, r.row_id, r.status, r.roid
FROM trail_requests q LEFT JOIN r ON r.request_id = q.request_id AND r.rk = 1
"""


def rank_trail_candidates(requests: DataFrame, trail: DataFrame, orgs: Sequence[str] = MATCH_ORGS,
                          status: str | None = None) -> DataFrame:
    """Every eligible trail row of each request's entity with its 1-based rank in the preference order."""
    cand = match_candidates(trail, orgs, status).select(
        F.col("tinsid").alias("_c_tinsid"), "row_id", "status", "roid", "assnro", "closedt", "extrdt")
    r = requests.select("request_id", "tinsid", F.col("roid").alias("_q_roid"))
    pairs = r.join(cand, r.tinsid == cand._c_tinsid, "inner")
    own = F.coalesce(F.col("roid") == F.col("_q_roid"), F.lit(False))
    w = Window.partitionBy("request_id").orderBy(order_key(_preference(own)))
    return pairs.select("request_id", "row_id", F.row_number().over(w).alias("rank"), "status", "roid")


RANK_TRAIL_CANDIDATES_SQL = f"""
WITH c AS ({_CANDIDATES_SQL})
SELECT request_id, row_id, CAST(row_number() OVER (PARTITION BY c.request_id {_ORDER_SQL}) AS INTEGER) AS rank,
       status, roid
FROM c
"""


def suspect_trails(trail: DataFrame, activity: DataFrame, id_range: tuple[int, int] = (26133700, 26133799),
                   orgs: Sequence[str] = ("CF", "AD", "CP")) -> DataFrame:
    """Trail rows in ``orgs``, not erased or excluded, of entities with an activity under an assignee range."""
    ents = activity.filter(F.col("roid").between(*id_range)).select(F.col("actsid").alias("_e")).distinct()
    t = trail.filter(F.col("org").isin(list(orgs)) & F.col("status").isNotNull()
                     & ~F.col("status").isin(*EXCLUDED_STATUSES))
    return (t.join(ents, t.tinsid == ents._e, "left_semi")
            .select("row_id", "tinsid", "roid", "status", "assnro", "assnfld", "closedt", "extrdt", "org"))


SUSPECT_TRAILS_SQL = """
SELECT row_id, tinsid, roid, status, assnro, assnfld, closedt, extrdt, org FROM assign_trail
WHERE org IN ('CF','AD','CP') AND status NOT IN ('E','X')
  AND tinsid IN (SELECT actsid FROM case_activity WHERE roid BETWEEN 26133700 AND 26133799)
"""
