"""The case activity snapshot and the queries that serve and check it.

``case_snapshot`` is one composed plan.  What is known of an entity (indicators, latest trail per
organisation, module facts, stored-function answers) is joined per entity, and its activities are
joined to that once, with the history of their assignees.

``legacy_case_view`` is the older parameterised query: the organisation is
applied to the trail *before* the outer join (so activities without trail
in that organisation stay), and age counts from the exact instant.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseframe.functions.columns import (
    activity_class, days_ago, hierarchy_bounds, in_hierarchy, midnight, sentinel_ts, ts_lit,
)
from caseframe.operators.derive import (
    closed_date_col, clean_entity_cols, effort_cols, indicator_label_cols, postal_zone, prefixed,
    risk_rank_col, segment_indicator_cols, trail_default_cols,
)
from caseframe.operators.filters import assignee_range_filter
from caseframe.operators.history import assignee_history, assignment_dates, latest_trail, resolve_status
from caseframe.operators.joins import attach_indicators, attach_latest_trail, attach_module_facts, pyrent_col
from caseframe.operators.lookups import assignee_picks, picked_date, queue_date, queue_pick, status_indicator
from caseframe.sources.catalog import spread


@dataclass
class CaseTables:
    """The inputs of the snapshot."""
    entity: DataFrame
    activity: DataFrame
    trail: DataFrame
    module: DataFrame
    indicators: DataFrame
    due_dates: DataFrame


@dataclass
class FunctionAnswers:
    """Answer tables of the stored functions the snapshot calls (see :mod:`caseframe.operators.lookups`)."""
    status_indicator: DataFrame   # (actsid, result)
    queue_date: DataFrame         # (tin, tintt, tinfs, assncff, assnro, result)
    pick_date: DataFrame          # (tin, tinfs, tintt, status, proid, roid, result)
    intl_pick: DataFrame          # (tin, tinfs, tintt, status, result)
    queue_pick: DataFrame         # (tin, tinfs, tintt, id, result)


SNAPSHOT_COLUMNS = (
    "roid", "tin", "tintt", "tinfs", "tinsid", "tpctrl", "tp", "tp2", "street", "city", "state", "zipcde",
    "actdt", "casecode", "subcode", "status", "ldind", "risk", "mft", "period", "m_type", "aroid", "assnro",
    "assncff", "bodcd", "amount", "rtnsec", "dispcd", "grpind", "form809", "rptcd", "cc", "tc", "extrdt",
    "typeid", "tsactcd", "totassd", "bal_941_14", "casegrade", "caseind", "naicscd", "prgname1", "prgname2",
    "ccnipselectcd", "cnt_941_14", "cnt_941", "tdi_cnt_941", "tdacnt", "tdicnt", "modcnt", "statind",
    "assnfld", "assnque", "closedt", "dt_dod", "xxdt", "initdt", "dt_oa", "dt_poa", "pickdt", "dvictcd",
    "qpickind", "fldhrs", "emphrs", "hrs", "tothrs", "ind_941", "formatted_ind_941", "hinfind", "ageind",
    "cauind", "pyrent", "pyrind", "fatcaind", "fedconind", "fedempind", "irsempind", "l903", "lfiind",
    "llcind", "rptind", "theftind", "inspcind", "oicaccyr", "arank", "tot_irp_inc", "emptouch", "lsttouch",
    "tottouch", "street2", "proid", "tot_inc_delq_yr", "prior_yr_ret_agi_amt", "txper_txpyr_amt",
    "prior_assgmnt_num", "agi_amt", "prior_assgmnt_act_dt", "bal_941", "selcode", "b_org",
)

# Entity columns shown unchanged, under the same name.
ENTITY_PASS_THROUGH = (
    "city", "state", "ldind", "risk", "assncff", "bodcd", "totassd", "caseind", "prgname1", "prgname2",
    "ccnipselectcd", "dt_oa", "dt_poa", "dvictcd", "hinfind", "fatcaind", "fedconind", "fedempind",
    "irsempind", "l903", "llcind", "theftind", "inspcind", "oicaccyr", "agi_amt",
)
# Activity columns shown unchanged.
ACTIVITY_PASS_THROUGH = ("roid", "tin", "tintt", "tinfs", "actdt", "subcode", "mft", "period", "aroid",
                         "amount", "rtnsec", "grpind", "form809", "rptcd", "cc", "tc", "extrdt", "typeid",
                         "tsactcd")
# Latest-trail columns shown unchanged.
TRAIL_PASS_THROUGH = ("assnfld", "xxdt", "initdt", "emptouch", "lsttouch")
# Output columns that are always zero in this version of the snapshot.
CONSTANT_ZEROS = ("tot_irp_inc", "tot_inc_delq_yr", "prior_yr_ret_agi_amt", "txper_txpyr_amt",
                  "prior_assgmnt_num")


def snapshot_columns(df: DataFrame, *more: str) -> DataFrame:
    """Final order and names of the 100 snapshot columns from the joined row, and those named in ``more``.

    Expects activity columns unprefixed, entity columns as ``e_*``, the
    latest trail as ``b_*``, indicator columns, and ``status``, ``assnro``,
    ``selcode``, ``max_due``, ``statind``, ``assnque``, ``pickdt``, ``qpickind``.
    """
    def e(n: str) -> Column:
        return F.col(f"e_{n}")

    def b(n: str) -> Column:
        return F.col(f"b_{n}")

    cols: dict[str, Column] = {c: F.col(c) for c in ACTIVITY_PASS_THROUGH}
    cols.update({c: e(c) for c in ENTITY_PASS_THROUGH})
    cols.update({c: b(c) for c in TRAIL_PASS_THROUGH})
    cols.update({c: F.col(c) for c in ("status", "assnro", "statind", "assnque", "pickdt", "qpickind",
                                       "selcode", "ind_941", "cnt_941", "cnt_941_14", "tdi_cnt_941",
                                       "bal_941", "bal_941_14")})
    cols.update(clean_entity_cols(e("tpctrl"), e("tp"), e("tp2"), e("street"), e("street2"), e("dt_dod")))
    cols.update(trail_default_cols("b_"))
    cols.update(effort_cols(b("org"), e("ccphrs"), e("ccptouch"), e("tothrs"), b("emphrs"), e("tottouch"),
                            b("emptouch")))
    cols.update(segment_indicator_cols(b("segind"), e("ageind"), e("pyrind"), e("rptind")))
    cols.update(indicator_label_cols(F.col("ind_941"), e("pdtind"), e("lfiind")))
    cols.update({
        "tinsid": F.col("actsid"),
        "zipcde": postal_zone(e("zipcde")),
        "casecode": F.col("code"),
        "m_type": F.col("typcd"),
        "dispcd": F.col("dispcode"),
        "casegrade": e("grade"),
        "closedt": closed_date_col(b("status"), b("closedt")),
        "pyrent": pyrent_col(status="b_status", segind="b_segind", casecode="e_casecode", totassd="e_totassd",
                             assnro="b_assnro", max_due="max_due"),
        "arank": risk_rank_col(e("risk"), e("arisk")),
        "prior_assgmnt_act_dt": sentinel_ts(),
        "b_org": b("org"),
    })
    cols.update({c: F.lit(0) for c in CONSTANT_ZEROS})
    return df.select(*[cols[c].alias(c) for c in SNAPSHOT_COLUMNS], *more)


# Entity columns the lookups use; the rest are attached after them.
JOIN_ENTITY_COLUMNS = ("tinsid", "tin", "tinfs", "tintt", "assncff", "city")
# What the snapshot shows of an entity's organisations, from the lookups and the latest trail.
FOLDED_COLUMNS = ("e_city", "e_assncff", "c_mft", "ind_941", "cnt_941", "cnt_941_14", "tdi_cnt_941", "bal_941", "bal_941_14",
                  "selcode", "max_due", "statind", "assnque", "qpickind",
                  *[f"b_{c}" for c in ("org", "status", "segind", "assnro", "closedt", "proid", "naicscd", "tdacnt", "tdicnt",
                                       "fldhrs", "emphrs", "hrs", *TRAIL_PASS_THROUGH)])


def case_facts(t: CaseTables, answers: FunctionAnswers, org: str | None = None,
               orgs: Sequence[str] | None = None, fold: bool = False) -> DataFrame:
    """All that doesn't depend on an activity: a row per entity, indicator row and organisation with trail.

    ``org`` filters the trail before the outer join (legacy form).  ``orgs`` gives the legacy form for several
    organisations at once: a row for each, named in ``for_org``, with or without trail there.  The lookups run on narrow rows;
    the entity's display columns are attached by a last join on its unique key.  ``fold`` gives a row per entity, with
    ``FOLDED_COLUMNS`` of all its rows as the list ``folded``.
    """
    f = prefixed(t.entity.select(*JOIN_ENTITY_COLUMNS), "e_")
    f = attach_indicators(f, t.indicators, key="e_tinsid", tinfs_col="e_tinfs")
    if orgs is None:
        f = attach_latest_trail(f, t.trail, org=org, key="e_tinsid")
    else:
        f = f.withColumn("for_org", F.explode(F.array(*map(F.lit, orgs))))
        b = prefixed(latest_trail(t.trail.filter(F.col("org").isin(*orgs))), "b_")
        f = f.join(b, (f.e_tinsid == b.b_tinsid) & (f.for_org == b.b_org), "left")
    f = attach_module_facts(f, t.module, t.due_dates, key="e_tinsid", trail_key="b_tinsid")
    f = status_indicator(f, answers.status_indicator, key="e_tinsid")
    f = queue_date(f, answers.queue_date)
    f = queue_pick(f, answers.intl_pick, answers.queue_pick)
    if fold:
        f = f.groupBy("e_tinsid").agg(F.collect_list(F.struct(*FOLDED_COLUMNS)).alias("folded"))
    shown = t.entity.select(F.col("tinsid").alias("_shown_tinsid"),
                            *[F.col(c).alias(f"e_{c}") for c in t.entity.columns if c not in JOIN_ENTITY_COLUMNS])
    return f.join(shown, f.e_tinsid == shown._shown_tinsid, "inner").drop("_shown_tinsid")


def case_rows(t: CaseTables, answers: FunctionAnswers, org: str | None = None,
              hierarchy: tuple[int, int] | None = None, since: datetime | None = None,
              orgs: Sequence[str] | None = None, fold: bool = False) -> DataFrame:
    """The joined snapshot rows before the final projection; with ``fold`` a row per activity, for :func:`unfolded`.

    Activities go through three joins: what is known of either assignee (history, pick dates), and last the
    facts of their entity, so that wide rows aren't shuffled.  An activity's class, which picks its status
    and assignment date, comes from the indicator row's ``mft``, not from its own.  ``hierarchy`` =
    (level, value) and ``since`` filter activities early, so that they reach the Parquet scan.
    """
    a = assignee_range_filter(t.activity)
    if hierarchy is not None:
        a = a.filter(in_hierarchy("roid", *hierarchy))
    if since is not None:
        a = a.filter(F.col("actdt") >= ts_lit(since))
    picks = assignee_picks(a, t.entity, latest_trail(t.trail, payload=["status", "proid"]), answers.pick_date)
    pair = F.struct("tinsid", "roid").alias("pair")   # equal also where both lack an assignee, who then has picks only
    known = assignee_history(t.trail).filter(F.col("roid").isNotNull()).unionByName(picks, allowMissingColumns=True)
    own = prefixed(known.groupBy(pair).agg(F.collect_set("answer").alias("picks"), *[
        F.max(c).alias(c) for c in ("status_0", "status_1", "assnro_0", "assnro_1")]), "r_")
    other = prefixed(assignment_dates(t.trail), "a_")
    a = spread(a)
    j = a.join(other, (a.actsid == other.a_tinsid) & (a.aroid == other.a_roid), "left")
    j = j.join(own, F.struct(F.col("actsid").alias("tinsid"), "roid") == own.r_pair, "left")
    facts = case_facts(t, answers, org, orgs, fold)
    j = j.join(facts, j.actsid == facts.e_tinsid, "inner")
    return j if fold else _with_class(j)


def _with_class(j: DataFrame) -> DataFrame:
    """Adds what depends on both the activity and its entity's facts: status, assignment date and pick date."""
    def of_class(name: str) -> Column:
        return F.when(activity_class("c_mft") == 0, F.col(f"{name}_0")).otherwise(F.col(f"{name}_1"))

    return j.withColumns({"status": F.coalesce(of_class("r_status"), F.lit("P")),
                          "assnro": F.greatest(of_class("r_assnro"), of_class("a_assnro")),
                          "pickdt": picked_date(F.col("r_picks"), F.col("b_status"), F.col("b_proid"))})


def case_snapshot(t: CaseTables, answers: FunctionAnswers) -> DataFrame:
    """The full 100-column snapshot: every activity with a valid assignee, per latest trail org."""
    return snapshot_columns(case_rows(t, answers))


def folded_snapshot(t: CaseTables, answers: FunctionAnswers) -> DataFrame:
    """The snapshot with one row per activity, which holds its organisations as a list.

    For shuffles: an activity and its entity travel once, not once per organisation.  :func:`unfolded` gives the snapshot.
    """
    return case_rows(t, answers, fold=True)


def unfolded(rows: DataFrame) -> DataFrame:
    """The rows of :func:`case_snapshot` from those of :func:`folded_snapshot`, in the same order and without a shuffle."""
    return snapshot_columns(_with_class(rows.select("*", F.inline("folded")).drop("folded")))


def legacy_case_view(t: CaseTables, answers: FunctionAnswers, org: str = "CF", level: int = 1, value: int = 2,
                     days: int = 730, as_of: datetime | str = "2024-07-01 09:30:00") -> DataFrame:
    """The legacy parameterised view: org inside the trail join, hierarchy filter, age from the exact instant."""
    return snapshot_columns(case_rows(t, answers, org=org, hierarchy=(level, value),
                                      since=days_ago(as_of, days, whole_days=False)))


def snapshot_query(snapshot: DataFrame, org: str = "CF", level: int = 1, value: int = 2, days: int = 730,
                   as_of: datetime | str = "2024-07-01 00:00:00") -> DataFrame:
    """Serve the stored snapshot: org equality (partition pruning), hierarchy range and age cutoff (pushed)."""
    lo, hi = hierarchy_bounds(level, value)
    return snapshot.filter((F.col("b_org") == org) & F.col("roid").between(lo, hi)
                           & (F.col("actdt") >= ts_lit(days_ago(as_of, days))))


# ---------------------------------------------------------------------------
# The status slice: the snapshot's serving query on its four key columns,
# computed straight from the base tables (no function answers needed).

SLICE_COLUMNS = ("tinsid", "roid", "aroid", "mft", "period", "actdt", "status", "b_org")


def _slice_base(entity: DataFrame, activity: DataFrame, trail: DataFrame) -> DataFrame:
    a = assignee_range_filter(activity.select("actsid", "roid", "aroid", "mft", "period", "actdt"))
    e = entity.select(F.col("tinsid").alias("_e_tinsid"))
    j = a.join(e, a.actsid == e._e_tinsid, "left_semi")
    return resolve_status(j, trail)


def with_trail_in(activity: DataFrame, trail: DataFrame, org: str) -> DataFrame:
    """Activities whose entity has a trail row in the organisation; only these need a status."""
    there = trail.filter(F.col("org") == org).select(F.col("tinsid").alias("_o_tinsid"))
    return activity.join(there, activity.actsid == there._o_tinsid, "left_semi")


def activity_status_slice(entity: DataFrame, activity: DataFrame, trail: DataFrame, org: str = "CF",
                          level: int = 1, value: int = 2, days: int = 730,
                          as_of: datetime | str = "2024-07-01 00:00:00") -> DataFrame:
    """Activities of one org and hierarchy branch in the last ``days`` whole days, with resolved status."""
    recent = activity.filter(in_hierarchy("roid", level, value) & (F.col("actdt") >= ts_lit(days_ago(as_of, days))))
    return _slice_base(entity, with_trail_in(recent, trail, org), trail).select(
        F.col("actsid").alias("tinsid"), "roid", "aroid", "mft", "period", "actdt", "status",
        F.lit(org).alias("b_org"))


ACTIVITY_STATUS_SLICE_SQL_TEMPLATE = """
WITH a AS (
  SELECT a.* FROM case_activity a
  WHERE ((a.roid BETWEEN 21011000 AND 35165899 AND a.roid % 1000000 BETWEEN 10000 AND 169999
          AND a.roid % 10000 BETWEEN 1000 AND 5899)
      OR (a.aroid BETWEEN 21011000 AND 35165899 AND a.aroid % 1000000 BETWEEN 10000 AND 169999
          AND a.aroid % 10000 BETWEEN 1000 AND 5899))
    AND EXISTS (SELECT 1 FROM case_entity e WHERE e.tinsid = a.actsid)
    AND {hier} AND a.actdt >= TIMESTAMP '{cutoff}'),
g AS (
  SELECT tinsid, roid, CASE WHEN segind IN ('A','C','I') THEN 1 ELSE 0 END AS seg_match,
         coalesce(max(extrdt), TIMESTAMP '1900-01-01 00:00:00') AS d
  FROM assign_trail GROUP BY ALL)
SELECT a.actsid AS tinsid, a.roid, a.aroid, a.mft, a.period, a.actdt,
       coalesce((SELECT t.status FROM g JOIN assign_trail t
                   ON t.tinsid = g.tinsid AND t.roid = g.roid AND t.extrdt = g.d
                  WHERE g.tinsid = a.actsid AND g.roid = a.roid
                    AND g.seg_match = CASE WHEN a.mft = 0 THEN 0 ELSE 1 END
                  ORDER BY t.row_id LIMIT 1), 'P') AS status,
       '{org}' AS b_org
FROM a WHERE EXISTS (SELECT 1 FROM assign_trail t WHERE t.tinsid = a.actsid AND t.org = '{org}')
"""


def activity_status_slice_sql(org: str = "CF", level: int | None = 1, value: int = 2, days: int = 730,
                              as_of: datetime | str = "2024-07-01 00:00:00") -> str:
    hier = "TRUE" if level is None else f"a.roid // {10 ** (8 - level)} = {value}"
    cutoff = days_ago(as_of, days).strftime("%Y-%m-%d %H:%M:%S")
    return ACTIVITY_STATUS_SLICE_SQL_TEMPLATE.format(hier=hier, cutoff=cutoff, org=org)


ACTIVITY_STATUS_SLICE_SQL = activity_status_slice_sql()


def age_histogram(entity: DataFrame, activity: DataFrame, trail: DataFrame, org: str = "CF", days: int = 730,
                  as_of: datetime | str = "2024-07-01 00:00:00") -> DataFrame:
    """Slice rows (no hierarchy filter) counted per age in days from midnight of ``as_of``, ascending."""
    base = _slice_base(entity, activity.filter(F.col("actdt") >= ts_lit(days_ago(as_of, days))), trail)
    b = attach_latest_trail(base, trail.filter(F.col("org") == org), key="actsid", trail_cols=("org", "row_id"),
                            how="left_semi")
    age = (F.timestamp_diff("MICROSECOND", F.col("actdt"), ts_lit(midnight(as_of))) / 86_400_000_000.0)
    return (b.groupBy(age.cast("double").alias("age_days")).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("age_days") <= days).orderBy("age_days"))


def age_histogram_sql(org: str = "CF", days: int = 730, as_of: datetime | str = "2024-07-01 00:00:00") -> str:
    mid = midnight(as_of).strftime("%Y-%m-%d %H:%M:%S")
    return f"""
SELECT CAST((epoch_us(TIMESTAMP '{mid}') - epoch_us(actdt)) / 86400000000.0 AS DOUBLE) AS age_days,
       CAST(count(*) AS BIGINT) AS rows
FROM ({activity_status_slice_sql(org, None, 0, days, as_of)})
GROUP BY 1 HAVING age_days <= {days} ORDER BY age_days
"""


AGE_HISTOGRAM_SQL = age_histogram_sql()

# Parameter sets of the cutover check: (set_id, org, level, value, days).
PARITY_SETS = ((1, "CF", 1, 2, 730), (2, "CF", 2, 21, 365), (3, "CP", 1, 2, 730), (4, "AD", 1, 3, 730),
               (5, "AD", 2, 30, 90))
SLICE_KEY = ("tinsid", "roid", "aroid", "mft", "period")


def slice_parity_report(spark: SparkSession, entity: DataFrame, activity: DataFrame, trail: DataFrame,
                        sets: Sequence[tuple[str | int, ...]] = PARITY_SETS,
                        as_of: datetime | str = "2024-07-01 09:30:00") -> DataFrame:
    """Legacy view slice against snapshot slice for several parameter sets, with a verdict per set.

    All sets run in one plan: each activity is expanded once per distinct
    hierarchy level and equi-joined to the (small, caller-given) parameter
    table on its id prefix, then to the latest trail of the set's org.
    """
    params = spark.createDataFrame([tuple(s) for s in sets],
                                   "set_id INT, org STRING, level INT, value BIGINT, days INT")
    levels = sorted({int(s[2]) for s in sets})
    for lv in levels:
        hierarchy_bounds(lv, 0)
    oldest = min(days_ago(as_of, int(s[4])) for s in sets)  # midnight: the earlier of the two cutoffs
    base = _slice_base(entity, activity.filter(F.col("actdt") >= ts_lit(oldest)), trail)
    prefix = F.explode(F.array(*[F.struct(F.lit(lv).alias("level"),
                                          F.floor(F.col("roid") / (10 ** (8 - lv))).cast("bigint").alias("value"))
                                 for lv in levels])).alias("_p")
    expanded = base.select("*", prefix).select("*", "_p.level", "_p.value").drop("_p")
    per_set = expanded.join(F.broadcast(params), ["level", "value"], "inner")
    # An entity has a latest trail row for an org exactly when it has any trail row there.
    has_trail = (trail.select(F.col("tinsid").alias("_h_tinsid"), F.col("org").alias("_h_org")).distinct()
                 .withColumn("_trail", F.lit(True)))
    rows = per_set.join(has_trail, (per_set.actsid == has_trail._h_tinsid) & (per_set.org == has_trail._h_org),
                        "left")
    instant = ts_lit(as_of) - F.make_dt_interval(days=F.col("days"))
    whole = ts_lit(midnight(as_of)) - F.make_dt_interval(days=F.col("days"))
    left = F.col("actdt") >= instant
    right = F.col("_trail").isNotNull() & (F.col("actdt") >= whole)
    tagged = rows.filter(left | right).select("set_id", "org", F.col("actsid").alias("tinsid"), "roid", "aroid",
                                              "mft", "period", left.alias("_l"), right.alias("_r"))
    per_key = tagged.groupBy("set_id", "org", *SLICE_KEY).agg(
        F.count_if("_l").alias("_nl"), F.count_if("_r").alias("_nr"))
    summary = per_key.groupBy("set_id", "org").agg(
        F.sum("_nl").cast("bigint").alias("left_rows"), F.sum("_nr").cast("bigint").alias("right_rows"),
        F.count_if((F.col("_nl") > 0) & (F.col("_nr") == 0)).alias("left_only"),
        F.count_if((F.col("_nr") > 0) & (F.col("_nl") == 0)).alias("right_only"))
    out = params.select("set_id", "org").join(summary, ["set_id", "org"], "left").select(
        "set_id", "org", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ("left_rows", "right_rows", "left_only", "right_only")])
    return out.withColumn("passed", (F.col("left_rows") == F.col("right_rows")) & (F.col("left_only") == 0)
                          & (F.col("right_only") == 0)).orderBy("set_id")


def slice_parity_report_sql(sets=PARITY_SETS, as_of: datetime | str = "2024-07-01 09:30:00") -> str:
    parts = []
    for sid, org, level, value, days in sets:
        right = activity_status_slice_sql(org, level, value, days, as_of)
        exact = days_ago(as_of, days, whole_days=False).strftime("%Y-%m-%d %H:%M:%S.%f")
        left = f"""
SELECT a.actsid AS tinsid, a.roid, a.aroid, a.mft, a.period FROM case_activity a
WHERE ((a.roid BETWEEN 21011000 AND 35165899 AND a.roid % 1000000 BETWEEN 10000 AND 169999
        AND a.roid % 10000 BETWEEN 1000 AND 5899)
    OR (a.aroid BETWEEN 21011000 AND 35165899 AND a.aroid % 1000000 BETWEEN 10000 AND 169999
        AND a.aroid % 10000 BETWEEN 1000 AND 5899))
  AND EXISTS (SELECT 1 FROM case_entity e WHERE e.tinsid = a.actsid)
  AND a.roid // {10 ** (8 - level)} = {value} AND a.actdt >= TIMESTAMP '{exact}'"""
        parts.append(f"""
SELECT {sid} AS set_id, '{org}' AS org,
  (SELECT count(*) FROM ({left})) AS left_rows,
  (SELECT count(*) FROM ({right})) AS right_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM ({left}) EXCEPT SELECT tinsid, roid, aroid, mft, period FROM ({right}))) AS left_only,
  (SELECT count(*) FROM (SELECT DISTINCT tinsid, roid, aroid, mft, period FROM ({right}) EXCEPT SELECT * FROM ({left}))) AS right_only""")
    union = "\nUNION ALL\n".join(parts)
    return f"""
SELECT CAST(set_id AS INTEGER) AS set_id, org, CAST(left_rows AS BIGINT) AS left_rows,
       CAST(right_rows AS BIGINT) AS right_rows, CAST(left_only AS BIGINT) AS left_only,
       CAST(right_only AS BIGINT) AS right_only,
       left_rows = right_rows AND left_only = 0 AND right_only = 0 AS passed
FROM ({union}) ORDER BY set_id
"""


SLICE_PARITY_REPORT_SQL = slice_parity_report_sql()


def cutover_value_check(legacy: CaseTables, current: CaseTables, answers: FunctionAnswers,
                        sets: Sequence[tuple[str | int, ...]] = PARITY_SETS,
                        as_of: datetime | str = "2024-07-01 09:30:00") -> DataFrame:
    """Which snapshot columns would show other values than the legacy view, for each parameter set.

    The legacy view of all sets is one plan over ``legacy``, the snapshot one over ``current``.  Returns ``set_id``, ``column``,
    ``keys`` (distinct keys on both sides), ``differing`` (those whose sets of distinct values differ) and ``passed``.
    NULL is a value like any other, also in keys.  Rows are shuffled by their key before they are grouped: a row takes
    far less room than the sets of values that it starts.
    """
    values = [c for c in SNAPSHOT_COLUMNS if c not in SLICE_KEY]
    branch = F.lit(False)
    for _, _, level, value, _ in sets:
        branch = branch | in_hierarchy("roid", level, value)
    oldest = min(days_ago(as_of, s[4]) for s in sets)

    def side(t: CaseTables, whole_days: bool, **form) -> DataFrame:
        """The rows of each set, by its organisation, branch and age."""
        t = replace(t, activity=t.activity.filter(branch & (F.col("actdt") >= ts_lit(oldest))))
        rows = case_rows(t, answers, **form)
        org = "for_org" if form else "b_org"
        within = [F.when((F.col(org) == s[1]) & in_hierarchy("roid", s[2], s[3])
                         & (F.col("actdt") >= ts_lit(days_ago(as_of, s[4], whole_days))), F.lit(s[0])) for s in sets]
        rows = rows.withColumn("_sets", F.array_compact(F.array(*within))).filter(F.size("_sets") > 0)
        return snapshot_columns(rows, "_sets").withColumn("_legacy", F.lit(not whole_days))

    rows = side(legacy, False, orgs=sorted({s[1] for s in sets})).unionByName(side(current, True))
    both = rows.repartition(*SLICE_KEY).withColumn("set_id", F.explode("_sets")).drop("_sets")
    held = both.groupBy("set_id", *SLICE_KEY).agg(
        F.min("_legacy").alias("_new"), F.max("_legacy").alias("_old"),
        *[F.collect_set(F.when(F.col("_legacy") == old, F.struct(c))).alias(f"{c}_{old}") for c in values for old in (True, False)])
    shared = held.filter(F.col("_old") & ~F.col("_new"))
    counted = shared.groupBy("set_id").agg(F.count("*").alias("keys"), *[
        F.count_if(F.sort_array(f"{c}_True") != F.sort_array(f"{c}_False")).alias(c) for c in values])
    figures = counted.select("set_id", "keys", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("differing")) for c in values])).alias("_c")).select("set_id", "_c.*", "keys")
    every = legacy.entity.sparkSession.createDataFrame([(s[0], c) for s in sets for c in values], "set_id INT, column STRING")
    return every.join(figures, ["set_id", "column"], "left").fillna(0, ["keys", "differing"]).select(
        "set_id", "column", "keys", "differing", (F.col("differing") == 0).alias("passed"))
