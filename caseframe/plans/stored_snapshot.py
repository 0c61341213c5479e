"""Jobs around the stored case snapshot and the function answers it uses.

The answers of the case database's stored functions are read from four tables, one row for
each tuple of arguments.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseframe.operators import derive, history, joins, lookups
from caseframe.plans import snapshot as snap
from caseframe.plans.jobs import normalised_select
from caseframe.session import work_path
from caseframe.sources import sinks
from caseframe.sources.catalog import Tables


def case_tables(spark: SparkSession, tables_dir: str) -> snap.CaseTables:
    t = Tables(spark, tables_dir)
    return snap.CaseTables(t.entity, t.activity, t.trail, t.module, t.indicators, t.due_dates)


def function_answers(spark: SparkSession, tables_dir: str) -> snap.FunctionAnswers:
    """International pick ids don't depend on the assignees: they stand in the rows whose ``proid`` and ``roid`` are 0."""
    status, queue, pick, queue_pick = (spark.read.parquet(f"{tables_dir}/answer_{name}.parquet")
                                       for name in ("statind", "assnque", "pick", "qpick"))
    return snap.FunctionAnswers(
        status_indicator=status.withColumnRenamed("statind", "result"),
        queue_date=queue.withColumnRenamed("assnque", "result"),
        pick_date=pick.drop("pickid").withColumnRenamed("pickdt", "result"),
        intl_pick=pick.filter("proid = 0 AND roid = 0").select("tin", "tinfs", "tintt", "status",
                                                               F.col("pickid").alias("result")),
        queue_pick=queue_pick.withColumnsRenamed({"pickid": "id", "qpick": "result"}))


def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    j = joins.entity_activity_join(t.entity, t.activity)
    return joins.attach_latest_trail(j, t.trail, key="actsid")


def status_indicator_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = lookups.status_indicator(_joined(spark, tables_dir), function_answers(spark, tables_dir).status_indicator)
    return j.select("actsid", "roid", "b_org", "b_status", "statind")


def queue_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = lookups.queue_date(_joined(spark, tables_dir), function_answers(spark, tables_dir).queue_date)
    return j.select("actsid", "roid", "b_org", "b_segind", "b_assnro", "assnque")


def pick_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = lookups.pick_date(_joined(spark, tables_dir), function_answers(spark, tables_dir).pick_date)
    return j.select("actsid", "roid", "b_org", "pickdt")


def queue_pick_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    answers = function_answers(spark, tables_dir)
    j = lookups.queue_pick(_joined(spark, tables_dir), answers.intl_pick, answers.queue_pick)
    return j.select("actsid", "roid", "b_org", "qpickind")


def snapshot_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100-column snapshot, not stored."""
    return snap.case_snapshot(case_tables(spark, tables_dir), function_answers(spark, tables_dir))


def legacy_case_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snap.legacy_case_view(case_tables(spark, tables_dir), function_answers(spark, tables_dir))


def snapshot_target(spark: SparkSession, tables_dir: str) -> str:
    """The stored snapshot of one folder of tables (a build from other tables is never served)."""
    tag = hashlib.sha1(os.path.normpath(tables_dir).encode()).hexdigest()[:12]
    return work_path(spark, "case_snapshot", tag)


def case_snapshot_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the snapshot, store it as a new version, and read it back; readers switch at the commit marker."""
    target = snapshot_target(spark, tables_dir)
    rows = snap.folded_snapshot(case_tables(spark, tables_dir), function_answers(spark, tables_dir))
    sinks.snapshot_refresh(rows, target, snap.unfolded)
    return sinks.read_versioned(spark, target)


def _ensure_snapshot(spark: SparkSession, tables_dir: str) -> str:
    target = snapshot_target(spark, tables_dir)
    if not sinks.committed_versions(spark, target):
        case_snapshot_build_job(spark, tables_dir)
    return target


def case_snapshot_refresh_org_job(spark: SparkSession, tables_dir: str, org: str | None = "CP") -> DataFrame:
    """Rebuild one organisation's part of the stored snapshot, from the activities of entities with trail there.

    ``None`` names the rows without an organisation.  They may lack any trail, so all activities are read for them.
    """
    target = _ensure_snapshot(spark, tables_dir)
    t = case_tables(spark, tables_dir)
    if org is not None:
        path = f"{target}-work/{uuid.uuid4().hex}/activities"   # stored, since the snapshot reads them more than once
        snap.with_trail_in(t.activity, t.trail, org).write.parquet(path)
        t = replace(t, activity=spark.read.schema(t.activity.schema).parquet(path))
    sinks.snapshot_refresh_org(snap.case_snapshot(t, function_answers(spark, tables_dir)), target, org)
    return sinks.read_versioned(spark, target)


def snapshot_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving query over the stored snapshot (built first when none is stored)."""
    target = _ensure_snapshot(spark, tables_dir)
    return snap.snapshot_query(sinks.read_versioned(spark, target), org="CF", level=1, value=2, days=730,
                               as_of="2024-07-01 00:00:00")


def cutover_value_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Before cutover: columns in which the snapshot differs from the legacy view on the replica's entities."""
    now = case_tables(spark, tables_dir)
    return snap.cutover_value_check(replace(now, entity=Tables(spark, tables_dir).replica), now, function_answers(spark, tables_dir))


#: Searches by date (June 2024), assignee and entity: the column, its least and its greatest value.
SEARCHES = {
    "date": ("actdt", datetime(2024, 6, 1), datetime(2024, 6, 30, 23, 59, 59, 999999)),
    "assignee": ("roid", 26133700, 26133799),
    "entity": ("tinsid", 3000000017, 3000000017),
}


def snapshot_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the snapshot so that searches by date, assignee or entity alone read few files, and report how few."""
    target = f"{snapshot_target(spark, tables_dir)}-search"
    t = case_tables(spark, tables_dir)
    sinks.write_for_search(snap.folded_snapshot(t, function_answers(spark, tables_dir)), target, ["actdt", "roid", "actsid"],
                           like=t.activity, unfold=snap.unfolded)
    return sinks.files_to_read(sinks.read_versioned(spark, target), SEARCHES)


#: So many changed entities are sent to every task (8 bytes each), so that the rows of the others stay where they are.
FEW_ENTITIES = 1_000_000


def update_snapshot(target: str, before: snap.CaseTables, now: snap.CaseTables, answers: snap.FunctionAnswers) -> DataFrame:
    """Bring the stored snapshot up to date after entities changed; returns the changes by entity.

    ``before`` and ``now`` differ in their entities only.  Rows are built for the entities that are new, gone or changed, and
    compared with their stored ones.  If any differ, a new version is committed: the other entities' stored rows
    as they are, and the new rows.  Returns ``tinsid``, ``removed`` and ``added`` (rows that only the old or the new
    version has, repeats counted) for each entity whose rows change.
    """
    spark = now.entity.sparkSession
    old, new = (t.entity.select("tinsid", F.struct(*now.entity.columns).alias(side)) for t, side in ((before, "old"), (now, "new")))
    path = f"{target}-work/{uuid.uuid4().hex}"
    (old.join(new, "tinsid", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select("tinsid")
     .write.parquet(f"{path}/entities"))
    affected = spark.read.parquet(f"{path}/entities")

    def only(df: DataFrame, key: str) -> DataFrame:
        return df.join(affected, df[key] == affected.tinsid, "left_semi")

    part = snap.CaseTables(only(now.entity, "tinsid"), only(now.activity, "actsid"), only(now.trail, "tinsid"),
                           only(now.module, "emodsid"), only(now.indicators, "tinsid"), now.due_dates)
    snap.case_snapshot(part, answers).write.parquet(f"{path}/rows")
    stored, built = sinks.read_versioned(spark, target), spark.read.parquet(f"{path}/rows")
    columns = list(snap.SNAPSHOT_COLUMNS)
    more = (only(stored, "tinsid").select(*columns, F.lit(-1).alias("_n"))
            .union(built.select(*columns, F.lit(1).alias("_n"))).groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0"))
    more.groupBy("tinsid").agg(F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("removed"),
                               F.sum(F.greatest("_n", F.lit(0))).alias("added")).write.parquet(f"{path}/changes")
    changes = spark.read.parquet(f"{path}/changes")
    changed = changes.count()
    if changed:
        ids = changes.select("tinsid")
        few = changed <= FEW_ENTITIES
        kept = stored.join(F.broadcast(ids) if few else ids, "tinsid", "left_anti").select(columns)
        new = built.join(ids, "tinsid", "left_semi").select(columns)
        if few:
            sinks.snapshot_replace_rows(kept, new, target)
        else:
            sinks.snapshot_refresh(kept.union(new), target)
    return changes


def snapshot_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the snapshot of the entities as the replica has them, then bring it up to date; returns the changes."""
    target = f"{snapshot_target(spark, tables_dir)}-update"
    now, answers = case_tables(spark, tables_dir), function_answers(spark, tables_dir)
    before = replace(now, entity=Tables(spark, tables_dir).replica)
    sinks.snapshot_refresh(snap.folded_snapshot(before, answers), target, snap.unfolded)
    return update_snapshot(target, before, now, answers)


_JOINED_SQL = """
WITH latest AS (
  SELECT tinsid, NULLIF(org, '') AS org, NULLIF(status, '') AS status, segind, assnro, proid, zipcde,
         row_number() OVER (PARTITION BY tinsid, NULLIF(org, '') ORDER BY extrdt DESC NULLS FIRST, row_id DESC) AS rn
  FROM assign_trail),
j AS (
  SELECT a.actsid, a.roid, e.tin, e.tintt, e.tinfs, e.assncff, e.city, b.org AS b_org, b.status AS b_status,
         NULLIF(b.segind, '') AS b_segind, b.assnro AS b_assnro, b.proid AS b_proid, b.zipcde AS b_zipcde
  FROM case_activity a JOIN case_entity e ON e.tinsid = a.actsid
  LEFT JOIN (SELECT * FROM latest WHERE rn = 1) b ON b.tinsid = a.actsid)
"""

STATUS_INDICATOR_SQL = f"""{_JOINED_SQL}
SELECT j.actsid, j.roid, b_org, b_status, CASE WHEN b_status = 'O' THEN s.statind ELSE 0 END AS statind
FROM j LEFT JOIN answer_statind s ON s.actsid = j.actsid
"""

QUEUE_DATE_SQL = f"""{_JOINED_SQL}
SELECT actsid, roid, b_org, b_segind, b_assnro,
       CASE WHEN b_segind IN ('A', 'C', 'I') THEN q.assnque ELSE b_assnro END AS assnque
FROM j LEFT JOIN answer_assnque q
  ON q.tin = j.tin AND q.tintt = j.tintt AND q.tinfs = j.tinfs AND q.assncff = j.assncff AND q.assnro = b_assnro
"""

PICK_DATE_SQL = f"""{_JOINED_SQL}
SELECT actsid, j.roid, b_org, date_trunc('day', p.pickdt) AS pickdt
FROM j LEFT JOIN answer_pick p
  ON p.tin = j.tin AND p.tinfs = j.tinfs AND p.tintt = j.tintt AND p.status = coalesce(b_status, 'P')
  AND p.proid = coalesce(b_proid, 0) AND p.roid = j.roid
"""

QUEUE_PICK_SQL = f"""{_JOINED_SQL}
SELECT actsid, k.roid, b_org, CASE WHEN q.qpick IS NULL THEN '0' WHEN q.qpick BETWEEN 0 AND 7
                                   THEN CAST(q.qpick AS VARCHAR) ELSE '?' END AS qpickind
FROM (SELECT j.*, CASE WHEN coalesce(b_zipcde, 0) = 0 OR city IN ('APO', 'FPO') THEN p.pickid
                       ELSE coalesce(b_proid, 0) END AS id
      FROM j LEFT JOIN answer_pick p
        ON p.proid = 0 AND p.roid = 0 AND p.tin = j.tin AND p.tinfs = j.tinfs AND p.tintt = j.tintt
        AND p.status = coalesce(b_status, 'P')) k
LEFT JOIN answer_qpick q ON q.tin = k.tin AND q.tinfs = k.tinfs AND q.tintt = k.tintt AND q.pickid = k.id
"""

# Every snapshot row, put together from the statements of its parts.
SNAPSHOT_SQL = f"""
WITH b AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tinsid, org ORDER BY extrdt DESC NULLS FIRST, row_id DESC) AS rn
                 FROM assign_trail) WHERE rn = 1),
e AS (SELECT {normalised_select('case_entity')} FROM case_entity),
act AS (
  SELECT {normalised_select('case_activity')} FROM case_activity
  WHERE (roid BETWEEN 21011000 AND 35165899 AND roid % 1000000 BETWEEN 10000 AND 169999
         AND roid % 10000 BETWEEN 1000 AND 5899)
     OR (aroid BETWEEN 21011000 AND 35165899 AND aroid % 1000000 BETWEEN 10000 AND 169999
         AND aroid % 10000 BETWEEN 1000 AND 5899)),
status AS ({history.STATUS_BY_SEGMENT_SQL}),
assigned AS ({history.MAX_ASSIGNMENT_BY_SEGMENT_SQL}),
que AS (SELECT DISTINCT actsid, b_org, assnque FROM ({QUEUE_DATE_SQL})),
stat AS (SELECT DISTINCT actsid, b_org, statind FROM ({STATUS_INDICATOR_SQL})),
pick AS (SELECT DISTINCT actsid, roid, b_org, pickdt FROM ({PICK_DATE_SQL})),
qpick AS (SELECT DISTINCT actsid, b_org, qpickind FROM ({QUEUE_PICK_SQL}))
SELECT a.roid, a.tin, a.tintt, a.tinfs, a.actsid AS tinsid, ce.tpctrl, ce.tp, ce.tp2, ce.street, e.city, e.state,
  z.zipcde_out AS zipcde, a.actdt, a.code AS casecode, a.subcode, coalesce(status.status, 'P') AS status, e.ldind, e.risk, a.mft, a.period,
  a.typcd AS m_type, a.aroid, greatest(own.max_assnro, other.max_assnro) AS assnro, e.assncff, e.bodcd, a.amount, a.rtnsec,
  a.dispcode AS dispcd, a.grpind, a.form809, a.rptcd, a.cc, a.tc, a.extrdt, a.typeid, a.tsactcd, e.totassd,
  CASE WHEN i.tinsid IS NULL THEN 0 ELSE i.bal_941_14 END AS bal_941_14, e.grade AS casegrade, e.caseind,
  coalesce(td.naicscd, ' ') AS naicscd, e.prgname1, e.prgname2, e.ccnipselectcd,
  CASE WHEN i.tinsid IS NULL THEN 0 ELSE i.cnt_941_14 END AS cnt_941_14,
  CASE WHEN i.tinsid IS NULL THEN 0 ELSE i.cnt_941 END AS cnt_941,
  CASE WHEN i.tinsid IS NULL THEN 0 ELSE i.tdi_cnt_941 END AS tdi_cnt_941,
  coalesce(td.tdacnt, 0) AS tdacnt, coalesce(td.tdicnt, 0) AS tdicnt, coalesce(td.modcnt, 0) AS modcnt, stat.statind,
  b.assnfld, que.assnque, coalesce(cd.closedt_out, TIMESTAMP '1900-01-01') AS closedt, ce.dt_dod, b.xxdt, b.initdt,
  e.dt_oa, e.dt_poa, pick.pickdt, e.dvictcd, qpick.qpickind, coalesce(td.fldhrs, 0) AS fldhrs,
  coalesce(td.emphrs, 0) AS emphrs, coalesce(td.hrs, 0) AS hrs, ef.tothrs_out AS tothrs, i.ind_941,
  CASE WHEN i.ind_941 = 0 THEN 'No' ELSE 'Yes' END AS formatted_ind_941, e.hinfind, si.ageind,
  CASE WHEN regexp_full_match(e.pdtind, '[0-9]+') THEN TRY_CAST(e.pdtind AS INTEGER) END AS cauind, py.pyrent,
  si.pyrind, e.fatcaind, e.fedconind, e.fedempind, e.irsempind, e.l903,
  CASE WHEN coalesce(e.lfiind, '') = '' THEN 0
       WHEN regexp_full_match(e.lfiind, '[0-9]+') THEN TRY_CAST(e.lfiind AS INTEGER) END AS lfiind,
  e.llcind, si.rptind, e.theftind, e.inspcind, e.oicaccyr, rr.arank, 0 AS tot_irp_inc, b.emptouch, b.lsttouch,
  ef.tottouch_out AS tottouch, ce.street2, coalesce(td.proid, 0) AS proid, 0 AS tot_inc_delq_yr,
  0 AS prior_yr_ret_agi_amt, 0 AS txper_txpyr_amt, 0 AS prior_assgmnt_num, e.agi_amt,
  TIMESTAMP '1900-01-01' AS prior_assgmnt_act_dt, CASE WHEN i.tinsid IS NULL THEN 0 ELSE i.bal_941 END AS bal_941,
  sel.selcode, b.org AS b_org
FROM act a JOIN e ON e.tinsid = a.actsid
JOIN ({derive.CLEAN_ENTITY_SQL}) ce ON ce.tinsid = e.tinsid
JOIN ({derive.NORMALIZE_POSTAL_CODE_SQL}) z ON z.tinsid = e.tinsid
JOIN ({derive.RISK_RANK_SQL}) rr ON rr.tinsid = e.tinsid
JOIN ({joins.MIN_SELECTION_CODE_SQL}) sel ON sel.tinsid = e.tinsid
LEFT JOIN case_indicators i ON i.tinsid = e.tinsid AND i.tinfs = e.tinfs
LEFT JOIN b ON b.tinsid = e.tinsid
LEFT JOIN ({derive.TRAIL_DEFAULTS_SQL}) td ON td.row_id = b.row_id
LEFT JOIN ({derive.CLOSED_DATE_SQL}) cd ON cd.row_id = b.row_id
JOIN ({derive.EFFORT_TOTALS_SQL}) ef ON ef.tinsid = e.tinsid AND ef.org IS NOT DISTINCT FROM b.org
JOIN ({derive.SEGMENT_INDICATORS_SQL}) si ON si.tinsid = e.tinsid AND si.org IS NOT DISTINCT FROM b.org
JOIN ({joins.PYRENT_FLAG_SQL}) py ON py.tinsid = e.tinsid AND py.org IS NOT DISTINCT FROM b.org
LEFT JOIN status ON status.tinsid = a.actsid AND status.roid = a.roid
  AND status.seg_match = CASE WHEN i.mft = 0 THEN 0 ELSE 1 END
LEFT JOIN assigned own ON own.tinsid = a.actsid AND own.roid = a.roid
  AND own.seg_match = CASE WHEN i.mft = 0 THEN 0 ELSE 1 END
LEFT JOIN assigned other ON other.tinsid = a.actsid AND other.roid = a.aroid
  AND other.seg_match = CASE WHEN i.mft = 0 THEN 0 ELSE 1 END
JOIN que ON que.actsid = a.actsid AND que.b_org IS NOT DISTINCT FROM b.org
JOIN stat ON stat.actsid = a.actsid AND stat.b_org IS NOT DISTINCT FROM b.org
JOIN pick ON pick.actsid = a.actsid AND pick.roid IS NOT DISTINCT FROM a.roid AND pick.b_org IS NOT DISTINCT FROM b.org
JOIN qpick ON qpick.actsid = a.actsid AND qpick.b_org IS NOT DISTINCT FROM b.org
"""
