"""Runnable jobs: each takes a session and the folder holding the case tables.

These are the entry points a scheduler or notebook calls.  Each reads the
tables it needs through the declared catalog (``''`` read as NULL), applies
the operators with the documented default parameters and returns a lazy
DataFrame; jobs that store a table write under the session's shared folder
(``spark.checkpoint.dir``) and return the table read back.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from caseframe.functions.columns import sentinel_ts
from caseframe.operators import caseload, derive, digests, filters, histograms, history, joins, logs, lookups
from caseframe.operators import reconcile, roles, rollup, stats
from caseframe.operators import trail_match as tm
from caseframe.plans import snapshot as snap
from caseframe.session import work_path
from caseframe.sources import sinks
from caseframe.sources.catalog import Tables, empty_to_null, scan_table, table_path, table_schema

# The replica comparison covers every entity column except the key and two
# columns the replica does not carry over.
REPLICA_EXCLUDED = ("tinsid", "arisk", "grade")


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _batch_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load job's log lines; the container filter is pushed into the scan."""
    return _t(spark, tables_dir).table("logs", where=F.col("container_name") == logs.BATCH_CONTAINER)


def _org_trail(spark: SparkSession, tables_dir: str, orgs) -> DataFrame:
    return _t(spark, tables_dir).table("trail", where=F.col("org").isin(list(orgs)))


# -- filters -----------------------------------------------------------------

def assignee_range_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.assignee_range_filter(_t(spark, tables_dir).activity).select(
        "actsid", "roid", "aroid", "mft", "period", "actdt")


def hierarchy_filter_job(spark: SparkSession, tables_dir: str, level: int = 6, value: int = 261337) -> DataFrame:
    return filters.hierarchy_filter(_t(spark, tables_dir).activity, "roid", level, value).select(
        "actsid", "roid", "aroid", "actdt")


def recency_filter_job(spark: SparkSession, tables_dir: str, days: int = 30,
                       as_of: str = "2024-06-15 12:00:00") -> DataFrame:
    return filters.recency_filter(_t(spark, tables_dir).activity, "actdt", days, as_of).select(
        "actsid", "roid", "actdt")


def role_lookup_job(spark: SparkSession, tables_dir: str, user: str = "00601") -> DataFrame:
    return filters.role_lookup(_t(spark, tables_dir).roles, user).select(
        "seid", "roid", "elevel", "eactive", "primary_roid", "podcd")


def log_search_job(spark: SparkSession, tables_dir: str, as_of: str = "2024-06-10 09:00:00") -> DataFrame:
    return filters.log_search(_batch_logs(spark, tables_dir), as_of=as_of).select("seq", "ts", "pod", "raw")


def session_triage_job(spark: SparkSession, tables_dir: str, sql_id: str = "7qh2kx9mzv0ab") -> DataFrame:
    sessions = _t(spark, tables_dir).table("sessions", where=F.col("sql_id") == sql_id)
    return filters.session_triage(sessions, sql_id).select(
        "sample_time", "sid", "serial", "logon_time", "machine", "program", "status", "event")


def invalid_date_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.invalid_date_scan(_t(spark, tables_dir).requests, "request_id", ["assndt"])


def suspect_trails_job(spark: SparkSession, tables_dir: str, orgs=("CF", "AD", "CP")) -> DataFrame:
    t = _t(spark, tables_dir)
    return tm.suspect_trails(_org_trail(spark, tables_dir, orgs), t.activity, orgs=orgs)


SUSPECT_TRAIL_SCHEMA = ("row_id BIGINT, tinsid BIGINT, roid BIGINT, status STRING, assnro TIMESTAMP_NTZ, "
                        "assnfld TIMESTAMP_NTZ, closedt TIMESTAMP_NTZ, extrdt TIMESTAMP_NTZ, org STRING")


def suspect_trail_export_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the suspect trail rows as CSV with a header (replacing earlier output) and read them back."""
    out = out or work_path(spark, "suspect_trail_export")
    sinks.write_csv_report(suspect_trails_job(spark, tables_dir), out)
    return sinks.read_csv_report(spark, out, StructType.fromDDL(SUSPECT_TRAIL_SCHEMA))


# -- projections ---------------------------------------------------------------

def clean_entity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive.clean_entity(_t(spark, tables_dir).entity)


def normalize_postal_code_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive.normalize_postal_code(_t(spark, tables_dir).entity.select("tinsid", "zipcde"))


def trail_defaults_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive.trail_defaults(_t(spark, tables_dir).trail)


def closed_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive.closed_date(_t(spark, tables_dir).trail)


def effort_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return derive.effort_totals(t.entity, t.trail)


def segment_indicators_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return derive.segment_indicators(t.entity, t.trail)


def risk_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive.risk_rank(_t(spark, tables_dir).entity)


def indicator_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return derive.indicator_labels(t.entity, t.indicators)


# -- trail history ---------------------------------------------------------------

def latest_trail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.latest_trail(_t(spark, tables_dir).trail, payload=["row_id", "extrdt"])


def latest_extract_by_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.latest_extract_by_segment(_t(spark, tables_dir).trail)


def max_assignment_by_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.max_assignment_by_segment(_t(spark, tables_dir).trail)


def status_by_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.status_by_segment(_t(spark, tables_dir).trail)


def status_tie_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.status_tie_audit(_t(spark, tables_dir).trail)


def resolve_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return history.resolve_status(t.activity.select("actsid", "roid", "mft"), t.trail)


def latest_assignment_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return history.latest_assignment_date(t.activity.select("actsid", "roid", "aroid", "mft"), t.trail)


# -- joins and lookups -----------------------------------------------------------

def entity_activity_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    j = joins.entity_activity_join(t.entity.select("tinsid", "tp", "state"),
                                   t.activity.select("actsid", "roid", "aroid", "mft", "actdt"))
    return j.select(F.col("actsid").alias("tinsid"), "roid", "aroid", "mft", "actdt",
                    F.col("e_tp").alias("tp"), F.col("e_state").alias("state"))


def attach_latest_trail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    j = joins.attach_latest_trail(t.activity.select("actsid", "roid", "mft", "actdt"), t.trail,
                                  trail_cols=("row_id", "org", "status"))
    return j.select("actsid", "roid", "mft", "actdt", "b_row_id", "b_org", "b_status")


def attach_indicators_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    j = joins.entity_activity_join(t.entity.select("tinsid", "tinfs"),
                                   t.activity.select("actsid", "roid", "mft", "actdt"))
    j = joins.attach_indicators(j, t.indicators, key="actsid", tinfs_col="e_tinfs")
    return j.select("actsid", "roid", "mft", "actdt", "ind_941", *joins.INDICATOR_COUNTS,
                    *joins.INDICATOR_BALANCES)


def min_selection_code_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return joins.min_selection_code(t.entity.select("tinsid"), t.module)


def attach_due_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return lookups.attach_due_date(t.module, t.due_dates).select("emodsid", "mft", "period", "status", "due")


def max_due_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return lookups.max_due_date(t.module, t.due_dates)


def pyrent_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return joins.pyrent_flag(t.entity, t.trail, t.module, t.due_dates)


def apply_distinct_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every activity with the quarter of its period, evaluated once per distinct period."""
    act = _t(spark, tables_dir).activity.select("actsid", "roid", "mft", "period")
    return lookups.apply_distinct(act, ["period"], lambda p: F.concat(F.year(p), F.lit("Q"), F.quarter(p)), "quarter")


def received_date(text: str) -> datetime:
    """A request's date as received, with or without a time; any other text is an error."""
    if not re.fullmatch(r"\d{2}/\d{2}/\d{4}( \d{2}:\d{2}:\d{2})?", text, re.ASCII):
        raise ValueError(f"not a date: {text!r}")
    return datetime.strptime(text, "%m/%d/%Y %H:%M:%S" if " " in text else "%m/%d/%Y")


def request_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's date, or a default where the text is missing or not a date."""
    requests = _t(spark, tables_dir).requests.select("request_id", "assndt")
    return lookups.apply_distinct_safely(requests, "assndt", received_date, "timestamp_ntz", "assigned",
                                         sentinel_ts()).select("request_id", "assigned", "failed")


def branch_caseload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return caseload.branch_caseload(_t(spark, tables_dir).trail)


def unstaffed_cases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return caseload.unstaffed_cases(t.trail, t.roles)


def overdue_balances_job(spark: SparkSession, tables_dir: str, as_of: str = "2024-07-01 00:00:00") -> DataFrame:
    t = _t(spark, tables_dir)
    return caseload.overdue_balances(t.trail, t.balance, t.due_dates, as_of)


def activity_holder_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return caseload.activity_holder(t.activity, t.trail)


def recurring_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.recurring_errors(_batch_logs(spark, tables_dir))


def session_peak_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.session_peak(_t(spark, tables_dir).sessions)


def column_histograms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoints of every column of the large case tables, as gathered after each refresh."""
    t = _t(spark, tables_dir)
    tables = {"case_activity": t.activity, "assign_trail": t.trail, "module_balance": t.balance}
    found = [histograms.column_histograms(df).select(F.lit(name).alias("table"), "*") for name, df in tables.items()]
    return found[0].union(found[1]).union(found[2])


def unfinished_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.unfinished_runs(_batch_logs(spark, tables_dir))


def normalized_minus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity rows the replica lacks, defaults aside: stored with all compared columns, the main ones returned."""
    t = _t(spark, tables_dir)
    cols = _replica_cols(t.entity)
    left, right = (reconcile.without_defaults(x, cols, {"predcd": "X", "pred_updt_cyc": -1}) for x in (t.entity, t.replica))
    path = work_path(spark, "normalized_minus", uuid.uuid4().hex)
    left.subtract(right).write.parquet(path)
    return spark.read.parquet(path).select(*reconcile.NORMALIZED_MINUS_COLUMNS)


# -- rollups -------------------------------------------------------------------

def module_rollup_job(spark: SparkSession, tables_dir: str, mft: int = 1,
                      cutoff: str = "2020-01-01 00:00:00") -> DataFrame:
    return rollup.module_rollup(_t(spark, tables_dir).balance, cutoff, mft)


def module_rollup_by_mft_job(spark: SparkSession, tables_dir: str,
                             cutoff: str = "2020-01-01 00:00:00") -> DataFrame:
    return rollup.module_rollup_by_mft(_t(spark, tables_dir).balance, cutoff)


def request_rollup_job(spark: SparkSession, tables_dir: str, mft: int = 1,
                       cutoff: str = "2020-01-01 00:00:00") -> DataFrame:
    t = _t(spark, tables_dir)
    return rollup.module_rollup(t.balance, cutoff, mft, keys=t.requests, key_col="tinsid")


# -- reconciliation --------------------------------------------------------------

def _replica_cols(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in REPLICA_EXCLUDED]


def count_parity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reconcile.count_parity(t.entity, t.replica)


def key_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reconcile.key_diff(t.entity, t.replica, ["tinsid"])


def replica_reconcile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    e = t.entity
    return reconcile.reconcile(e, t.replica, ["tinsid"], _replica_cols(e))


def replica_sync_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store the replica as it should be as a new version of ``target``; returns the changes this makes to it."""
    t = _t(spark, tables_dir)
    sinks.write_versioned(t.entity, target or work_path(spark, "replica_sync", "entity_replica"), sort_cols=["tinsid"])
    return reconcile.sync_changes(t.entity, t.replica, "tinsid")


def replica_digest_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changes that the replica needs, comparing only the entities of key ranges whose digests differ."""
    t = _t(spark, tables_dir)
    columns = [c for c in t.entity.columns if c != "tinsid"]
    return reconcile.sync_changes(*digests.differing_parts(t.entity, t.replica, ["tinsid"], columns), "tinsid")


def table_minus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct entity rows over the replica columns that the replica lacks."""
    t = _t(spark, tables_dir)
    e = t.entity
    return reconcile.table_minus(e, t.replica, _replica_cols(e))


def value_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sides of every shared entity key whose replica columns differ."""
    t = _t(spark, tables_dir)
    e = t.entity
    return reconcile.value_diff(e, t.replica, ["tinsid"], _replica_cols(e))


def slice_parity_report_job(spark: SparkSession, tables_dir: str, as_of: str = "2024-07-01 09:30:00") -> DataFrame:
    t = _t(spark, tables_dir)
    return snap.slice_parity_report(spark, t.entity, t.activity, t.trail, as_of=as_of)


# -- roles -------------------------------------------------------------------------

def role_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roles.role_conflicts(_t(spark, tables_dir).roles)


def role_conflicts_mixed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roles.role_conflicts_mixed(_t(spark, tables_dir).roles)


def role_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roles.role_details(_t(spark, tables_dir).roles)


def role_details_truncated_job(spark: SparkSession, tables_dir: str, max_bytes: int = 4000) -> DataFrame:
    return roles.role_details_truncated(_t(spark, tables_dir).roles, max_bytes=max_bytes)


def role_conflict_report_job(spark: SparkSession, tables_dir: str, max_bytes: int = 4000) -> DataFrame:
    return roles.role_conflict_report(_t(spark, tables_dir).roles, max_bytes=max_bytes)


def role_state_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roles.role_state_audit(_t(spark, tables_dir).roles)


def current_role_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roles.current_role(_t(spark, tables_dir).roles)


# -- trail matching ---------------------------------------------------------------

def trail_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return tm.trail_match(t.requests, t.trail)


def trail_match_dated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return tm.trail_match_dated(t.requests, t.trail)


def rank_trail_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return tm.rank_trail_candidates(t.requests, t.trail)


# -- logs and sessions -------------------------------------------------------------

def log_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_runs(_batch_logs(spark, tables_dir))


def run_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.run_messages(_batch_logs(spark, tables_dir))


def run_tail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.run_tail(_batch_logs(spark, tables_dir))


def run_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.run_summary(_batch_logs(spark, tables_dir))


def runs_with_error_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.runs_with_error(_batch_logs(spark, tables_dir))


def failed_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.failed_runs(_batch_logs(spark, tables_dir))


def daily_failed_runs_job(spark: SparkSession, tables_dir: str, as_of: str = "2024-06-10 09:00:00") -> DataFrame:
    return logs.failed_runs(filters.log_search(_batch_logs(spark, tables_dir), as_of=as_of))


def session_fanout_job(spark: SparkSession, tables_dir: str, min_sessions: int = 5) -> DataFrame:
    return stats.session_fanout(_t(spark, tables_dir).sessions, min_sessions)


# -- statistics ---------------------------------------------------------------------

def table_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.table_profile(_t(spark, tables_dir).entity)


def column_stats_approx_job(spark: SparkSession, tables_dir: str, empty_as_null: bool = False) -> DataFrame:
    """Sketched statistics of the largest tables, describing the stored values (``''`` kept by default)."""
    t = Tables(spark, tables_dir, empty_as_null=empty_as_null)
    return stats.column_stats_approx({"module_balance": t.balance, "case_activity": t.activity})


# -- slices of the snapshot -----------------------------------------------------------

def activity_status_slice_job(spark: SparkSession, tables_dir: str, org: str = "CF", level: int = 1,
                              value: int = 2, days: int = 730, as_of: str = "2024-07-01 00:00:00") -> DataFrame:
    t = _t(spark, tables_dir)
    return snap.activity_status_slice(t.entity, t.activity, t.trail, org, level, value, days, as_of)


def age_histogram_job(spark: SparkSession, tables_dir: str, org: str = "CF", days: int = 730,
                      as_of: str = "2024-07-01 00:00:00") -> DataFrame:
    t = _t(spark, tables_dir)
    return snap.age_histogram(t.entity, t.activity, t.trail, org, days, as_of)


# -- ingest and layout ----------------------------------------------------------------

def entity_ingest(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read raw entity files under the declared schema (failing on any other), normalise '' to NULL, write."""
    df = scan_table(spark, source, table_schema("case_entity"), empty_as_null=True, validate=True)
    df.write.mode("overwrite").parquet(target)
    return spark.read.schema(table_schema("case_entity")).parquet(target)


def entity_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = entity_ingest(spark, table_path(tables_dir, "case_entity"), work_path(spark, "entity_ingest"))
    return out.select("tinsid", "tp", "tpctrl", "street2", "zipcde", "totassd", "extrdt")


LAYOUT_YEAR = "actdt_year"


def write_activity_layout(activity: DataFrame, target: str) -> None:
    """Store activities partitioned by year of ``actdt``, files sorted by (actsid, roid); replaces earlier output."""
    sinks.write_table(activity.withColumn(LAYOUT_YEAR, F.year("actdt")), target,
                      partition_cols=[LAYOUT_YEAR], sort_cols=["actsid", "roid"])


def read_activity_layout(spark: SparkSession, target: str, year: int | None = None) -> DataFrame:
    """Read the laid-out activities; ``year`` prunes to that year's folder."""
    df = spark.read.schema(table_schema("case_activity").add(LAYOUT_YEAR, IntegerType())).parquet(target)
    if year is not None:
        df = df.filter(F.col(LAYOUT_YEAR) == year)
    return df.drop(LAYOUT_YEAR)


def activity_layout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = work_path(spark, "activity_layout")
    write_activity_layout(_t(spark, tables_dir).activity, target)
    return empty_to_null(read_activity_layout(spark, target))


def normalised_select(table: str, cols: list[str] | None = None) -> str:
    schema = table_schema(table)
    names = cols or schema.fieldNames()
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    return ", ".join(f"NULLIF({c}, '') AS {c}" if types[c] == "string" else c for c in names)


ENTITY_INGEST_SQL = (f"SELECT {normalised_select('case_entity', ['tinsid', 'tp', 'tpctrl', 'street2', 'zipcde', 'totassd', 'extrdt'])} "
                     "FROM case_entity")
ACTIVITY_LAYOUT_SQL = f"SELECT {normalised_select('case_activity')} FROM case_activity"
