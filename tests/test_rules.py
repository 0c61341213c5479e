"""Hand-made cases for the rules a direct translation gets wrong (NULLs, ties, dates, markers)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caseframe.functions.columns import hierarchy_bounds
from caseframe.operators import derive, filters, history, joins, reconcile
from caseframe.operators import trail_match as tm
from caseframe.sources.catalog import empty_to_null

from tests.helpers import frame, ts


def test_empty_string_is_null_but_blank_is_kept(spark):
    df = spark.createDataFrame([("",), (" ",), ("x ",)], "s STRING")
    assert [r.s for r in empty_to_null(df).collect()] == [None, " ", "x "]


def test_assignee_range_rule(spark):
    ids = [21011000, 35165899, 21015900, 21171000, 22001000, 36011000, None]
    a = frame(spark, "case_activity", [{"actsid": 1, "roid": i, "aroid": None} for i in ids])
    kept = sorted(r.roid for r in filters.assignee_range_filter(a).collect())
    assert kept == [21011000, 35165899]
    one_valid = frame(spark, "case_activity", [{"actsid": 1, "roid": 36011000, "aroid": 21011000}])
    assert filters.assignee_range_filter(one_valid).count() == 1


def test_hierarchy_range_and_level_bounds():
    assert hierarchy_bounds(6, 261337) == (26133700, 26133799)
    assert hierarchy_bounds(0, 0) == (0, 99999999)
    with pytest.raises(ValueError):
        hierarchy_bounds(9, 1)


def test_recency_whole_days_against_exact_instant(spark):
    a = frame(spark, "case_activity", [{"actsid": 1, "actdt": ts("2024-01-05 00:00:00")}])
    assert filters.recency_filter(a, days=5, as_of="2024-01-10 10:00:00").count() == 1
    assert filters.recency_filter(a, days=5, as_of="2024-01-10 10:00:00", whole_days=False).count() == 0


def test_postal_zone(spark):
    zs = [501, 99999, 100000, 123456789, 1000000000, 123456789012, None, 10 ** 12]
    e = frame(spark, "case_entity", [{"tinsid": i, "zipcde": z} for i, z in enumerate(zs)])
    out = {r.tinsid: r.zipcde_out for r in derive.normalize_postal_code(e).collect()}
    assert [out[i] for i in range(len(zs))] == [501, 99999, 10, 12345, 100, 12345, 0, None]


def test_trail_defaults_module_count(spark):
    t = frame(spark, "assign_trail", [{"row_id": 1, "tinsid": 1, "roid": 1, "tdacnt": 2, "tdicnt": None}])
    r = derive.trail_defaults(t).first()
    assert (r.tdacnt, r.tdicnt, r.modcnt, r.naicscd, r.hrs) == (2, 0, 0, " ", Decimal("0.00"))


def test_effort_totals_null_touch_is_null(spark):
    e = frame(spark, "case_entity", [{"tinsid": 1, "tottouch": 5, "tothrs": Decimal("5.00")}])
    t = frame(spark, "assign_trail", [{"row_id": 1, "tinsid": 1, "roid": 1, "org": "CF"}])
    r = derive.effort_totals(e, t).first()
    assert r.tottouch_out is None and r.tothrs_out == Decimal("5.00")


def test_risk_rank_pads_and_cuts(spark):
    e = frame(spark, "case_entity", [{"tinsid": 1}, {"tinsid": 2, "risk": 5, "arisk": "a"},
                                     {"tinsid": 3, "risk": 1234, "arisk": "b"}])
    assert [r.arank for r in derive.risk_rank(e).orderBy("tinsid").collect()] == ["399e", "  5a", "1234"]


def test_indicator_labels(spark):
    e = frame(spark, "case_entity", [{"tinsid": 1, "pdtind": "12", "lfiind": None},
                                     {"tinsid": 2, "pdtind": " ", "lfiind": "X"},
                                     {"tinsid": 3, "pdtind": None, "lfiind": "7"}])
    c = frame(spark, "case_indicators", [{"tinsid": 1, "tinfs": 1, "ind_941": 0},
                                         {"tinsid": 2, "tinfs": 1, "ind_941": 1},
                                         {"tinsid": 3, "tinfs": 1, "ind_941": None}])
    got = [(r.formatted_ind_941, r.cauind, r.lfiind) for r in derive.indicator_labels(e, c).orderBy("tinsid").collect()]
    assert got == [("No", 12, 0), ("Yes", None, None), ("Yes", None, 7)]


def _tie_trail(spark):
    d = ts("2024-01-01 00:00:00")
    return frame(spark, "assign_trail", [
        {"row_id": 1, "tinsid": 10, "roid": 21011000, "org": "CF", "segind": "B", "status": "C", "extrdt": d},
        {"row_id": 2, "tinsid": 10, "roid": 21011000, "org": "CF", "segind": "A", "status": "O", "extrdt": d}])


def test_status_winner_may_be_the_other_class(spark):
    t = _tie_trail(spark)
    assert history.latest_trail(t).first().row_id == 2
    a = frame(spark, "case_activity", [{"actsid": 10, "roid": 21011000, "mft": 1}])
    assert history.resolve_status(a, t).first().status == "C"
    assert history.status_tie_audit(t).first().edge_case_rows == 2


def test_undated_trail_row_is_latest(spark):
    t = frame(spark, "assign_trail", [
        {"row_id": 5, "tinsid": 1, "roid": 1, "org": "CF", "extrdt": ts("2024-01-01 00:00:00")},
        {"row_id": 3, "tinsid": 1, "roid": 1, "org": "CF", "extrdt": None}])
    assert history.latest_trail(t).first().row_id == 3


def test_missing_class_gives_pending(spark):
    t = frame(spark, "assign_trail", [
        {"row_id": 1, "tinsid": 1, "roid": 7, "segind": "B", "status": "O", "extrdt": ts("1900-01-01 00:00:00")}])
    a = frame(spark, "case_activity", [{"actsid": 1, "roid": 7, "mft": None}])
    assert history.resolve_status(a, t).first().status == "P"


def test_assignment_date_from_second_assignee(spark):
    t = frame(spark, "assign_trail", [
        {"row_id": 1, "tinsid": 1, "roid": 8, "segind": "A", "assnro": ts("2023-03-01 00:00:00")}])
    a = frame(spark, "case_activity", [{"actsid": 1, "roid": 7, "aroid": 8, "mft": 1}])
    assert history.latest_assignment_date(a, t).first().assnro_out == ts("2023-03-01 00:00:00")


@pytest.mark.parametrize("due,flag", [("2024-05-30 00:00:00", 0), ("2024-05-31 00:00:00", 1)])
def test_pyrent_lead_is_strict(spark, due, flag):
    e = frame(spark, "case_entity", [{"tinsid": 1, "casecode": "201", "totassd": Decimal("10000.00")}])
    t = frame(spark, "assign_trail", [{"row_id": 1, "tinsid": 1, "roid": 1, "org": "CF", "status": "O",
                                       "segind": "A", "assnro": ts("2024-01-01 00:00:00")}])
    m = frame(spark, "case_module", [{"emodsid": 1, "status": "O", "mft": 1, "period": ts("2023-12-31 00:00:00")}])
    d = frame(spark, "due_dates", [{"mft": 1, "period": ts("2023-12-31 00:00:00"), "due": ts(due)}])
    assert joins.pyrent_flag(e, t, m, d).first().pyrent == flag


def test_minus_is_distinct_and_null_safe(spark):
    left = spark.createDataFrame([(1, None), (1, None)], "a INT, b STRING")
    right = spark.createDataFrame([(1, None)], "a INT, b STRING")
    assert reconcile.table_minus(left, right, ["a", "b"]).count() == 0


def test_null_against_blank(spark):
    left = spark.createDataFrame([(1, None)], "a INT, b STRING")
    right = spark.createDataFrame([(1, " ")], "a INT, b STRING")
    assert reconcile.normalized_minus(left, right, ["a", "b"], {"b": "~"}).count() == 1
    assert reconcile.normalized_minus(left, right, ["a", "b"], {"b": "~"}, {"b": [" "]}).count() == 0


def test_value_diff_null_rules(spark):
    left = spark.createDataFrame([(1, None)], "k INT, assnro TIMESTAMP_NTZ")
    right = spark.createDataFrame([(1, None)], "k INT, assnro TIMESTAMP_NTZ")
    assert reconcile.value_diff(left, right, ["k"], ["assnro"]).count() == 0
    assert reconcile.value_diff(left, right, ["k"], ["assnro"], nulls_differ=True).count() == 2


def test_reconcile_with_itself_passes(spark, sf001):
    from caseframe.plans import jobs
    from caseframe.sources.catalog import Tables
    e = Tables(spark, sf001).entity
    got = reconcile.reconcile(e, e, ["tinsid"], [c for c in e.columns if c not in jobs.REPLICA_EXCLUDED]).collect()
    assert len(got) == 5 and all(r.passed for r in got)


def _log(spark, raws, pod="p1"):
    # Made-up log lines for the test, one second apart.
    rows = [{"seq": i, "ts": ts(f"2024-05-01 00:00:{i:02d}"), "container_name": "case-etl-batch", "pod": pod,
             "raw": raw} for i, raw in enumerate(raws)]
    return frame(spark, "job_logs", rows)


def test_prefix_scan_equals_plain_window(spark):
    import random
    from pyspark.sql import Window
    from caseframe.operators.scan import prefix_scan
    rnd = random.Random(7)
    rows = [(rnd.choice("abc"), i, rnd.randint(0, 50), rnd.choice([None, 1, 2, 3])) for i in range(400)]
    df = spark.createDataFrame(rows, "k STRING, pos INT, chunk_src INT, v INT")
    got = prefix_scan(df, ["k"], [F.col("pos")], [F.floor(F.col("pos") / 37)],
                      specs=[("s", "sum", F.col("v"), True), ("m", "max", F.col("v"), False)])
    w = Window.partitionBy("k").orderBy("pos")
    want = df.select("k", "pos", F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)),
                                            F.lit(0)).alias("s"),
                     F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    assert sorted(got.select("k", "pos", "s", "m").collect()) == sorted(want.collect())


def test_trail_match_prefers_own_assignee(spark):
    t = frame(spark, "assign_trail", [
        {"row_id": 1, "tinsid": 1, "roid": 7, "org": "CF", "status": "C", "assnro": ts("2020-01-01 00:00:00")},
        {"row_id": 2, "tinsid": 1, "roid": 8, "org": "CF", "status": "O", "assnro": ts("2024-01-01 00:00:00")},
        {"row_id": 3, "tinsid": 1, "roid": 7, "org": "WI", "status": "O"}])
    q = frame(spark, "trail_requests", [{"request_id": 1, "tinsid": 1, "roid": 7},
                                        {"request_id": 2, "tinsid": 1, "roid": None},
                                        {"request_id": 3, "tinsid": 9, "roid": 7}])
    got = {r.request_id: r.row_id for r in tm.trail_match(q, t).collect()}
    assert got == {1: 1, 2: 2, 3: None}


def test_received_date_forms(spark):
    df = spark.createDataFrame([(1, "02/29/2024"), (2, "02/30/2024"), (3, "2024-02-01"), (4, "1/2/2024"),
                                (5, "03/01/2024 23:59:59"), (6, "03/01/2024 24:00:00"), (7, " 03/01/2024"),
                                (8, None), (9, "03/01/24")], "request_id BIGINT, assndt STRING")
    bad = sorted(r.request_id for r in filters.invalid_date_scan(df).collect())
    assert bad == [2, 3, 4, 6, 7, 9]


def test_dated_match_needs_request_on_or_after_earlier_assignment(spark):
    t = frame(spark, "assign_trail", [
        {"row_id": 1, "tinsid": 1, "roid": 7, "org": "CF", "status": "O",
         "assnro": ts("2024-03-01 00:00:00"), "assnfld": ts("2024-02-01 00:00:00")},
        {"row_id": 2, "tinsid": 1, "roid": 8, "org": "CF", "status": "C",
         "assnro": ts("2023-01-01 00:00:00"), "assnfld": ts("2023-02-01 00:00:00")},
        {"row_id": 3, "tinsid": 1, "roid": 7, "org": "CF", "status": "O",
         "assnro": ts("2022-01-01 00:00:00"), "assnfld": None}])
    q = frame(spark, "trail_requests", [
        {"request_id": 1, "tinsid": 1, "roid": 7, "assndt": "02/01/2024"},
        {"request_id": 2, "tinsid": 1, "roid": 7, "assndt": "01/31/2024 23:59:59"},
        {"request_id": 3, "tinsid": 1, "roid": 7, "assndt": "2024-02-01"},
        {"request_id": 4, "tinsid": 1, "roid": 7, "assndt": "01/01/2022"}])
    got = {r.request_id: r.row_id for r in tm.trail_match_dated(q, t).collect()}
    assert got == {1: 1, 2: 2, 3: None, 4: None}


def test_candidate_ranks_with_one_status(spark):
    t = frame(spark, "assign_trail", [
        {"row_id": 1, "tinsid": 1, "roid": 7, "org": "CF", "status": "O", "assnro": ts("2024-01-01 00:00:00")},
        {"row_id": 2, "tinsid": 1, "roid": 8, "org": "AD", "status": "O", "assnro": ts("2024-02-01 00:00:00")},
        {"row_id": 3, "tinsid": 1, "roid": 7, "org": "CP", "status": "C"},
        {"row_id": 4, "tinsid": 1, "roid": 7, "org": "WI", "status": "O"}])
    q = frame(spark, "trail_requests", [{"request_id": 1, "tinsid": 1, "roid": 7}])
    all_ranks = [(r.row_id, r.rank) for r in tm.rank_trail_candidates(q, t).orderBy("rank").collect()]
    assert all_ranks == [(1, 1), (3, 2), (2, 3)]
    open_only = [(r.row_id, r.rank) for r in tm.rank_trail_candidates(q, t, status="O").orderBy("rank").collect()]
    assert open_only == [(1, 1), (2, 2)]


def test_session_triage_by_sid_list(spark):
    s = frame(spark, "db_sessions", [
        {"sid": 3, "serial": 1, "sql_id": "q1", "logon_time": ts("2024-06-03 10:00:00"), "sample_time": ts("2024-06-03 11:00:00")},
        {"sid": 1, "serial": 1, "sql_id": "q1", "logon_time": ts("2024-06-03 09:00:00"), "sample_time": ts("2024-06-03 11:00:00")},
        {"sid": 2, "serial": 1, "sql_id": "q2", "logon_time": ts("2024-06-03 08:00:00"), "sample_time": ts("2024-06-03 11:00:00")}])
    assert [r.sid for r in filters.session_triage(s, "q1").collect()] == [1, 3]
    assert [r.sid for r in filters.session_triage(s, None, sids=[2, 3]).collect()] == [2, 3]
