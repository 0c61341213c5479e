"""Snapshot values written by hand, and the legacy view against the snapshot."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from caseframe.operators.history import assignee_history
from caseframe.plans import snapshot, stored_snapshot
from caseframe.sources.catalog import Tables

from tests.helpers import frame, ts, widest_shuffle

ME, OTHER = 26133701, 26133702


@pytest.fixture(scope="module")
def made_up(spark):
    """One made-up entity whose activities and indicator row name different module types."""
    answers = snapshot.FunctionAnswers(*(spark.createDataFrame([], ddl) for ddl in (
        "actsid BIGINT, result INT",
        "tin BIGINT, tintt INT, tinfs INT, assncff TIMESTAMP_NTZ, assnro TIMESTAMP_NTZ, result TIMESTAMP_NTZ",
        "tin BIGINT, tinfs INT, tintt INT, status STRING, proid BIGINT, roid BIGINT, result TIMESTAMP_NTZ",
        "tin BIGINT, tinfs INT, tintt INT, status STRING, result BIGINT",
        "tin BIGINT, tinfs INT, tintt INT, id BIGINT, result INT")))

    def tables(indicator_mft):
        return snapshot.CaseTables(
            frame(spark, "case_entity", [{"tinsid": 1, "tinfs": 2}]),
            frame(spark, "case_activity", [
                {"actsid": 1, "roid": ME, "aroid": OTHER, "mft": 0, "actdt": ts("2024-06-01")},
                {"actsid": 1, "roid": ME, "aroid": OTHER, "mft": 5, "actdt": ts("2019-06-01")}]),
            frame(spark, "assign_trail", [
                {"row_id": 1, "tinsid": 1, "roid": ME, "org": "CF", "segind": "A", "status": "C",
                 "extrdt": ts("2024-01-01"), "assnro": ts("2023-01-01")},
                {"row_id": 2, "tinsid": 1, "roid": ME, "org": "CF", "segind": "B", "status": "O",
                 "extrdt": ts("2024-02-01"), "assnro": ts("2023-02-01")},
                {"row_id": 3, "tinsid": 1, "roid": OTHER, "org": "CF", "segind": "B", "status": "T",
                 "extrdt": ts("2024-03-01"), "assnro": ts("2023-03-01")}]),
            frame(spark, "case_module", []),
            frame(spark, "case_indicators", [{"tinsid": 1, "tinfs": 2, "mft": indicator_mft}]),
            frame(spark, "due_dates", []))

    return tables, answers


@pytest.mark.parametrize("indicator_mft,status,assigned", [(0, "O", "2023-03-01"), (5, "C", "2023-01-01"),
                                                           (None, "C", "2023-01-01")])
def test_class_comes_from_the_indicator_row(made_up, indicator_mft, status, assigned):
    tables, answers = made_up
    rows = snapshot.case_snapshot(tables(indicator_mft), answers).collect()
    assert sorted(r.mft for r in rows) == [0, 5]
    assert {(r.status, r.assnro) for r in rows} == {(status, ts(assigned))}


def test_legacy_view_keeps_activities_without_trail_in_the_organisation(made_up):
    tables, answers = made_up
    view = snapshot.legacy_case_view(tables(0), answers, org="CP").collect()
    assert [(r.mft, r.b_org, r.status, r.tdacnt) for r in view] == [(0, None, "O", 0)]


def test_legacy_view_equals_the_snapshot_where_there_is_trail(spark, sf001):
    view = stored_snapshot.legacy_case_view_job(spark, sf001)
    snap = stored_snapshot.snapshot_columns_job(spark, sf001).where(
        "b_org = 'CF' AND roid BETWEEN 20000000 AND 29999999 AND actdt >= TIMESTAMP_NTZ'2022-07-02 09:30:00'")
    assert Counter(view.where("b_org IS NOT NULL").collect()) == Counter(snap.collect()) != Counter()
    assert view.where("b_org IS NULL").count() > 0


def test_activities_go_through_four_joins(spark, sf001):
    tables = stored_snapshot.case_tables(spark, sf001)
    answers = stored_snapshot.function_answers(spark, sf001)

    def joins(df):
        return df._jdf.queryExecution().analyzed().toString().count("Join ")

    assert joins(snapshot.case_rows(tables, answers)) - joins(snapshot.case_facts(tables, answers)) == 4


def test_whole_snapshot_rows_are_not_shuffled(spark, sf001):
    assert widest_shuffle(stored_snapshot.snapshot_columns_job(spark, sf001)) < len(snapshot.SNAPSHOT_COLUMNS)


def test_history_of_an_assignee_equals_the_single_lookups(spark, sf001, odd):
    from caseframe.operators.history import max_assignment_by_segment, status_by_segment
    for folder in (sf001, odd):
        trail = Tables(spark, folder).trail
        got = {(r.tinsid, r.roid): r for r in assignee_history(trail).collect()}
        for r in status_by_segment(trail).collect():
            assert got[r.tinsid, r.roid][f"status_{r.seg_match}"] == r.status
        for r in max_assignment_by_segment(trail).collect():
            assert got[r.tinsid, r.roid][f"assnro_{r.seg_match}"] == r.max_assnro


def test_a_class_without_dates_stands_for_the_sentinel_date(spark):
    rows = [{"row_id": 1, "tinsid": 1, "roid": 2, "segind": "A"},
            {"row_id": 2, "tinsid": 1, "roid": 2, "segind": "B", "status": "R", "extrdt": ts("1900-01-01")},
            {"row_id": 3, "tinsid": 1, "roid": 2, "segind": "B", "status": "T", "extrdt": ts("2020-01-01")}]
    got = assignee_history(frame(spark, "assign_trail", rows)).select(F.col("status_0"), F.col("status_1")).first()
    assert tuple(got) == ("T", "R")
