"""Written tables read back equal, refreshes replace what they should, and filters reach the scan."""

import tempfile

from pyspark.sql import functions as F

from caseframe.operators.reconcile import sync_changes
from caseframe.plans import jobs
from caseframe.plans.snapshot import snapshot_query
from caseframe.sources import sinks
from caseframe.sources.catalog import SchemaMismatch, Tables, scan_table, table_schema


def _tmp():
    return tempfile.mkdtemp(prefix="caseframe-test-")


def test_versioned_write_switches_atomically(spark):
    target = f"{_tmp()}/snap"
    v1 = spark.createDataFrame([(1, "CF"), (2, "CP")], "k INT, b_org STRING")
    sinks.write_versioned(v1, target, ["b_org"])
    first = sinks.read_versioned(spark, target)
    v2 = spark.createDataFrame([(3, "CF")], "k INT, b_org STRING")
    sinks.write_versioned(v2, target, ["b_org"])
    assert sorted(r.k for r in first.collect()) == [1, 2]
    assert sorted(r.k for r in sinks.read_versioned(spark, target).collect()) == [3]
    assert len(sinks.committed_versions(spark, target)) == 2


def test_refresh_of_one_org_keeps_the_others_and_earlier_readers(spark):
    target = f"{_tmp()}/snap"

    def stored():
        return sorted(((r.k, r.b_org) for r in sinks.read_versioned(spark, target).collect()), key=str)

    sinks.snapshot_refresh(_snapshot(spark, [(1, "CF"), (2, "CP"), (3, None), (4, "A/B")]), target)
    before = sinks.read_versioned(spark, target)
    sinks.snapshot_refresh_org(_snapshot(spark, [(9, "CF"), (5, "CP"), (6, "CP")]), target, "CP")
    assert stored() == [(1, "CF"), (3, None), (4, "A/B"), (5, "CP"), (6, "CP")]
    sinks.snapshot_refresh_org(_snapshot(spark, [(7, None), (8, "CF")]), target, None)
    assert stored() == [(1, "CF"), (4, "A/B"), (5, "CP"), (6, "CP"), (7, None)]
    sinks.snapshot_refresh_org(_snapshot(spark, [(9, "CF")]), target, "CP")
    sinks.snapshot_refresh_org(_snapshot(spark, [(9, "CF")]), target, "A/B")
    assert stored() == [(1, "CF"), (7, None)]
    assert sorted(r.k for r in before.collect()) == [1, 2, 3, 4]


def _snapshot(spark, rows):
    return spark.createDataFrame(rows, "k INT, b_org STRING").selectExpr("k", "k AS roid", "k AS actdt", "b_org")


def test_csv_export_round_trip_and_replace(spark, sf001):
    out = f"{_tmp()}/export"
    want = sorted(jobs.suspect_trails_job(spark, sf001).collect())
    first = sorted(jobs.suspect_trail_export_job(spark, sf001, out=out).collect())
    second = sorted(jobs.suspect_trail_export_job(spark, sf001, out=out).collect())
    assert first == want and second == want


def test_synced_replica_equals_the_entities_and_needs_no_more_changes(spark, sf001):
    target = f"{_tmp()}/replica"
    assert jobs.replica_sync_job(spark, sf001, target).count() > 0
    synced, entity = sinks.read_versioned(spark, target), Tables(spark, sf001).entity
    assert synced.exceptAll(entity).count() == 0 and entity.exceptAll(synced).count() == 0
    assert sync_changes(entity, synced, "tinsid").count() == 0


def test_activity_layout_reads_back_and_prunes_by_year(spark, sf001):
    target = f"{_tmp()}/layout"
    act = Tables(spark, sf001).activity
    jobs.write_activity_layout(act, target)
    jobs.write_activity_layout(act, target)
    back = jobs.read_activity_layout(spark, target)
    assert back.exceptAll(act).count() == 0 and act.exceptAll(back).count() == 0
    one_year = jobs.read_activity_layout(spark, target, year=2023)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(actdt_year" in plan and "= 2023)" in plan
    assert one_year.count() == act.filter(F.year("actdt") == 2023).count()


def test_serving_query_prunes_and_pushes(spark):
    target = f"{_tmp()}/snap"
    rows = spark.createDataFrame(
        [(26000001, "CF", "2024-06-01 00:00:00"), (31000001, "CF", "2024-06-01 00:00:00"),
         (26000002, "CP", "2024-06-01 00:00:00")], "roid BIGINT, b_org STRING, actdt STRING"
    ).withColumn("actdt", F.col("actdt").cast("timestamp_ntz"))
    sinks.write_versioned(rows, target, ["b_org"], ["roid", "actdt"])
    q = snapshot_query(sinks.read_versioned(spark, target), org="CF", level=1, value=2, days=730,
                       as_of="2024-07-01 00:00:00")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(b_org" in plan
    assert "GreaterThanOrEqual(roid,20000000)" in plan and "LessThanOrEqual(roid,29999" in plan
    assert "DataFilters: [isnotnull(roid" in plan and "(actdt#" in plan
    assert [r.roid for r in q.collect()] == [26000001]


def test_ingest_rejects_a_file_with_other_types(spark):
    bad = f"{_tmp()}/bad.parquet"
    spark.createDataFrame([("x",)], "tinsid STRING").write.parquet(bad)
    try:
        scan_table(spark, bad, table_schema("case_entity"), validate=True)
    except SchemaMismatch:
        pass
    else:
        raise AssertionError("a file with other columns must be rejected")


def test_snapshot_plan_has_no_product_or_python(spark, sf001):
    from caseframe.plans.snapshot import CaseTables, FunctionAnswers, case_snapshot
    t = Tables(spark, sf001)
    e = t.entity
    answers = FunctionAnswers(
        spark.createDataFrame([], "actsid BIGINT, result INT"),
        spark.createDataFrame([], "tin BIGINT, tintt INT, tinfs INT, assncff TIMESTAMP_NTZ, assnro TIMESTAMP_NTZ, "
                                  "result TIMESTAMP_NTZ"),
        spark.createDataFrame([], "tin BIGINT, tinfs INT, tintt INT, status STRING, proid BIGINT, roid BIGINT, "
                                  "result TIMESTAMP_NTZ"),
        spark.createDataFrame([], "tin BIGINT, tinfs INT, tintt INT, status STRING, result BIGINT"),
        spark.createDataFrame([], "tin BIGINT, tinfs INT, tintt INT, id BIGINT, result INT"))
    df = case_snapshot(CaseTables(e, t.activity, t.trail, t.module, t.indicators, t.due_dates), answers)
    assert len(df.columns) == 100
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert df.count() > 0


def test_unfinished_runs_of_a_pod_are_not_sorted_in_one_task(spark, sf001):
    plan = jobs.unfinished_runs_job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "lead(" not in plan


def test_json_report_round_trip_and_replace(spark, sf001):
    out = f"{_tmp()}/report"
    found = jobs.suspect_trails_job(spark, sf001)
    sinks.report_export(found.limit(3), out, "json")
    sinks.report_export(found, out, "json")
    assert sorted(spark.read.schema(found.schema).json(out).collect(), key=str) == sorted(found.collect(), key=str)
