"""The stored snapshot: searches that read few files, and updates equal to a full build."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from caseframe.plans import stored_snapshot
from caseframe.sources import sinks

from tests.helpers import widest_shuffle


def test_one_layout_serves_searches_on_each_column(spark):
    """Made-up rows with a hot assignee; each search matches under a tenth of them."""
    rows = spark.range(40_000).select(
        F.when(F.rand(1) < 0.3, 500).otherwise((F.rand(2) * 10_000).cast("long")).alias("roid"),
        (F.rand(3) * 3000).cast("long").alias("tinsid"),
        F.expr("TIMESTAMP_NTZ'2020-01-01' + make_dt_interval(int(rand(4) * 1500))").alias("actdt"))
    rows = rows.withColumn("roid", F.when(F.rand(5) < 0.01, None).otherwise(F.col("roid")))
    target = tempfile.mkdtemp(prefix="caseframe-test-")
    rows.write.parquet(f"{target}/rows")
    rows = spark.read.parquet(f"{target}/rows")
    sinks.write_for_search(rows, f"{target}/table", ["actdt", "roid", "tinsid"])
    stored = sinks.read_versioned(spark, f"{target}/table")
    assert Counter(stored.select(rows.columns).collect()) == Counter(rows.collect())
    first = rows.agg(F.min("actdt")).first()[0]
    searches = {"date": ("actdt", first, first.replace(month=3)), "assignee": ("roid", 7000, 7100), "entity": ("tinsid", 17, 17),
                "nothing": ("roid", -5, -1)}
    found = {r.search: r for r in sinks.files_to_read(stored, searches).collect()}
    for name, (column, low, high) in searches.items():
        row = found[name]
        assert row.rows == rows.where(F.col(column).between(F.lit(low), F.lit(high))).count()
        assert row.files >= 60 and row.candidates <= row.files * 2 // 3
    assert found["nothing"].candidates == found["nothing"].rows == 0 < found["entity"].rows


def test_snapshot_search_keeps_all_rows(spark, sf001):
    got = {r.search: r for r in stored_snapshot.snapshot_search_job(spark, sf001).collect()}
    snap = stored_snapshot.snapshot_columns_job(spark, sf001)
    assert got["date"].rows == snap.where("actdt >= TIMESTAMP_NTZ'2024-06-01' AND actdt < TIMESTAMP_NTZ'2024-07-01'").count()
    assert got["entity"].rows == snap.where("tinsid = 3000000017").count()
    assert all(r.candidates <= r.files for r in got.values())


def test_update_equals_a_full_build(spark, sf001):
    changes = {r.tinsid: (r.removed, r.added) for r in stored_snapshot.snapshot_update_job(spark, sf001).collect()}
    now, answers = stored_snapshot.case_tables(spark, sf001), stored_snapshot.function_answers(spark, sf001)
    before = stored_snapshot.replace(now, entity=stored_snapshot.Tables(spark, sf001).replica)
    old, new = (Counter(stored_snapshot.snap.case_snapshot(t, answers).collect()) for t in (before, now))
    target = f"{stored_snapshot.snapshot_target(spark, sf001)}-update"
    stored = sinks.read_versioned(spark, target).select(*stored_snapshot.snap.SNAPSHOT_COLUMNS)
    assert Counter(stored.collect()) == new != old
    want = {}
    for side, rows in enumerate((old - new, new - old)):
        for row, n in rows.items():
            want.setdefault(row.tinsid, [0, 0])[side] += n
    assert changes == {k: tuple(v) for k, v in want.items()} != {}
    versions = sinks.committed_versions(spark, target)
    assert stored_snapshot.update_snapshot(target, before, now, answers).count() == 0
    assert sinks.committed_versions(spark, target) == versions


def test_cutover_check_shuffles_rows_not_sets_of_values(spark, sf001):
    """A set for each column and side would be about 190 columns."""
    assert widest_shuffle(stored_snapshot.cutover_value_check_job(spark, sf001)) < 110


def test_rows_that_differ_in_their_partition_only_are_written_by_one_task(spark):
    target = tempfile.mkdtemp(prefix="caseframe-test-")
    rows = spark.range(4000).select((F.col("id") % 4).alias("org"), F.expr("id div 4").alias("roid"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")   # else so few rows are written by one task
    try:
        sinks.write_table(rows, f"{target}/table", ["org"], ["roid"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    task = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1)
    stored = spark.read.parquet(f"{target}/table")
    assert stored.select(task).distinct().count() > 1
    assert stored.groupBy("roid").agg(F.count_distinct(task).alias("tasks")).where("tasks > 1").count() == 0
    assert Counter(stored.select("org", "roid").collect()) == Counter(rows.collect())


def test_cutover_check_equals_a_comparison_of_each_set(spark, sf001):
    """Each set's legacy view and snapshot slice, built alone and compared in Python."""
    snap = stored_snapshot.snap
    now, answers = stored_snapshot.case_tables(spark, sf001), stored_snapshot.function_answers(spark, sf001)
    legacy = stored_snapshot.replace(now, entity=stored_snapshot.Tables(spark, sf001).replica)
    as_of = "2024-07-01 09:30:00"
    stored = spark.createDataFrame(snap.case_snapshot(now, answers).collect(), snap.case_snapshot(now, answers).schema)
    want = {}
    for set_id, org, level, value, days in snap.PARITY_SETS:
        sides = []
        for df in (snap.legacy_case_view(legacy, answers, org, level, value, days, as_of),
                   snap.snapshot_query(stored, org, level, value, days, as_of)):
            held = {}
            for row in df.collect():
                held.setdefault(tuple(row[c] for c in snap.SLICE_KEY), []).append(row)
            sides.append(held)
        keys = sides[0].keys() & sides[1].keys()
        for c in set(snap.SNAPSHOT_COLUMNS) - set(snap.SLICE_KEY):
            differing = sum({r[c] for r in sides[0][k]} != {r[c] for r in sides[1][k]} for k in keys)
            want[set_id, c] = len(keys), differing, differing == 0
    got = {(r.set_id, r.column): (r["keys"], r.differing, r.passed)
           for r in stored_snapshot.cutover_value_check_job(spark, sf001).collect()}
    assert got == want and len(want) == 5 * 95 and any(d for _, d, _ in want.values())


def test_refresh_of_an_organisation_reads_its_entities_activities_only(spark, sf001):
    target = stored_snapshot.snapshot_target(spark, sf001)
    want = Counter(stored_snapshot.snapshot_columns_job(spark, sf001).collect())
    for org in ("CP", None):
        got = stored_snapshot.case_snapshot_refresh_org_job(spark, sf001, org).select(*stored_snapshot.snap.SNAPSHOT_COLUMNS)
        assert Counter(got.collect()) == want
    t = stored_snapshot.case_tables(spark, sf001)
    read = spark.read.parquet(f"{target}-work/*/activities")
    there = t.trail.where("org = 'CP'")
    assert 0 < read.count() < t.activity.count()
    assert read.join(there, read.actsid == there.tinsid, "left_anti").count() == 0


def test_replacing_rows_leaves_the_others_in_files_of_their_own_range(spark):
    target = tempfile.mkdtemp(prefix="caseframe-test-")
    rows = spark.range(4000).select((F.col("id") % 2).alias("org"), F.expr("id div 2").alias("roid"), (F.col("id") % 7).alias("n"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")   # else so few rows are written to one file
    try:
        sinks.write_versioned(rows, target, ["org"], ["roid"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")

    def ranges(df):
        found = df.groupBy(F.col("_metadata.file_path"), "org").agg(F.min("roid").alias("low"), F.max("roid").alias("high"))
        return {(r.org, r.low, r.high) for r in found.collect()}

    stored = sinks.read_versioned(spark, target)
    before = ranges(stored)
    new = spark.createDataFrame([(5, 0, 0), (5, 9999, 0)], rows.schema)
    sinks.replace_rows(stored.where("n <> 3"), new, target, ["org"], ["roid"])
    after = sinks.read_versioned(spark, target)
    assert Counter(after.select(*rows.columns).collect()) == Counter(rows.where("n <> 3").union(new).collect())
    kept = ranges(after.where("org <> 5"))
    assert len(kept) == len(before) > 2
    assert all(any(org == o and low <= a and b <= high for o, low, high in before) for org, a, b in kept)


def test_update_of_many_entities_equals_a_full_build(spark, sf001, monkeypatch):
    monkeypatch.setattr(stored_snapshot, "FEW_ENTITIES", 0)
    assert stored_snapshot.snapshot_update_job(spark, sf001).count() > 0
    stored = sinks.read_versioned(spark, f"{stored_snapshot.snapshot_target(spark, sf001)}-update")
    want = stored_snapshot.snapshot_columns_job(spark, sf001)
    assert Counter(stored.select(*want.columns).collect()) == Counter(want.collect())


def test_activities_are_shuffled_once_not_once_per_organisation(spark, sf001, monkeypatch):
    """The jobs that lay the snapshot out deal rows of activities to tasks, and store those of all their organisations."""
    frame, dealt = type(spark.range(1)), []
    deal = frame.repartitionByRange
    monkeypatch.setattr(frame, "repartitionByRange", lambda df, *by: dealt.append(df.count()) or deal(df, *by))
    stored = stored_snapshot.case_snapshot_build_job(spark, sf001).select(*stored_snapshot.snap.SNAPSHOT_COLUMNS)
    stored_snapshot.snapshot_search_job(spark, sf001)
    want = stored_snapshot.snapshot_columns_job(spark, sf001)
    assert Counter(stored.collect()) == Counter(want.collect())
    assert len(dealt) == 2 and 0 < max(dealt) < want.count() / 2


def test_unfolded_rows_are_stored_in_order_in_their_partitions(spark):
    target = tempfile.mkdtemp(prefix="caseframe-test-")
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("roid"), F.expr("array('CF', 'CP', NULL)").alias("orgs"))
    sinks.write_table(rows, f"{target}/table", ["org"], ["roid"], unfold=lambda df: df.select("roid", F.explode("orgs").alias("org")))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    stored = spark.read.parquet(f"{target}/table")
    assert Counter(stored.collect()) == Counter((i, org) for i in range(1000) for org in ("CF", "CP", None))
    for file in stored.inputFiles():
        ids = [r.roid for r in spark.read.parquet(file).collect()]
        assert ids == sorted(ids)
