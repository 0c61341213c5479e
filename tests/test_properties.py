"""Properties: brute-force equivalents, and results that do not depend on partitioning."""

import pandas as pd
from pyspark.sql import functions as F

from caseframe.operators import lookups, reconcile, trail_match
from caseframe.plans import jobs
from caseframe.sources.catalog import Tables


def test_value_diff_equals_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    cols = [c for c in t.entity.columns if c not in jobs.REPLICA_EXCLUDED]
    got = reconcile.value_diff(t.entity, t.replica, ["tinsid"], cols).toPandas()
    left = t.entity.select("tinsid", *cols).toPandas().set_index("tinsid")
    right = t.replica.select("tinsid", *cols).toPandas().set_index("tinsid")

    def same(a, b):
        return (pd.isna(a) and pd.isna(b)) or (not pd.isna(a) and not pd.isna(b) and a == b)

    differing = sorted(k for k in left.index.intersection(right.index)
                       if not all(same(left.at[k, c], right.at[k, c]) for c in cols))
    assert sorted(set(got["tinsid"])) == differing
    assert len(got) == 2 * len(differing)
    assert list(got["side"]) == ["left", "right"] * len(differing)


def test_apply_distinct_equals_direct_application(spark, sf001):
    act = Tables(spark, sf001).activity.select("actsid", "roid", "period")

    def fn(p):
        return F.concat(F.year(p).cast("string"), F.lit("Q"), F.quarter(p).cast("string"))

    got = lookups.apply_distinct(act, ["period"], fn, "quarter")
    want = act.withColumn("quarter", fn(F.col("period")))
    assert got.count() == act.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_pandas_quarter_label_matches_built_in(spark, sf001):
    got = jobs.apply_distinct_job(spark, sf001)
    want = got.withColumn("check", F.when(F.col("period").isNotNull(),
                                          F.concat(F.year("period").cast("string"), F.lit("Q"),
                                                   F.quarter("period").cast("string"))))
    assert want.filter(~F.col("quarter").eqNullSafe(F.col("check"))).count() == 0


def test_dated_match_of_a_busy_entity_equals_brute_force(spark):
    """One entity with many requests and trail rows, several of them on the same day."""
    day = "make_date(2020, 1, 1) + cast({} as int)"
    trail = spark.range(400).selectExpr(
        "id AS row_id", "7L AS tinsid", "IF(id % 11 = 0, NULL, id % 5) AS roid", "'CF' AS org",
        "element_at(array('O', 'C', 'R', 'Q', 'E'), cast(id % 5 + 1 as int)) AS status",
        f"cast({day.format('id * 37 % 90')} AS timestamp_ntz) AS assnro",
        f"IF(id % 7 = 0, NULL, cast({day.format('id * 53 % 90')} AS timestamp_ntz)) AS assnfld",
        "cast(NULL AS timestamp_ntz) AS closedt", "cast(NULL AS timestamp_ntz) AS extrdt")
    requests = spark.range(300).selectExpr(
        "id AS request_id", "IF(id % 50 = 0, 8L, 7L) AS tinsid", "IF(id % 13 = 0, NULL, id % 7) AS roid",
        f"date_format({day.format('id * 29 % 95 - 3')}, 'MM/dd/yyyy') AS assndt")
    rank = {"O": 1, "C": 2, "R": 3}
    rows = [t for t in trail.collect() if t.status != "E" and t.assnfld]
    want = {}
    for q in requests.collect():
        asked = pd.to_datetime(q.assndt, format="%m/%d/%Y")
        fit = [t for t in rows if t.tinsid == q.tinsid and min(t.assnro, t.assnfld) <= asked]
        best = min(fit, default=None, key=lambda t: (q.roid is None or t.roid != q.roid, rank.get(t.status, 4),
                                                     -t.assnro.timestamp(), t.row_id))
        want[q.request_id] = best and best.row_id
    found = trail_match.trail_match_dated(requests, trail)
    assert {r.request_id: r.row_id for r in found.collect()} == want


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_results_do_not_depend_on_shuffle_partitions(spark, odd):
    names = ["failed_runs", "trail_match", "role_details_truncated", "latest_trail", "replica_reconcile",
             "status_by_segment", "slice_parity_report"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append({n: _rows(getattr(jobs, f"{n}_job")(spark, odd)) for n in names})
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_snapshot_write_is_idempotent(spark, sf001, tmp_path):
    from caseframe.sources import sinks
    df = jobs.activity_status_slice_job(spark, sf001)
    target = str(tmp_path / "slice")
    sinks.write_versioned(df, target, ["b_org"], ["roid", "actdt"])
    first = _rows(sinks.read_versioned(spark, target))
    sinks.write_versioned(df, target, ["b_org"], ["roid", "actdt"])
    assert _rows(sinks.read_versioned(spark, target)) == first


def _brute_force_runs(lines):
    """Closed runs by walking each pod's lines in (ts, seq) order: the rules, one line at a time."""
    out = []
    for pod in sorted({p for p, *_ in lines}):
        mine = sorted((ts, seq, raw) for p, ts, seq, raw in lines if p == pod)
        current = None
        for ts, seq, raw in mine:
            low = raw.lower()
            if "clean file" in low:
                current = [(ts, seq, raw)]
            elif current is not None:
                current.append((ts, seq, raw))
            if current is not None and "finished loading on" in low:
                out.append((pod, current[0][1], len(current), [r for _, _, r in current]))
                current = None
    return sorted(out)
