"""The command-line runner lists the jobs and stores a job's result."""

from caseframe.__main__ import job_names, main


def test_lists_every_job():
    names = job_names()
    assert "failed_runs" in names and "module_rollup" in names and len(names) >= 60


def test_runs_a_job_and_stores_it(spark, sf001, tmp_path):
    out = str(tmp_path / "rollup")
    assert main(["module_rollup", sf001, out]) == 0
    from caseframe.plans import jobs
    stored = spark.read.parquet(out)
    assert sorted(stored.collect()) == sorted(jobs.module_rollup_job(spark, sf001).collect())
