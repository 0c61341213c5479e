"""Run one job from the command line and store its result.

    python -m caseframe failed_runs /data/case_tables /data/out/failed_runs
    python -m caseframe --list

The same module works as the main file of ``spark-submit``.  The result is
written as Parquet (or CSV with ``--format csv``), replacing earlier output.
"""

from __future__ import annotations

import argparse
import sys

from caseframe.plans import jobs
from caseframe.session import get_session
from caseframe.sources.sinks import report_export


def job_names() -> list[str]:
    return sorted(n[: -len("_job")] for n in dir(jobs) if n.endswith("_job") and callable(getattr(jobs, n)))


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="python -m caseframe", description=__doc__.split("\n")[0])
    p.add_argument("job", nargs="?", help="job name (see --list)")
    p.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    p.add_argument("out", nargs="?", help="folder to write the result to")
    p.add_argument("--format", choices=("parquet", "csv", "json"), default="parquet")
    p.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    p.add_argument("--list", action="store_true", help="list the job names and exit")
    args = p.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables_dir and args.out):
        p.error("job, tables_dir and out are required")
    if args.job not in job_names():
        p.error(f"unknown job {args.job!r}; see --list")
    spark = get_session(args.master, app=f"caseframe-{args.job}")
    df = getattr(jobs, f"{args.job}_job")(spark, args.tables_dir)
    if args.format == "parquet":
        df.write.mode("overwrite").parquet(args.out)
    else:
        report_export(df, args.out, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
