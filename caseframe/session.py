"""Session construction and the shared work folder.

Jobs that write tables (layouts, exports, snapshots, streaming output) put
them under the folder named by ``spark.checkpoint.dir``, which a cluster
points at shared storage.  A local session without that setting gets a fresh
temporary folder so tests and notebooks work out of the box.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # The snapshot row is about 150 columns wide before its final projection;
    # keep whole-stage code generation on for it (the default stops at 100).
    "spark.sql.codegen.maxFields": "1000",
}


def get_session(master: str | None = None, app: str = "caseframe",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    Only a local session may fall back to a new temporary folder; a cluster
    session without the setting is an error, because a machine-local folder
    is not visible to the executors.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for written tables")
    value = tempfile.mkdtemp(prefix="caseframe-")
    spark.conf.set("spark.checkpoint.dir", value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for the named job's output."""
    return "/".join([shared_dir(spark), "caseframe", *parts])
