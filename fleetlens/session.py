"""Session settings the library relies on, and where it keeps job output."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every fleetlens job assumes: UTC session time (all telemetry times are
# UTC), adaptive execution for runtime re-planning and skewed joins, and ANSI mode
# left at the Spark default.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "fleetlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with the settings above applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming checkpoints or write result tables put
    them below this folder, so every executor can reach them.  The setting is read
    from the session and never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share")
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/fleetlens/{job}/{uuid.uuid4().hex}"
