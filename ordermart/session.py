"""Session settings the warehouse jobs rely on.

The jobs never create a session behind the caller's back; they take one. This
module only offers a builder for scripts and tests, plus helpers that read
settings from a live session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs assume: adaptive execution re-plans joins and coalesces
# partitions from runtime sizes, splits skewed join partitions, and the session
# time zone is fixed so hour-of-day and date arithmetic never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.orc.impl": "native",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "ordermart",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the warehouse's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Reads ``spark.checkpoint.dir`` from the session. A job that needs durable
    scratch space (streaming progress, refresh progress) keeps it below this
    folder, never on a machine-local temporary path.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse root (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
