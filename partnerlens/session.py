"""Session helpers: the shared folder and a session for command-line runs.

Operators never create sessions or pick folders. Jobs that must write
(exports, the refreshed scorecard table, streaming state) default to a
folder under the cluster's shared ``spark.checkpoint.dir``, read from the
session, so every executor sees the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A path under the session's ``spark.checkpoint.dir``."""
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return "/".join([base.rstrip("/"), *parts])


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder, its lineage cut.

    Uses the context's checkpoint folder, or one under
    ``spark.checkpoint.dir`` when the context has none yet.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession, "partnerlens", "checkpoints"))
    return df.checkpoint(eager=True)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run's output."""
    return shared_folder(spark, "partnerlens", f"{name}-{uuid.uuid4().hex[:12]}")


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to a new folder under the shared folder.

    Unlike a checkpoint the copy is columnar, so later reads still prune
    columns and push filters down. The folder stays until its owner expires it.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def build_session(master: str | None = None, app_name: str = "partnerlens") -> SparkSession:
    """A session with the settings the reports are tuned for.

    Adaptive execution re-plans joins and partition counts from runtime
    sizes and splits skewed join partitions; the session time zone is UTC so
    local wall-clock timestamps are never shifted. Python call-site capture
    for DataFrame errors is off: a report builds thousands of column
    expressions, and capturing a stack for each doubles planning time.
    Checkpoint files are removed once their frames are no longer referenced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
