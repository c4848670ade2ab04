"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock semantics, adaptive execution with
# skew-join splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "tillroll", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, else the SQL warehouse folder, which must then be shared too."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        context_dir = spark.sparkContext.getCheckpointDir()
    except Exception:
        context_dir = None
    if context_dir:
        return context_dir.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def store_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job's tables under the session's shared folder.

    Jobs write their stored tables (sales, run logs, stock versions) here and read
    them back, which also cuts long lineages. Each call gets its own folder, so runs
    never overwrite each other.
    """
    return f"{_shared_dir(spark)}/tillroll/{purpose}-{uuid.uuid4().hex[:12]}"
