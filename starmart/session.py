"""Session settings and shared working folders.

Jobs that write intermediate or output tables without an explicit folder
use a fresh subfolder of the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the warehouse relies on for scale: adaptive execution with skew
# join splitting, wall-clock timestamps, and no console progress noise.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session's settings."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a folder every executor can reach"
        )
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/starmart/{label}-{uuid.uuid4().hex[:12]}"


def stored_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, for results that several steps read."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def build_session(app_name: str = "starmart", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings (used by the command line)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()
