"""Per-batch delta tables: the durable state of the warehouse's streams.

Each micro-batch writes what it adds (records, file names seen, partial
sums, new cards) into its own ``batch=<id>`` folder of a delta table, with
overwrite, and writes its file ledger last, which marks the batch done.
Structured Streaming replays a failed batch with the same id and the same
input, so a replay rewrites those folders with the same rows: every batch
lands exactly once. Later batches see the union of earlier batch folders;
readers see the batches whose ledger landed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH = "batch"


def write_delta(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the rows of one batch."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={int(batch_id)}")


# Every this many batches a stream state table gets a snapshot of all rows
# so far, so a batch reads one snapshot plus the deltas after it.
SNAPSHOT_EVERY = 32
UPTO = "upto"


def _snapshot_path(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def read_deltas(
    spark: SparkSession, path: str, schema: str, before: int | None = None, snapshots_below: int | None = None
) -> DataFrame:
    """All batches' rows (with their ``batch`` column), or only batches before ``before``.

    With ``before``, rows up to the latest snapshot at or below it (and
    below ``snapshots_below``, if given) come from that snapshot, and only
    later batch folders are read.
    """
    try:
        df = spark.read.schema(f"{schema}, {BATCH} long").parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, {BATCH} long")
    if before is None:
        return df
    df = df.where(F.col(BATCH) < F.lit(int(before)))
    limit = before if snapshots_below is None else min(before, snapshots_below - 1)
    upto = _latest_snapshot(spark, path, limit)
    if upto is None:
        return df
    snap = spark.read.schema(f"{schema}, {BATCH} long, {UPTO} long").parquet(_snapshot_path(path))
    snap = snap.where(F.col(UPTO) == F.lit(upto)).drop(UPTO)
    return snap.unionByName(df.where(F.col(BATCH) >= F.lit(upto)))


def _latest_snapshot(spark: SparkSession, path: str, before: int) -> int | None:
    """Latest snapshot at or below ``before``, from the file listing (no Spark job)."""
    try:
        files = spark.read.parquet(_snapshot_path(path)).inputFiles()
    except AnalysisException:
        return None
    found = [int(m.group(1)) for f in files if (m := re.search(rf"/{UPTO}=(\d+)/", f))]
    eligible = [u for u in found if u <= int(before)]
    return max(eligible) if eligible else None


def maybe_snapshot(spark: SparkSession, path: str, schema: str, batch_id: int, every: int = SNAPSHOT_EVERY) -> None:
    """After batch ``batch_id``, on every ``every``-th batch, snapshot all rows so far.

    The snapshot holds the rows of batches up to and including this one and
    is written with overwrite, so a replayed batch rewrites the same one.
    """
    upto = int(batch_id) + 1
    if upto % every:
        return
    rows = read_deltas(spark, path, schema, before=upto, snapshots_below=upto)
    rows.write.mode("overwrite").parquet(f"{_snapshot_path(path)}/{UPTO}={upto}")


def committed(deltas: DataFrame, marker: DataFrame) -> DataFrame:
    """Rows of batches whose last write (the ``marker`` delta) has landed.

    A batch that stopped part-way has written some deltas but not its
    marker; its rows stay invisible until the replay finishes the batch.
    """
    done = marker.select(F.col(BATCH).alias("__done")).distinct()
    return deltas.join(done, F.col(BATCH) == F.col("__done"), "left_semi")
