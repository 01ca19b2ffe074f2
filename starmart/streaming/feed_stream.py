"""Structured Streaming ingest of delivered files.

The landing table of delivered lines grows by Parquet files as file copies
arrive, each holding one or more whole copies; :func:`line_stream` reads it
as a stream, oldest file first. Every micro-batch keeps only the first copy of each file name
(a name seen in an earlier batch is ignored when it arrives again; a
``_resent`` name is a new file), parses the lines exactly as the batch
parser does, and writes the batch's rows into per-batch delta tables (see
:mod:`starmart.streaming.state`). Progress lives in the query's
checkpoint; the file ledger lives beside the output. A stopped query
restarts from its checkpoint without losing or repeating records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.schema import FEED_RECORD_COLUMNS, FEED_SCHEMA
from starmart.sources.feed import parse_lines
from starmart.streaming.state import BATCH, committed, maybe_snapshot, read_deltas, write_delta

RECORD_DDL = (
    "file_name string, line_no int, received_at timestamp_ntz, pid int, pname string, age int, "
    "gender string, cardno string, card_brand string, card_type string, tdate timestamp_ntz, "
    "amount double, ttc int, trans_type string, mcc int, merchant_city string"
)
QUARANTINE_DDL = "file_name string, received_at timestamp_ntz, line_no int, line string, reason string"

#: What tells one copy of a file from others.
COPY = ("received_at", "file_name")


def line_stream(spark: SparkSession, landing_path: str, files_per_trigger: int = 1) -> DataFrame:
    """The landing table as a stream of lines, ``files_per_trigger`` landing files per batch."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_path)
    )


def by_key(copies: DataFrame) -> DataFrame:
    """File copies (received_at, file_name, ...) in lists under one 64-bit ``__key``, to be joined to their lines.

    Spark sends the copies of a batch to every task. Under text keys such a table takes a whole page of
    memory, up to 64 MB, however small it is; under a 64-bit key it takes what it needs.
    """
    return copies.groupBy(F.xxhash64(*COPY).alias("__key")).agg(F.collect_list(F.struct(*copies.columns)).alias("__copies"))


def is_own(copy: Column) -> Column:
    """Whether a listed copy is that of the line; different copies may share a key."""
    return (copy["received_at"] == F.col("received_at")) & (copy["file_name"] == F.col("file_name"))


class FileLedger:
    """File names already taken, one delta per batch: the stream's dedup state."""

    DDL = "file_name string, received_at timestamp_ntz"

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def first_copies(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Lines of this batch's first copy of every file name not taken before.

        Names are compared with the ledger before lines are, so only this batch's names are broadcast.
        """
        taken = read_deltas(lines.sparkSession, self.path, self.DDL, before=batch_id).select(F.col("file_name").alias("__f"))
        first = lines.groupBy(F.col("file_name").alias("__f")).agg(F.min("received_at").alias("__first"))
        fresh = first.join(taken.hint("merge"), "__f", "left_anti")
        chosen = by_key(fresh.select(F.col("__first").alias("received_at"), F.col("__f").alias("file_name")))
        kept = lines.join(chosen, (F.xxhash64(*COPY) == F.col("__key")) & F.exists("__copies", is_own), "left_semi")
        return kept.dropDuplicates(["file_name", "line_no", "received_at"])

    def record(self, kept: DataFrame, batch_id: int) -> None:
        write_delta(kept.select("file_name", "received_at").distinct(), self.path, batch_id)
        maybe_snapshot(kept.sparkSession, self.path, self.DDL, batch_id)


def _run(stream: DataFrame, handle, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_ingest(
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    ledger_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    on_stage: Callable[[str, int], None] | None = None,
) -> StreamingQuery:
    """Start the ingest: typed records to ``table_path``, malformed lines also to ``quarantine_path``.

    ``on_stage(stage, batch_id)`` is called after each write of a batch
    ("records", "quarantine", "ledger"), e.g. for monitoring.
    """
    ledger = FileLedger(ledger_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = ledger.first_copies(batch, batch_id).persist()
        parsed = parse_lines(kept).persist()
        write_delta(parsed.select(*FEED_RECORD_COLUMNS), table_path, batch_id)
        if on_stage:
            on_stage("records", batch_id)
        bad = parsed.where(F.col("__reason").isNotNull()).select(
            "file_name", "received_at", "line_no", F.col("__line").alias("line"), F.col("__reason").alias("reason")
        )
        write_delta(bad, quarantine_path, batch_id)
        if on_stage:
            on_stage("quarantine", batch_id)
        ledger.record(kept, batch_id)
        if on_stage:
            on_stage("ledger", batch_id)
        parsed.unpersist()
        kept.unpersist()

    return _run(lines, handle, checkpoint, available_now, processing_time)


def _finished(spark: SparkSession, deltas: DataFrame, ledger_path: str | None) -> DataFrame:
    if ledger_path is None:
        return deltas
    return committed(deltas, read_deltas(spark, ledger_path, FileLedger.DDL))


def read_ingested(spark: SparkSession, table_path: str, ledger_path: str | None = None) -> DataFrame:
    """The typed table written by the ingest; with the ledger, finished batches only."""
    return _finished(spark, read_deltas(spark, table_path, RECORD_DDL), ledger_path).drop(BATCH)


def read_quarantine(spark: SparkSession, quarantine_path: str, ledger_path: str | None = None) -> DataFrame:
    return _finished(spark, read_deltas(spark, quarantine_path, QUARANTINE_DDL), ledger_path).drop(BATCH)
