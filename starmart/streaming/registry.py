"""Card registry maintained from the delivered-files stream.

Every micro-batch adds the card numbers it sees that the registry does not
hold yet, numbered after the registry's largest key: file copies in order of
arrival, the cards of a copy in card-number order. Brand and type come from
the card's first line. Keys therefore don't depend on how many copies a batch
takes. New cards are written as a per-batch delta, so a replayed batch renumbers nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.numbering import number_rows
from starmart.sources.feed import ingest
from starmart.streaming.feed_stream import FileLedger, _run
from starmart.streaming.state import BATCH, committed, maybe_snapshot, read_deltas, write_delta

CARD_DDL = "cid bigint, cardno string, card_brand string, card_type string"


def start_registry_stream(
    lines: DataFrame,
    registry_path: str,
    state_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start adding new cards of the stream to the registry stored at ``registry_path``."""
    state = state_path.rstrip("/")
    ledger = FileLedger(f"{state}/files")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = ledger.first_copies(batch, batch_id).persist()
        base = spark.read.parquet(registry_path).select("cid", "cardno")
        added = read_deltas(spark, f"{state}/cards", CARD_DDL, before=batch_id).select("cid", "cardno")
        known = base.unionByName(added)
        largest = known.agg(F.max("cid")).first()[0] or 0
        recs = ingest(kept).where(F.col("cardno").isNotNull())
        first = recs.groupBy("cardno").agg(
            F.min(F.struct("received_at", "file_name", "line_no", "card_brand", "card_type")).alias("__f")
        ).select("cardno", "__f.*")
        # The registry grows without bound, so it is shuffled rather than broadcast for every batch.
        numbers = known.select(F.col("cardno").alias("__k")).where(F.col("__k").isNotNull()).hint("merge")
        fresh = first.join(numbers, F.col("cardno") == F.col("__k"), "left_anti")
        numbered = number_rows(fresh, ["received_at", "file_name", "cardno"], "cid", collapse_duplicates=False, start=int(largest) + 1)
        write_delta(numbered.select("cid", "cardno", "card_brand", "card_type"), f"{state}/cards", batch_id)
        maybe_snapshot(spark, f"{state}/cards", CARD_DDL, batch_id)
        ledger.record(kept, batch_id)
        kept.unpersist()

    return _run(lines, handle, checkpoint, available_now, processing_time)


def registry_after_stream(spark: SparkSession, registry_path: str, state_path: str) -> DataFrame:
    """The registry with the stream's additions; ``is_new`` marks added cards."""
    base = spark.read.parquet(registry_path).select("cid", "cardno", "card_brand", "card_type")
    state = state_path.rstrip("/")
    deltas = read_deltas(spark, f"{state}/cards", CARD_DDL)
    added = committed(deltas, read_deltas(spark, f"{state}/files", FileLedger.DDL)).drop(BATCH)
    return base.withColumn("is_new", F.lit(False)).unionByName(added.withColumn("is_new", F.lit(True)))
