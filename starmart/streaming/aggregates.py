"""Running aggregates over the delivered-files stream.

Each micro-batch takes the first copies of newly arrived files (the same
ledger as the ingest), parses them, and writes the batch's partial sums
(rows, exact decimal sums, non-NULL counts) as a delta. Results are the
sums of all deltas, so they are updated after every batch and a replayed
batch replaces its own delta instead of adding to it.

Event-time lateness: for daily city totals the watermark of a file copy is
seven days before the greatest transaction time of all copies that arrived
earlier, however many copies a batch takes; records before it (and undated
records) are dropped and counted.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions import calendar as cal
from starmart.functions import money
from starmart.sources.feed import ingest
from starmart.streaming.feed_stream import COPY, FileLedger, _run, by_key, is_own
from starmart.streaming.state import committed, maybe_snapshot, read_deltas, write_delta

SUMS = "__n bigint, __s decimal(38,4), __nn bigint"


def _partials(records: DataFrame, by: list) -> DataFrame:
    return records.groupBy(*by).agg(
        F.count(F.lit(1)).alias("__n"),
        money.exact_sum("amount").alias("__s"),
        F.count(money.exact("amount")).alias("__nn"),
    )


def _sums(spark: SparkSession, state_path: str, ddl: str) -> DataFrame:
    """Partial sums of the batches that finished (their ledger delta landed)."""
    state = state_path.rstrip("/")
    deltas = read_deltas(spark, f"{state}/sums", ddl)
    return committed(deltas, read_deltas(spark, f"{state}/files", FileLedger.DDL))


def _totals(deltas: DataFrame, keys: list[str]) -> DataFrame:
    return deltas.groupBy(*keys).agg(
        F.sum("__n").alias("__n"), money.resum("__s").alias("__s"), F.sum("__nn").alias("__nn")
    )


def start_city_totals(
    lines: DataFrame, state_path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Running count and value per merchant city (as written, NULL a group)."""
    state = state_path.rstrip("/")
    ledger = FileLedger(f"{state}/files")

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = ledger.first_copies(batch, batch_id).persist()
        write_delta(_partials(ingest(kept), ["merchant_city"]), f"{state}/sums", batch_id)
        ledger.record(kept, batch_id)
        kept.unpersist()

    return _run(lines, handle, checkpoint, available_now, processing_time)


def city_totals(spark: SparkSession, state_path: str) -> DataFrame:
    d = _sums(spark, state_path, f"merchant_city string, {SUMS}")
    t = _totals(d, ["merchant_city"])
    return t.select("merchant_city", F.col("__n").cast("bigint").alias("records"), money.rounded("__s").alias("total_value"))


def start_monthly_trends(
    lines: DataFrame, state_path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Monthly count, total and mean over dated records."""
    state = state_path.rstrip("/")
    ledger = FileLedger(f"{state}/files")

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = ledger.first_copies(batch, batch_id).persist()
        recs = ingest(kept).where(F.col("tdate").isNotNull())
        by = [cal.year("tdate").alias("year"), cal.month("tdate").alias("month")]
        write_delta(_partials(recs, by), f"{state}/sums", batch_id)
        ledger.record(kept, batch_id)
        kept.unpersist()

    return _run(lines, handle, checkpoint, available_now, processing_time)


def monthly_trends(spark: SparkSession, state_path: str) -> DataFrame:
    d = _sums(spark, state_path, f"year int, month int, {SUMS}")
    t = _totals(d, ["year", "month"])
    return t.select(
        "year", "month", cal.month_name("month", from_month_number=True).alias("month_name"),
        F.col("__n").cast("bigint").alias("NumTransactions"),
        money.as_double("__s").alias("TotalTransactionValue"),
        money.mean("__s", "__nn").alias("AvgTransactionValue"),
    )


def _watermarks(records: DataFrame, seen: datetime | None, delay: timedelta) -> DataFrame:
    """The watermark of each file copy of a batch, NULL for the very first: one row per copy."""
    copies = records.groupBy("received_at", "file_name").agg(F.max("tdate").alias("latest"))
    earlier = Window.orderBy("received_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.max("latest").over(earlier), F.lit(seen and seen.isoformat(sep=" ")).cast("timestamp_ntz"))
    return copies.select("received_at", "file_name", (before - F.make_dt_interval(secs=F.lit(delay.total_seconds()))).alias("watermark"))


def start_daily_city_totals(
    lines: DataFrame,
    state_path: str,
    checkpoint: str,
    delay: timedelta = timedelta(days=7),
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Daily value per merchant city by event time, dropping records later than the watermark."""
    state = state_path.rstrip("/")
    ledger = FileLedger(f"{state}/files")
    progress_ddl = "max_tdate timestamp_ntz, dropped bigint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = ledger.first_copies(batch, batch_id).persist()
        recs = ingest(kept).persist()
        seen = read_deltas(spark, f"{state}/progress", progress_ddl, before=batch_id).agg(F.max("max_tdate")).first()[0]
        judged = recs.join(by_key(_watermarks(recs, seen, delay)), F.xxhash64(*COPY) == F.col("__key"), "left").withColumn(
            "watermark", F.get(F.filter("__copies", is_own), F.lit(0))["watermark"])
        on_time = F.col("tdate").isNotNull() & (F.col("watermark").isNull() | (F.col("tdate") >= F.col("watermark")))
        part = _partials(judged.where(on_time), [F.to_date("tdate").alias("day"), "merchant_city"])
        write_delta(part, f"{state}/sums", batch_id)
        progress = judged.agg(
            F.max("tdate").alias("max_tdate"),
            F.count(F.when(~on_time, 1)).cast("bigint").alias("dropped"),
        )
        write_delta(progress, f"{state}/progress", batch_id)
        maybe_snapshot(spark, f"{state}/progress", progress_ddl, batch_id)
        ledger.record(kept, batch_id)
        recs.unpersist()
        kept.unpersist()

    return _run(lines, handle, checkpoint, available_now, processing_time)


def daily_city_totals(spark: SparkSession, state_path: str) -> DataFrame:
    d = _sums(spark, state_path, f"day date, merchant_city string, {SUMS}")
    t = _totals(d, ["day", "merchant_city"])
    return t.select(
        "day", "merchant_city", F.col("__n").cast("bigint").alias("records"), money.rounded("__s").alias("total_value")
    )


def dropped_late_records(spark: SparkSession, state_path: str) -> int:
    d = read_deltas(spark, f"{state_path.rstrip('/')}/progress", "max_tdate timestamp_ntz, dropped bigint")
    return int(d.agg(F.sum("dropped")).first()[0] or 0)
