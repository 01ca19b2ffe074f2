"""Warehouse jobs: build and store the star, export reports, full refresh.

The flat input is parsed once per run: the star is written first and every
report is computed from the stored star, so no step rereads the flat
records. Paths are parameters; each job replaces its own earlier output
tables (``<folder>/<Name>``) and nothing else.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import CUSTOMERS, MERCHANTS, NATURAL_DIMENSIONS, TRANS_TYPES
from starmart.operators import star as st
from starmart.operators.dimensions import card_dimension, check_conflicts, date_dimension, natural_dimension
from starmart.operators.numbering import asc, number_rows
from starmart.functions import money
from starmart.operators.quality import feed_completeness
from starmart.operators.upsert import max_key
from starmart.plans import reports as rep
from starmart.schema import CARD_TRIPLE, FACT_COLUMNS, FLAT_COLUMNS, REPORT_DDL, STAR_DDL, STAR_TABLES
from starmart.session import stored_once
from starmart.sources import store
from starmart.sources.delimited import read_delimited, read_flat_delimited, write_delimited
from starmart.sources.feed import redelivery_dedup
from starmart.sources.record_lines import read_records

log = logging.getLogger(__name__)
T = TypeVar("T")

# Independent writes of small tables are submitted together so that their
# jobs share the cluster instead of queueing one after another.
MAX_CONCURRENT_WRITES = 8


def run_together(tasks: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent Spark actions from driver threads; returns results by name."""
    with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_WRITES, max(1, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def read_input(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Flat records from Parquet, pipe-delimited text ("csv") or text with one record on each line ("lines").

    Quoted fields of "csv" may hold line breaks, so a file is read by one task; a file of "lines" is read by many.
    """
    if fmt == "csv":
        return read_flat_delimited(spark, path)
    if fmt == "lines":
        return read_records(spark, path)
    return spark.read.parquet(path).select(*FLAT_COLUMNS)


def _counts(parts: list[tuple[str, DataFrame]], label: str) -> DataFrame:
    frames = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias(label), "row_count")
        for name, df in parts
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def build_and_store(
    spark: SparkSession, flat: DataFrame, folder: str, fmt: str = "parquet", on_conflict: str | None = "keep", **numbering
) -> DataFrame:
    """Split flat records into the star, write its six tables, and count them back.

    ``on_conflict`` says what happens to keys with several attribute rows: "keep"
    warns, "error" stops before anything is written and leaves an earlier star as it
    was, "latest" keeps each key's latest attributes, None skips the check.
    Earlier incremental loads are forgotten, so their files can be loaded again.
    Dimensions are written first. The fact then looks its card
    keys up in the stored card dimension, so fact and dimension keys agree
    and the card numbering runs once. Every step reads only the columns it
    needs from the (columnar) input.
    """
    numbering.setdefault("n_rows", flat.count())
    if on_conflict == "error":
        check_conflicts(flat, on_conflict)
    if fmt == "parquet":
        store.forget_loads(spark, folder)
    dims = {
        "DimCustomers": natural_dimension(flat, CUSTOMERS, on_conflict),
        "DimDate": date_dimension(flat),
        "DimTransTypes": natural_dimension(flat, TRANS_TYPES, on_conflict),
        "DimCards": card_dimension(flat, **numbering).select("cid", *CARD_TRIPLE),
        "DimMerchants": natural_dimension(flat, MERCHANTS, on_conflict),
    }
    run_together({name: (lambda n=name, d=df: store.write_table(d, folder, n, fmt)) for name, df in dims.items()})
    if on_conflict == "keep":
        check_conflicts(flat, on_conflict, {d: store.read_table(spark, folder, d.table, fmt) for d in NATURAL_DIMENSIONS})
    cards = store.read_table(spark, folder, "DimCards", fmt)
    hot = st.hot_keys(flat, numbering["n_rows"])["triple"]
    fact = st.build_fact(st.number_records(flat, keep=st.FACT_INPUT, **numbering), cards, hot_triples=hot).select(*FACT_COLUMNS)
    store.write_table(fact, folder, "Fact", fmt)
    return store.stored_counts(spark, folder, fmt)


def write_reports(reports: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write standard reports as one sorted pipe-delimited file each; returns their paths by name."""
    return run_together({
        name: (lambda n=name, d=df: write_delimited(d, folder, n, single_file=True, order=rep.report_file_order(n)))
        for name, df in reports.items()
    })


def export_reports(
    spark: SparkSession, view, folder: str, year: int = 2019, **numbering
) -> tuple[dict[str, str], DataFrame]:
    """Write the seven standard reports as one sorted pipe-delimited file each.

    Returns the written paths and (report_name, row_count) read back.
    """
    reports = rep.standard_reports(view, year, **numbering)
    paths = write_reports(reports, folder)
    back = [(name, read_delimited(spark, paths[name], REPORT_DDL[name])) for name in reports]
    return paths, _counts(back, "report_name")


def export_warehouse(spark: SparkSession, star: st.Star, folder: str) -> DataFrame:
    """Write the six star tables as pipe-delimited text by name; count them back."""
    paths = {name: write_delimited(df, folder, name) for name, df in star.tables().items()}
    return _counts([(n, read_delimited(spark, p, STAR_DDL[n])) for n, p in paths.items()], "table_name")


def full_refresh(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    input_format: str = "parquet",
    star_format: str = "parquet",
    year: int = 2019,
    on_conflict: str | None = "keep",
    **numbering,
) -> DataFrame:
    """Load flat records, build and write the star, then write the seven reports.

    Star tables go under ``<output>/schema`` by name, reports under
    ``<output>/reports`` as pipe-delimited files. Returns one row per
    written table: its name and the rows it holds when read back.
    """
    out = output_folder.rstrip("/")
    flat = read_input(spark, input_path, input_format)
    if input_format != "parquet":
        # Parse the text once into a columnar staging table; every later
        # step reads only the columns it needs from there.
        flat.write.mode("overwrite").parquet(f"{out}/staging/flat")
        flat = spark.read.parquet(f"{out}/staging/flat")
    log.info("building star from %s", input_path)
    star_counts = build_and_store(spark, flat, f"{out}/schema", star_format, on_conflict, **numbering)
    stored = store.load_star(spark, f"{out}/schema", star_format)
    log.info("writing reports")
    _, report_counts = export_reports(spark, rep.star_view(stored), f"{out}/reports", year, **numbering)
    return star_counts.unionByName(report_counts.withColumnRenamed("report_name", "table_name"))


def _anti_all(new: DataFrame, old: DataFrame) -> DataFrame:
    """Rows of ``new`` with no equal row in ``old`` (NULLs equal)."""
    o = old.select(*[F.col(c).alias(f"__o_{c}") for c in new.columns])
    cond = None
    for c in new.columns:
        e = F.col(c).eqNullSafe(F.col(f"__o_{c}"))
        cond = e if cond is None else cond & e
    return new.join(o, cond, "left_anti")


def incremental_load(spark: SparkSession, star_folder: str, records: DataFrame, **numbering) -> DataFrame:
    """Add newly delivered records to a stored Parquet star, keeping existing keys.

    ``records`` are parsed feed records (file_name, line_no, received_at and
    the 13 flat columns), one row per file line. Lines already loaded (kept
    in the ``LoadedLines`` ledger beside the star) are skipped, so loading
    the same files again adds nothing. New records get tids after the
    largest existing tid in (received_at, file_name, line_no) order; new
    card triples get cids after the largest existing cid in triple order.
    Dimensions gain only their new distinct rows. Tables only get files
    appended, all tagged with this attempt's load id; its row in
    ``FinishedLoads`` is written last and makes the load visible, so a load that stops part-way
    is invisible and a retry numbers the same records the same way.
    Returns the row count of each star table after the load.
    """
    folder = star_folder.rstrip("/")
    star = store.load_star(spark, folder, "parquet")
    attempt = f"load-{uuid.uuid4().hex}"
    # Stored, as they are counted before they are numbered.
    fresh = stored_once(records.join(store.loaded_lines(spark, folder), ["file_name", "line_no"], "left_anti"), "fresh-records")

    start_tid = max_key(star.fact, "tid") + 1
    # Stored, as every table below is written from these records.
    numbered = stored_once(number_rows(
        fresh, [asc("received_at"), asc("file_name"), asc("line_no")], "tid",
        collapse_duplicates=False, start=start_tid, **numbering,
    ), "new-records")
    if numbered.isEmpty():
        return store.stored_counts(spark, folder, "parquet", STAR_TABLES)
    flat_new = numbered.select("tid", *FLAT_COLUMNS)

    triples = flat_new.select(*CARD_TRIPLE).distinct()
    new_triples = _anti_all(triples, star.cards.select(*CARD_TRIPLE))
    new_cards = number_rows(
        new_triples, list(CARD_TRIPLE), "cid", collapse_duplicates=False,
        start=max_key(star.cards, "cid") + 1, **numbering,
    ).select("cid", *CARD_TRIPLE)
    cards_path = store.table_location(folder, "DimCards", "parquet")
    new_cards.withColumn(store.LOAD_ID, F.lit(attempt)).write.mode("append").parquet(cards_path)

    cards = star.cards.unionByName(
        spark.read.parquet(cards_path).where(F.col(store.LOAD_ID) == attempt).select("cid", *CARD_TRIPLE)
    )
    hot = st.hot_keys(flat_new, flat_new.count())["triple"]
    fact_new = st.build_fact(flat_new, cards, hot_triples=hot).select(*FACT_COLUMNS)
    dims_new = {
        "DimCustomers": _anti_all(natural_dimension(flat_new, CUSTOMERS), star.customers),
        "DimTransTypes": _anti_all(natural_dimension(flat_new, TRANS_TYPES), star.trans_types),
        "DimMerchants": _anti_all(natural_dimension(flat_new, MERCHANTS), star.merchants),
        "DimDate": _anti_all(date_dimension(flat_new), star.dates),
    }
    for name, df in dims_new.items():
        store.write_table(df, folder, name, "parquet", mode="append", load_id=attempt)
    store.write_table(fact_new, folder, "Fact", "parquet", mode="append", load_id=attempt)
    numbered.select("file_name", "line_no", F.lit(attempt).alias(store.LOAD_ID)).write.mode("append").parquet(
        f"{folder}/{store.LOADED_LINES}"
    )
    store.finish_load(spark, folder, attempt)
    return store.stored_counts(spark, folder, "parquet", STAR_TABLES)


#: What a delivered file copy must not be if its records are to be loaded.
UNSOUND = ("truncated", "surplus", "altered")
HELD_FILES = "HeldFiles"


def daily_run(spark: SparkSession, output_folder: str, lines: DataFrame, manifest: DataFrame, year: int = 2019) -> DataFrame:
    """Load a day's delivered files into the stored star and bring the seven reports up to date.

    ``lines`` are all delivered lines so far and ``manifest`` what the sender
    says it sent. File copies that are truncated, altered or too long are held back
    and listed with their status in ``<output>/HeldFiles``; once a sound copy
    arrives, the next run loads that. Files loaded before are skipped, so a run
    with the same files changes nothing. Star and reports lie where
    :func:`full_refresh` puts them. Returns each table's name, the rows it holds when
    read back and the exact total of its value column, if it has one.
    """
    out = output_folder.rstrip("/")
    feed_completeness(lines, manifest).where(F.col("status").isin(*UNSOUND)).write.mode("overwrite").parquet(f"{out}/{HELD_FILES}")
    held = spark.read.parquet(f"{out}/{HELD_FILES}")
    log.warning("%d file copies held back, see %s", held.count(), f"{out}/{HELD_FILES}")
    sound = lines.join(held.select("file_name", "received_at"), ["file_name", "received_at"], "left_anti")
    incremental_load(spark, f"{out}/schema", redelivery_dedup(sound))
    star = store.load_star(spark, f"{out}/schema")
    paths, _ = export_reports(spark, rep.star_view(star), f"{out}/reports", year)
    tables = {**star.tables(), **{name: read_delimited(spark, path, REPORT_DDL[name]) for name, path in paths.items()}}
    return reduce(DataFrame.unionAll, [_rows_and_value(name, df) for name, df in tables.items()])


def _rows_and_value(name: str, df: DataFrame) -> DataFrame:
    value = next((c for c in ("amount", "TotalTransactionValue") if c in df.columns), None)
    total = money.as_double(money.exact_sum(value)) if value else F.lit(None).cast("double")
    return df.agg(F.count("*").alias("row_count"), total.alias("total_value")).select(F.lit(name).alias("table_name"), "row_count", "total_value")
