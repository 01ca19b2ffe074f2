"""Saving and loading a star.

Two layouts:

* ``parquet`` (for reporting at scale): columnar files; the fact is
  partitioned by the year of its time (a NULL year is its own partition),
  so a year filter reads only that part, and dimensions are unpartitioned.
  Every row carries the ``load_id`` that wrote it: ``base`` for a full
  build, or the attempt id of an incremental load. Readers see the base
  rows and the rows of loads listed in ``FinishedLoads`` (a row per load), which
  a load writes last, so a load that stopped part-way stays invisible.
* ``csv``: pipe-delimited text with a header, one folder per table named
  ``<Name>.csv``, as the warehouse has always exported it.

Every table is written by many tasks; a write replaces the table's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart.functions import calendar as cal
from starmart.functions import money
from starmart.operators.star import Star
from starmart.schema import FACT_COLUMNS, STAR_DDL, STAR_TABLES
from starmart.sources.delimited import read_delimited, write_delimited

FACT_PARTITION = "year"
LOAD_ID = "load_id"
BASE_LOAD = "base"
LOADED_LINES = "LoadedLines"
FINISHED_LOADS = "FinishedLoads"


def table_location(folder: str, name: str, fmt: str) -> str:
    suffix = ".csv" if fmt == "csv" else ""
    return f"{folder.rstrip('/')}/{name}{suffix}"


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    fmt: str = "parquet",
    partition_fact: bool = True,
    mode: str = "overwrite",
    load_id: str = BASE_LOAD,
) -> str:
    """Write one star table (replace it, or ``mode="append"`` to add files); returns its location."""
    if fmt == "csv":
        return write_delimited(df, folder, name)
    if fmt != "parquet":
        raise ValueError("fmt must be parquet or csv")
    path = table_location(folder, name, fmt)
    writer = df.withColumn(LOAD_ID, F.lit(load_id))
    if name == "Fact" and partition_fact:
        writer = writer.withColumn(FACT_PARTITION, cal.year("tdate"))
        writer.write.mode(mode).partitionBy(FACT_PARTITION).parquet(path)
    else:
        writer.write.mode(mode).parquet(path)
    return path


def save_star(star: Star, folder: str, fmt: str = "parquet") -> dict[str, str]:
    """Write all six tables by name; returns name -> location."""
    return {name: write_table(df, folder, name, fmt) for name, df in star.tables().items()}


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One stored star table with its declared columns and types."""
    path = table_location(folder, name, fmt)
    if fmt == "csv":
        return read_delimited(spark, path, STAR_DDL[name])
    df = spark.read.parquet(path)
    if LOAD_ID in df.columns:
        df = df.where(F.col(LOAD_ID).isin(committed_loads(spark, folder)))
    cols = list(STAR_TABLES[name])
    if name == "Fact" and FACT_PARTITION in df.columns:
        return df.select(*cols, F.col(FACT_PARTITION).cast("int").alias(FACT_PARTITION))
    return df.select(*cols)


def committed_loads(spark: SparkSession, folder: str) -> list[str]:
    """The base build and every finished incremental load."""
    try:
        finished = spark.read.parquet(f"{folder.rstrip('/')}/{FINISHED_LOADS}")
    except AnalysisException:
        return [BASE_LOAD]
    return [BASE_LOAD] + [r[0] for r in finished.select(LOAD_ID).collect()]


def finish_load(spark: SparkSession, folder: str, load_id: str) -> None:
    """Make the rows of an incremental load visible."""
    spark.createDataFrame([(load_id,)], f"{LOAD_ID} string").coalesce(1).write.mode("append").parquet(
        f"{folder.rstrip('/')}/{FINISHED_LOADS}"
    )


def loaded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """File lines (file_name, line_no) that finished loads have added."""
    try:
        lines = spark.read.parquet(f"{folder.rstrip('/')}/{LOADED_LINES}")
    except AnalysisException:
        # Spark knows that this is empty, and shuffles nothing to compare records with it.
        return spark.range(0).selectExpr("cast(NULL AS string) AS file_name", "cast(NULL AS int) AS line_no")
    return lines.where(F.col(LOAD_ID).isin(committed_loads(spark, folder))).select("file_name", "line_no")


def forget_loads(spark: SparkSession, folder: str) -> None:
    """Empty the list of finished loads, if there is one, as a full build replaces what they added."""
    path = f"{folder.rstrip('/')}/{FINISHED_LOADS}"
    try:
        schema = spark.read.parquet(path).schema
    except AnalysisException:
        return
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def load_star(spark: SparkSession, folder: str, fmt: str = "parquet") -> Star:
    """A stored star. The Parquet fact keeps its ``year`` partition column."""
    t = {name: read_table(spark, folder, name, fmt) for name in STAR_TABLES}
    return Star(
        fact=t["Fact"], customers=t["DimCustomers"], dates=t["DimDate"],
        trans_types=t["DimTransTypes"], cards=t["DimCards"], merchants=t["DimMerchants"],
    )


def stored_counts(spark: SparkSession, folder: str, fmt: str = "parquet", names=None) -> DataFrame:
    """Rows each stored table holds when read back, as (table_name, row_count)."""
    names = list(names or STAR_TABLES)
    parts = [
        read_table(spark, folder, n, fmt).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), F.col("row_count").cast("bigint")
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored fact partition: year, rows and exact amount total."""
    fact = read_table(spark, folder, "Fact", "parquet")
    return fact.groupBy(FACT_PARTITION).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        money.as_double(money.exact_sum("amount")).alias("total_amount"),
    )


def fact_for_year(spark: SparkSession, folder: str, year: int) -> DataFrame:
    """Fact rows of one year; the filter prunes the other partitions."""
    return read_table(spark, folder, "Fact", "parquet").where(F.col(FACT_PARTITION) == year).select(*FACT_COLUMNS)
