"""Pipe-delimited text in and out.

The warehouse's text format: ``|`` between fields, a header line, times as
``yyyy-MM-dd HH:mm:ss`` (wall clock, whole seconds), an empty field for
NULL. Readers bind columns by position to a declared schema and never
infer types; a field that does not parse becomes NULL and the row stays
(``mode`` can be set to ``FAILFAST`` or ``DROPMALFORMED`` instead).

Text reads back exactly as it was written: an empty string is a pair of quotes, and
quotes and line breaks stand inside quoted fields. Small results such as
reports can be written as one ordered file; large tables are written by
many tasks in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schema import FLAT_SCHEMA

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Stands for a quoted empty field while Spark tells it from an unquoted one, which is NULL.
_EMPTY = "\u0001"

_TEXT_OPTIONS = {
    "sep": "|",
    "escape": '"',
    "header": "true",
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType | str, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Typed scan of pipe-delimited files with a header line.

    Fails if the path does not exist. Header names are not checked; columns
    bind by position.
    """
    rows = (
        spark.read.options(**_TEXT_OPTIONS)
        .option("multiLine", "true")
        .option("emptyValue", _EMPTY)
        .option("mode", mode)
        .option("enforceSchema", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema(schema)
        .csv(path)
    )
    text = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in text})


def read_flat_delimited(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Flat card records from pipe-delimited files in the 13-column layout."""
    return read_delimited(spark, path, FLAT_SCHEMA, mode)


def write_delimited(
    df: DataFrame,
    folder: str,
    name: str,
    single_file: bool = False,
    order: list[Column] | None = None,
    partitions: int | None = None,
) -> str:
    """Write ``df`` to ``<folder>/<name>.csv``, replacing what was there.

    ``single_file`` writes one part file (for small results such as
    reports), sorted by ``order`` when given; otherwise every task writes
    its own part, and ``partitions`` spreads the rows over that many
    writers first. Returns the written folder path.
    """
    path = f"{folder.rstrip('/')}/{name}.csv"
    out = df
    if single_file:
        out = out.repartition(1)
        if order:
            out = out.sortWithinPartitions(*order)
    elif partitions:
        out = out.repartition(partitions)
    (
        out.write.mode("overwrite")
        .options(**_TEXT_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path
