"""Parsing the landing table of delivered pipe-delimited files.

The landing table holds one row per physical line: ``file_name``,
``line_no`` (1-based), ``line`` and ``received_at`` (when that copy of the
file landed). A file copy is one (file_name, received_at). Line 1 of every
copy is its header; blank lines carry nothing. All parsing is built-in
expressions over the line column, so it runs in parallel over any number
of files and lines, and a large file is just many rows.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import fields as fx
from starmart.schema import FEED_HEADER, FEED_RECORD_COLUMNS, FLAT_FIELDS
from starmart.session import stored_once
from pyspark.sql import types as T

_CLEAN = "__clean"
_FIELDS = "__fields"
_COUNT = "__n_fields"
_TEXT = "__text_"

INT_COLUMNS = ("pid", "age", "ttc", "mcc")
EXPECTED_FIELDS = len(FLAT_FIELDS)


def record_lines(lines: DataFrame) -> DataFrame:
    """Lines that can hold a record: not a header line, not blank."""
    clean = fx.strip_line_break(F.col("line"))
    return lines.withColumn(_CLEAN, clean).where((F.col("line_no") != 1) & (F.col(_CLEAN) != ""))


def _typed(name: str, dtype: T.DataType) -> Column:
    """A field's text as a value of the column's type; NULL if it is bad."""
    text = F.col(_TEXT + name)
    if name in INT_COLUMNS:
        return fx.parse_int(text)
    if name == "amount":
        return fx.parse_amount(text)
    return fx.parse_time(text) if isinstance(dtype, T.TimestampNTZType) else text


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed records of all record lines, plus ``__reason`` (NULL when well formed).

    The reason is ``field_count`` when a line has other than 13 fields,
    else ``bad_value`` when a non-empty number or time field does not parse.
    Texts, values and reason are taken one after the other, so that no line is
    split and no field parsed again for each use.
    """
    source = ("file_name", "line_no", "received_at", _CLEAN)
    fields = record_lines(lines).select(*source, fx.split_fields(F.col(_CLEAN)).alias(_FIELDS))
    texts = fields.select(*source, F.size(_FIELDS).alias(_COUNT), *[
        fx.field(F.col(_FIELDS), i).alias(_TEXT + name) for i, (name, _) in enumerate(FLAT_FIELDS, start=1)])
    typed = texts.select("*", *[_typed(name, dtype).cast(dtype).alias(name) for name, dtype in FLAT_FIELDS])
    bad = reduce(or_, [fx.is_bad(F.col(_TEXT + name), F.col(name)) for name, dtype in FLAT_FIELDS if not isinstance(dtype, T.StringType)])
    reason = F.when(F.col(_COUNT) != EXPECTED_FIELDS, F.lit("field_count")).when(bad, F.lit("bad_value"))
    return typed.select(*FEED_RECORD_COLUMNS, reason.alias("__reason"), F.col(_CLEAN).alias("__line"))


def ingest(lines: DataFrame) -> DataFrame:
    """One typed row per record line; bad fields are NULL and the row stays."""
    return parse_lines(lines).select(*FEED_RECORD_COLUMNS)


def split_good_bad(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Well-formed records, and malformed lines with the reason they were set aside."""
    return _good_bad(parse_lines(lines))


def write_good_bad(lines: DataFrame, folder: str) -> None:
    """Parse once, then write ``<folder>/records`` (typed) and ``<folder>/quarantine`` (with reasons)."""
    parse_lines(lines).write.parquet(f"{folder}/parsed")
    good, bad = _good_bad(lines.sparkSession.read.parquet(f"{folder}/parsed"))
    good.write.parquet(f"{folder}/records")
    bad.write.parquet(f"{folder}/quarantine")


def _good_bad(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    good = parsed.where(F.col("__reason").isNull()).select(*FEED_RECORD_COLUMNS)
    bad = parsed.where(F.col("__reason").isNotNull()).select(
        "file_name", "received_at", "line_no", F.col("__line").alias("line"), F.col("__reason").alias("reason")
    )
    return good, bad


def header_check(lines: DataFrame, expected: str = FEED_HEADER) -> DataFrame:
    """Per file copy: whether line 1 is the expected header, and its data line count.

    ``header_status`` is ``ok`` (exact), ``case`` (equal ignoring letter
    case) or ``other``. ``data_lines`` counts distinct non-blank line numbers
    after 1, so a double landing counts once.
    """
    clean = fx.strip_line_break(F.col("line"))
    status = (
        F.when(clean == F.lit(expected), "ok")
        .when(F.lower(clean) == F.lit(expected.lower()), "case")
        .otherwise("other")
    )
    data_line = F.when((F.col("line_no") > 1) & (clean != ""), F.col("line_no"))
    per_copy = lines.groupBy("file_name", "received_at").agg(
        F.max(F.when(F.col("line_no") == 1, status)).alias("header_status"),
        F.count_distinct(data_line).alias("data_lines"),
    )
    return per_copy.select(
        "file_name", "received_at",
        F.coalesce("header_status", F.lit("other")).alias("header_status"),
        F.col("data_lines").cast("bigint"),
    )


def file_identity(file_name: Column) -> Column:
    """A delivered file's identity: its name with a final ``_resent`` dropped."""
    return F.regexp_replace(file_name, r"_resent\.psv$", ".psv")


def first_copies(lines: DataFrame) -> DataFrame:
    """Lines of the earliest copy of each file identity, double landings dropped.

    ``file_name`` becomes the identity. Lines of one copy are kept as they
    are: equal lines at different line numbers stay two lines. The list of
    chosen copies is stored, so that Spark knows that it is small and shuffles no lines to join it.
    """
    ident = lines.withColumn("__ident", file_identity(F.col("file_name")))
    chosen = stored_once(ident.groupBy("__ident").agg(
        F.min(F.struct("received_at", "file_name")).alias("__first")
    ).select(
        F.col("__ident").alias("__c_ident"),
        F.col("__first.received_at").alias("__c_received"),
        F.col("__first.file_name").alias("__c_file"),
    ), "first-copies")
    kept = ident.join(
        chosen,
        (F.col("__ident") == F.col("__c_ident"))
        & (F.col("received_at") == F.col("__c_received"))
        & (F.col("file_name") == F.col("__c_file")),
        "left_semi",
    )
    return kept.dropDuplicates(["file_name", "line_no", "received_at"]).select(
        F.col("__ident").alias("file_name"), "line_no", "line", "received_at"
    )


def redelivery_dedup(lines: DataFrame) -> DataFrame:
    """Records of each delivered file once, parsed as :func:`ingest` does."""
    return ingest(first_copies(lines))


def late_arrivals(records: DataFrame) -> DataFrame:
    """Per file day: records, records dated before that day, and the largest lag in days."""
    day = F.regexp_extract("file_name", r"incoming/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).try_cast("date")
    r = records.select(day.alias("file_day"), F.to_date("tdate").alias("__tday"))
    lag = F.datediff("file_day", "__tday")
    late = F.col("__tday") < F.col("file_day")
    return r.groupBy("file_day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(late, 1)).alias("late_records"),
        F.max(F.when(late, lag)).cast("int").alias("max_days_late"),
    ).select("file_day", F.col("records").cast("bigint"), F.col("late_records").cast("bigint"), "max_days_late")
