"""Data-quality checks on flat records.

Each check is one or two aggregations with map-side combine; nothing is
collected to the driver except the fixed-size code list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.schema import FLAT_COLUMNS


def null_profile(flat: DataFrame, columns: tuple[str, ...] = FLAT_COLUMNS) -> DataFrame:
    """NULL count per column, from one pass; empty strings are not NULL."""
    counts = flat.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns],
    )
    long = counts.unpivot("__rows", list(columns), "column_name", "null_count")
    return long.select(
        "column_name", F.col("null_count").cast("bigint"), F.col("__rows").cast("bigint").alias("row_count")
    )


def duplicate_rows(flat: DataFrame, columns: tuple[str, ...] = FLAT_COLUMNS) -> DataFrame:
    """Whole rows that occur more than once (NULLs equal), with their copy count.

    Rows are counted by a hash first, which takes far less memory than
    counting whole rows. Only rows that share a hash are compared.
    """
    hashed = flat.select(*columns, F.xxhash64(*columns).alias("__hash"))
    shared = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    return (
        hashed.join(shared, "__hash", "left_semi")
        .groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*columns, F.col("copies").cast("bigint"))
    )


def text_variants(flat: DataFrame, column: str = "merchant_city") -> DataFrame:
    """Values that differ only in letter case or surrounding white space.

    Normal form: leading and trailing Unicode white space removed, then
    Unicode lower case. One row per normal form with two or more spellings.
    """
    norm = F.lower(F.regexp_replace(F.col(column), r"(?U)^\s+|\s+$", ""))
    per_spelling = (
        flat.where(F.col(column).isNotNull())
        .groupBy(norm.alias("__norm"), F.col(column))
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    return (
        per_spelling.groupBy("__norm")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("__n").alias("records"))
        .where(F.col("spellings") >= 2)
        .select(
            F.col("__norm").alias("city_norm"),
            F.col("spellings").cast("bigint"),
            F.col("records").cast("bigint"),
        )
    )


def code_conformance(flat: DataFrame, codes: DataFrame) -> DataFrame:
    """(ttc, trans_type) pairs of the records that are not in the code list.

    ``issue`` is ``unknown_code`` (NULL or unlisted code) or
    ``label_mismatch``. The code list is a small fixed table and is
    broadcast.
    """
    pairs = flat.groupBy("ttc", "trans_type").agg(F.count(F.lit(1)).alias("records"))
    listed = F.broadcast(
        codes.select(F.col("ttc").alias("__cttc"), F.col("trans_type").alias("__clabel"))
    )
    j = pairs.join(listed, F.col("ttc") == F.col("__cttc"), "left")
    mismatch = F.col("__clabel").isNull() | F.col("trans_type").isNull() | (F.col("trans_type") != F.col("__clabel"))
    issue = F.when(F.col("__cttc").isNull(), "unknown_code").otherwise("label_mismatch")
    return j.where(mismatch).select(
        "ttc", "trans_type", issue.alias("issue"), F.col("records").cast("bigint")
    )


def shared_cards(flat: DataFrame) -> DataFrame:
    """Card numbers seen with two or more customer keys.

    ``main_pid`` is the customer with most rows on the card, ties to the
    smallest key.
    """
    per = (
        flat.where(F.col("cardno").isNotNull() & F.col("pid").isNotNull())
        .groupBy("cardno", "pid")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    rank = F.struct(F.col("__n"), (-F.col("pid").cast("long")).alias("__neg"))
    out = per.groupBy("cardno").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("__n").alias("records"),
        F.max_by("pid", rank).alias("main_pid"),
    )
    return out.where(F.col("customers") >= 2).select(
        "cardno", F.col("customers").cast("bigint"), F.col("records").cast("bigint"), F.col("main_pid").cast("int")
    )


def registry_coverage(flat: DataFrame, registry: DataFrame) -> DataFrame:
    """Reconcile card numbers of the records with a card registry.

    One row per status: ``matched`` (in both), ``missing_from_registry``
    (used in records, not registered) and ``never_used`` (registered, no
    record), with the number of distinct cards and of records. NULL card
    numbers are left out.
    """
    used = flat.where(F.col("cardno").isNotNull()).groupBy("cardno").agg(F.count(F.lit(1)).alias("__n"))
    known = registry.where(F.col("cardno").isNotNull()).select(F.col("cardno").alias("__r")).distinct()
    j = used.join(known, F.col("cardno") == F.col("__r"), "full_outer")
    status = (
        F.when(F.col("cardno").isNull(), "never_used")
        .when(F.col("__r").isNull(), "missing_from_registry")
        .otherwise("matched")
    )
    return j.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).cast("bigint").alias("cards"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("records"),
    )


def orphan_keys(fact: DataFrame, dimensions: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Per dimension (name -> key column and table): fact rows and distinct keys that the dimension lacks.

    The fact is counted per key before the join, so a hot key is one row.
    """
    parts = []
    for name, (key, table) in dimensions.items():
        used = fact.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("long").alias(key)).agg(F.count("*").alias("n"))
        lost = used.join(table.select(F.col(key).cast("long").alias(key)).distinct(), key, "left_anti")
        parts.append(lost.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows"), F.count("*").alias("orphan_keys")).select(
            F.lit(name).alias("dimension"), F.lit(key).alias("key_column"), F.col("orphan_rows").cast("bigint"), "orphan_keys"
        ))
    return reduce(DataFrame.unionAll, parts)


def feed_completeness(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each delivered file copy, and each announced file that never came, compared with the sender's manifest.

    status is the first that applies: missing, unlisted, truncated, surplus, altered or ok.
    A number that the manifest lacks is not compared. A line delivered twice within a copy
    counts once. Lines are reduced by file, copy and line number first, so a large file
    is spread over many tasks.
    """
    copy = ["file_name", "received_at"]
    once = lines.groupBy(*copy, "line_no").agg(F.min("line").alias("line"))
    delivered = once.groupBy(*copy).agg(F.count("*").alias("n"), F.sum(F.crc32("line")).alias("checksum"))
    announced = manifest.select("file_name", "expected_lines", "crc_sum", F.lit(True).alias("listed"))
    status = (
        F.when(F.col("n").isNull(), "missing").when(F.col("listed").isNull(), "unlisted")
        .when(F.col("n") < F.col("expected_lines"), "truncated").when(F.col("n") > F.col("expected_lines"), "surplus")
        .when(F.col("checksum") != F.col("crc_sum"), "altered").otherwise("ok")
    )
    return delivered.join(announced, "file_name", "full").select(
        *copy, "expected_lines", F.coalesce("n", F.lit(0).cast("long")).alias("delivered_lines"), status.alias("status")
    )
