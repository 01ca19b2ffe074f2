r"""Flat records as one text file that many tasks can read at once.

One record takes exactly one line, so the file can be split anywhere between lines.
Fields are separated by ``|`` and never quoted. A NULL is ``\N``; a backslash, ``|``, line
feed or carriage return inside text is written as ``\x5C``, ``\x7C``, ``\n`` or ``\r``.
These are the escapes of common database bulk loaders. The first line holds the column names.
"""

from __future__ import annotations

import shutil
import uuid
from itertools import accumulate
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schema import FEED_HEADER, FLAT_SCHEMA

NULL = r"\N"
# The backslash comes first, so that the escapes of the others are not escaped again.
ESCAPES = (("\\", r"\x5C"), ("|", r"\x7C"), ("\n", r"\n"), ("\r", r"\r"))

#: Bytes of the file that one task writes.
BLOCK_BYTES = 32 << 20


def _written(field: T.StructField) -> Column:
    text = F.col(field.name).cast("string")
    if isinstance(field.dataType, T.StringType):
        for plain, escape in ESCAPES:
            text = F.replace(text, F.lit(plain), F.lit(escape))
    return F.coalesce(text, F.lit(NULL))


def _read(text: Column, field: T.StructField) -> Column:
    value = F.nullif(text, F.lit(NULL))
    if isinstance(field.dataType, T.StringType):
        for plain, escape in reversed(ESCAPES):
            value = F.replace(value, F.lit(escape), F.lit(plain))
    return value.cast(field.dataType).alias(field.name)


def write_records(flat: DataFrame, path: str, block_bytes: int = BLOCK_BYTES) -> None:
    """Write flat records to one file in the folder ``path``, replacing what was there.

    Many tasks write the lines as parts, and many then copy these to their places in the one
    file, each a block of ``block_bytes``. That takes a folder that all machines have mounted. In
    other storage only one task can write a file, so there one task appends all lines.
    """
    spark = flat.sparkSession
    lines = flat.select(F.concat_ws("|", *map(_written, FLAT_SCHEMA)).alias("line"))
    header = spark.createDataFrame([(FEED_HEADER,)], "line string").coalesce(1)
    folder = _mounted_folder(spark, path)
    if folder is None:
        first = F.monotonically_increasing_id() == 0
        whole = lines.repartition(1).select(F.when(first, F.concat(F.lit(f"{FEED_HEADER}\n"), "line")).otherwise(F.col("line")))
        (header if lines.isEmpty() else whole).write.mode("overwrite").text(path, compression="none")
        return
    parts = folder.with_name(f".{folder.name}-{uuid.uuid4().hex}")
    try:
        lines.write.text(parts.as_uri(), compression="none")
        (parts / "header").write_text(f"{FEED_HEADER}\n")
        _join([parts / "header", *sorted(parts.glob("part-*"))], parts / "whole", block_bytes, spark)
        header.write.mode("overwrite").text(path, compression="none")
        (written,) = folder.glob("part-*")
        (parts / "whole").replace(written)
        written.with_name(f".{written.name}.crc").unlink(missing_ok=True)  # the checksum of the header alone
    finally:
        shutil.rmtree(parts, ignore_errors=True)


def _mounted_folder(spark: SparkSession, path: str) -> Path | None:
    """The folder as Python sees it, or None if it lies in storage that is not mounted."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def _join(parts: list[Path], target: Path, block_bytes: int, spark: SparkSession) -> None:
    """Write the files ``parts`` one after the other to the new file ``target``, each task one block of it."""
    ends = list(accumulate(part.stat().st_size for part in parts))
    places = [(str(part), start, end) for part, start, end in zip(parts, [0, *ends], ends)]

    def write_block(start: int) -> None:
        # A task that is repeated writes the same bytes again.
        with open(target, "r+b") as out:
            out.seek(start)
            for part, first, end in places:
                begin, stop = max(start, first), min(start + block_bytes, end)
                if begin < stop:
                    with open(part, "rb") as lines:
                        lines.seek(begin - first)
                        out.write(lines.read(stop - begin))

    target.touch()
    blocks = range(0, ends[-1], block_bytes)
    spark.sparkContext.parallelize(blocks, len(blocks)).foreach(write_block)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of such a file, as they were written."""
    lines = spark.read.text(path).where(F.col("value") != FEED_HEADER)
    fields = lines.select(F.split("value", r"\|").alias("f"))
    return fields.select(*[_read(F.col("f")[i], field) for i, field in enumerate(FLAT_SCHEMA)])
