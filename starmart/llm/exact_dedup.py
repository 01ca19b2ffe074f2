"""Exact deduplication with an extendible-hash index kept in shared files.

Texts are equal when they are the same after each run of white space is
replaced by one space. A directory maps the leading bits of a text's 64-bit key to
a bucket. It starts with one bucket and doubles as long as a bucket holds more than
BUCKET_BYTES, so buckets are key ranges of bounded size. The owner of a bucket
sorts its entries by key, chains those with equal keys, and compares their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import fresh_dir

BUCKET_BYTES = 16 << 20
#: The directory has at most 2 ** DEPTH entries.
DEPTH = 16
ENTRY = "bucket int, key long, doc_id long, copies long, text binary"
INDEX = "key long, text_sha256 string, keep_id long, group_size long"


def normalise(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def split_buckets(leaves: np.ndarray, most: int, depth: int = DEPTH) -> np.ndarray:
    """The bucket of each of the 2 ** depth key prefixes, given the bytes below each.

    An overfull bucket splits by the next bit of the key until none is overfull or
    the prefixes are used up.
    """
    prefix = np.arange(1 << depth)
    local = np.zeros(1 << depth, dtype=np.int64)
    start = np.zeros(1 << depth, dtype=np.int64)
    for _ in range(depth):
        held = np.bincount(start, weights=leaves, minlength=1 << depth)
        full = held[start] > most
        if not full.any():
            break
        local[full] += 1
        start = prefix >> (depth - local) << (depth - local)
    return np.unique(start, return_inverse=True)[1]


def directory(entries: DataFrame, most: int = BUCKET_BYTES) -> np.ndarray:
    """The buckets for entries (key, n_bytes). Each distinct key counts once, however many copies it has."""
    leaf = F.shiftrightunsigned("key", 64 - DEPTH)
    held = entries.groupBy("key").agg(F.max("n_bytes").alias("n_bytes")).groupBy(leaf.alias("leaf")).agg(F.sum("n_bytes").alias("n"))
    leaves = np.zeros(1 << DEPTH)
    for row in held.collect():
        leaves[row.leaf] = row.n
    return split_buckets(leaves, most)


def _collapse(buckets: np.ndarray):
    """Entries for the index: equal texts of one batch become one entry with their smallest id and their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, texts = batch["doc_id"].to_pylist(), batch["key"].to_pylist(), batch["text"].cast(pa.binary())
            seen: dict[tuple[int, bytes], list] = {}
            for i, (doc_id, key) in enumerate(zip(ids, keys)):
                entry = seen.setdefault((key, texts[i].as_py()), [None, 0])
                entry[0] = doc_id if entry[0] is None else min(entry[0], entry[0] if doc_id is None else doc_id)
                entry[1] += 1
            if seen:
                key = np.array([k for k, _ in seen], dtype=np.int64)
                yield pa.record_batch({
                    "bucket": pa.array(buckets[key.view(np.uint64) >> np.uint64(64 - DEPTH)], pa.int32()),
                    "key": key,
                    "doc_id": pa.array([e[0] for e in seen.values()], pa.int64()),
                    "copies": pa.array([e[1] for e in seen.values()], pa.int64()),
                    "text": pa.array([t for _, t in seen], pa.binary()),
                })

    return run


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows from entries in key order: each distinct text of a key is a link of the key's chain."""
    chain: list[list] = []
    at, done = None, []

    def rows(done: list) -> pa.RecordBatch:
        columns = zip(*done) if done else ((), (), (), ())
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["key", "text_sha256", "keep_id", "group_size"])

    for batch in batches:
        texts = batch["text"]
        for i, (key, doc_id, copies) in enumerate(zip(*(batch[c].to_pylist() for c in ("key", "doc_id", "copies")))):
            if key != at:
                done += [(at, hashlib.sha256(text).hexdigest(), keep, n) for text, keep, n in chain]
                chain, at = [], key
            text = texts[i].as_buffer()
            for link in chain:
                if text.equals(link[0]):
                    link[1] = min((x for x in (link[1], doc_id) if x is not None), default=None)
                    link[2] += copies
                    break
            else:
                chain.append([pa.py_buffer(text.to_pybytes()), doc_id, copies])
        yield rows(done)
        done = []
    yield rows([(at, hashlib.sha256(text).hexdigest(), keep, n) for text, keep, n in chain])


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    docs needs doc_id and text; other columns are ignored. A null text counts as
    an empty one. The smallest doc_id of a group stays; a null id stays only where
    the whole group has none. Rows repeated with the same id and text are marked alike,
    and group_size counts them all. An empty table gives no rows.
    """
    spark = docs.sparkSession
    text = normalise(F.col("text"))
    thin = fresh_dir(spark, "text-keys")
    docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"), F.octet_length("text").alias("n_bytes")
    ).write.parquet(thin)
    keys = spark.read.parquet(thin)
    buckets = directory(keys)
    entries = docs.select("doc_id", text.alias("text")).select("doc_id", F.xxhash64("text").alias("key"), "text")
    owned = entries.mapInArrow(_collapse(buckets), ENTRY).repartitionById(int(buckets.max()) + 1, F.col("bucket"))
    index = fresh_dir(spark, "text-index")
    owned.sortWithinPartitions("key").mapInArrow(_chain, INDEX).write.parquet(index)
    return keys.join(spark.read.parquet(index), ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
