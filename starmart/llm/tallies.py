"""Counting billions of 64-bit keys across a corpus and bringing the counts back.

Documents are dealt into groups of bounded size. Each group sends its distinct
keys, with their counts, to the partitions that own them (a range of the hash
space each); a partition adds up what all groups sent. Keys travel as sorted
blocks rather than as rows, so a key costs a few bytes in the shuffle, and a
key that is everywhere costs one entry for each group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import distinct

GROUP_BYTES = 12 << 20
LOW = 5  # low bytes of a key's difference, which look random
SENT = "part int, grp int, keys binary, counts binary"


def deal(docs: DataFrame, *columns: str, group_bytes: int = GROUP_BYTES) -> tuple[DataFrame, int]:
    """The named columns and a column grp that deals the documents into groups of about group_bytes of text.

    Returns the documents and the number of key partitions that suit their size
    (a power of two). Groups follow from a document's id and text, so a rerun
    deals them alike.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-size // group_bytes))
    parts = 1 << max(3, int(groups).bit_length())
    return docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int").alias("grp"), *columns), parts


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys as differences: their three high bytes compressed, as those of near keys are small, then the low ones."""
    if not len(keys):
        return b""
    planes = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
    high = pa.compress(planes[LOW:].tobytes(), codec="zstd", asbytes=True)
    return len(high).to_bytes(4, "little") + high + planes[:LOW].tobytes()


def unpack(block: bytes) -> np.ndarray:
    raw = np.frombuffer(block, dtype=np.uint8)
    if not len(raw):
        return np.zeros(0, dtype=np.uint64)
    end = 4 + int.from_bytes(raw[:4].tobytes(), "little")
    n = (len(raw) - end) // LOW
    planes = np.empty((8, n), dtype=np.uint8)
    planes[:LOW] = raw[end:].reshape(LOW, n)
    high = pa.decompress(raw[4:end].tobytes(), decompressed_size=(8 - LOW) * n, codec="zstd")
    planes[LOW:] = np.frombuffer(high, dtype=np.uint8).reshape(8 - LOW, n)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts as one byte that holds their width, then their compressed bytes."""
    width = max(1, -(-int(counts.max(initial=0)).bit_length() // 8))
    planes = counts.astype(np.uint64).view(np.uint8).reshape(-1, 8).T[:width]
    return bytes([width]) + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack_counts(block: bytes, n: int) -> np.ndarray:
    if not n:
        return np.zeros(0, dtype=np.int64)
    raw = memoryview(block)
    planes = pa.decompress(raw[1:], decompressed_size=raw[0] * n, codec="zstd")
    out = np.zeros((n, 8), dtype=np.uint8)
    out[:, : raw[0]] = np.frombuffer(planes, dtype=np.uint8).reshape(-1, n).T
    return out.view(np.int64).ravel()


def bounds(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each partition's range begins and ends within sorted keys."""
    shift = 64 - (parts.bit_length() - 1)
    edges = np.arange(1, parts, dtype=np.uint64) << np.uint64(shift)
    return np.concatenate(([0], np.searchsorted(keys, edges), [len(keys)]))


def send(group: int, keys: np.ndarray, counts: np.ndarray, parts: int, first: int = 0) -> pa.Table:
    """A group's distinct sorted keys and counts as rows for the partitions that own them, numbered from `first`."""
    cut = bounds(keys, parts)
    full = np.flatnonzero(np.diff(cut))
    return pa.table({
        "part": pa.array(full + first, pa.int32()),
        "grp": pa.array(np.full(len(full), group), pa.int32()),
        "keys": pa.array([pack(keys[cut[p] : cut[p + 1]]) for p in full], pa.binary()),
        "counts": pa.array([pack_counts(counts[cut[p] : cut[p + 1]]) for p in full], pa.binary()),
    })


def _gather(sent: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """What each group sent to one partition, the distinct keys and their total counts."""
    keys = [unpack(block.as_buffer()) for block in sent["keys"]]
    counts = np.concatenate([unpack_counts(c.as_buffer(), len(k)) for c, k in zip(sent["counts"], keys)])
    every = np.concatenate(keys)
    order = np.argsort(every)
    every = every[order]
    edge = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1])))
    return keys, every[edge], np.add.reduceat(counts[order], edge)


def totals(sent: DataFrame) -> DataFrame:
    """Per group and partition: the corpus-wide counts of the keys the group sent, in its own order."""

    def count(table: pa.Table) -> pa.Table:
        keys, every, total = _gather(table)
        back = [pack_counts(total[np.searchsorted(every, k)]) for k in keys]
        return pa.table({"grp": table["grp"], "part": table["part"], "counts": pa.array(back, pa.binary())})

    return sent.groupBy("part").applyInArrow(count, "grp int, part int, counts binary")


def repeated(sent: DataFrame) -> DataFrame:
    """Per group and partition: those of the group's keys that occur more than once in the corpus."""

    def find(table: pa.Table) -> pa.Table:
        keys, every, total = _gather(table)
        back = [pack(k[total[np.searchsorted(every, k)] > 1]) for k in keys]
        out = pa.table({"grp": table["grp"], "part": table["part"], "keys": pa.array(back, pa.binary())})
        return out.filter(pa.array([len(b) > 0 for b in back], pa.bool_()))

    return sent.groupBy("part").applyInArrow(find, "grp int, part int, keys binary")


def joined_keys(back: pa.Table) -> np.ndarray:
    """All keys that came back to one group, sorted."""
    blocks = [unpack(b.as_buffer()) for b in back.sort_by("part")["keys"]]
    return np.concatenate(blocks) if blocks else np.zeros(0, dtype=np.uint64)


def joined_counts(back: pa.Table, keys: np.ndarray, parts: int, first: int = 0) -> np.ndarray:
    """Corpus-wide counts of a group's distinct sorted keys, which it sent to the partitions from `first` on."""
    cut, out = bounds(keys, parts), np.zeros(len(keys), dtype=np.int64)
    for part, block in zip(back["part"].to_pylist(), back["counts"]):
        p = part - first
        if 0 <= p < parts:
            out[cut[p] : cut[p + 1]] = unpack_counts(block.as_buffer(), cut[p + 1] - cut[p])
    return out


def slices(table: pa.Table, column: str = "text", size: int = 4 << 20) -> Iterator[pa.Table]:
    """Consecutive rows with about `size` bytes of text each, at least one row."""
    lengths = np.array([len(x.as_buffer()) if x.is_valid else 0 for x in table[column]], dtype=np.int64)
    at = np.cumsum(lengths) // size
    edges = np.concatenate(([0], np.flatnonzero(np.diff(at)) + 1, [table.num_rows]))
    for a, b in zip(edges[:-1], edges[1:]):
        if b > a:
            yield table.slice(a, b - a)
