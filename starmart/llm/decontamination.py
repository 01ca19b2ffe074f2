"""Benchmark items hidden in training documents.

An item is short and a document may be long, so their word shingles are far from
equal sets even where the item is wholly inside. Documents are therefore cut into
overlapping windows of the items' own size: items are partitioned into classes by
doubling size, and each class has windows of twice its size, so that an item lies
whole inside one of them. MinHash values shared by a window and an item make a
candidate, and the exact share of the item's shingles that the document contains
decides. Items of few distinct shingles, because they are short or repeat themselves, would
be lost in such windows: for them, windows are single shingles, which need no MinHash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import hash_words, lookup, mix, windows

SHINGLE = 5
CONTAINED = 0.8
#: With so many hashes, a window at the least likely overlap (a fifth) is missed once in a million times.
HASHES = 64
SMALLEST = 16
#: Text of the items that are searched for in one pass over the documents.
PASS_BYTES = 16 << 20
FACTORS = (mix(np.arange(HASHES, dtype=np.uint64), 7) | np.uint64(1)).astype(np.uint32)
HITS = "doc_id long, item_id long, containment double"


class Items:
    """Shingles of a block of items, and per size class their MinHash values."""

    def __init__(self, ids: list, texts: list[str | None]):
        words = hash_words(pa.array(texts, pa.string()))
        keys, start = windows(words, SHINGLE)
        cut = np.searchsorted(start, words.first)
        self.ids, self.sets, self.classes = [], [], {}
        sizes = []
        for item, a, b in zip(ids, cut[:-1], cut[1:]):
            if b > a:
                self.ids.append(item)
                self.sets.append(np.unique(keys[a:b]))
                sizes.append(max(0, int(b - a - 1).bit_length() - (SMALLEST.bit_length() - 1)))
        tiny = np.array([len(s) < (SMALLEST << size) // 2 for s, size in zip(self.sets, sizes)], dtype=bool)
        short = [np.zeros(0, dtype=np.uint64), *(s for s, t in zip(self.sets, tiny) if t)]
        self.short = np.unique(np.concatenate(short))
        self.tiny = np.flatnonzero(tiny)
        for level in {size for size, t in zip(sizes, tiny) if not t}:
            members = np.flatnonzero((np.array(sizes) == level) & ~tiny)
            least = np.array([(self.sets[i].astype(np.uint32)[:, None] * FACTORS).min(axis=0) for i in members])
            order = np.argsort(least, axis=0)
            self.classes[level] = (members[order], np.take_along_axis(least, order, axis=0))


def _blocks(sizes: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of `step` entries begin, for consecutive runs of the given sizes, and each run's number of blocks."""
    n = -(-sizes // step)
    first = np.cumsum(sizes) - sizes
    return np.repeat(first - step * (np.cumsum(n) - n), n) + step * np.arange(n.sum()), n


def _candidates(keys: np.ndarray, sizes: np.ndarray, items: Items) -> np.ndarray:
    """Distinct pairs (document, item), as rows, of which a window and the item share a MinHash value."""
    found, n_items = [np.zeros(0, dtype=np.int64)], len(items.ids)
    if len(items.tiny):
        _, hit = lookup(keys, items.short)
        held, doc = keys[hit], np.repeat(np.arange(len(sizes)), sizes)[hit]
        for i in items.tiny:
            found.append(doc[lookup(held, items.sets[i])[1]] * n_items + i)
    if items.classes:
        found += _shared_values(keys.astype(np.uint32), sizes, items)
    pairs = np.unique(np.concatenate(found))
    return np.stack([pairs // n_items, pairs % n_items], axis=1)


def _shared_values(short: np.ndarray, sizes: np.ndarray, items: Items) -> list[np.ndarray]:
    """document * number of items + item, wherever a window and an item of its class share a value."""
    found, n_items = [], len(items.ids)
    starts, n = _blocks(sizes, SMALLEST)
    least = np.stack([np.minimum.reduceat(short * f, starts) for f in FACTORS])
    for level in range(max(items.classes) + 1):
        if level:
            starts, n = _blocks(n, 2)
            least = np.minimum.reduceat(least, starts, axis=1)
        if level in items.classes:
            doc = np.repeat(np.arange(len(n)), n)
            pair = least.copy()
            same = np.flatnonzero(doc[1:] == doc[:-1])
            pair[:, same] = np.minimum(least[:, same], least[:, same + 1])
            members, values = items.classes[level]
            for k in range(HASHES):
                left = np.searchsorted(values[:, k], pair[k], "left")
                count = np.searchsorted(values[:, k], pair[k], "right") - left
                hit = np.flatnonzero(count)
                which = np.repeat(left[hit] - np.cumsum(count[hit]) + count[hit], count[hit]) + np.arange(count[hit].sum())
                found.append(np.repeat(doc[hit], count[hit]) * n_items + members[which, k])
    return found


def _search(items: Items, contained: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                words = hash_words(part["text"])
                keys, start = windows(words, SHINGLE)
                cut = np.searchsorted(start, words.first)
                full = np.flatnonzero(np.diff(cut))
                if not len(full):
                    continue
                hits = []
                for d, i in _candidates(keys, np.diff(cut)[full], items):
                    row = full[d]
                    own = items.sets[i]
                    _, held = lookup(keys[cut[row] : cut[row + 1]], own)
                    share = len(np.unique(keys[cut[row] : cut[row + 1]][held])) / len(own)
                    if share >= contained:
                        hits.append((part["doc_id"][row].as_py(), items.ids[i], share))
                if hits:
                    columns = [pa.array(c, k) for c, k in zip(zip(*hits), (pa.int64(), pa.int64(), pa.float64()))]
                    yield pa.record_batch(columns, names=["doc_id", "item_id", "containment"])

    return run


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The items in blocks of about PASS_BYTES of text, so that a task holds one bounded block at a time."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // PASS_BYTES)
    for k in range(n):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).select("item_id", "text").collect()
        items = Items([r.item_id for r in rows], [r.text for r in rows])
        if items.ids:
            yield items


def find_items(docs: DataFrame, benchmark: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """Pairs (doc_id, item_id, containment) of documents and the benchmark items they contain.

    docs needs doc_id and text, benchmark item_id and text; other columns are
    ignored. An item is contained if at least `contained` of its distinct five-word
    shingles are in the document. Null texts contain nothing, and items of fewer than
    five words are not looked for. Repeated rows on either side give repeated
    pairs. Empty tables give no pairs.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    passes = [texts.mapInArrow(_search(items, contained), HITS) for items in item_blocks(benchmark)]
    return reduce(DataFrame.unionAll, passes) if passes else docs.sparkSession.createDataFrame([], HITS)


def without_items(docs: DataFrame, benchmark: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """The documents that contain no benchmark item. Documents with a null doc_id stay only if none such contains one."""
    leaks = find_items(docs, benchmark, contained).select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("leaked")), "left_anti")
