"""Ranked lexical search turned round: the documents run past the queries.

A search engine indexes documents and looks up queries. Here a bounded set of short
items searches a corpus of any size, so the items are indexed instead: a broadcast
inverted index tells for each term which items hold it. Each task streams its
documents through that index and keeps the best few per item in a bounded heap; the
tasks' heaps are merged at the end. Documents are read once: what an item needs of
them (length and counts of the items' terms) is stored before the corpus statistics
that the scores depend on are known.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.topk import top_k_within
from starmart.session import fresh_dir

#: Runs of ASCII letters and digits and of all characters beyond ASCII, in UTF-8 bytes and for Spark.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BEST = 10
#: Terms of the items that search the documents in one pass.
PASS_TERMS = 1_000_000
#: Bytes of a text that are split into terms at once.
PIECE = 1 << 20
#: Scores and updates of scores that a task holds at once.
CELLS = 1 << 22
COUNTED = "doc_id long, n long, terms binary, counts binary"


class Index:
    """Inverted index of a block of items: the items of term t are items[first[t]:first[t + 1]]."""

    def __init__(self, ids: pa.Array, terms: pa.Array):
        self.ids, item = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)
        words = terms.dictionary_encode()
        term = words.indices.to_numpy()
        order = np.lexsort((item, term))
        self.items = item[order]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(term, minlength=len(words.dictionary)))))
        self.numbers = {word.as_py().encode(): i for i, word in enumerate(words.dictionary)}


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text in parts of about PIECE bytes that split no term."""
    at = 0
    while at < len(text):
        end = at + PIECE
        rest = TERM.match(text, end)
        end = rest.end() if rest else end
        yield text[at:end]
        at = end


def _counted(index):
    """Number of terms of each document that has any, and its counts of the items' terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = index.value.numbers
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                n, held = 0, Counter()
                for piece in _pieces(text.as_buffer().to_pybytes() if text.is_valid else b""):
                    words = TERM.findall(piece.lower())
                    n += len(words)
                    held.update(filter(numbers.__contains__, words))
                if n:
                    terms = np.fromiter(map(numbers.__getitem__, held), np.int32, len(held))
                    counts = np.fromiter(held.values(), np.int32, len(held))
                    rows.append((doc_id.as_py(), n, terms.tobytes(), counts.tobytes()))
            columns = list(zip(*rows)) or [[], [], [], []]
            types = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "n", "terms", "counts"])

    return run


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All 32-bit numbers of a binary column, and how many each row has."""
    blocks = [block.as_buffer() for block in column]
    return np.frombuffer(b"".join(blocks), np.int32), np.array([len(b) // 4 for b in blocks], dtype=np.int64)


def _documents_per_term(n_terms: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_joined(batch["terms"])[0], minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held, pa.int64()), pa.array(total[held])], names=["term", "df"])

    return run


class Heaps:
    """The best documents of each item so far: higher scores first, then smaller ids."""

    def __init__(self, n_items: int, size: int):
        self.size = size
        self.heaps = [[] for _ in range(n_items)]
        self.least = np.ones(n_items, dtype=np.int64)

    def update(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer a matrix of documents by items; only scores that can enter a heap are looked at."""
        least = self.least
        if len(scores) > self.size:
            least = np.maximum(least, np.partition(scores, -self.size, axis=0)[-self.size])
        for row, item in zip(*np.nonzero(scores >= least)):
            heap, entry = self.heaps[item], (int(scores[row, item]), -int(ids[row]))
            if len(heap) < self.size:
                heappush(heap, entry)
            else:
                heappushpop(heap, entry)
            if len(heap) == self.size:
                self.least[item] = max(1, heap[0][0])


def _ranked(index, weights: np.ndarray, n_docs: int, n_terms: int, best: int):
    """The best documents of each item among those of one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = index.value
        n_items = len(table.ids)
        heaps = Heaps(n_items, best)
        for batch in batches:
            term, sizes = _joined(batch["terms"])
            tf = _joined(batch["counts"])[0].astype(np.int64)
            length = np.array([10 + 90 * n * n_docs // n_terms for n in batch["n"].to_pylist()], dtype=np.int64)
            gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(length, sizes)))
            spread = table.first[term + 1] - table.first[term]
            ends, ids = np.concatenate(([0], np.cumsum(sizes))), batch["doc_id"].to_numpy()
            work = np.concatenate(([0], np.cumsum(spread)))[ends]
            lo = 0
            while lo < len(ids):
                most = min(lo + max(1, CELLS // n_items), int(np.searchsorted(work, work[lo] + CELLS, "right")) - 1)
                hi = max(lo + 1, most)
                part = slice(ends[lo], ends[hi])
                times = spread[part]
                before = np.cumsum(times) - times
                held = table.items[np.repeat(table.first[term[part]] - before, times) + np.arange(times.sum())]
                row = np.repeat(np.repeat(np.arange(hi - lo), sizes[lo:hi]), times)
                scores = np.zeros((hi - lo) * n_items, dtype=np.int64)
                np.add.at(scores, row * n_items + held, np.repeat(gain[part], times))
                heaps.update(scores.reshape(-1, n_items), ids[lo:hi])
                lo = hi
        found = [(table.ids[i], -doc, score) for i, heap in enumerate(heaps.heaps) for score, doc in heap]
        columns = list(zip(*found)) or [[], [], []]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["item_id", "doc_id", "score"])

    return run


def _search_block(docs: DataFrame, index: Index, best: int, folder: str) -> None:
    """Write the best documents of one block of items to <folder>/ranked."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(index)
    docs.mapInArrow(_counted(shared), COUNTED).write.parquet(f"{folder}/counted")
    counted = spark.read.parquet(f"{folder}/counted")
    n_docs, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
    held = np.zeros(len(index.numbers), dtype=np.int64)
    per_term = counted.select("terms").mapInArrow(_documents_per_term(len(held)), "term long, df long")
    for row in per_term.groupBy("term").agg(F.sum("df").alias("df")).collect():
        held[row.term] = row.df
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], dtype=np.int64)
    heaps = counted.where("doc_id is not null").mapInArrow(
        _ranked(shared, weights, n_docs, n_terms or 1, best), "item_id long, doc_id long, score long")
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    top_k_within(heaps, ["item_id"], order, best, spread_by="doc_id").write.parquet(f"{folder}/ranked")
    shared.destroy()


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """For each item the `best` documents of highest score: item_id, rank (from 1), doc_id, score.

    docs needs doc_id and text, items item_id and text (ids are whole numbers); other columns are ignored.
    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case. A document
    scores by how often it holds the item's terms, how rare they are and how long it is. Equal scores are ranked by
    doc_id; documents that share no term with an item are left out.

    Null texts have no terms. Rows that share an item_id are one item with the terms of all of them; items without an id
    are left out, and so are documents without one, though these count in the statistics. Documents repeated with
    the same id are ranked once each. Empty tables give no rows.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "search")
    word = F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM_PATTERN), F.lit(0)))
    items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), word.alias("term")).distinct() \
        .write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    passes, done = -(-terms.count() // PASS_TERMS), []
    for k in range(passes):
        block = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).toArrow().combine_chunks()
        if block.num_rows:
            ids, words = (block[c].combine_chunks() for c in ("item_id", "term"))
            _search_block(texts, Index(ids, words), best, f"{folder}/{k}")
            done.append(f"{folder}/{k}/ranked")
    if not done:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return spark.read.parquet(*done).select("item_id", "rank", "doc_id", "score")
