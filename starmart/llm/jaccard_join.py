"""Near duplicates: all documents whose five-word shingles have a Jaccard similarity of 0.8 or more.

1. Each document gets a sketch of HASHES MinHash values. Documents with the same
   set of shingles are one text from here on.
2. Texts that agree on a band of ROWS values meet in a bucket. The bucket's texts are
   compared with a leader, a stretch of MinHash values at a time, and a text is dropped
   as soon as the posterior probability that it is similar enough falls below
   TOLERANCE. The remaining links join texts to clusters.
3. Within a cluster all pairs are pruned in the same way at the real threshold, and
   the rest are verified exactly on their shingles.

Pairs are compared inside tasks and never become rows: a task returns one row per text
with its number of links. Large buckets and clusters are split into blocks of bounded
size, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.text import distinct, hash_words, mix, windows
from starmart.session import fresh_dir

SHINGLE = 5
SIMILAR = 0.8
ROWS, BANDS = 5, 25
HASHES = ROWS * BANDS
#: MinHash values compared before the next decision.
STRETCH = 25
TOLERANCE = 1e-5
#: Texts of a bucket that one task compares with their leaders, and texts of a cluster in one block of pairs.
BUCKET, BLOCK = 20_000, 1_000
#: Texts whose buckets are compared together, and such groups in one task.
TOGETHER, GROUPS = 1_000, 8
#: Bits of the broadcast table that tells which documents may be needed again.
MARKS = 1 << 26
FACTORS = (mix(np.arange(HASHES, dtype=np.uint64), 11) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
SKETCH = "doc_id long, text_key long, n_shingles int, sketch binary"


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, and where each text's begin; a text of one to four words is one shingle."""
    words = hash_words(column)
    keys, start = windows(words, SHINGLE)
    n_words = np.diff(words.first)
    for n in range(1, SHINGLE):
        if (n_words == n).any():
            more, at = windows(words, n)
            own = n_words[np.searchsorted(words.first, at, "right") - 1] == n
            keys, start = np.concatenate([keys, more[own]]), np.concatenate([start, at[own]])
    order = np.argsort(start, kind="stable")
    return keys[order], np.searchsorted(start[order], words.first)


def _text_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One key for each set of shingles."""
    return np.array([mix(s, 3).sum() for s in sets], dtype=np.uint64).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            keys, cut = shingles(part["text"])
            full = np.flatnonzero(np.diff(cut))
            if len(full):
                half = (keys >> np.uint64(32)).astype(np.uint32)
                least = np.stack([np.minimum.reduceat(half * f, cut[:-1][full]) for f in FACTORS], axis=1).astype(np.uint64)
                sets = [distinct(keys[cut[i] : cut[i + 1]])[0] for i in full]
                yield pa.record_batch({
                    "doc_id": part["doc_id"].take(pa.array(full)),
                    "text_key": _text_keys(sets),
                    "n_shingles": np.array([len(s) for s in sets], dtype=np.int32),
                    "sketch": pa.array([row.tobytes() for row in (mix(least) >> np.uint64(48)).astype(np.uint16)], pa.binary()),
                })


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketch = _matrix(batch["sketch"]).astype(np.uint64).reshape(batch.num_rows, BANDS, ROWS)
        key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (batch.num_rows, BANDS))
        for r in range(ROWS):
            key = mix(key ^ sketch[:, :, r], r)
        yield pa.record_batch({"band": key.ravel().view(np.int64), "text_key": np.repeat(batch["text_key"].to_numpy(), BANDS)})


def _matrix(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), dtype=np.uint16).reshape(-1, HASHES)


@cache
def fewest_matches(n: int, similar: float, tolerance: float = TOLERANCE) -> int:
    """The least number of equal values among n for which similarity `similar` is still believable.

    With every similarity equally likely beforehand, the posterior after m matches is a
    beta distribution, whose upper tail is a binomial sum.
    """
    tail = 0.0
    for m in range(n + 1):
        tail += comb(n + 1, m) * similar**m * (1 - similar) ** (n + 1 - m)
        if tail >= tolerance:
            return m
    return n


def believable(a: np.ndarray, b: np.ndarray, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Of paired rows of two sketch matrices, those that may be similar, and their numbers of equal values."""
    left, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
    for at in range(0, HASHES, STRETCH):
        matches = matches + (a[left, at : at + STRETCH] == b[left, at : at + STRETCH]).sum(axis=1)
        stay = matches >= fewest_matches(at + STRETCH, similar)
        left, matches = left[stay], matches[stay]
    return left, matches


def follow_leaders(sketch: np.ndarray, bucket: np.ndarray, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Links (member, leader) that join every pair of similar rows of a bucket, without comparing all pairs.

    Rows of a bucket stand together, and all buckets take their steps at once, as most
    have few rows. The first row of each leads. Rows that may be within twice the allowed distance of it are
    linked to it. Rows surely within the allowed distance need no more links, as all
    rows similar to them have been linked too. The others choose the next leader.
    """
    wide, sure = 2 * similar - 1, fewest_matches(HASHES, similar, 0.5) + HASHES // 20
    rest, members, leaders = np.arange(len(sketch)), [], []
    while len(rest) > 1:
        leads = np.diff(bucket[rest], prepend=-1) != 0
        leader, rest = rest[leads][np.cumsum(leads) - 1][~leads], rest[~leads]
        near, matches = believable(sketch[rest], sketch[leader], wide)
        members.append(rest[near])
        leaders.append(leader[near])
        rest = np.delete(rest, near[matches >= sure])
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *members]), np.concatenate([none, *leaders])


def _link_buckets(similar: float):
    """One link for each text that is joined to others of its bucket, however many those are."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("band", "ascending"), ("part", "ascending")])
        keys, band, part = (group[c].to_numpy() for c in ("text_key", "band", "part"))
        bucket = np.cumsum((np.diff(band, prepend=band[0]) != 0) | (np.diff(part, prepend=part[0]) != 0))
        root = _local_roots(len(keys), *follow_leaders(_matrix(group["sketch"]), bucket, similar))
        joined = np.flatnonzero(root != np.arange(len(keys)))
        return pa.table({"u": keys[joined], "v": keys[root[joined]]})

    return run


def candidate_links(texts: DataFrame, similar: float) -> DataFrame:
    """Links (u, v) between text keys that join every two similar texts, directly or through others."""
    bands = texts.mapInArrow(_bands, "band long, text_key long")
    shared = bands.groupBy("band").agg(F.count("*").alias("n"), F.min("text_key").alias("first")).where("n > 1")
    met = bands.join(shared, "band")
    part = F.pmod(F.xxhash64("text_key"), F.ceil(F.col("n") / BUCKET)).cast("int")
    members = met.select("band", part.alias("part"), "text_key").join(texts.select("text_key", "sketch"), "text_key")
    # The work follows the number of buckets and not their bytes, so the number of tasks is set here.
    groups = texts.count() // TOGETHER + 1
    dealt = members.withColumn("group", F.pmod(F.xxhash64("band", "part"), F.lit(groups))).repartition(groups // GROUPS + 1, "group")
    links = dealt.groupBy("group").applyInArrow(_link_buckets(similar), "u long, v long")
    across = met.where(F.col("n") > BUCKET).where("text_key <> first").select(F.col("text_key").alias("u"), F.col("first").alias("v"))
    return links.unionAll(across).distinct()


def similar_pairs(rows: list[np.ndarray], sketch: np.ndarray, a: np.ndarray, b: np.ndarray, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Those of the pairs (a, b) of texts whose sets of shingles have a Jaccard similarity of `similar` or more."""
    near, _ = believable(sketch[a], sketch[b], similar)
    a, b = a[near], b[near]
    used = np.unique(np.concatenate([a, b]))
    if not len(used):
        return a, b
    sizes = np.array([len(r) for r in rows])
    owner = np.repeat(used, sizes[used])
    _, code, count = np.unique(np.concatenate([rows[i] for i in used]), return_inverse=True, return_counts=True)
    common = np.cumsum(count > 1) - 1
    shared = count[code] > 1
    place = np.zeros(len(rows), dtype=np.int64)
    place[used] = np.arange(len(used))
    same = np.zeros(len(a), dtype=np.int64)
    owner, code = place[owner[shared]], common[code[shared]]
    for lo in range(0, int(common[-1]) + 1, 1 << 14):
        own = (code >= lo) & (code < lo + (1 << 14))
        bits = np.zeros((len(used), 1 << 14), dtype=bool)
        bits[owner[own], code[own] - lo] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        packed = packed[:, packed.any(axis=0)]
        for at in range(0, len(a), 20_000):
            some = slice(at, at + 20_000)
            same[some] += np.bitwise_count(packed[place[a[some]]] & packed[place[b[some]]]).sum(axis=1, dtype=np.int64)
    good = same >= similar * (sizes[a] + sizes[b] - same) - 1e-9
    return a[good], b[good]


def _local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def _verify(similar: float):
    def run(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("text_key")
        keys, side, copies = (block[c].to_numpy() for c in ("text_key", "block", "copies"))
        rows = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in block["shingles"]]
        sketch = _matrix(block["sketch"])
        links, root = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys))
        i, j = key[1].as_py(), key[2].as_py()
        left = np.flatnonzero(side == i)
        found = []
        for at in left:
            others = np.flatnonzero(side == j)
            others = others[others > at] if i == j else others
            found.append((np.full(len(others), at), others))
            if sum(len(x[0]) for x in found) > 200_000 or at == left[-1]:
                a, b = similar_pairs(rows, sketch, *map(np.concatenate, zip(*found)), similar)
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                ra, rb = root[a], root[b]
                root = _local_roots(len(keys), np.concatenate([ra, np.arange(len(keys))]), np.concatenate([rb, root]))
                found = []
        return pa.table({"text_key": keys, "links": links, "root": keys[root]})

    return run


def _mark(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(MARKS)).alias("mark")


def _marked(ids: DataFrame) -> np.ndarray:
    """A bit table of the ids' marks. Its size is fixed: with very many ids it lets more documents through, never fewer."""
    marks = ids.select(_mark(ids.columns[0]))
    bit = F.expr("shiftleft(1L, cast(mark % 64 as int))")
    words = marks.groupBy(F.floor(F.col("mark") / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(MARKS // 64, dtype=np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def _shingle_sets(marked: Broadcast):
    """Text keys and shingles of the documents with a marked id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark = batch["mark"].to_numpy()
            wanted = batch.filter(pa.array(marked.value[mark >> 6] >> (mark & 63) & 1 == 1))
            for at in range(0, wanted.num_rows, 500):
                keys, cut = shingles(wanted["text"].slice(at, 500))
                sets = [distinct(keys[a:b])[0] for a, b in zip(cut[:-1], cut[1:]) if b > a]
                yield pa.record_batch({"text_key": _text_keys(sets), "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    return run


def near_duplicates(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """One row per document: doc_id, class_id, n_links and text_key.

    n_links counts the other documents whose shingles are similar, copies included.
    Documents linked directly or through others share class_id, the smallest doc_id among
    them. docs needs doc_id and text; other columns are ignored. A text of one to four
    words is a single shingle. Null and blank texts have no shingles and are similar
    to nothing: they are classes of their own, with a null text_key. Repeated rows are copies of each
    other. A null doc_id gets the smallest other id of its class, or null. An empty table
    gives no rows.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "near-duplicates")
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    plain.mapInArrow(_sketches, SKETCH).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    sketches.groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("sketch").alias("sketch")
    ).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    clusters = connected_components(candidate_links(texts, similar)).select(F.col("id").alias("text_key"), F.col("root").alias("cluster"))
    clusters.join(clusters.groupBy("cluster").agg(F.count("*").alias("n")), "cluster").join(texts, "text_key").write.parquet(f"{folder}/clusters")
    members = spark.read.parquet(f"{folder}/clusters")
    marked = spark.sparkContext.broadcast(_marked(members.select("first_id")))
    # Marks only save work: rows may share an id or a mark, so texts are told apart by their own keys.
    sets = plain.select(_mark("doc_id"), "text").mapInArrow(_shingle_sets(marked), "text_key long, shingles binary").dropDuplicates(["text_key"])

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int")
    paired = members.withColumn("blocks", blocks).withColumn("block", own).join(sets, "text_key").select(
        "cluster", "block", "text_key", "copies", "sketch", "shingles", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).select("*", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).drop("other")
    paired.groupBy("cluster", "i", "j").applyInArrow(_verify(similar), "text_key long, links long, root long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    classes = connected_components(links.select(F.col("text_key").alias("u"), F.col("root").alias("v")))
    named = classes.join(texts.select(F.col("text_key").alias("id"), "first_id"), "id")
    named = named.join(named.groupBy("root").agg(F.min("first_id").alias("class_id")), "root").select(F.col("id").alias("text_key"), "class_id")
    linked = links.groupBy("text_key").agg(F.sum("links").alias("links")).join(named, "text_key")
    result = texts.select("text_key", "first_id", "copies").join(linked, "text_key", "left").select(
        "text_key", F.coalesce("class_id", "first_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    blank = plain.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return sketches.select("doc_id", "text_key").join(result, "text_key").select("doc_id", "class_id", "n_links", "text_key").unionAll(
        blank.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.lit(None).cast("long").alias("text_key"))
    )
