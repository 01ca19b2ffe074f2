"""Hard negatives for contrastive training: vectors of another label that are almost as near as a true match.

Most pairs of vectors are ruled out from summaries. A vector is cut into segments, and
each segment is reduced to its mean and deviation. Over d components, the inner product
of two segments differs from d times the product of their means by at most d times the
product of their deviations, so sums over the segments bound the whole product from both
sides. Pairs that the bounds of few segments cannot decide are bounded again with
more segments, and only what is left is scored exactly.

Anchors are taken in blocks of bounded size. Each block is broadcast and all vectors
stream past it twice: for the anchors' nearest vectors of their own label, and for those of
other labels whose scores lie in the range that these positives set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import fresh_dir

#: Segments of a vector at each level of refinement.
SEGMENTS = (4, 16)
#: Anchors of one pass over the vectors.
ANCHORS = 2048
#: Tasks of one pass; each sends the best few candidates of every anchor.
TASKS = 64
#: Pairs that a task bounds, and that it scores, at once.
PAIRS = 1 << 20
FOUND = "query int, vec_id long, score long"


class Vectors:
    """Integer vectors as rows, with their ids, labels and summaries. Shorter vectors end in zeros."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        self.ids, self.labels, self.values = ids, labels, values
        self.summaries = [_summary(values, n) for n in SEGMENTS]

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, scale: float, width: int) -> Vectors:
        column = rows["vector"].combine_chunks() if isinstance(rows, pa.Table) else rows["vector"]
        sizes = column.value_lengths().to_numpy()
        values = np.zeros((len(column), width), dtype=np.int64)
        inside = np.arange(width) < sizes[:, None]
        values[inside] = np.floor(column.flatten().to_numpy().astype(np.float64) * scale)
        return cls(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), values)


def _summary(values: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of the segments, each times the root of the segment's length."""
    rows, width = values.shape
    length = max(1, -(-width // segments))
    cut = np.zeros((rows, segments * length))
    cut[:, :width] = values
    cut = cut.reshape(rows, segments, length)
    return cut.mean(axis=2) * length**0.5, cut.std(axis=2) * length**0.5


def _undecided(anchors: Vectors, others: Vectors, allowed: np.ndarray, least: np.ndarray, most: np.ndarray):
    """Allowed pairs (anchor, other) whose score may lie from `least` to `most` of the anchor."""
    (qm, qd), (xm, xd) = anchors.summaries[0], others.summaries[0]
    centre, spread = qm @ xm.T, qd @ xd.T
    slack = 1 + 1e-9 * (np.abs(centre) + spread)
    a, x = np.nonzero(allowed & (centre + spread + slack >= least[:, None]) & (centre - spread - slack <= most[:, None]))
    for (qm, qd), (xm, xd) in zip(anchors.summaries[1:], others.summaries[1:]):
        keep = np.zeros(len(a), dtype=bool)
        for at in range(0, len(a), PAIRS // 8):
            i, j = a[at : at + PAIRS // 8], x[at : at + PAIRS // 8]
            centre, spread = np.einsum("ij,ij->i", qm[i], xm[j]), np.einsum("ij,ij->i", qd[i], xd[j])
            slack = 1 + 1e-9 * (np.abs(centre) + spread)
            keep[at : at + len(i)] = (centre + spread + slack >= least[i]) & (centre - spread - slack <= most[i])
        a, x = a[keep], x[keep]
    return a, x


def _exact(anchors: Vectors, others: Vectors, a: np.ndarray, x: np.ndarray) -> np.ndarray:
    parts = [np.zeros(0, dtype=np.int64)]
    for at in range(0, len(a), PAIRS // 8):
        i, j = a[at : at + PAIRS // 8], x[at : at + PAIRS // 8]
        parts.append(np.einsum("ij,ij->i", anchors.values[i], others.values[j]))
    return np.concatenate(parts)


class Best:
    """The first k vectors of each query so far: higher scores first, then smaller ids; equal rows once."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.ids, self.scores = np.zeros((3, 0), dtype=np.int64)
        self.least = np.full(queries, -np.inf)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query, ids, scores = (np.concatenate(p) for p in ((self.query, query), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        new = np.ones(len(query), dtype=bool)
        new[1:] = (query[1:] != query[:-1]) | (ids[1:] != ids[:-1]) | (scores[1:] != scores[:-1])
        query, ids, scores = query[new], ids[new], scores[new]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.k
        self.query, self.ids, self.scores = query[kept], ids[kept], scores[kept]
        full = place == self.k - 1
        self.least[query[full]] = scores[full]

    def batch(self) -> pa.RecordBatch:
        columns = [pa.array(self.query, pa.int32()), pa.array(self.ids), pa.array(self.scores)]
        return pa.record_batch(columns, names=["query", "vec_id", "score"])


def _tiles(batches: Iterator[pa.RecordBatch], scale: float, anchors: Vectors) -> Iterator[Vectors]:
    rows = max(1, PAIRS // len(anchors.ids))
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield Vectors.of(batch.slice(at, rows), scale, anchors.values.shape[1])


def _nearest_alike(shared, scale: float, k: int):
    """Per anchor the k nearest other vectors of its label, among those of one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        best, most = Best(len(anchors.ids), k), np.full(len(anchors.ids), np.inf)
        for others in _tiles(batches, scale, anchors):
            allowed = (anchors.labels[:, None] == others.labels) & (anchors.ids[:, None] != others.ids)
            a, x = _undecided(anchors, others, allowed, best.least, most)
            best.add(a, others.ids[x], _exact(anchors, others, a, x))
        yield best.batch()

    return run


def _nearest_unlike(shared, scale: float, k: int):
    """Per positive the k nearest vectors of other labels than its anchor's within its range, among those of one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, owner, low, high = shared.value
        best, n = Best(len(owner), k), len(anchors.ids)
        first = np.searchsorted(owner, np.arange(n + 1))
        for others in _tiles(batches, scale, anchors):
            least, most = np.full(n, np.inf), np.full(n, -np.inf)
            np.minimum.at(least, owner, np.maximum(low, best.least))
            np.maximum.at(most, owner, high)
            allowed = anchors.labels[:, None] != others.labels
            a, x = _undecided(anchors, others, allowed, least, most)
            score = _exact(anchors, others, a, x)
            for nth in range(int(np.diff(first).max(initial=0))):
                query = first[a] + nth
                fits = query < first[a + 1]
                fits[fits] = (low[query[fits]] <= score[fits]) & (score[fits] <= high[query[fits]])
                best.add(query[fits], others.ids[x[fits]], score[fits])
        yield best.batch()

    return run


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The first k vectors of each query among those that the tasks sent, ranked from 1."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _mine_block(rows: DataFrame, anchors: Vectors, scale: float, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    spark = rows.sparkSession
    found = rows.mapInArrow(_nearest_alike(spark.sparkContext.broadcast(anchors), scale, positives), FOUND)
    alike = _merged(found, positives).orderBy("query", "rank").toArrow()
    owner, ids, score = (alike[c].to_numpy().astype(np.int64) for c in ("query", "vec_id", "score"))
    # low * positive <= 100 * score <= high * positive, in whole numbers.
    limits = -(-low * score // 100), high * score // 100
    found = rows.mapInArrow(_nearest_unlike(spark.sparkContext.broadcast((anchors, owner, *limits)), scale, negatives), FOUND)
    table = pa.table({"pair": pa.array(np.arange(len(owner)), pa.int32()), "anchor_id": anchors.ids[owner], "positive_id": ids, "positive_score": score})
    pairs = spark.createDataFrame(table)
    return _merged(found, negatives).join(F.broadcast(pairs), F.col("query") == F.col("pair")).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, scale: float = 256.0
) -> DataFrame:
    """For each anchor and each of its nearest positives, the nearest vectors of other labels in the positive's range.

    vectors needs vec_id, label (whole numbers) and embedding (an array of numbers); other columns are ignored. Components
    are multiplied by `scale` and rounded down, and a score is the integer inner product with the anchor. The
    positives are the `positives` other vectors of the anchor's label with the highest scores. A negative's
    score is `low` to `high` percent of the positive's; the `negatives` highest are returned, ranked from 1. Equal
    scores are ranked by vec_id. Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a null id, label, vector or component, or one that is not finite, take no part. Shorter vectors are filled up with
    zeros. Rows repeated with the same id, label and vector count once. Empty tables give no rows.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector")]
    chosen, rows = rows.where(is_anchor).select(*columns).distinct(), rows.select(*columns).coalesce(TASKS)
    spark, folder = vectors.sparkSession, fresh_dir(vectors.sparkSession, "negatives")
    passes, done = -(-chosen.count() // ANCHORS), []
    width = rows.agg(F.max(F.size("vector"))).first()[0] if passes else 0
    for k in range(passes):
        block = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == k).toArrow()
        if block.num_rows:
            anchors = Vectors.of(block, scale, width)
            _mine_block(rows, anchors, scale, positives, negatives, low, high).write.parquet(f"{folder}/{k}")
            done.append(f"{folder}/{k}")
    if not done:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return spark.read.parquet(*done)
