"""A training curriculum: which documents a mix takes, how often, and in which order.

Each source has a weight that changes over the course of training, given as a
line through (time, weight) points from time 0 to 1. The integral of that line
is the source's share of the mix. A source can be repeated only so often; what
it cannot give is shared by the others. Each document a source gives has a place in
the source's running total of words, and the inverse of the source's cumulative
demand turns that place into a training position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_REPEATS = 3
#: Rows of one source that a single task puts in order.
ROWS_A_SLICE = 100_000
N_WORDS = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(N_WORDS)), F.lit(0)).cast("long")


def rotating_schedules(sources: DataFrame) -> DataFrame:
    """Sources by code point, null last, weigh 1, 2, 3, repeating: the first fade out, the second hold, the third fade in."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    line = lambda a, b: F.array(*[F.struct(F.lit(float(t)).alias("t"), F.lit(float(w)).alias("w")) for t, w in ((0, a), (1, b))])
    return sources.select("source", F.when(turn == 1, line(1.5, 0.5)).when(turn == 2, line(2, 2)).otherwise(line(1.5, 4.5)).alias("schedule"))


def _pieces(schedule: Column) -> Column:
    """The schedule's straight pieces: begin, length, weight at begin, slope, and the integral before the piece."""
    piece = lambda i: F.struct(
        schedule[i].t.alias("t"),
        (schedule[i + 1].t - schedule[i].t).alias("d"),
        schedule[i].w.alias("w"),
        ((schedule[i + 1].w - schedule[i].w) / (schedule[i + 1].t - schedule[i].t)).alias("slope"),
    )
    return F.transform(F.sequence(F.lit(0), F.size(schedule) - 2), piece)


def _area(piece: Column) -> Column:
    return piece.d * (piece.w + piece.slope * piece.d / 2)


def source_targets(sizes: DataFrame, schedules: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """For each source of (source, source_size): its target, and its schedule's pieces with their integral.

    All targets add up to all sizes. A source at its limit of most_repeats times
    its size stays there, and the rest is shared by weight: with the sources in
    the order in which they reach their limits, each is either at its limit or has
    its share of what the earlier ones left.
    """
    schedules = schedules.withColumnRenamed("source", "its_source")
    weighed = sizes.join(schedules, F.col("source").eqNullSafe(F.col("its_source"))).select(
        "source", "source_size", _pieces(F.col("schedule")).alias("pieces")
    ).withColumn("weight", F.aggregate("pieces", F.lit(0.0), lambda s, p: s + _area(p)))
    order = Window.orderBy(F.try_divide("limit", "weight").asc_nulls_last(), F.col("source").asc_nulls_last())
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    return (
        weighed.withColumn("limit", F.col("source_size") * float(most_repeats))
        .withColumn("rate", F.try_divide(left, F.sum("weight").over(later)))
        .withColumn("rate", F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.col("rate")))
        .withColumn("rate", F.first("rate", ignorenulls=True).over(everyone))
        .withColumn("target", F.least("limit", F.coalesce(F.col("rate") * F.col("weight"), "limit")))
        .select("source", "source_size", "target", "weight", "pieces")
    )


def _position(share: Column, pieces: Column, weight: Column) -> Column:
    """The time by which a source has given `share` of its words: the inverse of its integrated weight."""
    zero = F.struct(F.lit(0.0).alias("done"), F.lit(None).cast("double").alias("time"))

    def step(state: Column, p: Column) -> Column:
        need = share * weight - state.done
        root = F.sqrt(F.greatest(p.w * p.w + 2 * p.slope * need, F.lit(0.0)))
        within = F.when(need <= 0, 0.0).otherwise(2 * need / (p.w + root))
        return F.struct(
            (state.done + _area(p)).alias("done"),
            F.coalesce(state.time, F.when(need <= _area(p), p.t + within)).alias("time"),
        )

    return F.least(F.coalesce(F.aggregate(pieces, zero, step).time, F.lit(1.0)), F.lit(1.0))


def plan_mix(docs: DataFrame, schedules=rotating_schedules, most_repeats: int = MOST_REPEATS, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row per document: row (a struct of `columns`), size, source_size, target, taken and the positions of its copies.

    docs needs doc_id, text and source. schedules turns the sources present into
    rows (source, schedule). Size is the text's number of words; null and blank
    texts have size 0 and are never taken. A null source is a source of its own, and
    repeated rows are documents of their own. Documents are taken whole, so a
    source's taken words differ from its target by at most half of one document.
    Reruns agree, however the rows are partitioned. An empty table gives no rows.
    """
    slices = max(1, -(-docs.count() // ROWS_A_SLICE))
    key = F.xxhash64("doc_id", "text")
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), "source", n_words(F.col("text")).alias("size"),
        key.alias("row_key"), F.pmod(F.shiftright(key, 20), F.lit(slices)).cast("int").alias("slice"),
    )
    by_slice = sized.groupBy("source", "slice").agg(F.sum("size").alias("words")).checkpoint()
    sizes = by_slice.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, schedules(sizes.select("source")), most_repeats).withColumnRenamed("source", "its_source")
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        by_slice.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("its_source")))
        .select("its_source", F.col("slice").alias("its_slice"), "before", "source_size", "target", "weight", "pieces")
    )
    inside = Window.partitionBy("source", "slice").orderBy("row_key", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("upto", F.sum("size").over(inside)).join(
        starts, F.col("source").eqNullSafe(F.col("its_source")) & (F.col("slice") == F.col("its_slice"))
    )
    middle = F.col("before") + F.col("upto") - F.col("size") / 2
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda k: F.try_divide(middle + k * F.col("source_size"), F.col("target"))
    )
    shares = F.filter(shares, lambda share: (share <= 1) & (F.col("size") > 0))
    return placed.withColumn("shares", shares).select(
        "row", "size", "source_size", "target", (F.size("shares") * F.col("size")).alias("taken"),
        F.transform("shares", lambda s: _position(s, F.col("pieces"), F.col("weight"))).alias("positions"),
    )


def mixed_corpus(docs: DataFrame, schedules=rotating_schedules, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The documents that the mix takes, once for each time it takes them, in training order, with the columns of docs."""
    plan = plan_mix(docs, schedules, most_repeats, docs.columns)
    return plan.select("row", F.explode("positions").alias("position")).orderBy("position").select("row.*")
