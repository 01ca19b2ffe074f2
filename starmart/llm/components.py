"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import fresh_dir, stored_once


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges written to the shared folder, and a digest that tells whether they changed."""
    spark, folder = edges.sparkSession, fresh_dir(edges.sparkSession, "components")
    edges.write.parquet(folder)
    edges = spark.read.parquet(folder)
    return edges, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (u, v) of long ids: rows (id, root), where root is the smallest id of the component.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest, then its smaller ones. Each pass halves the distances
    or better, keeps the number of edges, and is written to shared storage, so a lost
    executor costs one pass at most. Self-loops keep their node; nulls are ignored.
    """
    edges = stored_once(edges, "edges")
    loops = edges.where("u = v").select(F.col("u").alias("id"), F.col("v").alias("root"))
    now, digest = _stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    while True:
        both = now.unionAll(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        now, after = _stored(small.select("e.*").where("u <> v").distinct())
        if after == digest:
            break
        digest = after
    members = now.select(F.col("u").alias("id"), F.col("v").alias("root"))
    roots = now.select(F.col("v").alias("id"), F.col("v").alias("root")).distinct()
    return members.unionAll(roots).unionAll(loops).groupBy("id").agg(F.min("root").alias("root"))
