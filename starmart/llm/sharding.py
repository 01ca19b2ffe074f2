"""Placement of documents on shards that stays put when shards come and go.

Each shard has its own order of preference over the slots of a prime-sized
table, and the shards take turns claiming their next free slot. The filled
table gives every shard nearly the same number of slots, and a shard that joins
or leaves moves few others. A document's key hashes to a slot, so a broadcast
of the table places it with one lookup.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the table: a prime, at least a hundred times the number of shards.
SLOTS = 65537


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot. slots must be a prime."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and at most one for each slot")
    order = sorted(range(len(shards)), key=lambda i: shards[i])
    at = {i: zlib.crc32(f"offset {shards[i]}".encode()) % slots for i in order}
    skip = {i: zlib.crc32(f"skip {shards[i]}".encode()) % (slots - 1) + 1 for i in order}
    owner = [-1] * slots
    left = slots
    while True:
        for i in order:
            while owner[at[i]] >= 0:
                at[i] = (at[i] + skip[i]) % slots
            owner[at[i]] = i
            left -= 1
            if not left:
                return owner


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The filled table as rows (slot, shard)."""
    names = F.split(F.lit("\n".join(shards)), "\n")
    owners = F.split(F.lit(",".join(map(str, fill_slots(shards, slots)))), ",")
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select(
        "slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard")
    )


def slot_of(key: Column, spread: Column, slots: int = SLOTS) -> Column:
    """The slot of a key; where the key is null, that of `spread`."""
    return F.pmod(F.coalesce(F.when(key.isNotNull(), F.xxhash64(key)), spread), F.lit(slots)).cast("int")


def place(docs: DataFrame, shards: Sequence[str], slots: int = SLOTS, key: str = "doc_id") -> DataFrame:
    """docs with a last column shard (replacing one of that name).

    Equal keys share a shard. Rows with a null key are spread by a hash of their
    other columns. Every row stays, repeated ones included; an empty table stays
    empty. The broadcast table has `slots` rows, whatever the size of docs.
    """
    kept = [c for c in docs.columns if c != "shard"]
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in kept])
    slot = "slot of the key"
    table = F.broadcast(slot_table(docs.sparkSession, shards, slots).withColumnRenamed("slot", slot))
    placed = docs.select(*[F.col(f"`{c}`") for c in kept], slot_of(F.col(key), spread, slots).alias(slot))
    return placed.join(table, slot).select(*[F.col(f"`{c}`") for c in kept], "shard")
