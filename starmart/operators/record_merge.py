"""Merging delivered records into a stored fact by the source's record id.

A record may be delivered several times, unchanged or corrected; the greatest delivery number
counts. The functions here return only the rows that a load adds or changes, so
what a load writes follows the size of the delivery, not of the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import calendar as cal
from starmart.operators.history import hot_in
from starmart.operators.numbering import number_rows
from starmart.operators.skew import salted_join
from starmart.operators.upsert import REGISTRY_COLUMNS, max_key

FACT_COLUMNS = ("tid", "record_id", "pid", "cid", "ttc", "mcc", "date_key", "tdate", "amount")


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per record id: that of its greatest delivery number. Repeated rows of one delivery are copies."""
    others = [c for c in deliveries.columns if c not in ("record_id", "delivery_no")]
    return deliveries.groupBy("record_id").agg(F.max("delivery_no").alias("delivery_no"), F.max_by(F.struct(*others), "delivery_no").alias("__r")).select(
        "record_id", "delivery_no", *[F.col(f"__r.{c}").alias(c) for c in others])


def cards_to_add(registry: DataFrame, fact: DataFrame, latest: DataFrame) -> DataFrame:
    """Registry rows for delivered card numbers that it lacks.

    Their keys follow the largest one in registry or fact, in card number
    order; brand and type are those of the card's latest record.
    """
    when = F.struct("tdate", "record_id")
    cards = latest.where("cardno is not null").groupBy("cardno").agg(
        F.max_by("card_brand", when).alias("card_brand"), F.max_by("card_type", when).alias("card_type"))
    fresh = cards.join(registry.select("cardno"), "cardno", "left_anti")
    start = max(max_key(registry, "cid"), max_key(fact, "cid")) + 1
    return number_rows(fresh, ["cardno"], "cid", collapse_duplicates=False, start=start).select(*REGISTRY_COLUMNS)


def fact_changes(fact: DataFrame, registry: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows that delivered records add to the fact or change in it, in its columns.

    ``fact`` also has the ``delivery_no`` that last wrote each row (NULL
    before any). A stored record keeps its tid and takes everything else from the
    delivery, NULLs included, unless a later delivery wrote it. New
    records get tids after the largest one, in record id order. A row that would stay
    as it is isn't returned, so loading a delivery again gives nothing.
    """
    cards = registry.where("cardno is not null").groupBy("cardno").agg(F.min("cid").alias("cid"))
    keyed = salted_join(latest, cards, ["cardno"], "left", "record_id", hot_in(latest, "cardno"))
    values = [*FACT_COLUMNS[2:], "delivery_no"]
    delivered = keyed.withColumn("date_key", cal.date_key("tdate").cast("long")).select("record_id", *values)

    new = F.struct(*[F.col(f"d.{c}").cast(fact.schema[c].dataType).alias(c) for c in values])
    old = F.struct(*[F.col(f"f.{c}").alias(c) for c in values])
    newer = F.col("f.delivery_no").isNull() | (F.col("d.delivery_no") >= F.col("f.delivery_no"))
    both = fact.alias("f").join(delivered.alias("d"), F.col("f.record_id") == F.col("d.record_id"))
    changed = both.where(newer & (new != old)).select("f.tid", "f.record_id", new.alias("__r")).select("tid", "record_id", "__r.*")
    fresh = delivered.join(fact.select("record_id"), "record_id", "left_anti")
    added = number_rows(fresh, ["record_id"], "tid", collapse_duplicates=False, start=max_key(fact, "tid") + 1)
    return changed.unionByName(added.select(*changed.columns))
