"""Groups of customers who are linked by shared card numbers, directly or through others.

Each card links its customers to the smallest of them, so a card costs one link for each customer
and not one for each pair. Two steps then take turns: every customer's larger neighbours are linked to
its smallest one, and then its smaller ones too. That keeps the groups, and ends with each member
linked to the smallest of its group after a number of turns that grows with the logarithm
of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import stored_once


def _link_larger(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of the node and its neighbours."""
    both = links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return least.toDF("high", "low").unionAll(moved).distinct()


def _print(links: DataFrame) -> tuple:
    """Number of links and a sum over them that tells sets of links apart."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())


def smallest_members(links: DataFrame) -> DataFrame:
    """For links (high, low) with high > low: each node but the smallest of its group, with that one."""
    links = stored_once(links, "links")
    before, now = None, _print(links)
    while now != before:
        links = stored_once(_link_smaller(_link_larger(links)), "links")
        before, now = now, _print(links)
    return links


def linked_groups(records: DataFrame) -> DataFrame:
    """One row per customer who shares a card number with another one.

    Columns: pid, group_id (the smallest pid of the group), group_customers and group_cards (distinct
    card numbers of all members, shared or not). Records without pid or cardno link nobody.
    """
    used = stored_once(records.select("cardno", "pid").dropna().distinct(), "card-users")
    cards = used.groupBy("cardno").agg(F.min("pid").alias("low"))
    links = used.join(cards, "cardno").where("pid > low").select(F.col("pid").alias("high"), "low").distinct()
    found = smallest_members(links).select(F.col("high").alias("pid"), F.col("low").alias("group_id"))
    members = found.unionAll(found.select(F.col("group_id").alias("pid"), "group_id").distinct())
    # All users of a card are in one group, so its smallest user tells the group.
    n_cards = cards.join(members, cards["low"] == members["pid"]).groupBy("group_id").agg(F.count("*").alias("group_cards"))
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_customers")).join(n_cards, "group_id")
    return members.join(sizes, "group_id").select("pid", "group_id", "group_customers", "group_cards")
