"""Groups of customers linked by card numbers, against a search over all links."""

from __future__ import annotations

import random

import pytest

from starmart.operators.linking import linked_groups
from starmart.plans.warehouse import linked_customers
from starmart.sources.tables import read_transactions
from table_checks import data_root


def searched(pairs):
    """Groups found by walking from customer to customer over their cards."""
    users, cards = {}, {}
    for card, pid in pairs:
        if card is not None and pid is not None:
            users.setdefault(card, set()).add(pid)
            cards.setdefault(pid, set()).add(card)
    out, seen = set(), set()
    for pid in sorted(cards):
        if pid in seen:
            continue
        group, open_ = {pid}, [pid]
        while open_:
            new = {p for c in cards[open_.pop()] for p in users[c]} - group
            group |= new
            open_ += new
        seen |= group
        if len(group) > 1:
            out |= {(p, pid, len(group), len(set().union(*(cards[q] for q in group)))) for p in group}
    return out


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_given_records(spark, folder):
    data_dir = str(data_root() / folder)
    pairs = read_transactions(spark, data_dir).select("cardno", "pid").collect()
    assert found(linked_customers(spark, data_dir)) == searched(pairs)


def test_chains_stars_and_missing_values(spark):
    rng = random.Random(3)
    ids = rng.sample(range(-500, 500), 400)
    chain = [(f"c{i}", p) for i in range(60) for p in ids[i : i + 2]]
    star = [("shared", p) for p in ids[100:300]] + [("shared", ids[100])] * 5
    loose = [(f"l{rng.randrange(60)}", p) for p in ids[300:380]]
    odd = [(None, 1000), (None, 1001), ("x", None), ("", 1002), ("", 1003), (" ", 1004), ("alone", 1005)]
    pairs = chain + star + loose + odd
    assert found(linked_groups(spark.createDataFrame(pairs, "cardno string, pid int"))) == searched(pairs)
