"""Lexical search and hard negatives against brute force over made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import hard_negatives, lexical_search
from starmart.llm.hard_negatives import mine_negatives
from starmart.llm.lexical_search import search


def terms(text):
    lower = str.maketrans(lexical_search.UPPER, lexical_search.LOWER)
    return [t.translate(lower) for t in re.findall(lexical_search.TERM_PATTERN, text or "")]


def ranked(docs, items, best):
    counted = [(i, Counter(t), len(t)) for i, t in ((i, terms(text)) for i, text in docs) if t]
    n_docs, n_terms = len(counted), sum(n for *_, n in counted)
    df = Counter(t for _, held, _ in counted for t in held)
    wanted = {}
    for i, text in items:
        if i is not None:
            wanted.setdefault(i, set()).update(terms(text))
    out = []
    for item, held in wanted.items():
        scores = []
        for i, tf, n in counted:
            m = 10 + 90 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in held if t in tf)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("passes", [1, 3])
def test_search_like_brute_force(spark, make_docs, odd_texts, monkeypatch, passes):
    rng = random.Random(5)
    words = [w + str(i) for i, w in enumerate("ant Bee cat dog Éléphant fox gnu 日本 hen ibis".split() * 4)]
    docs = odd_texts + [(100 + i, " ".join(rng.choices(words, k=rng.randrange(1, 60)))) for i in range(300)]
    docs += [(500 + i, "ant0, the BEE1!") for i in range(40)] + [(600, "ant0 " * 400_000)]
    items = [(i, " ".join(rng.sample(words, 6))) for i in range(12)] + [(12, "ant0 bee1"), (12, "cat2"), (13, None), (14, "?"), (None, "ant0"), (15, "nowhere"), (16, docs[6][1])]
    monkeypatch.setattr(lexical_search, "PIECE", 1000)
    if passes > 1:
        monkeypatch.setattr(lexical_search, "PASS_TERMS", len({(i, t) for i, x in items if i is not None for t in terms(x)}) // passes + 1)
        monkeypatch.setattr(lexical_search, "CELLS", 50)
    table = spark.createDataFrame([(i, x, 1, "clash") for i, x in items], "item_id long, text string, score int, term string")
    got = search(make_docs(docs), table, 7)
    assert sorted(map(tuple, got.collect())) == ranked(docs, items, 7)


def test_search_of_empty_tables(make_docs, spark):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search(make_docs([(1, "word")]).limit(0), items).collect() == []
    assert search(make_docs([(1, "word")]), items.limit(0)).collect() == []


def mined(rows, anchors, low=80):
    rows = [r for r in {(i, l, None if v is None else tuple(v)) for i, l, v in rows}
            if None not in r and all(x is not None and math.isfinite(x) for x in r[2])]
    width = max(len(v) for *_, v in rows)
    whole = np.array([[math.floor(256 * x) for x in v] + [0] * (width - len(v)) for *_, v in rows])
    out = []
    for (i, label, _), anchor in zip(rows, whole):
        if anchors(i):
            near = sorted((-int(s), j, other) for (j, other, _), s in zip(rows, whole @ anchor))
            for p, positive, _ in [x for x in near if x[2] == label and x[1] != i][:5]:
                fits = [(n, j) for n, j, other in near if other != label and 80 * -p <= 100 * -n <= 100 * -p]
                out += [(i, positive, rank, j, -p, -n) for rank, (n, j) in enumerate(fits[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [2048, 7])
def test_negatives_like_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ANCHORS", block)
    monkeypatch.setattr(hard_negatives, "PAIRS", 3000)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 18))
    rows = [(i, i % 5, (centres[i % 4] + rng.normal(size=18)).astype(np.float32).tolist()) for i in range(600)]
    rows += [(1000 + i, i % 3, rows[0][2]) for i in range(30)] + [rows[0], rows[10], rows[7]]
    rows += [(2000, None, rows[0][2]), (None, 1, rows[0][2]), (2010, 1, None), (2020, 1, [1.0, None]), (2030, 1, [float("nan")]), (2040, 1, [float("inf")]),
             (2050, 1, []), (2060, 2, rows[0][2][:5]), (2070, 99, rows[1][2])]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, label int, embedding array<float>, query int, score int").repartition(4)
    got = mine_negatives(table, F.col("vec_id") % 10 == 0)
    expected = mined(rows, lambda i: i % 10 == 0)
    assert len(expected) > 300 and sorted(map(tuple, got.collect())) == expected


def test_negatives_of_empty_tables(spark):
    table = spark.createDataFrame([(1, 1, [1.0])], "vec_id long, label int, embedding array<float>")
    assert mine_negatives(table.limit(0), F.lit(True)).collect() == []
    assert mine_negatives(table, F.lit(True)).collect() == []


def test_summaries_bound_the_inner_product():
    values = np.random.default_rng(1).integers(-300, 300, size=(50, 37))
    for segments in (1, 4, 16):
        mean, deviation = hard_negatives._summary(values, segments)
        assert (np.abs(values @ values.T - mean @ mean.T) <= deviation @ deviation.T + 1e-3).all()
