"""Benchmark leaks, source mixes and shards against direct computations."""

from __future__ import annotations

import pytest

from starmart.llm import decontamination, mixing, sharding

from .conftest import prose


def test_benchmark_items_in_long_documents(spark, make_docs, odd_texts, monkeypatch):
    monkeypatch.setattr(decontamination, "PASS_BYTES", 3_000)
    items = [(i, prose(4000 + i, n)) for i, n in enumerate([5, 9, 16, 20, 21, 33, 60, 130, 300])] + [(50, None), (51, "too short"), (None, prose(9, 30))]
    texts = [t for _, t in items[:9]]
    rows = odd_texts + [(100 + i, f"{prose(i, 37 * i)} {t} {prose(i + 50, 9000 if i == 3 else 20)}") for i, t in enumerate(texts)]
    rows += [(200, " ".join(texts)), (201, texts[6].rpartition(" ")[0]), (202, " ".join(texts[6].split()[:30])), (203, prose(5, 500))]
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    shingles = lambda t: {tuple(w[k : k + 5]) for w in [(t or "").split()] for k in range(len(w) - 4)}
    expected = {
        (d, i) for d, t in rows for i, item in items
        if shingles(item) and len(shingles(item) & shingles(t)) >= 0.8 * len(shingles(item))
    }
    got = decontamination.find_items(make_docs(rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(expected) >= 19
    assert {r.doc_id for r in decontamination.without_items(make_docs(rows), benchmark).select("doc_id").collect()} == {d for d, _ in rows} - {d for d, _ in expected}
    assert decontamination.find_items(make_docs(rows), benchmark.where("false")).collect() == []
    assert decontamination.find_items(make_docs(rows).where("false"), benchmark).collect() == []


def test_benchmark_items_that_repeat_themselves(spark, make_docs):
    items = [(i, " ".join([prose(6000 + i, 10)] * 100)) for i in range(30)]
    rows = [(i, f"{prose(i, 3000 + 37 * i)} {t} {prose(i + 50, 3000)}") for i, t in items]
    got = decontamination.find_items(make_docs(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in got) == [(i, i, 1.0) for i, _ in items]


def _targets(sizes):
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    target, left = {}, dict(sizes)
    total = float(sum(sizes.values()))
    while left:
        rest = total - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in left) for s in left}
        over = [s for s in left if share[s] > 3 * sizes[s]]
        for s in over or list(left):
            target[s] = 3.0 * sizes[s] if over else share[s]
            del left[s]
    return target


def test_mix_meets_its_targets(make_docs, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_A_SLICE", 50)
    rows = [(i, prose(i, 1 + i % 30), "hot") for i in range(400)]
    rows += [(1000 + i, prose(i, 20), s) for i, s in enumerate(["a", "b", "é", "zz", None, "B", "b", None, "c"] * 6)]
    rows += [(2000, None, "a"), (2001, "", "empty"), (2002, None, None), (2003, "same row", "a"), (2003, "same row", "a")]
    got = mixing.plan_mix(make_docs(rows)).select("row.doc_id", "size", "source_size", "target", "taken", "positions").collect()
    sizes, source = {}, {}
    for i, t, s in rows:
        sizes[s] = sizes.get(s, 0) + len((t or "").split())
        source[i] = s
    targets, taken = _targets(sizes), dict.fromkeys(sizes, 0)
    assert len(got) == len(rows)
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(targets[source[r.doc_id]])
        assert r.taken == r.size * len(r.positions) <= 3 * r.size and all(0 <= p <= 1 for p in r.positions)
        taken[source[r.doc_id]] += r.taken
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= 15 for s in sizes)
    again = mixing.plan_mix(make_docs(rows).repartition(7)).select("row.doc_id", "size", "source_size", "target", "taken", "positions")
    assert sorted(map(repr, again.collect())) == sorted(map(repr, got))
    corpus = mixing.mixed_corpus(make_docs(rows))
    assert corpus.columns == make_docs(rows).columns and corpus.count() == sum(len(r.positions) for r in got)
    assert mixing.plan_mix(make_docs(rows).where("false")).collect() == []


def test_fading_sources_come_early(make_docs):
    rows = [(i, "one two three", s) for i, s in enumerate(["a", "b", "c"] * 300)]
    got = mixing.plan_mix(make_docs(rows)).select("row.doc_id", "positions").collect()
    times = {k: [p for r in got if r.doc_id % 3 == k for p in r.positions] for k in range(3)}
    early = {k: sum(p <= 0.5 for p in v) / len(v) for k, v in times.items()}
    assert early[0] == pytest.approx(0.625, abs=0.02) and early[1] == pytest.approx(0.5, abs=0.02) and early[2] == pytest.approx(0.375, abs=0.02)


def test_shards_are_even_and_stable(make_docs, odd_texts):
    names = [f"s{i}" for i in range(20)]
    full, fewer = sharding.fill_slots(names, 2003), sharding.fill_slots(names[:-1], 2003)
    counts = [full.count(i) for i in range(20)]
    assert max(counts) - min(counts) <= 1
    assert sum(a != b for a, b in zip(full, fewer)) < 0.2 * 2003
    docs = make_docs(odd_texts).selectExpr("*", "'old' as shard")
    placed = sharding.place(docs, names).collect()
    assert len(placed) == len(odd_texts) and {r.shard for r in placed} <= set(names)
    assert len({r.shard for r in placed if r.doc_id == 12}) == 1
    assert sharding.place(docs.where("false"), names).columns == docs.columns
    with pytest.raises(ValueError):
        sharding.fill_slots(["a", "a"])
