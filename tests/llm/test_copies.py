"""Exact copies, repeated passages and near duplicates against brute force on small tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np

from starmart.llm import exact_dedup, jaccard_join, tallies
from starmart.llm.substring_dedup import COVER, PERIOD, remove_repeats

from .conftest import prose


def test_exact_copies(make_docs, odd_texts):
    got = exact_dedup.find_copies(make_docs(odd_texts)).collect()
    plain = [(i, re.sub("[ \t-\r]+", " ", t or "")) for i, t in odd_texts]
    groups = {}
    for i, t in plain:
        groups.setdefault(t, []).append(i)
    expected = []
    for i, t in plain:
        keep = min((x for x in groups[t] if x is not None), default=None)
        expected.append((i, keep, len(groups[t]), i == keep, hashlib.sha256(t.encode()).hexdigest()))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert exact_dedup.find_copies(make_docs(odd_texts).where("false")).collect() == []


def test_texts_with_one_key_are_told_apart_by_their_bytes(spark):
    import pyarrow as pa

    batch = pa.record_batch({"key": [5, 5, 5, 6], "doc_id": [3, 1, 2, 9], "copies": [1, 2, 1, 1], "text": pa.array([b"a", b"b", b"a", b"a"])})
    rows = [r for b in exact_dedup._chain(iter([batch.slice(0, 2), batch.slice(2)])) for r in b.to_pylist()]
    assert [(r["key"], r["keep_id"], r["group_size"]) for r in rows] == [(5, 2, 2), (5, 1, 2), (6, 9, 1)]


def test_overfull_buckets_split_by_further_bits():
    leaves = np.array([9, 1, 1, 1, 1, 1, 1, 1.0])
    assert exact_dedup.split_buckets(leaves, 5, depth=3).tolist() == [0, 1, 2, 2, 3, 3, 3, 3]
    assert exact_dedup.split_buckets(leaves, 99, depth=3).tolist() == [0] * 8


def _without_repeats(texts, length):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    for w in words:
        gone = {i + k for i in range(len(w) - length + 1) if seen[tuple(w[i : i + length])] > 1 for k in range(length)}
        yield len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()


def test_repeated_passages(make_docs, odd_texts, monkeypatch):
    monkeypatch.setattr(tallies, "GROUP_BYTES", 50_000)
    passage = prose(50, 35)
    rows = odd_texts + [(100 + i, f"{prose(i, i)} {passage} {prose(i + 200, 5)}") for i in range(25)]
    rows += [(200 + i, f"{prose(i + 300, i)} {passage.rpartition(' ')[0]} x{i}") for i in range(5)] + [(300, "a b " * 40)]
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept) for r in remove_repeats(make_docs(rows)).collect())
    expected = sorted((r[0] or 0, *e) for r, e in zip(rows, _without_repeats([r[1] for r in rows], 35)))
    assert got == expected
    assert remove_repeats(make_docs(rows).where("false")).collect() == []


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def _sets(texts):
    for t in texts:
        w = (t or "").encode().split()
        yield {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def _links(sets):
    near = lambda a, b: len(a & b) >= 0.8 * len(a | b) - 1e-9 if a and b else False
    return [[j for j, b in enumerate(sets) if i != j and near(a, b)] for i, a in enumerate(sets)]


def _edited(words, changes, rng):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_near_duplicates(make_docs, odd_texts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 20)
    monkeypatch.setattr(jaccard_join, "BUCKET", 30)
    rng, base = random.Random(3), prose(77, 150).split()
    rows = [(i, t) for i, (_, t) in enumerate(odd_texts, 1000)]
    rows += [(i, _edited(base, i % 4, rng)) for i in range(80)] + [(200 + i, prose(900 + i, 60)) for i in range(60)]
    got = {r.doc_id: r for r in jaccard_join.near_duplicates(make_docs(rows)).collect()}
    links = _links(list(_sets([t for _, t in rows])))
    assert len(got) == len(rows)
    assert {i: got[i].n_links for i, _ in rows} == {i: len(found) for (i, _), found in zip(rows, links)}
    for (i, _), found in zip(rows, links):
        assert all(got[rows[j][0]].class_id == got[i].class_id for j in found)
        assert got[i].class_id <= i and (found or got[i].class_id == i)
    assert jaccard_join.near_duplicates(make_docs(rows).where("false")).collect() == []
    ids = jaccard_join.near_duplicates(make_docs([(None, "a b"), (3, "a b"), (None, None)])).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0, r.n_links) for r in ids) == [(0, 0, 0), (0, 3, 1), (3, 3, 1)]


def test_near_duplicates_with_repeated_and_missing_ids(make_docs):
    rng, base = random.Random(4), prose(78, 150).split()
    near = [_edited(base, 1, rng) for _ in range(6)]
    rows = [(1, near[0]), (1, near[0]), (2, near[1]), (2, prose(79, 90)), (3, near[2]), (3, near[3]), (None, near[4]), (None, near[5]), (None, near[5]), (None, None)]
    got = jaccard_join.near_duplicates(make_docs(rows)).collect()
    expected = [(i or 0, len(found)) for (i, _), found in zip(rows, _links(list(_sets([t for _, t in rows]))))]
    assert sorted((r.doc_id or 0, r.n_links) for r in got) == sorted(expected)


def test_pruning_keeps_similar_pairs():
    assert jaccard_join.fewest_matches(25, 0.8) < jaccard_join.fewest_matches(125, 0.8) < 100
    same = np.zeros((1, jaccard_join.HASHES), dtype=np.uint16)
    assert len(jaccard_join.believable(same, same, 0.8)[0]) == 1 and len(jaccard_join.believable(same, same + 1, 0.8)[0]) == 0


def test_buckets_compared_together_give_the_links_of_each_alone():
    rng = np.random.default_rng(5)
    sizes = [1, 2, 40, 1, 7, 2, 3]
    base = rng.integers(0, 1 << 16, (3, jaccard_join.HASHES), dtype=np.uint16)
    sketch = base[rng.integers(0, 3, sum(sizes))]
    changed = rng.random(sketch.shape) < rng.choice([0, 0.05, 0.3], (len(sketch), 1))
    sketch[changed] = rng.integers(0, 1 << 16, changed.sum())
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    links = lambda rows, own: {(int(rows[a]), int(rows[b])) for a, b in zip(*jaccard_join.follow_leaders(sketch[rows], own, 0.8))}
    together = links(np.arange(len(sketch)), bucket)
    alone = [links(np.flatnonzero(bucket == b), np.zeros(n, dtype=int)) for b, n in enumerate(sizes)]
    assert together == set().union(*alone) and len(together) > 20
