"""Language-model scores against a word-by-word computation; language labels on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import language_id, lm_scoring
from starmart.llm.lm_scoring import score_documents
from starmart.llm.text import hash_words, windows


def _grams(words):
    return Counter(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))


def _brute(texts):
    words = [(t or "").encode().split() for t in texts]
    total = sum((_grams(w) for w in words), Counter())
    out = []
    for own in words:
        rest, n = total - _grams(own), sum(map(len, words)) - len(own)
        score = 0.0
        for i in range(len(own)):
            penalty = 1.0
            for k in (3, 2):
                if i >= k - 1:
                    gram = tuple(own[i - k + 1 : i + 1])
                    if rest[gram]:
                        score += math.log(penalty * rest[gram] / rest[gram[:-1]])
                        break
                    penalty *= 0.4
            else:
                score += math.log(penalty * max(rest[(own[i],)], 0.4) / max(n, 1))
        out.append(score)
    return out


def test_scores_match_word_by_word_backoff(make_docs, odd_texts, monkeypatch):
    from starmart.llm import tallies

    monkeypatch.setattr(tallies, "GROUP_BYTES", 100_000)
    rows = [r for r in odd_texts if len(r[1] or "") < 10_000] + [(20 + i, "a b c a b d " * i) for i in range(5)]
    got = score_documents(make_docs(rows)).collect()
    expected = [(r[0], round(s, 6), len((r[1] or "").encode().split())) for r, s in zip(rows, _brute([r[1] for r in rows]))]
    assert sorted((r.doc_id or 0, round(r.log_score, 6), r.n_words) for r in got) == sorted((a or 0, b, c) for a, b, c in expected)
    assert all((r.mean_log_score is None) == (r.n_words == 0) for r in got)


def test_ngrams_with_one_key_keep_scores_finite(monkeypatch):
    def one_key(words, n):
        keys, start = windows(words, n)
        return np.full_like(keys, 7) if n == 3 else keys, start

    monkeypatch.setattr(lm_scoring, "windows", one_key)
    texts = pa.table({"doc_id": [1, 2], "text": ["a b c", "d e f g"]})
    words = hash_words(texts["text"])
    tables = {n: lm_scoring._tally(words, n) for n in (3, 2, 1)}
    got = lm_scoring._score(texts, words, tables, 0.4)["log_score"].to_pylist()
    assert got == pytest.approx(_brute(texts["text"].to_pylist()))


def test_keys_that_differ_in_their_last_bits_are_counted_apart(monkeypatch):
    monkeypatch.setattr(lm_scoring, "windows", lambda words, n: (np.arange(8, 11, dtype=np.uint64), np.arange(3)))
    assert lm_scoring._tally(hash_words(pa.array(["a b c d e"])), 3)[1].tolist() == [1, 1, 1]


def test_scores_of_nothing(make_docs):
    assert score_documents(make_docs([(1, "a")]).where("false")).collect() == []


def _speak(lang, rng, n):
    parts = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ein", "ung", "ber"], "zz": ["ção", "nho", "que", "ar"]}[lang]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


def test_languages_of_unseen_texts(make_docs):
    rng = random.Random(5)
    net = language_id.train([(_speak(lang, rng, 50), lang) for lang in ("xx", "yy", "zz") for _ in range(20)], steps=200)
    rows = [(i, _speak(("xx", "yy", "zz")[i % 3], rng, 30)) for i in range(60)]
    odd = [(100, None), (101, ""), (102, "12 34 !"), (103, "q" * 200_000), (104, rows[0][1]), (104, rows[0][1])]
    got = language_id.predict_language(make_docs(rows + odd), net).collect()
    assert len(got) == 66
    found = {r.doc_id: r for r in got}
    assert sum(found[i].lang_pred == ("xx", "yy", "zz")[i % 3] for i in range(60)) >= 57
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (100, 101, 102))
    assert all(0 <= r.score <= 1 for r in got) and found[103].lang_pred in net.languages
    kept = language_id.in_known_language(make_docs(rows + odd), net)
    assert kept.columns[:2] == ["doc_id", "text"] and {r.doc_id for r in kept.collect()} >= set(range(60)) - {100, 101, 102}
    assert language_id.predict_language(make_docs(rows).where("false"), net).collect() == []


def test_gradients_match_finite_differences():
    net = language_id.Network(["a", "b", "c"], seed=3)
    words, labels = np.array([[1, 2, 3], [4, 5, 256], [2, 256, 256]]), np.array([0, 1, 2])
    for side in net.sides:
        side.weights = {k: v.astype(np.float64) for k, v in side.weights.items()}
    _, grads = net.gradients(words, labels)
    for group, grad in zip([net.sides[0].weights, net.sides[1].weights, net.top], grads):
        for name, at in (("h", (2, 5)), ("x", (2, 40)), ("w", (3, 1)), ("b", (1,))):
            if name in group:
                value = group[name][at]
                group[name][at] = value + 1e-2
                up = net.gradients(words, labels)[0]
                group[name][at] = value - 1e-2
                down = net.gradients(words, labels)[0]
                group[name][at] = value
                assert grad[name][at] == pytest.approx((up - down) / 2e-2, abs=2e-4)
