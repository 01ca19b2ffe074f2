"""Small document tables for the training-data operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, grp int, word string, size long, licence string, row string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("lmnrst") + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, source), with columns whose names clash with inner ones."""

    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or ""), 7, "w", -1, "x", "y") for r in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, one-word, very long, repeated, near and exact copies, other white space, other scripts."""
    long = prose(1, 60_000)
    base = prose(2, 200)
    near = base.split()
    near[100] = "changed"
    return [
        (1, None), (2, ""), (3, " \t\n"), (4, "word"), (5, "word"), (6, long), (7, base), (8, " ".join(near)), (9, base.replace(" ", "\n", 3)),
        (10, base), (11, "naïve 日本語 text ünï x"), (12, prose(3, 40) + " " + base + " " + prose(4, 40)), (12, "twice the same id"),
        (12, "twice the same id"), (None, base), (None, None), (13, "x" * 3_000_000), (14, base[:300] + "  " + base[:300]), (15, "1 2 3 !"),
    ]
