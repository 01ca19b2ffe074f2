"""Word and window hashes agree with words split one text at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import tallies, text

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="ab \t\n é", max_size=30)), max_size=8)


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_windows_match_split_words(texts, length):
    split = [(t or "").encode().split() for t in texts]
    words = text.hash_words(pa.array(texts, pa.string()))
    assert np.diff(words.first).tolist() == [len(s) for s in split]
    keys, start = text.windows(words, length)
    expected = [tuple(s[i : i + length]) for s in split for i in range(len(s) - length + 1)]
    assert len(keys) == len(expected) == len(start)
    by_key = {}
    for key, window in zip(keys.tolist(), expected):
        assert by_key.setdefault(key, window) == window
    assert len(set(by_key.values())) == len(by_key)


def test_blocks_do_not_change_hashes(monkeypatch):
    texts = pa.array(["aa bb " * 50, "c" * 700, None, "dd\nee " * 30, " " * 300 + "x"])
    whole = text.hash_words(texts)
    monkeypatch.setattr(text, "BLOCK", 64)
    for a, b in zip(whole, text.hash_words(texts)):
        assert (a == b).all()
    assert (text.hash_words(texts.slice(3)).hashes == whole.hashes[whole.first[3] :]).all()


@given(st.lists(st.integers(0, 2**64 - 1), unique=True), st.integers(1, 2**40))
def test_packed_keys_and_counts_survive(keys, count):
    keys = np.sort(np.array(keys, dtype=np.uint64))
    assert (tallies.unpack(tallies.pack(keys)) == keys).all()
    counts = np.arange(len(keys)) * count
    assert (tallies.unpack_counts(tallies.pack_counts(counts), len(keys)) == counts).all()
