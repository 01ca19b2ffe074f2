"""Removal of long passages that occur more than once in a corpus.

A window is a run of LENGTH consecutive words. Every word covered by a window
that also starts anywhere else, in the same document or another, is removed.

Hashing every window of every document would move many times the corpus. Instead
short anchors are hashed only at positions whose index modulo PERIOD lies in a
difference cover: for any two positions there is a shift below PERIOD that
brings both into the cover, so two equal windows always share an anchor that
lies inside both. Only windows around repeated anchors are then compared whole.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm import tallies
from starmart.llm.text import distinct, hash_words, lookup, windows

LENGTH = 35
PERIOD = 21
#: Every difference modulo 21 is that of two of these.
COVER = (3, 6, 7, 12, 14)
CLEANED = "doc_id long, n_words long, n_removed long, kept string"


def _at_cover(start: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which word positions, counted from the start of their text, lie in the cover."""
    place = start - first[np.searchsorted(first, start, "right") - 1]
    return np.isin(np.arange(PERIOD), COVER)[place % PERIOD]


def _anchors(words, length: int) -> tuple[np.ndarray, np.ndarray]:
    keys, start = windows(words, length - PERIOD + 1)
    chosen = _at_cover(start, words.first)
    return keys[chosen], start[chosen]


def _suspects(words, length: int, known: np.ndarray) -> np.ndarray:
    """Hashes of the windows that hold an anchor known to be repeated."""
    keys, start = windows(words, length)
    anchors, at = _anchors(words, length)
    _, hit = lookup(anchors, known)
    hits = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    hits[at + 1] = hit
    hits = np.cumsum(hits)
    return keys[hits[start + PERIOD] > hits[start]]


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: its words, how many were removed, and the kept words joined by one space.

    docs needs doc_id and text; other columns are ignored. length is at least
    PERIOD + 4. Windows are judged on the texts as given, so every copy of a
    passage goes. A null text has no words. Texts shorter than a window are kept
    whole. Repeated rows are documents of their own and remove each other.
    """
    if length < PERIOD + 4:
        raise ValueError(f"a window needs at least {PERIOD + 4} words")
    dealt, parts = tallies.deal(docs, "doc_id", "text")
    groups = dealt.groupBy("grp")

    def anchors(key: tuple, texts: pa.Table) -> pa.Table:
        keys = [_anchors(hash_words(p["text"]), length)[0] for p in tallies.slices(texts)]
        return tallies.send(key[0].as_py(), *distinct(np.concatenate(keys)), parts)

    def suspects(key: tuple, texts: pa.Table, back: pa.Table) -> pa.Table:
        known = tallies.joined_keys(back)
        keys = [_suspects(hash_words(p["text"]), length, known) for p in tallies.slices(texts)]
        return tallies.send(key[0].as_py(), *distinct(np.concatenate([np.zeros(0, np.uint64), *keys])), parts)

    def clean(texts: pa.Table, back: pa.Table) -> pa.Table:
        known = tallies.joined_keys(back)
        return pa.concat_tables([_clean(p, length, known) for p in tallies.slices(texts)])

    shared = tallies.repeated(groups.applyInArrow(anchors, tallies.SENT)).groupBy("grp")
    passages = tallies.repeated(groups.cogroup(shared).applyInArrow(suspects, tallies.SENT)).groupBy("grp")
    return groups.cogroup(passages).applyInArrow(clean, CLEANED)


def _clean(piece: pa.Table, length: int, known: np.ndarray) -> pa.Table:
    words = hash_words(piece["text"])
    keys, start = windows(words, length)
    _, hit = lookup(keys, known)
    edge = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    edge[start[hit]] += 1
    edge[start[hit] + length] -= 1
    keep = np.cumsum(edge)[:-1] == 0
    first, kept = words.first, []
    for i, text in enumerate(piece["text"]):
        own = keep[first[i] : first[i + 1]]
        kept.append(b" ".join(compress(text.as_buffer().to_pybytes().split(), own)) if len(own) else b"")
    n_words = np.diff(first)
    left = np.concatenate(([0], np.cumsum(keep)))[first]
    return pa.table({
        "doc_id": piece["doc_id"].cast(pa.int64()),
        "n_words": n_words,
        "n_removed": n_words - np.diff(left),
        "kept": pa.array(kept, pa.binary()).cast(pa.string()),
    })
