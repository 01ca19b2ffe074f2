"""Stupid-backoff language-model scores of documents, from n-gram counts of the whole corpus.

A word w after the words u, v scores count(u v w) / count(u v) if that trigram
is known, else BACKOFF times the score of w after v alone, and so on down to
the word's share of all words. Counts leave out the scored document itself:
otherwise every n-gram would be known and rare garbage would score best.

The n-gram count tables are partitioned by hash. Each group of documents sends
its distinct n-grams, gets their corpus-wide counts back, and sums the scores
per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm import tallies
from starmart.llm.text import Words, distinct, hash_words, mix, windows

BACKOFF = 0.4
ORDER = 3
ALL_WORDS = np.uint64(0)
GROUP_BYTES = 16 << 20  # larger groups repeat more of their n-grams, so they send fewer
SCORES = "doc_id long, n_words long, log_score double, mean_log_score double, backed_off double"


def _grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams' keys and the index of their last words."""
    keys, start = windows(words, n) if n > 1 else (mix(words.hashes, 1), np.arange(len(words.hashes)))
    return keys, start + n - 1


def _tally(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of the n-grams and their counts; before those of single words, the number of all words."""
    keys, counts = distinct(_grams(words, n)[0])
    if n == 1 and len(keys):
        keys, counts = np.concatenate(([ALL_WORDS], keys)), np.concatenate(([len(words.hashes)], counts))
    return keys, counts


def _elsewhere(keys: np.ndarray, doc: np.ndarray, table: np.ndarray, total: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs in other documents than its own. doc rises along the keys."""
    order = np.argsort(keys, kind="stable")
    keys, doc = keys[order], doc[order]
    edge = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1]))))[: len(keys)]
    own = np.diff(np.append(edge, len(keys)))
    out = np.empty(len(keys), dtype=np.int64)
    out[order] = np.repeat(total[np.searchsorted(table, keys[edge])] - own, own)
    return out


def _score(texts: pa.Table, words: Words, tables: dict[int, tuple[np.ndarray, np.ndarray]], backoff: float) -> pa.Table:
    """Scores of some texts. tables holds the keys and corpus-wide counts of their n-grams, the longest first."""
    n, n_words = len(words.hashes), np.diff(words.first)
    doc = np.repeat(np.arange(len(n_words), dtype=np.int32), n_words)
    log_score, penalty, settled = np.zeros(n), np.zeros(n, dtype=np.int8), np.zeros(n, dtype=bool)
    longer = None
    for k, (table, total) in tables.items():
        keys, last = _grams(words, k)
        count = np.zeros(n, dtype=np.int64)
        count[last] = _elsewhere(keys, doc[last], table, total)
        if longer is not None:
            # No n-gram is more frequent than its first words: a higher count is that of another one with the same key.
            longer[before] = np.minimum(longer[before], count[before - 1])
            at = np.flatnonzero(~settled & (longer > 0))
            log_score[at] = np.log(longer[at] / count[at - 1]) + penalty[at] * np.log(backoff)
            settled[at] = True
            possible = np.zeros(n, dtype=bool)
            possible[before] = True
            penalty[possible & ~settled] += 1
        longer, before = count, last
    rest = np.flatnonzero(~settled)
    others = np.maximum((int(total[0]) if n else 0) - n_words, 1)
    log_score[rest] = np.log(np.maximum(longer[rest], backoff) / others[doc[rest]]) + penalty[rest] * np.log(backoff)
    full = n_words > 0
    sums, backed = np.zeros(len(n_words)), np.zeros(len(n_words))
    if n:
        sums[full] = np.add.reduceat(log_score, words.first[:-1][full])
        backed[full] = np.add.reduceat((penalty > 0).astype(float), words.first[:-1][full])
    per_word = np.maximum(n_words, 1)
    return pa.table({
        "doc_id": texts["doc_id"].cast(pa.int64()),
        "n_words": n_words,
        "log_score": sums,
        "mean_log_score": pa.array(sums / per_word, mask=~full),
        "backed_off": pa.array(backed / per_word, mask=~full),
    })


def score_documents(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """One row per document: its words, the sum and mean of their log scores, and the share that backed off.

    docs needs doc_id and text; other columns are ignored. A null or blank text
    has 0 words, a sum of 0 and null means. A word found in no other document
    counts as `backoff` occurrences. Repeated rows are documents of their own,
    so each of them knows the other's n-grams. An empty table gives no rows.
    """
    dealt, parts = tallies.deal(docs, "doc_id", "text", group_bytes=GROUP_BYTES)
    groups = dealt.groupBy("grp")

    def collect(key: tuple, texts: pa.Table) -> pa.Table:
        words = hash_words(texts["text"])
        return pa.concat_tables([tallies.send(key[0].as_py(), *_tally(words, n), parts, n * parts) for n in range(1, order + 1)])

    def score(texts: pa.Table, back: pa.Table) -> pa.Table:
        words, tables = hash_words(texts["text"]), {}
        for n in range(order, 0, -1):
            table, _ = _tally(words, n)
            tables[n] = table, tallies.joined_counts(back, table, parts, n * parts)
        del words
        pieces = tallies.slices(texts, size=2 << 20)
        return pa.concat_tables([_score(p, hash_words(p["text"]), tables, backoff) for p in pieces])

    counts = tallies.totals(groups.applyInArrow(collect, tallies.SENT)).groupBy("grp")
    return groups.cogroup(counts).applyInArrow(score, SCORES)
