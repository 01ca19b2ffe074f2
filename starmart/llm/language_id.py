"""Language of texts, by a small recurrent network over bytes that is trained here.

A gated recurrent network reads each word's bytes forwards, a second one backwards,
and both states together label every byte with a language. A document's
probabilities are the mean over all its bytes. The state begins anew with each word,
so a word that occurs a million times is read once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text import Words, hash_words, lookup, text_bytes

HIDDEN = 16
#: Longer words are read in pieces of this many bytes.
PIECE = 32
#: Training documents per language, and the longest text that is used for training.
EXAMPLES, LONGEST = 400, 20_000
STEPS, BATCH, RATE = 200, 512, 0.01
#: Words whose scores a task remembers.
REMEMBERED = 500_000
UNKNOWN = "und"
PREDICTED = "doc_id long, lang_pred string, score double"
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Direction:
    """A gated recurrent unit over byte indices. Index 256 pads: it leaves the state as it is."""

    def __init__(self, rng: np.random.Generator, hidden: int = HIDDEN):
        self.weights = {
            "x": rng.normal(0, 0.3, (257, 3 * hidden)).astype(np.float32),
            "h": rng.normal(0, hidden**-0.5, (hidden, 3 * hidden)).astype(np.float32),
        }
        self.weights["x"][256] = 0
        self.weights["x"][256, :hidden] = 40
        self.hidden = hidden

    def forward(self, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each of the steps (time, word); trace gets what backward needs."""
        n, x, w = self.hidden, self.weights["x"], self.weights["h"]
        h = np.zeros((steps.shape[1], n), dtype=np.float32)
        out = np.empty((*steps.shape, n), dtype=np.float32)
        for t, at in enumerate(steps):
            into = x[at]
            gates = _sigmoid(into[:, : 2 * n] + h @ w[:, : 2 * n])
            keep, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(into[:, 2 * n :] + (reset * h) @ w[:, 2 * n :])
            if trace is not None:
                trace.append((at, h, keep, reset, new))
            h = keep * h + (1 - keep) * new
            out[t] = h
        return out

    def backward(self, trace: list, grad: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weights from those of the states, back through time."""
        n, w = self.hidden, self.weights["h"]
        gx, gw = np.zeros_like(self.weights["x"]), np.zeros_like(w)
        gh = np.zeros_like(grad[0])
        for (at, h, keep, reset, new), g in zip(reversed(trace), grad[::-1]):
            gh = gh + g
            gnew = gh * (1 - keep) * (1 - new * new)
            gkeep = gh * (h - new) * keep * (1 - keep)
            gpast = gnew @ w[:, 2 * n :].T
            greset = gpast * h * reset * (1 - reset)
            both = np.concatenate([gkeep, greset], axis=1)
            gw[:, : 2 * n] += h.T @ both
            gw[:, 2 * n :] += (reset * h).T @ gnew
            np.add.at(gx, at, np.concatenate([both, gnew], axis=1))
            gh = gh * keep + gpast * reset + both @ w[:, : 2 * n].T
        return {"x": gx, "h": gw}


class Network:
    """Both directions and the layer that labels every byte."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.sides = (Direction(rng), Direction(rng))
        self.top = {"w": rng.normal(0, 0.2, (2 * HIDDEN, len(languages))).astype(np.float32), "b": np.zeros(len(languages), np.float32)}

    def _states(self, words: np.ndarray, traces: tuple = (None, None)) -> np.ndarray:
        steps = words.T
        ahead, back = self.sides[0].forward(steps, traces[0]), self.sides[1].forward(steps[::-1], traces[1])[::-1]
        return np.concatenate([ahead, back], axis=2)

    def label(self, words: np.ndarray, traces: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of every byte (time, word, language), and the states."""
        states = self._states(words, traces)
        scores = states @ self.top["w"] + self.top["b"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True), states

    def gradients(self, words: np.ndarray, language: np.ndarray) -> tuple[float, list[dict[str, np.ndarray]]]:
        """Mean cross-entropy over all bytes, and its gradients for both directions and the top layer."""
        traces = ([], [])
        share, states = self.label(words, traces)
        real = (words.T < 256).astype(np.float32)
        each = np.arange(words.shape[0])
        loss = -(np.log(share[:, each, language] + 1e-9) * real).sum() / real.sum()
        error = share.copy()
        error[:, each, language] -= 1
        error *= real[:, :, None] / real.sum()
        flat = error.reshape(-1, error.shape[2])
        top = {"w": states.reshape(len(flat), -1).T @ flat, "b": flat.sum(axis=0)}
        below = error @ self.top["w"].T
        sides = [self.sides[0].backward(traces[0], below[:, :, :HIDDEN]), self.sides[1].backward(traces[1], below[::-1, :, HIDDEN:])]
        return float(loss), [*sides, top]


def spell(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bytes from each start to its end, at most PIECE, padded with 256 before the longest one's length."""
    width = int(min(PIECE, (ends - starts).max(initial=1)))
    at = starts[:, None] + np.arange(width)
    return np.where(at < ends[:, None], raw[np.minimum(at, len(raw) - 1)].astype(np.int16), 256)


def word_ends(raw: np.ndarray, at: np.ndarray, words: Words) -> np.ndarray:
    """Where each word ends: at the next white space or the end of its text."""
    limit = np.repeat(at[1:], np.diff(words.first))
    white = np.append(np.flatnonzero(WHITE[raw[: at[-1]]]), at[-1])
    return np.minimum(white[np.searchsorted(white, words.starts)], limit)


def train(examples: list[tuple[str, str]], steps: int = STEPS, seed: int = 0) -> Network:
    """A network from (text, language) pairs. Each step draws as many words of every language."""
    languages = sorted({lang for _, lang in examples})
    net, rng, pools = Network(languages, seed), np.random.default_rng(seed), []
    for lang in languages:
        column = pa.array([text for text, of in examples if of == lang], pa.string())
        raw, at = text_bytes(column)
        words = hash_words(column)
        pools.append((raw, words.starts, word_ends(raw, at, words)))
    pools = [(k, p) for k, p in enumerate(pools) if len(p[1])]
    groups = [*(s.weights for s in net.sides), net.top]
    moments = [{k: (np.zeros_like(v), np.zeros_like(v)) for k, v in g.items()} for g in groups]
    for step in range(1, steps + 1 if pools else 1):
        parts, labels = [], []
        for k, (raw, starts, ends) in pools:
            pick = rng.integers(0, len(starts), BATCH // len(pools) + 1)
            piece = spell(raw, starts[pick], ends[pick])
            parts.append(np.pad(piece, ((0, 0), (0, PIECE - piece.shape[1])), constant_values=256))
            labels.append(np.full(len(pick), k))
        words = np.concatenate(parts)
        words = words[:, : int((words < 256).sum(axis=1).max())]
        _, grads = net.gradients(words, np.concatenate(labels))
        rate = RATE * min(1.0, 2 * (1 - step / (steps + 1)))
        for group, grad, moment in zip(groups, grads, moments):
            for k, g in grad.items():
                mean, square = moment[k]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                group[k] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return net


def _word_scores(net: Network, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word, the sum over its bytes of the language probabilities."""
    out = np.zeros((len(starts), len(net.languages)))
    word, begin = np.arange(len(starts)), starts
    while len(word):
        order = np.argsort(ends[word] - begin, kind="stable")
        for at in range(0, len(order), 4096):
            some = order[at : at + 4096]
            letters = spell(raw, begin[some], ends[word[some]])
            share, _ = net.label(letters)
            out[word[some]] += (share * (letters.T < 256)[:, :, None]).sum(axis=0)
        more = ends[word] - begin > PIECE
        word, begin = word[more], begin[more] + PIECE
    return out


class Reader:
    """Labels batches of texts, remembering the scores of words already read."""

    def __init__(self, net: Network):
        self.net = net
        self.known = np.zeros(0, dtype=np.uint64)
        self.scores = np.zeros((0, len(net.languages)), dtype=np.float32)

    def _places(self, column: pa.Array, words: Words) -> np.ndarray:
        """Where the score of each word is remembered, after reading the new ones."""
        _, there = lookup(words.hashes, self.known)
        if not there.all():
            if len(self.known) > REMEMBERED:
                used = np.isin(self.known, words.hashes)
                self.known, self.scores = self.known[used], self.scores[used]
            new = np.flatnonzero(~there)
            fresh, first = np.unique(words.hashes[new], return_index=True)
            first = new[first]
            raw, at = text_bytes(column)
            found = _word_scores(self.net, raw, words.starts[first], word_ends(raw, at, words)[first])
            every = np.concatenate([self.known, fresh])
            order = np.argsort(every)
            self.known, self.scores = every[order], np.concatenate([self.scores, found.astype(np.float32)])[order]
        return np.searchsorted(self.known, words.hashes)

    def read(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the index of its likeliest language and that language's mean probability."""
        words = hash_words(column)
        total, full = np.zeros((len(column), len(self.net.languages))), np.diff(words.first) > 0
        if full.any():
            places = self._places(column, words)
            total[full] = np.add.reduceat(self.scores[places], words.first[:-1][full], axis=0, dtype=np.float64)
        share = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
        return share.argmax(axis=1), np.clip(share.max(axis=1), 0, 1)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield batch.slice(at, 1000)


def examples(labelled: DataFrame, each: int = EXAMPLES, longest: int = LONGEST) -> list[tuple[str, str]]:
    """At most `each` texts per language from rows (doc_id, text, lang), chosen by a hash of the id.

    Rows with a null text or language and texts over `longest` characters are not used.
    """
    usable = labelled.where("text is not null and lang is not null").where(F.length("text") <= longest)
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = usable.select("doc_id", "lang", turn.alias("turn")).where(F.col("turn") <= each)
    ids = [r.doc_id for r in chosen.collect()]
    rows = usable.where(F.col("doc_id").isin(ids)).select("doc_id", "text", "lang").collect() if ids else []
    return [(r.text, r.lang) for r in sorted(rows, key=lambda r: (r.doc_id, r.lang, r.text))]


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def predict_language(docs: DataFrame, net: Network) -> DataFrame:
    """One row per document: doc_id, lang_pred and score, the mean probability of that language over all bytes.

    docs needs doc_id and text; other columns are ignored. Null texts and those
    without any letter are `und` with score 0. Repeated rows stay; an empty table
    gives no rows. A network that knows no language finds every text `und`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(net)
        names = np.array([*net.languages, UNKNOWN], dtype=object)
        for part in _parts(batches):
            letters = part["letters"].to_numpy(zero_copy_only=False)
            best, score = reader.read(part["text"])
            yield pa.record_batch({
                "doc_id": part["doc_id"],
                "lang_pred": pa.array(names[np.where(letters, best, -1)], pa.string()),
                "score": np.where(letters, score, 0.0),
            })

    if not net.languages:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _has_letter().alias("letters")).mapInArrow(run, PREDICTED)


def in_known_language(docs: DataFrame, net: Network, least: float = 0.3) -> DataFrame:
    """The documents whose language is found with a score of at least `least`, with all their columns.

    Null texts and those without letters go. If the network knows no language, the
    others all stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(net)
        for part in _parts(batches):
            yield part.filter(pa.array(reader.read(part["text"])[1] >= least))

    written = docs.where(_has_letter())
    return written.mapInArrow(run, docs.schema) if net.languages else written
