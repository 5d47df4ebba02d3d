"""A text quality classifier learnt from trusted good texts and unlabelled ones.

Bad texts are never named. The unlabelled texts are a mixture of good and bad; the share of good
ones is estimated first, and the network then minimises the non-negative unbiased risk: what the
unlabelled texts cost as bad, less what their good part would, never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import keep_names, send_texts

# Characters told apart by kind: the share of each in a text is a feature.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:", "!?", "|", "#$%&*<>", "\"'()-"]
KIND_OF_BYTE = np.array([next((n for n, k in enumerate(KINDS) if chr(b) in k), len(KINDS)) for b in range(256)], dtype=np.uint8)


def features(text: str | None) -> list[float]:
    """What the classifier sees of a whole text: character kinds, word lengths, and repetition."""
    raw = (text or "").encode()
    words = raw.split()
    n, size = max(len(words), 1), max(len(raw), 1)
    kinds = np.zeros(len(KINDS) + 1)
    for at in range(0, len(raw), 1 << 20):
        kinds += np.bincount(KIND_OF_BYTE[np.frombuffer(raw[at : at + (1 << 20)], np.uint8)], minlength=len(kinds))
    again = sum(map(bytes.__eq__, words, words[1:])) / n
    lines = [x for x in raw.split(b"\n") if x.strip()]
    distinct = len(set(words)) / n
    return [*np.sqrt(kinds / size), again**0.5, distinct, distinct * np.log1p(n) / 8, np.log1p(n) / 8, np.log1p(size / n), len(set(lines)) / max(len(lines), 1)]


class Network:
    """One hidden layer over standardised features; the output is the log-odds of a good text."""

    def __init__(self, sample: np.ndarray, hidden: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = sample.mean(axis=0), sample.std(axis=0) + 1e-3
        self.w = [rng.normal(0, 0.3, (sample.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.3, hidden), np.zeros(1)]

    def _hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(np.clip((x - self.mean) / self.scale, -8, 8) @ self.w[0] + self.w[1])

    def logit(self, x: np.ndarray) -> np.ndarray:
        return self._hidden(x) @ self.w[2] + self.w[3]

    def gradient(self, x: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        h = self._hidden(x)
        back = slope[:, None] * self.w[2] * (1 - h * h)
        return [np.clip((x - self.mean) / self.scale, -8, 8).T @ back, back.sum(axis=0), h.T @ slope, slope.sum(keepdims=True)]


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def train(good: np.ndarray, mixed: np.ndarray, prior: float | None, steps: int = 500, rate: float = 0.02) -> Network:
    """Minimise the non-negative risk for a share `prior` of good texts; None: tell good from mixed."""
    net = Network(np.vstack([good, mixed]))
    m, v = [0.0] * 4, [0.0] * 4
    for step in range(1, steps + 1):
        zg, zm = net.logit(good), net.logit(mixed)
        if prior is None:
            sg, sm = -sigmoid(-zg) / len(good), sigmoid(zm) / len(mixed)
        else:
            as_bad = sigmoid(zg) * prior / len(good)
            risk = np.logaddexp(0, zm).mean() - prior * np.logaddexp(0, zg).mean()
            sg, sm = -prior * sigmoid(-zg) / len(good) - as_bad, sigmoid(zm) / len(mixed)
            if risk < 0:  # the estimate of the bad part's cost has gone below zero: walk it back
                sg, sm = as_bad, -sm
        grads = [a + b for a, b in zip(net.gradient(good, sg), net.gradient(mixed, sm))]
        for i, g in enumerate(grads):
            g = g + 1e-4 * net.w[i]
            m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g * g
            net.w[i] = net.w[i] - rate * (m[i] / (1 - 0.9**step)) / (np.sqrt(v[i] / (1 - 0.999**step)) + 1e-8)
    return net


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """The share of good texts in the mixed ones.

    Above any score, mixed texts are at least that share times as frequent as good ones. The lowest
    ratio over levels that keep most good texts is the estimate, taken on the half of the texts that
    the scoring network hasn't seen, and averaged over both halves.
    """
    lowest = []
    for half in (0, 1):
        net = train(good[half::2], mixed[half::2], None, steps=150)
        g, m = np.sort(net.logit(good[1 - half :: 2])), np.sort(net.logit(mixed[1 - half :: 2]))
        levels = np.quantile(g, np.linspace(0.02, 0.3, 15))
        above = lambda z: 1 - np.searchsorted(z, levels) / len(z)
        lowest.append((above(m) / above(g)).min())
    return float(np.clip(np.mean(lowest), 0.05, 0.98))


def sample_features(docs: DataFrame, most: int) -> np.ndarray:
    """Features of about `most` documents, or of all if fewer, picked by a hash of the id."""
    share = min(1.0, most / max(docs.count(), 1))
    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    rows = picked.select(_features()("text").alias("x")).collect()
    return np.array([r["x"] for r in rows]).reshape(len(rows), -1)


def _features() -> object:
    return F.pandas_udf(lambda texts: pd.Series([features(t) for t in texts]), "array<double>")


def learn_quality(docs: DataFrame, good_ids: DataFrame, most: int = 8000) -> Network | None:
    """Learn from docs, unlabelled, and those of them whose doc_id is in good_ids.

    At most about `most` documents of either kind are sampled for the fit. None if either is missing.
    """
    send_texts(docs.sparkSession)
    share = min(1.0, most / max(good_ids.count(), 1))
    ids = good_ids.select("doc_id").distinct().where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    good = docs.join(F.broadcast(ids), "doc_id", "left_semi").select(_features()("text").alias("x")).collect()
    mixed = sample_features(docs, most)
    if len(good) < 4 or len(mixed) < 4:
        return None
    good = np.array([r["x"] for r in good])
    return train(good, mixed, estimate_prior(good, mixed))


def score_quality(docs: DataFrame, net: Network | None) -> DataFrame:
    """docs with score, the probability that the text is good (replacing a column of that name).

    Null and empty texts get the score of an empty text. Without a network every score is 0.5.
    """
    send_texts(docs.sparkSession)

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([features(t) for t in texts])
            yield pd.Series(sigmoid(net.logit(x)) if net else np.full(len(x), 0.5))

    score: Column = F.pandas_udf(scores, "double")("text")
    return docs.select(*keep_names(docs, "score"), score.alias("score"))
