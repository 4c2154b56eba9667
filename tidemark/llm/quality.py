"""Classify text quality with naive Bayes support vectors.

Every n-gram a text contains counts once, scaled by the logarithm of how much
more often it stands in good texts than in bad ones.  A linear classifier with
hinge loss is fitted on these features by dual coordinate descent.  n-grams are
taken over bytes, and over the shapes of words: case, digits, signs, and whether
a word repeats the one before it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.arrays import distinct

BITS = 18
_SHAPES = [(re.compile(r"[^\W\d_]*[a-zß-öø-ÿ][^\W\d_]*"), "a"), (re.compile(r"[^\W\d_]+"), "A"), (re.compile(r"\d+"), "0")]


def word_shape(word: str) -> int:
    """A number for the shape of a word: runs of letters, capitals and digits, and its signs."""
    for pattern, letter in _SHAPES:
        word = pattern.sub(letter, word)
    return zlib.crc32(word.encode("utf-8", "replace"))


def features(text: str, shapes: dict[str, int]) -> np.ndarray:
    """Distinct feature numbers of a text below ``2**BITS``; ``shapes`` remembers words."""
    b = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    three = (b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]) * np.uint32(2654435761)
    words = text.split()
    for w in words:
        if w not in shapes:
            shapes[w] = word_shape(w)
    if len(shapes) > 500_000:
        shapes.clear()
        shapes.update((w, word_shape(w)) for w in words)
    shape = np.fromiter(map(shapes.__getitem__, words), np.uint32, len(words))
    name = np.fromiter(map(hash, words), np.int64, len(words))
    shape[1:] += (name[1:] == name[:-1]).astype(np.uint32) * np.uint32(77_777)
    one = shape * np.uint32(2246822519) ^ np.uint32(1)
    two = (shape[1:] * np.uint32(3266489917) + shape[:-1]) * np.uint32(668265263) ^ np.uint32(2)
    return distinct(np.concatenate([three, one, two]) >> np.uint32(32 - BITS)).astype(np.int64)


def fit_hinge(rows: list[np.ndarray], scale: np.ndarray, y: np.ndarray, cost: float = 1.0, epochs: int = 12,
              seed: int = 0) -> np.ndarray:
    """Weights of ``min |w|^2 / 2 + cost * sum(max(0, 1 - y w.x))`` by dual coordinate descent."""
    w, alpha = np.zeros(len(scale)), np.zeros(len(rows))
    values = [scale[r] for r in rows]
    norms = np.array([v @ v for v in values]) + 1e-12
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            slope = y[i] * (w[rows[i]] @ values[i]) - 1
            new = min(max(alpha[i] - slope / norms[i], 0.0), cost)
            if step := new - alpha[i]:
                w[rows[i]] += step * y[i] * values[i]
                alpha[i] = new
                moved = max(moved, abs(step) * norms[i])
        if moved < 1e-3:
            break
    return w


class Classifier:
    """Weights per feature, and the sigmoid that turns a margin into a probability."""

    def __init__(self, texts: list[str], labels: np.ndarray, calibrate_every: int = 5) -> None:
        y = np.where(np.asarray(labels) == 1, 1.0, -1.0)
        shapes: dict[str, int] = {}
        rows = [features(t, shapes) for t in texts]
        held = np.where(y > 0, np.cumsum(y > 0), np.cumsum(y < 0)) % calibrate_every == 0
        self.weights = np.zeros(1 << BITS, np.float32)
        # Where nothing tells the classes apart, all texts get the share of good ones.
        self.slope, self.offset = 0.0, float(np.log(((y > 0).sum() + 1) / ((y < 0).sum() + 1)))
        if len(set(y[~held])) < 2:
            return
        train = np.flatnonzero(~held)
        count = lambda sign: 1 + np.bincount(np.concatenate([rows[i] for i in train if y[i] == sign]), minlength=1 << BITS)
        good, bad = count(1), count(-1)
        ratio = np.log(good / (good.max() + 1)) - np.log(bad / (bad.max() + 1))
        if not ratio.any():
            return
        ratio /= np.abs(ratio).max()
        self.weights = (fit_hinge([rows[i] for i in train], ratio, y[train]) * ratio).astype(np.float32)
        self._calibrate(np.array([self.weights[rows[i]].sum() for i in np.flatnonzero(held)]), y[held] > 0)

    def _calibrate(self, margin: np.ndarray, good: np.ndarray) -> None:
        """Fit the sigmoid on rows the weights were not fitted on."""
        target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
        x = np.stack([margin, np.ones(len(margin))])
        at = np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
            curve = (x * (p * (1 - p) + 1e-6)) @ x.T + 1e-6 * np.eye(2)
            step = np.linalg.solve(curve, x @ (target - p))
            at = at + np.clip(step, -2, 2)
        self.slope, self.offset = float(max(at[0], 1e-3)), float(at[1])

    def score(self, text: str, shapes: dict[str, int]) -> float:
        margin = float(self.weights[features(text, shapes)].sum())
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def quality_score(text: Column, classifier: Classifier) -> Column:
    """Probability from 0 to 1 that a whole text is good; null counts as empty."""
    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shapes: dict[str, int] = {}
        for batch in batches:
            yield pd.Series([classifier.score(t or "", shapes) for t in batch], dtype="float64")
    return run(text)
