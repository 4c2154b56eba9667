"""Tag toxic spans with a linear-chain conditional random field.

Labels mark whole documents.  All tokens of clean documents are clean.  In toxic
ones, words that stand almost only there, beyond what chance explains, are the
first guess; a two-state chain over each token, its neighbours and the state
before it is fitted, labels these documents anew, and is fitted again.  Forward
and backward passes give each token's marginal probability of being toxic, from
which follow the score of the document and the places of the offending spans.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS_AT_ONCE = 200_000
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def normal(token: str) -> str:
    """Lower case, without signs at the ends."""
    return _EDGES.sub("", token.lower())


def units(word: str) -> tuple[str, str, str]:
    """A word, and the two stems it may share with other forms of it."""
    return word, word[:4] + "-", word[:6] + "-"


def distinct_texts(texts: list[str], shared: float = 0.3) -> list[int]:
    """Places of texts that do not mostly repeat word pairs of texts before them."""
    seen: set[int] = set()
    kept = []
    for i, text in enumerate(texts):
        words = text.split()
        pairs = set(map(hash, zip(words, words[1:]))) or {hash(text)}
        if len(pairs & seen) <= shared * len(pairs):
            kept.append(i)
        seen |= pairs
    return kept


def toxic_units(texts: list[str], labels: np.ndarray, by_chance: float = 0.1) -> set[str]:
    """Words and stems that stand in more toxic texts than chance would bring about.

    A unit in ``n`` texts, ``a`` of them toxic, counts when fewer than
    ``by_chance`` units of its frequency would be expected to reach ``a``.
    """
    bad = [texts[i] for i in np.flatnonzero(labels == 1)]
    bad = [bad[i] for i in distinct_texts(bad)]
    good = [texts[i] for i in np.flatnonzero(labels == 0)]
    of_bad, of_good = (Counter(u for t in some for u in {u for w in set(map(normal, t.split())) if len(w) > 2 for u in units(w)}) for some in (bad, good))
    share = len(bad) / max(1, len(bad) + len(good))
    as_frequent = Counter(a + of_good[w] for w, a in of_bad.items())
    found = set()
    for word, a in of_bad.items():
        n = a + of_good[word]
        if a < 2 or of_good[word] > 0.1 * a:
            continue
        tail = sum(math.comb(n, k) * share**k * (1 - share) ** (n - k) for k in range(a, n + 1))
        if tail * as_frequent[n] < by_chance:
            found.add(word)
    return found


def marginals(odds: np.ndarray, starts: np.ndarray, lengths: np.ndarray, turn: np.ndarray):
    """Forward and backward ratios (toxic to clean) of every token of all chains.

    ``odds`` are the tokens' own factors, ``turn[i, j]`` those of state j after
    i.  Chains are worked on side by side, one position at a time; their
    product is the odds of the marginal probability.
    """
    order = np.argsort(-lengths, kind="stable")
    first, size = starts[order], lengths[order]
    ahead, back = odds.copy(), np.ones_like(odds)
    alive = np.searchsorted(-size, -np.arange(1, (size.max(initial=0)) + 1), side="right")
    for t in range(1, len(alive)):
        at = first[:alive[t]] + t
        r = ahead[at - 1]
        ahead[at] = np.clip(odds[at] * (turn[0, 1] + turn[1, 1] * r) / (turn[0, 0] + turn[1, 0] * r), 1e-30, 1e30)
    for t in range(len(alive) - 1, 0, -1):
        at = first[:alive[t]] + t
        r = odds[at] * back[at]
        back[at - 1] = np.clip((turn[1, 0] + turn[1, 1] * r) / (turn[0, 0] + turn[0, 1] * r), 1e-30, 1e30)
    return ahead, back


def beside(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words before and after each token, 0 at the ends of its text."""
    before, after = np.roll(ids, 1), np.roll(ids, -1)
    before[starts[starts < len(ids)]] = 0
    after[starts[starts > 0] - 1] = 0
    after[-1:] = 0
    return before, after


class Tokens(dict):
    """Tokens seen so far, numbered, with the weight and word number of each."""

    def __init__(self, tagger: Tagger) -> None:
        super().__init__()
        self.tagger, self.own, self.word = tagger, [], []
        self.weights = tagger.weights[0].tolist()

    def __missing__(self, token: str) -> int:
        word, *stems = self.tagger.number(normal(token))
        self[token] = n = len(self.own)
        self.own.append(self.weights[0] + self.weights[word] + sum(self.weights[s] for s in stems))
        self.word.append(word)
        return n


class Tagger:
    """The fitted chain: weights of a token's word and stems, of its neighbours, and of the states.

    It is fitted on at most ``max_windows`` stretches of ``window`` words, a third
    of them from toxic texts at most, and ``relabelled`` times again.
    """

    def __init__(self, texts: list[str], labels: np.ndarray, window: int = 32, max_windows: int = 6000,
                 rounds: int = 60, relabelled: int = 1, seed: int = 0) -> None:
        toxic = toxic_units(texts, labels)
        rng = np.random.default_rng(seed)
        hit, clean = [], []
        for text, label in zip(texts, labels):
            words = [normal(w) for w in text.split()]
            for i in range(0, len(words), window):
                part = words[i:i + window]
                if label == 0:
                    clean.append(part)
                elif any(toxic.intersection(units(w)) for w in part):
                    hit.append(part)
        some = lambda xs, n: [xs[i] for i in rng.permutation(len(xs))[:n]]
        bad = some(hit, max_windows // 3)
        parts = bad + some(clean, max_windows - max_windows // 3) or [[""]]
        common = Counter(u for p in parts for w in p for u in units(w))
        self.units = {u: i for i, u in enumerate(sorted(u for u, n in common.items() if n > 2 or u in toxic), 1)}
        ids = np.array([self.number(w) for p in parts for w in p], np.int64)
        lengths = np.array([len(p) for p in parts])
        guess = np.zeros(len(ids))
        inside = sum(map(len, bad))
        guess[:inside] = [not toxic.isdisjoint(units(w)) for p in bad for w in p]
        truth = guess
        for _ in range(relabelled + 1):
            self._fit(ids, lengths, truth, rounds)
            truth = np.zeros(len(ids))
            truth[:inside] = self._marginal(ids, lengths)[:inside] >= 0.5

    def _marginal(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each token's probability of being toxic."""
        starts = np.cumsum(lengths) - lengths
        odds = self.odds(self.weights[0][ids].sum(1) + self.weights[0][0], ids[:, 0], starts)
        ahead, back = marginals(odds, starts, lengths, self.turn)
        return 1 - 1 / (1 + ahead * back)

    def number(self, word: str) -> tuple[int, int, int]:
        """Numbers of a word and its stems; 0 if unknown."""
        return tuple(self.units.get(u, 0) for u in units(word))

    def odds(self, own: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Factor of each token: its own weight and those of the words beside it."""
        before, after = beside(ids, starts)
        return np.exp(np.clip(own + self.weights[1][before] + self.weights[2][after], -60, 60))

    def _fit(self, ids: np.ndarray, lengths: np.ndarray, truth: np.ndarray, rounds: int,
             decay: float = 1e-4) -> None:
        """Maximise the likelihood of the labelled windows with Adam steps."""
        starts = np.cumsum(lengths) - lengths
        before, after = beside(ids[:, 0], starts)
        inner = np.ones(len(ids), bool)
        inner[starts] = False
        at = np.flatnonzero(inner)
        size = len(self.units) + 1
        flat = np.zeros(3 * size + 2)  # the last two: turning toxic, and staying so
        flat[0] = -2.0
        m, v = np.zeros_like(flat), np.zeros_like(flat)
        was, now = truth[at - 1], truth[at]
        for step in range(1, rounds + 1):
            self.weights, turns = flat[:-2].reshape(3, size), flat[-2:]
            self.turn = np.exp(np.array([[0, turns[0]], [0, turns[1]]]))
            odds = self.odds(self.weights[0][ids].sum(1) + self.weights[0][0], ids[:, 0], starts)
            ahead, back = marginals(odds, starts, lengths, self.turn)
            p = 1 / (1 + 1 / (ahead * back))
            miss = truth - p
            to = odds[at] * back[at]
            pair = np.stack([np.ones(len(at)), self.turn[0, 1] * to, ahead[at - 1], ahead[at - 1] * self.turn[1, 1] * to])
            pair /= pair.sum(0)
            slope = np.concatenate([sum(np.bincount(ids[:, k], miss, size) for k in range(3)),
                                    np.bincount(before, miss, size), np.bincount(after, miss, size),
                                    [((1 - was) * now - pair[1]).sum(), (was * now - pair[3]).sum()]])
            slope = slope / len(lengths) - decay * flat
            m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
            flat = flat + 0.3 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        self.weights, turns = flat[:-2].reshape(3, size), flat[-2:]
        self.turn = np.exp(np.array([[0, turns[0]], [0, turns[1]]]))

    def tag(self, texts: list[str], locate: bool = True) -> Iterator[tuple[float, list[dict]]]:
        """Score and, with ``locate``, offending spans of each text."""
        known, at, rows, held = Tokens(self), 0, [], 0
        for i, text in enumerate(texts):
            tokens = text.split()
            rows.append(np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens)))
            held += len(tokens)
            if held > WORDS_AT_ONCE or i == len(texts) - 1:
                yield from self._score(texts[at:i + 1], rows, known, locate)
                at, rows, held = i + 1, [], 0

    def _score(self, texts: list[str], rows: list[np.ndarray], known: Tokens, locate: bool) -> Iterator[tuple[float, list[dict]]]:
        lengths = np.array([len(r) for r in rows])
        starts = np.cumsum(lengths) - lengths
        at = np.concatenate(rows)
        own, ids = np.array(known.own, float)[at], np.array(known.word, np.int64)[at]
        odds = self.odds(own, ids, starts)
        ahead, back = marginals(odds, starts, lengths, self.turn)
        p = 1 - 1 / (1 + ahead * back)
        for text, a, n in zip(texts, starts.tolist(), lengths.tolist()):
            own = p[a:a + n]
            yield document_score(own), spans(text, own) if locate and own.max(initial=0.0) >= 0.5 else []


def document_score(p: np.ndarray, power: int = 3) -> float:
    """One score from the probabilities of all tokens: that of a lone toxic token, and more where several are.

    All tokens count.  The power keeps the faint doubts about thousands of clean words from adding up.
    """
    return float((1 - np.prod(1 - p**power)) ** (1 / power))


def spans(text: str, p: np.ndarray) -> list[dict]:
    """Runs of tokens that are rather toxic than not, as code point offsets."""
    found: list[dict] = []
    last = -2
    for i, token in enumerate(re.finditer(r"\S+", text)):
        if i < len(p) and p[i] >= 0.5:
            if i == last + 1:
                found[-1] |= {"end": token.end(), "p": max(found[-1]["p"], float(p[i]))}
            else:
                found.append({"start": token.start(), "end": token.end(), "p": float(p[i])})
            last = i
    return found


def tag_toxicity(text: Column, tagger: Tagger) -> Column:
    """A struct of ``score`` (0 to 1) and ``spans`` (start, end, p) of each whole text.

    Null and empty texts have score 0 and no spans.
    """
    @F.pandas_udf("score double, spans array<struct<start: int, end: int, p: double>>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(list(tagger.tag([t or "" for t in batch])), columns=["score", "spans"])
    return run(text)


def toxicity_score(text: Column, tagger: Tagger) -> Column:
    """The score of ``tag_toxicity`` alone, for filters that need no spans."""
    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([score for score, _ in tagger.tag([t or "" for t in batch], locate=False)], dtype=float)
    return run(text)
