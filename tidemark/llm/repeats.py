"""Find stretches of a text that repeat themselves, such as looping generator output.

A run is a stretch of words with a period: words that far apart are identical
throughout.  Runs show up as squares, a sequence followed at once by itself.  Every
completed block of ``2^k`` words gets a catcher: as the next block is appended,
it is compared with each window ending in it, which catches squares with periods
from ``2^k`` to twice that.  A catch is advanced word by word to both sides, and squares
of one period that touch merge into a run.  The steps of a level don't depend on each
other, so they are taken for all blocks of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS_AT_ONCE = 200_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _follow(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring windows as one."""
    x = (first ^ (first >> np.uint64(31))) * _ODD + second
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _merged_squares(hits: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last block, and period, of catches in consecutive blocks with one period."""
    block, period = (np.concatenate(x) for x in zip(*hits))
    order = np.lexsort((block, period))
    block, period = block[order], period[order]
    new = np.append(True, (period[1:] != period[:-1]) | (block[1:] != block[:-1] + 1))[:len(block)]
    return block[new], block[np.append(new[1:], True)[:len(block)]], period[new]


def catch_runs(words: np.ndarray, lengths: np.ndarray, least: int = 24, times: int = 3) -> np.ndarray:
    """Rows of start, end and smallest period of all runs in texts laid end to end.

    ``words`` are word hashes, each text followed by a value of its own;
    ``lengths`` the texts' sizes with it, in descending order.  A run has at
    least ``least`` words and repeats its period at least ``times`` times (3
    or more); it cannot be extended.  About 8 bytes a word and level are held.
    """
    ends = np.cumsum(lengths)
    block = 1 << ((least // 3).bit_length() - 1)
    windows, found = [words], [np.empty((0, 3), np.int64)]
    for _ in range(block.bit_length() - 1):
        windows.append(_follow(windows[-1][:-1 << len(windows) - 1], windows[-1][1 << len(windows) - 1:]))
    first = True
    while True:
        n = int(ends[np.searchsorted(-lengths, -times * block, "right") - 1]) if len(lengths) and lengths[0] >= times * block else 0
        if not n:
            break
        whole = windows[-1][:n - block + 1]
        table = np.append(whole, np.zeros(-len(whole) % block, np.uint64)).reshape(-1, block)
        caught = np.nonzero(table[:-1, :1] == table[1:])
        hits = [(caught[0], caught[1] + block)]
        if first:  # shorter periods recur within the block's own reach
            caught = np.nonzero(table[:, :1] == table[:, 1:])
            hits.append((caught[0], caught[1] + 1))
        start, end, period = _merged_squares(hits)
        start, end = start * block, (end + 1) * block
        for level in reversed(range(len(windows) - 1)):
            size, same = 1 << level, windows[level]
            at = np.minimum(end + period, len(same) - 1)
            end += size * ((end + period < len(same)) & (same[np.minimum(end, len(same) - 1)] == same[at]))
            at = np.maximum(start - size, 0)
            start -= size * ((start >= size) & (same[at] == same[at + period]))
        long = end + period - start >= np.maximum(least, times * period)
        found.append(np.stack([start, end + period, period], 1)[long])
        windows.append(_follow(whole[:-block], whole[block:]))
        block, first = 2 * block, False
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[::-1])]
    # A multiple of a run's period is caught too, over the same stretch.
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]]


def _collapse(texts: list[bytes | None], least: int, times: int) -> list[tuple[list[dict], bytes]]:
    """Runs of each text, and its words without the repeats."""
    split = [(t or b"").split() for t in texts]
    order = sorted(range(len(split)), key=lambda i: -len(split[i]))
    lengths = np.array([len(split[i]) + 1 for i in order], np.int64)
    ends = np.cumsum(lengths)
    words = np.zeros(lengths.sum(), np.uint64)
    for i, end, n in zip(order, ends.tolist(), lengths.tolist()):
        words[end - n:end - 1] = np.fromiter(map(xxhash.xxh3_64_intdigest, split[i]), np.uint64, n - 1)
        words[end - 1] = xxhash.xxh3_64_intdigest(b" %d" % i)
    runs = catch_runs(words, lengths, least, times)
    found: list[list[dict]] = [[] for _ in texts]
    for place, (start, end, period) in zip(np.searchsorted(ends, runs[:, 0], "right").tolist(), runs.tolist()):
        shift = int(ends[place] - lengths[place])
        found[order[place]].append({"start": start - shift, "length": end - start, "period": period})
    kept = []
    for own, runs_here in zip(split, found):
        runs_here.sort(key=lambda r: (r["start"], r["period"]))
        if runs_here:
            drop = np.zeros(len(own), bool)
            for r in runs_here:
                drop[r["start"] + r["period"]:r["start"] + r["length"]] = True
            own = [own[i] for i in np.flatnonzero(~drop)]
        kept.append(b" ".join(own))
    return list(zip(found, kept))


def repeats(text: Column, least: int = 24, times: int = 3) -> Column:
    """A struct of ``runs`` (start, length, period, in words) and ``collapsed`` of each whole text.

    Words end at ASCII white space and are compared as written.  Runs are
    ordered by start, then period.  ``collapsed`` joins the words by single spaces
    and keeps only the first period of every run.  Null and wordless texts have
    no runs and an empty ``collapsed``.
    """
    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, rows, at, size = batch.tolist(), [], 0, 0
            for i, t in enumerate(texts, 1):
                size += len(t or b"") // 5
                if size > WORDS_AT_ONCE or i == len(texts):
                    rows += _collapse(texts[at:i], least, times)
                    at, size = i, 0
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])
    return run(text.cast("binary"))
