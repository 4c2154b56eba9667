"""Document fingerprints that tell which paragraphs differ between two versions.

A text is cut into short paragraphs, each hashed to 64 bits.  An invertible
Bloom lookup sketch adds every digest to three cells holding a count, a sum of
digests and a sum of check values.  Subtracting the sketches of two versions
cancels what they share.  Cells left with a single digest give it away; taking
it out of its other cells frees further ones, until all differing digests are
recovered.  If digests remain stuck, the sketches are built again with more
cells.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.arrays import distinct

CELLS = 24
GROWTH = 4
PAIRS_AT_ONCE = 500
_HASHES = 3


def _mix(x: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit mixer: multiply and shift, wrapping around."""
    x = (x ^ np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def paragraph_digests(text: str | None, every: int = 8, longest: int = 64) -> np.ndarray:
    """Digests of the paragraphs of a text, repeats numbered so that all differ.

    A paragraph ends at a line end.  Long lines are cut further, after words
    whose last bytes hash to a multiple of ``every`` and after ``longest``
    words at the latest, so an edit changes only the pieces it touches.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    b = np.frombuffer(raw, np.uint8)
    gaps = np.flatnonzero((b == 32) | (b == 10))
    if not len(gaps):
        return np.array([xxhash.xxh3_64_intdigest(raw)] if raw else [], np.uint64)
    tail = sum(b[np.maximum(gaps - i, 0)].astype(np.uint32) * f for i, f in ((1, 131), (2, 31), (3, 7)))
    cut = (b[gaps] == 10) | ((tail * np.uint32(2654435761) >> np.uint32(16)) % every == 0)
    run = np.arange(len(gaps)) - np.maximum.accumulate(np.where(cut, np.arange(len(gaps)), -1))
    ends = [*gaps[cut | (run % longest == 0) & (run > 0)].tolist(), len(raw)]
    digests, seen, at = [], {}, 0
    for end in ends:
        if piece := raw[at:end].strip():
            d = xxhash.xxh3_64_intdigest(piece)
            seen[d] = again = seen.get(d, -1) + 1
            digests.append(xxhash.xxh3_64_intdigest(b"%s\0%d" % (piece, again)) if again else d)
        at = end
    return distinct(np.array(digests, np.uint64))  # a digest held twice could never be peeled


def _add(cells: tuple[np.ndarray, ...], keys: np.ndarray, owner: np.ndarray, sign: np.ndarray, m: int) -> None:
    """Add digests, or with sign -1 take them away, in the cells of their sketch."""
    u_sign, check = sign.astype(np.int64).view(np.uint64), _mix(keys, 99)
    for h in range(_HASHES):
        at = owner * m + h * (m // _HASHES) + (_mix(keys, h + 1) % np.uint64(m // _HASHES)).astype(np.int64)
        np.add.at(cells[0], at, sign)
        np.add.at(cells[1], at, keys * u_sign)
        np.add.at(cells[2], at, check * u_sign)


def _empty(n: int) -> tuple[np.ndarray, ...]:
    return np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)


def _flat(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All digests in one array, and whose they are."""
    return (np.concatenate([np.empty(0, np.uint64), *sets]),
            np.repeat(np.arange(len(sets)), [len(s) for s in sets]))


def sketch_text(digests: np.ndarray) -> str:
    """The smallest sketch of a text as hexadecimal text: equal texts, equal fingerprints."""
    cells = _empty(CELLS)
    keys = np.asarray(digests, np.uint64)
    _add(cells, keys, np.zeros(len(keys), np.int64), np.ones(len(keys), np.int64), CELLS)
    return b"".join([(cells[0] & 0xFFFF).astype("<u2").tobytes(), cells[1].astype("<u8").tobytes(),
                     (cells[2] >> np.uint64(32)).astype("<u4").tobytes()]).hex()


def peel(left: list[np.ndarray], right: list[np.ndarray], cells: int = CELLS) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pair of digest sets: the digests only left has, and only right has.

    All pairs are worked on at once.  Pairs that get stuck go on with
    ``GROWTH`` times as many cells.
    """
    n = len(left)
    result: list = [None] * n
    todo = np.arange(n)
    while len(todo):
        sketch = _empty(len(todo) * cells)
        for side, sign in ((left, 1), (right, -1)):
            keys, owner = _flat([side[i] for i in todo])
            _add(sketch, keys, owner, np.full(len(keys), sign, np.int64), cells)
        found: list[tuple[np.ndarray, ...]] = []
        while True:
            single = np.flatnonzero(np.abs(sketch[0]) == 1)
            sign = sketch[0][single]
            u_sign = sign.view(np.uint64)
            keys = sketch[1][single] * u_sign
            pure = sketch[2][single] * u_sign == _mix(keys, 99)
            keys, sign, owner = keys[pure], sign[pure], single[pure] // cells
            if not len(keys):
                break
            _, first = np.unique(_mix(keys, 7) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15),
                                 return_index=True)
            keys, sign, owner = keys[first], sign[first], owner[first]
            _add(sketch, keys, owner, -sign, cells)
            found.append((keys, sign, owner))
        stuck = (sketch[0].reshape(len(todo), cells) != 0).any(1) | (sketch[1].reshape(len(todo), cells) != 0).any(1)
        keys, sign, owner = (np.concatenate([np.empty(0, k), *(f[i] for f in found)])
                             for i, k in enumerate((np.uint64, np.int64, np.int64)))
        order = np.argsort(owner, kind="stable")
        bounds = np.searchsorted(owner[order], np.arange(len(todo) + 1))
        for j in np.flatnonzero(~stuck):
            own = order[bounds[j]:bounds[j + 1]]
            result[todo[j]] = (keys[own[sign[own] > 0]], keys[own[sign[own] < 0]])
        todo, cells = todo[stuck], cells * GROWTH
    return result


def _sets(column: pd.Series) -> list[np.ndarray]:
    """Digest sets of a column of digests or of texts."""
    return [paragraph_digests(x) if x is None or isinstance(x, str) else np.asarray(x, np.int64).view(np.uint64)
            for x in column]


def digests(text: Column) -> Column:
    """Paragraph digests of a text as an array of longs; null counts as empty."""
    @F.pandas_udf("array<long>")
    def run(s: pd.Series) -> pd.Series:
        return pd.Series([paragraph_digests(t).view(np.int64) for t in s], dtype=object)
    return run(text)


def fingerprint(found: Column) -> Column:
    """The fingerprint of a text, from the text itself or its digests."""
    @F.pandas_udf("string")
    def run(s: pd.Series) -> pd.Series:
        return pd.Series([sketch_text(d) for d in _sets(s)], dtype=object)
    return run(found)


def compare(left: Column, right: Column) -> Column:
    """What differs between two versions, each given as a text or by its digests.

    A struct of ``likeness`` (share of paragraphs that both have, 0 to 1; two
    empty texts are alike), ``removed`` and ``added`` (the recovered digests
    that only the left or only the right version has).
    """
    @F.pandas_udf("likeness double, removed array<long>, added array<long>")
    def run(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        rows = []
        for at in range(0, len(a), PAIRS_AT_ONCE):
            left, right = (_sets(s.iloc[at:at + PAIRS_AT_ONCE]) for s in (a, b))
            rows += [(1 - (len(x) + len(y)) / max(1, len(p) + len(q)), x.view(np.int64), y.view(np.int64))
                     for p, q, (x, y) in zip(left, right, peel(left, right))]
        return pd.DataFrame(rows, columns=["likeness", "removed", "added"])
    return run(left, right)
