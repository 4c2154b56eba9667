"""Near copies by SimHash fingerprints, found by exact comparison in tiles.

Distinct fingerprints are ordered by how many bits they have set and dealt into
tiles.  Two fingerprints within the radius cannot differ by more in that number,
so tile pairs that do are never formed.  Inside a pair of tiles the same rule is
applied to the bit counts of the four quarters of a fingerprint; what is left
is compared by exclusive-or and bit counts, block by block.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.tables import Scratch, lookup

#: Fingerprints in a tile, about 1 MB.
TILE = 1 << 17
PAIRS_AT_ONCE = 1 << 16
LINKS_AT_ONCE = 1 << 20
SEED = 42


def fingerprint(text: bytes | None, width: int = 4) -> int:
    """The 64 majority bits of the hashes of all word n-grams, repeats included.

    A to Z are lowered and words end at ASCII white space.  A text of fewer
    words is one n-gram; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    line = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b - 1], SEED) for a, b in zip(starts, starts[width:])),
                         "<u8", len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def simhash(text: Column, width: int = 4) -> Column:
    """The fingerprint of each whole text as a long; null texts have 0."""
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64))
    return run(text.cast("binary"))


def join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]``; ``root`` leads each node to the smallest of its group."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def tile_links(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles (or within one) at most ``radius`` bits apart.

    Each linked fingerprint is linked once, with the first of its group, so
    the result stays as small as the tiles however many pairs are close.
    """
    both = left if right is None else np.concatenate([left, right])
    side = np.arange(len(both)) >= len(left)
    quarters = np.bitwise_count(both.view(np.uint16).reshape(-1, 4)).astype(np.int8)
    order = np.lexsort([*quarters.T, side])
    both, quarters, side = both[order], quarters[order], side[order]
    heads = np.flatnonzero(np.append(True, (quarters[1:] != quarters[:-1]).any(1) | (side[1:] != side[:-1])))
    sizes = np.diff(np.append(heads, len(both)))
    counts = np.ascontiguousarray(quarters[heads].T)
    opposite = int(np.searchsorted(heads, len(left)))
    root, held, found = np.arange(len(both)), 0, []
    for i, (at, size) in enumerate(zip(heads[:opposite].tolist(), sizes.tolist())):
        past = i if right is None else opposite
        near = past + np.flatnonzero(sum(np.abs(c[past:] - c[i]) for c in counts) <= radius)
        if not len(near):
            continue
        n = sizes[near]
        others = np.repeat(heads[near] - np.cumsum(n) + n, n) + np.arange(n.sum())
        values, step = both[others], max(1, PAIRS_AT_ONCE // len(others))
        for row in range(at, at + size, step):
            apart = np.bitwise_count(both[row:min(row + step, at + size), None] ^ values)
            x, y = np.divmod(np.flatnonzero(apart <= radius), len(others))
            x, y = x + row, others[y]
            found.append((x[x != y], y[x != y]))
            held += len(found[-1][0])
            if held > LINKS_AT_ONCE:
                join_groups(root, *map(np.concatenate, zip(*found)))
                held, found = 0, []
    if found:
        join_groups(root, *map(np.concatenate, zip(*found)))
    linked = np.flatnonzero(root != np.arange(len(root)))
    return both[linked], both[root[linked]]


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4,
                radius: int = 4) -> DataFrame:
    """Groups of documents connected by fingerprints that differ in at most ``radius`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (a long)
    and ``component_id``, the smallest id reachable.  Null, empty and wordless
    texts have fingerprint 0 and are linked like any other.  Rows that repeat an
    id are kept, each with its own text; a group of null ids only has a null
    ``component_id``.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.store(docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col), width).alias("fingerprint")))
    each = scratch.store(prints.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("rows"), F.min("doc_id").alias("first"))
                         .withColumn("ones", F.bit_count("fingerprint")))

    # Tiles follow the order of the bit counts: of 65 counts, how many fingerprints lie below each.
    of_count = {r.ones: r["count"] for r in each.groupBy("ones").count().collect()}
    below = list(accumulate((of_count.get(n, 0) for n in range(65)), initial=0))
    at = lambda table, n: F.get(F.array(*[F.lit(x).cast("long") for x in table]), n)
    place = at(below, F.col("ones")) + F.pmod(F.xxhash64("fingerprint"), at(below, F.col("ones") + 1) - at(below, F.col("ones")))
    tiles = each.groupBy(F.floor(place / TILE).alias("tile")).agg(
        F.collect_list("fingerprint").alias("prints"), F.min("ones").alias("least"), F.max("ones").alias("most"))
    first = F.floor(at(below, F.greatest(F.col("least") - radius, F.lit(0))) / TILE)
    last = F.floor((at(below, F.least(F.col("most") + radius + 1, F.lit(65))) - 1) / TILE)
    met = tiles.withColumn("other", F.explode(F.sequence(first, last))).select(
        F.least("tile", "other").alias("x"), F.greatest("tile", "other").alias("y"), "prints")

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        sides = [np.asarray(p, np.int64).view(np.uint64) for p in pdf["prints"]]
        same = pdf["x"].iloc[0] == pdf["y"].iloc[0]
        if len(sides) == 1 and not same:  # the other tile holds nothing within the radius
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        a, b = tile_links(sides[0], None if same else sides[1], radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    groups = components(met.groupBy("x", "y").applyInPandas(compare, "a long, b long"))
    each = each.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = each.groupBy("component").agg(F.min("first").alias("component_id"))
    named = scratch.store(each.join(smallest, "component").select("fingerprint", "rows", "component_id"))
    return lookup(prints, named, "fingerprint", "rows").select("doc_id", "fingerprint", "component_id")
