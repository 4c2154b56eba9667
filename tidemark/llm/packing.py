"""Pack tokenized documents into training sequences of fixed capacity.

Packing works in rounds.  Items are dealt to groups of bounded size, and each
group packs its own items best-fit: longest first, each into the fullest bin
that still takes it.  Bins that are nearly full are finished; the others become
items of the next round, where fewer groups meet bins from all over the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.bpe import Merger
from tidemark.llm.tables import Scratch

GROUP_ITEMS = 100_000


def cut_documents(docs: DataFrame, id_col: str, text_col: str, path: str, capacity: int,
                  end_id: int = 0) -> DataFrame:
    """Token pieces of all documents: ``doc_id``, ``piece``, ``start``, ``length``, ``tokens``.

    A document's ids end with ``end_id``, so null and empty texts have one
    token.  Only documents longer than ``capacity`` are cut.  ``tokens`` holds
    the ids as little-endian 32-bit numbers.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, known = Merger(path), {}
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            encoded = merger.encode(batch.column(1).to_pylist(), known)
            for doc, ids in zip(batch.column(0).to_pylist(), encoded):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, part))
                    size += len(part)
                if size > 16_000_000:
                    yield as_batch(rows)
                    rows, size = [], 0
            yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        columns = list(zip(*rows)) or [[]] * 5
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                               names=["doc_id", "piece", "start", "length", "tokens"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        run, "doc_id long, piece int, start long, length long, tokens binary")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: bin and offset of each item, and how full each bin is."""
    bins, offsets, fill = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free space
    sizes = 0  # bit r is set if a bin has r free
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if fits := sizes >> length:
            room = length + (fits & -fits).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                sizes &= ~(1 << room)
        else:
            at, room = len(fill), capacity
            fill.append(0)
        bins[i], offsets[i] = at, fill[at]
        fill[at] += length
        if left := room - length:
            with_room[left].append(at)
            sizes |= 1 << left
    return bins, offsets, np.array(fill, np.int64)


def _pack_group(level: int, capacity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Best-fit of one group; bin numbers hold the round and the group."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_deal", "_bin"], ignore_index=True)
        bins, at, fill = best_fit(pdf["_size"].to_numpy(), capacity)
        first = level << 56 | int(pdf["_group"].iloc[0]) << 28
        return pd.DataFrame({"_bin": pdf["_bin"], "_next": first + bins, "_add": at, "_fill": fill[bins]})
    return run


def pack(items: DataFrame, key: list[str], length: Column, capacity: int, nearly_full: float = 0.995,
         fan_in: int = 8) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to items of 1 to ``capacity`` tokens.

    ``key`` names columns that identify an item.  Items in a sequence follow
    each other without gaps.  Rows that repeat a key are packed one by one.
    Existing columns of the two names are replaced.  An empty table stays empty.

    Rounds end when one group holds all open bins, or when a new deal to as many
    groups joins fewer than one in twenty of them.
    """
    scratch = Scratch(items.sparkSession, "packing")
    items = scratch.store(items.drop("sequence_id", "offset").withColumn("_size", length.cast("long"))
                          .withColumn("_bin", F.monotonically_increasing_id()))
    placed = items.withColumn("_at", F.lit(0).cast("long"))
    rest = items.select("_bin", F.col("_size"), F.xxhash64(*key, "_bin").alias("_deal"))
    left = items.count()
    groups, level = -(-left // GROUP_ITEMS) or 1, 0

    while True:
        level += 1
        step = scratch.store(
            rest.withColumn("_group", F.pmod("_deal", F.lit(groups))).groupBy("_group")
            .applyInPandas(_pack_group(level, capacity), "_bin long, _next long, _add long, _fill long"))
        placed = (placed.join(step.select("_bin", "_next", "_add"), "_bin", "left")
                  .withColumn("_at", F.col("_at") + F.coalesce("_add", F.lit(0)))
                  .withColumn("_bin", F.coalesce("_next", "_bin")).drop("_next", "_add"))
        bins = step.where(F.col("_add") == 0).select("_next", "_fill")
        least = bins.agg(F.min("_fill")).first()[0] or capacity
        # A bin that even the emptiest one would overfill is finished too.
        open_bins = bins.where((F.col("_fill") < nearly_full * capacity) & (F.col("_fill") + least <= capacity))
        before, left = left, open_bins.count()
        if groups == 1 or not left:
            break
        rest = open_bins.select(F.col("_next").alias("_bin"), F.col("_fill").alias("_size"),
                                F.xxhash64("_next").alias("_deal"))
        fewer = max(-(-groups // fan_in), -(-left // GROUP_ITEMS))
        if fewer >= groups and left > 0.95 * before:  # bins dealt to other groups hardly find partners any more
            break
        groups = fewer
    return (placed.withColumnsRenamed({"_bin": "sequence_id", "_at": "offset"}).drop("_size"))
