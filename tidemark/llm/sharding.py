"""Reproducible global shuffle into shards with a computable place for every row.

Rows get global numbers 0 to n-1 in the order of a key.  A Feistel network
over the numbers is a permutation of them, and dealing the permuted numbers
round-robin gives each row its shard and its slot.  Nothing is stored: the
place of row ``i`` and the row at a place follow from ``(n, shards, seed)``.

The network works on pairs ``(left, right)`` with ``left < a`` and
``right < b``.  ``a * b`` may exceed ``n`` by a few numbers; a row that lands
beyond ``n`` walks on along its cycle until it is below ``n``.  As the walk
visits distinct numbers beyond ``n``, it ends after at most ``a * b - n``
further steps, so that many steps are always enough.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

ROUNDS = 4


def network_shape(n: int) -> tuple[int, int]:
    """Sides ``(a, b)`` near the root of ``n`` whose product exceeds it least."""
    root = max(1, math.isqrt(max(n, 1)))
    a = np.arange(max(1, root // 2), root + 1, dtype=np.int64)
    excess = -n % a
    best = int(a[len(a) - 1 - int(np.argmin(excess[::-1]))])
    return best, max(1, -(-n // best))


def _network(x: Column, a: int, b: int, seed: int, inverse: bool) -> Column:
    """One pass of the network; each round adds a hash of one side to the other."""
    def shift(side: Column, rnd: Column, size: int, which: int) -> Column:
        return F.pmod(F.xxhash64(side, rnd, F.lit(seed), F.lit(which)), F.lit(size).cast("long"))

    def forward(s: Column, rnd: Column) -> Column:
        left = F.pmod(s["l"] + shift(s["r"], rnd, a, 0), F.lit(a).cast("long"))
        right = F.pmod(s["r"] + shift(left, rnd, b, 1), F.lit(b).cast("long"))
        return F.struct(left.alias("l"), right.alias("r"))

    def backward(s: Column, rnd: Column) -> Column:
        right = F.pmod(s["r"] - shift(s["l"], rnd, b, 1), F.lit(b).cast("long"))
        left = F.pmod(s["l"] - shift(right, rnd, a, 0), F.lit(a).cast("long"))
        return F.struct(left.alias("l"), right.alias("r"))

    order = range(ROUNDS - 1, -1, -1) if inverse else range(ROUNDS)
    start = F.struct(F.call_function("div", x, F.lit(b)).cast("long").alias("l"),
                     F.pmod(x, F.lit(b).cast("long")).alias("r"))
    return F.aggregate(F.array(*[F.lit(r) for r in order]), start, backward if inverse else forward,
                       lambda s: s["l"] * F.lit(b).cast("long") + s["r"])


def permute(number: Column, n: int, seed: int = 0, inverse: bool = False) -> Column:
    """The permuted row number (or with ``inverse`` the original one), 0 to n-1."""
    a, b = network_shape(n)
    x = _network(number.cast("long"), a, b, seed, inverse)
    if a * b > n:
        x = F.aggregate(F.array_repeat(F.lit(0), a * b - n), x,
                        lambda y, _: F.when(y < n, y).otherwise(_network(y, a, b, seed, inverse)))
    return x


def number_rows(df: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Add ``row_number`` (long, from 0, gapless) in ``order``; also return the row count.

    Rows are range-partitioned and sorted in parallel and stored once in the
    shared checkpoint folder, so positions stay the same when tasks are rerun.
    Only one count per partition reaches the driver.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [F.col(c).asc_nulls_first() for c in order]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
              .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", "_rows", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    n = starts.agg(F.sum("_rows")).first()[0] or 0
    numbered = (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
                .withColumn("row_number", F.col("_start") + F.col("_at") - F.shiftleft("_part", 33)))
    return numbered.drop("_part", "_rows", "_start", "_at"), int(n)


def shard_rows(df: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard).

    Shard sizes differ by one row at most.  ``order`` should name columns that
    identify a row; rows equal in all of them are interchangeable.  Nulls sort
    first.  Columns of ``df`` named ``shard``, ``slot`` or ``row_number`` are
    replaced.  An empty table stays empty.
    """
    numbered, n = number_rows(df.drop("shard", "slot", "row_number"), order)
    place = permute(F.col("row_number"), n, seed) if n else F.col("row_number")
    return (numbered.withColumn("_place", place)
            .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
            .withColumn("slot", F.call_function("div", F.col("_place"), F.lit(shards)).cast("long"))
            .drop("_place", "row_number"))
