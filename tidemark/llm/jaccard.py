"""Join documents whose sets of word n-grams are similar by the Jaccard measure.

Two sets of at least 80 % similarity share 80 % of the larger one.  So if each
set's n-grams are put in one common order, rare ones first, their first quarters
have several n-grams in common.  Only these short lists of rare n-grams are shuffled;
texts that meet in fewer cannot be similar.

Texts that do meet, directly or through others, are searched together in blocks
of bounded size as a T-occurrence problem, by the DivideSkip method: for each
text, the short inverted lists of its n-grams are merged and counted, texts
that can still reach the required overlap are looked up in the long lists by
binary search, and those that reach it are linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import distinct
from tidemark.llm.components import components
from tidemark.llm.tables import Scratch, dense_table

BLOCK_SETS = 2000
#: Buckets of the tables that are sent to all tasks.  They order n-grams and skip
#: texts early; sharing a bucket costs time, never a link.
BUCKETS = 1 << 24
#: One n-gram in so many is listed beyond the least number.  Similar sets then share
#: several listed n-grams, and texts that share a single one by accident drop out.
SPARE = 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of a text.

    A to Z are lowered and words end at ASCII white space.  A text of fewer
    words is one n-gram; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = (total ^ h[i:len(h) - width + 1 + i]) * _ODD
        total ^= total >> np.uint64(29)
    return distinct(total)


def set_name(grams: np.ndarray) -> int:
    """A 64-bit hash that stands for a whole set; copies of a text share it."""
    return xxhash.xxh3_64_intdigest(grams.tobytes())


def required(n: int, percent: int) -> int:
    """Overlap that a set of ``n`` needs with any set similar to it."""
    return -(-n * percent // 100)


def divide_skip(sets: list[np.ndarray], percent: int, block: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all similar sets, as few as connect them.

    With ``block``, only sets of different blocks are compared.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    grams = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    order = np.argsort(grams, kind="stable")
    heads = np.flatnonzero(np.append(True, np.diff(grams[order]) != 0)) if len(grams) else np.empty(0, int)
    lengths = np.diff(np.append(heads, len(grams)))
    of_gram = np.empty(len(grams), np.int64)
    of_gram[order] = np.repeat(np.arange(len(heads)), lengths)
    lists = owner[order]
    ends = np.cumsum(sizes)
    root = np.arange(len(sets))
    links = []
    for q in range(len(sets)):
        own = of_gram[ends[q] - sizes[q]:ends[q]]
        own = own[lengths[own] > 1]
        need = required(int(sizes[q]), percent)
        if not need or len(own) < need:
            continue
        own = own[np.argsort(lengths[own], kind="stable")]
        apart = min(need - 1, int(need / (math.log2(lengths[own[-1]]) + 1)))
        short, long = own[:len(own) - apart], own[len(own) - apart:]
        n = lengths[short]
        merged = lists[np.repeat(heads[short] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        count = np.bincount(merged, minlength=len(sets))
        near = np.flatnonzero(count >= need - apart)
        near = near[(near > q) & (root[near] != root[q])]
        if block is not None:
            near = near[block[near] != block[q]]
        count = count[near]
        for k, g in enumerate(long):
            if not len(near):
                break
            there = lists[heads[g]:heads[g] + lengths[g]]
            count = count + (there[np.minimum(np.searchsorted(there, near), len(there) - 1)] == near)
            able = count >= need - (apart - k - 1)
            near, count = near[able], count[able]
        alike = near[100 * count >= percent * (sizes[q] + sizes[near] - count)]
        for other in alike:
            if root[other] != root[q]:
                links.append((q, int(other)))
                root[root == root[other]] = root[q]
    return links


def _scan(docs: DataFrame, width: int) -> DataFrame:
    """Per document its set's size and hash; besides, n-grams that recur within a batch."""
    names = ["doc_id", "n", "set", "gram", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, width) for t in batch["text"].to_pylist()]
            none = pa.nulls(len(sets), pa.int64())
            found = np.array([set_name(s) for s in sets], np.uint64).view(np.int64)
            yield pa.record_batch([batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(found),
                                   none, none], names=names)
            grams = np.concatenate([np.empty(0, np.uint64), *sets])
            grams.sort()
            again = distinct(grams[1:][grams[1:] == grams[:-1]])
            times = np.searchsorted(grams, again, "right") - np.searchsorted(grams, again)
            none = pa.nulls(len(again), pa.int64())
            yield pa.record_batch([none, none, none, pa.array(again.view(np.int64)), pa.array(times)], names=names)
    return docs.mapInArrow(run, "doc_id long, n long, set long, gram long, times long")


def _first_grams(docs: DataFrame, width: int, percent: int, weights: Broadcast) -> DataFrame:
    """The rarest n-grams of each set: as many as surely hold one of any similar set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            grams, names = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
            for text in batch["text"].to_pylist():
                own = shingles(text, width)
                name = set_name(own)
                if not len(own) or name in done:
                    continue
                done.add(name)
                weight = weights.value[(own % np.uint64(BUCKETS)).astype(np.int64)]
                keep = len(own) - required(len(own), percent) + 1 + len(own) // SPARE
                grams.append(own[np.argsort(weight, kind="stable")[:keep]])
                names.append(np.full(keep, name, np.uint64))
            yield pa.record_batch([pa.array(np.concatenate(x).view(np.int64)) for x in (grams, names)], names=["gram", "set"])
    return docs.select("text").mapInArrow(run, "gram long, set long")


def _only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` that may have a ``doc_id`` of ``wanted``, by a table of fixed size.

    It keeps most texts that are not needed from being shuffled; the join that
    follows removes the rest.
    """
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS))
    table = dense_table(wanted.select(bucket.alias("bucket")).distinct().withColumn("value", F.lit(1)), BUCKETS)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def may_be(buckets: pd.Series) -> pd.Series:
        return pd.Series(shared.value[buckets.to_numpy()] > 0)
    return docs.where(may_be(bucket))


def _places(sets: DataFrame, percent: int) -> DataFrame:
    """Where each set is searched, so that similar ones meet in groups of bounded size.

    Small components share groups.  Sets of a large one meet by size: with
    classes a factor of ``100 / percent`` wide, similar sets are in one class or
    in neighbouring ones.  Groups that are still too large are dealt into
    blocks, and every two blocks meet.
    """
    sizes = sets.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    small = F.col("size") <= BLOCK_SETS
    total = sizes.where(small).agg(F.sum("size")).first()[0] or 0
    shelf = F.pmod(F.xxhash64("component"), F.lit(-(-total * 2 // BLOCK_SETS) or 1))
    level = F.floor(F.log(F.col("n").cast("double")) / math.log(100 / percent) if percent < 100 else F.col("n")).cast("long")
    found = sets.join(sizes, "component").select(
        "doc_id", "set", F.when(small, shelf).otherwise(F.col("component")).alias("area"),
        F.explode(F.when(small, F.array(F.lit(-9).cast("long"))).otherwise(F.array(level, level + 1))).alias("region"))
    counts = found.groupBy("area", "region").agg(F.count(F.lit(1)).alias("size"))
    blocks = F.when(F.col("region") == -9, 1).otherwise(F.ceil(F.col("size") / BLOCK_SETS)).cast("int")
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    return (found.join(counts.withColumn("blocks", blocks), ["area", "region"]).withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("doc_id", "set", "area", "region", "block",
                    F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                      percent: int = 80) -> DataFrame:
    """Groups of documents connected by ``100 * |A & B| >= percent * |A | B|``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links.  Null and wordless
    texts have 0 n-grams and are linked with nothing.  Null ids are left out;
    rows that repeat an id are kept, each with its own text.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "similar")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    scan = scratch.store(_scan(docs, width))
    sets = scan.where("doc_id is not null").select("doc_id", "n", "set")
    often = (scan.where("gram is not null").groupBy(F.pmod("gram", F.lit(BUCKETS)).alias("bucket"))
             .agg(F.least(F.lit(255), F.ceil(12 * F.log2(1 + F.sum("times")))).alias("value")))
    weights = spark.sparkContext.broadcast(dense_table(often, BUCKETS))
    listed = _first_grams(docs, width, percent, weights)

    # n-grams listed for several sets, of sets with enough of them for any similar set.
    # A similar set may be smaller, and so list fewer; its least size counts.
    listed = scratch.store(listed.distinct())
    several = listed.groupBy("gram").agg(F.min("set").alias("a"), F.max("set").alias("b")).where("a != b")
    met = scratch.store(listed.join(several, "gram", "left_semi"))
    least = F.floor(F.ceil(F.col("n") * percent / 100) / SPARE) + 1
    able = (met.groupBy("set").agg(F.count(F.lit(1)).alias("met"))
            .join(sets.select("set", "n").distinct(), "set").where(F.col("met") >= least))
    met = met.join(able, "set", "left_semi")
    first = met.groupBy("gram").agg(F.min("set").alias("b"))
    meets = met.join(first, "gram").select(F.col("set").alias("a"), "b")
    areas = components(meets)

    one_each = scratch.store(
        sets.where("n > 0").groupBy("set", "n").agg(F.min("doc_id").alias("doc_id"))
        .join(areas.withColumnRenamed("node", "set"), "set"))
    placed = _places(one_each, percent)

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        lists = [shingles(t, width) for t in pdf["text"]]
        names = pdf["set"].to_numpy()
        # Where an id is repeated, it may come with another text.
        own = np.flatnonzero(np.array([set_name(s) for s in lists], np.uint64).view(np.int64) == names)
        across = pdf["x"].iloc[0] != pdf["y"].iloc[0]
        links = divide_skip([lists[i] for i in own], percent, pdf["block"].to_numpy()[own] if across else None)
        names = names[own]
        return pd.DataFrame([(names[a], names[b]) for a, b in links], columns=["a", "b"]).astype("int64")

    texts = _only(docs, one_each).join(placed, "doc_id")
    links = texts.groupBy("area", "region", "x", "y").applyInPandas(search, "a long, b long")
    groups = components(links)
    named = (sets.where("n > 0").join(groups.withColumnRenamed("node", "set"), "set", "left")
             .withColumn("group", F.coalesce("component", "set")))
    first = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    linked = named.join(first, "group").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return linked.unionByName(sets.where("n = 0").select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))
