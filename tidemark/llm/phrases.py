"""Mine phrases whose words occur together far more often than chance, by dynamic itemset counting.

The corpus is stored as word numbers in a few shards, which are scanned in turn, over
and over.  Single words are counted from the start.  As soon as both the first and
the last words of a longer phrase have reached the threshold, however early in a
cycle, the phrase is counted too, for exactly one full cycle from the next shard
on.  So lengths are interleaved instead of taking a pass each, and every count is complete.

Which phrases have reached the threshold is kept in a table of fixed size,
indexed by hash, that all tasks get.  Phrases sharing an entry are counted without
need, never wrongly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import Scratch, dense_table

SHARDS = 2
BUCKETS = 1 << 24
ROW_WORDS = 1000
NAMED_FROM = 16
WORDS_AT_ONCE = 500_000
COUNTS_AT_ONCE = 4_000_000
_ENDS = bytes.maketrans(b".,;:!?\n\v\f\r", b"." * 10)
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Numbers(dict):
    """Hashes of the words of one language; new ones are noted in ``names``."""

    def __init__(self, lang: str) -> None:
        super().__init__({b".": 0})
        self.lang, self.names = lang.encode("utf-8", "surrogatepass") + b"\0", []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = xxhash.xxh3_64_intdigest(self.lang + word) >> 1
        self.names.append((number, word))
        return number


def _number_words(docs: DataFrame) -> DataFrame:
    """The corpus as arrays of word hashes, with 0 between pieces; in shard ``SHARDS``, hashes and how they are written."""
    def rows(known: dict[str, Numbers], langs: list[str], texts: list[bytes | None]) -> Iterator[pa.RecordBatch]:
        of_lang: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(langs, texts):
            tokens = (text or b"").lower().translate(_ENDS).replace(b".", b" . ").split()
            numbers = known.setdefault(lang, Numbers(lang))
            of_lang.setdefault(lang, []).append(
                np.append(np.fromiter(map(numbers.__getitem__, tokens), np.uint64, len(tokens)), np.uint64(0)))
        for lang, parts in of_lang.items():
            words = np.concatenate(parts)
            gaps = np.flatnonzero(words == 0) + 1
            ends = np.unique(gaps[np.searchsorted(gaps, np.arange(min(ROW_WORDS, len(words)), len(words) + 1, ROW_WORDS))])
            ends = np.unique(np.append(ends, len(words)))
            arrays = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(words.view(np.int64)))
            n = len(ends)
            shard = (np.arange(n) + len(texts)) % SHARDS
            yield pa.record_batch([pa.array([lang] * n), pa.array(shard, pa.int32()), arrays,
                                   pa.nulls(n, pa.list_(pa.binary()))], names=names)
            new, known[lang].names = known[lang].names, []
            ends = pa.array(np.minimum(np.arange(0, len(new) + ROW_WORDS, ROW_WORDS), len(new)), pa.int32())
            ids = pa.ListArray.from_arrays(ends, pa.array(np.array([i for i, _ in new], np.int64)))
            own = pa.ListArray.from_arrays(ends, pa.array([w for _, w in new], pa.binary()))
            yield pa.record_batch([pa.array([lang] * len(ids), pa.string()), pa.array(np.full(len(ids), SHARDS), pa.int32()), ids, own],
                                  names=names)
            if len(known[lang]) > WORDS_AT_ONCE:
                del known[lang]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Numbers] = {}
        for batch in batches:
            langs, texts, at, size = *(batch[c].to_pylist() for c in ("lang", "text")), 0, 0
            for i, text in enumerate(texts, 1):
                size += len(text or b"") // 5
                if size > WORDS_AT_ONCE or i == len(texts):
                    yield from rows(known, langs[at:i], texts[at:i])
                    at, size = i, 0
    names = ["lang", "shard", "words", "written"]
    return docs.mapInArrow(run, "lang string, shard int, words array<long>, written array<binary>")


def phrases_in(words: np.ndarray, reached: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each length, where it has started: the phrases, their first and last words, and the step they started in.

    Phrases are named by 63-bit hashes; the sign bit marks the longest ones.

    ``reached`` holds for each bucket one more than the step in which a phrase
    of it came to the threshold, or 0.  A phrase starts when the phrases one word
    shorter at both its ends have started and reached the threshold.
    """
    at = np.flatnonzero(words)
    gram, since = words[at], np.zeros(len(at), np.uint8)
    yield gram, gram, gram, since
    for length in range(2, longest + 1):
        turn = _entries(reached, gram)
        both = np.flatnonzero((at[1:] == at[:-1] + 1) & (turn[1:] > 0) & (turn[:-1] > 0))
        since = np.maximum(since, turn)
        since = np.maximum(since[both], since[both + 1])
        first, last, at = gram[both], gram[both + 1], at[both]
        gram = (first ^ (first >> np.uint64(31))) * _ODD + words[at + length - 1]
        gram = (gram ^ (gram >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        gram = gram >> np.uint64(1) | np.uint64((length == longest) << 63)
        yield gram, first, last, since


def _entries(table: np.ndarray, gram: np.ndarray) -> np.ndarray:
    return table[(gram % np.uint64(len(table))).astype(np.int64)]


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The word arrays of a task, some at a time."""
    for batch in batches:
        words = batch["words"].flatten().to_numpy().view(np.uint64)
        ends = np.append(0, np.flatnonzero(words == 0) + 1)
        cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, len(words), WORDS_AT_ONCE)), len(ends) - 1))
        yield from (words[a:b] for a, b in zip(ends[cuts[:-1]], ends[cuts[1:]]))


def _sums(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    gram, n = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(gram)
    gram = gram[order]
    heads = np.flatnonzero(np.append(True, gram[1:] != gram[:-1])[:len(gram)])
    return gram[heads], np.add.reduceat(n[order], heads) if len(heads) else n


def _count(shard: DataFrame, shared: Broadcast, step: int, longest: int) -> DataFrame:
    """Counts of all phrases that are in their cycle in this step."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for words in _portions(batches):
            own = np.concatenate([gram[step < since.astype(np.int64) + SHARDS]
                                  for gram, _, _, since in phrases_in(words, shared.value, longest)])
            held.append(_sums([(own, np.ones(len(own), np.int64))]))
            if sum(len(g) for g, _ in held) > COUNTS_AT_ONCE:
                held = [_sums(held)]
                if len(held[0][0]) > COUNTS_AT_ONCE // 2:
                    yield table(held.pop())
        if held:
            yield table(_sums(held))
    table = lambda x: pa.record_batch([pa.array(x[0].view(np.int64)), pa.array(x[1])], names=["gram", "n"])
    return shard.select("words").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _parts(words: DataFrame, reached: Broadcast, wanted: Broadcast, longest: int) -> DataFrame:
    """Length, first words and last words of all phrases with an entry in ``wanted``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.uint64)
        for portion in _portions(batches):
            for length, (gram, first, last, _) in enumerate(phrases_in(portion, reached.value, longest), 1):
                hit = np.flatnonzero(_entries(wanted.value, gram))
                new, at = np.unique(gram[hit], return_index=True)
                at = hit[at[~np.isin(new, seen, assume_unique=True)]]
                seen = np.concatenate([seen, gram[at]])
                yield pa.record_batch([pa.array(x[at].view(np.int64)) for x in (gram, first, last)]
                                      + [pa.array(np.full(len(at), length, np.int32))], names=["gram", "first", "last", "length"])
    return words.select("words").mapInArrow(run, "gram long, first long, last long, length int").distinct()


def _table_of(grams: DataFrame) -> np.ndarray:
    buckets = grams.select(F.col("gram").bitwiseAND(BUCKETS - 1).alias("bucket")).distinct()
    return dense_table(buckets.withColumn("value", F.lit(1)), BUCKETS)


def count_phrases(scratch: Scratch, words: DataFrame, longest: int, least: int) -> DataFrame:
    """``gram``, ``first``, ``last``, ``length`` and count ``n`` of all phrases that occur ``least`` times."""
    send = words.sparkSession.sparkContext.broadcast
    reached = np.zeros(BUCKETS, np.uint8)
    steps: list[DataFrame] = []
    final = 0  # the last step in which counting of a phrase starts
    total = lambda tables: (reduce(DataFrame.unionByName, tables).groupBy("gram").agg(F.sum("n").alias("n"))
                            .where(F.col("n") >= least))
    while len(steps) < final + SHARDS:
        step = len(steps)
        shared = send(reached)
        steps.append(scratch.store(_count(words.where(F.col("shard") == step % SHARDS), shared, step, longest)))
        shared.destroy()
        # A phrase still being counted has all its counts in the last cycle.
        new = (_table_of(total(steps[-SHARDS:]).where("gram >= 0")) > 0) & (reached == 0)
        if new.any():
            reached, final = np.where(new, np.uint8(step + 1), reached), step + 1
    often = scratch.store(total(steps))
    # A small share of the corpus names most phrases, so that only a few tasks name each; the rest names what is left.
    shared, few = send(reached), F.pmod(F.xxhash64("words"), F.lit(NAMED_FROM)) == 0
    found, left = [], often
    for portion in (words.where(few), words.where(~few)):
        wanted = send(_table_of(left))
        found.append(scratch.store(_parts(portion, shared, wanted, longest).join(left, "gram")))
        wanted.destroy()
        left = often.join(found[0], "gram", "left_anti")
    shared.destroy()
    return found[0].unionByName(found[1])


def collocations(docs: DataFrame, lang: Column, text: Column, longest: int = 5, least: int = 100,
                 percent: int = 100) -> DataFrame:
    """All phrases of 2 to ``longest`` words that occur at least ``least`` times in their language.

    Returns ``lang``, ``phrase``, its count ``a``, and of the cut into two parts
    that scores lowest (the earliest of equal ones) the parts' counts ``l`` and ``r``, with ``n`` words in the
    language and ``score``, ``1000 * a * n / (l * r)`` rounded down.

    A to Z are lowered; phrases end at punctuation and line ends, words at spaces
    and tabs.  A phrase is left out when a longer one around it occurs at least
    ``percent`` of a hundred times as often.  Null languages count as ``und``,
    null texts as empty.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    stored = scratch.store(_number_words(docs.select(F.coalesce(lang.cast("string"), F.lit("und")).alias("lang"),
                                                     text.cast("binary").alias("text"))), "shard")
    words = stored.where(F.col("shard") < SHARDS)
    totals = words.groupBy("lang").agg(F.sum(F.size(F.array_remove("words", 0))).cast("long").alias("words"))
    counts = count_phrases(scratch, words, longest, least)

    named = stored.where(F.col("shard") == SHARDS).select("lang", F.explode(F.arrays_zip("words", "written")).alias("w"))
    named = named.select(F.col("w.words").alias("gram"), "lang", F.col("w.written").cast("string").alias("phrase"))
    level = counts.where("length = 1").join(named.distinct(), "gram").select(
        "gram", "lang", "phrase", "n", F.array().cast("array<long>").alias("before"), F.array().cast("array<long>").alias("after"))
    levels = []
    for length in range(2, longest + 1):
        # The counts of a phrase's beginnings and endings follow from those of the phrases one word shorter.
        head = level.select(F.col("gram").alias("first"), "lang", "phrase", F.concat("before", F.array("n")).alias("before"))
        tail = level.select(F.col("gram").alias("last"), F.substring_index("phrase", " ", -1).alias("word"),
                            F.concat(F.array("n"), F.col("after")).alias("after"))
        level = scratch.store(counts.where(F.col("length") == length).join(head, "first").join(tail, "last").select(
            "gram", "first", "last", "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "n", "before", "after"))
        levels.append(level)
    found = reduce(DataFrame.unionByName, levels)
    around = (found.select(F.explode(F.array("first", "last")).alias("gram"), F.col("n").alias("longer"))
              .groupBy("gram").agg(F.max("longer").alias("longer")))
    found = (found.join(around, "gram", "left").where(F.coalesce(100 * F.col("longer") < percent * F.col("n"), F.lit(True)))
             .join(totals, "lang"))
    cut = F.expr("""array_min(transform(arrays_zip(before, after), (c, k) -> struct(
        cast(1000 * n AS decimal(19, 0)) * cast(words AS decimal(19, 0)) div (cast(c.before AS decimal(19, 0)) * cast(c.after AS decimal(19, 0))) AS score,
        k, c.before AS l, c.after AS r)))""")
    return found.withColumn("cut", cut).select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("words").alias("n"), "cut.score")


def best_collocations(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` phrases of each language by score, count and text, with their ``rank``."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
