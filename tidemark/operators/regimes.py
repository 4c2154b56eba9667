"""Market regimes: codebook tokens per hour and nearest past regimes.

``state_tokens`` quantises each hour's standardised vector of all series with
MLlib k-means (a plain vector-quantisation codebook).  ``similar_regimes``
compares symbolic-word sequences by normalised compression distance, one pair
of time blocks of a series at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize

HOUR = 3_600_000_000  # microseconds
BLOCK_HOURS = 720


def standardized(aligned: DataFrame) -> DataFrame:
    """``series, ts, z``: value standardised over the series' known hours; 0
    where unknown or where the series is constant."""
    w = Window.partitionBy("series")
    mean, sd = F.avg("value").over(w), F.stddev_pop("value").over(w)
    z = F.when(sd > 0, (F.col("value") - mean) / sd)
    return aligned.select("series", "ts", F.coalesce(z, F.lit(0.0)).alias("z"))


def hour_vectors(aligned: DataFrame) -> DataFrame:
    """``ts, features``: one dense vector per hour, series in name order."""
    z = standardized(aligned)
    per_hour = z.groupBy("ts").agg(F.sort_array(F.collect_list(F.struct("series", "z"))).alias("v"))
    return per_hour.select("ts", array_to_vector(F.transform("v", lambda s: s["z"])).alias("features"))


def state_tokens(aligned: DataFrame, k: int = 256, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """``ts, token`` with ``token`` in ``[0, k)``: the nearest codebook centre.

    Seeding can find fewer than ``k`` centres where few hours lie far apart, so it then
    takes more steps.  Only the solver by rows also works where fewer than ``k`` hours differ.
    """
    vec = materialize(hour_vectors(aligned))
    n = vec.count()
    if n < k:
        raise ValueError(f"a codebook of {k} tokens needs at least {k} hours, got {n}")
    for steps in (2, 10):
        model = KMeans(k=k, seed=seed, maxIter=max_iter, initSteps=steps, solver="row",
                       featuresCol="features", predictionCol="token").fit(vec)
        if len(model.clusterCenters()) == k:
            break
    return model.transform(vec).select("ts", F.col("token").cast("int"))


def regime_texts(words: DataFrame, context: int = 24) -> DataFrame:
    """``series, window_start, text``: the words of ``context`` consecutive
    windows starting at ``window_start``, joined in time order."""
    w = Window.partitionBy("series").orderBy("window_start").rowsBetween(0, context - 1)
    staged = words.select("series", "window_start", F.collect_list("word").over(w).alias("ws"))
    return staged.where(F.size("ws") == context).select(
        "series", "window_start", F.array_join("ws", "").alias("text"))


def nearest_texts(k: int, gap: int):
    """Function for one pair of blocks: the ``k`` nearest earlier texts of each query.

    Equal pairs of texts are compressed once.  The function is built here so that
    it travels to the workers by value and does not need this package there.
    """
    def nearest(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        import zlib

        def length(text: str) -> int:
            return len(zlib.compress(text.encode("utf-8"), 9))

        block = blocks.iloc[0]
        starts, found = np.asarray(block["starts"]), []
        texts, text_of = np.unique(np.asarray(block["texts"], object), return_inverse=True)
        own = np.array([length(t) for t in texts])
        known: dict[str, np.ndarray] = {}
        for at, text in zip(block["query_starts"], block["query_texts"]):
            n = int(np.searchsorted(starts, at - gap, "right"))
            if text not in known:
                known[text] = np.full(len(texts), np.nan)
            ncd = known[text]
            new = np.unique(text_of[:n])
            new = new[np.isnan(ncd[new])]
            if len(new):
                c, both = length(text), np.array([length(text + t) for t in texts[new]])
                ncd[new] = (both - np.minimum(c, own[new])) / np.maximum(c, own[new])
            best = np.argsort(ncd[text_of[:n]], kind="stable")[:k]
            found += [(key[0], at, starts[b], ncd[text_of[b]]) for b in best]
        return pd.DataFrame(found, columns=["series", "query", "match", "ncd"])

    return nearest


def similar_regimes(words: DataFrame, queries: int | None = None, k: int = 5, context: int = 24,
                    span_hours: int = 24) -> DataFrame:
    """For every regime of every series, the ``k`` nearest earlier regimes of
    the same series by normalised compression distance.

    Candidates end before the query starts.  ``queries`` limits the search to
    the latest regimes of each series.  Regimes are compared in blocks of
    ``BLOCK_HOURS``, so a long history gives more tasks, not longer ones.
    """
    latest = Window.partitionBy("series").orderBy(F.col("window_start").desc())
    asked = F.lit(True) if queries is None else F.row_number().over(latest) <= queries
    texts = regime_texts(words, context).select(
        "series", F.unix_micros("window_start").alias("at"), "text", asked.alias("asked"))
    row = F.struct("at", "text", "asked")
    blocks = materialize(texts.groupBy("series", F.floor(F.col("at") / (BLOCK_HOURS * HOUR)).alias("block"))
                         .agg(F.sort_array(F.collect_list(row)).alias("rows")))
    wanted = F.filter("rows", lambda r: r["asked"])
    q = blocks.select("series", F.col("block").alias("query_block"), wanted["at"].alias("query_starts"),
                      wanted["text"].alias("query_texts")).where(F.size("query_starts") > 0)
    c = blocks.select("series", "block", F.col("rows.at").alias("starts"), F.col("rows.text").alias("texts"))
    # Pairs are few bytes but much work: with a stated count, adaptive execution does not put them in one task.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pair = ["series", "query_block", "block"]
    scored = (q.join(c, "series").where(F.col("block") <= F.col("query_block")).repartition(tasks, *pair).groupBy(*pair)
              .applyInPandas(nearest_texts(k, (span_hours + context - 1) * HOUR),
                             "series string, query long, match long, ncd double"))
    w = Window.partitionBy("series", "query").orderBy("ncd", "match")
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "series", F.timestamp_micros("query").alias("query_start"),
        F.timestamp_micros("match").alias("match_start"), "ncd", "rank")
