"""Geomagnetic storm episodes, followed as readings arrive.

The state of a day is its storm readings, the greatest value per time, so repeated
loads change nothing and late ones count like any other.  Whenever a day
changes, its stretches of storm readings are reported anew; after each batch the
table of episodes, which may span days, is published as a new version.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.sources import sinks
from tidemark.sources import weather as W
from tidemark.streaming.uploads import _read_stream, _run

FEED = "planetary_k_index_1m"
STORM_KP = 5.0
GAP_SECONDS = 3 * 3600
STRETCH = "day date, first long, last long, peak_kp double, peak long, readings long"
EPISODE = "start_ts timestamp, end_ts timestamp, peak_kp double, peak_ts timestamp, readings long"


def storm_readings(weather: DataFrame, least: float = STORM_KP) -> DataFrame:
    """``at`` (microseconds since 1970) and ``kp`` of all minute readings at storm level."""
    kp = F.col("estimated_kp")
    return W.parse_weather(weather.where(F.col("feed") == FEED)).where(kp >= least).select(
        F.to_date("ts").alias("day"), F.unix_micros("ts").alias("at"), kp.alias("kp"))


def _day_stretches(gap_seconds: int):
    def update(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = dict(zip(*state.get)) if state.exists else {}
        before = dict(known)
        for part in parts:
            for at, kp in zip(part["at"].tolist(), part["kp"].tolist()):
                known[at] = max(kp, known.get(at, kp))
        if known == before:
            return
        times = sorted(known)
        state.update((times, [known[t] for t in times]))
        groups = [[times[0]]]
        for last, t in zip(times, times[1:]):
            if t - last > gap_seconds * 1_000_000:
                groups.append([])
            groups[-1].append(t)
        rows = []
        for g in groups:
            peak = max(g, key=lambda t: (known[t], -t))
            rows.append((key[0], g[0], g[-1], known[peak], peak, len(g)))
        yield pd.DataFrame(rows, columns=["day", "first", "last", "peak_kp", "peak", "readings"])
    return update


def join_stretches(stretches: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Episodes from the stretches of single days; those at most the gap apart are one.

    A day has few stretches, as each is followed by a gap, so their number is
    bounded by the length of the history, not by the readings.
    """
    order = Window.orderBy("first")
    new = F.coalesce(F.col("first") - F.lag("last").over(order) > gap_seconds * 1_000_000, F.lit(True))
    numbered = stretches.withColumn("new", new).withColumn("episode", F.sum(F.col("new").cast("int")).over(order))
    time = F.timestamp_micros
    return numbered.groupBy("episode").agg(
        time(F.min("first")).alias("start_ts"), time(F.max("last")).alias("end_ts"), F.max("peak_kp").alias("peak_kp"),
        time(F.max_by("peak", F.struct("peak_kp", -F.col("peak")))).alias("peak_ts"),
        F.sum("readings").alias("readings")).drop("episode")


def storm_stream(spark: SparkSession, source_path: str, out_root: str, checkpoint: str, schema,
                 glob: str | None = None, files_per_batch: int | None = None, available_now: bool = True):
    """Keep the storm episodes under ``out_root`` current as weather loads arrive."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        updates = os.path.join(out_root, "days")
        batch.write.mode("overwrite").parquet(os.path.join(updates, f"batch_id={batch_id}"))
        days = spark.read.schema(f"{STRETCH}, batch_id long").parquet(updates)
        newest = days.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
        sinks.publish_version(join_stretches(days.join(newest, ["day", "batch_id"])), os.path.join(out_root, "episodes"))

    days = storm_readings(_read_stream(spark, source_path, schema, glob, files_per_batch)).groupBy("day").applyInPandasWithState(
        _day_stretches(GAP_SECONDS), STRETCH, "at array<long>, kp array<double>", "update", GroupStateTimeout.NoTimeout)
    return _run(days.writeStream.outputMode("update").foreachBatch(publish), checkpoint, available_now)


def storm_episodes(spark: SparkSession, out_root: str) -> DataFrame:
    """The episodes as last published; none before the first load."""
    path = sinks.current_version(spark, os.path.join(out_root, "episodes"))
    return spark.read.parquet(path) if path else spark.createDataFrame([], EPISODE)
