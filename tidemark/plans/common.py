"""Shared defaults and inputs of the jobs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import align as A
from tidemark.operators import observations as O
from tidemark.session import materialize
from tidemark.tables import Tables

# Default run time of the alignment and analysis jobs: the end of the landed
# span.  Every job takes ``as_of`` as a parameter; nothing reads the clock.
DEFAULT_AS_OF = dt.datetime(2025, 11, 14, 23, 30, 0)
SPINE_DAYS = 30
# The whole landed span, for jobs over the full history.
HISTORY_START = dt.datetime(2025, 9, 15)
HISTORY_END = dt.datetime(2025, 11, 15)


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return O.build_observations(t.bars, t.weather, t.ephemeris, t.uploads)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per series and time across all loads, the newest load winning."""
    t = Tables(spark, data_dir)
    feeds = [O.weather_observations(t.weather), O.planetary_observations(t.ephemeris), O.upload_observations(t.uploads)]
    others = O.history_observations(reduce(DataFrame.unionByName, feeds), t.loads)
    return O.market_history(t.bars, t.loads).unionByName(others)


def observations_of(t: Tables, refs: DataFrame, *, planetary: bool = False) -> DataFrame:
    """Observations of the loads whose ``load_ref`` is in ``refs``.

    The raw tables are filtered before any parsing, so loads that no one asked
    for are neither parsed nor shuffled.  Adaptive execution broadcasts the
    chosen loads when their measured size is small.
    """
    ids = refs.select(F.col("load_ref").try_cast("bigint").alias("load_id")).where(F.col("load_id").isNotNull())
    keys = refs.select(F.col("load_ref").alias("file_key"))
    parts = [O.market_observations(t.bars.join(ids, "load_id", "left_semi")),
             O.weather_observations(t.weather.join(ids, "load_id", "left_semi")),
             O.upload_observations(t.uploads.join(keys, "file_key", "left_semi"))]
    if planetary:
        parts.append(O.planetary_observations(t.ephemeris.join(ids, "load_id", "left_semi")))
    obs = parts[0]
    for p in parts[1:]:
        obs = obs.unionByName(p)
    return obs


def payloads(spark: SparkSession, data_dir: str, *, planetary: bool = False,
             only_success: bool = False, as_of=None) -> DataFrame:
    """Observations of each entity's newest usable load.

    Alignment leaves planetary data out by default, as the ephemeris payload
    is a text block and not part of the hourly grid of the screen.
    """
    t = Tables(spark, data_dir)
    refs = O.chosen_loads(t.loads, only_success=only_success, as_of=as_of)
    obs = observations_of(t, refs, planetary=planetary)
    return O.latest_payloads(obs, t.loads, only_success=only_success, as_of=as_of)


def aligned(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
            days: int = SPINE_DAYS, edge_fill: bool = True) -> tuple[DataFrame, dt.datetime, dt.datetime]:
    """The alignment job's long table with its spine bounds."""
    start, end = A.spine_bounds(as_of, days)
    al = A.align_hourly(payloads(spark, data_dir), start, end, edge_fill=edge_fill)
    return materialize(al), start, end


def aligned_history(spark: SparkSession, data_dir: str, start: dt.datetime = HISTORY_START,
                    end: dt.datetime = HISTORY_END) -> DataFrame:
    """Every series from all loads on the hourly grid of the whole history."""
    return materialize(A.align_hourly(history(spark, data_dir), start, end))
