"""How far a lead-lag correlation stands out from chance.

Hourly series drift, so even unrelated ones correlate.  Turning a driver around
the time axis keeps its drift but breaks any link with the target; the share of
such shifts that correlate at least as strongly is a p-value.  With thousands of
pairs tried, p-values are then adjusted for false discoveries.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timeparse import instant
from tidemark.operators.align import hours_between

EQUAL = 1e-9


def _direct(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Pearson r of each row of ``x`` and ``y`` over the places known in both; nan where either is constant."""
    both = ~(np.isnan(x) | np.isnan(y))
    n = both.sum(1, keepdims=True)
    varies = [np.where(both, v, -np.inf).max(1) > np.where(both, v, np.inf).min(1) for v in (x, y)]
    x, y = (np.where(both, v - np.where(both, v, 0).sum(1, keepdims=True) / n, 0.0) for v in (x, y))
    r = (x * y).sum(1) / np.sqrt((x * x).sum(1) * (y * y).sum(1))
    return np.where(varies[0] & varies[1], r, np.nan)


def shifted_correlations(target: np.ndarray, drivers: np.ndarray, shifts: np.ndarray, min_pairs: int = 10) -> np.ndarray:
    """Pearson r of ``target[h]`` and ``driver[(h - s) % hours]`` per driver and shift; nan where undefined.

    Unknown hours are nan.  All shifts of a pair come from a few Fourier
    transforms of the values, their squares and masks.
    """
    def parts(v: np.ndarray) -> tuple[np.ndarray, ...]:
        known = ~np.isnan(v)
        level = np.where(known, v, 0).sum(-1, keepdims=True) / np.maximum(known.sum(-1, keepdims=True), 1)
        v = np.where(known, v - level, 0.0)
        scale = np.sqrt((v * v).sum(-1, keepdims=True) / np.maximum(known.sum(-1, keepdims=True), 1))
        v = v / np.where(scale > 0, scale, 1.0)
        return tuple(np.fft.rfft(a) for a in (known.astype(float), v, v * v))

    (mt, t, tt), (md, d, dd) = parts(target), parts(drivers)
    turn = lambda a, b: np.fft.irfft(a * np.conj(b), len(target))[..., shifts]
    with np.errstate(invalid="ignore", divide="ignore"):
        n = np.round(turn(mt, md))
        sx, sy = turn(t, md), turn(mt, d)
        cxx, cyy = turn(tt, md) - sx * sx / n, turn(mt, dd) - sy * sy / n
        r = (turn(t, d) - sx * sy / n) / np.sqrt(cxx * cyy)
        # Where little variation is left, rounding errors count; these are few and done one by one.
        unsure = np.argwhere((n >= min_pairs) & ~((cxx > 1e-4 * n) & (cyy > 1e-4 * n)))
        for part in np.array_split(unsure, len(unsure) // 2048 + 1):
            back = (np.arange(len(target)) - shifts[part[:, 1], None]) % len(target)
            r[part[:, 0], part[:, 1]] = _direct(np.broadcast_to(target, back.shape), drivers[part[:, 0, None], back])
    return np.where(n >= min_pairs, r, np.nan)


def shift_p_values(profile: DataFrame, aligned: DataFrame, start: dt.datetime, end: dt.datetime,
                   first_shift: int = 25, series_per_block: int = 64) -> DataFrame:
    """``profile`` with ``shifts`` (how many have a defined r) and ``p_value``.

    ``profile`` holds one row per target, driver and lag with its unrounded
    ``correlation``.  Shifts run from ``first_shift`` hours to as many before a
    full turn.  Series meet in blocks of bounded size.
    """
    hours = hours_between(start, end)
    shifts = np.arange(first_shift, hours - first_shift + 1)
    hour = ((F.unix_seconds("ts") - F.unix_seconds(instant(start))) / 3600).cast("int")
    series = aligned.where(F.col("value").isNotNull()).groupBy("series").agg(
        F.collect_list(F.struct(hour.alias("h"), "value")).alias("known"))
    series = series.select("series", F.col("known.h").alias("h"), F.col("known.value").alias("v"))
    count = profile.select(F.count_distinct("market_factor"), F.count_distinct("environmental_factor")).first()
    blocks = [max(1, math.ceil(n / series_per_block)) for n in count]
    block = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
    pairs = profile.groupBy("market_factor", block("environmental_factor", blocks[1]).alias("b")).agg(
        F.collect_list(F.struct("environmental_factor", "correlation", "lag_hours", "sample_size")).alias("rows"))
    targets = pairs.join(series.withColumnRenamed("series", "market_factor"), "market_factor").withColumn(
        "a", block("market_factor", blocks[0]))
    drivers = series.join(profile.select(F.col("environmental_factor").alias("series")).distinct(), "series").select(
        "*", block("series", blocks[1]).alias("b"), F.explode(F.sequence(F.lit(0), F.lit(blocks[0] - 1))).alias("a"))

    # Both sides hold columns of one table; fresh column ids keep them apart.
    targets, drivers = (df.toDF(*df.columns) for df in (targets, drivers))

    def grid(pdf: pd.DataFrame) -> np.ndarray:
        values = np.full((len(pdf), hours), np.nan)
        for row, h, v in zip(values, pdf["h"], pdf["v"]):
            row[h] = v
        return values

    def compare(tdf: pd.DataFrame, ddf: pd.DataFrame) -> pd.DataFrame:
        place = {s: i for i, s in enumerate(ddf["series"])}
        values, out = grid(ddf), []
        for name, target, rows in zip(tdf["market_factor"], grid(tdf), tdf["rows"]):
            by_chance = np.abs(shifted_correlations(target, values, shifts))
            for r in rows:
                own = by_chance[place[r["environmental_factor"]]]
                defined = int((~np.isnan(own)).sum())
                reach = int((own >= abs(r["correlation"]) - EQUAL).sum())
                out.append((name, r["environmental_factor"], r["correlation"], r["lag_hours"], r["sample_size"],
                            defined, (1 + reach) / (1 + defined)))
        return pd.DataFrame(out, columns=names)

    names = ["market_factor", "environmental_factor", "correlation", "lag_hours", "sample_size", "shifts", "p_value"]
    return targets.groupBy("a", "b").cogroup(drivers.groupBy("a", "b")).applyInPandas(
        compare, "market_factor string, environmental_factor string, correlation double, lag_hours int, "
                 "sample_size bigint, shifts int, p_value double")


def adjust_for_discoveries(tests: DataFrame, level: float = 0.05) -> DataFrame:
    """Add ``q_value``, the p-value adjusted for false discoveries over all rows, and ``significant``.

    A shift test has few possible p-values, however many rows there are, so
    the running minimum goes over their counts.
    """
    counts = tests.groupBy("p_value").agg(F.count(F.lit(1)).alias("rows"))
    up = Window.orderBy("p_value")
    ranked = counts.select("p_value", F.sum("rows").over(up).alias("upto"), F.sum("rows").over(Window.partitionBy()).alias("all"))
    least = F.min(F.col("p_value") * F.col("all") / F.col("upto")).over(Window.orderBy(F.desc("p_value")))
    adjusted = ranked.select("p_value", F.least(F.lit(1.0), F.greatest("p_value", least)).alias("q_value"))
    return tests.join(adjusted, "p_value").withColumn("significant", F.col("q_value") <= level)
