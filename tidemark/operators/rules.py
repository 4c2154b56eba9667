"""Derive trading rules: which driver patterns came before rises or falls of a market.

A pattern is the level of a driver, as a quartile of its earlier values, over
the last hours.  Targets and drivers are hashed into blocks of series, and
hours into blocks of time; each tile adds up the returns after every pattern,
so only sums per pattern are shuffled, never a row per pair and hour.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.names import is_blacklisted, is_target
from tidemark.operators.direction import driver_state
from tidemark.operators.signals import hours, pack_tokens

TOKENS = [f"token_{i}" for i in range(4)]


def _hour() -> Column:
    """Hours since the epoch."""
    return (F.unix_seconds("ts") / 3600).cast("long").alias("h")


def driver_patterns(aligned: DataFrame, split, places: int = 6) -> DataFrame:
    """``series, ts`` and the tokens 0 to 3 of the last four hours, oldest first.

    ``aligned`` has a row for every series and hour.  A token is the number of
    the driver's quartiles before ``split`` that lie below its last known
    value.  Hours that lack one of the four have no row, nor have drivers
    without a value before ``split``.
    """
    state = driver_state(aligned.withColumn("value", F.round("value", places))).where("value IS NOT NULL")
    quartiles = state.where(F.col("ts") < split).groupBy("series").agg(
        *[F.expr(f"percentile_disc({k / 4}) WITHIN GROUP (ORDER BY value)").alias(f"q{k}") for k in (1, 2, 3)])
    token = sum((F.col("value") > F.col(f"q{k}")).cast("int") for k in (1, 2, 3))
    by_time = Window.partitionBy("series").orderBy("ts")
    back = [F.lag("token", n).over(by_time).alias(name) for n, name in zip((3, 2, 1, 0), TOKENS)]
    return state.join(quartiles, "series").select("series", "ts", token.alias("token")).select("series", "ts", *back).dropna()


def later_returns(aligned: DataFrame, suffix: str = "_close", horizon: int = 24) -> DataFrame:
    """``series, ts, r``: return of each target over the next ``horizon`` hours, where both values are known and the first isn't 0."""
    own = aligned.where(is_target(F.col("series")) & ~is_blacklisted(F.col("series")) & F.endswith("series", F.lit(suffix)))
    later = F.lead("value", horizon).over(Window.partitionBy("series").orderBy("ts"))
    return own.select("series", "ts", (F.try_divide(later, F.col("value")) - 1).alias("r")).where("r IS NOT NULL")


def _add_up(least: int):
    """Number and sum of the returns after each pattern, before and after the split, for all pairs of one tile.

    Patterns with fewer than ``least`` returns before the split are left out.
    """
    columns = ["market_factor", "environmental_factor", "pattern", "n", "total", "late_n", "late_total"]

    def run(returns: pd.DataFrame, patterns: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(returns) and len(patterns):
            returns = returns.sort_values("series")
            names, every = returns["series"].to_numpy(object), [*returns["h"], *patterns["h"]]
            first = min(h.min() for h in every)
            grid = np.full((max(h.max() for h in every) - first + 1, len(names)), np.nan)
            for i, (h, r) in enumerate(zip(returns["h"], returns["r"])):
                grid[h - first, i] = r
            for driver, h, code in zip(patterns["series"], patterns["h"], patterns["code"]):
                order = np.lexsort((h, code))
                codes, at = np.unique(code[order], return_index=True)
                r = grid[h[order] - first]
                own, place = np.unique(codes // 2, return_inverse=True)
                n, total = np.zeros((2, len(own), len(names)), np.int64), np.zeros((2, len(own), len(names)))
                n[codes % 2, place] = np.add.reduceat((~np.isnan(r)).astype(np.int64), at, axis=0)
                total[codes % 2, place] = np.add.reduceat(np.nan_to_num(r), at, axis=0)
                p, t = np.nonzero((n[0] >= least) & (n.sum(0) > 0))
                found.append((names[t], np.full(len(p), driver, object), own[p], n[0, p, t], total[0, p, t], n[1, p, t], total[1, p, t]))
        return pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*found)))), columns=columns)

    return run


def mine_rules(aligned: DataFrame, split, horizon: int = 24, min_support: int = 10, series_per_block: int = 64,
               hours_per_block: int = 4096) -> DataFrame:
    """One rule per target, driver and pattern that ``min_support`` or more training hours share.

    Training hours have their return before ``split``; hold-out hours start at
    or after it.  The action follows the sign of the mean training return.
    """
    late = F.when(F.col("ts") >= split, 1).when(F.col("ts") + hours(horizon) < split, 0)
    pattern = sum(F.col(t) * 4 ** (3 - i) for i, t in enumerate(TOKENS)).cast("int")
    patterns = driver_patterns(aligned, split).select("series", "ts", pattern.alias("pattern"), late.alias("late")).dropna()
    returns = later_returns(aligned, horizon=horizon)
    span = F.floor(_hour() / hours_per_block)
    size = aligned.agg(F.count_distinct(F.when(is_target(F.col("series")), F.col("series"))).alias("targets"),
                       F.count_distinct("series").alias("series"), (F.max(span) - F.min(span)).alias("more_spans")).first()
    blocks = lambda n: max(1, math.ceil(n / series_per_block))
    of_targets, of_drivers = blocks(size.targets), blocks(size.series - size.targets)
    own = lambda n: F.pmod(F.xxhash64("series"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def packed(df: DataFrame, value: Column) -> DataFrame:
        """One row per series and span, so that its copies for the tiles of the other side hold no name per hour."""
        known = df.groupBy("series", span.alias("span")).agg(F.collect_list(F.struct(_hour(), value.alias("v"))).alias("known"))
        return known.select("series", "span", F.col("known.h").alias("h"), F.col("known.v").alias("v"))

    r = packed(returns, F.col("r")).withColumnRenamed("v", "r").withColumn("of_target", own(of_targets))
    r = r.withColumn("of_driver", every(of_drivers))
    p = packed(patterns, F.col("pattern") * 2 + F.col("late")).withColumnRenamed("v", "code").withColumn("of_driver", own(of_drivers))
    p = p.withColumn("of_target", every(of_targets))
    r, p = r.toDF(*r.columns), p.toDF(*p.columns)  # both come from one table; new column ids tell them apart
    tile = ["span", "of_target", "of_driver"]
    # Where one span holds all hours, a pattern too rare in it needs no adding up.
    sums = r.groupBy(*tile).cogroup(p.groupBy(*tile)).applyInPandas(
        _add_up(0 if size.more_spans else min_support),
        "market_factor string, environmental_factor string, pattern int, n long, total double, late_n long, late_total double")
    mean = lambda total, n: F.try_divide(F.sum(total), F.sum(n))
    rules = sums.groupBy("market_factor", "environmental_factor", "pattern").agg(
        F.sum("n").alias("support"), mean("total", "n").alias("mean_return"),
        F.sum("late_n").alias("holdout_support"), mean("late_total", "late_n").alias("holdout_return"))
    action = F.when(F.col("mean_return") > 0, "buy").when(F.col("mean_return") < 0, "sell").otherwise("hold")
    tokens = [F.shiftright("pattern", 2 * (3 - i)).bitwiseAND(3).alias(t) for i, t in enumerate(TOKENS)]
    return rules.where(F.col("support") >= min_support).select(
        "market_factor", "environmental_factor", *tokens, action.alias("action"), "support", "mean_return",
        "holdout_support", "holdout_return")


def save_rules(rules: DataFrame, path: str) -> None:
    """Write the rules to a new folder in the order of their packed tokens, so that a lookup reads few row groups."""
    keyed = rules.withColumn("rule_key", pack_tokens([F.col(t) for t in TOKENS]))
    keyed.repartitionByRange("rule_key").sortWithinPartitions("rule_key").write.parquet(path)


def saved_rules(spark: SparkSession, path: str, tokens: tuple[int, int, int, int] | None = None) -> DataFrame:
    """The saved rules, or those of the given four tokens."""
    rules = spark.read.parquet(path)
    if tokens:
        rules = rules.where(F.col("rule_key") == pack_tokens([F.lit(t) for t in tokens]))
    return rules.drop("rule_key")
