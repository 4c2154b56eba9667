"""Put series on a common hourly UTC grid (the spine).

The spine is ``[end - days, end]`` with ``end`` the hour after ``as_of``
truncated to the hour; 30 days give 721 hours.  Series are first reduced to
one row per series and hour bucket (partial aggregation absorbs minute data
and hot series), then one window per series spreads the buckets over the
spine.  Nothing joins series to the spine: each bucket row generates the spine
hours up to the next bucket, so the work is proportional to the output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.names import qualify_series
from tidemark.functions.stats import exact_mean
from tidemark.functions.timeparse import ceil_hour, instant

def one_hour():
    """A one-hour interval literal."""
    return F.expr("INTERVAL 1 HOUR")

# How each source family is put on the grid when alignment follows the
# documented per-source policy.
DEFAULT_POLICIES = {"market": "ffill", "planetary": "ffill", "geomagnetic": "max",
                    "schumann": "mean", "gcp": "mean"}


def spine_bounds(as_of: dt.datetime, days: int = 30) -> tuple[dt.datetime, dt.datetime]:
    """``(start, end)`` of the spine for ``as_of`` (naive UTC or aware)."""
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    end = as_of.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
    return end - dt.timedelta(days=days), end


def hours_between(start: dt.datetime, end: dt.datetime) -> int:
    return int((end - start).total_seconds() // 3600) + 1


def time_spine(spark: SparkSession, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One row per hour from ``start`` to ``end`` inclusive."""
    n = hours_between(start, end)
    return spark.range(n).select(
        (instant(start) + F.make_dt_interval(F.lit(0), F.col("id"))).alias("ts"))


def with_series(obs: DataFrame) -> DataFrame:
    """Add ``series`` = ``source_entity_metric`` lower-cased, spaces as ``_``."""
    return obs.withColumn("series", qualify_series(F.col("source"), F.col("entity"), F.col("metric")))


def as_ts(x) -> Column:
    """A spine bound given as a datetime or as a per-row Column."""
    return x if isinstance(x, Column) else instant(x)


def _seq(lo: Column, hi: Column) -> Column:
    return F.when(lo <= hi, F.sequence(lo, hi, one_hour())).otherwise(F.array().cast("array<timestamp>"))


def spread(buckets: DataFrame, start: dt.datetime, end: dt.datetime, mode: str,
           keys=("series", "source", "entity")) -> DataFrame:
    """Spread bucket rows ``(keys, b, v[, src_ts])`` over every spine hour.

    ``mode``:
      * ``ffill`` - hour h takes the bucket at or before h (backward as-of);
      * ``edge``  - hour h takes bucket h; the series' last bucket is also
        copied one hour forward and its first one hour back;
      * ``none``  - hour h takes bucket h only.
    Every series with any bucket gets exactly one row per spine hour.
    """
    s, e = as_ts(start), as_ts(end)
    if "src_ts" not in buckets.columns:
        buckets = buckets.withColumn("src_ts", F.lit(None).cast("timestamp"))
    w = Window.partitionBy(*keys).orderBy("b")
    staged = buckets.select(*keys, "b", "v", "src_ts",
                            F.lag("b").over(w).alias("prev"), F.lead("b").over(w).alias("next"))
    b, v, nxt, prv = F.col("b"), F.col("v"), F.col("next"), F.col("prev")
    own = _seq(F.greatest(b, s), F.least(F.coalesce(nxt - one_hour(), e), e))
    null_d = F.lit(None).cast("double")
    null_t = F.lit(None).cast("timestamp")
    if mode == "ffill":
        own_v = F.transform(own, lambda t: F.struct(t.alias("ts"), v.alias("value"),
                                                    F.col("src_ts").alias("src_ts")))
    elif mode == "edge":
        own_v = F.transform(own, lambda t: F.struct(
            t.alias("ts"),
            F.when((t == b) | ((t == b + one_hour()) & nxt.isNull()), v).otherwise(null_d).alias("value"),
            null_t.alias("src_ts")))
    elif mode == "none":
        own_v = F.transform(own, lambda t: F.struct(
            t.alias("ts"), F.when(t == b, v).otherwise(null_d).alias("value"), null_t.alias("src_ts")))
    else:
        raise ValueError(f"unknown spread mode {mode!r}")
    pre = F.when(prv.isNull(), _seq(s, F.least(b - one_hour(), e))).otherwise(
        F.array().cast("array<timestamp>"))
    if mode == "edge":
        pre_v = F.transform(pre, lambda t: F.struct(
            t.alias("ts"), F.when(t == b - one_hour(), v).otherwise(null_d).alias("value"),
            null_t.alias("src_ts")))
    else:
        pre_v = F.transform(pre, lambda t: F.struct(
            t.alias("ts"), null_d.alias("value"), null_t.alias("src_ts")))
    out = staged.select(*keys, F.explode(F.concat(pre_v, own_v)).alias("p"))
    return out.select(*keys, "p.ts", "p.value", "p.src_ts")


def asof_buckets(obs: DataFrame, start: dt.datetime, end: dt.datetime,
                 keys=("series", "source", "entity")) -> DataFrame:
    """Last observation per series and as-of bucket (the first hour at or after it).

    Observations before the spine fold into its first hour and those after it
    into one bucket past the end, so history outside the spine costs one row
    per series.  Null values are kept: an as-of match on a null reading is null.
    """
    s, e = as_ts(start), as_ts(end)
    b = F.least(F.greatest(ceil_hour(F.col("ts")), s), e + one_hour())
    # Plain numbers are hashed; to pick a struct, Spark would sort all observations.
    return obs.groupBy(*keys, b.alias("b")).agg(F.max_by("value", "ts").alias("v"), F.max("ts").alias("src_ts"))


def hourly_buckets(obs: DataFrame, how: str = "mean",
                   keys=("series", "source", "entity")) -> DataFrame:
    """One row per series and hour ``[h, h + 1)`` with a non-null value."""
    agg = {"mean": exact_mean("value"), "max": F.max("value")}[how]
    return (obs.where(F.col("value").isNotNull())
            .groupBy(*keys, F.date_trunc("hour", F.col("ts")).alias("b"))
            .agg(agg.alias("v")))


def resample_mean(obs: DataFrame) -> DataFrame:
    """Hourly mean and count of every series over its whole history."""
    return (with_series(obs).where(F.col("value").isNotNull())
            .groupBy("series", "source", F.date_trunc("hour", F.col("ts")).alias("hour"))
            .agg(exact_mean("value").alias("value"), F.count("value").alias("n")))


def align_asof(obs: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Backward as-of value of every series at each spine hour, no age limit."""
    obs = with_series(obs)
    return spread(asof_buckets(obs, start, end), start, end, "ffill")


def align_hourly(payloads: DataFrame, start: dt.datetime, end: dt.datetime,
                 edge_fill: bool = True, target_source: str = "market") -> DataFrame:
    """The alignment job's table: ``series, source, entity, ts, value``.

    Target (market) series are aligned as-of; all other series by hourly mean,
    with one-hour edge copies unless ``edge_fill`` is false.
    """
    obs = with_series(payloads)
    tgt = obs.where(F.col("source") == target_source)
    drv = obs.where(F.col("source") != target_source)
    a = spread(asof_buckets(tgt, start, end), start, end, "ffill")
    d = spread(hourly_buckets(drv, "mean"), start, end, "edge" if edge_fill else "none")
    return a.drop("src_ts").unionByName(d.drop("src_ts"))


def align_by_policy(payloads: DataFrame, start: dt.datetime, end: dt.datetime,
                    policies: dict | None = None) -> DataFrame:
    """Align each source by its own policy (``ffill``, ``max`` or ``mean``)."""
    policies = dict(DEFAULT_POLICIES if policies is None else policies)
    obs = with_series(payloads)
    parts = []
    for how in sorted(set(policies.values())):
        srcs = [s for s, p in policies.items() if p == how]
        sub = obs.where(F.col("source").isin(srcs))
        if how == "ffill":
            parts.append(spread(asof_buckets(sub, start, end), start, end, "ffill"))
        else:
            parts.append(spread(hourly_buckets(sub, how), start, end, "none"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.drop("src_ts")


def common_range_spine(payloads: DataFrame) -> DataFrame:
    """Hours from the latest source start (rounded up) to the earliest end (rounded down)."""
    per = payloads.groupBy("source").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    rng = per.agg(ceil_hour(F.max("lo")).alias("lo"), F.date_trunc("hour", F.min("hi")).alias("hi"))
    return rng.select(F.explode(_seq(F.col("lo"), F.col("hi"))).alias("ts"))


def find_gaps(aligned: DataFrame) -> DataFrame:
    """Maximal runs of null spine hours per series, with the series' coverage."""
    w_run = Window.partitionBy("series").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy("series")
    staged = aligned.select(
        "series", "ts", "value",
        F.count("value").over(w_run).alias("grp"),
        (F.count("value").over(w_all) / F.count(F.lit(1)).over(w_all)).alias("coverage"))
    return (staged.where(F.col("value").isNull())
            .groupBy("series", "grp")
            .agg(F.min("ts").alias("gap_start"), F.max("ts").alias("gap_end"),
                 F.count(F.lit(1)).alias("hours"), F.first("coverage").alias("coverage"))
            .drop("grp"))


def merge_wide(aligned: DataFrame, spine: DataFrame | None = None) -> DataFrame:
    """One row per hour and one column per series (an export format).

    The column list is the short sorted list of series names; the pivot is a
    single aggregation by hour.
    """
    names = sorted(r[0] for r in aligned.select("series").distinct().collect())
    wide = aligned.groupBy("ts").pivot("series", names).agg(F.first("value"))
    if spine is not None:
        wide = spine.join(wide, "ts", "left")
    return wide.orderBy("ts")


def alignment_stats(aligned: DataFrame, n_hours: int) -> DataFrame:
    """Run summary: spine hours, series and ``(source, entity)`` pairs aligned."""
    return aligned.agg(
        F.lit("success").alias("status"),
        F.lit(n_hours).cast("bigint").alias("n_hours"),
        F.count_distinct("series").alias("n_series"),
        F.count_distinct("source", "entity").alias("entity_count"))
