"""Backfill: the alignment and screen as of every day of a span, in one job.

Instead of looping over run dates on the driver, every row carries its
``as_of`` key: catalog entries are fanned out to the run dates they precede,
the newest load is chosen per ``(as_of, entity)``, and alignment, the pair
join, ranking and the diverse top are all keyed by ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeparse import instant
from tidemark.operators import align as A
from tidemark.operators import correlate as K
from tidemark.plans.common import observations_of
from tidemark.session import materialize
from tidemark.sources import catalog as CAT
from tidemark.tables import Tables

RUN_COLUMNS = K.FINDING_COLUMNS + ["as_of", "rank", "in_top"]


def run_dates(first_day: dt.date, last_day: dt.date, at: dt.time) -> list[dt.datetime]:
    n = (last_day - first_day).days + 1
    return [dt.datetime.combine(first_day + dt.timedelta(days=i), at) for i in range(n)]


def chosen_loads_by_run(loads: DataFrame, as_ofs: list[dt.datetime]) -> DataFrame:
    """``as_of, load_ref`` of each entity's newest usable load as of each run.

    Each catalog entry is fanned out to the run dates at or after its write,
    with a generator over the short list of run dates (no join).
    """
    parsed = CAT.with_parsed_time(loads)
    dates = F.array(*[instant(a) for a in as_ofs])
    fanned = parsed.select("*", F.explode(F.filter(dates, lambda a: a >= F.col("ingestion_time")))
                           .alias("as_of"))
    cols = ["data_key", "original_key", "load_id"]
    best = F.max_by(F.struct(*cols), F.struct("ingestion_time", "load_key", "entry_id"))
    latest = fanned.groupBy("as_of", "source_id").agg(best.alias("e")).select(
        "as_of", "source_id", *[F.col(f"e.{c}").alias(c) for c in cols])
    ref = F.when(F.col("source_id").isin(list(CAT.UPLOAD_SOURCE_IDS)), F.col("original_key")) \
        .otherwise(F.col("load_id").cast("string"))
    return latest.where(F.col("data_key").isNotNull()).select("as_of", ref.alias("load_ref")) \
        .where(F.col("load_ref").isNotNull())


def backfill(spark: SparkSession, data_dir: str, first_day: dt.date, last_day: dt.date,
             at: dt.time, days: int, lags, threshold: float) -> DataFrame:
    t = Tables(spark, data_dir)
    as_ofs = run_dates(first_day, last_day, at)
    chosen = chosen_loads_by_run(t.loads, as_ofs)
    per_run = observations_of(t, chosen).join(chosen, "load_ref")
    end = F.date_trunc("hour", F.col("as_of")) + A.one_hour()
    start = end - F.make_dt_interval(F.lit(days))
    keys = ("as_of", "series", "source", "entity")
    o = A.with_series(per_run)
    tgt = o.where(F.col("source") == "market")
    drv = o.where(F.col("source") != "market")
    a = A.spread(A.asof_buckets(tgt, start, end, keys=keys), start, end, "ffill", keys=keys)
    d = A.spread(A.hourly_buckets(drv, "mean", keys=keys), start, end, "edge", keys=keys)
    al = materialize(a.drop("src_ts").unionByName(d.drop("src_ts")))
    found = K.screen(al, end, lags, threshold, keys=("as_of",))
    return found.select(*RUN_COLUMNS)
