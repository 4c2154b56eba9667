"""Dashboard views: entity summaries, previews and snapshot info."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import sqltext as Q
from tidemark.operators.ranking import first_k_per_group
from tidemark.plans import common as C
from tidemark.session import scratch_path
from tidemark.sources import catalog as CAT
from tidemark.sources.bars import BAR_FIELDS
from tidemark.tables import Tables

PREVIEW_BARS = 100
PREVIEW_FEED_ROWS = 50

# Reference SQL: the same results stated directly over the raw tables.
_LATEST_MARKET_ROWS = (
    "SELECT r.* FROM (" + Q.market_load_rows() + ") r JOIN (" + Q.latest_entries() + ") e "
    "ON e.load_id = r.load_id AND e.data_key IS NOT NULL AND starts_with(e.source_id, 'market_')")

ENTITY_SUMMARY_SQL = (
    "SELECT entity, count(DISTINCT ts) AS n_rows, max(ts) AS last_ts, arg_max(close, ts) AS last_close "
    "FROM (" + _LATEST_MARKET_ROWS + ") GROUP BY entity")

PREVIEW_BARS_SQL = (
    "SELECT entity, CAST(row_number() OVER (PARTITION BY entity ORDER BY ts DESC) AS INTEGER) AS pos, ts, "
    "coalesce(open, 0) AS open, coalesce(high, 0) AS high, coalesce(low, 0) AS low, "
    "coalesce(close, 0) AS close, CAST(coalesce(volume, 0) AS DOUBLE) AS volume "
    "FROM (" + _LATEST_MARKET_ROWS + ") QUALIFY pos <= 100")

PREVIEW_FEEDS_SQL = (
    "WITH e AS (SELECT substr(source_id, 13) AS feed, load_id FROM (" + Q.latest_entries() + ") "
    "WHERE data_key IS NOT NULL AND starts_with(source_id, 'geomagnetic_')), "
    "w AS (SELECT DISTINCT w.* FROM weather w JOIN e ON w.feed = e.feed AND w.load_id = e.load_id) "
    "SELECT feed, row_in_load, time_tag, kp_index, k_index, flux FROM w "
    "QUALIFY row_number() OVER (PARTITION BY feed ORDER BY row_in_load) <= 50")


def _latest_market(spark, data_dir) -> DataFrame:
    return C.payloads(spark, data_dir).where(F.col("source") == "market")


def entity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market entity in its newest load: bar count and last close."""
    mk = _latest_market(spark, data_dir)
    return mk.groupBy("entity").agg(
        F.count_distinct("ts").alias("n_rows"),
        F.max("ts").alias("last_ts"),
        F.max_by(F.when(F.col("metric") == "close", F.col("value")),
                 F.when(F.col("metric") == "close", F.col("ts"))).alias("last_close"))


def preview_bars(spark: SparkSession, data_dir: str, k: int = PREVIEW_BARS) -> DataFrame:
    """Newest ``k`` bars per market entity of its latest load, nulls shown as 0."""
    mk = _latest_market(spark, data_dir)
    wide = mk.groupBy("entity", "ts").agg(*[
        F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in BAR_FIELDS])
    day = F.floor(F.unix_seconds("ts") / 86400)
    top = first_k_per_group(wide, ["entity"], [F.col("ts").desc()], day, k, "pos",
                            descending_buckets=True)
    return top.select("entity", F.col("pos").cast("int"), "ts",
                      *[F.coalesce(F.col(m), F.lit(0.0)).cast("double").alias(m) for m in BAR_FIELDS])


def preview_feeds(spark: SparkSession, data_dir: str, k: int = PREVIEW_FEED_ROWS) -> DataFrame:
    """First ``k`` records, in file order, of each feed's latest usable load."""
    t = Tables(spark, data_dir)
    latest = (CAT.latest_per_entity(t.loads)
              .where(F.col("usable") & F.startswith(F.col("source_id"), F.lit("geomagnetic_")))
              .select(F.substring(F.col("source_id"), len("geomagnetic_") + 1, 1000).alias("feed"),
                      "load_id"))
    rows = (t.weather.join(latest, ["feed", "load_id"], "left_semi")
            .dropDuplicates(["load_id", "row_in_load"]))
    block = F.floor(F.col("row_in_load") / 1024)
    top = first_k_per_group(rows, ["feed"], [F.col("row_in_load").asc()], block, k)
    return top.select("feed", "row_in_load", "time_tag", "kp_index", "k_index", "flux")


def latest_snapshot_info(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """Name, time and total size of the newest aligned snapshot under ``out_dir``.

    Without ``out_dir`` the alignment job is run once into a fresh folder
    below the shared checkpoint location and that snapshot is described.
    """
    from tidemark.plans.alignment import run_alignment
    if out_dir is None:
        out_dir = scratch_path(spark, "snapshots")
        run_alignment(spark, data_dir, out_dir, as_of=as_of)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet")
             .load(os.path.join(out_dir, "aligned"))
             .select("path", "modificationTime", "length"))
    per_run = files.groupBy(F.regexp_extract("path", r"(run_id=[^/]+)", 1).alias("name")).agg(
        F.max("modificationTime").alias("modified"), F.sum("length").alias("size_bytes"),
        F.count(F.lit(1)).alias("files"))
    return per_run.orderBy(F.desc("modified"), F.desc("name")).limit(1)
