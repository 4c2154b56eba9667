"""Shaping findings for people: labels, pages, summaries and the report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import labels as L
from tidemark.functions.names import BLACKLIST, is_blacklisted
from tidemark.operators.correlate import FINDING_COLUMNS


def label_findings(found: DataFrame, series_names: DataFrame) -> DataFrame:
    """Add ``market_name, env_name, strength, direction, percent, predictive``."""
    names = series_names.select(F.col("series").alias("market_factor"), F.col("name").alias("_name"))
    out = found.join(names, "market_factor", "left")
    r = F.col("correlation")
    return out.select(
        *found.columns,
        L.market_display_name(F.col("market_factor"), F.col("_name")).alias("market_name"),
        L.driver_display_name(F.col("environmental_factor")).alias("env_name"),
        L.strength_label(r).alias("strength"),
        F.when(r > 0, F.lit("positive")).otherwise(F.lit("negative")).alias("direction"),
        F.round(r * 100).cast("int").alias("percent"),
        (F.col("lag_hours") > 0).alias("predictive"))


def headline():
    return L.headline(F.col("market_name"), F.col("env_name"), F.col("correlation"),
                      F.col("lag_hours"))


def explain_findings(found: DataFrame, series_names: DataFrame) -> DataFrame:
    """Findings with a ``headline`` and an ``explanation``."""
    about = series_names.select(F.col("series").alias("market_factor"), F.col("description").alias("_about"))
    market, driver = F.coalesce("_about", "market_factor"), F.col("environmental_factor")
    return label_findings(found, series_names).join(about, "market_factor", "left").select(
        *found.columns, headline().alias("headline"),
        L.explanation(market, L.driver_meaning(driver), F.col("correlation"), F.col("lag_hours")).alias("explanation"))


def page(found: DataFrame, page_no: int, page_size: int = 50) -> DataFrame:
    """Rows ranked ``page_size*(p-1)+1 .. page_size*p`` and the count remaining."""
    lo, hi = page_size * (page_no - 1) + 1, page_size * page_no
    total = found.select(F.count(F.lit(1))).scalar()
    return found.where(F.col("rank").between(lo, hi)).withColumn(
        "remaining", F.greatest(total - F.lit(hi), F.lit(0)).cast("bigint"))


def analysed_columns(aligned: DataFrame) -> DataFrame:
    """Sorted series names left after the blacklist (one short list)."""
    return (aligned.where(~is_blacklisted(F.col("series"), BLACKLIST)).select("series").distinct()
            .agg(F.sort_array(F.collect_list("series")).alias("columns_analyzed")))


def analysis_summary(found: DataFrame, aligned: DataFrame, n_hours: int,
                     threshold: float) -> DataFrame:
    best = found.agg(
        F.count(F.lit(1)).alias("total_correlations_found"),
        F.min_by(F.struct(*FINDING_COLUMNS[:4]), F.col("rank")).alias("b"))
    cols = analysed_columns(aligned).scalar()
    return best.select(
        F.lit(n_hours).cast("bigint").alias("n_hours"), cols.alias("columns_analyzed"),
        F.coalesce(F.col("total_correlations_found"), F.lit(0)).cast("bigint")
        .alias("total_correlations_found"),
        F.lit(float(threshold)).alias("threshold"),
        F.col("b.market_factor").alias("best_market_factor"),
        F.col("b.environmental_factor").alias("best_environmental_factor"),
        F.col("b.correlation").alias("best_correlation"),
        F.col("b.lag_hours").alias("best_lag_hours"))


FINDING = ("struct<market_factor: string, environmental_factor: string, correlation: double, lag_hours: int, "
           "sample_size: bigint, type: string>")
#: Fields of a stored report.
REPORT_SCHEMA = ("generated_at string, data_shape array<int>, columns_analyzed array<string>, total_correlations_found int, "
                 f"threshold double, top_correlations array<{FINDING}>, all_correlations array<{FINDING}>")


def report_findings(report: DataFrame) -> DataFrame:
    """All findings of a stored report with their ``rank``."""
    return report.select(F.posexplode("all_correlations").alias("at", "f")).select((F.col("at") + 1).alias("rank"), "f.*")


def findings_report(found: DataFrame, aligned: DataFrame, n_hours: int, threshold: float,
                    generated_at: str | None = None) -> DataFrame:
    """The report as one record; finding arrays in rank order.

    The record holds every finding by definition, so its size is that of the
    screen's result (targets x drivers x lags at most), not of the raw data.
    """
    generated_at = generated_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()
    item = F.struct(F.col("rank"), F.struct(*FINDING_COLUMNS).alias("f"))
    arrays = found.agg(
        F.sort_array(F.collect_list(F.when(F.col("in_top"), item))).alias("_top"),
        F.sort_array(F.collect_list(item)).alias("_all"),
        F.count(F.lit(1)).alias("_n"))
    cols = analysed_columns(aligned).scalar()
    return arrays.select(
        F.lit(generated_at).alias("generated_at"),
        F.array(F.lit(n_hours), (F.size(cols) + 1)).cast("array<int>").alias("data_shape"),
        cols.alias("columns_analyzed"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("total_correlations_found"),
        F.lit(float(threshold)).alias("threshold"),
        F.coalesce(F.transform("_top", lambda x: x["f"]), F.array()).alias("top_correlations"),
        F.coalesce(F.transform("_all", lambda x: x["f"]), F.array()).alias("all_correlations"))
