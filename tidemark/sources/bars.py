"""Market bars: parse bar times, clean symbols and convert NaN."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import clean_symbol
from tidemark.functions.stats import clean_double
from tidemark.functions.timeparse import instant, parse_iso_utc

PRICE_FIELDS = ("open", "high", "low", "close")
BAR_FIELDS = PRICE_FIELDS + ("volume",)
PASS_THROUGH = ("dividends", "stock_splits")


def bar_time_text(bars: DataFrame):
    """Daily bars carry their time in ``date``, intraday bars in ``datetime``."""
    return F.when(F.col("interval") == "1d", F.col("date")).otherwise(F.col("datetime"))


def parse_bars(bars: DataFrame, keep_bad: bool = False) -> DataFrame:
    """Typed bar rows, one per raw row (copies not yet removed).

    ``ts`` is the bar start in UTC; rows whose time text does not parse are
    dropped unless ``keep_bad`` is set.
    """
    out = bars.select(
        F.col("symbol"),
        clean_symbol(F.col("symbol")).alias("entity"),
        F.col("interval"),
        parse_iso_utc(bar_time_text(bars)).alias("ts"),
        *[clean_double(F.col(c)).alias(c) for c in PRICE_FIELDS],
        F.col("volume").cast("bigint").alias("volume"),
        *[clean_double(F.col(c)).alias(c) for c in PASS_THROUGH],
        F.col("load_id"), F.col("row_in_load"), F.col("load_date"),
    )
    return out if keep_bad else out.where(F.col("ts").isNotNull())


def ingest_market_bars(bars: DataFrame) -> DataFrame:
    """One row per distinct ``(load_id, row_in_load)`` with a parseable time.

    Copies share ``(load_id, row_in_load)``, so one aggregation on that key
    removes them; repeated bar times within a load and overlapping loads stay.
    """
    parsed = parse_bars(bars)
    cols = ["entity", "interval", "ts", *BAR_FIELDS, "load_id", "row_in_load", "load_date"]
    return parsed.select(*cols).dropDuplicates(["load_id", "row_in_load"])


def rejected_bars(bars: DataFrame) -> DataFrame:
    """Rows set aside because their time text does not parse."""
    parsed = parse_bars(bars, keep_bad=True)
    return (parsed.where(F.col("ts").isNull())
            .select("load_id", "row_in_load", "entity", "interval")
            .dropDuplicates(["load_id", "row_in_load"]))


def select_bars(bars: DataFrame, symbols, interval: str, start, end) -> DataFrame:
    """Landed bars of ``symbols`` and ``interval`` with ``start <= ts < end``.

    The symbol and interval predicates are plain column filters, so they reach
    the Parquet scan; the time range is applied to the parsed bar time.
    """
    raw = bars.where(F.col("symbol").isin(list(symbols)) & (F.col("interval") == interval))
    rows = ingest_market_bars(raw)
    return (rows.where((F.col("ts") >= instant(start)) & (F.col("ts") < instant(end)))
            .select("entity", "ts", *BAR_FIELDS, "load_id", "row_in_load"))
