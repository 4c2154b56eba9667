"""Current bars, their revisions and daily roll-ups, with stored tables that later loads extend.

Both stored tables are kept in parts by the month of the bar.  A merge reads and
rewrites only the months that its bars fall in.  They keep what decides between two
rows of a bar, so loads can be merged in parts, in any order, and again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources import sinks
from tidemark.sources.bars import BAR_FIELDS
from tidemark.sources.catalog import load_times

KEY = ["entity", "interval", "ts"]
_BAR_SCHEMA = ("entity string, interval string, ts timestamp, open double, high double, low double, close double, "
               "volume bigint, load_id bigint, row_in_load bigint")


def _with_load_time(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Rows of loads that the catalog knows, with the time each was last written."""
    times = load_times(loads).select(F.col("load_ref").try_cast("bigint").alias("load_id"), "load_time")
    return rows.join(times.where(F.col("load_id").isNotNull() & F.col("load_time").isNotNull()), "load_id")


def _newest(rows: DataFrame, loads: DataFrame) -> DataFrame:
    best = F.max_by(F.struct(*BAR_FIELDS, "load_id", "row_in_load"), F.struct("load_time", "load_id", "row_in_load"))
    return _with_load_time(rows, loads).groupBy(*KEY).agg(best.alias("b")).select(*KEY, "b.*")


def current_bars(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Newest value per ``(entity, interval, ts)``: the load written last wins
    (ties: greater load id), within a load the last row per bar time."""
    return _newest(rows, loads).drop("row_in_load")


def _merge(new: DataFrame, root: str, combine) -> str:
    """Combine new rows with the stored ones of the same months, and store these months."""
    spark, month = new.sparkSession, F.date_format("ts", "yyyy-MM")
    rows = new.select(*KEY, *BAR_FIELDS, "load_id", "row_in_load")
    if sinks.current_version(spark, root):
        touched = [r.month for r in rows.select(month.alias("month")).distinct().collect()]
        old = sinks.current_parts(spark, root, "month", _BAR_SCHEMA).where(F.col("month").isin(touched))
        rows = old.drop("month").unionByName(rows)
    # Loads overlap, so what they say about a bar takes little space side by side.
    return sinks.publish_parts(combine(rows).withColumn("month", month), root, "month", KEY)


def merge_into_current_bars(new_rows: DataFrame, loads: DataFrame, root: str) -> str:
    """Merge bar rows into the stored table of current bars below ``root``."""
    return _merge(new_rows, root, lambda rows: _newest(rows, loads))


def read_current_bars(spark: SparkSession, root: str) -> DataFrame:
    """The stored current bars, one row per ``(entity, interval, ts)``."""
    return sinks.current_parts(spark, root, "month", _BAR_SCHEMA).drop("month", "row_in_load")


def last_per_load(rows: DataFrame) -> DataFrame:
    """What each load says about each bar: its last row for that bar time."""
    last = [F.max_by(c, "row_in_load").alias(c) for c in BAR_FIELDS]
    return rows.groupBy(*KEY, "load_id").agg(*last, F.max("row_in_load").alias("row_in_load"))


def bar_versions(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Every revision of every bar with the time it held."""
    return _revisions(last_per_load(rows), loads)


def _revisions(said: DataFrame, loads: DataFrame) -> DataFrame:
    """``bar_versions`` of rows that hold one row per load and bar.

    Loads count by the time they were written, ties by load id.  A load that
    repeats the values before it starts no version; nulls equal each other.
    ``valid_to`` is null for the version that still holds.
    """
    bar = Window.partitionBy(*KEY).orderBy("load_time", "load_id")
    values = F.struct(*BAR_FIELDS)
    said = _with_load_time(said, loads).withColumn("before", F.lag(values).over(bar))
    starts = said.where(F.col("before").isNull() | ~F.col("before").eqNullSafe(values))
    return starts.select(*KEY, F.row_number().over(bar).alias("version"), F.col("load_time").alias("valid_from"),
                         F.lead("load_time").over(bar).alias("valid_to"), *BAR_FIELDS, "load_id")


def merge_into_bar_versions(new_rows: DataFrame, root: str) -> str:
    """Add bar rows to the stored table behind ``read_bar_versions``.

    It keeps what each load says, also where that is no revision: a load that
    is merged late can turn a repeated value into a return to it.
    """
    return _merge(new_rows, root, last_per_load)


def read_bar_versions(spark: SparkSession, root: str, loads: DataFrame) -> DataFrame:
    """``bar_versions`` of all rows merged below ``root``, which are stored one per load and bar."""
    return _revisions(sinks.current_parts(spark, root, "month", _BAR_SCHEMA).drop("month"), loads)


def daily_rollup(current: DataFrame) -> DataFrame:
    """Daily bars from the minute bars of each UTC day, beside the landed daily close.

    Nulls are passed over; of several daily bars of a day the latest counts.
    Days without minute bars have no row.
    """
    minute, daily = F.col("interval") == "1m", F.col("interval") == "1d"
    known = lambda c: F.when(minute & F.col(c).isNotNull(), F.col("ts"))
    of_minutes = lambda c: F.when(minute, F.col(c))
    days = current.where(minute | daily).groupBy("entity", F.to_date("ts").alias("day")).agg(
        F.min_by("open", known("open")).alias("open"), F.max(of_minutes("high")).alias("high"),
        F.min(of_minutes("low")).alias("low"), F.max_by("close", known("close")).alias("close"),
        F.sum(of_minutes("volume")).alias("volume"), F.count_if(minute).alias("minutes"),
        F.max_by("close", F.when(daily, F.col("ts"))).alias("daily_close"))
    return days.where("minutes > 0").withColumn("close_diff", F.col("close") - F.col("daily_close"))
