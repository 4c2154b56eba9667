"""Space-weather feed records: one row per record and numeric field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.stats import clean_double
from tidemark.functions.timeparse import parse_iso_utc

# The six space-weather feeds that are landed; any other feed name is an error
# for that load only.
KNOWN_FEEDS = ("planetary_k_index", "planetary_k_index_1m", "boulder_k_index",
               "f107_flux", "solar_radio_flux", "sunspot_report")

# Numeric fields of the feed records, in output order.
NUMERIC_FIELDS = ("kp_index", "estimated_kp", "a_running", "station_count", "k_index",
                  "flux", "frequency", "quality", "region", "obsid", "area", "latitude")


def parse_weather(weather: DataFrame, keep_bad: bool = False) -> DataFrame:
    """Typed feed records (copies not yet removed) with a parsed UTC ``ts``."""
    out = weather.where(F.col("feed").isin(list(KNOWN_FEEDS))).select(
        "feed", "time_tag", parse_iso_utc(F.col("time_tag")).alias("ts"),
        *[clean_double(F.col(c).cast("double")).alias(c) for c in NUMERIC_FIELDS],
        "load_id", "row_in_load", "load_date")
    return out if keep_bad else out.where(F.col("ts").isNotNull())


def unpivot_fields(df: DataFrame, ids, fields=NUMERIC_FIELDS) -> DataFrame:
    """Long rows ``(ids..., metric, value)`` for the non-null numeric fields."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("metric"), F.col(f).alias("value")) for f in fields]))
    return (df.select(*ids, stacked.alias("m"))
            .select(*ids, "m.metric", "m.value")
            .where(F.col("value").isNotNull()))


def ingest_space_weather(weather: DataFrame) -> DataFrame:
    """One row per distinct record and non-null numeric field."""
    rec = parse_weather(weather).dropDuplicates(["load_id", "row_in_load"])
    return unpivot_fields(rec, ["feed", "ts", "load_id", "row_in_load", "load_date"]).select(
        "feed", "metric", "ts", "value", "load_id", "row_in_load", "load_date")


def rejected_weather(weather: DataFrame) -> DataFrame:
    """Records set aside because their time text does not parse."""
    rec = parse_weather(weather, keep_bad=True)
    return (rec.where(F.col("ts").isNull())
            .select("load_id", "row_in_load", "feed", "time_tag")
            .dropDuplicates(["load_id", "row_in_load"]))
