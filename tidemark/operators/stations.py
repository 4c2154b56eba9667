"""Compare resonance stations with each other, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.uploads import file_records, long_records, read_upload_files

# Uploaded resonance files lie in one folder per station.
STATION_PATH = "uploads/schumann/([^/]+)/"


def station_hours(uploads: DataFrame) -> DataFrame:
    """Hourly mean ``value`` of each station and metric, and its ``deviation`` from the mean of the other stations.

    Of records with equal times in one file the last counts.  Files outside a
    station's folder are left out.  The only station of an hour deviates from nothing (null).
    """
    station = F.regexp_extract("file_key", STATION_PATH, 1)
    files = uploads.where((F.col("source") == "schumann") & (station != ""))
    records = long_records(file_records(read_upload_files(files), last_per_time=True)).where("value IS NOT NULL")
    hours = records.groupBy(station.alias("station"), "metric", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.avg("value").alias("value"), F.count("value").alias("n"))
    # Adding up the stations before and after each one keeps a huge faulty value out of the others' mean;
    # subtracting it from the total would not.
    same = Window.partitionBy("metric", "hour")
    others = [F.coalesce(F.sum("value").over(same.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
              for order in (F.asc("station"), F.desc("station"))]
    stations = F.count(F.lit(1)).over(same)
    out = hours.select("*", stations.alias("stations"), (others[0] + others[1]).alias("_sum"))
    mean = F.when(F.col("stations") > 1, F.col("_sum") / (F.col("stations") - 1))
    return out.withColumn("others_mean", mean).withColumn("deviation", F.col("value") - mean).drop("_sum")
