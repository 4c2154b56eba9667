"""Predict from the drivers whether a market rises.

The model is fitted on hours whose outcome was known before a split, and sees
at each hour only what drivers had shown until then.
"""

from __future__ import annotations

import os

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.names import is_blacklisted, is_target


def outcomes(aligned: DataFrame, target: str, hours: int = 24) -> DataFrame:
    """``ts, known_at, up`` for hours where the target is known now and ``hours`` later."""
    own = aligned.where((F.col("series") == target) & F.col("value").isNotNull())
    later = own.select((F.col("ts") - F.make_dt_interval(F.lit(0), F.lit(hours))).alias("ts"),
                       F.col("ts").alias("known_at"), F.col("value").alias("then"))
    return own.join(later, "ts").select("ts", "known_at", (F.col("then") > F.col("value")).alias("up"))


def driver_state(aligned: DataFrame) -> DataFrame:
    """``series, ts, value``: the last known value of every driver at each hour of the grid."""
    until = Window.partitionBy("series").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    drivers = aligned.where(~is_target(F.col("series")) & ~is_blacklisted(F.col("series")))
    return drivers.select("series", "ts", F.last("value", ignorenulls=True).over(until).alias("value"))


def _features(state: DataFrame, inputs: DataFrame) -> DataFrame:
    """One vector per hour: each input relative to its usual level, 0 where nothing is known yet.

    ``inputs`` has one row per driver, so it stays far smaller than the state.
    """
    level = F.coalesce(F.try_divide(F.col("value") - F.col("mean"), F.col("sd")), F.lit(0.0))
    cells = F.array_sort(F.collect_list(F.struct("series", level.alias("level"))))
    return state.join(inputs, "series").groupBy("ts").agg(array_to_vector(F.transform(cells, lambda c: c["level"])).alias("features"))


def fit_direction(aligned: DataFrame, target: str, split, path: str, hours: int = 24) -> None:
    """Fit on the hours whose outcome lies before ``split`` and save the model below ``path``.

    Both directions must occur among these hours.  There is one row per hour,
    so they are fitted in one partition, which makes a second run give the same model.
    """
    known = outcomes(aligned, target, hours).where(F.col("known_at") < split)
    state = driver_state(aligned)
    inputs = (state.join(known, "ts").groupBy("series")
              .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd")))
    inputs.withColumns({c: F.round(c, 9) for c in ("mean", "sd")}).write.parquet(os.path.join(path, "inputs"))
    known.groupBy("up").count().write.parquet(os.path.join(path, "directions"))
    spark = aligned.sparkSession
    directions = {r.up for r in spark.read.parquet(os.path.join(path, "directions")).collect()}
    if len(directions) < 2:
        raise ValueError(f"{target} doesn't both rise and fall before {split}")
    rows = _features(state, spark.read.parquet(os.path.join(path, "inputs"))).join(known, "ts")
    rows = rows.select("ts", "features", F.col("up").cast("double").alias("label")).coalesce(1).sortWithinPartitions("ts")
    LogisticRegression(regParam=0.1, standardization=False, maxIter=100).fit(rows).save(os.path.join(path, "model"))


def apply_direction(spark: SparkSession, aligned: DataFrame, path: str) -> DataFrame:
    """``ts, probability, predicted`` of a rise for every hour of ``aligned``, by a saved model."""
    model = LogisticRegressionModel.load(os.path.join(path, "model"))
    rows = _features(driver_state(aligned), spark.read.parquet(os.path.join(path, "inputs")))
    found = model.transform(rows).select("ts", F.round(vector_to_array("probability")[1], 9).alias("probability"))
    return found.withColumn("predicted", F.col("probability") >= 0.5)


def hit_rate(predictions: DataFrame, path: str) -> DataFrame:
    """One row: hours judged, the share predicted rightly, and that of always naming the commoner direction of the training hours."""
    directions = predictions.sparkSession.read.parquet(os.path.join(path, "directions"))
    usual = directions.orderBy(F.desc("count"), F.desc("up")).first().up
    share = lambda right: F.avg(right.cast("double"))
    return predictions.agg(F.count(F.lit(1)).alias("hours"), share(F.col("predicted") == F.col("up")).alias("hit_rate"),
                           share(F.col("up") == usual).alias("usual_direction_rate"))
