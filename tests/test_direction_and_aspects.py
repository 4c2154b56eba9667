import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators import aspects as AS
from tidemark.operators import direction as D

START = dt.datetime(2025, 1, 1)


def hourly(spark, series):
    rows = [(name, START + dt.timedelta(hours=h), v) for name, values in series.items() for h, v in enumerate(values)]
    return spark.createDataFrame(rows, "series string, ts timestamp, value double")


def test_direction_is_learned_without_looking_ahead(spark, tmp_dir):
    hours, split = 400, START + dt.timedelta(hours=250)
    wave = [math.sin(h / 9) for h in range(hours)]
    ahead = [math.sin((h + 24) / 9) - math.sin(h / 9) for h in range(hours)]
    series = {"market_a": wave, "market_b": ahead, "solar_sign": [v if h % 3 else None for h, v in enumerate(ahead)],
              "solar_flat": [1.0] * hours, "solar_none": [None] * hours, "solar_late": [None] * 300 + [5.0] * 100}
    known = hourly(spark, series)
    path = os.path.join(tmp_dir, "model")
    D.fit_direction(known, "market_a", split, path)
    got = {r.ts: r.probability for r in D.apply_direction(spark, known, path).collect()}
    assert len(got) == hours
    judged = D.apply_direction(spark, known, path).join(D.outcomes(known, "market_a"), "ts").where(F.col("ts") >= split)
    rate = D.hit_rate(judged, path).first()
    assert rate.hours == hours - 250 - 24 and rate.hit_rate > 0.9 > rate.usual_direction_rate
    # Other later values of the target change no probability.
    changed = hourly(spark, series | {"market_a": [v if h < 250 else -5.0 * h for h, v in enumerate(wave)]})
    again = os.path.join(tmp_dir, "again")
    D.fit_direction(changed, "market_a", split, again)
    assert {r.ts: r.probability for r in D.apply_direction(spark, changed, again).collect()} == got
    # Nor do later values of the drivers change earlier ones.
    cut = known.withColumn("value", F.when(F.col("ts") < split, F.col("value")))
    assert all(r.probability == got[r.ts] for r in D.apply_direction(spark, cut, path).where(F.col("ts") < split).collect())
    with pytest.raises(ValueError):
        D.fit_direction(known, "market_missing", split, os.path.join(tmp_dir, "none"))


def test_aspects_at_the_edges_of_their_bands(spark):
    day = dt.date(2025, 1, 2)
    degrees = [0, 7.99, 8.01, 51.99, 52.01, 68, 68.1, 82, 98.1, 112.1, 128.1, 171.9, 172.1, 180]
    rows = [(f"b{i:02}", day, 3 * math.cos(math.radians(d)), 3 * math.sin(math.radians(d)), 0.0) for i, d in enumerate(degrees)]
    rows.append(("a", day, 7.0, 0.0, 0.0))
    got = AS.aspect_days(spark.createDataFrame(rows, "body string, day date, x double, y double, z double"))
    got = {r.body_b: r.aspect for r in got.where("body_a = 'a'").collect()}
    assert [got[f"b{i:02}"] for i in range(len(degrees))] == [
        "conjunction", "conjunction", "none", "none", "sextile", "sextile", "none", "square", "none", "trine", "none",
        "none", "opposition", "opposition"]


def test_trends_count_days_under_an_aspect(spark):
    at = lambda d, h=0: dt.datetime(2025, 1, d, h)
    places = [("A", at(1), 1.0, 0.0), ("A", at(4, 1), 0.0, 1.0),  # seen from the 5th on
              ("B", at(2), 2.0, 0.0), ("B", at(2, 23), 3.0, 0.0)]
    rows = [(b, m, t, v) for b, t, x, y in places for m, v in (("x", x), ("y", y), ("z", 0.0))]
    positions = AS.daily_positions(spark.createDataFrame(rows, "body string, metric string, ts timestamp, value double"), dt.date(2025, 1, 6))
    assert {(r.body, r.day.day, r.x) for r in positions.collect()} == {
        *(("A", d, 1.0) for d in (1, 2, 3, 4)), ("A", 5, 0.0), ("A", 6, 0.0), ("B", 2, 2.0), *(("B", d, 3.0) for d in (3, 4, 5, 6))}
    closes = [(1, 5.0), (2, 6.0), (3, 6.0), (4, None), (5, 7.0), (6, 8.0)]
    bars = [("m", "1d", at(d, 4), c) for d, c in closes] + [("m", "1d", at(6, 5), 1.0), ("m", "1h", at(2, 9), 99.0)]
    moves = AS.daily_moves(spark.createDataFrame(bars, "entity string, interval string, ts timestamp, close double"))
    assert {(r.day.day, r.up) for r in moves.collect()} == {(2, True), (3, False), (5, True), (6, False)}
    bodies = spark.createDataFrame([("A", "Alpha", "x"), ("B", "Beta", "x")], "body_id string, name string, kind string")
    got = AS.aspect_trends(AS.aspect_days(positions), moves, bodies).collect()
    assert sorted(tuple(r) for r in got) == [("A", "B", "Alpha", "Beta", "conjunction", "m", 2, 0.5),
                                             ("A", "B", "Alpha", "Beta", "square", "m", 2, 0.5)]
