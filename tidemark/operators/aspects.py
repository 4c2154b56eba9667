"""Angles between bodies, and how markets moved under them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Named angles between two bodies, in degrees.
ASPECTS = {"conjunction": 0, "sextile": 60, "square": 90, "trine": 120, "opposition": 180}
ORB = 8.0


def daily_positions(positions: DataFrame, last_day) -> DataFrame:
    """``body, day, x, y, z``: the latest position at or before the start of each day until ``last_day``.

    ``positions`` has ``body, metric, ts, value``, with metrics x, y and z.
    Days before a body's first position are absent.
    """
    day = F.to_date(F.col("ts") + F.expr("INTERVAL 1 DAY") - F.expr("INTERVAL 1 MICROSECOND"))
    latest = lambda m: F.max_by("value", F.when(F.col("metric") == m, F.col("ts"))).alias(m)
    found = positions.groupBy("body", day.alias("since")).agg(latest("x"), latest("y"), latest("z"))
    until = F.coalesce(F.date_sub(F.lead("since").over(Window.partitionBy("body").orderBy("since")), 1), F.lit(last_day))
    return found.withColumn("until", until).where("since <= until").select(
        "body", F.explode(F.sequence("since", "until")).alias("day"), "x", "y", "z")


def aspect_days(positions: DataFrame, orb: float = ORB) -> DataFrame:
    """``day, body_a, body_b, aspect`` for every two bodies with a position; ``none`` beyond ``orb`` degrees of all."""
    a, b = (positions.select("day", F.col("body").alias(f"body_{s}"), F.array("x", "y", "z").alias(s)) for s in "ab")
    dot = lambda p, q: sum(F.col(p)[i] * F.col(q)[i] for i in range(3))
    cosine = F.try_divide(dot("a", "b"), F.sqrt(dot("a", "a")) * F.sqrt(dot("b", "b")))
    angle = F.degrees(F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine))))
    name = F.coalesce(*[F.when(F.abs(F.col("angle") - at) <= orb, F.lit(n)) for n, at in ASPECTS.items()], F.lit("none"))
    return a.join(b, "day").where("body_a < body_b").withColumn("angle", angle).select(
        "day", "body_a", "body_b", name.alias("aspect"))


def daily_moves(bars: DataFrame) -> DataFrame:
    """``entity, day, up`` from daily bars: whether the close exceeds the one before; the first has no direction."""
    closes = bars.where("interval = '1d' AND close IS NOT NULL").groupBy("entity", F.to_date("ts").alias("day")).agg(
        F.max_by("close", "ts").alias("close"))
    before = F.lag("close").over(Window.partitionBy("entity").orderBy("day"))
    return closes.select("entity", "day", (F.col("close") > before).alias("up")).where("up IS NOT NULL")


def aspect_trends(aspects: DataFrame, moves: DataFrame, bodies: DataFrame) -> DataFrame:
    """Per pair of bodies, aspect and market: the days with a direction, and the share of rises."""
    names = lambda s: bodies.select(F.col("body_id").alias(f"body_{s}"), F.col("name").alias(f"name_{s}"))
    return (aspects.join(moves, "day").groupBy("body_a", "body_b", "aspect", "entity")
            .agg(F.count(F.lit(1)).alias("days"), F.avg(F.col("up").cast("double")).alias("up_share"))
            .join(names("a"), "body_a").join(names("b"), "body_b")
            .select("body_a", "body_b", "name_a", "name_b", "aspect", "entity", "days", "up_share"))
