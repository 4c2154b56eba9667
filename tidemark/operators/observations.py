"""The long observation table that every analysis starts from.

``observations``: ``source, entity, metric, ts, value, seq, load_ref``.  One
row per landed reading and numeric field; within a load, the last record per
time wins (by ``seq``, its position in the load).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources import catalog
from tidemark.sources.bars import BAR_FIELDS, PASS_THROUGH, PRICE_FIELDS, parse_bars
from tidemark.sources.ephemeris import EphemerisLayout, parse_ephemeris
from tidemark.sources.uploads import file_records, long_records, read_upload_files
from tidemark.sources.weather import NUMERIC_FIELDS, parse_weather

OBS_COLUMNS = ["source", "entity", "metric", "ts", "value", "seq", "load_ref"]


def _last_per_time(df: DataFrame, keys, fields, seq: str, *more: Column) -> DataFrame:
    """Per ``keys``, the numeric ``fields`` of the row with the greatest ``seq``, as ``r``.

    Copies of a row share ``seq`` and values, so they collapse here too.  Each
    number has an aggregate of its own: Spark hashes those, whereas it would
    sort all rows to pick a whole struct.  ``more`` aggregates are kept beside ``r``.
    """
    last = df.groupBy(*keys).agg(F.max(seq).alias("_seq"), *[F.max_by(c, F.col(seq)).alias(f"_last_{c}") for c in fields], *more)
    picked = F.struct(F.col("_seq").alias("seq"), *[F.col(f"_last_{c}").alias(c) for c in fields])
    return last.withColumn("r", picked).drop("_seq", *[f"_last_{c}" for c in fields])


def _bars_by_day(bars: DataFrame, loads: DataFrame | None = None) -> DataFrame:
    """Parsed bars, those of an entity's UTC day together, with what holds for their whole load.

    ``_has_*`` tells whether the load carries a pass-through column anywhere.
    With ``loads``, its ``load_time`` comes along and loads that the catalog
    doesn't know are dropped.  One row per load and day brings this to the bars,
    which so move only once, and no hot load or entity is gathered into one task.
    """
    place, flags = ["entity", "day"], [f"_has_{c}" for c in PASS_THROUGH]
    parsed = parse_bars(bars).where(F.col("load_id").isNotNull()).select(
        "load_id", "row_in_load", "entity", "ts", F.to_date("ts").alias("day"), *PRICE_FIELDS,
        F.col("volume").cast("double").alias("volume"), *PASS_THROUGH)
    notes = parsed.groupBy("load_id", *place).agg(*[F.bool_or(F.col(c).isNotNull()).alias(f"_has_{c}") for c in PASS_THROUGH])
    notes = notes.withColumns({f: F.max(f).over(Window.partitionBy("load_id")) for f in flags})
    told = list(flags)
    if loads is not None:
        notes = notes.withColumn("load_ref", F.col("load_id").cast("string")).join(catalog.load_times(loads), "load_ref").drop("load_ref")
        told.append("load_time")
    together = parsed.unionByName(notes, allowMissingColumns=True).repartition(*place)
    load = Window.partitionBy(*place, "load_id")
    # Notes have no time of their own; the flags are null only where a load has no note.
    return together.withColumns({c: F.max(c).over(load) for c in told}).where(F.col("ts").isNotNull() & F.col(flags[0]).isNotNull())


def _market_long(picked: DataFrame) -> DataFrame:
    """One observation per item of ``items``, which hold ``metric, value, seq, load_id``; null ones are left out."""
    ex = picked.select("entity", "ts", F.explode(F.filter("items", lambda s: s.isNotNull())).alias("m"))
    return ex.select(F.lit("market").alias("source"), "entity", "m.metric", "ts", "m.value",
                     "m.seq", F.col("m.load_id").cast("string").alias("load_ref"))


def _item(metric: str, value: Column, seq: Column, load_id: Column) -> Column:
    return F.struct(F.lit(metric).alias("metric"), value.alias("value"), seq.alias("seq"), load_id.alias("load_id"))


def market_observations(bars: DataFrame) -> DataFrame:
    """Bars as observations: open, high, low, close, volume always, and the
    provider pass-through columns in loads where they carry a value."""
    flags = [F.bool_or(f"_has_{c}").alias(f"_has_{c}") for c in PASS_THROUGH]
    dedup = _last_per_time(_bars_by_day(bars), ["entity", "day", "load_id", "ts"], BAR_FIELDS + PASS_THROUGH, "row_in_load", *flags)
    item = lambda c: _item(c, F.col(f"r.{c}"), F.col("r.seq"), F.col("load_id"))
    items = [item(c) for c in BAR_FIELDS] + [F.when(F.col(f"_has_{c}"), item(c)) for c in PASS_THROUGH]
    return _market_long(dedup.withColumn("items", F.array(*items)))


def market_history(bars: DataFrame, loads: DataFrame) -> DataFrame:
    """``history_observations`` of ``market_observations``, chosen bar by bar.

    The numbers of a bar come from the same load, so the choice is made before
    they become rows of their own.  Only pass-through columns are chosen apart, as
    loads without them do not compete.
    """
    newest = F.struct("load_time", F.col("load_id").cast("string").alias("load_ref"), "row_in_load")
    pick = lambda columns, order: F.max_by(F.struct(*columns, F.col("row_in_load").alias("seq"), "load_id"), order)
    best = _bars_by_day(bars, loads).groupBy("entity", "day", "ts").agg(
        pick(BAR_FIELDS, newest).alias("bar"), *[pick([c], F.when(F.col(f"_has_{c}"), newest)).alias(c) for c in PASS_THROUGH])
    item = lambda c, row: _item(c, F.col(f"{row}.{c}"), F.col(f"{row}.seq"), F.col(f"{row}.load_id"))
    items = [item(c, "bar") for c in BAR_FIELDS] + [F.when(F.col(c).isNotNull(), item(c, c)) for c in PASS_THROUGH]
    return _market_long(best.withColumn("items", F.array(*items)))


def weather_observations(weather: DataFrame) -> DataFrame:
    """Space-weather records as observations, entity = feed, non-null fields only."""
    parsed = parse_weather(weather)
    dedup = _last_per_time(parsed, ["load_id", "feed", "ts"], NUMERIC_FIELDS, "row_in_load")
    items = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(f"r.{c}").alias("value"))
                      for c in NUMERIC_FIELDS])
    ex = dedup.select("load_id", "feed", "ts", F.col("r.seq").alias("seq"),
                      F.explode(F.filter(items, lambda s: s["value"].isNotNull())).alias("m"))
    return ex.select(F.lit("geomagnetic").alias("source"), F.col("feed").alias("entity"),
                     "m.metric", "ts", "m.value", "seq",
                     F.col("load_id").cast("string").alias("load_ref"))


def planetary_observations(ephemeris: DataFrame,
                           layout: EphemerisLayout = EphemerisLayout()) -> DataFrame:
    """Parsed ephemeris records as observations, entity = body id."""
    parsed = parse_ephemeris(ephemeris, layout)
    dedup = _last_per_time(parsed, ["load_id", "body_id", "ts"], layout.fields, "seq")
    items = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(f"r.{c}").alias("value"))
                      for c in layout.fields])
    ex = dedup.select("load_id", "body_id", "ts", F.col("r.seq").alias("seq"),
                      F.explode(items).alias("m"))
    return ex.select(F.lit("planetary").alias("source"), F.col("body_id").alias("entity"),
                     "m.metric", "ts", "m.value", "seq",
                     F.col("load_id").cast("string").alias("load_ref"))


def upload_observations(uploads: DataFrame) -> DataFrame:
    """Uploaded files as observations, entity ``upload``, load_ref = file key.

    The last record per time within a file wins, so several devices reporting
    at one instant collapse to one record, as alignment expects.
    """
    recs = file_records(read_upload_files(uploads), last_per_time=True)
    rows = long_records(recs).where(F.col("value").isNotNull())
    return rows.select("source", F.lit("upload").alias("entity"), "metric", "ts", "value", "seq",
                       F.col("file_key").alias("load_ref"))


def build_observations(bars: DataFrame, weather: DataFrame, ephemeris: DataFrame,
                       uploads: DataFrame) -> DataFrame:
    """Union of every landed feed as long numeric observations."""
    parts = [market_observations(bars), weather_observations(weather),
             planetary_observations(ephemeris), upload_observations(uploads)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*OBS_COLUMNS)


def history_observations(obs: DataFrame, loads: DataFrame) -> DataFrame:
    """One value per ``(source, entity, metric, ts)`` across all loads.

    The reading of the load written last wins (ties: greater load_ref, then
    seq); loads without a catalog entry are dropped.  Null values compete
    like any value.  Adding an older copy of a load changes nothing.
    """
    timed = obs.join(catalog.load_times(loads), "load_ref")
    best = F.max(F.struct("load_time", "load_ref", "seq", "value"))
    return (timed.groupBy("source", "entity", "metric", "ts").agg(best.alias("b"))
            .select("source", "entity", "metric", "ts", "b.value", "b.seq", "b.load_ref"))


def chosen_loads(loads: DataFrame, only_success: bool = False, as_of=None) -> DataFrame:
    """``load_ref`` of each entity's newest usable load."""
    latest = catalog.latest_per_entity(loads, only_success=only_success, as_of=as_of)
    ref = F.when(F.col("source_id").isin(list(catalog.UPLOAD_SOURCE_IDS)), F.col("original_key")) \
        .otherwise(F.col("load_id").cast("string"))
    return latest.where(F.col("usable")).select(ref.alias("load_ref")).where(
        F.col("load_ref").isNotNull()).distinct()


def latest_payloads(obs: DataFrame, loads: DataFrame, only_success: bool = False,
                    as_of=None) -> DataFrame:
    """Observations of each entity's newest usable load (the alignment input).

    The chosen loads are one row per entity; the semi join lets adaptive
    execution broadcast them when their measured size is small.
    """
    return obs.join(chosen_loads(loads, only_success, as_of), "load_ref", "left_semi")
