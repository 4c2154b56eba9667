"""Ephemeris payloads: text blocks to hourly state-vector rows.

A payload is one string holding header lines, a ``Target body name:`` line
and records between the lines ``$$SOE`` and ``$$EOE``.  Each record is a UTC
time ``YYYY-Mon-DD HH:MM:SS.ffff`` followed by nine numbers.  The whole parse
runs inside the row with array functions, so payloads never shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timeparse import month_number
from tidemark.session import evaluate_once

NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


@dataclass(frozen=True)
class EphemerisLayout:
    """Text layout of a payload; the defaults describe the landed service."""

    start_marker: str = "$$SOE"
    end_marker: str = "$$EOE"
    target_prefix: str = "Target body name: "
    fields: tuple = ("x", "y", "z", "vx", "vy", "vz", "lt", "rg", "rr")
    unknown_target: str = "Unknown"


def _record_block(text, layout: EphemerisLayout):
    lines = F.split(text, "\n")
    trimmed = F.transform(lines, lambda s: F.trim(s))
    start = F.array_position(trimmed, layout.start_marker)
    after = F.slice(lines, F.greatest(start, F.lit(0)) + 1, F.size(lines))
    after_trim = F.transform(after, lambda s: F.trim(s))
    end = F.array_position(after_trim, layout.end_marker)
    block = F.slice(after, F.lit(1), F.greatest(end - 1, F.lit(0)))
    return F.when((start > 0) & (end > 0), block).otherwise(F.array().cast("array<string>"))


def _target_name(text, layout: EphemerisLayout):
    prefix = layout.target_prefix.replace(" ", r"\ ")
    pattern = r"(?m)^" + prefix + r"([^\n]*)"
    found = F.regexp_extract(text, pattern, 1)
    return F.when(text.rlike(r"(?m)^" + prefix),
                  F.regexp_replace(found, r"\s+$", "")).otherwise(F.lit(layout.unknown_target))


def parse_ephemeris(ephemeris: DataFrame, layout: EphemerisLayout = EphemerisLayout()) -> DataFrame:
    """One row per record that parses: ``load_id, body_id, target_name, ts, x..rr``.

    ``seq`` is the record's 1-based position in the block; ``load_date`` is
    carried for partitioned writes.
    """
    text = F.regexp_replace(F.col("result"), "\r", "")
    staged = evaluate_once(ephemeris.select("load_id", "body_id", "load_date", text.alias("_text")))
    base = staged.select(
        "load_id", "body_id", "load_date",
        _target_name(F.col("_text"), layout).alias("target_name"),
        F.posexplode(_record_block(F.col("_text"), layout)).alias("pos", "line"))
    parts = F.transform(F.split(F.col("line"), ","), lambda s: F.trim(s))
    n_fields = len(layout.fields)
    shaped = base.select(
        "load_id", "body_id", "load_date", "target_name",
        (F.col("pos") + 1).cast("bigint").alias("seq"),
        parts.alias("parts"))
    # A record has a time, the numbers, and an optional empty trailing field.
    ok_shape = (F.size("parts") == n_fields + 1) | (
        (F.size("parts") == n_fields + 2) & (F.element_at("parts", -1) == ""))
    tm = F.regexp_extract(F.col("parts")[0],
                          r"^(\d{4})-([A-Za-z]{3})-(\d{2}) (\d{2}:\d{2}:\d{2}(\.\d+)?)$", 0)
    iso = F.concat(
        F.substring(tm, 1, 4), F.lit("-"),
        month_number(F.substring(tm, 6, 3)), F.lit("-"),
        F.substring(tm, 10, 2), F.lit("T"),
        F.substring(tm, 13, 64), F.lit("Z"))
    ts = F.when(tm != "", F.try_to_timestamp(iso))
    nums = [F.when(F.col("parts")[i + 1].rlike(NUMBER),
                   F.col("parts")[i + 1].cast("double")).alias(f)
            for i, f in enumerate(layout.fields)]
    out = shaped.where(ok_shape).select(
        "load_id", "body_id", "target_name", ts.alias("ts"), *nums, "seq", "load_date")
    cond = F.col("ts").isNotNull()
    for f in layout.fields:
        cond = cond & F.col(f).isNotNull()
    return out.where(cond)


def ephemeris_without_records(ephemeris: DataFrame,
                              layout: EphemerisLayout = EphemerisLayout()) -> DataFrame:
    """Payloads set aside because they hold no record block."""
    text = F.regexp_replace(F.col("result"), "\r", "")
    return (ephemeris.select("load_id", "body_id", "load_date",
                             F.size(_record_block(text, layout)).alias("n"))
            .where(F.col("n") == 0).drop("n"))
