"""Display labels for findings: names, strength, direction and headlines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strength bands by |r|: (lower bound, label), strongest first; below all: Weak.
STRENGTH_BANDS = ((0.7, "Very Strong"), (0.5, "Strong"), (0.4, "Moderate"))
WEAK = "Weak"

# Planet keywords found in planetary driver names and their display names,
# tried in this order.
PLANET_NAMES = (("mars", "Mars Position"), ("venus", "Venus Position"),
                ("jupiter", "Jupiter Position"), ("moon", "Lunar Phase"),
                ("sun", "Solar Position"))


# What a driver measures, by the first text its name contains.
DRIVER_MEANINGS = (
    ("schumann", (("amplitude", "Earth's electromagnetic resonance amplitude"), ("frequency", "Earth's natural frequency"),
                  ("", "Earth's electromagnetic field activity"))),
    ("planetary", (("", "planetary position data"),)),
    ("kp", (("", "Earth's geomagnetic field disturbance (Kp index)"),)),
    ("geomagnetic", (("", "Earth's geomagnetic field disturbance (Kp index)"),)),
    ("solar", (("", "solar radio flux/sunspot activity"),)),
    ("flux", (("", "solar radio flux/sunspot activity"),)),
    ("gcp", (("", "GCP random number generator coherence"),)),
)


def strength_label(r: Column) -> Column:
    a = F.abs(r)
    out = None
    for lo, label in STRENGTH_BANDS:
        out = F.when(a >= lo, F.lit(label)) if out is None else out.when(a >= lo, F.lit(label))
    return out.otherwise(F.lit(WEAK))


def market_display_name(target: Column, catalog_name: Column) -> Column:
    """The series' catalog name, else the target without its first ``market_``
    and with ``_`` as spaces."""
    fallback = F.replace(F.regexp_replace(target, r"^(.*?)market_", "$1"), F.lit("_"), F.lit(" "))
    return F.coalesce(catalog_name, fallback)


def driver_display_name(driver: Column) -> Column:
    """Display name of a driver by the first rule whose keyword it contains."""
    d = F.lower(driver)
    has = (lambda s: F.contains(d, F.lit(s)))
    planet = None
    for key, name in PLANET_NAMES:
        planet = F.when(has(key), F.lit(name)) if planet is None else planet.when(has(key), F.lit(name))
    planet = planet.otherwise(F.lit("Planetary Factor"))
    return (F.when(has("schumann"), F.when(has("frequency"), F.lit("Schumann Frequency"))
                   .otherwise(F.lit("Schumann Resonance")))
            .when(has("planetary"), planet)
            .when(has("kp") | has("geomagnetic"), F.lit("Geomagnetic Activity"))
            .when(has("solar") | has("flux"), F.lit("Solar Activity"))
            .when(has("gcp"), F.lit("Global Consciousness"))
            .otherwise(F.replace(driver, F.lit("_"), F.lit(" "))))


def headline(market_name: Column, env_name: Column, r: Column, lag: Column) -> Column:
    """One-sentence summary of a finding."""
    lagged = F.format_string("When %s increases, %s tends to %s %dh later",
                             env_name, market_name,
                             F.when(r > 0, F.lit("rise")).otherwise(F.lit("fall")), lag)
    same = F.when(r > 0, F.format_string("%s and %s move together", market_name, env_name)) \
        .otherwise(F.format_string("%s and %s move in opposite directions", market_name, env_name))
    return F.when(lag > 0, lagged).otherwise(same)


def driver_meaning(driver: Column) -> Column:
    """What a driver measures, in words; its name where that is unknown."""
    has = lambda text: F.contains(F.lower(driver), F.lit(text))
    cases = [F.when(has(family) & has(detail), F.lit(words)) for family, details in DRIVER_MEANINGS for detail, words in details]
    return F.coalesce(*cases, driver)


def explanation(market: Column, driver: Column, r: Column, lag: Column) -> Column:
    """A plain sentence on what a finding says, for readers without statistics."""
    lagged = F.format_string("%s appears to %s predict %s with a %d-hour lead time. This could be useful for forecasting.",
                             driver, F.when(r > 0, "positively").otherwise("negatively"), market, lag)
    same = F.format_string("When %s changes, %s shows a %s movement at the same time.",
                           driver, market, F.when(r > 0, "similar").otherwise("contrary"))
    return F.when(lag > 0, lagged).otherwise(same)
