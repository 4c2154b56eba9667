"""Naming rules for entities and series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name parts that mark identifiers or labels rather than measurements; a series
# whose lower-cased name contains any of them is left out of the screen.
BLACKLIST = ("region", "_id", "station", "obsid", "quality", "report_status")

# Price-field suffixes removed, in this order and wherever they occur, to get
# the base of a market series (``market_idxa_close`` -> ``market_idxa``).
FACTOR_SUFFIXES = ("_open", "_close", "_high", "_low", "_volume")

TARGET_PREFIX = "market_"


def clean_symbol(symbol: Column) -> Column:
    """Provider symbol to entity id: drop ``^``, turn ``.`` into ``_``."""
    return F.translate(symbol, ".^", "_")


def clean_symbol_py(symbol: str) -> str:
    return symbol.replace("^", "").replace(".", "_")


def qualify_series(source: Column, entity: Column, metric: Column) -> Column:
    """Series name ``source_entity_metric``, lower-cased, spaces as ``_``."""
    return F.replace(F.lower(F.concat_ws("_", source, entity, metric)), F.lit(" "), F.lit("_"))


def is_blacklisted(series: Column, parts=BLACKLIST) -> Column:
    """True when the lower-cased name contains any blacklisted part.

    Plain substring tests: ``LIKE`` would treat ``_`` as a wildcard.
    """
    low = F.lower(series)
    cond = F.lit(False)
    for p in parts:
        cond = cond | F.contains(low, F.lit(p))
    return cond


def is_target(series: Column, prefix: str = TARGET_PREFIX) -> Column:
    return F.startswith(series, F.lit(prefix))


def factor_base(series: Column, suffixes=FACTOR_SUFFIXES) -> Column:
    """Remove each suffix in turn wherever it occurs (``x_lower_band`` -> ``xer_band``)."""
    out = series
    for s in suffixes:
        out = F.replace(out, F.lit(s), F.lit(""))
    return out


def family_of(source_id: Column) -> Column:
    """Source family: the catalog id up to its first ``_``."""
    return F.substring_index(source_id, "_", 1)


def entity_of(source_id: Column) -> Column:
    """Entity: the catalog id after its first ``_``, case kept."""
    return F.when(F.instr(source_id, "_") > 0,
                  F.regexp_extract(source_id, r"^[^_]*_(.*)$", 1))
