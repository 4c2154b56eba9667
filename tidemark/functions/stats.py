"""Guarded statistics used by the correlation screen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_double(x: Column) -> Column:
    """NaN and infinities become null: they would poison means and thresholds."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def varies(lo: Column, hi: Column) -> Column:
    """True when values between ``lo`` and ``hi`` are not all equal."""
    return hi > lo


def exact_mean(x: str) -> Column:
    """Mean of a group; of equal readings it is that reading, without a rounding error
    that would make a constant series seem to vary."""
    return F.when(F.min(x) == F.max(x), F.min(x)).otherwise(F.avg(x))


def pearson_moments(x: str, y: str) -> list[Column]:
    """Aggregates from which :func:`pearson` builds a guarded correlation.

    The co-moments come from Spark's numerically stable ``regr_*`` aggregates;
    min and max of both sides detect a constant side exactly, where a sum of
    squares can leave a tiny non-zero residue and a false correlation.
    """
    return [
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"regr_sxy({y}, {x})").alias("_sxy"),
        F.expr(f"regr_sxx({y}, {x})").alias("_sxx"),
        F.expr(f"regr_syy({y}, {x})").alias("_syy"),
        F.min(x).alias("_xmin"), F.max(x).alias("_xmax"),
        F.min(y).alias("_ymin"), F.max(y).alias("_ymax"),
    ]


def pearson(prefix: str = "") -> Column:
    """Pearson r from :func:`pearson_moments`; null when either side is constant."""
    c = (lambda n: F.col(prefix + n))
    defined = varies(c("_xmin"), c("_xmax")) & varies(c("_ymin"), c("_ymax"))
    r = F.try_divide(c("_sxy"), F.sqrt(c("_sxx") * c("_syy")))
    # Rounding can push |r| a hair above 1 for perfectly linear pairs.
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return F.when(defined, r)
