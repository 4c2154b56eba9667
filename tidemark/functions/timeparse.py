"""Parsing of feed time text into UTC instants.

Feeds write times in several ISO-like shapes.  Accepted text is
``YYYY-MM-DD``, optionally followed by a space or ``T`` and ``HH:MM:SS`` with
an optional fraction, optionally ending in ``Z`` or ``+HH:MM``/``-HH:MM``.
Text without a zone is UTC.  Anything else (``NaT``, ``n/a``, ``15/09/2025
09:30``, epoch digits, a bare time) gives null instead of an error, so one bad
record never fails a job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_LIKE = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$"


def parse_iso_utc(text: Column) -> Column:
    """Return the UTC instant of ISO-like ``text`` or null.

    The shape is checked with a regular expression first, because Spark's
    lenient cast would also accept shapes the feeds must reject.  The session
    time zone must be UTC (see ``tidemark.session.ensure_utc``) so that text
    without a zone is read as UTC.
    """
    t = F.trim(text)
    return F.when(t.rlike(ISO_LIKE), F.try_to_timestamp(t))


MONTHS = {"Jan": "01", "Feb": "02", "Mar": "03", "Apr": "04", "May": "05", "Jun": "06",
          "Jul": "07", "Aug": "08", "Sep": "09", "Oct": "10", "Nov": "11", "Dec": "12"}


def month_number(abbrev: Column) -> Column:
    """English month abbreviation (``Jan`` .. ``Dec``) to its two-digit number."""
    expr = None
    for name, num in MONTHS.items():
        expr = (F.when(abbrev == name, F.lit(num)) if expr is None
                else expr.when(abbrev == name, F.lit(num)))
    return expr


def ceil_hour(ts: Column) -> Column:
    """The first whole hour at or after ``ts``."""
    h = F.date_trunc("hour", ts)
    return F.when(h == ts, h).otherwise(h + F.expr("INTERVAL 1 HOUR"))


def instant(x: dt.date | dt.datetime) -> Column:
    """A timestamp literal.  A date or a datetime without zone is UTC, whatever the
    zone of the machine that builds the plan."""
    if not isinstance(x, dt.datetime):
        x = dt.datetime.combine(x, dt.time())
    return F.lit(x if x.tzinfo else x.replace(tzinfo=dt.timezone.utc)).cast("timestamp")
