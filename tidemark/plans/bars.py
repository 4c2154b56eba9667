"""Jobs on the history of market bars: revisions and daily roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions import sqltext as Q
from tidemark.operators import bar_history as H
from tidemark.plans.catalog import MERGE_BARS_CURRENT_SQL, merge_bars_current
from tidemark.session import scratch_path
from tidemark.sources.bars import ingest_market_bars
from tidemark.tables import Tables

# Reference SQL: the same results stated directly over the raw tables.
ROLLUP_DAILY_BARS_SQL = f"""
WITH b AS (SELECT *, CAST(ts AS DATE) AS day FROM ({MERGE_BARS_CURRENT_SQL})),
m AS (SELECT entity, day, arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
             arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close, CAST(sum(volume) AS BIGINT) AS volume,
             count(*) AS minutes
      FROM b WHERE "interval" = '1m' GROUP BY entity, day),
d AS (SELECT entity, day, close AS daily_close FROM b WHERE "interval" = '1d'
      QUALIFY row_number() OVER (PARTITION BY entity, day ORDER BY ts DESC) = 1)
SELECT entity, day, open, high, low, close, volume, minutes, daily_close, close - daily_close AS close_diff
FROM m LEFT JOIN d USING (entity, day)
"""

BAR_VERSIONS_SQL = f"""
WITH said AS (SELECT * FROM ({Q.bar_rows()}) JOIN ({Q.load_times()}) USING (load_id) WHERE ts IS NOT NULL AND load_time IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY entity, "interval", ts, load_id ORDER BY row_in_load DESC) = 1),
told AS (SELECT *, row(open, high, low, close, volume) AS v, lag(row(open, high, low, close, volume)) OVER w AS u,
                row_number() OVER w AS i
         FROM said WINDOW w AS (PARTITION BY entity, "interval", ts ORDER BY load_time, load_id))
SELECT entity, "interval", ts, CAST(row_number() OVER w AS INT) AS version, load_time AS valid_from,
       lead(load_time) OVER w AS valid_to, open, high, low, close, volume, load_id
FROM told WHERE i = 1 OR u IS DISTINCT FROM v
WINDOW w AS (PARTITION BY entity, "interval", ts ORDER BY load_time, load_id)
"""


def rollup_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute bars rolled up into days and compared with the landed daily bars."""
    return H.daily_rollup(merge_bars_current(spark, data_dir))


def bar_versions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add the landed bars to the stored revisions below ``root`` (by default a new table) and return all versions."""
    t = Tables(spark, data_dir)
    root = root or scratch_path(spark, "bar-versions")
    # With each load in one place, its copies and repeated bar times are removed without moving the bars again.
    H.merge_into_bar_versions(ingest_market_bars(t.bars.repartition("load_id")), root)
    return H.read_bar_versions(spark, root, t.loads)
