"""SQL text fragments for the reference queries that state results in plain SQL.

The reference queries run on an embedded SQL engine over the same tables and
serve as independent checks of the Spark jobs (see ``tests/``).
"""

from __future__ import annotations

ISO_RE = r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?"
NUM_RE = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def iso_utc(expr: str) -> str:
    """UTC timestamp of ISO-like text, NULL for anything else."""
    t = f"trim({expr})"
    return (f"(CASE WHEN regexp_full_match({t}, '{ISO_RE}') THEN timezone('UTC', try_cast("
            f"CASE WHEN length({t}) = 10 THEN {t} || ' 00:00:00+00:00' "
            f"WHEN regexp_matches({t}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {t} "
            f"ELSE {t} || '+00:00' END AS TIMESTAMPTZ)) END)")


def finite(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def series_name(source: str, entity: str, metric: str) -> str:
    return f"replace(lower({source} || '_' || {entity} || '_' || {metric}), ' ', '_')"


def parsed_loads() -> str:
    """Catalog rows with parsed ingestion time and resolved data key."""
    return (f"SELECT *, {iso_utc('ingestion_time')} AS t, "
            "coalesce(nullif(s3_key, ''), nullif(processed_key, '')) AS data_key FROM loads")


def load_times() -> str:
    """Greatest parsed ingestion time per landed load id."""
    return (f"SELECT load_id, max({iso_utc('ingestion_time')}) AS load_time FROM loads "
            "WHERE load_id IS NOT NULL GROUP BY load_id")


def bar_rows() -> str:
    """Distinct bar rows with parsed time, clean entity and NaN as NULL."""
    ts = iso_utc("CASE WHEN \"interval\" = '1d' THEN \"date\" ELSE datetime END")
    return (f"SELECT DISTINCT replace(replace(symbol, '^', ''), '.', '_') AS entity, symbol, "
            f"\"interval\", {ts} AS ts, {finite('open')} AS open, {finite('high')} AS high, "
            f"{finite('low')} AS low, {finite('close')} AS close, volume, "
            f"{finite('dividends')} AS dividends, {finite('stock_splits')} AS stock_splits, "
            "load_id, row_in_load, load_date FROM bars")


def latest_entries() -> str:
    """Newest catalog entry per source id (status ignored)."""
    return (f"SELECT * FROM ({parsed_loads()}) QUALIFY row_number() OVER (PARTITION BY source_id "
            "ORDER BY t DESC NULLS LAST, load_key DESC, entry_id DESC) = 1")


def market_load_rows() -> str:
    """Bar rows with parsed time, last row per (load, entity, time)."""
    return (f"SELECT * FROM ({bar_rows()}) WHERE ts IS NOT NULL QUALIFY row_number() OVER "
            "(PARTITION BY load_id, entity, ts ORDER BY row_in_load DESC) = 1")
