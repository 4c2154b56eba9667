"""Reference SQL of the jobs whose results plain SQL can state, by job name."""

from __future__ import annotations

from tidemark.plans import alignment, bars, catalog, dashboard, ingest, models


def reference_sql() -> dict[str, str]:
    return {
        "catalog_current": catalog.CATALOG_CURRENT_SQL,
        "latest_per_entity": catalog.LATEST_PER_ENTITY_SQL,
        "latest_success_per_entity": catalog.LATEST_SUCCESS_PER_ENTITY_SQL,
        "list_entities": catalog.LIST_ENTITIES_SQL,
        "ingest_summary": catalog.INGEST_SUMMARY_SQL,
        "source_status": catalog.SOURCE_STATUS_SQL,
        "pending_uploads": catalog.PENDING_UPLOADS_SQL,
        "select_bars": catalog.SELECT_BARS_SQL,
        "merge_bars_current": catalog.MERGE_BARS_CURRENT_SQL,
        "rollup_daily_bars": bars.ROLLUP_DAILY_BARS_SQL,
        "bar_versions": bars.BAR_VERSIONS_SQL,
        "ingest_market_bars": ingest.INGEST_MARKET_BARS_SQL,
        "ingest_space_weather": ingest.INGEST_SPACE_WEATHER_SQL,
        "ingest_ephemeris": ingest.INGEST_EPHEMERIS_SQL,
        "align_asof": alignment.ALIGN_ASOF_SQL,
        "entity_summary": dashboard.ENTITY_SUMMARY_SQL,
        "preview_bars": dashboard.PREVIEW_BARS_SQL,
        "preview_feeds": dashboard.PREVIEW_FEEDS_SQL,
        "retrograde_periods": models.RETROGRADE_PERIODS_SQL,
    }
