from tidemark.operators.observations import chosen_loads
from tidemark.sources import catalog as CAT

SCHEMA = ("entry_id bigint, source_id string, load_key string, s3_key string, original_key string, "
          "processed_key string, status string, record_count bigint, ingestion_time string, load_id bigint")


def loads(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


ROWS = [
    (1, "market_A", "2025-10-01", "k1", None, None, "success", 10, "2025-10-01T20:00:00", 11),
    (2, "market_A", "2025-10-02", "", None, None, "failed", None, "2025-10-02T20:00:00.5", None),
    (3, "market_B", "2025-10-01", "k3", None, None, "success", 5, "2025-10-01T21:00:00", 13),
    (4, "market_B", "2025-10-01", "k4", None, None, "success", 6, "2025-10-03T21:00:00", 14),
    (5, "gcp_upload", "2025-10-04T01:00:00", None, "uploads/gcp/f.csv", "processed/f.json", "success", 3,
     "2025-10-04T01:00:00", None),
]


def test_last_write_wins_and_is_idempotent(spark):
    cur = {(r.source_id, r.load_key): r.entry_id for r in CAT.catalog_current(loads(spark, ROWS)).collect()}
    again = {(r.source_id, r.load_key): r.entry_id
             for r in CAT.catalog_current(loads(spark, ROWS + ROWS[::-1])).collect()}
    assert cur == again and cur[("market_B", "2025-10-01")] == 4


def test_failed_latest_load_hides_entity_unless_only_success(spark):
    df = loads(spark, ROWS)
    latest = {r.source_id: r for r in CAT.latest_per_entity(df).collect()}
    assert latest["market_A"].usable is False and latest["market_A"].status == "failed"
    ok = {r.source_id: r.load_id for r in CAT.latest_per_entity(df, only_success=True).collect()}
    assert ok["market_A"] == 11
    refs = {r.load_ref for r in chosen_loads(df).collect()}
    assert refs == {"14", "uploads/gcp/f.csv"}


def test_status_cards_and_entities(spark):
    df = loads(spark, ROWS)
    cards = {r.source: r for r in CAT.source_status(df).collect()}
    assert set(cards) == {"market", "planetary", "geomagnetic", "schumann", "gcp"}
    assert cards["planetary"].status == "no_data" and cards["planetary"].load_count == 0
    assert cards["market"].load_count == 3 and cards["market"].data_key == "k4"
    ents = sorted((r.source, r.entity) for r in CAT.list_entities(df).collect())
    assert ents == [("gcp", "upload"), ("market", "A"), ("market", "B")]
    summ = {(r.family, str(r.run_date)): (r.total, r.partial) for r in CAT.ingest_summary(df).collect()}
    assert summ[("market", "2025-10-01")] == (2, False)


def test_pending_uploads(spark):
    up = spark.createDataFrame(
        [("uploads/gcp/f.csv", "gcp", "csv", "x", 1, None), ("uploads/gcp/g.csv", "gcp", "csv", "x", 1, None)],
        "file_key string, source string, format string, content string, size_bytes bigint, modified timestamp")
    got = [(r.file_key, r.attempts) for r in CAT.pending_uploads(up, loads(spark, ROWS)).collect()]
    assert got == [("uploads/gcp/g.csv", 0)]
