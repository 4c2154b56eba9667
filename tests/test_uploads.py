import datetime as dt
import json

from tidemark.operators.observations import upload_observations
from tidemark.sources import uploads as U

T0 = dt.datetime(2025, 10, 1)
SCHEMA = "file_key string, source string, format string, content string, size_bytes bigint, modified timestamp"


def files(spark, items):
    return spark.createDataFrame([(k, s, f, c, len(c), T0) for k, s, f, c in items], SCHEMA)


def records(spark, items):
    got = U.ingest_uploads(files(spark, items)).collect()
    return sorted((r.file_key, r.seq, r.metric, r.ts, r.value) for r in got)


def test_every_layout(spark):
    # Made-up sensor files, one per supported layout.
    items = [
        ("a.csv", "schumann", "csv", "﻿timestamp,power,frequency\r\n2025-10-01T01:00:00Z,1.5,7.8\r\n\r\n"),
        ("b.txt", "gcp", "txt", "timestamp z_score variance egg_id\n2025-10-01T02:00:00Z   0.5 1.0 100\n"),
        ("c.json", "schumann", "json", json.dumps([{"timestamp": "2025-10-01 03:00:00", "power": 2}])),
        ("d.json", "schumann", "json", json.dumps({"timestamp": ["2025-10-01T04:00:00"], "power": [3.5]})),
        ("e.json", "schumann", "json", json.dumps({"data": [{"time_tag": "2025-10-01", "power": 4}],
                                                   "station": "X"})),
        ("f.json", "schumann", "json", json.dumps({"Time": "2025-10-01T05:00:00", "Power Level": 5})),
    ]
    got = records(spark, items)
    assert got == [
        ("a.csv", 1, "frequency", T0 + dt.timedelta(hours=1), 7.8),
        ("a.csv", 1, "power", T0 + dt.timedelta(hours=1), 1.5),
        ("b.txt", 1, "egg_id", T0 + dt.timedelta(hours=2), 100.0),
        ("b.txt", 1, "variance", T0 + dt.timedelta(hours=2), 1.0),
        ("b.txt", 1, "z_score", T0 + dt.timedelta(hours=2), 0.5),
        ("c.json", 1, "power", T0 + dt.timedelta(hours=3), 2.0),
        ("d.json", 1, "power", T0 + dt.timedelta(hours=4), 3.5),
        ("e.json", 1, "power", T0, 4.0),
        ("f.json", 1, "power_level", T0 + dt.timedelta(hours=5), 5.0),
    ]


def test_junk_nan_and_numeric_detection(spark):
    # Made-up file with a junk line, a NaN row and a text column.
    content = "Time,A,B,Note\n2025-10-01 01:00:00,1,x,hi\njunk\nNaN,NaN,NaN\n2025-10-01 02:00:00,NaN,,ok\n"
    got = records(spark, [("g.csv", "schumann", "csv", content)])
    assert got == [("g.csv", 1, "a", T0 + dt.timedelta(hours=1), 1.0),
                   ("g.csv", 4, "a", T0 + dt.timedelta(hours=2), None)]


def test_time_field_priority_and_mixed_headers(spark):
    items = [("h.csv", "schumann", "csv", "time_tag,date,v\nbad,2025-10-01,1\n"),
             ("i.csv", "schumann", "csv", "TIME,v\n2025-10-01,1\n"),
             ("j.csv", "schumann", "csv", "Time,A\n2025-10-01,1\n"),
             ("k.csv", "schumann", "csv", "Time,B\n2025-10-01,2\n")]
    got = records(spark, items)
    assert [(r[0], r[2]) for r in got] == [("h.csv", "v"), ("j.csv", "a"), ("k.csv", "b")]


def test_last_record_per_time_wins_within_a_file(spark):
    content = "Time,v\n2025-10-01 01:00:00,1\n2025-10-01 01:00:00,5\njunk,9\n"
    obs = upload_observations(files(spark, [("l.csv", "gcp", "csv", content)])).collect()
    assert [(r.ts, r.value, r.seq, r.entity) for r in obs] == [(T0 + dt.timedelta(hours=1), 5.0, 2, "upload")]


def test_quarantine_convert_and_expected_columns(spark):
    items = [("m.json", "gcp", "json", '[{"timestamp": "2025-10-01", "z'),
             ("n.csv", "gcp", "csv", ""),
             ("o.csv", "gcp", "csv", "when,v\n2025-10-01,1\n"),
             ("p.csv", "schumann", "csv", "Time,v\n\x00\x01 garbage\n"),
             ("q.csv", "schumann", "csv", "timestamp,power\n2025-10-01,1\n\n2025-10-02,2\n")]
    df = files(spark, items)
    reasons = {r.file_key: r.reason for r in U.quarantine(df).collect()}
    assert reasons == {"m.json": "unreadable", "n.csv": "unreadable", "o.csv": "no_time_column",
                       "p.csv": "no_rows"}
    conv = {r.file_key: (r.record_count, r.columns) for r in U.convert_report(df).collect()}
    assert conv == {"o.csv": (1, ["when", "v"]), "p.csv": (1, ["Time", "v"]),
                    "q.csv": (2, ["timestamp", "power"])}
    miss = {r.file_key: r.missing for r in U.missing_expected(df).collect()}
    assert miss["q.csv"] == ["frequency"] and miss["o.csv"] == ["timestamp", "z_score"]
