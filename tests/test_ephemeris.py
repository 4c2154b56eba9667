import datetime as dt

from tidemark.sources.ephemeris import parse_ephemeris

# A made-up ephemeris payload in the service's text layout.
PAYLOAD = """*****
Target body name: Testa (999)      {source: X}
*****
$$SOE
 2025-Sep-16 00:00:00.0000, 1.0E+00, 0.0E+00, 0, 1, 2, 3, 4, 5, 6,
 2025-Sep-16 01:00:00.0000, 0.0E+00, 1.0E+00, 0, 1, 2, 3, 4, 5, 6,
 2025-Xyz-16 02:00:00.0000, 0, 1, 0, 1, 2, 3, 4, 5, 6,
 2025-Sep-16 03:00:00.0000, 0, 1, 0, 1, 2, 3, 4, 5
$$EOE
"""


def frame(spark, rows):
    return spark.createDataFrame(
        [(i, "999", dt.date(2025, 9, 16), "2025-09-16", "2025-09-17", "1h", None, r) for i, r in enumerate(rows)],
        "load_id bigint, body_id string, load_date date, start_time string, stop_time string, "
        "step_size string, signature string, result string")


def test_parses_records_between_markers(spark):
    got = parse_ephemeris(frame(spark, [PAYLOAD, PAYLOAD.replace("\n", "\r\n"),
                                        "No ephemeris for target", PAYLOAD.replace("Target body name", "T")]))
    rows = sorted((r.load_id, r.ts, r.x, r.y, r.rr, r.target_name) for r in got.collect())
    assert [r[:5] for r in rows[:2]] == [(0, dt.datetime(2025, 9, 16), 1.0, 0.0, 6.0),
                                         (0, dt.datetime(2025, 9, 16, 1), 0.0, 1.0, 6.0)]
    assert rows[0][5] == "Testa (999)      {source: X}"
    assert {r[0] for r in rows} == {0, 1, 3} and len(rows) == 6
    assert [r[5] for r in rows if r[0] == 3] == ["Unknown", "Unknown"]
